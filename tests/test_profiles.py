"""Column profiles against brute force: dependencies, drift and shared interests."""

import random

import numpy as np
import pandas as pd
import pytest

from feedmart.operators import dependencies
from feedmart.operators.dictionary import INTERESTS
from feedmart.plans import profiles, quality
from feedmart.plans.identity import delivery_overlap
from feedmart.plans.indicators import interest_groups
from feedmart.sources.tables import FeedTables


@pytest.mark.parametrize("rows", [0, 1, 900])
def test_dependencies_equal_a_check_of_every_pair(spark, monkeypatch, rows):
    # Small blocks, so that every step of the search leaves something to the next one.
    for name, value in (("BLOCKS", 2), ("BLOCK_ROWS", 40), ("VALUE_ROWS", 100), ("PER_PASS", 2)):
        monkeypatch.setattr(dependencies, name, value)
    rng = random.Random(7)
    table = []
    for i in range(rows):
        home, code = rng.randrange(200), rng.randrange(5)
        row = [f"id {i}", f"home {home}", f"city {home % 20}", f"state {home % 4}", str(code), str(code).zfill(3), "same", rng.choice("xy")]
        row.append(f"state {home % 4}" if i != 700 else "once")  # one row breaks the rule
        table.append([None if rng.random() < 0.1 else value for value in row])
    columns = ["id", "home", "city", "state", "code", "a `code", "same", "side", "nearly"]
    feed = spark.createDataFrame(table, ", ".join(f"`{c.replace('`', '``')}` string" for c in columns))
    expected = set()
    for a, b in ((a, b) for a in range(9) for b in range(9) if a != b):
        dependents = {}
        for row in table:
            if row[a] is not None and row[b] is not None:
                dependents.setdefault(row[a], []).append(row[b])
        repeated = sum(len(v) > 1 for v in dependents.values())
        if repeated and all(len(set(v)) == 1 for v in dependents.values()) and len({v[0] for v in dependents.values()}) > 1:
            expected.add((columns[a], columns[b], repeated))
    assert {tuple(r) for r in dependencies.column_pairs(feed, columns).collect()} == expected
    assert rows < 2 or {("city", "state"), ("code", "a `code"), ("a `code", "code")} <= {pair[:2] for pair in expected}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_is_the_distance_of_the_distributions(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    found = profiles.value_drift(spark, tables_dir).toPandas()
    tables = FeedTables(spark, tables_dir)
    listed = tables.pointer.listed
    fields = {(p.table, f.target): f.source for p in tables.dictionary for f in p.fields}
    assert len(found) == (len(listed) - 1) * len(fields) == len(found.drop_duplicates(["delivery_id", "product_table", "target_column"]))
    feed = pd.read_parquet(f"{tables_dir}/consumer_feed.parquet")
    numbers = {}
    for source in set(fields.values()):
        text = feed[source].str.strip()
        known = text.str.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", na=False)
        for delivery, values in text[known].astype(float).groupby(feed.delivery_id[known]):
            numbers[delivery, source] = np.sort(values)
    none = np.zeros(0)
    for row in found.itertuples():
        source = fields[row.product_table, row.target_column]
        new, old = (numbers.get((d, source), none) for d in (row.delivery_id, listed[listed.index(row.delivery_id) - 1]))
        assert (row.old_values, row.new_values) == (len(old), len(new))
        if not len(old) or not len(new):
            assert np.isnan(row.drift)
            continue
        every = np.concatenate([old, new])
        shares = [np.searchsorted(one, every, side="right") / len(one) for one in (old, new)]
        assert abs(row.drift - np.abs(shares[0] - shares[1]).max()) <= 0.01


def test_interest_groups_equal_a_search_by_size(spark, data_root):
    tables_dir = f"{data_root}/odd"
    tables = FeedTables(spark, tables_dir)
    feed = pd.read_parquet(f"{tables_dir}/consumer_feed.parquet")
    feed = feed[feed.delivery_id == tables.pointer.current]
    key = feed.INPUT_ABILITEC_CONSUMER_LINK_16BYTE.fillna("").str.strip(" ").str.upper()
    place = {k: i for i, k in enumerate(sorted(set(key) - {""}))}
    held = {}
    for field in tables.dictionary.get(INTERESTS).fields_of_type("tinyint"):
        ones = key[feed[field.source].str.strip().str.fullmatch(r"\+?0*1", na=False) & (key != "")]
        held[field.target] = sum(1 << place[k] for k in set(ones))
    least = max(0.05 * len(place), 5)
    groups = {(name,): bits for name, bits in held.items() if bits.bit_count() >= least}
    expected = {}
    while groups:
        larger = {}
        for group, bits in groups.items():
            for name in held:
                if name > group[-1] and (bits & held[name]).bit_count() >= least:
                    larger[*group, name] = bits & held[name]
        groups = larger
        expected |= {",".join(g): bits.bit_count() for g, bits in groups.items() if len(g) > 2}
    rows = interest_groups(spark, tables_dir).collect()
    assert {r.interests: r.consumers for r in rows} == expected and len(rows) == len(expected)
    assert all(r.size == r.interests.count(",") + 1 and r.share == r.consumers / len(place) for r in rows)


def test_a_new_delivery_leaves_earlier_summaries(spark, scratch):
    pointer = "version_no long, written_at timestamp, content string"
    keys = {"a": range(30), "b": range(20, 60), "c": range(25, 35)}

    def listed(deliveries, with_rows):
        folder = f"{scratch}/tables"
        rows = [(f" k{i} ", name) for name in with_rows for i in keys[name]]
        feed = spark.createDataFrame(rows, "INPUT_ABILITEC_CONSUMER_LINK_16BYTE string, delivery_id string")
        feed.write.mode("overwrite").parquet(f"{folder}/consumer_feed.parquet")
        spark.createDataFrame([(1, None, "\n".join(deliveries))], pointer).write.mode("overwrite").parquet(f"{folder}/pointer_log.parquet")
        return {r.deliveries: (r.size, r.in_all, r.in_any) for r in delivery_overlap(spark, folder, f"{scratch}/state").collect()}

    assert listed("a", "a") == {}
    assert listed("abc", "ab") == {"a,b": (2, 10, 60), "a,c": (2, 0, 30), "b,c": (2, 0, 40), "a,b,c": (3, 0, 60)}
    # Only the rows of c are there now: those of a and b are known.
    assert listed("abc", "c") == {"a,b": (2, 10, 60), "a,c": (2, 5, 35), "b,c": (2, 10, 40), "a,b,c": (3, 5, 60)}


def test_profile_reads_the_feed_few_times(spark, sf0001):
    plan = quality.column_profile(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("FileScan parquet") < 10 and "Batched: false" not in plan
