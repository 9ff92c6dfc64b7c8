"""Reports without cross-check SQL, against brute-force answers."""

import itertools

import numpy as np
import pandas as pd

from feedmart.plans import indicators, quality
from feedmart.sources.tables import FeedTables


def current_rows(tables_dir):
    feed = pd.read_parquet(f"{tables_dir}/consumer_feed.parquet")
    ptr = pd.read_parquet(f"{tables_dir}/pointer_log.parquet").sort_values("version_no").iloc[-1].content
    lines = [ln.strip(" ") for ln in ptr.replace("\r\n", "\n").replace("\r", "\n").split("\n")]
    return feed[feed.delivery_id == [ln for ln in lines if ln][-1]]


def is_one(series: pd.Series) -> np.ndarray:
    text = series.fillna("").str.strip()
    digits = text.str.fullmatch(r"[+-]?[0-9]+")
    return np.array([bool(d) and int(t) == 1 for d, t in zip(digits, text)])


def test_interest_pair_affinity_brute_force(spark, data_root):
    tables_dir = f"{data_root}/odd"
    product = FeedTables(spark, tables_dir).dictionary.get("ACXIOM_HSHLD_INT_DTL")
    fields = sorted(product.fields_of_type("tinyint"), key=lambda f: f.target)
    cur = current_rows(tables_dir)
    flags = {f.target: is_one(cur[f.source]) for f in fields}
    pairs = [
        (a.target, b.target, int(np.sum(flags[a.target] & flags[b.target])))
        for a, b in itertools.combinations(fields, 2)
    ]
    pairs.sort(key=lambda p: (-p[2], p[0], p[1]))
    want = [(i + 1, a, b, n) for i, (a, b, n) in enumerate(pairs[:50])]
    got = [tuple(r) for r in indicators.interest_pair_affinity(spark, tables_dir).orderBy("rank").collect()]
    assert got == want


def test_delivery_schema_check(spark, sf001, scratch):
    tables = FeedTables(spark, sf001)
    got = {r.product_table: r for r in quality.delivery_schema_check(spark, sf001).collect()}
    for p in tables.dictionary:
        r = got[p.table]
        assert (r.mapped_sources, r.missing_sources, r.unused_feed_columns, r.ready) == (len(p.sources), 0, 0, True)
    # A feed without one interest column and with one extra column.
    tables_dir = scratch + "/tables"
    feed = spark.read.parquet(f"{sf001}/consumer_feed.parquet")
    dropped = tables.dictionary.get("ACXIOM_HSHLD_INT_DTL").fields[0].source
    feed.drop(dropped).withColumn("EXTRA_COLUMN", feed["delivery_id"]).write.parquet(f"{tables_dir}/consumer_feed.parquet")
    for t in ("pointer_log", "product_fields", "landing_log"):
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{tables_dir}/{t}.parquet")
    got = {r.product_table: r for r in quality.delivery_schema_check(spark, tables_dir).collect()}
    assert got["ACXIOM_HSHLD_INT_DTL"].missing_sources == 1 and not got["ACXIOM_HSHLD_INT_DTL"].ready
    assert got["ACXIOM_INDIV_DTL"].ready
    assert {r.unused_feed_columns for r in got.values()} == {1}
