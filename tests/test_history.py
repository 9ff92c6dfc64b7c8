"""Merges across deliveries, checked against brute-force recomputation in pandas."""

from collections import defaultdict

import pandas as pd

from feedmart.operators.dictionary import INDIVIDUAL
from feedmart.plans import history, identity, publish
from feedmart.sources.tables import FeedTables

PAYLOAD_SKIP = {"ACXIOM_INDIV_DTL_KEY", "CRET_TS", "delivery_id"}


def norm_key(v):
    if v is None:
        return None
    v = v.strip(" ").upper()
    return v or None


def built_rows(spark, tables_dir, scratch):
    """Individual product rows of every listed delivery, keyed, as a pandas frame."""
    df = publish.backfill_individual_by_delivery(
        spark, tables_dir, product_root=scratch + "/products", state_root=scratch + "/backfill"
    )
    pdf = df.toPandas()
    pdf["key"] = pdf["ACXIOM_INDIV_DTL_KEY"].map(norm_key)
    return pdf[pdf.key.notna()]


def profile_of(row, cols):
    return tuple(None if pd.isna(row[c]) else row[c] for c in cols)


def test_merge_current_is_last_listed_delivery(spark, sf001, scratch):
    tables = FeedTables(spark, sf001)
    position = {d: i for i, d in enumerate(tables.pointer.listed)}
    rows = built_rows(spark, sf001, scratch)
    payload = [c for c in rows.columns if c not in PAYLOAD_SKIP | {"key"}]
    expected = {}
    for key, g in rows.groupby("key"):
        last = max(g.delivery_id, key=position.get)
        profiles = {profile_of(r, payload) for _, r in g[g.delivery_id == last].iterrows()}
        expected[key] = (last, profiles)
    state = scratch + "/merge"
    merged = history.merge_individual_current(spark, sf001, state_root=state).toPandas()
    assert len(merged) == len(expected) == merged.ACXIOM_INDIV_DTL_KEY.nunique()
    for _, r in merged.iterrows():
        last, profiles = expected[r.ACXIOM_INDIV_DTL_KEY]
        assert r.delivery_id == last
        assert profile_of(r, payload) in profiles
    # Re-applying merged deliveries changes nothing.
    again = history.merge_individual_current(spark, sf001, state_root=state).toPandas()
    assert again.sort_values("ACXIOM_INDIV_DTL_KEY").astype(str).values.tolist() == merged.sort_values(
        "ACXIOM_INDIV_DTL_KEY"
    ).astype(str).values.tolist()


HEADER_WIDTH = 7


def product_payload(rows):
    """The converted payload columns: those after the header, delivery and key left out."""
    return [c for c in rows.columns[HEADER_WIDTH:] if c not in PAYLOAD_SKIP | {"key"}]


def test_scd2_versions(spark, sf001, scratch):
    tables = FeedTables(spark, sf001)
    listed = list(tables.pointer.listed)
    rows = built_rows(spark, sf001, scratch)
    payload = product_payload(rows)
    sets = defaultdict(dict)
    for (key, d), g in rows.groupby(["key", "delivery_id"]):
        sets[key][d] = frozenset(profile_of(r, payload) for _, r in g.iterrows())
    expected = set()
    for key, per in sets.items():
        previous = None
        order = [d for d in listed if d in per]
        starts = []
        for d in order:
            if previous is None or per[d] != previous:
                starts.append(d)
            previous = per[d]
        for i, d in enumerate(starts):
            expected.add((key, d, "Y" if i == len(starts) - 1 else "N"))
    hist = history.individual_scd2_history(spark, sf001, state_root=scratch + "/scd2").toPandas()
    got = {(r.ACXIOM_INDIV_DTL_KEY, r.delivery_id, r.CURR_RCD_IND) for _, r in hist.iterrows()}
    assert got == expected
    assert len(hist) == len(expected)
    # valid_to of a version is the next version's valid_from.
    for _, g in hist.sort_values("valid_from").groupby("ACXIOM_INDIV_DTL_KEY"):
        froms = list(g.valid_from)
        tos = list(g.valid_to)
        assert tos[:-1] == froms[1:] and pd.isna(tos[-1])


def test_changes_between_last_two_deliveries(spark, sf001, scratch):
    tables = FeedTables(spark, sf001)
    old, new = tables.pointer.previous_and_last
    rows = built_rows(spark, sf001, scratch)
    payload = product_payload(rows)

    def single(d):
        out = {}
        for key, g in rows[rows.delivery_id == d].groupby("key"):
            profiles = {profile_of(r, payload) for _, r in g.iterrows()}
            if len(profiles) == 1:
                out[key] = profiles.pop()
        return out

    a, b = single(old), single(new)
    expected = set()
    for key in a.keys() & b.keys():
        for c, x, y in zip(payload, a[key], b[key]):
            if x != y:
                expected.add((key, c))
    got = history.individual_changes_between_deliveries(spark, sf001).collect()
    assert {(r.consumer_key, r.target_column) for r in got} == expected


def test_household_components_brute_force(spark, data_root):
    tables_dir = f"{data_root}/odd"
    tables = FeedTables(spark, tables_dir)
    raw = pd.read_parquet(f"{tables_dir}/consumer_feed.parquet")
    raw = raw[raw.delivery_id.isin(tables.pointer.listed)]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_household = defaultdict(set)
    for link, addr in zip(raw.INPUT_ABILITEC_CONSUMER_LINK_16BYTE, raw.INPUT_ABILITEC_ADDRESS_LINK_16BYTE):
        k = norm_key(link)
        if k is None:
            continue
        parent.setdefault(("k", k), ("k", k))
        h = norm_key(addr)
        if h is not None and h != "0000000000000000":
            by_household[h].add(k)
    for members in by_household.values():
        members = sorted(members)
        for m in members[1:]:
            union(("k", members[0]), ("k", m))
    comp = {k[1]: find(k)[1] for k in parent}
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    got = {r.consumer_key: (r.component, r.component_size) for r in identity.household_components(spark, tables_dir).collect()}
    assert got == {k: (c, sizes[c]) for k, c in comp.items()}


def test_attribute_churn_string_columns(spark, sf001):
    tables = FeedTables(spark, sf001)
    old, new = tables.pointer.previous_and_last
    raw = pd.read_parquet(f"{sf001}/consumer_feed.parquet")
    raw["key"] = raw.INPUT_ABILITEC_CONSUMER_LINK_16BYTE.map(norm_key)
    cols = [c for c in raw.columns if c not in ("delivery_id", "key")]

    def single(d):
        part = raw[(raw.delivery_id == d) & raw.key.notna()]
        out = {}
        for key, g in part.groupby("key"):
            distinct = {tuple(None if pd.isna(v) else v for v in r) for r in g[cols].itertuples(index=False)}
            if len(distinct) == 1:
                out[key] = dict(zip(cols, distinct.pop()))
        return out

    a, b = single(old), single(new)
    both = a.keys() & b.keys()
    churn = {(r.product_table, r.target_column): (r.compared, r.changed) for r in history.attribute_churn_between_deliveries(spark, sf001).collect()}
    product = tables.dictionary.get(INDIVIDUAL)
    for f in product.fields_of_type("string"):
        changed = sum(a[k][f.source] != b[k][f.source] for k in both)
        assert churn[(product.table, f.target)] == (len(both), changed)
    assert len(churn) == 778


def test_components_of_a_long_chain(spark):
    from feedmart.operators.components import bipartite_components

    # Made-up ids for the test: consumer c<i> shares household h<i> with c<i+1>, one chain.
    n = 300
    names = [f"c{i:04d}" for i in range(n)]
    edges = [(names[i], f"h{i}") for i in range(n - 1)] + [(names[i + 1], f"h{i}") for i in range(n - 1)]
    members = spark.createDataFrame([(m,) for m in names + ["lonely"]], "member string")
    links = spark.createDataFrame(edges, "member string, group string")
    got = {r.member: r.component for r in bipartite_components(members, links).collect()}
    assert got == {**{m: "c0000" for m in names}, "lonely": "lonely"}


def _tables_with_pointer(spark, source_dir, target_dir, content):
    """A copy of a feed folder whose pointer lists only ``content``'s deliveries."""
    from datetime import datetime

    for t in ("consumer_feed", "product_fields", "landing_log"):
        spark.read.parquet(f"{source_dir}/{t}.parquet").write.mode("overwrite").parquet(f"{target_dir}/{t}.parquet")
    log = spark.read.parquet(f"{source_dir}/pointer_log.parquet").orderBy("version_no").collect()
    rows = [(r.version_no, r.written_at, r.content) for r in log]
    rows.append((rows[-1][0] + 1, datetime(2024, 7, 1), content))
    spark.createDataFrame(rows, "version_no bigint, written_at timestamp, content string").write.mode(
        "overwrite"
    ).parquet(f"{target_dir}/pointer_log.parquet")


def test_incremental_merges_equal_full_recompute(spark, sf001, scratch):
    listed = list(FeedTables(spark, sf001).pointer.listed)
    early, full = scratch + "/early", scratch + "/full"
    _tables_with_pointer(spark, sf001, early, "\n".join(listed[:3]) + "\n")
    _tables_with_pointer(spark, sf001, full, "\n".join(listed) + "\n")

    def scd2(tables_dir, state):
        df = history.individual_scd2_history(spark, tables_dir, state_root=state)
        return sorted(tuple(str(x) for x in r) for r in df.drop("valid_from", "valid_to").collect())

    def current(tables_dir, state):
        df = history.merge_individual_current(spark, tables_dir, state_root=state)
        return sorted((r.ACXIOM_INDIV_DTL_KEY, r.delivery_id) for r in df.collect())

    # Merge the first three deliveries, then the rest into the same state ...
    scd2(early, scratch + "/s-inc")
    incremental = scd2(full, scratch + "/s-inc")
    current(early, scratch + "/m-inc")
    incremental_current = current(full, scratch + "/m-inc")
    # ... and compare with merging everything at once.
    assert incremental == scd2(full, scratch + "/s-all")
    assert incremental_current == current(full, scratch + "/m-all")


def test_household_current_brute_force(spark, sf001, scratch):
    state = scratch + "/merge"
    merged = history.merge_individual_current(spark, sf001, state_root=state).toPandas()
    listed = list(FeedTables(spark, sf001).pointer.listed)
    merged["hh"] = merged.ADDR_LNK_KEY.map(norm_key)
    merged = merged[merged.hh.notna() & (merged.hh != "0000000000000000")]
    got = {r.household: r for r in history.household_current(spark, sf001, state_root=state).collect()}
    assert set(got) == set(merged.hh)
    for hh, g in merged.groupby("hh"):
        g = g.assign(pos=g.delivery_id.map(listed.index)).sort_values(["pos", "ACXIOM_INDIV_DTL_KEY"], ascending=[False, True])
        pick = g.iloc[0]
        r = got[hh]
        assert r.members == len(g)
        assert r.delivery_id == pick.delivery_id
        assert (r.CITY_NM, r.ST_CD) == (
            None if pd.isna(pick.CITY_NM) else pick.CITY_NM,
            None if pd.isna(pick.ST_CD) else pick.ST_CD,
        )


def test_profile_sets_tell_where_a_value_is_missing(spark):
    from pyspark.sql import functions as F

    from feedmart.plans.history import profile_sets

    rows = spark.createDataFrame([("k", "d1", 1, None), ("k", "d2", None, 1)], "k string, delivery_id string, a int, b int")
    signatures = profile_sets(rows, "k", F.struct("a", "b")).select("_sig").collect()
    assert signatures[0] != signatures[1]


def test_a_run_keeps_the_items_that_it_started_with(spark, scratch):
    from datetime import datetime

    from feedmart.operators.state import Ledger, ResumableRun

    first, later = datetime(2024, 1, 1), datetime(2024, 1, 2)
    run = ResumableRun(Ledger(spark, scratch), ["a", "b"], None, first)
    run.commit("a")
    assert ResumableRun(Ledger(spark, scratch), ["a", "b", "c"], None, later).pending == ["b"]
    run.commit("b")
    new = ResumableRun(Ledger(spark, scratch), ["a", "b", "c"], None, later)
    assert new.pending == ["a", "b", "c"] and new.load_ts == later


def test_component_rounds_send_no_side_to_every_executor(spark):
    from feedmart.operators.components import _spread

    links = spark.createDataFrame([("a", "x"), ("b", "x")], "m string, g string")
    labels = spark.createDataFrame([("a", "a"), ("b", "b")], "m string, label string")
    spread = _spread(links, labels)
    assert "Broadcast" not in spread._jdf.queryExecution().toString()
    assert sorted(map(tuple, spread.collect())) == [("a", "a", False), ("b", "a", True)]
