"""Publishing products: layout, values, wire format, checks before writing, resumption."""

import glob
import os
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedmart.operators.dictionary import INDIVIDUAL
from feedmart.operators.state import Ledger
from feedmart.plans import publish
from feedmart.sources.tables import FeedTables

WIDTHS = {
    "ACXIOM_POPTN_DTL": 205,
    "ACXIOM_HSHLD_PURCHS_DTL": 187,
    "ACXIOM_HSHLD_INT_DTL": 116,
    "ACXIOM_HSHLD_PCT_DTL": 98,
    "ACXIOM_AGE_DTL": 168,
    "ACXIOM_INDIV_DTL": 46,
}
HEADER = ["ACXIOM_INDIV_DTL_KEY", "CRET_TS", "CHNL_CD", "CHNL_SRC_CD", "ADDR_LNK_KEY", "HSHLD_LNK_KEY", "CURR_RCD_IND"]


def raw_feed(tables_dir):
    return pd.read_parquet(f"{tables_dir}/consumer_feed.parquet")


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_dictionary_widths(spark, sf001):
    d = FeedTables(spark, sf001).dictionary
    assert {p.table: p.width for p in d} == WIDTHS
    repeated = [
        src for p in d for src in p.sources if sum(f.source == src for f in p.fields) > 1
    ]
    assert repeated == ["IBE6262"]
    for p in d:
        assert len({f.target for f in p.fields}) == len(p.fields)


def test_unknown_product_lists_valid_names(spark, sf001):
    with pytest.raises(ValueError, match="valid products: ACXIOM_AGE_DTL"):
        FeedTables(spark, sf001).dictionary.get("ACXIOM_NOPE")


def test_publish_individual_rows(spark, sf001, scratch):
    df = publish.publish_individual(spark, sf001, product_root=scratch)
    assert df.columns[:7] == HEADER
    assert len(df.columns) == 46
    types = dict(df.dtypes)
    assert types["POSTL_CD"] == "tinyint" and types["POSTL_EXT_CD"] == "smallint"
    assert types["TOTL_MTHD_OF_PAYMT_AMEX_CARD_CNT"] == "int" and types["CRET_TS"] == "timestamp"
    raw = raw_feed(sf001)
    cur = raw[raw.delivery_id == "20240420_restate"]
    rows = df.collect()
    assert len(rows) == len(cur)
    assert {r["CRET_TS"] for r in rows}.__len__() == 1
    assert {r["CHNL_CD"] for r in rows} == {"ACXIOM"} and {r["CURR_RCD_IND"] for r in rows} == {"Y"}
    got_keys = sorted((r["ACXIOM_INDIV_DTL_KEY"] or "~") for r in rows)
    want_keys = sorted((k if k is not None else "~") for k in cur.INPUT_ABILITEC_CONSUMER_LINK_16BYTE)
    assert got_keys == want_keys
    got_links = sorted((r["ADDR_LNK_KEY"] or "~", r["HSHLD_LNK_KEY"] or "~") for r in rows)
    want_links = sorted((a or "~", a or "~") for a in cur.INPUT_ABILITEC_ADDRESS_LINK_16BYTE)
    assert got_links == want_links
    # Hand-written mappings: first, last and the text-typed ones of the individual product.
    pairs = {
        "FRST_NM": "INPUT_FIRST_NAME_3131",
        "ST_CD": "INPUT_STATE_3038",
        "GENDR_CD": "IBE8688",
    }
    for target, source in pairs.items():
        assert sorted(str(r[target]) for r in rows) == sorted(str(v) for v in cur[source])
    years = sorted(r["BRTH_YR_INDIV_NUM"] for r in rows if r["BRTH_YR_INDIV_NUM"] is not None)
    want_years = sorted(
        int(v.strip()) for v in cur.IBE8623_01 if v is not None and v.strip().lstrip("+-").isdigit()
        and -32768 <= int(v.strip()) <= 32767
    )
    assert years == want_years


def test_publish_plan_is_one_projection(spark, sf001):
    tables = FeedTables(spark, sf001)
    product = tables.dictionary.get(INDIVIDUAL)
    df = publish.shape_delivery(tables, product, tables.pointer.current, datetime.now(timezone.utc))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    read = set(scan.requiredSchema().fieldNames())
    expected = {"INPUT_ABILITEC_CONSUMER_LINK_16BYTE", "INPUT_ABILITEC_ADDRESS_LINK_16BYTE", "delivery_id", *product.sources}
    assert read == expected
    assert len(expected) == 42
    assert "delivery_id" in scan.toString() and "PushedFilters: [IsNotNull(delivery_id), EqualTo(delivery_id" in scan.toString()


def test_csv_lines_match_written_files(spark, sf001, scratch):
    lines = sorted(r["line"] for r in publish.individual_csv_lines(spark, sf001).collect())
    publish.publish_product(spark, sf001, scratch, INDIVIDUAL, load_ts=publish.WIRE_CHECK_LOAD_TS)
    written = []
    for part in glob.glob(os.path.join(local(scratch), INDIVIDUAL, "part-*")):
        with open(part, encoding="utf-8") as fh:
            written += fh.read().split("\n")
    written = sorted(w for w in written if w)
    assert lines == written
    assert all("2024-01-01T00:00:00.000Z" in line for line in lines)
    assert any('""' in line for line in lines)


def test_readback_round_trip(spark, sf001, scratch):
    back = publish.readback_individual_snapshot(spark, sf001, product_root=scratch)
    rows = publish.publish_product(spark, sf001, scratch + "-2", INDIVIDUAL)
    assert back.count() == rows.count()
    assert back.dtypes == rows.dtypes

    def text_norm(df):
        cols = [c for c in df.columns if c != "CRET_TS"]
        out = df.select(*[F.nullif(F.trim(F.col(c).cast("string")), F.lit("")).alias(c) for c in cols])
        return sorted(tuple(str(x) for x in r) for r in out.collect())

    assert text_norm(back) == text_norm(rows)


def test_strict_refuses_and_keeps_previous_snapshot(spark, sf001, scratch):
    publish.publish_individual(spark, sf001, product_root=scratch)
    folder = os.path.join(local(scratch), INDIVIDUAL)
    before = sorted(os.listdir(folder))
    with pytest.raises(ValueError, match="POSTL_CD"):
        publish.publish_product(spark, sf001, scratch, INDIVIDUAL, strict=True)
    assert sorted(os.listdir(folder)) == before


def test_strict_publishes_the_clean_feed(spark, sf001, scratch):
    rows = publish.publish_individual_strict(spark, sf001, product_root=scratch)
    clean = spark.read.parquet(f"{sf001}/clean_feed.parquet").where("delivery_id = '20240420_restate'")
    assert rows.count() == clean.count() == spark.read.csv(f"{scratch}/{INDIVIDUAL}", sep="|", multiLine=True).count()
    with pytest.raises(ValueError, match="would become null"):
        publish.publish_product(spark, sf001, scratch, INDIVIDUAL, strict=True, feed="clean_feed", delivery_id="20240504_delta")


def test_postal_as_text(spark, sf001, scratch):
    df = publish.publish_individual_postal_as_text(spark, sf001, product_root=scratch)
    types = dict(df.dtypes)
    assert types["POSTL_CD"] == types["POSTL_EXT_CD"] == types["DLVRY_PNT_NUM"] == "string"
    raw = raw_feed(sf001)
    cur = raw[raw.delivery_id == "20240420_restate"]
    assert sorted(str(r["POSTL_CD"]) for r in df.collect()) == sorted(str(v) for v in cur.INPUT_ZIP_CODE_3043)


def test_missing_source_fails_before_writing(spark, sf001, scratch):
    tables_dir = scratch + "/tables"
    feed = spark.read.parquet(f"{sf001}/consumer_feed.parquet").drop("IBE8688")
    feed.write.parquet(f"{tables_dir}/consumer_feed.parquet")
    for t in ("pointer_log", "product_fields", "landing_log"):
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{tables_dir}/{t}.parquet")
    root = scratch + "/products"
    with pytest.raises(ValueError, match="IBE8688"):
        publish.publish_individual(spark, tables_dir, product_root=root)
    with pytest.raises(ValueError, match="IBE8688"):
        publish.publish_all_products(spark, tables_dir, product_root=root, state_root=scratch + "/state")
    assert not os.path.exists(os.path.join(local(root), INDIVIDUAL))


def test_publish_all_resumes_with_same_delivery_and_load_time(spark, sf001, scratch):
    state = scratch + "/state"
    root = scratch + "/products"
    ledger = Ledger(spark, state + "/ledger")
    stamp = datetime(2024, 6, 1, 12, 0, tzinfo=timezone.utc)
    # A run that stopped after committing two products.
    ledger.append(run_id="r1", kind="start", delivery_id="20240504_delta", load_ts=stamp)
    for t in ("ACXIOM_POPTN_DTL", "ACXIOM_HSHLD_PURCHS_DTL"):
        ledger.append(run_id="r1", kind="commit", item=t, delivery_id="20240504_delta", load_ts=stamp)
    out = publish.publish_all_products(spark, sf001, product_root=root, state_root=state)
    rows = out.collect()
    assert {r["delivery_id"] for r in rows} == {"20240504_delta"}
    assert {r["load_ts"].replace(tzinfo=None) for r in rows} == {datetime(2024, 6, 1, 12, 0)}
    assert {r["product_table"]: r["columns_written"] for r in rows} == WIDTHS
    assert {r["rows_written"] for r in rows} == {120}
    written = sorted(os.listdir(local(root)))
    assert "ACXIOM_POPTN_DTL" not in written and "ACXIOM_INDIV_DTL" in written
    # A finished run is followed by a fresh one from the current delivery.
    again = publish.publish_all_products(spark, sf001, product_root=root, state_root=state).collect()
    assert {r["delivery_id"] for r in again} == {"20240420_restate"}
    assert len({r["load_ts"] for r in again}) == 1


def test_backfill_one_folder_per_listed_delivery(spark, sf001, scratch):
    root = scratch + "/products"
    state = scratch + "/state"
    df = publish.backfill_individual_by_delivery(spark, sf001, product_root=root, state_root=state)
    listed = FeedTables(spark, sf001).pointer.listed
    folders = sorted(os.listdir(os.path.join(local(root), INDIVIDUAL)))
    assert folders == sorted(f"delivery_id={d}" for d in listed)
    raw = raw_feed(sf001)
    assert df.count() == int(raw.delivery_id.isin(listed).sum())
    assert len({r[0] for r in df.select("CRET_TS").distinct().collect()}) == 1


def test_quarantine_accounts_for_every_row(spark, sf001, scratch):
    q = publish.quarantine_unkeyed_rows(spark, sf001, product_root=scratch)
    raw = raw_feed(sf001)
    cur = raw[raw.delivery_id == "20240420_restate"]
    link = cur.INPUT_ABILITEC_CONSUMER_LINK_16BYTE
    missing = link.isna() | (link.fillna("").str.strip() == "")
    keyed = cur[~missing]
    dup = int(keyed.astype(str).where(keyed.notna(), "\0null").duplicated().sum())
    reasons = {r["reason"]: r["count"] for r in q.groupBy("reason").count().collect()}
    assert reasons.get("missing_key", 0) == int(missing.sum())
    assert reasons.get("duplicate_row", 0) == dup
    clean = spark.read.csv(os.path.join(scratch, INDIVIDUAL), sep="|", multiLine=True).count()
    assert clean + q.count() == len(cur)


def test_repeat_copies_spreads_a_hot_group(spark):
    from feedmart.operators.shape import CONSUMER_LINK

    groups = spark.createDataFrame(
        [("HOT", "x", 250_000), ("COLD", "y", 2), ("ONE", "z", 1)],
        f"{CONSUMER_LINK} string, v string, extra bigint",
    )
    out = publish._repeat_copies(groups, [CONSUMER_LINK, "v"], "extra")
    counts = {r[0]: r[1] for r in out.groupBy(CONSUMER_LINK).count().collect()}
    assert counts == {"HOT": 250_000, "COLD": 2, "ONE": 1}
    per_task = out.where(out[CONSUMER_LINK] == "HOT").rdd.glom().map(len).collect()
    assert max(per_task) < 250_000 and sum(1 for n in per_task if n) >= 2


def test_delivery_publisher_publishes_once(spark, sf001, scratch):
    root, state = scratch + "/products", scratch + "/state"
    publish_once = publish.delivery_publisher(spark, sf001, root, state)
    publish_once("20240504_delta")
    folder = os.path.join(local(root), INDIVIDUAL)
    before = {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)}
    publish_once("20240504_delta")
    after = {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)}
    assert before == after
    commits = [e for e in Ledger(spark, state + "/20240504_delta/ledger").entries() if e["kind"] == "commit"]
    assert len(commits) == 6


def test_other_deliveries_are_dropped_before_rows_are_built(spark, sf0001, scratch, monkeypatch):
    plans, write, before = [], publish.write_delimited, spark.conf.get("spark.sql.codegen.maxFields")

    def noted(rows, path):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, path)

    monkeypatch.setattr(publish, "write_delimited", noted)
    publish.publish_all_products(spark, sf0001, product_root=f"{scratch}/products", state_root=f"{scratch}/state")
    assert len(plans) == len(WIDTHS) and all("Batched: true" in plan for plan in plans)
    assert spark.conf.get("spark.sql.codegen.maxFields") == before
