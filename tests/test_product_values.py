"""Which feed column ends up in which product column, and with what value.

The feed here is made up for the test: three rows of digits that together spell each source
column's number, so every output column shows where it came from. Digits fit all declared types.
"""

import os
import uuid
from datetime import datetime, timezone

import pytest

from feedmart.operators.shape import ADDRESS_LINK, CONSUMER_LINK, HEADER_COLUMNS
from feedmart.plans import publish, steps
from feedmart.session import work_root

ROWS = 3
LOAD_TS = datetime(2024, 5, 1, 8, 30, tzinfo=timezone.utc)

# First, last and oddly named columns of each product, with their sources.
SOURCES = {
    steps.product_population: {
        "POPTN_DNSTY_CD": "IBE1273_01",
        "TOTL_POPTN_NON_HISP_AIAN__ALONE_PCT": "miACS_03_009",
        "TOTL_POPTN_PPL_CNT": "miACS_00_001",
        "EMPLY_POPTN_16_PLUS_WHSL_TRADE_PCT": "miACS_24_005",
    },
    steps.product_household_purchases: {
        "CTGRY_MEN_APRL_PURCHS_IN_LAST_24_MTHS_IND": "IBE6136",
        "CHCLT_CANDY_PURCHS_IN_LAST_24_MTHS_IND": "IBE6262",
        "COOKIE_BRWN_PURCHS_IN_LAST_24_MTHS_IND": "IBE6262",
        "VGTBLS_FRT_HERBS__SDS_FOR_GARDN_PURCHS_IN_LAST_24_MTHS_IND": "IBE6391",
        "COLLATRL_RESPDR_VIA_MAIL_IND": "IBE8620",
    },
    steps.product_household_interests: {
        "HSHLD_INT_CURR_AFFR_OR_PLTCL_IND": "IBE7724",
        "HSHLD_EVENT_INT_SCBA DVNG_IND": "IBE7807",
        "HSHLD_EVENT_INT_SNW SKNG_IND": "IBE7812",
        "HSHLD_INT_FINANC_INVEST_IND": "IBE7795",
    },
    steps.product_household_percentages: {
        "HSHLD_FEM_PCT": "miACS_11_002",
        "HSHLD_MLE_PCT": "miACS_11_001",
        "HSHLD_NO_VEH_PCT": "miACS_08_026",
    },
    steps.product_age: {
        "ADULT_AGE_RNG_PRES_BTWN_18_24_MALE_IND": "IBE8600_01",
        "ADULT_AGE_RNG_PRES_BTWN_18_24_FEM_IND": "IBE8600_02",
        "HSHLD_AGE_OVR_1_VEH_PCT": "miACS_08_028",
    },
    steps.product_individual: {
        "FRST_NM": "INPUT_FIRST_NAME_3131",
        "BRTH_DAY_INDIV_NUM": "IBE8623_03",
        "INFER_RANK_IN_HSHLD": "IBE2526",
    },
}


@pytest.fixture(scope="module")
def digits(spark, sf0001):
    """A feed folder whose one delivery holds the digit rows, and its source columns in order."""
    folder = f"{work_root(spark)}/feedmart-tests/{uuid.uuid4().hex}"
    names = [c for c in spark.read.parquet(f"{sf0001}/consumer_feed.parquet").columns if c != "delivery_id"]
    sources = [c for c in names if c not in (CONSUMER_LINK, ADDRESS_LINK)]
    place = {c: f"{i:03d}" for i, c in enumerate(sources)}
    rows = [
        tuple({CONSUMER_LINK: f"C{r}", ADDRESS_LINK: f"A{r}"}.get(c) or place[c][r] for c in names) + ("batch",)
        for r in range(ROWS)
    ]
    schema = ", ".join(f"`{c}` string" for c in [*names, "delivery_id"])
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/consumer_feed.parquet")
    spark.createDataFrame([(1, LOAD_TS, "batch\n")], "version_no long, written_at timestamp, content string").write.parquet(
        f"{folder}/pointer_log.parquet"
    )
    spark.read.parquet(f"{sf0001}/product_fields.parquet").write.parquet(f"{folder}/product_fields.parquet")
    return folder, sources


def spelled(rows, position: int, sources: list[str]) -> str:
    """The source column that an output column's digits spell."""
    return sources[int("".join(str(int(row[position])) for row in rows))]


@pytest.mark.parametrize("job", list(SOURCES), ids=lambda job: job.__doc__.split()[1])
def test_every_column_holds_its_source(spark, digits, job):
    folder, sources = digits
    df = job(spark, folder)
    rows = sorted(df.collect(), key=lambda row: row[0])
    assert [tuple(row[:1]) + tuple(row[2:7]) for row in rows] == [
        (f"C{r}", "ACXIOM", "ACXIOM", f"A{r}", f"A{r}", "Y") for r in range(ROWS)
    ]
    found = {name: spelled(rows, i, sources) for i, name in enumerate(df.columns) if i >= 7}
    assert found | SOURCES[job] == found
    table = df.columns[0].removesuffix("_KEY")
    fields = spark.read.parquet(f"{folder}/product_fields.parquet").where(f"product_table = '{table}'")
    listed = fields.select("position", "source_column", "target_column").distinct().orderBy("position").collect()
    assert list(found.items()) == [(f.target_column, f.source_column) for f in listed]


def test_projection_keeps_sources_and_renaming_only_names(spark, digits):
    folder, _ = digits
    projected, renamed = steps.project_columns(spark, folder), steps.rename_columns(spark, folder)
    rows = projected.collect()
    assert sorted(map(tuple, renamed.collect())) == sorted(map(tuple, rows))
    product = steps.product_individual(spark, folder)
    assert renamed.columns == product.columns[7:]
    assert sorted(map(tuple, product.select(*renamed.columns).collect())) == sorted(map(tuple, rows))
    assert projected.columns[:2] == ["INPUT_FIRST_NAME_3131", "INPUT_MIDDLE_INITIAL_3131"]
    assert renamed.columns[:2] == ["FRST_NM", "MID_INIT_NM"]


@pytest.mark.parametrize("job", [steps.add_load_timestamp, steps.cast_timestamp])
def test_one_load_time_between_start_and_end(spark, digits, job):
    before = datetime.now()
    df = job(spark, digits[0])
    rows = df.collect()
    assert dict(df.dtypes)["CRET_TS"] == "timestamp"
    assert len({row["CRET_TS"] for row in rows}) == 1 and before <= rows[0]["CRET_TS"] <= datetime.now()
    assert sorted(row[CONSUMER_LINK] for row in rows) == ["C0", "C1", "C2"]


def test_strict_publish_of_a_clean_delivery(spark, digits, scratch):
    rows = publish.publish_product(spark, digits[0], scratch, "individual", strict=True)
    assert rows.count() == ROWS
    assert spark.read.csv(f"{scratch}/ACXIOM_INDIV_DTL", sep="|").count() == ROWS


def test_publish_from_a_raw_zone(spark, digits, scratch):
    folder, sources = digits
    zone = f"{scratch}/zone"
    feed = spark.read.parquet(f"{folder}/consumer_feed.parquet").drop("delivery_id")
    feed.selectExpr("*", f"concat('H', {CONSUMER_LINK}) AS household").write.parquet(f"{zone}/20240501")
    feed.limit(1).write.parquet(f"{zone}/20240601")
    with open(os.path.join(zone.removeprefix("file:"), "notification.txt"), "w", encoding="utf-8") as pointer:
        pointer.write("20240601\n20240501\n")
    publish.publish_product(
        spark, folder, f"{scratch}/products", "household_purchases", load_ts=LOAD_TS, raw_zone=zone,
        household_link="household", sources={"COOKIE_BRWN_PURCHS_IN_LAST_24_MTHS_IND": "IBE6136"},
    )
    product = publish.FeedTables(spark, folder).dictionary.get("household_purchases")
    written = publish.read_product(spark, f"{scratch}/products", product)
    rows = sorted(written.collect(), key=lambda row: row[0])
    assert written.columns[1:7] == list(HEADER_COLUMNS)
    assert [(row["ADDR_LNK_KEY"], row["HSHLD_LNK_KEY"]) for row in rows] == [("A0", "HC0"), ("A1", "HC1"), ("A2", "HC2")]
    place = written.columns.index
    assert spelled(rows, place("COOKIE_BRWN_PURCHS_IN_LAST_24_MTHS_IND"), sources) == "IBE6136"
    assert spelled(rows, place("CHCLT_CANDY_PURCHS_IN_LAST_24_MTHS_IND"), sources) == "IBE6262"
    with pytest.raises(ValueError, match="no_such_link"):
        publish.publish_product(
            spark, folder, f"{scratch}/products", "age", raw_zone=zone, household_link="no_such_link"
        )
