"""Counts of the current delivery by geography, age and household.

All of these are group-bys whose aggregates combine map-side, so a hot group (one state
or one shared address holding a large share of rows) is reduced inside each task before
the shuffle and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.convert import convert
from feedmart.functions.keys import consumer_key, household, normalise_city, normalise_state
from feedmart.functions.sql import CONSUMER_KEY_SQL as _K
from feedmart.functions.sql import HOUSEHOLD_SQL as _HH
from feedmart.functions.sql import STATE_SQL as _ST
from feedmart.operators.shape import ADDRESS_LINK, CONSUMER_LINK, col
from feedmart.sources.pointer import POINTER_SQL_CTES as _CTES
from feedmart.sources.tables import FeedTables

STATE_COLUMN = "INPUT_STATE_3038"
CITY_COLUMN = "INPUT_CITY_3040"
BIRTH_YEAR_COLUMN = "IBE8623_01"
# Area per-capita income of the consumer's census area.
INCOME_COLUMN = "miACS_19_001"
# Birth years outside this range are treated as unknown.
BIRTH_YEAR_RANGE = (1900, 2024)


def consumers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct consumers per state; a null state forms its own row."""
    rows = FeedTables(spark, tables_dir).current_rows()
    return (
        rows.select(
            normalise_state(col(STATE_COLUMN)).alias("state"),
            consumer_key(col(CONSUMER_LINK)).alias("key"),
        )
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("key").alias("consumers"))
    )


def top_cities(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` (city, state) pairs by distinct consumers."""
    rows = FeedTables(spark, tables_dir).current_rows()
    counted = (
        rows.select(
            normalise_city(col(CITY_COLUMN)).alias("city"),
            F.upper(F.trim(col(STATE_COLUMN))).alias("state"),
            consumer_key(col(CONSUMER_LINK)).alias("key"),
        )
        .where(F.col("city").isNotNull() & F.col("key").isNotNull())
        .groupBy("city", "state")
        .agg(F.countDistinct("key").alias("consumers"))
    )
    order = [F.col("consumers").desc(), F.col("city"), F.col("state").asc_nulls_first()]
    best = counted.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "city", "state", "consumers")


def birth_decade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per birth decade; unknown or implausible years form the null decade."""
    rows = FeedTables(spark, tables_dir).current_rows()
    year = convert(col(BIRTH_YEAR_COLUMN), "smallint").cast("int")
    low, high = BIRTH_YEAR_RANGE
    decade = F.when(year.between(low, high), (F.floor(year / 10) * 10).cast("int"))
    return rows.select(decade.alias("birth_decade")).groupBy("birth_decade").agg(
        F.count(F.lit(1)).alias("rows")
    )


def household_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households by number of distinct consumers (0 when none of its rows has a key)."""
    rows = FeedTables(spark, tables_dir).current_rows()
    sizes = (
        rows.select(
            household(col(ADDRESS_LINK)).alias("household"),
            consumer_key(col(CONSUMER_LINK)).alias("key"),
        )
        .where(F.col("household").isNotNull())
        .groupBy("household")
        .agg(F.countDistinct("key").alias("household_size"))
    )
    return sizes.groupBy("household_size").agg(F.count(F.lit(1)).alias("households"))


def hot_address_links(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` raw address links by rows over all deliveries, with their share of rows."""
    feed = FeedTables(spark, tables_dir).feed
    link = col(ADDRESS_LINK)
    per_link = feed.groupBy(link.alias("address_link")).agg(F.count(F.lit(1)).alias("rows"))
    total = feed.count()
    order = [F.col("rows").desc(), F.col("address_link")]
    best = per_link.where(F.col("address_link").isNotNull()).orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    share = (F.col("rows") / F.lit(total)).cast("double") if total else F.lit(None).cast("double")
    return ranked.select("rank", "address_link", "rows", share.alias("share"))


def income_quantiles_by_state_approx(
    spark: SparkSession, tables_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of area per-capita income per state.

    ``percentile_approx`` keeps a mergeable sketch per state and task, so a state holding
    a large share of rows costs no more shuffle than a small one. The rank error is at
    most 1/``accuracy`` of the state's count.
    """
    rows = FeedTables(spark, tables_dir).current_rows()
    incomes = rows.select(
        normalise_state(col(STATE_COLUMN)).alias("state"),
        convert(col(INCOME_COLUMN), "int").alias("income"),
    ).where(F.col("state").isNotNull() & F.col("income").isNotNull())
    q = F.percentile_approx("income", [0.5, 0.9], accuracy)
    per_state = incomes.groupBy("state").agg(
        F.count(F.lit(1)).alias("with_income"), q.alias("q")
    )
    return per_state.select(
        "state",
        "with_income",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )


# Cross-check SQL (DuckDB, tables as views under their names) of the reports above.

CONSUMERS_BY_STATE_SQL = f"""WITH {_CTES}
SELECT {_ST} AS state, count(*) AS rows, count(DISTINCT {_K}) AS consumers FROM cur GROUP BY 1"""

TOP_CITIES_SQL = f"""WITH {_CTES},
c AS (
    SELECT nullif(trim(regexp_replace(upper(trim(INPUT_CITY_3040)), '\\s+', ' ', 'g')), '') AS city,
           upper(trim(INPUT_STATE_3038)) AS state, {_K} AS k
    FROM cur
),
g AS (SELECT city, state, count(DISTINCT k) AS consumers FROM c WHERE city IS NOT NULL AND k IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY consumers DESC, city, state NULLS FIRST) AS INTEGER) AS rank, city, state, consumers
FROM g QUALIFY rank <= 20"""

BIRTH_DECADE_DISTRIBUTION_SQL = f"""WITH {_CTES},
y AS (SELECT CASE WHEN regexp_matches(trim(IBE8623_01), '^[+-]?[0-9]+$') THEN try_cast(trim(IBE8623_01) AS SMALLINT) END AS y FROM cur)
SELECT CASE WHEN y BETWEEN 1900 AND 2024 THEN CAST(floor(y / 10) * 10 AS INTEGER) END AS birth_decade, count(*) AS rows
FROM y GROUP BY 1"""

HOUSEHOLD_SIZE_DISTRIBUTION_SQL = f"""WITH {_CTES},
h AS (SELECT {_HH} AS hh, count(DISTINCT {_K}) AS household_size FROM cur WHERE {_HH} IS NOT NULL GROUP BY 1)
SELECT household_size, count(*) AS households FROM h GROUP BY 1"""

HOT_ADDRESS_LINKS_SQL = """WITH t AS (SELECT count(*) AS n FROM consumer_feed),
g AS (
    SELECT INPUT_ABILITEC_ADDRESS_LINK_16BYTE AS address_link, count(*) AS rows
    FROM consumer_feed WHERE INPUT_ABILITEC_ADDRESS_LINK_16BYTE IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, address_link) AS INTEGER) AS rank, address_link, rows,
       rows / (SELECT n FROM t) AS share
FROM g QUALIFY rank <= 10"""
