"""Audience reports over the purchase and interest indicators of the feed.

Indicators are the ``tinyint`` fields of the household purchases and household interests
products; a consumer record "has" an indicator when its converted value is 1. Reports that
measure every indicator aggregate all of them in one pass and unpivot the small result,
so the scan is read once and only one row per group and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.convert import convert, convert_sql
from feedmart.functions.keys import consumer_key, household, normalise_state
from feedmart.operators.cooccurrence import pair_counts
from feedmart.operators.dictionary import INTERESTS, PURCHASES, Field
from feedmart.operators.itemsets import frequent_sets, pack_baskets
from feedmart.operators.reshape import measure_columns, unpivot_structs
from feedmart.functions.sql import CONSUMER_KEY_SQL as _K
from feedmart.functions.sql import HOUSEHOLD_SQL as _HH
from feedmart.functions.sql import STATE_SQL as _ST
from feedmart.functions.sql import TINYINT_VALUE_SQL as _ONE
from feedmart.operators.shape import ADDRESS_LINK, CONSUMER_LINK, col
from feedmart.session import ensure_checkpoint_dir
from feedmart.sources.pointer import POINTER_SQL_CTES as _CTES
from feedmart.sources.tables import DELIVERY_COLUMN, FeedTables

STATE_COLUMN = "INPUT_STATE_3038"


def indicator_fields(tables: FeedTables, product_table: str) -> tuple[Field, ...]:
    return tables.dictionary.get(product_table).fields_of_type("tinyint")


def value(f: Field) -> Column:
    return convert(col(f.source), f.type)


def is_one(f: Field) -> Column:
    return value(f) == F.lit(1)


def _indicator_items(tagged) -> list:
    items = []
    for labels, f in tagged:
        v = convert_sql(f.source, f.type)
        items.append((labels, [f"count(CASE WHEN {v} = 1 THEN 1 END)", f"count({v})"]))
    return items


def _share(ones: str, non_null: str) -> Column:
    return F.when(F.col(non_null) > 0, F.col(ones) / F.col(non_null)).cast("double")


def penetration(rows: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Per field: rows with value 1, rows with a value, and their ratio."""
    items = _indicator_items([([f.target], f) for f in fields])
    long = measure_columns(rows, ["target_column"], items, ["ones", "non_null"])
    return long.select("target_column", "ones", "non_null", _share("ones", "non_null").alias("share"))


def interest_penetration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current-delivery rows carry 1 for each interest indicator."""
    tables = FeedTables(spark, tables_dir)
    return penetration(tables.current_rows(), indicator_fields(tables, INTERESTS))


def purchase_penetration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current-delivery rows carry 1 for each purchase indicator."""
    tables = FeedTables(spark, tables_dir)
    return penetration(tables.current_rows(), indicator_fields(tables, PURCHASES))


def interest_pair_affinity(spark: SparkSession, tables_dir: str, top: int = 50) -> DataFrame:
    """The ``top`` pairs of interests most often both set on one consumer record."""
    tables = FeedTables(spark, tables_dir)
    # Byte order of UTF-8 names equals code point order, which Python's sort uses.
    fields = sorted(indicator_fields(tables, INTERESTS), key=lambda f: f.target)
    names = F.array(*[F.lit(f.target) for f in fields])
    pairs = pair_counts(tables.current_rows(), [is_one(f) for f in fields])
    named = pairs.select(
        F.element_at(names, F.col("i") + 1).alias("first_interest"),
        F.element_at(names, F.col("j") + 1).alias("second_interest"),
        F.col("both").alias("both_rows"),
    )
    order = [F.col("both_rows").desc(), F.col("first_interest"), F.col("second_interest")]
    best = named.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "first_interest", "second_interest", "both_rows")


def interest_long_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per consumer and interest held, with the number of rows holding it."""
    tables = FeedTables(spark, tables_dir)
    fields = indicator_fields(tables, INTERESTS)
    keyed = tables.current_rows().withColumn("_key", consumer_key(col(CONSUMER_LINK)))
    per_key = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(
        *[F.count(F.when(is_one(f), F.lit(1))).alias(f"c{i}") for i, f in enumerate(fields)]
    )
    entries = [
        F.struct(F.lit(f.target).alias("interest"), F.col(f"c{i}").alias("rows"))
        for i, f in enumerate(fields)
    ]
    long = unpivot_structs(per_key.withColumnRenamed("_key", "consumer_key"), ["consumer_key"], entries)
    return long.where(F.col("rows") > 0)


def interest_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct consumers per state holding each interest (audience sizing)."""
    tables = FeedTables(spark, tables_dir)
    fields = indicator_fields(tables, INTERESTS)
    keyed = tables.current_rows().select(
        "*",
        consumer_key(col(CONSUMER_LINK)).alias("_key"),
        normalise_state(col(STATE_COLUMN)).alias("_state"),
    )
    # First one row per (state, consumer), then count consumers per state: both combine map-side.
    per_consumer = keyed.where(F.col("_key").isNotNull()).groupBy("_state", "_key").agg(
        *[F.max(F.when(is_one(f), F.lit(1))).alias(f"h{i}") for i, f in enumerate(fields)]
    )
    per_state = per_consumer.groupBy("_state").agg(
        *[F.count(f"h{i}").alias(f"c{i}") for i in range(len(fields))]
    )
    entries = [
        F.struct(F.lit(f.target).alias("interest"), F.col(f"c{i}").alias("consumers"))
        for i, f in enumerate(fields)
    ]
    long = unpivot_structs(per_state.withColumnRenamed("_state", "state"), ["state"], entries)
    return long.where(F.col("consumers") > 0)


def household_rollup(rows: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Per household and indicator: the largest value among its members' rows."""
    keyed = rows.select(
        "*",
        household(col(ADDRESS_LINK)).alias("_household"),
        consumer_key(col(CONSUMER_LINK)).alias("_key"),
    ).where(F.col("_household").isNotNull())
    # Members are counted apart: a distinct count beside the indicators would group them by
    # household and consumer first, and shuffle them twice.
    members = keyed.groupBy("_household").agg(F.countDistinct("_key").alias("members"))
    per_household = keyed.groupBy("_household").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.max(value(f)).alias(f"v{i}") for i, f in enumerate(fields)],
    ).join(members, "_household")
    entries = [
        F.struct(F.lit(f.target).alias("indicator"), F.col(f"v{i}").alias("value"))
        for i, f in enumerate(fields)
    ]
    long = unpivot_structs(
        per_household.withColumnRenamed("_household", "household"),
        ["household", "members", "rows"],
        entries,
    )
    return long.select("household", "indicator", F.col("value").cast("tinyint"), "members", "rows")


def household_purchase_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase indicators rolled up from consumers to households."""
    tables = FeedTables(spark, tables_dir)
    return household_rollup(tables.current_rows(), indicator_fields(tables, PURCHASES))


def household_interest_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest indicators rolled up from consumers to households."""
    tables = FeedTables(spark, tables_dir)
    return household_rollup(tables.current_rows(), indicator_fields(tables, INTERESTS))


def indicator_share_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of ones per purchase and interest indicator: previous vs current listed delivery."""
    tables = FeedTables(spark, tables_dir)
    old, new = tables.pointer.previous_and_last
    tagged = [(PURCHASES, f) for f in indicator_fields(tables, PURCHASES)]
    tagged += [(INTERESTS, f) for f in indicator_fields(tables, INTERESTS)]
    rows = tables.feed.where(F.col(DELIVERY_COLUMN).isin(old, new))
    items = _indicator_items([([t, f.target], f) for t, f in tagged])
    counted = measure_columns(
        rows, ["product_table", "target_column"], items, ["ones", "non_null"], group_by=[DELIVERY_COLUMN]
    )
    long = counted.withColumn("share", _share("ones", "non_null"))
    both = long.groupBy("product_table", "target_column").agg(
        F.max(F.when(F.col(DELIVERY_COLUMN) == F.lit(old), F.col("share"))).alias("old_share"),
        F.max(F.when(F.col(DELIVERY_COLUMN) == F.lit(new), F.col("share"))).alias("new_share"),
    )
    # Indicators of a delivery without rows still get a row, with null shares.
    keys = (
        tables.product_fields.where(
            F.col("product_table").isin(PURCHASES, INTERESTS)
            & (F.lower(F.trim("target_type")) == F.lit("tinyint"))
        )
        .select("product_table", "target_column")
        .distinct()
    )
    out = keys.join(F.broadcast(both), ["product_table", "target_column"], "left")
    return out.select(
        "product_table",
        "target_column",
        "old_share",
        "new_share",
        (F.col("new_share") - F.col("old_share")).alias("change"),
    )


# Consumers that must hold a group of interests together: this share of all, and at least so many.
GROUP_SHARE, GROUP_CONSUMERS = 0.05, 5


def interest_groups(spark: SparkSession, tables_dir: str, least: int = 3) -> DataFrame:
    """Every set of three or more interests that many consumers of the current delivery share."""
    tables = FeedTables(spark, tables_dir)
    fields = indicator_fields(tables, INTERESTS)
    key = consumer_key(col(CONSUMER_LINK)).alias("consumer_key")
    flags = [F.coalesce(F.max(is_one(f)), F.lit(False)).alias(f"i{i}") for i, f in enumerate(fields)]
    held = tables.current_rows().where(key.isNotNull()).groupBy(key).agg(*flags)
    ensure_checkpoint_dir(spark)
    blocks = pack_baskets(held.drop("consumer_key")).checkpoint()
    total = blocks.agg(F.sum("baskets")).first()[0]
    if not total:
        return spark.createDataFrame([], "interests string, size int, consumers long, share double")
    # The search gets a slightly lower limit, free of rounding; the exact limit follows.
    found = frequent_sets(blocks, len(fields), max(GROUP_CONSUMERS, int(GROUP_SHARE * total * (1 - 1e-9))))
    share = F.col("n") / total
    enough = (F.size("items") >= least) & (share >= GROUP_SHARE)
    names = F.array(*[F.lit(f.target) for f in fields])
    interests = F.array_sort(F.transform("items", lambda i: F.element_at(names, i + 1)))
    return found.where(enough).select(
        F.array_join(interests, ",").alias("interests"), F.size("items").alias("size"), F.col("n").alias("consumers"), share.alias("share")
    )


# Cross-check SQL (DuckDB, tables as views under their names) of the reports above.


def _penetration_sql(product_table: str) -> str:
    return f"""WITH {_CTES},
f AS (SELECT DISTINCT source_column, target_column FROM product_fields
      WHERE product_table = '{product_table}' AND target_type = 'tinyint'),
u AS (FROM (SELECT * EXCLUDE (delivery_id) FROM cur) UNPIVOT INCLUDE NULLS (raw FOR source_column IN (COLUMNS(*)))),
v AS (SELECT f.target_column, {_ONE} AS v FROM f LEFT JOIN u USING (source_column))
SELECT target_column, count(*) FILTER (WHERE v = 1) AS ones, count(v) AS non_null,
       count(*) FILTER (WHERE v = 1) / nullif(count(v), 0) AS share
FROM v GROUP BY 1"""


INTEREST_PENETRATION_SQL = _penetration_sql(INTERESTS)
PURCHASE_PENETRATION_SQL = _penetration_sql(PURCHASES)

INTEREST_LONG_FORMAT_SQL = f"""WITH {_CTES},
f AS (SELECT DISTINCT source_column, target_column FROM product_fields
      WHERE product_table = '{INTERESTS}' AND target_type = 'tinyint'),
u AS (FROM (SELECT {_K} AS _k, * EXCLUDE (delivery_id) FROM cur) UNPIVOT INCLUDE NULLS (raw FOR source_column IN (COLUMNS(* EXCLUDE (_k)))))
SELECT _k AS consumer_key, f.target_column AS interest, count(*) AS rows
FROM u JOIN f USING (source_column) WHERE _k IS NOT NULL AND {_ONE} = 1 GROUP BY 1, 2"""

INTEREST_BY_STATE_SQL = f"""WITH {_CTES},
f AS (SELECT DISTINCT source_column, target_column FROM product_fields
      WHERE product_table = '{INTERESTS}' AND target_type = 'tinyint'),
u AS (FROM (SELECT {_K} AS _k, {_ST} AS _state, * EXCLUDE (delivery_id) FROM cur) UNPIVOT INCLUDE NULLS (raw FOR source_column IN (COLUMNS(* EXCLUDE (_k, _state)))))
SELECT _state AS state, f.target_column AS interest, count(DISTINCT _k) AS consumers
FROM u JOIN f USING (source_column) WHERE _k IS NOT NULL AND {_ONE} = 1 GROUP BY 1, 2"""


def _rollup_sql(product_table: str) -> str:
    return f"""WITH {_CTES},
f AS (SELECT DISTINCT source_column, target_column FROM product_fields
      WHERE product_table = '{product_table}' AND target_type = 'tinyint'),
h AS (SELECT {_HH} AS _hh, {_K} AS _k, * EXCLUDE (delivery_id) FROM cur WHERE {_HH} IS NOT NULL),
m AS (SELECT _hh, count(DISTINCT _k) AS members, count(*) AS rows FROM h GROUP BY 1),
u AS (FROM (SELECT * EXCLUDE (_k) FROM h) UNPIVOT INCLUDE NULLS (raw FOR source_column IN (COLUMNS(* EXCLUDE (_hh)))))
SELECT u._hh AS household, f.target_column AS indicator, max({_ONE}) AS value, m.members, m.rows
FROM u JOIN f USING (source_column) JOIN m USING (_hh)
GROUP BY u._hh, f.target_column, m.members, m.rows"""


HOUSEHOLD_PURCHASE_ROLLUP_SQL = _rollup_sql(PURCHASES)
HOUSEHOLD_INTEREST_ROLLUP_SQL = _rollup_sql(INTERESTS)

INDICATOR_SHARE_DRIFT_SQL = f"""WITH {_CTES},
n AS (SELECT max(position) AS n FROM listed),
od AS (SELECT delivery_id FROM listed WHERE position = (SELECT n - 1 FROM n)),
nd AS (SELECT delivery_id FROM listed WHERE position = (SELECT n FROM n)),
f AS (SELECT DISTINCT product_table, source_column, target_column FROM product_fields
      WHERE product_table IN ('{PURCHASES}', '{INTERESTS}') AND target_type = 'tinyint'),
u AS (FROM (SELECT * FROM consumer_feed
        WHERE delivery_id IN (SELECT delivery_id FROM od UNION ALL SELECT delivery_id FROM nd)) UNPIVOT INCLUDE NULLS (raw FOR source_column IN (COLUMNS(* EXCLUDE (delivery_id))))),
s AS (SELECT u.delivery_id, f.product_table, f.target_column,
             count(*) FILTER (WHERE {_ONE} = 1) / nullif(count({_ONE}), 0) AS share
      FROM u JOIN f USING (source_column) GROUP BY ALL)
SELECT f.product_table, f.target_column, o.share AS old_share, w.share AS new_share, w.share - o.share AS change
FROM f
LEFT JOIN s o ON o.product_table = f.product_table AND o.target_column = f.target_column
           AND o.delivery_id = (SELECT delivery_id FROM od)
LEFT JOIN s w ON w.product_table = f.product_table AND w.target_column = f.target_column
           AND w.delivery_id = (SELECT delivery_id FROM nd)"""

INTEREST_PAIR_AFFINITY_SQL = f"""WITH {_CTES},
f AS (SELECT DISTINCT source_column, target_column FROM product_fields
      WHERE product_table = '{INTERESTS}' AND target_type = 'tinyint'),
r AS (SELECT row_number() OVER () AS _row, * EXCLUDE (delivery_id) FROM cur),
u AS (FROM r UNPIVOT INCLUDE NULLS (raw FOR source_column IN (COLUMNS(* EXCLUDE (_row))))),
h AS (SELECT u._row, f.target_column FROM u JOIN f USING (source_column) WHERE {_ONE} = 1),
held AS (SELECT a.target_column AS first_interest, b.target_column AS second_interest, count(*) AS both_rows
         FROM h a JOIN h b ON a._row = b._row AND a.target_column < b.target_column GROUP BY 1, 2),
pairs AS (SELECT a.target_column AS first_interest, b.target_column AS second_interest
          FROM f a JOIN f b ON a.target_column < b.target_column)
SELECT CAST(row_number() OVER (ORDER BY coalesce(both_rows, 0) DESC, first_interest, second_interest) AS INTEGER) AS rank,
       first_interest, second_interest, coalesce(both_rows, 0) AS both_rows
FROM pairs LEFT JOIN held USING (first_interest, second_interest)
QUALIFY rank <= 50"""
