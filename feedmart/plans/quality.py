"""Checks and profiles that guard publishing: dictionaries, schemas, row counts, losses.

Per-column measures are either wide aggregates (one row per group, combined map-side) that
are unpivoted afterwards, or, where equal values can be handled together, an explode into
(column, value) that is reduced map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.convert import is_lost, quote, sql_text
from feedmart.functions.keys import consumer_key, household
from feedmart.operators.dictionary import HEADER_WIDTH
from feedmart.operators.copies import copy_groups, fingerprint
from feedmart.operators.reshape import measure_columns
from feedmart.functions.sql import CONSUMER_KEY_SQL as _K
from feedmart.functions.sql import CONVERTED_IS_NULL_SQL as _CONV_NULL
from feedmart.functions.sql import HOUSEHOLD_SQL as _HH
from feedmart.operators.shape import ADDRESS_LINK, CONSUMER_LINK, col
from feedmart.session import ensure_checkpoint_dir
from feedmart.sources.pointer import POINTER_SQL_CTES as _CTES
from feedmart.sources.tables import DELIVERY_COLUMN, FeedTables

LINK_COLUMNS = (CONSUMER_LINK, ADDRESS_LINK)


def dictionary_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product dictionary: widths, unique targets, position run, repeated sources, odd names."""
    fields = FeedTables(spark, tables_dir).product_fields.dropDuplicates()
    per_source = fields.groupBy("product_table", "source_column").agg(
        F.count(F.lit(1)).alias("uses")
    )
    repeated = per_source.groupBy("product_table").agg(
        F.count(F.when(F.col("uses") > 1, F.lit(1))).alias("repeated_sources")
    )
    odd = F.col("target_column").contains(" ") | F.col("target_column").contains("__")
    per_product = fields.groupBy("product_table").agg(
        F.count(F.lit(1)).alias("fields"),
        F.countDistinct("target_column").alias("distinct_targets"),
        F.countDistinct("position").alias("_positions"),
        F.min("position").alias("_first"),
        F.max("position").alias("_last"),
        F.count(F.when(odd, F.lit(1))).alias("odd_names"),
    )
    start = HEADER_WIDTH + 1
    positions_ok = (
        (F.col("_first") == F.lit(start))
        & (F.col("_positions") == F.col("fields"))
        & (F.col("_last") == F.col("fields") + F.lit(start - 1))
    )
    out = per_product.join(repeated, "product_table")
    return out.select(
        "product_table",
        "fields",
        (F.col("fields") + F.lit(HEADER_WIDTH)).cast("bigint").alias("width"),
        "distinct_targets",
        positions_ok.alias("positions_ok"),
        "repeated_sources",
        "odd_names",
    )


def delivery_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: mapped sources, those missing from the feed, unused feed columns, ready."""
    tables = FeedTables(spark, tables_dir)
    feed_columns = list(tables.feed.columns)
    present = spark.createDataFrame([(c.lower(),) for c in feed_columns], "name string")
    fields = tables.product_fields.select(
        "product_table", F.lower(F.col("source_column")).alias("name")
    ).distinct()
    checked = fields.join(present.withColumn("_present", F.lit(True)), "name", "left")
    per_product = checked.groupBy("product_table").agg(
        F.count(F.lit(1)).alias("mapped_sources"),
        F.count(F.when(F.col("_present").isNull(), F.lit(1))).alias("missing_sources"),
    )
    skip = {c.lower() for c in (*LINK_COLUMNS, DELIVERY_COLUMN)}
    mapped = fields.select("name").distinct()
    unused = (
        present.where(~F.col("name").isin(*skip))
        .join(mapped, "name", "left_anti")
        .agg(F.count(F.lit(1)).alias("unused_feed_columns"))
    )
    links_ok = all(c.lower() in {f.lower() for f in feed_columns} for c in LINK_COLUMNS)
    unused_count = unused.first()[0]
    return per_product.select(
        "product_table",
        "mapped_sources",
        "missing_sources",
        F.lit(unused_count).cast("bigint").alias("unused_feed_columns"),
        ((F.col("missing_sources") == 0) & F.lit(links_ok)).alias("ready"),
    )


def delivery_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: rows, consumers, unkeyed rows, exact duplicate rows, pointer position.

    ``duplicate_rows`` is rows minus distinct rows: the surplus copies of each group of
    rows identical in every column, found by fingerprint first (see ``copy_groups``).
    """
    tables = FeedTables(spark, tables_dir)
    feed = tables.feed
    per_delivery = feed.select(DELIVERY_COLUMN, consumer_key(col(CONSUMER_LINK)).alias("_key")).groupBy(
        DELIVERY_COLUMN
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("_key").alias("consumers"),
        F.count(F.when(F.col("_key").isNull(), F.lit(1))).alias("unkeyed_rows"),
    )
    surplus = copy_groups(feed).groupBy(DELIVERY_COLUMN).agg(F.sum(F.col("_n") - 1).alias("_extra"))
    out = per_delivery.join(surplus, DELIVERY_COLUMN, "left")
    return out.select(
        DELIVERY_COLUMN,
        "rows",
        "consumers",
        "unkeyed_rows",
        F.coalesce(F.col("_extra"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        tables.listed_position().cast("int").alias("pointer_position"),
    )


def cast_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product column: delivered values the declared conversion turns into null."""
    tables = FeedTables(spark, tables_dir)
    tagged = [(p.table, f) for p in tables.dictionary for f in p.fields]
    long = loss_measures(tables.current_rows(), tagged, detail=True)
    share = F.when(F.col("non_null_inputs") > 0, F.col("lost") / F.col("non_null_inputs"))
    return long.withColumn("lost_share", share.cast("double"))


def cast_loss_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed delivery and product column: delivered values lost by conversion.

    Shows in which delivery a too-narrow declared type started (or stopped) losing values.
    """
    tables = FeedTables(spark, tables_dir)
    tagged = [(p.table, f) for p in tables.dictionary for f in p.fields]
    long = loss_measures(tables.listed_rows(), tagged, group_by=[DELIVERY_COLUMN])
    return long.select(
        DELIVERY_COLUMN,
        tables.listed_position().alias("position"),
        "product_table",
        "target_column",
        "non_null_inputs",
        "lost",
    )


def loss_measures(rows: DataFrame, tagged, detail: bool = False, group_by=(), per_pass: int | None = None) -> DataFrame:
    """Per (product, field): non-null inputs and values lost by conversion, over ``rows``.

    Equal values are counted before they are converted, so each is converted once per group
    and not once per row. Text targets lose nothing; of their values only the presence counts.
    ``per_pass`` columns are read at a time; ``rows`` that are costly to read again want all at once.
    """
    keep, types = list(group_by), [f.type.strip().lower() for _, f in tagged]
    inputs = [
        f"CASE WHEN {quote(f.source)} IS NOT NULL THEN '' END" if kind == "string" else quote(f.source)
        for (_, f), kind in zip(tagged, types)
    ]
    values = _column_values(rows, inputs, keep, per_pass or COLUMNS_PER_PASS)
    counted = values.groupBy(*keep, "column_index", "value").agg(F.count(F.lit(1)).alias("n"))
    kind = F.element_at(F.array(*[F.lit(t) for t in types]), F.col("column_index") + 1)
    lost = F.lit(False)
    for t in sorted(set(types) - {"string"}):
        lost = F.when(kind == F.lit(t), is_lost(F.col("value"), t)).otherwise(lost)
    measured = counted.groupBy(*keep, "column_index").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null_inputs"),
        F.sum(F.when(lost, F.col("n"))).alias("lost"),
    )
    labels = ["product_table", "target_column"] + (["source_column", "target_type"] if detail else [])
    fields = [(i, table, f.target) + ((f.source, f.type) if detail else ()) for i, (table, f) in enumerate(tagged)]
    named = rows.sparkSession.createDataFrame(fields, ", ".join(["column_index int", *[f"{name} string" for name in labels]]))
    # Without groups, fields get a row even if there are no rows to measure.
    out = named.join(measured, "column_index", "inner" if keep else "left")
    return out.select(*keep, *labels, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ("non_null_inputs", "lost")])


# Plain or exponent decimal notation, after trimming.
NUMERIC_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def pct_unit_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decimal(3,2) share column: values that look like fractions versus percentages."""
    tables = FeedTables(spark, tables_dir)
    tagged = [
        (p.table, f)
        for p in tables.dictionary
        for f in p.fields
        if f.type == "decimal(3,2)" and f.target.endswith("_PCT")
    ]
    pattern = sql_text(NUMERIC_PATTERN)
    items = []
    for table, f in tagged:
        text = f"trim({quote(f.source)})"
        numeric = f"({text} RLIKE {pattern})"
        number = f"(CASE WHEN {numeric} THEN try_cast({text} AS DOUBLE) END)"
        exprs = [
            f"count(CASE WHEN {number} BETWEEN 0 AND 1 THEN 1 END)",
            f"count(CASE WHEN {number} > 1 AND {number} <= 100 THEN 1 END)",
            f"count(CASE WHEN {numeric} THEN 1 END)",
            f"count(CASE WHEN {quote(f.source)} IS NOT NULL AND NOT {numeric} THEN 1 END)",
        ]
        items.append(([table, f.target], exprs))
    long = measure_columns(
        tables.current_rows(),
        ["product_table", "target_column"],
        items,
        ["fraction_like", "percent_like", "_numeric", "non_numeric"],
    )
    return long.select(
        "product_table",
        "target_column",
        "fraction_like",
        "percent_like",
        (F.col("_numeric") - F.col("fraction_like") - F.col("percent_like")).alias("other_numeric"),
        "non_numeric",
    )


# Columns turned into rows per pass. Spark reads and runs passes of under 100 columns much faster than
# one over hundreds. More passes would only read the files' descriptions and the deliveries more often.
COLUMNS_PER_PASS = 90


def _column_values(rows: DataFrame, columns: list[str], keep: list[str], per_pass: int = COLUMNS_PER_PASS) -> DataFrame:
    """One row per (kept columns, column index, value); ``columns`` are SQL expressions of text.

    The column travels as its small integer index rather than as its name.
    """
    parts = []
    for start in range(0, len(columns), per_pass):
        generator = f"posexplode(array({', '.join(columns[start : start + per_pass])})) AS (place, value)"
        part = rows.selectExpr(*[quote(k) for k in keep], generator)
        parts.append(part.select(*keep, (F.col("place") + start).alias("column_index"), "value"))
    return reduce(DataFrame.union, parts)


def _column_name(columns: list[str]):
    return F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("column_index") + 1)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery and raw column: rows, nulls, blanks, distinct values, longest value.

    The explode into (delivery, column, value) feeds straight into a map-side aggregate, so
    repeated values (most indicator cells) are collapsed inside each task and only the
    distinct values per task cross the shuffle.
    """
    feed = FeedTables(spark, tables_dir).feed
    columns = [c for c in feed.columns if c != DELIVERY_COLUMN]
    values = _column_values(feed, [quote(c) for c in columns], [DELIVERY_COLUMN])
    per_value = values.groupBy(DELIVERY_COLUMN, "column_index", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    blank = F.col("value").isNotNull() & (F.regexp_replace("value", r"\s", "") == F.lit(""))
    per_column = per_value.groupBy(DELIVERY_COLUMN, "column_index").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("bigint").alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )
    return per_column.select(
        DELIVERY_COLUMN,
        _column_name(columns).alias("column_name"),
        "rows",
        "nulls",
        "blanks",
        "distinct_values",
        "max_length",
    )


# Columns whose estimate is below this are counted exactly in a second, cheap pass.
EXACT_BELOW = 200


def column_profile_approx(
    spark: SparkSession, tables_dir: str, relative_error: float = 0.02
) -> DataFrame:
    """Approximate distinct values per raw column over all rows, exact for small counts.

    One pass explodes every cell into (column, value) and aggregates per column: an exact
    non-null count and a HyperLogLog++ sketch, both merged map-side, so only one sketch
    per column and task is shuffled. Columns whose estimate is small are then counted
    exactly; their values collapse map-side to a handful per task, so that pass is cheap.
    """
    feed = FeedTables(spark, tables_dir).feed
    columns = [c for c in feed.columns if c != DELIVERY_COLUMN]
    values = _column_values(feed, [quote(c) for c in columns], []).withColumn("column_name", _column_name(columns))
    estimated = values.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        F.approx_count_distinct("value", relative_error).alias("estimate"),
    )
    # The estimates are read twice (small columns, then the result); keep them once.
    ensure_checkpoint_dir(spark)
    estimated = estimated.checkpoint()
    small = [r["column_name"] for r in estimated.where(F.col("estimate") < EXACT_BELOW).select("column_name").collect()]
    exact = None
    if small:
        exact = (
            _column_values(feed, [quote(c) for c in small], [])
            .withColumn("column_name", _column_name(small))
            .where(F.col("value").isNotNull())
            .distinct()
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("exact"))
        )
    out = estimated if exact is None else estimated.join(exact, "column_name", "left")
    distinct = F.coalesce(F.col("exact"), F.col("estimate")) if exact is not None else F.col("estimate")
    return out.select(
        "column_name", "non_null", F.least(distinct, F.col("non_null")).alias("approx_distinct")
    )


AREA_STAT_PREFIX = "miACS_"


def area_stat_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households whose members carry differing area statistics in the current delivery."""
    tables = FeedTables(spark, tables_dir)
    stats = sorted(
        {f.source for p in tables.dictionary for f in p.fields if f.source.startswith(AREA_STAT_PREFIX)}
    )
    rows = tables.current_rows().select(
        household(col(ADDRESS_LINK)).alias("_household"), *[col(c) for c in stats]
    ).where(F.col("_household").isNotNull())
    # Combinations are told apart by 128 bits of hash, so no statistic itself is shuffled.
    combos = (
        rows.select("_household", *fingerprint([col(c) for c in stats]))
        .groupBy("_household", "_fp1", "_fp2")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_household = combos.groupBy("_household").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_household.where(F.col("variants") > 1).select(
        F.col("_household").alias("household"), "rows", "variants"
    )


# Cross-check SQL (DuckDB, tables as views under their names) of the checks above.

DICTIONARY_CHECK_SQL = """WITH pf AS (SELECT DISTINCT * FROM product_fields),
rs AS (SELECT product_table, count(*) FILTER (WHERE uses > 1) AS repeated_sources
       FROM (SELECT product_table, source_column, count(*) AS uses FROM pf GROUP BY ALL) GROUP BY 1)
SELECT product_table, count(*) AS fields, count(*) + 7 AS width, count(DISTINCT target_column) AS distinct_targets,
       (min(position) = 8 AND count(DISTINCT position) = count(*) AND max(position) = count(*) + 7) AS positions_ok,
       rs.repeated_sources,
       count(*) FILTER (WHERE contains(target_column, ' ') OR contains(target_column, '__')) AS odd_names
FROM pf JOIN rs USING (product_table) GROUP BY product_table, rs.repeated_sources"""

DELIVERY_SCHEMA_CHECK_SQL = """WITH fc AS (
    SELECT lower(column_name) AS name FROM information_schema.columns WHERE table_name = 'consumer_feed'
),
pf AS (SELECT DISTINCT product_table, lower(source_column) AS name FROM product_fields),
m AS (SELECT product_table, count(*) AS mapped_sources,
             count(*) FILTER (WHERE name NOT IN (SELECT name FROM fc)) AS missing_sources
      FROM pf GROUP BY 1),
unused AS (SELECT count(*) AS n FROM fc
           WHERE name NOT IN ('input_abilitec_consumer_link_16byte', 'input_abilitec_address_link_16byte', 'delivery_id')
             AND name NOT IN (SELECT name FROM pf)),
links AS (SELECT count(*) = 2 AS ok FROM fc
          WHERE name IN ('input_abilitec_consumer_link_16byte', 'input_abilitec_address_link_16byte'))
SELECT product_table, mapped_sources, missing_sources, (SELECT n FROM unused) AS unused_feed_columns,
       missing_sources = 0 AND (SELECT ok FROM links) AS ready
FROM m"""

DELIVERY_ROW_COUNTS_SQL = f"""WITH {_CTES},
d AS (SELECT delivery_id, count(*) AS n FROM (SELECT DISTINCT * FROM consumer_feed) GROUP BY 1),
r AS (SELECT delivery_id, {_K} AS k FROM consumer_feed)
SELECT r.delivery_id, count(*) AS rows, count(DISTINCT k) AS consumers,
       count(*) FILTER (WHERE k IS NULL) AS unkeyed_rows, count(*) - d.n AS duplicate_rows,
       ls.position AS pointer_position
FROM r JOIN d USING (delivery_id) LEFT JOIN listed ls USING (delivery_id)
GROUP BY r.delivery_id, d.n, ls.position"""

CAST_LOSS_AUDIT_SQL = f"""WITH {_CTES},
u AS (FROM (SELECT * EXCLUDE (delivery_id) FROM cur) UNPIVOT INCLUDE NULLS (raw FOR source_column IN (COLUMNS(*)))),
j AS (SELECT f.product_table, f.target_column, f.source_column, f.target_type, u.raw,
             (u.raw IS NOT NULL AND {_CONV_NULL}) AS lost
      FROM (SELECT DISTINCT * FROM product_fields) f LEFT JOIN u USING (source_column))
SELECT product_table, target_column, source_column, target_type, count(raw) AS non_null_inputs,
       count(*) FILTER (WHERE lost) AS lost, count(*) FILTER (WHERE lost) / nullif(count(raw), 0) AS lost_share
FROM j GROUP BY ALL"""

PCT_UNIT_CHECK_SQL = f"""WITH {_CTES},
u AS (FROM (SELECT * EXCLUDE (delivery_id) FROM cur) UNPIVOT INCLUDE NULLS (raw FOR source_column IN (COLUMNS(*)))),
j AS (SELECT f.product_table, f.target_column, u.raw,
             coalesce(regexp_matches(trim(u.raw), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'), false) AS numeric
      FROM (SELECT DISTINCT * FROM product_fields) f LEFT JOIN u USING (source_column)
      WHERE f.target_type = 'decimal(3,2)' AND ends_with(f.target_column, '_PCT')),
k AS (SELECT *, CASE WHEN numeric THEN try_cast(trim(raw) AS DOUBLE) END AS num FROM j)
SELECT product_table, target_column,
       count(*) FILTER (WHERE num BETWEEN 0 AND 1) AS fraction_like,
       count(*) FILTER (WHERE num > 1 AND num <= 100) AS percent_like,
       count(*) FILTER (WHERE numeric) - count(*) FILTER (WHERE num BETWEEN 0 AND 1)
         - count(*) FILTER (WHERE num > 1 AND num <= 100) AS other_numeric,
       count(*) FILTER (WHERE raw IS NOT NULL AND NOT numeric) AS non_numeric
FROM k GROUP BY 1, 2"""

CAST_LOSS_BY_DELIVERY_SQL = f"""WITH {_CTES},
u AS (FROM (SELECT * FROM consumer_feed WHERE delivery_id IN (SELECT delivery_id FROM listed))
      UNPIVOT INCLUDE NULLS (raw FOR source_column IN (COLUMNS(* EXCLUDE (delivery_id))))),
j AS (SELECT u.delivery_id, f.product_table, f.target_column, u.raw,
             (u.raw IS NOT NULL AND {_CONV_NULL}) AS lost
      FROM (SELECT DISTINCT * FROM product_fields) f JOIN u USING (source_column))
SELECT j.delivery_id, ls.position, product_table, target_column, count(raw) AS non_null_inputs,
       count(*) FILTER (WHERE lost) AS lost
FROM j JOIN listed ls USING (delivery_id) GROUP BY ALL"""

COLUMN_PROFILE_SQL = """WITH u AS (FROM consumer_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (delivery_id)))))
SELECT delivery_id, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND regexp_matches(value, '^\\s*$')) AS blanks,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length
FROM u GROUP BY 1, 2"""

AREA_STAT_CONSISTENCY_SQL = f"""WITH {_CTES},
h AS (SELECT {_HH} AS household, COLUMNS('^miACS_') FROM cur WHERE {_HH} IS NOT NULL),
c AS (SELECT household, COLUMNS('^miACS_'), count(*) AS n FROM h GROUP BY ALL)
SELECT household, sum(n) AS rows, count(*) AS variants FROM c GROUP BY 1 HAVING count(*) > 1"""
