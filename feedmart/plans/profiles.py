"""What the raw columns hold: dependencies between them, frequent values, drift between deliveries.

Every column is summarised on its own and in one pass, with summaries of a fixed size that Spark
merges, so these jobs can run on every delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.convert import quote, sql_text
from feedmart.functions.keys import WHITE_SPACE
from feedmart.operators.dependencies import column_pairs
from feedmart.operators.reshape import measure_columns
from feedmart.plans.quality import NUMERIC_PATTERN
from feedmart.session import ensure_checkpoint_dir
from feedmart.sources.tables import DELIVERY_COLUMN, FeedTables

# A value is frequent if at least this share of all rows holds it.
FREQUENT_SHARE = 0.01
# Values tracked per column: counts are off by less than 0.05% of all rows.
TRACKED_VALUES = 4_096
# Size of a column's quantile summary: ranks are off by about 0.13%.
QUANTILE_ENTRIES = 4_000
# Shares are compared at so many quantiles of either delivery.
COMPARED = 400


def _raw_columns(feed: DataFrame) -> list[str]:
    return [name for name in feed.columns if name != DELIVERY_COLUMN]


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw columns whose value follows from another column's, over all deliveries."""
    feed = FeedTables(spark, tables_dir).feed
    return column_pairs(feed, _raw_columns(feed))


def frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The values that at least 1% of all rows hold, per raw column."""
    feed = FeedTables(spark, tables_dir).feed
    # One more for null, which is counted like a value.
    most = int(1 / FREQUENT_SHARE) + 2
    items = [([name], [f"approx_top_k({quote(name)}, {most}, {TRACKED_VALUES})"]) for name in _raw_columns(feed)]
    found = measure_columns(feed, ["column_name"], items, ["top"]).select("column_name", F.inline("top").alias("value", "rows"))
    return found.where("value IS NOT NULL").where(F.col("rows") >= FREQUENT_SHARE * feed.count())


def value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each product column's numbers moved from one listed delivery to the next.

    The drift is the greatest difference between the shares of numbers up to any value (the
    Kolmogorov-Smirnov distance), from quantile summaries; it is off by less than 0.01.
    """
    ensure_checkpoint_dir(spark)
    tables = FeedTables(spark, tables_dir)
    fields = [(p.table, f.target, f.source) for p in tables.dictionary for f in p.fields]
    listed = list(enumerate(tables.pointer.listed))

    def number(source: str) -> str:
        text = f"btrim({quote(source)}, {sql_text(WHITE_SPACE)})"
        return f"CASE WHEN {text} RLIKE {sql_text(NUMERIC_PATTERN)} THEN try_cast({text} AS DOUBLE) END"

    sources = dict.fromkeys(source for _, _, source in fields)
    items = [([source], [f"kll_sketch_agg_double({number(source)}, {QUANTILE_ENTRIES})"]) for source in sources]
    summaries = measure_columns(tables.listed_rows(), ["source"], items, ["summary"], group_by=[DELIVERY_COLUMN])
    placed = summaries.select(tables.listed_position().alias("place"), "source", "summary").checkpoint()

    pairs = spark.createDataFrame(fields, "product_table string, target_column string, source string").withColumn(
        "place", F.explode(F.array(*[F.lit(i + 1) for i, _ in listed[1:]]).cast("array<int>"))
    )
    old = placed.select((F.col("place") + 1).alias("place"), "source", F.col("summary").alias("old"))
    compared = pairs.join(old, ["place", "source"], "left")
    compared = compared.join(placed.withColumnRenamed("summary", "new"), ["place", "source"], "left")
    counts = {f"{side}_values": F.coalesce(F.expr(f"kll_sketch_get_n_double({side})"), F.lit(0)) for side in ("old", "new")}
    ranks = F.array(*[F.lit(i / COMPARED) for i in range(COMPARED + 1)])
    quantiles = {side: F.when(F.col(f"{side}_values") > 0, F.kll_sketch_get_quantile_double(side, ranks)) for side in ("old", "new")}
    both = (F.col("old_values") > 0) & (F.col("new_values") > 0)
    return compared.withColumns(counts).withColumns(quantiles).select(
        tables.listed_name(F.col("place")).alias("delivery_id"), "product_table", "target_column", "old_values", "new_values",
        F.when(both, _greatest_distance("old", "new") / COMPARED).alias("drift"),
    )


def _greatest_distance(one: str, other: str) -> Column:
    """The most, over all values, by which one array has more entries up to there than the other."""
    marked = [F.transform(name, lambda x: F.struct(x.alias("x"), F.lit(step).alias("step"))) for name, step in ((one, 1), (other, -1))]

    def passed(seen: Column) -> Column:
        return F.greatest(seen["most"], F.abs(seen["ahead"]))

    def step(seen: Column, entry: Column) -> Column:
        # Only after the last of equal entries does the difference count.
        most = F.when(entry["x"] > seen["x"], passed(seen)).otherwise(seen["most"])
        return F.struct(entry["x"].alias("x"), (seen["ahead"] + entry["step"]).alias("ahead"), most.alias("most"))

    start = F.struct(F.lit(float("-inf")).alias("x"), F.lit(0).alias("ahead"), F.lit(0).alias("most"))
    return F.aggregate(F.array_sort(F.concat(*marked)), start, step, passed)


# Cross-check SQL (DuckDB): exact counts of the frequent values.

FREQUENT_VALUES_SQL = f"""WITH u AS (FROM consumer_feed UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (delivery_id)))))
SELECT column_name, value, count(*) AS rows FROM u GROUP BY ALL
HAVING count(*) >= {FREQUENT_SHARE} * (SELECT count(*) FROM consumer_feed)"""
