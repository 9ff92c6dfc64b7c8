"""Published snapshots compared with the delivery they came from, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedmart.functions.convert import convert_sql
from feedmart.operators.dictionary import HEADER_WIDTH, Product
from feedmart.operators.shape import product_schema
from feedmart.plans.publish import default_product_root, product_path, publish_all_products
from feedmart.plans.quality import COLUMNS_PER_PASS
from feedmart.sources.delimited import DEFAULT_SEPARATOR, read_delimited
from feedmart.sources.tables import FeedTables


def read_by_position(spark: SparkSession, path: str, product: Product) -> DataFrame:
    """A snapshot's columns as ``c0``, ``c1``, ... with the types that the product declares.

    Fails, naming the product, if the text is wider or narrower than the product.
    """
    found = spark.read.option("sep", DEFAULT_SEPARATOR).option("multiLine", True).csv(path).columns
    if found and len(found) != product.width:
        raise ValueError(f"The snapshot of {product.table} has {len(found)} columns instead of {product.width}.")
    declared = product_schema(product).fields
    return read_delimited(spark, path, StructType([StructField(f"c{i}", field.dataType) for i, field in enumerate(declared)]))


def _values(rows: DataFrame, columns: list[str], published: bool, first: int = 0) -> DataFrame:
    """How often each column has each value, as text; blank text counts as null. Places start at ``first``.

    The values go from the scan straight into a count within each task, so a value that many
    rows hold crosses the network once per task.
    """
    entries = ", ".join(f"{i}, nullif(trim(CAST({column} AS STRING)), '')" for i, column in enumerate(columns, first))
    values = rows.selectExpr(f"stack({len(columns)}, {entries}) AS (place, value)")
    counted = values.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("place", "value", *[F.when(F.lit(published == side), F.col("n")).otherwise(0).alias(name) for side, name in ((True, "published"), (False, "expected"))])


def compare_snapshot(delivered: DataFrame, published: DataFrame, product: Product) -> DataFrame:
    """Per field of a product: values read back, and expected values that have no equal one.

    ``published`` comes from :func:`read_by_position`. Rows may be in any order; each value read
    back stands for one expected value.
    """
    sources = [convert_sql(f.source, f.type) for f in product.fields]
    # Each pass reads its own columns only, few enough for Spark to drop other deliveries before it builds rows.
    passes = range(0, len(sources), COLUMNS_PER_PASS)
    expected = reduce(DataFrame.union, [_values(delivered, sources[i : i + COLUMNS_PER_PASS], False, i) for i in passes])
    found = _values(published, [f"c{HEADER_WIDTH + i}" for i in range(len(product.fields))], True)
    both = expected.union(found).groupBy("place", "value").agg(F.sum("published").alias("published"), F.sum("expected").alias("expected"))
    known = F.col("value").isNotNull() & (F.col("published") > 0)
    measured = both.groupBy("place").agg(
        F.sum("published").alias("rows"),
        F.coalesce(F.sum(F.when(known, F.col("published"))), F.lit(0)).alias("non_null"),
        F.count_if(known).alias("distinct_values"),
        F.sum(F.greatest(F.col("expected") - F.col("published"), F.lit(0))).alias("mismatches"),
    )
    names = delivered.sparkSession.createDataFrame([(i, product.table, f.target) for i, f in enumerate(product.fields)], "place int, product_table string, target_column string")
    measures = [F.coalesce(name, F.lit(0)).alias(name) for name in ("rows", "non_null", "distinct_values", "mismatches")]
    return names.join(measured, "place", "left").select("product_table", "target_column", *measures)


def verify_published_products(spark: SparkSession, tables_dir: str, product_root: str | None = None) -> DataFrame:
    """Publish all products, read their text back and compare every column with the delivery."""
    root = product_root or default_product_root(spark, tables_dir, "verified")
    tables = FeedTables(spark, tables_dir)
    publish_all_products(spark, tables_dir, product_root=root, state_root=f"{root}-state")
    compared = [
        compare_snapshot(tables.current_rows(), read_by_position(spark, product_path(root, product), product), product)
        for product in tables.dictionary
    ]
    return reduce(DataFrame.union, compared)
