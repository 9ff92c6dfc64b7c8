"""Each step of a publish run on its own, over the current delivery of a feed folder.

A publish run is: scan the delivery the pointer names, add the key and audit columns,
project and convert the mapped columns, rename them, and write headerless ``|``-delimited
text that replaces the product's previous snapshot. ``publish.publish_product`` does all
of it in one projection; the functions here run single steps, for inspecting a delivery
or debugging a dictionary, and each returns the rows that step yields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.dictionary import (
    AGE,
    INDIVIDUAL,
    INTERESTS,
    PERCENTAGES,
    POPULATION,
    PURCHASES,
)
from feedmart.operators.shape import (
    ADDRESS_LINK,
    CONSUMER_LINK,
    build_product,
    col,
    load_time,
    project_fields,
    rename_by_position,
    with_channel_tags,
    with_current_flag,
    with_link_keys,
    with_load_timestamp,
    with_product_key,
)
from feedmart.plans import publish as _publish
from feedmart.plans.publish import default_product_root, product_path
from feedmart.sources.delimited import write_delimited
from feedmart.sources.pointer import POINTER_SQL_CTES as _CTES
from feedmart.sources.tables import FeedTables

LINKS = [CONSUMER_LINK, ADDRESS_LINK]


def scan_latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw rows of the delivery the batch pointer names (its last non-blank line)."""
    return FeedTables(spark, tables_dir).current_rows()


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole raw feed, schema read from the Parquet files."""
    return FeedTables(spark, tables_dir).feed


def sink_pipe_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the individual product and return the text lines of the written files."""
    root = default_product_root(spark, tables_dir, "text_lines")
    _publish.publish_product(spark, tables_dir, root, INDIVIDUAL)
    product = FeedTables(spark, tables_dir).dictionary.get(INDIVIDUAL)
    return spark.read.text(product_path(root, product)).select(F.col("value").alias("line"))


def sink_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the individual product over an older snapshot; the folder then holds only the new one.

    The older snapshot here is the previous delivery's rows; after the overwrite, reading
    the folder gives exactly the current delivery's rows, and other products' folders
    are left alone.
    """
    tables = FeedTables(spark, tables_dir)
    root = default_product_root(spark, tables_dir, "overwrite")
    product = tables.dictionary.get(INDIVIDUAL)
    listed = tables.pointer.listed
    older = listed[-2] if len(listed) > 1 else listed[-1]
    ts = load_time()
    path = product_path(root, product)
    write_delimited(build_product(tables.delivery_rows(older), product, load_ts=ts), path)
    write_delimited(build_product(tables.current_rows(), product, load_ts=ts), path)
    return spark.read.csv(path, sep="|", multiLine=True)


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeedTables(spark, tables_dir).current_rows().select(*[col(c) for c in LINKS])


def add_load_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current delivery's links with one load time, CRET_TS, on every row."""
    return with_load_timestamp(_current(spark, tables_dir), load_time())


def add_channel_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current delivery's links with the constant channel columns."""
    return with_channel_tags(_current(spark, tables_dir))


def add_link_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current delivery's links with ADDR_LNK_KEY and HSHLD_LNK_KEY."""
    return with_link_keys(_current(spark, tables_dir))


def add_current_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current delivery's links with CURR_RCD_IND = 'Y'."""
    return with_current_flag(_current(spark, tables_dir))


def add_product_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current delivery's links with the individual product's key column."""
    product = FeedTables(spark, tables_dir).dictionary.get(INDIVIDUAL)
    return with_product_key(_current(spark, tables_dir), product)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The individual product's mapped columns of the current delivery, converted, in order."""
    tables = FeedTables(spark, tables_dir)
    product = tables.dictionary.get(INDIVIDUAL)
    return project_fields(tables.current_rows(), product.fields)


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The projected individual columns renamed by position to their business names."""
    product = FeedTables(spark, tables_dir).dictionary.get(INDIVIDUAL)
    return rename_by_position(project_columns(spark, tables_dir), [f.target for f in product.fields])


def project_repeated_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every output column fed by a source that feeds several outputs, one copy per output."""
    tables = FeedTables(spark, tables_dir)
    fields = []
    for p in tables.dictionary:
        uses = {}
        for f in p.fields:
            uses.setdefault(f.source, []).append(f)
        fields += [f for group in uses.values() if len(group) > 1 for f in group]
    if not fields:
        return tables.current_rows().select(*[col(c) for c in LINKS])
    projected = project_fields(tables.current_rows(), tuple(fields))
    return rename_by_position(projected, [f.target for f in fields])


def _cast_query(target_type: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        tables = FeedTables(spark, tables_dir)
        fields = tuple(f for p in tables.dictionary for f in p.fields if f.type == target_type)
        if not fields:
            raise ValueError(f"No dictionary field is declared {target_type}.")
        projected = project_fields(tables.current_rows(), fields)
        return rename_by_position(projected, [f.target for f in fields])

    job.__doc__ = f"Every field declared {target_type}, converted, over the current delivery."
    return job


cast_string = _cast_query("string")
cast_tinyint = _cast_query("tinyint")
cast_smallint = _cast_query("smallint")
cast_int = _cast_query("int")
cast_decimal_3_2 = _cast_query("decimal(3,2)")
cast_decimal_4_2 = _cast_query("decimal(4,2)")
cast_decimal_5_2 = _cast_query("decimal(5,2)")


def cast_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load time typed as a timestamp on every current-delivery row (a no-op cast)."""
    df = with_load_timestamp(_current(spark, tables_dir), load_time())
    return df.withColumn("CRET_TS", F.col("CRET_TS").try_cast("timestamp"))


def _product_query(table: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        tables = FeedTables(spark, tables_dir)
        product = tables.dictionary.get(table)
        return build_product(tables.current_rows(), product, load_ts=load_time())

    job.__doc__ = f"The {table} rows of the current delivery, shaped but not written."
    return job


product_population = _product_query(POPULATION)
product_household_purchases = _product_query(PURCHASES)
product_household_interests = _product_query(INTERESTS)
product_household_percentages = _product_query(PERCENTAGES)
product_age = _product_query(AGE)
product_individual = _product_query(INDIVIDUAL)


def publish_product(spark: SparkSession, tables_dir: str, name: str = INDIVIDUAL) -> DataFrame:
    """Publish one named product (default: individual) from the current delivery."""
    return _publish.publish_product(spark, tables_dir, default_product_root(spark, tables_dir, "one"), name)



# Cross-check SQL (DuckDB, tables as views under their names) of the deterministic steps.
_LINK_COLUMNS_SQL = "INPUT_ABILITEC_CONSUMER_LINK_16BYTE, INPUT_ABILITEC_ADDRESS_LINK_16BYTE"

SCAN_LATEST_BATCH_SQL = f"WITH {_CTES} SELECT * FROM cur"
SCAN_PARQUET_SQL = "SELECT * FROM consumer_feed"
ADD_CHANNEL_TAGS_SQL = f"""WITH {_CTES}
SELECT {_LINK_COLUMNS_SQL}, 'ACXIOM' AS CHNL_CD, 'ACXIOM' AS CHNL_SRC_CD FROM cur"""
ADD_LINK_KEYS_SQL = f"""WITH {_CTES}
SELECT {_LINK_COLUMNS_SQL}, INPUT_ABILITEC_ADDRESS_LINK_16BYTE AS ADDR_LNK_KEY,
       INPUT_ABILITEC_ADDRESS_LINK_16BYTE AS HSHLD_LNK_KEY FROM cur"""
ADD_CURRENT_FLAG_SQL = f"WITH {_CTES} SELECT {_LINK_COLUMNS_SQL}, 'Y' AS CURR_RCD_IND FROM cur"
ADD_PRODUCT_KEY_SQL = f"""WITH {_CTES}
SELECT {_LINK_COLUMNS_SQL}, INPUT_ABILITEC_CONSUMER_LINK_16BYTE AS ACXIOM_INDIV_DTL_KEY FROM cur"""
