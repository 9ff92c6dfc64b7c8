"""Publishing data products from the current delivery of the feed.

A publish run reads the delivery that the batch pointer names, shapes one product with a
single projection (no shuffle) and replaces that product's folder in the product zone with
headerless ``|``-delimited text. Every check runs before the writer opens, so a refused
run leaves the previous snapshot in place.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.keys import consumer_key
from feedmart.operators.copies import split_by_fingerprint
from feedmart.operators.dictionary import INDIVIDUAL, Product
from feedmart.operators.shape import (
    ADDRESS_LINK,
    CONSUMER_LINK,
    build_product,
    col,
    first_lossy_field,
    load_time,
    product_schema,
    require_sources,
)
from feedmart.operators.state import Ledger, ResumableRun
from feedmart.session import job_folder, wide_filters
from feedmart.sources.delimited import read_delimited, to_delimited_lines, write_delimited
from feedmart.sources.tables import DELIVERY_COLUMN, FeedTables, read_delivery


def default_product_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A product zone of the job's own, so that no other job replaces files its result reads."""
    return job_folder(spark, f"products/{job}", tables_dir)


def _check_output_path(tables_dir: str, product_root: str) -> None:
    src = tables_dir.rstrip("/") + "/"
    out = product_root.rstrip("/") + "/"
    if out.startswith(src) or src.startswith(out):
        raise ValueError("The product zone must not contain, or lie inside, the raw feed folder.")


def product_path(product_root: str, product: Product) -> str:
    return f"{product_root.rstrip('/')}/{product.table}"


def shape_delivery(
    tables: FeedTables,
    product: Product,
    delivery_id: str,
    load_ts: datetime,
    strict: bool = False,
) -> DataFrame:
    """Checked product rows of one delivery; raises before any write if a check fails."""
    return shape_rows(tables.delivery_rows(delivery_id), product, load_ts, strict=strict)


def shape_rows(
    rows: DataFrame,
    product: Product,
    load_ts: datetime,
    strict: bool = False,
    household_link: str | None = None,
) -> DataFrame:
    """Checked product rows of ``rows``; the household link defaults to the address link."""
    require_sources(rows, product, (CONSUMER_LINK, ADDRESS_LINK, household_link or ADDRESS_LINK))
    if strict:
        lossy = first_lossy_field(rows, product)
        if lossy is not None:
            field, lost = lossy
            raise ValueError(
                f"Strict publish of {product.table} refused: {lost} delivered value(s) of "
                f"{field.target} ({field.source} as {field.type}) would become null."
            )
    return build_product(rows, product, load_ts=load_ts, household_link=household_link)


def publish_product(
    spark: SparkSession,
    tables_dir: str,
    product_root: str,
    name: str,
    load_ts: datetime | None = None,
    strict: bool = False,
    overrides: dict[str, str] | None = None,
    delivery_id: str | None = None,
    sources: dict[str, str] | None = None,
    household_link: str | None = None,
    raw_zone: str | None = None,
    feed: str = "consumer_feed",
) -> DataFrame:
    """Publish one product from the current delivery of the table ``feed`` and return its rows.

    ``overrides`` maps target columns to replacement types, e.g. ``{"POSTL_CD": "string"}``,
    and ``sources`` maps them to other source columns. ``household_link`` names the feed's
    household link, if it has one besides the address link. With ``raw_zone``, a folder
    holding the pointer file and one Parquet folder per delivery, rows come from there and
    ``tables_dir`` only supplies the dictionary. The returned rows carry the written load
    time, so recomputing them gives the same values.
    """
    _check_output_path(tables_dir, product_root)
    tables = FeedTables(spark, tables_dir)
    product = tables.dictionary.get(name)
    for target, target_type in (overrides or {}).items():
        product = product.override(target, type=target_type)
    for target, source in (sources or {}).items():
        product = product.override(target, source=source)
    if raw_zone is None:
        delivered = tables.table(feed).where(F.col(DELIVERY_COLUMN) == F.lit(delivery_id or tables.pointer.current))
    else:
        _check_output_path(raw_zone, product_root)
        delivered = read_delivery(spark, raw_zone, delivery_id)
    rows = shape_rows(delivered, product, load_time(load_ts), strict=strict, household_link=household_link)
    write_delimited(rows, product_path(product_root, product))
    return rows


def _publish_named(name: str, zone: str | None = None, **options):
    def job(spark: SparkSession, tables_dir: str, product_root: str | None = None) -> DataFrame:
        root = product_root or default_product_root(spark, tables_dir, zone or name)
        return publish_product(spark, tables_dir, root, name, **options)

    return job


publish_population = _publish_named("ACXIOM_POPTN_DTL")
publish_population.__doc__ = "Publish the area population statistics product."
publish_household_purchases = _publish_named("ACXIOM_HSHLD_PURCHS_DTL")
publish_household_purchases.__doc__ = "Publish the household purchase indicators product."
publish_household_interests = _publish_named("ACXIOM_HSHLD_INT_DTL")
publish_household_interests.__doc__ = "Publish the household interest indicators product."
publish_household_percentages = _publish_named("ACXIOM_HSHLD_PCT_DTL")
publish_household_percentages.__doc__ = "Publish the area household shares product."
publish_age = _publish_named("ACXIOM_AGE_DTL")
publish_age.__doc__ = "Publish the age indicators and age-based area shares product."
publish_individual = _publish_named(INDIVIDUAL)
publish_individual.__doc__ = "Publish the individual (name, address, profile) product."
publish_individual_strict = _publish_named(INDIVIDUAL, zone="strict", strict=True, feed="clean_feed")
publish_individual_strict.__doc__ = (
    "Publish the individual product from its own feed, refusing to write if any delivered value would be lost."
)

# ZIP, ZIP+4 and delivery point as text, so leading zeros and five-digit codes survive.
POSTAL_AS_TEXT = {"POSTL_CD": "string", "POSTL_EXT_CD": "string", "DLVRY_PNT_NUM": "string"}
publish_individual_postal_as_text = _publish_named(INDIVIDUAL, zone="postal_as_text", overrides=POSTAL_AS_TEXT)
publish_individual_postal_as_text.__doc__ = "Publish the individual product with postal codes as text."


def publish_all_products(
    spark: SparkSession,
    tables_dir: str,
    product_root: str | None = None,
    state_root: str | None = None,
    load_ts: datetime | None = None,
    delivery_id: str | None = None,
    parallelism: int = 3,
    restart_completed: bool = True,
) -> DataFrame:
    """Publish all six products from one delivery with one load time, resumably.

    The pointer and the load time are resolved once and recorded; after a stop, a rerun
    publishes only the products not yet committed, from the same delivery and load time.
    A finished run is followed by a new one, unless ``restart_completed`` is False: then
    nothing is written again. Returns one summary row per product.
    """
    product_root = product_root or default_product_root(spark, tables_dir, "all")
    _check_output_path(tables_dir, product_root)
    state_root = state_root or job_folder(spark, "publish_all_products", tables_dir)
    tables = FeedTables(spark, tables_dir)
    products = list(tables.dictionary)
    for product in products:  # a feed that can't be published starts no run
        require_sources(tables.feed, product)
    run = ResumableRun(
        Ledger(spark, f"{state_root}/ledger"),
        [p.table for p in products],
        delivery_id=delivery_id or tables.pointer.current,
        load_ts=load_time(load_ts),
        restart_completed=restart_completed,
    )
    delivery = run.delivery_id
    ts = load_time(run.load_ts)
    shaped = {p.table: shape_delivery(tables, p, delivery, ts) for p in products}

    def write(table: str) -> None:
        write_delimited(shaped[table], product_path(product_root, tables.dictionary.get(table)))

    # The products read disjoint columns, so their scans do not overlap; writing them as
    # concurrent jobs keeps the executors busy while one product's tasks finish.
    with wide_filters(spark):
        run.run_pending(write, parallelism=parallelism)
    rows_written = tables.delivery_rows(delivery).count()
    summary = [
        (p.table, delivery, rows_written, p.width, ts) for p in products
    ]
    return spark.createDataFrame(
        summary,
        "product_table string, delivery_id string, rows_written bigint, columns_written int, load_ts timestamp",
    )


def delivery_publisher(
    spark: SparkSession, tables_dir: str, product_root: str, state_root: str
):
    """A function that publishes all six products of one delivery at most once.

    Each delivery keeps its own publish ledger under ``state_root``; a delivery whose
    publish finished is never written again, and one that stopped half-way finishes with
    its original load time.
    """

    def publish(delivery_id: str) -> None:
        publish_all_products(
            spark,
            tables_dir,
            product_root=product_root,
            state_root=f"{state_root.rstrip('/')}/{delivery_id}",
            delivery_id=delivery_id,
            restart_completed=False,
        )

    return publish


def read_product(spark: SparkSession, product_root: str, product: Product) -> DataFrame:
    """Read a published snapshot back with the product's names and types."""
    return read_delimited(spark, product_path(product_root, product), product_schema(product))


def readback_individual_snapshot(
    spark: SparkSession, tables_dir: str, product_root: str | None = None
) -> DataFrame:
    """Publish the individual product, then read its text snapshot back into typed rows."""
    root = product_root or default_product_root(spark, tables_dir, "readback")
    publish_product(spark, tables_dir, root, INDIVIDUAL)
    product = FeedTables(spark, tables_dir).dictionary.get(INDIVIDUAL)
    return read_product(spark, root, product)


# The fixed load time of the wire-format check: midnight, 1 January 2024, UTC.
WIRE_CHECK_LOAD_TS = datetime(2024, 1, 1, tzinfo=timezone.utc)


def individual_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact text lines that publishing the individual product writes, in UTC."""
    tables = FeedTables(spark, tables_dir)
    product = tables.dictionary.get(INDIVIDUAL)
    rows = shape_delivery(tables, product, tables.pointer.current, WIRE_CHECK_LOAD_TS)
    return to_delimited_lines(rows, timeZone="UTC")


def backfill_individual_by_delivery(
    spark: SparkSession,
    tables_dir: str,
    product_root: str | None = None,
    state_root: str | None = None,
    load_ts: datetime | None = None,
    parallelism: int = 3,
) -> DataFrame:
    """Rebuild the individual product for every listed delivery, one folder per delivery.

    Folders are ``<product root>/ACXIOM_INDIV_DTL/delivery_id=<id>``. Each is committed on
    its own, so a rerun after a stop rewrites only the folders not yet committed, with the
    run's original load time.
    """
    product_root = product_root or default_product_root(spark, tables_dir, "backfill")
    _check_output_path(tables_dir, product_root)
    state_root = state_root or job_folder(spark, "backfill_individual", tables_dir)
    tables = FeedTables(spark, tables_dir)
    product = tables.dictionary.get(INDIVIDUAL)
    require_sources(tables.feed, product)
    listed = list(tables.pointer.listed)
    run = ResumableRun(Ledger(spark, f"{state_root}/ledger"), listed, None, load_time(load_ts))
    ts = load_time(run.load_ts)
    base = product_path(product_root, product)

    def write(delivery: str) -> None:
        rows = build_product(tables.delivery_rows(delivery), product, load_ts=ts)
        write_delimited(rows, f"{base}/{DELIVERY_COLUMN}={delivery}")

    run.run_pending(write, parallelism=parallelism)
    return build_product(
        tables.listed_rows(), product, load_ts=ts, extra=(F.col(DELIVERY_COLUMN),)
    )


# Reasons a raw row is kept out of the published product.
MISSING_KEY = "missing_key"
DUPLICATE_ROW = "duplicate_row"
# Copies of one raw row re-emitted per generated block; blocks spread over tasks.
COPIES_PER_BLOCK = 100_000


def _repeat_copies(groups: DataFrame, columns: list[str], copies: str) -> DataFrame:
    """Each row of ``groups`` repeated ``copies`` times, spread over tasks in blocks.

    A group of exact copies may hold a large share of a delivery; its repeats are cut into
    blocks of at most ``COPIES_PER_BLOCK`` that are repartitioned before they are expanded,
    so no single task emits the whole group.
    """
    n = F.col(copies)
    blocks = groups.select(
        *[col(c) for c in columns],
        n.alias("_copies"),
        F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / COPIES_PER_BLOCK).cast("long"))).alias("_block"),
    )
    # An explicit partition count keeps adaptive execution from merging the (small) block
    # rows back into one task before they are expanded.
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = blocks.repartition(tasks, F.col("_block"), col(CONSUMER_LINK))
    in_block = F.least(F.lit(COPIES_PER_BLOCK).cast("long"), F.col("_copies") - F.col("_block") * COPIES_PER_BLOCK)
    return spread.select(
        *[col(c) for c in columns], F.explode(F.sequence(F.lit(1).cast("long"), in_block)).alias("_copy")
    ).drop("_copy")


def quarantine_unkeyed_rows(
    spark: SparkSession,
    tables_dir: str,
    product_root: str | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Publish the individual product without unkeyed or repeated rows; return the rest.

    A row without a consumer key is quarantined as ``missing_key``. Among keyed raw rows
    identical in every column, all but one are quarantined as ``duplicate_row``. The clean
    rows replace the product folder; the quarantined rows, with their reason, go to
    ``<product root>/_quarantine/ACXIOM_INDIV_DTL`` as Parquet.

    Exact copies are found by fingerprint first (``copy_groups``): rows without a copy pass
    through unshuffled, and only candidate rows are grouped on every column, which combines
    map-side, so a group of copies, however large, shrinks to one row per task.
    """
    product_root = product_root or default_product_root(spark, tables_dir, "quarantine")
    _check_output_path(tables_dir, product_root)
    tables = FeedTables(spark, tables_dir)
    product = tables.dictionary.get(INDIVIDUAL)
    raw = tables.current_rows()
    require_sources(raw, product)
    ts = load_time(load_ts)
    columns = raw.columns
    key = consumer_key(col(CONSUMER_LINK))
    singles, groups = split_by_fingerprint(raw.where(key.isNotNull()))
    groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = singles.unionByName(groups.select(*[col(c) for c in columns]))
        clean = build_product(kept, product, load_ts=ts)
        unkeyed = build_product(raw.where(key.isNull()), product, load_ts=ts, extra=(F.lit(MISSING_KEY).alias("reason"),))
        repeats = _repeat_copies(groups.where(F.col("_n") > 1).withColumn("_extra", F.col("_n") - 1), columns, "_extra")
        duplicates = build_product(repeats, product, load_ts=ts, extra=(F.lit(DUPLICATE_ROW).alias("reason"),))
        quarantine_path = f"{product_root.rstrip('/')}/_quarantine/{product.table}"
        unkeyed.unionByName(duplicates).write.mode("overwrite").parquet(quarantine_path)
        write_delimited(clean, product_path(product_root, product))
    finally:
        groups.unpersist()
    return spark.read.parquet(quarantine_path)
