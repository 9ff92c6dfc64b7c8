"""Access to the raw tables of one feed folder.

A feed folder holds ``consumer_feed`` (all delivered rows, tagged with ``delivery_id``),
``pointer_log`` (every version of the batch pointer), ``product_fields`` (the product
dictionaries) and ``landing_log`` (object-store notifications of the raw zone).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.session import read_table
from feedmart.sources.pointer import PointerListing, resolve_pointer

DELIVERY_COLUMN = "delivery_id"


class FeedTables:
    """Lazy handles on the tables of one feed folder, plus the resolved pointer."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def feed(self) -> DataFrame:
        return self.table("consumer_feed")

    @cached_property
    def pointer_log(self) -> DataFrame:
        return self.table("pointer_log")

    @cached_property
    def product_fields(self) -> DataFrame:
        return self.table("product_fields")

    @cached_property
    def landing_log(self) -> DataFrame:
        return self.table("landing_log")

    @cached_property
    def pointer(self) -> PointerListing:
        return resolve_pointer(self.pointer_log)

    @cached_property
    def dictionary(self):
        from feedmart.operators.dictionary import Dictionary

        return Dictionary.from_table(self.product_fields)

    # Row selections. The delivery filters are literals, so Parquet pushes them down.

    def delivery_rows(self, delivery_id: str) -> DataFrame:
        return self.feed.where(F.col(DELIVERY_COLUMN) == F.lit(delivery_id))

    def current_rows(self) -> DataFrame:
        return self.delivery_rows(self.pointer.current)

    def listed_rows(self) -> DataFrame:
        return self.feed.where(F.col(DELIVERY_COLUMN).isin(list(self.pointer.listed)))

    def listed_position(self, column: str = DELIVERY_COLUMN) -> Column:
        """1-based pointer position of a delivery column, null when not listed."""
        listed = self.pointer.listed
        pairs = []
        for i, name in enumerate(listed, start=1):
            pairs.extend([F.lit(name), F.lit(i)])
        if not pairs:
            return F.lit(None).cast("int")
        return F.try_element_at(F.create_map(*pairs), F.col(column))

    def listed_name(self, position: Column) -> Column:
        """Delivery name of a 1-based pointer position."""
        return F.try_element_at(F.array(*[F.lit(n) for n in self.pointer.listed]), position)


def read_delivery(
    spark: SparkSession, feed_root: str, delivery_id: str | None = None, pointer_name: str = "notification.txt"
) -> DataFrame:
    """Read one delivery of a raw zone, by default the one that its pointer file names.

    The raw-zone layout is ``<feed_root>/<pointer_name>`` plus one Parquet folder per
    delivery, ``<feed_root>/<delivery_id>/``. Only the named folder is listed and read.
    """
    from feedmart.sources.pointer import read_pointer_text

    root = feed_root.rstrip("/")
    delivery = delivery_id or read_pointer_text(spark, f"{root}/{pointer_name}").current
    return spark.read.parquet(f"{root}/{delivery}")
