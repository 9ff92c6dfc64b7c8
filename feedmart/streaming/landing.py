"""Streaming views of the object-store notifications of the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmart.plans.landing import CREATED_PREFIX, MARKER_NAME, POINTER_KEY, delay_seconds, delivery_of_key

# How long a notification may trail its copies; copies arrive together, so a day is ample.
DEDUP_HORIZON = "1 day"
# Notifications arriving later than this after their event are dropped from arrival counts.
ARRIVAL_LATENESS_SECONDS = 24 * 3600


def dedup_notifications(
    notifications: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each notification once to a Parquet event table.

    Copies repeat the whole row, receive time included, so deduplicating on
    (message_id, received_ts) under a receive-time watermark is exact while letting Spark
    drop old ids from its state.
    """
    deduped = notifications.withWatermark("received_ts", DEDUP_HORIZON).dropDuplicates(
        ["message_id", "received_ts"]
    )
    writer = (
        deduped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output_path)


def delivery_arrivals(
    notifications: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Hourly counts of landed data files and bytes per delivery.

    Notifications over a day late are dropped. A window is appended to the table once no more
    can come for it, 24 hours after its end; until then it is in the stream's state only,
    which :func:`arrivals_so_far` reads too.
    """
    key = F.col("object_key")
    landed = notifications.withColumn("delivery_id", delivery_of_key(key)).where(
        F.col("event_name").startswith(CREATED_PREFIX)
        & (key != F.lit(POINTER_KEY))
        & ~key.endswith("/" + MARKER_NAME)
        & F.col("delivery_id").isNotNull()
        & (delay_seconds(F.col("received_ts"), F.col("event_ts")) <= F.lit(ARRIVAL_LATENESS_SECONDS))
    )
    counted = (
        landed.withWatermark("event_ts", "24 hours")
        .dropDuplicates(["message_id", "event_ts"])
        .groupBy("delivery_id", F.window("event_ts", "1 hour"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"))
        .select("delivery_id", F.col("window.start").alias("window_start"), "files", "bytes")
    )
    writer = counted.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start(output_path)


def arrivals_so_far(spark: SparkSession, output_path: str, checkpoint: str) -> DataFrame:
    """The closed windows of :func:`delivery_arrivals`, and those still open as they stand.

    Read it while the stream is stopped, so that no window closes between the two reads.
    """
    closed = spark.read.schema("delivery_id string, window_start timestamp, files long, bytes long").parquet(output_path)
    state = spark.read.format("statestore").load(checkpoint)
    return closed.unionByName(
        state.select("key.delivery_id", F.col("key.window.start").alias("window_start"), F.col("value.count").alias("files"), F.col("value.sum").alias("bytes"))
    )
