"""Deliveries that the pointer file announces against those that land in the raw zone.

Both sides are streams. Per delivery, a small state holds when it was first announced and
when its completion marker was first written; every change is appended as a new revision, so
a late or repeated notification corrects a result or changes nothing. A timer adds a revision
when a counterpart is a day overdue. The arrival of notifications of any kind is the clock.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedmart.plans.landing import CREATED_PREFIX, FEED_PREFIX, MARKER_NAME, delivery_of_key
from feedmart.sources.pointer import pointer_lines

# An announcement and a landing belong together if they are at most this far apart.
COUNTERPART_SECONDS = 24 * 3600
_MICROS = 1_000_000
# Times are microseconds since 1970; a revision's clock is the time up to which notifications had arrived.
_REVISION = "delivery_id string, revision long, clock long, version_no long, announced long, landed long"
_STATE = "revision long, version_no long, announced long, landed long"


def _is_marker(object_key: Column) -> Column:
    return object_key == F.concat(F.lit(FEED_PREFIX), delivery_of_key(object_key), F.lit("/" + MARKER_NAME))


def _revise(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in a delivery's new facts and emit what is known if that changed or became overdue."""
    revision, version, announced, landed = state.get if state.exists else (0, None, None, None)
    before = version, announced, landed
    for frame in frames:
        versions = frame.dropna(subset="announced")
        if len(versions):
            first = versions.loc[versions["version_no"].astype("int64").idxmin()]
            if version is None or first["version_no"] < version:
                version, announced = int(first["version_no"]), int(first["announced"])
        markers = frame["landed"].dropna()
        if len(markers):
            landed = min(int(markers.min()), landed if landed is not None else int(markers.min()))
    clock = state.getCurrentWatermarkMs() * 1000
    if state.hasTimedOut or (version, announced, landed) != before:
        revision += 1
        row = key[0], revision, clock, version, announced, landed
        columns = [field.split()[0] for field in _REVISION.split(", ")]
        yield pd.DataFrame([row], columns=columns).astype({c: "Int64" for c in columns[1:]})
    state.update((revision, version, announced, landed))
    both = announced is not None and landed is not None
    if not (both and abs(announced - landed) <= COUNTERPART_SECONDS * _MICROS):
        due = [at + COUNTERPART_SECONDS * _MICROS for at in (announced, landed) if at is not None]
        later = [at for at in due if at > clock]
        if later:
            state.setTimeoutTimestamp(min(later) // 1000 + 1)


def match_announcements(
    notifications: DataFrame, pointer_versions: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append what is known of each delivery whenever it changes; :func:`announcement_report` reads it.

    The state is one short row per delivery, so it is kept for good: every pointer version
    repeats the deliveries before it. The file sink writes each revision once, also when the
    stream is stopped and started again.
    """
    arrived = notifications.withWatermark("received_ts", "0 seconds")
    marker = F.col("event_name").startswith(CREATED_PREFIX) & _is_marker(F.col("object_key"))
    # The condition mentions the arrival time, so that Spark filters after it has read the clock.
    landings = arrived.where(F.when(F.col("received_ts").isNotNull(), marker)).select(
        delivery_of_key(F.col("object_key")).alias("delivery_id"),
        "received_ts",
        F.lit(None).cast("long").alias("version_no"),
        F.lit(None).cast("long").alias("announced"),
        F.unix_micros("event_ts").alias("landed"),
    )
    announcements = pointer_lines(pointer_versions).select(
        "delivery_id",
        F.lit(None).cast("timestamp").alias("received_ts"),
        "version_no",
        F.unix_micros("written_at").alias("announced"),
        F.lit(None).cast("long").alias("landed"),
    )
    revisions = landings.union(announcements).groupBy("delivery_id").applyInPandasWithState(
        _revise, _REVISION, _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = revisions.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start(output_path)


def announcement_report(spark: SparkSession, output_path: str, ended: bool = False) -> DataFrame:
    """Matched deliveries, and those whose counterpart has been missing for a day.

    Once both streams have ``ended``, nothing more can come: every unmatched delivery is reported.
    """
    latest = spark.read.schema(_REVISION).parquet(output_path).groupBy("delivery_id").agg(
        F.max_by(F.struct("clock", "announced", "landed"), "revision").alias("last")
    ).select("delivery_id", "last.*")
    day = COUNTERPART_SECONDS * _MICROS
    matched = F.coalesce(F.abs(F.col("announced") - F.col("landed")) <= day, F.lit(False))

    def row(status: str, announced: Column | None, landed: Column | None, when: Column) -> Column:
        times = [F.timestamp_micros(at) if at is not None else F.lit(None).cast("timestamp") for at in (announced, landed)]
        return F.when(when, F.struct(F.lit(status).alias("status"), times[0].alias("announced_at"), times[1].alias("landed_at")))

    def overdue(at: Column) -> Column:
        return ~matched & at.isNotNull() & (F.lit(ended) | (F.col("clock") > at + day))

    announced, landed = F.col("announced"), F.col("landed")
    rows = F.array(
        row("matched", announced, landed, matched),
        row("not_landed", announced, None, overdue(announced)),
        row("not_announced", None, landed, overdue(landed)),
    )
    return latest.select("delivery_id", F.inline(F.filter(rows, lambda r: r.isNotNull())))
