"""The raw zone as seen through object-store notifications and the pointer's history.

Notifications arrive at least once: a redelivered notification repeats its whole row, so
any copy serves. Per object key, the notification with the greatest ``sequencer`` tells
the object's current state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.sources.pointer import POINTER_SQL_CTES as _CTES
from feedmart.sources.pointer import pointer_lines
from feedmart.sources.tables import DELIVERY_COLUMN, FeedTables

# Layout of the raw zone: one folder per delivery under the feed prefix, plus the pointer.
FEED_PREFIX = "PROSPECT/feed/"
POINTER_KEY = FEED_PREFIX + "notification.txt"
MARKER_NAME = "_SUCCESS"
CREATED_PREFIX = "ObjectCreated"


def delivery_of_key(object_key: Column) -> Column:
    """The delivery folder of an object key, null for keys outside a delivery folder."""
    seg = F.regexp_extract(object_key, r"^PROSPECT/feed/([^/]+)/", 1)
    return F.when(seg != F.lit(""), seg)


def current_objects(landing_log: DataFrame) -> DataFrame:
    """Per object key (pointer excluded) the latest notification, if it is a creation.

    Copies of a notification are identical, so the greatest sequencer can be taken without
    removing copies first; ``max_by`` combines map-side.
    """
    latest = (
        landing_log.where(F.col("object_key") != F.lit(POINTER_KEY))
        .groupBy("object_key")
        .agg(
            F.max_by(
                F.struct("event_name", "size_bytes", "etag", "event_ts"), F.col("sequencer")
            ).alias("last")
        )
    )
    return latest.where(F.col("last.event_name").startswith(CREATED_PREFIX)).select(
        "object_key",
        delivery_of_key(F.col("object_key")).alias(DELIVERY_COLUMN),
        F.col("object_key").endswith("/" + MARKER_NAME).alias("is_marker"),
        F.col("last.size_bytes").alias("size_bytes"),
        F.col("last.etag").alias("etag"),
        F.col("last.event_ts").alias("last_event_ts"),
    )


def landing_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current data files and markers of the raw zone, rebuilt from notifications."""
    return current_objects(FeedTables(spark, tables_dir).landing_log)


def delivery_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: landed files and bytes, marker, pointer listing, feed rows, completeness."""
    tables = FeedTables(spark, tables_dir)
    files = current_objects(tables.landing_log).where(F.col(DELIVERY_COLUMN).isNotNull())
    landed = files.groupBy(DELIVERY_COLUMN).agg(
        F.count(F.when(~F.col("is_marker"), F.lit(1))).alias("data_files"),
        F.sum(F.when(~F.col("is_marker"), F.col("size_bytes"))).alias("data_bytes"),
        F.max(F.col("is_marker")).alias("has_marker"),
        F.min(F.when(~F.col("is_marker"), F.col("last_event_ts"))).alias("first_file_ts"),
        F.max(F.when(~F.col("is_marker"), F.col("last_event_ts"))).alias("last_file_ts"),
    )
    fed = tables.feed.groupBy(DELIVERY_COLUMN).agg(F.count(F.lit(1)).alias("feed_rows"))
    listed = spark.createDataFrame(
        [(d,) for d in tables.pointer.listed], f"{DELIVERY_COLUMN} string"
    ).withColumn("listed", F.lit(True))
    out = landed.join(fed, DELIVERY_COLUMN, "full").join(listed, DELIVERY_COLUMN, "full")
    data_files = F.coalesce("data_files", F.lit(0)).cast("bigint")
    feed_rows = F.coalesce("feed_rows", F.lit(0)).cast("bigint")
    has_marker = F.coalesce("has_marker", F.lit(False))
    return out.select(
        DELIVERY_COLUMN,
        data_files.alias("data_files"),
        F.coalesce("data_bytes", F.lit(0)).cast("bigint").alias("data_bytes"),
        has_marker.alias("has_marker"),
        "first_file_ts",
        "last_file_ts",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        feed_rows.alias("feed_rows"),
        (has_marker & (data_files > 0) & (feed_rows > 0)).alias("complete"),
    )


# An upload that follows the one before it sooner than this belongs to the same session.
SESSION_GAP_SECONDS = 30 * 60


def upload_sessions(landing_log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Uploads of each delivery's data files, grouped into sessions without a gap.

    Uploads in the same stretch of ``gap_seconds`` on the clock are always closer than a gap, so
    they are first summed by stretch. Only these sums, whose number depends on the time and not on
    the number of files, are put in order per delivery.
    """
    key = F.col("object_key")
    data_file = key.startswith(FEED_PREFIX) & key.rlike(r"^[^/]+/[^/]+/[^/]+/[^/]+\.snappy\.parquet$")
    uploads = landing_log.where(F.col("event_name").startswith(CREATED_PREFIX) & data_file).dropDuplicates(["message_id"])
    uploads = uploads.select(
        delivery_of_key(key).alias(DELIVERY_COLUMN),
        "object_key",
        "event_ts",
        F.coalesce("size_bytes", F.lit(0)).alias("size_bytes"),
        F.floor(F.unix_micros("event_ts") / (gap_seconds * 1_000_000)).alias("stretch"),
    )
    per_file = uploads.groupBy(DELIVERY_COLUMN, "stretch", "object_key").agg(
        F.count(F.lit(1)).alias("uploads"), F.sum("size_bytes").alias("bytes"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last")
    )
    stretches = per_file.groupBy(DELIVERY_COLUMN, "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy(DELIVERY_COLUMN).orderBy("stretch")
    waited = F.unix_micros("first") - F.lag(F.unix_micros("last")).over(in_order)
    starts = stretches.withColumn("starts", F.when(waited < gap_seconds * 1_000_000, None).otherwise(F.col("first")))
    session = F.last("starts", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    placed = per_file.join(starts.select(DELIVERY_COLUMN, "stretch", session.alias("session_start")), [DELIVERY_COLUMN, "stretch"])
    # Each file once per session, then the session's files.
    files = placed.groupBy(DELIVERY_COLUMN, "session_start", "object_key").agg(
        F.sum("uploads").alias("uploads"), F.sum("bytes").alias("bytes"), F.max("last").alias("last")
    )
    return files.groupBy(DELIVERY_COLUMN, "session_start").agg(
        F.max("last").alias("session_end"), F.sum("uploads").alias("uploads"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")
    )


def delivery_upload_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload sessions per delivery: several of them point to a stopped upload or replaced files."""
    return upload_sessions(FeedTables(spark, tables_dir).landing_log)


# Notifications later than this after their event count as late.
LATE_AFTER_SECONDS = 3600


def delay_seconds(received: Column, event: Column) -> Column:
    return ((F.unix_micros(received) - F.unix_micros(event)) / F.lit(1_000_000)).cast("double")


def late_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications received more than an hour after the object changed, one per message."""
    log = FeedTables(spark, tables_dir).landing_log
    delay = delay_seconds(F.col("received_ts"), F.col("event_ts"))
    # The filter is per row and copies are identical, so filtering first shrinks the dedup.
    late = log.where(delay > F.lit(LATE_AFTER_SECONDS)).dropDuplicates(["message_id"])
    return late.select(
        "message_id", "event_name", "object_key", "event_ts", "received_ts", delay.alias("delay_seconds")
    )


def out_of_order_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed deliveries announced after a delivery with a later date in its name."""
    tables = FeedTables(spark, tables_dir)
    listed = spark.createDataFrame(
        list(enumerate(tables.pointer.listed, start=1)), f"position int, {DELIVERY_COLUMN} string"
    )
    dated = listed.withColumn(
        "name_date", F.try_to_date(F.substring(DELIVERY_COLUMN, 1, 8), "yyyyMMdd")
    )
    earlier = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    flagged = dated.withColumn(
        "out_of_order",
        F.coalesce(F.max("name_date").over(earlier) > F.col("name_date"), F.lit(False)),
    )
    created = tables.landing_log.where(F.col("event_name").startswith(CREATED_PREFIX))
    first = (
        created.select(delivery_of_key(F.col("object_key")).alias(DELIVERY_COLUMN), "event_ts")
        .where(F.col(DELIVERY_COLUMN).isNotNull())
        .groupBy(DELIVERY_COLUMN)
        .agg(F.min("event_ts").alias("first_landed"))
    )
    out = flagged.join(first, DELIVERY_COLUMN, "left")
    return out.select(DELIVERY_COLUMN, "position", "name_date", "out_of_order", "first_landed")


def pointer_resolution_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pointer version with the delivery it made current and that delivery's rows."""
    tables = FeedTables(spark, tables_dir)
    lines = pointer_lines(tables.pointer_log)
    per_version = lines.groupBy("version_no").agg(
        F.max_by("delivery_id", "line_no").alias("current_delivery"),
        F.countDistinct("delivery_id").alias("listed"),
    )
    versions = tables.pointer_log.select("version_no", "written_at").join(per_version, "version_no", "left")
    fed = tables.feed.groupBy(DELIVERY_COLUMN).agg(F.count(F.lit(1)).alias("feed_rows"))
    joined = versions.join(
        fed, versions["current_delivery"] == fed[DELIVERY_COLUMN], "left"
    )
    w = Window.orderBy("version_no")
    previous = F.lag("current_delivery").over(w)
    first = F.row_number().over(w) == 1
    return joined.select(
        "version_no",
        "written_at",
        "current_delivery",
        F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
        F.coalesce("feed_rows", F.lit(0)).cast("bigint").alias("feed_rows"),
        (first | ~F.col("current_delivery").eqNullSafe(previous)).alias("changed"),
    )



# Cross-check SQL (DuckDB, tables as views under their names) of the reports above.

_CURRENT_OBJECTS_SQL = """_last AS (
    SELECT object_key, arg_max(struct_pack(event_name, size_bytes, etag, event_ts), sequencer) AS last
    FROM landing_log WHERE object_key <> 'PROSPECT/feed/notification.txt' GROUP BY 1
),
_current AS (
    SELECT object_key, nullif(regexp_extract(object_key, '^PROSPECT/feed/([^/]+)/', 1), '') AS delivery_id,
           ends_with(object_key, '/_SUCCESS') AS is_marker, last.size_bytes AS size_bytes,
           last.etag AS etag, CAST(last.event_ts AS TIMESTAMP) AS last_event_ts
    FROM _last WHERE starts_with(last.event_name, 'ObjectCreated')
)"""

LANDING_FILE_INVENTORY_SQL = f"""WITH {_CURRENT_OBJECTS_SQL}
SELECT object_key, delivery_id, is_marker, size_bytes, etag, last_event_ts FROM _current"""

DELIVERY_COMPLETENESS_SQL = f"""WITH {_CTES}, {_CURRENT_OBJECTS_SQL},
ld AS (
    SELECT delivery_id, count(*) FILTER (WHERE NOT is_marker) AS data_files,
           coalesce(sum(size_bytes) FILTER (WHERE NOT is_marker), 0) AS data_bytes, bool_or(is_marker) AS has_marker,
           min(last_event_ts) FILTER (WHERE NOT is_marker) AS first_file_ts,
           max(last_event_ts) FILTER (WHERE NOT is_marker) AS last_file_ts
    FROM _current WHERE delivery_id IS NOT NULL GROUP BY 1
),
fr AS (SELECT delivery_id, count(*) AS n FROM consumer_feed GROUP BY 1),
ids AS (SELECT delivery_id FROM ld UNION SELECT delivery_id FROM fr UNION SELECT delivery_id FROM listed)
SELECT ids.delivery_id, coalesce(ld.data_files, 0) AS data_files, coalesce(ld.data_bytes, 0) AS data_bytes,
       coalesce(ld.has_marker, false) AS has_marker, ld.first_file_ts, ld.last_file_ts,
       ls.position IS NOT NULL AS listed, coalesce(fr.n, 0) AS feed_rows,
       coalesce(ld.has_marker, false) AND coalesce(ld.data_files, 0) > 0 AND coalesce(fr.n, 0) > 0 AS complete
FROM ids LEFT JOIN ld USING (delivery_id) LEFT JOIN fr USING (delivery_id) LEFT JOIN listed ls USING (delivery_id)"""

LATE_NOTIFICATIONS_SQL = """SELECT DISTINCT message_id, event_name, object_key,
       CAST(event_ts AS TIMESTAMP) AS event_ts, CAST(received_ts AS TIMESTAMP) AS received_ts,
       (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 AS delay_seconds
FROM landing_log WHERE epoch_us(received_ts) - epoch_us(event_ts) > 3600000000"""

OUT_OF_ORDER_DELIVERIES_SQL = f"""WITH {_CTES},
d AS (SELECT delivery_id, position, CAST(try_strptime(substr(delivery_id, 1, 8), '%Y%m%d') AS DATE) AS name_date FROM listed),
fl AS (SELECT regexp_extract(object_key, '^PROSPECT/feed/([^/]+)/', 1) AS delivery_id, CAST(min(event_ts) AS TIMESTAMP) AS first_landed
       FROM landing_log WHERE starts_with(event_name, 'ObjectCreated') GROUP BY 1)
SELECT d.delivery_id, d.position, d.name_date,
       coalesce(max(d.name_date) OVER (ORDER BY d.position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > d.name_date, false)
         AS out_of_order,
       fl.first_landed
FROM d LEFT JOIN fl USING (delivery_id)"""

POINTER_RESOLUTION_HISTORY_SQL = r"""WITH s AS (SELECT version_no, regexp_split_to_array(content, '\r\n|\r|\n') AS arr FROM pointer_log),
ln AS (SELECT version_no, trim(arr[i]) AS d, i FROM s, range(1, len(arr) + 1) AS t(i)),
v AS (SELECT version_no, arg_max(d, i) FILTER (WHERE d <> '') AS cur,
             count(DISTINCT d) FILTER (WHERE d <> '') AS listed FROM ln GROUP BY 1),
fr AS (SELECT delivery_id, count(*) AS n FROM consumer_feed GROUP BY 1)
SELECT p.version_no, CAST(p.written_at AS TIMESTAMP) AS written_at, v.cur AS current_delivery, coalesce(v.listed, 0) AS listed,
       coalesce(fr.n, 0) AS feed_rows,
       (row_number() OVER (ORDER BY p.version_no) = 1)
         OR (lag(v.cur) OVER (ORDER BY p.version_no) IS DISTINCT FROM v.cur) AS changed
FROM pointer_log p LEFT JOIN v USING (version_no) LEFT JOIN fr ON fr.delivery_id = v.cur"""

DELIVERY_UPLOAD_SESSIONS_SQL = r"""WITH u AS (
    SELECT DISTINCT message_id, split_part(object_key, '/', 3) AS delivery_id, object_key, event_ts, coalesce(size_bytes, 0) AS size_bytes
    FROM landing_log
    WHERE starts_with(event_name, 'ObjectCreated') AND regexp_matches(object_key, '^PROSPECT/feed/[^/]+/[^/]+\.snappy\.parquet$')
),
s AS (
    SELECT *, CASE WHEN event_ts - lag(event_ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM u WINDOW w AS (PARTITION BY delivery_id ORDER BY event_ts)
),
n AS (SELECT *, sum(starts) OVER (PARTITION BY delivery_id ORDER BY event_ts) AS session FROM s)
SELECT delivery_id, CAST(min(event_ts) AS TIMESTAMP) AS session_start, CAST(max(event_ts) AS TIMESTAMP) AS session_end,
       count(*) AS uploads, count(DISTINCT object_key) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM n GROUP BY delivery_id, session"""
