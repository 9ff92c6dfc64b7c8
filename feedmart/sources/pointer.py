"""The batch pointer: a small text file whose lines name the deliveries of the feed.

Each line names one delivery. Lines end at LF, CRLF or a lone CR; names are trimmed and
blank lines are ignored. The *current* delivery is the last non-blank line; the *listed*
deliveries are the distinct names in order of first appearance. Every rewrite of the file
is kept in ``pointer_log`` as one version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Line ends of the pointer file, longest first so that CRLF is one break.
LINE_BREAK = r"\r\n|\r|\n"


@dataclass(frozen=True)
class PointerListing:
    """What one version of the pointer file announces."""

    version_no: int | None
    lines: tuple[str, ...]

    @property
    def current(self) -> str:
        if not self.lines:
            raise ValueError("The batch pointer names no delivery: it is empty or blank.")
        return self.lines[-1]

    @property
    def listed(self) -> tuple[str, ...]:
        seen: dict[str, None] = {}
        for name in self.lines:
            seen.setdefault(name, None)
        return tuple(seen)

    def position(self, delivery_id: str) -> int | None:
        """1-based place among the listed deliveries, or None."""
        try:
            return self.listed.index(delivery_id) + 1
        except ValueError:
            return None

    @property
    def previous_and_last(self) -> tuple[str, str]:
        """The last listed delivery and the one before it, for delivery-to-delivery diffs."""
        listed = self.listed
        if len(listed) < 2:
            raise ValueError("Comparing deliveries needs at least two listed deliveries.")
        return listed[-2], listed[-1]


def pointer_lines(pointer_log: DataFrame) -> DataFrame:
    """One row per non-blank line of every pointer version.

    Columns: version_no, written_at, line_no (0-based place in the file), delivery_id.
    """
    exploded = pointer_log.select(
        "version_no",
        "written_at",
        F.posexplode(F.split(F.col("content"), LINE_BREAK)).alias("line_no", "raw"),
    )
    return exploded.select(
        "version_no", "written_at", "line_no", F.trim(F.col("raw")).alias("delivery_id")
    ).where(F.col("delivery_id") != F.lit(""))


def resolve_pointer(pointer_log: DataFrame, version_no: int | None = None) -> PointerListing:
    """Read the pointer version ``version_no`` (default: the greatest) into a listing.

    Only the chosen version's handful of lines reach Spark's driver; they become literal
    filters, so the feed scan is pruned to the deliveries a job needs.
    """
    if version_no is None:
        latest = pointer_log.agg(F.max("version_no").alias("v")).first()
        version_no = latest["v"] if latest is not None else None
        if version_no is None:
            raise ValueError("The pointer log holds no version.")
    rows = (
        pointer_lines(pointer_log.where(F.col("version_no") == F.lit(version_no)))
        .select("line_no", "delivery_id")
        .collect()
    )
    lines = tuple(r["delivery_id"] for r in sorted(rows, key=lambda r: r["line_no"]))
    return PointerListing(version_no=version_no, lines=lines)


def read_pointer_text(spark, path: str) -> PointerListing:
    """Read a pointer file straight from storage, e.g. ``<feed>/notification.txt``."""
    text_df = spark.read.text(path, wholetext=True).select(F.col("value").alias("content"))
    versioned = text_df.select(
        F.lit(1).cast("bigint").alias("version_no"),
        F.lit(None).cast("timestamp").alias("written_at"),
        "content",
    )
    return resolve_pointer(versioned, 1)


# Cross-check SQL (DuckDB) fragments shared by the reports' SQL cross-checks: the lines of
# the latest pointer version, the listed deliveries with their 1-based position, the
# current delivery, and the current delivery's feed rows.
POINTER_SQL_CTES = r"""
_latest AS (
    SELECT regexp_split_to_array(content, '\r\n|\r|\n') AS arr
    FROM pointer_log ORDER BY version_no DESC LIMIT 1
),
_lines AS (
    SELECT trim(arr[i]) AS delivery_id, i FROM _latest, range(1, len(arr) + 1) AS t(i)
),
listed AS (
    SELECT delivery_id, CAST(row_number() OVER (ORDER BY min(i)) AS INTEGER) AS position
    FROM _lines WHERE delivery_id <> '' GROUP BY delivery_id
),
current_delivery AS (
    SELECT delivery_id FROM _lines WHERE delivery_id <> '' ORDER BY i DESC LIMIT 1
),
cur AS (
    SELECT f.* FROM consumer_feed f WHERE f.delivery_id = (SELECT delivery_id FROM current_delivery)
)
"""
