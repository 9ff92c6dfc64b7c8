"""Even shards through a fixed number of virtual slots.

A record's id hashes to one of a few thousand slots, and a small versioned map says which
shard holds each slot. The map is made from the bytes in each slot; to rebalance, it is
edited so that only the slots that must move do, and stored as a new version. Records never
need a new hash.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 4_096
# Share of an even load by which shards may differ before a slot is moved.
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotTotals:
    """Bytes and records in each slot."""

    bytes: list[int]
    records: list[int]


def slot_of(id: Column, slots: int = SLOTS) -> Column:
    """The slot of a record; records without an id share one."""
    return F.pmod(F.xxhash64(id), F.lit(slots)).cast("int")


def slot_totals(records: DataFrame, slot: str = "virtual_slot", size: str = "size", slots: int = SLOTS) -> SlotTotals:
    """Add up ``records`` by slot: at most ``slots`` rows reach the driver."""
    totals = SlotTotals([0] * slots, [0] * slots)
    for row in records.groupBy(F.col(slot).alias("slot")).agg(F.sum(size).alias("bytes"), F.count("*").alias("records")).collect():
        totals.bytes[row["slot"]], totals.records[row["slot"]] = row["bytes"] or 0, row["records"]
    return totals


def assign_slots(totals: SlotTotals, shards: int, current: list[int] | None = None) -> list[int]:
    """The shard of each slot, with near-equal bytes in all shards.

    Without a ``current`` map, slots go to the emptiest shard, largest first. With one, slots
    stay where they are except those that leave the fullest shards for the emptiest.
    """
    if current is None:
        placed = [0] * len(totals.bytes)
        loads = [(0, 0, shard) for shard in range(shards)]
        for slot in sorted(range(len(placed)), key=lambda s: (-totals.bytes[s], s)):
            filled, count, placed[slot] = heapq.heappop(loads)
            heapq.heappush(loads, (filled + totals.bytes[slot], count + 1, placed[slot]))
        return placed

    placed, filled = list(current), [0] * max(shards, max(current, default=0) + 1)
    for slot, shard in enumerate(placed):
        filled[shard] += totals.bytes[slot]
    for shard in range(shards, len(filled)):  # shards that are to be emptied
        for slot in [s for s, at in enumerate(placed) if at == shard]:
            placed[slot] = min(range(shards), key=filled.__getitem__)
            filled[placed[slot]] += totals.bytes[slot]
    while True:
        full, empty = (choose(range(shards), key=filled.__getitem__) for choose in (max, min))
        gap = filled[full] - filled[empty]
        if gap * shards <= TOLERANCE * sum(totals.bytes):
            return placed
        movable = [s for s, at in enumerate(placed) if at == full and 0 < totals.bytes[s] < gap]
        if not movable:
            return placed
        slot = min(movable, key=lambda s: abs(gap - 2 * totals.bytes[s]))
        placed[slot] = empty
        filled[full] -= totals.bytes[slot]
        filled[empty] += totals.bytes[slot]


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A few thousand rows at most, as a DataFrame."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def save_slot_map(spark: SparkSession, folder: str, version: int, placed: list[int]) -> None:
    """Store a version of the map; storing a version that exists fails."""
    rows = [{"virtual_slot": slot, "shard": shard} for slot, shard in enumerate(placed)]
    _table(spark, rows, "virtual_slot int, shard int").coalesce(1).write.parquet(f"{folder.rstrip('/')}/version={version}")


def load_slot_map(spark: SparkSession, folder: str, version: int | None = None) -> list[int]:
    """A version of the map, or the latest one."""
    rows = spark.read.parquet(folder)
    if version is None:
        version = rows.agg(F.max("version")).first()[0]
    chosen = rows.where(F.col("version") == version).select("virtual_slot", "shard").orderBy("virtual_slot")
    return [row["shard"] for row in chosen.collect()]


def latest_slot_map(spark: SparkSession, folder: str) -> tuple[int, list[int] | None]:
    """The latest version and its map; 0 and None where no map is stored yet."""
    try:
        version = spark.read.parquet(folder).agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    return version, load_slot_map(spark, folder, version)


def place_records(records: DataFrame, totals: SlotTotals, placed: list[int], order: str) -> DataFrame:
    """Add each record's ``shard`` and its ``slot``: its place in the shard, gapless from 0.

    Records are numbered within their virtual slot, by ``order``, and each slot starts where
    the shard's earlier slots end, so no task gets a whole shard.
    """
    starts, ends = [], {}
    for slot, shard in enumerate(placed):
        starts.append({"virtual_slot": slot, "shard": shard, "first": ends.get(shard, 0)})
        ends[shard] = ends.get(shard, 0) + totals.records[slot]
    slots = _table(records.sparkSession, starts, "virtual_slot int, shard int, first long")
    number = F.expr(f"row_number() over (partition by virtual_slot order by {order}) - 1")
    # The map has one row for each of the fixed number of slots.
    return (
        records.withColumn("number", number)
        .join(F.broadcast(slots), "virtual_slot")
        .withColumn("slot", F.col("first") + F.col("number"))
        .drop("first", "number")
    )
