"""Result tables that micro-batches update idempotently.

A table is kept as numbered snapshots. Beside each lies a record of the last micro-batch that
it holds of every stream writing to the table. A micro-batch replayed after a restart is
skipped; one of a stream with a new checkpoint, whose numbers start again, is not.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Snapshots that one run keeps; their folders are reused in turn.
KEPT = 4
_RECORD = "version long, snapshot string, applied map<string,long>"


class BatchTable:
    """A table with one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._run = uuid.uuid4().hex

    def _latest(self) -> Row | None:
        records = self.spark.read.schema(_RECORD).option("recursiveFileLookup", True)
        try:
            return records.parquet(f"{self.root}/records").orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current(self) -> DataFrame | None:
        latest = self._latest()
        return self.spark.read.parquet(latest["snapshot"]) if latest else None

    def apply(self, stream: str, batch_id: int, update: Callable[[DataFrame | None], DataFrame]) -> None:
        """Write ``update(current table)`` as the next snapshot, once per stream and batch id."""
        latest = self._latest()
        version, applied = (latest["version"] + 1, latest["applied"]) if latest else (1, {})
        if batch_id <= applied.get(stream, -1):
            return
        place = f"{self._run}/{version % KEPT}"
        snapshot = f"{self.root}/snapshots/{place}"
        update(self.spark.read.parquet(latest["snapshot"]) if latest else None).write.mode("overwrite").parquet(snapshot)
        record = self.spark.createDataFrame([(version, snapshot, applied | {stream: batch_id})], _RECORD)
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/records/{place}")


def update_table(
    rows: DataFrame,
    table: BatchTable,
    update: Callable[[DataFrame, DataFrame | None], DataFrame],
    checkpoint: str,
    available_now: bool = True,
    output_mode: str = "append",
) -> StreamingQuery:
    """Replace ``table`` by ``update(micro-batch, current table)`` for each micro-batch of ``rows``."""
    spark, name = rows.sparkSession, f"table-{uuid.uuid4().hex}"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark stores a stream's id in its checkpoint, so it outlives restarts.
        stream = next(query.id for query in spark.streams.active if query.name == name)
        table.apply(stream, batch_id, lambda current: update(batch, current))

    writer = rows.writeStream.queryName(name).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(on_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
