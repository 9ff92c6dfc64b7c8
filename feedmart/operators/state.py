"""Small append-only ledgers that make multi-step jobs resumable.

A ledger is a folder of tiny Parquet files, one per recorded step, kept in the shared work
folder. Each append is its own committed write, so after a stop the ledger tells exactly
which steps finished, and a rerun continues with the rest under the same run settings.
"""

from __future__ import annotations

import threading
import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

LEDGER_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("kind", StringType()),
        StructField("item", StringType()),
        StructField("delivery_id", StringType()),
        StructField("load_ts", TimestampType()),
        StructField("seq", LongType()),
        StructField("detail", StringType()),
    ]
)


class Ledger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._lock = threading.Lock()
        self._next_seq: int | None = None

    def entries(self) -> list[Row]:
        try:
            rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(rows, key=lambda r: (r["seq"] if r["seq"] is not None else -1))

    def append(self, **fields) -> None:
        """Record one step; safe to call from several threads of one job."""
        with self._lock:
            seq = fields.pop("seq", None)
            if seq is None:
                if self._next_seq is None:
                    self._next_seq = max((r["seq"] or 0 for r in self.entries()), default=0) + 1
                seq = self._next_seq
            self._next_seq = max(self._next_seq or 0, seq) + 1
            row = {name: fields.get(name) for name in LEDGER_SCHEMA.fieldNames()}
            row["seq"] = seq
            df = self.spark.createDataFrame([row], LEDGER_SCHEMA)
            df.coalesce(1).write.mode("append").parquet(self.path)


class ResumableRun:
    """A run over named items that, after a stop, finishes only the uncommitted ones.

    The run's items, delivery and load time are fixed when it starts and reused on resume, so
    an item that is listed later belongs to the next run.
    """

    def __init__(
        self,
        ledger: Ledger,
        items: list[str],
        delivery_id: str | None,
        load_ts: datetime,
        restart_completed: bool = True,
    ):
        """Resume the last run if unfinished; if finished, start a new run, or with
        ``restart_completed=False`` keep the finished one, leaving nothing pending."""
        self.ledger = ledger
        listed = items
        entries = ledger.entries()
        starts = [e for e in entries if e["kind"] == "start"]
        last = starts[-1] if starts else None
        committed = set()
        if last is not None:
            committed = {
                e["item"] for e in entries if e["kind"] == "commit" and e["run_id"] == last["run_id"]
            }
            items = last["detail"].split("\n") if last["detail"] else items
        finished = last is not None and set(items) <= committed
        if last is not None and (not finished or not restart_completed):
            self.run_id = last["run_id"]
            self.delivery_id = last["delivery_id"]
            self.load_ts = last["load_ts"]
            self.committed = committed
            self.resumed = True
        else:
            self.run_id = uuid.uuid4().hex
            self.delivery_id = delivery_id
            self.load_ts = load_ts
            self.committed = set()
            self.resumed = False
            items = listed
            ledger.append(
                run_id=self.run_id, kind="start", delivery_id=delivery_id, load_ts=load_ts, detail="\n".join(items)
            )
        self.items = items

    @property
    def pending(self) -> list[str]:
        return [i for i in self.items if i not in self.committed]

    def commit(self, item: str, detail: str | None = None) -> None:
        self.ledger.append(
            run_id=self.run_id, kind="commit", item=item, delivery_id=self.delivery_id,
            load_ts=self.load_ts, detail=detail,
        )
        self.committed.add(item)

    def run_pending(self, work, parallelism: int = 1) -> None:
        """Run ``work(item)`` for each pending item and commit it when it returns.

        With ``parallelism`` > 1 the items run as concurrent Spark jobs, which share the
        cluster's executors; each is still committed on its own as soon as it finishes.
        """
        pending = self.pending
        if parallelism <= 1 or len(pending) <= 1:
            for item in pending:
                work(item)
                self.commit(item)
            return
        from concurrent.futures import ThreadPoolExecutor

        def run(item):
            work(item)
            self.commit(item)

        with ThreadPoolExecutor(max_workers=min(parallelism, len(pending))) as pool:
            for future in [pool.submit(run, item) for item in pending]:
                future.result()
