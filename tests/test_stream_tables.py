"""Tables kept by streams: late listings, replays, new checkpoints and bounded storage."""

import glob
from feedmart.sources.tables import FeedTables
from feedmart.streaming.tables import KEPT, BatchTable, update_table


def test_batches_count_once_per_stream(spark, scratch):
    def add(n):
        return lambda current: spark.range(n) if current is None else current.union(spark.range(n))

    table = BatchTable(spark, scratch)
    assert table.current() is None
    table.apply("first", 0, add(3))
    table.apply("first", 0, add(3))
    table.apply("second", 0, add(2))
    BatchTable(spark, scratch).apply("first", 0, add(3))
    assert table.current().count() == 5
    for batch in range(1, KEPT + 3):
        table.apply("first", batch, add(1))
    assert table.current().count() == 5 + KEPT + 2
    assert len(glob.glob(f"{scratch.removeprefix('file:')}/snapshots/*/*")) == KEPT


def test_new_checkpoint_over_an_old_table(spark, scratch):
    def add(batch, current):
        return batch if current is None else current.union(batch)

    for folder, n in (("a", 4), ("b", 5), ("b", 5)):  # the last run finds nothing new
        spark.range(n).coalesce(1).write.mode("ignore").parquet(f"{scratch}/{folder}")
        rows = spark.readStream.schema("id long").parquet(f"{scratch}/{folder}")
        update_table(rows, BatchTable(spark, f"{scratch}/table"), add, f"{scratch}/checkpoint-{folder}").awaitTermination()
    assert BatchTable(spark, f"{scratch}/table").current().count() == 9
