"""Announced against landed deliveries, over small made-up streams that stop and start again."""

from datetime import datetime, timedelta

from feedmart.streaming.announcements import announcement_report, match_announcements

START = datetime(2024, 3, 1)
LOG = "event_name string, object_key string, event_ts timestamp, received_ts timestamp"
VERSIONS = "version_no long, written_at timestamp, content string"


def at(hours):
    return START + timedelta(hours=hours)


def landed(delivery, hours, received=None, event="ObjectCreated:Put", name="_SUCCESS"):
    return event, f"PROSPECT/feed/{delivery}/{name}", at(hours), at(hours if received is None else received)


class Streams:
    """Two folders that files arrive in, and the stream that reads them."""

    def __init__(self, spark, root):
        self.spark, self.root, self.files = spark, root, 0

    def arrive(self, notifications=(), versions=()):
        for folder, rows, schema in (("log", notifications, LOG), ("pointer", versions, VERSIONS)):
            self.files += 1
            self.spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{self.root}/{folder}/{self.files}")
        log, pointer = (
            self.spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(f"{self.root}/{folder}")
            for folder, schema in (("log", LOG), ("pointer", VERSIONS))
        )
        query = match_announcements(log, pointer, f"{self.root}/revisions", f"{self.root}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None

    def report(self, **options):
        rows = announcement_report(self.spark, f"{self.root}/revisions", **options).collect()
        assert len({(r.delivery_id, r.status) for r in rows}) == len(rows)
        return {(r.delivery_id, r.status): (r.announced_at, r.landed_at) for r in rows}


def test_missing_counterparts_are_reported_after_a_day(spark, scratch):
    streams = Streams(spark, scratch)
    streams.arrive([landed("a", 0), landed("b", 1), landed("b", 1), landed("x", 2, name="part.snappy.parquet")], [(1, at(3), "a\r\n c \r\r")])
    matched = {("a", "matched"): (at(3), at(0))}
    assert streams.report() == matched
    missing = {("b", "not_announced"): (None, at(1)), ("c", "not_landed"): (at(3), None)}
    assert streams.report(ended=True) == matched | missing

    # Any notification moves the clock: b is overdue after hour 25, c only after hour 27.
    streams.arrive([landed("x", 26, name="part.snappy.parquet")])
    assert streams.report() == matched | {("b", "not_announced"): (None, at(1))}
    streams.arrive([landed("x", 28, name="part.snappy.parquet")], [(2, at(4), "a\nc\n")])
    assert streams.report() == matched | missing
    # A late notification is still taken in, and corrects what was reported.
    streams.arrive([landed("c", 5, received=60), landed("a", 40)])
    assert streams.report() == matched | {("b", "not_announced"): (None, at(1)), ("c", "matched"): (at(3), at(5))}
    before = spark.read.parquet(f"{scratch}/revisions").count()
    streams.arrive()
    assert spark.read.parquet(f"{scratch}/revisions").count() == before


def test_more_than_a_day_apart(spark, scratch):
    streams = Streams(spark, scratch)
    removed = landed("e", 1, event="ObjectRemoved:Delete")
    # Versions may come in any order; the lowest one announces.
    streams.arrive([landed("d", 0), landed("f", 24), removed], [(3, at(50), "d\nf"), (2, at(30), "d"), (1, at(0), "f")])
    assert streams.report(ended=True) == {
        ("d", "not_landed"): (at(30), None), ("d", "not_announced"): (None, at(0)), ("f", "matched"): (at(0), at(24)),
    }
