"""Single steps of a publish run, and reading a raw zone laid out as folders."""

import os

import pytest

from feedmart.plans import steps
from feedmart.sources.tables import read_delivery

WIDTH = {
    steps.scan_latest_batch: 780,
    steps.add_load_timestamp: 3,
    steps.add_channel_tags: 4,
    steps.add_link_keys: 4,
    steps.add_current_flag: 3,
    steps.add_product_key: 3,
    steps.project_columns: 39,
    steps.rename_columns: 39,
    steps.project_repeated_source: 2,
    steps.cast_string: 30,
    steps.cast_tinyint: 396,
    steps.cast_smallint: 5,
    steps.cast_int: 8,
    steps.cast_decimal_3_2: 321,
    steps.cast_decimal_4_2: 10,
    steps.cast_decimal_5_2: 8,
    steps.product_population: 205,
    steps.product_household_purchases: 187,
    steps.product_household_interests: 116,
    steps.product_household_percentages: 98,
    steps.product_age: 168,
    steps.product_individual: 46,
}


@pytest.mark.parametrize("job, width", list(WIDTH.items()), ids=[j.__name__ for j in WIDTH])
def test_step_widths(spark, sf0001, job, width):
    df = job(spark, sf0001)
    assert len(df.columns) == width
    current = steps.scan_latest_batch(spark, sf0001).count()
    assert df.count() == current


def test_repeated_source_copies_agree(spark, sf0001):
    df = steps.project_repeated_source(spark, sf0001)
    a, b = df.columns
    assert df.where(~df[a].eqNullSafe(df[b])).count() == 0


def test_sink_overwrite_keeps_only_the_new_snapshot(spark, sf0001):
    assert steps.sink_overwrite(spark, sf0001).count() == steps.scan_latest_batch(spark, sf0001).count()


POINTERS = [
    ("batch_b\nbatch_a\n", "batch_a"),
    ("batch_b\r\nbatch_a", "batch_a"),
    ("batch_b\nbatch_a\n\n", "batch_a"),
    ("  batch_a  ", "batch_a"),
]


@pytest.mark.parametrize("content, current", POINTERS)
def test_read_latest_delivery_from_raw_zone(spark, scratch, content, current):
    root = scratch + "/feed"
    # The older delivery holds even ids, the current one odd ids; the current name sorts first.
    spark.range(10).where("id % 2 = 0").write.parquet(root + "/batch_b")
    spark.range(10).where("id % 2 = 1").write.parquet(root + "/batch_a")
    local = root[len("file:"):] if root.startswith("file:") else root
    with open(os.path.join(local, "notification.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write(content)
    ids = sorted(r.id for r in read_delivery(spark, root).collect())
    assert ids == [1, 3, 5, 7, 9]
