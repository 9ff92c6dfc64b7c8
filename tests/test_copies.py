"""Exact-copy detection on hand-built rows with nulls, blanks and repeats."""

import re

from feedmart.operators.copies import PROBED_COLUMNS, copy_groups, split_by_fingerprint

ROWS = [
    ("a", None, "x"),
    ("a", None, "x"),
    ("a", None, "x"),
    ("a", "", "x"),  # empty text is not null
    ("b", "1", None),
    ("b", "1", None),
    ("c", "2", "z"),
    (None, None, None),
    (None, None, None),
]


def test_copy_groups(spark):
    df = spark.createDataFrame(ROWS, "k string, v string, w string")
    got = {(tuple(r[:3]), r["_n"]) for r in copy_groups(df).collect()}
    assert got == {(("a", None, "x"), 3), (("b", "1", None), 2), ((None, None, None), 2)}


def test_split_accounts_for_every_row(spark):
    df = spark.createDataFrame(ROWS, "k string, v string, w string")
    singles, groups = split_by_fingerprint(df)
    total = singles.count() + sum(r["_n"] for r in groups.collect())
    assert total == len(ROWS)
    assert {tuple(r) for r in singles.collect()} == {("a", "", "x"), ("c", "2", "z")}


def test_no_copies(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    assert copy_groups(df).count() == 0
    singles, groups = split_by_fingerprint(df)
    assert singles.count() == 2 and groups.count() == 0


def test_copies_of_the_feed(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/consumer_feed.parquet")
    got = sorted(tuple(str(x) for x in r) for r in copy_groups(feed).collect())
    want = sorted(
        tuple(str(x) for x in r)
        for r in feed.groupBy(*feed.columns).count().where("count > 1").collect()
    )
    assert got == want


def test_copies_in_a_wide_table_are_sought_in_some_columns_first(spark, tmp_path):
    names = [f"c{i}" for i in range(200)]
    row = ["v"] * 200
    rows = [row, row, ["w", *row[1:]], [*row[:-1], "w"]] + [[*row[:i], None, *row[i + 1 :]] for i in range(200)]
    spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).write.parquet(f"{tmp_path}/wide")
    groups = copy_groups(spark.read.parquet(f"{tmp_path}/wide"))
    assert [tuple(r) for r in groups.collect()] == [(*row, 2)]
    plan = spark._jvm.PythonSQLUtils.explainString(groups._jdf.queryExecution(), "formatted")
    widths = {int(n) for n in re.findall(r"Scan parquet.*\nOutput \[(\d+)\]", plan)}
    assert max(widths) == 200 and min(widths) <= PROBED_COLUMNS
