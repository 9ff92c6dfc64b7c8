"""Resolving the batch pointer: line ends, blanks, spaces and repeats."""

import pytest

from feedmart.sources.pointer import resolve_pointer

CASES = [
    ("batch_b\nbatch_a\n", ("batch_b", "batch_a"), "batch_a"),
    ("batch_b\r\nbatch_a", ("batch_b", "batch_a"), "batch_a"),
    ("batch_b\rbatch_a\r", ("batch_b", "batch_a"), "batch_a"),
    ("batch_b\nbatch_a\n\n", ("batch_b", "batch_a"), "batch_a"),
    ("  batch_a  \n", ("batch_a",), "batch_a"),
    ("a\nb\na\n", ("a", "b"), "a"),
]


@pytest.mark.parametrize("content, listed, current", CASES)
def test_resolve(spark, content, listed, current):
    log = spark.createDataFrame(
        [(1, None, "old\n"), (2, None, content)], "version_no bigint, written_at timestamp, content string"
    )
    p = resolve_pointer(log)
    assert p.version_no == 2
    assert p.listed == listed
    assert p.current == current


def test_blank_pointer_is_an_error(spark):
    log = spark.createDataFrame([(1, None, "\n \r\n")], "version_no bigint, written_at timestamp, content string")
    with pytest.raises(ValueError, match="names no delivery"):
        resolve_pointer(log).current


def test_test_tables_pointer(spark, sf001):
    from feedmart.sources.tables import FeedTables

    p = FeedTables(spark, sf001).pointer
    assert p.current == "20240420_restate"
    assert p.listed[0] == "20240106_full"
    assert "20240601_delta" not in p.listed
