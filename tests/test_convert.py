"""Type conversion of raw feed text: edge values, built here by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedmart.functions.convert import convert, is_lost
from feedmart.functions.keys import consumer_key, household, normalise_city

CASES = [
    # (raw text, target type, expected value)
    (" 1 ", "tinyint", 1),
    ("01", "tinyint", 1),
    ("+5", "tinyint", 5),
    ("-128", "tinyint", -128),
    ("128", "tinyint", None),
    ("1.9", "tinyint", None),
    ("1e2", "tinyint", None),
    ("Y", "tinyint", None),
    ("", "tinyint", None),
    ("N/A", "tinyint", None),
    ("99999999999", "tinyint", None),
    ("250", "tinyint", None),
    ("0042", "smallint", 42),
    ("90210", "smallint", None),
    ("52000.75", "int", None),
    ("218775", "int", 218775),
    ("0.125", "decimal(3,2)", Decimal("0.13")),
    ("-0.005", "decimal(3,2)", Decimal("-0.01")),
    ("9.994", "decimal(3,2)", Decimal("9.99")),
    ("9.995", "decimal(3,2)", None),
    ("45.5", "decimal(3,2)", None),
    (" 0.25 ", "decimal(3,2)", Decimal("0.25")),
    ("1e-2", "decimal(3,2)", Decimal("0.01")),
    (".5", "decimal(3,2)", Decimal("0.50")),
    ("NaN", "decimal(3,2)", None),
    ("100", "decimal(4,2)", None),
    ("99.995", "decimal(5,2)", Decimal("100.00")),
    ("100", "decimal(5,2)", Decimal("100.00")),
    (" keep  me ", "string", " keep  me "),
    ("", "string", ""),
]


@pytest.mark.parametrize("raw, target_type, expected", CASES)
def test_convert(spark, raw, target_type, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    row = df.select(convert(F.col("v"), target_type).alias("c"), is_lost(F.col("v"), target_type).alias("l")).first()
    assert row["c"] == expected
    assert row["l"] == (expected is None)


def test_null_is_not_lost(spark):
    df = spark.createDataFrame([(None,)], "v string")
    row = df.select(convert(F.col("v"), "tinyint").alias("c"), is_lost(F.col("v"), "tinyint").alias("l")).first()
    assert row["c"] is None and row["l"] is False


def test_keys(spark):
    rows = [
        (" abc123 ", "0000000000000000", "  new   york "),
        ("", " 12ab ", ""),
        (None, None, None),
        ("   ", "   ", "   "),
    ]
    df = spark.createDataFrame(rows, "c string, a string, city string")
    got = df.select(
        consumer_key(F.col("c")), household(F.col("a")), normalise_city(F.col("city"))
    ).collect()
    assert [tuple(r) for r in got] == [
        ("ABC123", None, "NEW YORK"),
        (None, "12AB", None),
        (None, None, None),
        (None, None, None),
    ]
