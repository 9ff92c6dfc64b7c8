"""Losses by conversion, counted per group over repeated values."""

from feedmart.operators.dictionary import Field
from feedmart.plans.quality import loss_measures


def test_repeated_values_count_each_time(spark):
    rows = spark.createDataFrame(
        [("a", "1", "x"), ("a", "999", "x"), ("a", "999", None), ("a", "", "y"), ("b", None, "")], "g string, n string, t string"
    )
    fields = [("P", Field(position=8, source="n", type="tinyint", target="N")), ("P", Field(position=9, source="t", type="string", target="T"))]
    want = {("a", "N", 4, 3), ("a", "T", 3, 0), ("b", "N", 0, 0), ("b", "T", 1, 0)}
    for per_pass in (None, 1):
        found = loss_measures(rows, fields, group_by=["g"], per_pass=per_pass)
        assert {(r["g"], r["target_column"], r["non_null_inputs"], r["lost"]) for r in found.collect()} == want
    empty = loss_measures(rows.limit(0), fields)
    assert {(r["target_column"], r["non_null_inputs"], r["lost"]) for r in empty.collect()} == {("N", 0, 0), ("T", 0, 0)}
