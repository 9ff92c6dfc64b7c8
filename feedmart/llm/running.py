"""Running sums over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sums_before(rows: DataFrame, group: list[str], part: Column, order: list[Column], sums: dict[str, str]) -> DataFrame:
    """Add, for each ``name: value`` of ``sums``, the sum of ``value`` over the group's earlier rows.

    ``part`` cuts a group into stretches and must rise with ``order``. Stretches are summed apart
    from each other, so that no task gets a whole group. Neither ``group`` nor ``part`` may be null.
    """
    rows = rows.withColumn("part", part)
    earlier = Window.unboundedPreceding, -1
    over_parts = Window.partitionBy(*group).orderBy("part").rowsBetween(*earlier)
    inside = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(*earlier)
    parts = rows.groupBy(*group, "part").agg(*[F.sum(value).alias(f"{name}_sum") for name, value in sums.items()])
    parts = parts.select(*group, "part", *[F.sum(f"{name}_sum").over(over_parts).alias(f"{name}_parts") for name in sums])
    added = {
        name: F.coalesce(f"{name}_parts", F.lit(0)) + F.coalesce(F.sum(value).over(inside), F.lit(0)) for name, value in sums.items()
    }
    return rows.join(parts, [*group, "part"]).withColumns(added).drop("part", *[f"{name}_parts" for name in sums])
