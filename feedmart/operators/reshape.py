"""Turning one wide row of per-column measures into one row per column.

Jobs that measure every column of a product aggregate all columns in a single pass (one
wide row per group, combined map-side), then unpivot that small result here. That keeps
the scan to one pass and the shuffle to one row per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_structs(df: DataFrame, keep: Sequence[str], entries: Sequence[Column]) -> DataFrame:
    """``keep`` columns plus the fields of one struct per entry, one output row per entry."""
    if not entries:
        raise ValueError("Nothing to unpivot.")
    return df.select(*[F.col(c) for c in keep], F.inline(F.array(*entries)))


def label_struct(labels: dict[str, object], values: dict[str, Column]) -> Column:
    """A struct of literal labels followed by measure columns."""
    parts = [F.lit(v).alias(k) for k, v in labels.items()]
    parts += [c.alias(k) for k, c in values.items()]
    return F.struct(*parts)


# Aggregate expressions per pass. Planning and code generation grow faster than linearly
# with the width of one aggregate, while column pruning lets every pass read only its own
# columns, so several narrow passes read the same bytes as one wide pass, but plan and run
# much faster.
MEASURES_PER_PASS = 200


def measure_columns(
    df: DataFrame,
    labels: Sequence[str],
    items: Sequence[tuple[Sequence[str], Sequence[str]]],
    measures: Sequence[str],
    group_by: Sequence[str] = (),
    per_pass: int | None = None,
) -> DataFrame:
    """Aggregate many per-column measures and return them one row per item.

    ``items``: per item, its label values (strings, one per ``labels``) and one SQL
    aggregate expression per ``measures``. The result has columns ``group_by``,
    ``labels`` and ``measures``. Items are aggregated in passes of at most ``per_pass``
    expressions, each pass combined map-side, and the passes are unioned into one job.
    """
    from feedmart.functions.convert import quote, sql_text

    if not items:
        raise ValueError("No columns to measure.")
    per_item = max(1, len(measures))
    step = max(1, (per_pass or MEASURES_PER_PASS) // per_item)
    parts = []
    keys = [quote(g) for g in group_by]
    for start in range(0, len(items), step):
        chunk = items[start : start + step]
        aggs = []
        stack_args = []
        for k, (label_values, exprs) in enumerate(chunk):
            names = [f"m{k}_{j}" for j in range(len(exprs))]
            aggs += [f"{e} AS {n}" for e, n in zip(exprs, names)]
            stack_args += [sql_text(v) for v in label_values] + names
        if keys:
            grouped = df.groupBy(*[F.col(k) for k in keys]).agg(*[F.expr(a) for a in aggs])
        else:
            grouped = df.selectExpr(*aggs)
        out_cols = ", ".join(quote(c) for c in (*labels, *measures))
        generator = f"stack({len(chunk)}, {', '.join(stack_args)}) AS ({out_cols})"
        parts.append(grouped.selectExpr(*keys, generator))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
