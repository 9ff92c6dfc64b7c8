"""Joins with tables that are small as a rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table of up to so many bytes is sent to all tasks; a larger one is joined by a shuffle.
BROADCAST_BYTES = 16 << 20


def stored_bytes(rows: DataFrame) -> int:
    """About how many bytes the values of ``rows`` take."""
    texts = [name for name, kind in rows.dtypes if kind in ("string", "binary")]
    widths = [F.coalesce(F.octet_length(name), F.lit(0)) for name in texts]
    return rows.agg(F.sum(sum(widths, F.lit(8 * len(rows.columns))))).first()[0] or 0


def join_few(rows: DataFrame, few: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``few`` narrow rows: broadcast up to a measured size, shuffled beyond it.

    ``few`` is read twice, so it should be a stored or checkpointed table.
    """
    return rows.join(F.broadcast(few) if stored_bytes(few) <= BROADCAST_BYTES else few, on, how)
