"""Exact copies: groups of rows that are identical in every column (null equal to null).

Grouping a wide table by all of its columns shuffles every byte of it. Copies are rare,
so the search runs in two steps instead. First every row is reduced to a fingerprint of
two independent 64-bit hashes, and only fingerprints seen more than once are kept; that
shuffle carries 16 bytes per row and combines map-side. Of a wide table the fingerprint
takes columns from all over the row, because Spark reads some columns much faster than
hundreds. Then only the rows carrying such a fingerprint are grouped by all columns, which
settles exactly which rows are copies (different rows that share a fingerprint simply
yield groups of one).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Columns that the first step reads of a wide table.
PROBED_COLUMNS = 60


def fingerprint(columns: list[Column]) -> list[Column]:
    """Two independent 64-bit hashes, ``_fp1`` and ``_fp2``, by which rows can be told apart.

    Spark's hashes skip nulls, so which columns are null is hashed too.
    """
    known = [*columns, *[c.isNull() for c in columns]]
    return [
        F.xxhash64(*known).alias("_fp1"),
        F.xxhash64(F.lit("feedmart"), *known).alias("_fp2"),
    ]


def split_by_fingerprint(df: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows that have no copy, and exact groups (with ``_n``) of the rows that might.

    The first frame keeps ``df``'s rows that have no copy. The second holds groups of
    identical rows, each once with its count ``_n``; it holds every group of two or more
    and different rows that share a fingerprint, with ``_n`` = 1.
    """
    cols = [F.col(f"`{c}`") for c in columns or df.columns]
    rows = df.select(*cols)
    # Counted from the end, so that a table's last column, often its partition, is among them.
    printed = fingerprint(cols[:: -math.ceil(len(cols) / PROBED_COLUMNS)])
    repeated = (
        rows.select(*printed).groupBy("_fp1", "_fp2").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1).select("_fp1", "_fp2")
    )
    same = (printed[0] == F.col("_fp1")) & (printed[1] == F.col("_fp2"))
    singles = rows.join(repeated, same, "left_anti")
    candidates = rows.join(repeated, same, "left_semi")
    return singles, candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))


def copy_groups(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Groups of two or more identical rows: the row's ``columns`` plus ``_n``, its count."""
    _, groups = split_by_fingerprint(df, columns)
    return groups.where(F.col("_n") > 1)
