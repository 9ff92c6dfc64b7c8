"""Pair co-occurrence counts of many 0/1 flags: how many rows have both flags set.

Counting every pair with DataFrame expressions would evaluate one expression per pair and
row (thousands), and exploding the pairs of each row would multiply the data. Instead each
task multiplies its block of flags with itself (``X^T X``) in NumPy, giving the partial
counts of all pairs at once; Spark then sums the per-task matrices by pair. The shuffle
carries one small matrix per task, however many rows there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR_SCHEMA = "i int, j int, both bigint"


def _partial_counts(width: int):
    def count_pairs(batches):
        total = np.zeros((width, width), dtype=np.int64)
        for batch in batches:
            # float32 products of 0/1 are exact while a batch has fewer than 2**24 rows.
            block = batch.to_numpy(dtype=np.float32, na_value=0)
            total += np.rint(block.T @ block).astype(np.int64)
        upper_i, upper_j = np.triu_indices(width, k=1)
        yield pd.DataFrame(
            {
                "i": upper_i.astype(np.int32),
                "j": upper_j.astype(np.int32),
                "both": total[upper_i, upper_j],
            }
        )

    return count_pairs


def pair_counts(df: DataFrame, flags: list[Column]) -> DataFrame:
    """For flags indexed 0..n-1, one row per pair ``i < j``: rows where both are 1."""
    width = len(flags)
    if width < 2:
        raise ValueError("Pair counts need at least two flags.")
    block = df.select(*[F.coalesce(f.cast("tinyint"), F.lit(0).cast("tinyint")).alias(f"f{k}") for k, f in enumerate(flags)])
    partial = block.mapInPandas(_partial_counts(width), PAIR_SCHEMA)
    return partial.groupBy("i", "j").agg(F.sum("both").cast("bigint").alias("both"))
