"""Exact search for the highest inner products of whole-number vectors.

Blocks of queries and shards of candidates are multiplied tile by tile; each tile keeps the
best of every query, and these short lists are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.blocks import best_per_query, is_finite, select_best


def exact_top_k(vectors: DataFrame, is_query: str, k: int, scale: int = 64, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest-scoring other rows for each row with ``is_query`` (a SQL condition).

    A component x counts as ``floor(scale * x)``, so scores are exact whole numbers, as long
    as they are below 2**53. Rows whose vector is null, empty or not finite take no part.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to the smaller id.
    """
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    usable = vectors.where(is_finite(F.col(vector)) & F.col(id).isNotNull())

    def pick(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray):
        scores = queries @ candidates.T
        scores[query_ids[:, None] == ids] = -np.inf
        best = [select_best(row, k) for row in scores]
        of = np.repeat(np.arange(len(best)), [len(b) for b in best])
        at = np.concatenate(best) if best else np.zeros(0, np.int64)
        return of, ids[at], scores[of, at].astype(np.int64)

    rows = usable.select(F.col(id).cast("long").alias("id"), whole.alias("vector"))
    queries = usable.where(is_query).select(F.col(id).cast("long").alias("id"), whole.alias("vector"))
    return best_per_query(queries, rows, k, pick, "long")
