"""Nearest neighbours by inner product from 8-bit products with error bounds.

Blocks are rounded to 8-bit whole numbers and multiplied. The rounding errors' lengths bound
how far such a product can be from the true one, so most candidates are ruled out by it
alone; only those that may still be among the nearest are computed from the original vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.blocks import best_per_query, is_finite, select_best


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components, their scales, the lengths of the rounded vectors, and of the errors."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    near = whole * scale[:, None]
    return whole, scale, np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def nearest(vectors: DataFrame, is_query: str, k: int, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the largest inner product for each row with ``is_query`` (SQL).

    Rows whose vector is null, empty, zero or not finite take no part. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score`` in double precision; ties go to the smaller id.
    """
    usable = vectors.where(is_finite(F.col(vector)) & F.exists(vector, lambda x: x != 0) & F.col(id).isNotNull())

    def pick(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray):
        q8, q_scale, _, q_error = _rounded(queries)
        c8, c_scale, c_length, c_error = _rounded(candidates)
        # Whole-number products are exact in this type.
        kind = np.float32 if queries.shape[1] * 127**2 < 2**24 else np.float64
        near = (q8.astype(kind) @ c8.astype(kind).T) * q_scale[:, None] * c_scale
        length = np.linalg.norm(queries, axis=1)
        bound = (length[:, None] * c_error + q_error[:, None] * c_length) * 1.000001 + 1e-12 * length[:, None] * c_length
        near[query_ids[:, None] == ids] = -np.inf
        lower = near - bound
        place = max(lower.shape[1] - k, 0)
        surely = np.partition(lower, place, axis=1)[:, place]
        chosen = []
        for i, row in enumerate(near + bound >= surely[:, None]):
            at = np.flatnonzero(row & (near[i] > -np.inf))
            exact = (candidates[at] * queries[i]).sum(axis=1)
            best = select_best(exact, k)
            chosen.append((np.full(len(best), i), ids[at[best]], exact[best]))
        return tuple(np.concatenate(column) for column in zip(*chosen))

    rows = usable.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    queries = usable.where(is_query).select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return best_per_query(queries, rows, k, pick, "double")
