"""Vectors in blocks, so that a set of queries meets all rows in matrix products."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.session import ensure_checkpoint_dir

# Rows in a block; two blocks of common vector widths and a slice of their product fit in a task.
BLOCK_ROWS = 8_192
SLICE_ROWS = 256
# Candidates are dealt to up to so many lanes, each of which gets a copy of the queries.
LANES = 1_024
_BLOCK = "width int, ids binary, vectors binary"

# Picks the best candidates of a slice: (query ids, queries, candidate ids in ascending
# order, candidates) -> (position of the query, candidate id, score) for each pick.
Pick = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def is_finite(vector: Column) -> Column:
    """Whether a vector is there, isn't empty, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def _blocks(rows: DataFrame) -> DataFrame:
    """``id`` and ``vector`` in blocks of at most ``BLOCK_ROWS`` vectors of equal width."""

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[int, list] = {}

        def block(width: int) -> pd.DataFrame:
            ids, vectors = zip(*kept.pop(width))
            order = np.argsort(np.array(ids, np.int64), kind="stable")
            packed = np.array(ids, np.int64)[order].tobytes(), np.stack(vectors).astype(np.float64)[order].tobytes()
            return pd.DataFrame([[width, *packed]], columns=["width", "ids", "vectors"])

        for frame in frames:
            for key, vector in zip(frame["id"], frame["vector"]):
                kept.setdefault(len(vector), []).append((key, vector))
                if len(kept[len(vector)]) == BLOCK_ROWS:
                    yield block(len(vector))
        for width in list(kept):
            yield block(width)

    return rows.mapInPandas(gather, _BLOCK)


def best_per_query(queries: DataFrame, candidates: DataFrame, k: int, pick: Pick, score: str) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have a long ``id`` and a finite ``vector``. Only vectors of equal width meet,
    and a query doesn't meet the row with its own id. ``pick`` chooses at least the ``k``
    best of a slice; ``score`` is the SQL type of its scores. Ties go to the smaller id.
    The lanes' tasks work through pairs of blocks, so neither table has to fit anywhere.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    shards = _blocks(candidates).withColumn("lane", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(LANES))).checkpoint()
    lanes = [row[0] for row in shards.select("lane").distinct().collect()]
    # Queries are read where they lie; only they are moved to make full blocks.
    asked = _blocks(queries.repartition(queries.count() // BLOCK_ROWS + 1)).select(
        "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.array(*map(F.lit, lanes)).cast("array<long>")).alias("lane"),
    )

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                query_ids, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                wanted = np.frombuffer(row.queries).reshape(len(query_ids), -1)
                vectors = np.frombuffer(row.vectors).reshape(len(ids), -1)
                for start in range(0, len(query_ids), SLICE_ROWS):
                    part = query_ids[start : start + SLICE_ROWS]
                    of, found, scores = pick(part, wanted[start : start + SLICE_ROWS], ids, vectors)
                    yield pd.DataFrame({"lane": row.lane, "query_id": part[of], "vec_id": found, "score": scores})

    tasks = max(len(lanes), 1)
    pairs = shards.repartition(tasks, "lane").join(asked.repartition(tasks, "lane"), ["lane", "width"])
    merged = pairs.select("lane", "ids", "vectors", "query_ids", "queries").mapInPandas(meet, f"lane long, query_id long, vec_id long, score {score}")
    # A query's lists are merged like a tree: those of one task, of some lanes, and all of them.
    for group in ("lane div 32, query_id", "query_id"):
        rank = F.expr(f"row_number() over (partition by {group} order by score desc, vec_id)")
        merged = merged.withColumn("rank", rank).where(F.col("rank") <= k)
    return merged.select("query_id", "rank", "vec_id", "score")


def select_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the first position; -inf never counts."""
    if len(scores) > k:
        likely = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        likely = np.arange(len(scores))
    likely = likely[scores[likely] > -np.inf]
    return likely[np.argsort(-scores[likely], kind="stable")[:k]]
