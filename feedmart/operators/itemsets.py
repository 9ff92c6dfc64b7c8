"""Sets of items that many baskets hold together.

Baskets are kept as bits, in blocks: per item, one bit for each basket of the block. The baskets
that hold a set of items are then counted with a few operations on whole blocks. Sets are grown
item by item from those that enough baskets hold; each task counts the candidates in its blocks
and Spark adds the counts. Only sets, not baskets, reach Spark's driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack_baskets(baskets: DataFrame) -> DataFrame:
    """Blocks of baskets; ``baskets`` has one boolean column per item and no nulls."""

    def pack(batches):
        for batch in batches:
            if len(batch):
                bits = np.packbits(batch.to_numpy(dtype=bool).T, axis=1)
                words = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))
                yield pd.DataFrame({"baskets": [len(batch)], "bits": [words.tobytes()]})

    return baskets.mapInPandas(pack, "baskets long, bits binary")


def _count(blocks: DataFrame, items: int, candidates: list[tuple[tuple[int, ...], list[int]]]) -> DataFrame:
    """Baskets per candidate; a candidate is a set with one of the items listed beside it."""

    def count(batches):
        for batch in batches:
            for bits in batch["bits"]:
                block = np.frombuffer(bits, np.uint64).reshape(items, -1)
                counts = [
                    np.bitwise_count(block[added] & np.bitwise_and.reduce(block[list(held)], axis=0)).sum(axis=1)
                    for held, added in candidates
                ]
                n = np.concatenate(counts).astype(np.int64)
                place = np.flatnonzero(n)
                yield pd.DataFrame({"place": place, "n": n[place]})

    return blocks.mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))


def frequent_sets(blocks: DataFrame, items: int, least: int) -> DataFrame:
    """Every set of items that at least ``least`` baskets hold: ``items`` (column numbers), ``n``."""
    found: list[tuple[list[int], int]] = []
    candidates = [((), list(range(items)))] if items else []
    while candidates:
        enough = {r["place"]: r["n"] for r in _count(blocks, items, candidates).where(F.col("n") >= least).collect()}
        grown, place = [], 0
        for held, added in candidates:
            kept = [(item, enough[place + i]) for i, item in enumerate(added) if place + i in enough]
            place += len(added)
            found += [([*held, item], n) for item, n in kept]
            grown += [((*held, item), [later for later, _ in kept[i:]]) for i, (item, _) in enumerate(kept[:-1], start=1)]
        candidates = grown
    return blocks.sparkSession.createDataFrame(found, "items array<int>, n long")
