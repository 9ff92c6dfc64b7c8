"""Sums of arrays over all partitions of a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PARTS_SCHEMA = "key string, total binary"
# Tasks that add up the partitions' sums before the driver adds theirs.
MERGE_TASKS = 16


def parts_frame(sums: dict[str, np.ndarray]) -> pd.DataFrame:
    """One partition's sums as rows of ``PARTS_SCHEMA``."""
    totals = [np.asarray(total, np.float64).tobytes() for total in sums.values()]
    return pd.DataFrame({"key": list(sums), "total": totals}, dtype=object)


def _merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[str, np.ndarray] = {}
    for frame in frames:
        for key, total in zip(frame["key"], frame["total"]):
            part = np.frombuffer(total)
            sums[key] = sums[key] + part if key in sums else part
    yield parts_frame(sums)


def add_parts(parts: DataFrame) -> dict[str, np.ndarray]:
    """Add the partitions' sums by key.

    A fixed number of tasks each adds a stream of partial sums, so the driver gets a number
    of rows that depends on the keys only, however many partitions the table has.
    """
    merged = parts.repartition(MERGE_TASKS).mapInPandas(_merge, PARTS_SCHEMA).collect()
    sums: dict[str, np.ndarray] = {}
    for row in merged:
        part = np.frombuffer(row["total"])
        sums[row["key"]] = sums[row["key"]] + part if row["key"] in sums else part
    return sums
