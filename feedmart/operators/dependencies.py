"""Which columns of a wide table determine which others.

Almost all pairs of columns are refuted by a few rows: two of them with the same determinant and
different dependents. So some blocks of rows are searched for such counterexamples first. A
determinant whose values seldom repeat needs rows chosen by value, so that each value's rows are
together; these refute most of what is left. The surviving pairs are then checked on all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.convert import quote, sql_text
from feedmart.session import ensure_checkpoint_dir

# Rows searched for counterexamples: so many blocks, each of so many rows, and so many rows
# for each determinant that is searched by value.
BLOCKS, BLOCK_ROWS = 8, 1_000
VALUE_ROWS = 5_000
FIRST_ROWS = 100
# Dependents of one determinant that are checked in one pass over all rows.
PER_PASS = 60
# xxhash64 of a null.
_NULL = 42


def _refuted(hashes: np.ndarray, determinant: int) -> np.ndarray:
    """Per column, whether two rows agree in the determinant but not in the column.

    The first rows refute most columns, so only the others are compared over all rows.
    """
    refuted = np.zeros(hashes.shape[1], bool)
    limits = np.iinfo(np.int64)
    for end in (FIRST_ROWS, len(hashes)):
        known = np.flatnonzero(hashes[:end, determinant] != _NULL)
        order = known[np.argsort(hashes[known, determinant], kind="stable")]
        values, open_ = hashes[order, determinant], np.flatnonzero(~refuted)
        starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
        if len(starts) == len(values):  # no value comes up twice
            continue
        rows = hashes[np.ix_(order, open_)]
        least = np.minimum.reduceat(np.where(rows == _NULL, limits.max, rows), starts)
        most = np.maximum.reduceat(np.where(rows == _NULL, limits.min, rows), starts)
        refuted[open_] = (least < most).any(axis=0)
    return refuted


def _search(frames: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """Search one task's rows for counterexamples, for the determinants that they were chosen for."""
    chosen: dict[int, list[np.ndarray]] = {}
    for frame in frames:
        for determinant, rows in frame.groupby("determinant")["hashes"]:
            chosen.setdefault(determinant, []).append(np.stack(rows.to_numpy()))
    for determinant, parts in chosen.items():
        hashes = np.concatenate(parts)
        for one in range(width) if determinant < 0 else [determinant]:
            yield pd.DataFrame({"determinant": [one], "refuted": [np.packbits(_refuted(hashes, one)).tobytes()]})


def _surviving(rows: DataFrame, columns: list[str]) -> np.ndarray:
    """A matrix of determinants and dependents that a search for counterexamples left."""
    width, left = len(columns), ~np.eye(len(columns), dtype=bool)
    hashes = F.expr(f"array({', '.join(f'xxhash64({quote(c)})' for c in columns)})").alias("hashes")
    hashed = rows.select(hashes)
    total = rows.count()

    def strike(chosen: DataFrame) -> None:
        found = chosen.mapInPandas(lambda frames: _search(frames, width), "determinant int, refuted binary")
        merged = found.groupBy("determinant").agg(F.collect_set("refuted").alias("refuted"))
        for row in merged.toLocalIterator():
            for bits in row["refuted"]:
                left[row["determinant"]] &= ~np.unpackbits(np.frombuffer(bits, np.uint8), count=width).astype(bool)

    share = min(1.0, BLOCKS * BLOCK_ROWS / max(total, 1))
    strike(hashed.sample(share, seed=1).select(F.lit(-1).alias("determinant"), "hashes").repartition(BLOCKS))

    by_value = np.flatnonzero(left.any(axis=1)).tolist()
    every = total // VALUE_ROWS + 1
    if by_value:
        wanted = F.array(*map(F.lit, by_value))
        picked = F.filter(wanted, lambda i: (F.get("hashes", i) != _NULL) & (F.pmod(F.get("hashes", i), F.lit(every)) == 0))
        dealt = hashed.select(F.explode(picked).alias("determinant"), "hashes")
        strike(dealt.repartition("determinant", F.get("hashes", F.col("determinant"))))
    return left


def _check(rows: DataFrame, determinant: str, dependents: list[str]) -> DataFrame:
    """The ``dependents`` that the determinant determines over all rows."""
    measures, checks, entries = [], [], []
    for i, name in enumerate(dependents):
        column = quote(name)
        measures += [f"count({column}) n{i}", f"min({column}) least{i}", f"max({column}) most{i}"]
        checks += [f"count_if(n{i} > 1) repeated{i}", f"bool_and(n{i} = 0 OR least{i} = most{i}) AND min(least{i}) < max(most{i}) holds{i}"]
        entries.append(f"{sql_text(name)}, repeated{i}, holds{i}")
    per_value = rows.where(f"{quote(determinant)} IS NOT NULL").groupBy(F.expr(quote(determinant)).alias("value"))
    checked = per_value.agg(*map(F.expr, measures)).agg(*map(F.expr, checks))
    listed = checked.selectExpr(f"{sql_text(determinant)} AS determinant", f"stack({len(dependents)}, {', '.join(entries)}) AS (dependent, repeated_values, holds)")
    return listed.where("holds AND repeated_values > 0").drop("holds")


def column_pairs(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs of ``columns`` of which the first determines the second.

    Only rows where both are known count. Returns ``determinant``, ``dependent`` and
    ``repeated_values``: the determinant's values that two or more such rows have. Pairs without such
    values, or whose dependent never changes, are left out.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    left = _surviving(rows, columns)
    found = rows.sparkSession.createDataFrame([], "determinant string, dependent string, repeated_values long")
    for determinant in np.flatnonzero(left.any(axis=1)):
        dependents = [columns[i] for i in np.flatnonzero(left[determinant])]
        for start in range(0, len(dependents), PER_PASS):
            found = found.union(_check(rows, columns[determinant], dependents[start : start + PER_PASS]))
    return found
