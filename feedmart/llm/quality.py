"""Text quality scores from document statistics.

Each text becomes a few statistics of its characters, words and lines. Random Fourier
features turn them into a space whose inner products approximate a Gaussian kernel, and ridge
regression is fitted there from normal equations summed over all partitions. The sums are
kept in folds, so each labelled text also gets a score from the folds without it; isotonic
regression on those scores turns raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.characters import code_points, text_groups
from feedmart.llm.sums import PARTS_SCHEMA, add_parts, parts_frame

FEATURES = 256
FOLDS = 4
RIDGE = 1e-3
KERNEL_WIDTH = 3.0
SCORE_BINS = 2_000
_LETTER, _UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL = range(6)
STATISTICS = 14


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, ridge weights, and the calibration's steps."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray


def _classes() -> np.ndarray:
    """The class of every code point below 0x250; higher ones count as letters."""
    table = np.full(0x251, _LETTER, np.int64)
    for code in range(0x250):
        c = chr(code)
        table[code] = (
            _UPPER if c.isupper() else _LETTER if c.isalpha() else _DIGIT if c.isdigit()
            else _SPACE if c.isspace() else _STOP if c in ".,;:'-" else _SYMBOL
        )
    return table


_CLASSES = _classes()


def _word_statistics(text: str) -> tuple[float, ...]:
    """Shares of distinct words, repeated neighbours, the top word, odd word ends, and distinct lines."""
    words = text.split()
    n = len(words)
    if not n:
        return 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0
    lines = text.split("\n")
    distinct = Counter(words)
    again = sum(map(str.__eq__, words, words[1:]))
    marked = sum(k for w, k in distinct.items() if not w[-1].isalnum() and w[-1] not in ".,")
    alone = sum(k for w, k in distinct.items() if not w[0].isalnum() and len(w) == 1)
    return (
        np.log1p(n), len(distinct) / n**0.8, again / n, max(distinct.values()) / n, marked / n, alone / n,
        len(set(lines)) / len(lines),
    )


def text_statistics(text: Column) -> Column:
    """Statistics of a whole text as ``array<double>``; a null text counts as empty."""

    def measure(texts: pd.Series) -> pd.Series:
        whole = texts.fillna("").tolist()
        rows = np.zeros((len(whole), STATISTICS))
        for start, stop in text_groups(whole):
            codes, owner = code_points(whole[start:stop])
            kinds = _CLASSES[np.minimum(codes, 0x250)]
            counts = np.bincount(owner * np.int64(6) + kinds, minlength=(stop - start) * 6).reshape(-1, 6)
            total = counts.sum(axis=1)
            rows[start:stop, :6] = counts / total[:, None]
            rows[start:stop, 6] = np.log1p(total)
            rows[start:stop, 7:] = [_word_statistics(t) for t in whole[start:stop]]
        return pd.Series(list(rows))

    return F.pandas_udf(measure, "array<double>")(text)


def _fourier(statistics: np.ndarray) -> np.ndarray:
    """Random Fourier features of scaled statistics, and a constant."""
    draws = np.random.default_rng(11)
    directions = draws.normal(size=(STATISTICS, FEATURES)) / KERNEL_WIDTH
    waves = np.cos(statistics @ directions + draws.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(statistics), 1))])


def _isotonic(label_sum: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Non-decreasing means of labels over bins in ascending order (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for total, n in zip(label_sum, count):
        blocks.append([total, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.repeat([total / n for total, n, _ in blocks], [int(width) for *_, width in blocks])


def fit_quality(examples: DataFrame) -> QualityModel:
    """Fit the model on all ``examples``: ``statistics array<double>``, ``label`` 0 or 1, ``fold``.

    ``fold`` is a whole number that deals the rows into folds. Without rows every text
    scores 0.5.
    """
    rows = examples.select("statistics", F.col("label").cast("double").alias("label"), F.pmod("fold", F.lit(FOLDS)).alias("fold")).dropna()

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for frame in frames:
            for fold, part in frame.groupby("fold"):
                yield int(fold), np.stack(part["statistics"]), part["label"].to_numpy()

    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + 2 * STATISTICS)
        for _, x, _ in blocks(frames):
            total += np.concatenate([[len(x)], x.sum(axis=0), (x**2).sum(axis=0)])
        yield parts_frame({"all": total})

    total = add_parts(rows.mapInPandas(moments, PARTS_SCHEMA)).get("all", np.zeros(1))
    n = total[0]
    if not n:
        nothing = np.zeros(STATISTICS)
        return QualityModel(nothing, nothing + 1, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean = total[1 : 1 + STATISTICS] / n
    spread = np.sqrt(np.maximum(total[1 + STATISTICS :] / n - mean**2, 1e-6))

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for fold, x, y in blocks(frames):
            z = _fourier((x - mean) / spread)
            both = np.hstack([z, y[:, None]])
            sums[str(fold)] = sums.get(str(fold), 0) + (z.T @ both).ravel()
        yield parts_frame(sums)

    by_fold = add_parts(rows.mapInPandas(equations, PARTS_SCHEMA))
    everything = sum(by_fold.values())

    def solve(sums: np.ndarray) -> np.ndarray:
        matrix = sums.reshape(FEATURES + 1, FEATURES + 2)
        count = matrix[-1, -2]
        return np.linalg.solve(matrix[:, :-1] + RIDGE * max(count, 1) * np.eye(FEATURES + 1), matrix[:, -1])

    without = {int(fold): solve(everything - sums) for fold, sums in by_fold.items()}

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, SCORE_BINS))
        for fold, x, y in blocks(frames):
            raw = _fourier((x - mean) / spread) @ without[fold]
            place = np.clip((raw + 0.5) / 2 * SCORE_BINS, 0, SCORE_BINS - 1).astype(np.int64)
            total += np.stack([np.bincount(place, y, SCORE_BINS), np.bincount(place, minlength=SCORE_BINS)])
        yield parts_frame({"all": total.ravel()})

    label_sum, count = add_parts(rows.mapInPandas(scored, PARTS_SCHEMA))["all"].reshape(2, SCORE_BINS)
    filled = np.flatnonzero(count)
    centres = (filled + 0.5) / SCORE_BINS * 2 - 0.5
    return QualityModel(mean, spread, solve(everything), centres, _isotonic(label_sum[filled], count[filled]))


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text with these statistics is of good quality."""

    def judge(rows: pd.Series) -> pd.Series:
        raw = _fourier((np.stack(rows) - model.mean) / model.spread) @ model.weights
        return pd.Series(np.interp(raw, model.raw, model.calibrated))

    return F.pandas_udf(judge, "double")(statistics)
