"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Only toxic texts are confirmed; the rest of the collection is unlabelled and holds unseen
toxic texts too. A linear classifier over parts of words minimises the non-negative
positive-unlabelled risk: the loss on unlabelled text as if it were clean, less the share
that its toxic texts cause, which is known from the confirmed ones and the share of toxic
texts (the class prior). That difference can't be negative for a true classifier; where it
becomes so, the model has begun to learn the sample by heart, and the step is reversed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.characters import letters, text_groups
from feedmart.session import ensure_checkpoint_dir

# Bounds of the sample that the classifier is fitted on.
MAX_TOXIC = 5_000
MAX_UNLABELLED = 15_000
# Parts of words (with a mark at the word's ends) that the classifier may use.
PART_LENGTHS = (4, 5, 6)
MAX_PARTS = 8_192
# Standard errors by which a part's share of toxic texts must exceed its share of others;
# there are about a hundred thousand parts, some of which differ by chance.
MIN_DEVIATION = 6

DECAY = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the parts used, in ascending order, their weights, and the constant term."""

    parts: np.ndarray
    weights: np.ndarray
    bias: float


def _parts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all parts of words in a group of texts, and the text of each."""
    codes, owner = letters(texts)
    hashes, owners = [], []
    gaps = np.cumsum(codes == 0)
    for length in PART_LENGTHS:
        n = len(codes) - length + 1
        if n <= 0:
            continue
        value = np.full(n, length, np.uint32)
        for i in range(length):
            value = value * np.uint32(0x01000193) + codes[i : i + n]
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x2C1B3C6D)
        value ^= value >> np.uint32(13)
        within = np.flatnonzero(gaps[length - 2 : length - 2 + n] == gaps[:n])
        hashes.append(value[within])
        owners.append(owner[within + 1])
    if not hashes:
        return np.zeros(0, np.uint32), np.zeros(0, np.int32)
    return np.concatenate(hashes), np.concatenate(owners)


def _found(texts: list[str], parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the model's ``parts`` each text holds: positions in ``parts`` and texts, once each."""
    seen = np.zeros(1 << 16, bool)
    seen[parts >> np.uint32(16)] = True
    hashes, owner = _parts(texts)
    likely = np.flatnonzero(seen[hashes >> np.uint32(16)])
    hashes, owner = hashes[likely], owner[likely]
    place = np.minimum(np.searchsorted(parts, hashes), len(parts) - 1)
    hit = parts[place] == hashes
    pairs = np.unique(owner[hit].astype(np.int64) * len(parts) + place[hit])
    return pairs % len(parts), pairs // len(parts)


def _count_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and unlabelled texts of a partition each part occurs."""
    for frame in frames:
        texts, toxic = frame["text"].tolist(), frame["toxic"].to_numpy(bool)
        for start, stop in text_groups(texts):
            hashes, owner = _parts(texts[start:stop])
            pairs = np.unique(hashes.astype(np.uint64) << np.uint64(32) | owner.astype(np.uint64))
            part, first = np.unique(pairs >> np.uint64(32), return_index=True)
            of_toxic = toxic[start:stop][(pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)]
            if len(part):
                n_toxic = np.add.reduceat(of_toxic.astype(np.int64), first)
                n = np.diff(np.append(first, len(pairs)))
                yield pd.DataFrame({"part": part.astype(np.int64), "n_toxic": n_toxic, "n_other": n - n_toxic})


def _sample(rows: DataFrame, n: int) -> DataFrame:
    """``n`` ids, the same ones however the table is stored.

    They have the smallest hashes. A limit for these, with some room, leaves only about ``n``
    ids to be put in order.
    """
    share = (1.1 * n + 100) / max(rows.count(), 1)
    hashed = rows.select("id", F.xxhash64("id").alias("hash"))
    if share < 1:
        hashed = hashed.where(F.col("hash") < int((share - 0.5) * 2**64))
    return hashed.distinct().orderBy("hash", "id").limit(n).select("id")


def _minimise(toxic: list[np.ndarray], other: list[np.ndarray], n_parts: int, prior: float) -> tuple[np.ndarray, float]:
    """Weights and constant that minimise the non-negative risk, by Adam over the whole sample."""

    def flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        return np.concatenate(rows).astype(np.int64), owner

    (part_t, of_t), (part_u, of_u) = flat(toxic), flat(other)
    theta = np.append(np.zeros(n_parts), np.log(prior / (1 - prior)))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)

    def output(part: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        return theta[-1] + np.bincount(owner, theta[part], n)

    def slope(part: np.ndarray, owner: np.ndarray, each: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(part, each[owner], n_parts), each.sum())

    for step in range(1, 301):
        p_t = 1 / (1 + np.exp(-output(part_t, of_t, len(toxic))))
        p_u = 1 / (1 + np.exp(-output(part_u, of_u, len(other))))
        # Logistic loss: -log p for toxic, -log(1 - p) for clean.
        clean_risk = -np.log1p(-np.minimum(p_u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p_t, 1 - 1e-12)).mean()
        clean_slope = slope(part_u, of_u, p_u / len(other)) - prior * slope(part_t, of_t, p_t / len(toxic))
        if clean_risk >= 0:
            gradient = clean_slope + prior * slope(part_t, of_t, (p_t - 1) / len(toxic))
        else:
            gradient = -clean_slope
        gradient[:-1] += DECAY * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta = theta - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit_toxicity(
    documents: DataFrame,
    toxic: DataFrame,
    prior: float,
    id: str = "doc_id",
    text: str = "text",
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Fit the classifier on ``documents``, of which those with an id in ``toxic`` are confirmed.

    It learns from at most ``max_toxic`` confirmed and ``max_unlabelled`` other texts, chosen
    by a hash of their id. ``prior`` is the share of toxic texts in the collection; it counts as
    at least 0.0001 and at most 0.9999, so that the risk is finite. Without
    a confirmed or an unlabelled text every text scores ``prior``.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).dropna()
    confirmed = _sample(toxic.select(F.col(id).alias("id")).dropna(), max_toxic)
    chosen = (
        _sample(rows, max_unlabelled)
        .withColumn("toxic", F.lit(False))
        .unionByName(confirmed.withColumn("toxic", F.lit(True)))
    )
    # At most max_toxic + max_unlabelled ids are broadcast.
    sample = rows.join(F.broadcast(chosen), "id").select("text", "toxic").checkpoint()
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    empty = ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), float(np.log(prior / (1 - prior))))
    if len(sizes) < 2:
        return empty

    in_toxic, in_other = F.col("n_toxic") / sizes[True], F.col("n_other") / sizes[False]
    overall = (F.col("n_toxic") + F.col("n_other")) / sum(sizes.values())
    error = F.sqrt(overall * (1 - overall) * (1 / sizes[True] + 1 / sizes[False]))
    kept = (
        sample.mapInPandas(_count_parts, "part long, n_toxic long, n_other long")
        .groupBy("part")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_other").alias("n_other"))
        .where(in_toxic - in_other > MIN_DEVIATION * error)
        .orderBy(F.desc((in_toxic - in_other) / error), "part")
        .limit(MAX_PARTS)
        .collect()
    )
    parts = np.array(sorted(row["part"] for row in kept), np.uint32)
    if not len(parts):
        return empty

    def held(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for start, stop in text_groups(texts):
                place, owner = _found(texts[start:stop], parts)
                ends = np.searchsorted(owner, np.arange(stop - start + 1))
                lists = [place[a:b].astype("<i4").tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pd.DataFrame({"toxic": frame["toxic"].to_numpy()[start:stop], "parts": lists})

    # The sample's texts are now short lists of part numbers; their number is bounded above.
    lists = sample.mapInPandas(held, "toxic boolean, parts binary").collect()
    by_kind = {k: [np.frombuffer(r["parts"], "<i4") for r in lists if r["toxic"] == k] for k in (True, False)}
    weights, bias = _minimise(by_kind[True], by_kind[False], len(parts), prior)
    return ToxicityModel(parts, weights, bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts count as without words."""

    def judge(texts: pd.Series) -> pd.Series:
        whole = texts.fillna("").tolist()
        outputs = np.full(len(whole), model.bias)
        for start, stop in text_groups(whole) if len(model.parts) else ():
            place, owner = _found(whole[start:stop], model.parts)
            outputs[start:stop] += np.bincount(owner, model.weights[place], stop - start)
        return pd.Series(1 / (1 + np.exp(-np.clip(outputs, -30, 30))))

    return F.pandas_udf(judge, "double")(text)
