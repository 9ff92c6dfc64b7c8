"""Links between texts that share most of their word shingles.

Shingles are hashed into groups, and a text's number of shingles in each group is a point. Two
texts share at most the sum of the smaller of their counts, group by group, and the same
sum with a page's largest counts bounds what a text shares with any point of the page. Pages
of an R-tree are skipped by that bound; pairs that pass it are verified on their shingles.

Random hashing gives unrelated texts of one length nearly equal counts, so such a tree can't
say which machine a text belongs to. Texts are dealt to trees by min-hash bands: two texts at
the threshold miss each other in all bands about once in thirty million pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.joins import join_few
from feedmart.llm.shingles import mixed, shingle_sets
from feedmart.operators.components import bipartite_components
from feedmart.session import ensure_checkpoint_dir

# Texts link when 100 * shared >= PERCENT * different shingles of both.
PERCENT = 80
# With so many groups, texts that share a template but not enough else fail the bound, so the pairs
# to verify grow with the texts and not with their square.
GROUPS = 512
BANDS, BAND_ROWS = 24, 3
# Points on a page, and texts of one band that a tree gets; more are dealt to several trees,
# each with two parts of the band, so that every pair meets in one.
PAGE = 32
TREE_ROWS = 4_096

_FACTORS = (np.random.default_rng(7).integers(0, 1 << 31, BANDS * BAND_ROWS, np.uint32) << np.uint32(1)) + np.uint32(1)
_PROFILE = "id long, n_shingles long, low long, high long, bands array<long>, counts binary"


def _profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size, fingerprint, band keys and group counts of each text's set."""
    for frame in frames:
        rows = []
        for key, found in zip(frame["id"], shingle_sets(frame["text"].tolist())):
            if not len(found):
                rows.append((key, 0, 0, 0, [], b""))
                continue
            short = (found >> np.uint64(32)).astype(np.uint32)
            least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
            for start in range(0, len(short), 4096):
                least = np.minimum(least, np.multiply.outer(short[start : start + 4096], _FACTORS).min(axis=0))
            bands = np.arange(BANDS, dtype=np.uint64)
            for values in least.reshape(BAND_ROWS, BANDS).astype(np.uint64):
                bands = mixed(bands + values * np.uint64(0x9E3779B97F4A7C15))
            # Sets are too small for a count to exceed 16 bits: that would take over 30 million shingles.
            counts = np.bincount((found % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype("<u2")
            low, high = (x.sum(dtype=np.uint64).astype(np.int64) for x in (found, mixed(found)))
            rows.append((key, len(found), int(low), int(high), bands.astype(np.int64), counts.tobytes()))
        yield pd.DataFrame(rows, columns=["id", "n_shingles", "low", "high", "bands", "counts"])


class CountTree:
    """Pages of points with the largest count in each group and the smallest set size."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts, self.sizes = counts, counts.sum(axis=1, dtype=np.int64)
        self._order = np.lexsort((counts[:, 1], counts[:, 0], self.sizes))
        starts = np.arange(0, len(counts), PAGE)
        self._most = np.maximum.reduceat(counts[self._order], starts)
        self._least_size = self.sizes[self._order][starts]

    def _may_link(self, point: int, most: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        shared = np.minimum(most, self.counts[point]).sum(axis=1, dtype=np.int64)
        return (100 + PERCENT) * shared >= PERCENT * (self.sizes[point] + sizes)

    def search(self, point: int, open_: np.ndarray) -> np.ndarray:
        """Points among those still ``open_`` that may link with a point of the tree."""
        pages = np.flatnonzero(self._may_link(point, self._most, self._least_size))
        at = (pages[:, None] * PAGE + np.arange(PAGE)).ravel()
        at = self._order[at[at < len(self._order)]]
        at = at[open_[at]]
        return at[self._may_link(point, self.counts[at], self.sizes[at])]


def _spanning_pairs(counts: np.ndarray, labels: np.ndarray | None) -> list[tuple[int, int]]:
    """Pairs of a tree's points to verify.

    Without labels, enough pairs to connect all points that may be linked, one for each point
    at most. With labels, every pair that may link two different ones.
    """
    tree, pairs = CountTree(counts), []
    if labels is not None:
        for point in range(len(counts)):
            later = labels != labels[point]
            later[: point + 1] = False
            pairs.extend((point, other) for other in tree.search(point, later).tolist())
        return pairs
    open_ = np.ones(len(counts), bool)
    for first in range(len(counts)):
        waiting = [first] if open_[first] else []
        open_[first] = False
        while waiting and open_.any():
            point = waiting.pop()
            found = tree.search(point, open_)
            open_[found] = False
            pairs.extend((point, other) for other in found.tolist())
            waiting.extend(found.tolist())
    return pairs


def _candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs to verify from rows sorted by tree and id; a tree may go on in the next frame."""
    rest: pd.DataFrame | None = None

    def search(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids, counts = rows["id"].to_numpy(), np.frombuffer(b"".join(rows["counts"]), "<u2").reshape(-1, GROUPS)
        labels = rows["label"].to_numpy() if "label" in rows else None
        tree = rows["tree"].to_numpy()
        starts = np.flatnonzero(np.append(True, tree[1:] != tree[:-1]))
        found = [
            (ids[start + a], ids[start + b])
            for start, stop in zip(starts, np.append(starts[1:], len(ids)))
            for a, b in _spanning_pairs(counts[start:stop], None if labels is None else labels[start:stop])
        ]
        if found:
            yield pd.DataFrame(found, columns=["a", "b"])

    for frame in frames:
        rows = frame if rest is None else pd.concat([rest, frame])
        last = rows["tree"].to_numpy() == rows["tree"].iloc[-1] if len(rows) else np.zeros(0, bool)
        rest = rows[last]
        if not last.all():
            yield from search(rows[~last])
    if rest is not None and len(rest):
        yield from search(rest)


def _search_trees(members: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` to verify from rows ``tree, id, counts[, label]``.

    ``members`` must be checkpointed: a plan that is already dealt by tree, as after a join,
    would skip the repartitioning, and a skewed join splits the rows of one tree.
    """
    sorted_ = members.repartition("tree").sortWithinPartitions("tree", "id")
    pairs = sorted_.mapInPandas(_candidates, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().checkpoint()


def _verified(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs that link, by the shingles of both texts. ``rows`` has ``id`` and ``text``."""

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [one.tobytes() for one in shingle_sets(frame["text"].tolist())]
            yield pd.DataFrame({"id": frame["id"], "found": found})

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = []
            for left, right in zip(frame["left"], frame["right"]):
                a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
            yield frame.loc[keep, ["a", "b"]]

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
    found = join_few(rows, ids, "id").mapInPandas(sets, "id long, found binary").checkpoint()
    both = (
        pairs.join(found.select(F.col("id").alias("a"), F.col("found").alias("left")), "a")
        .join(found.select(F.col("id").alias("b"), F.col("found").alias("right")), "b")
    )
    return both.mapInPandas(link, "a long, b long").checkpoint()


def _labels(links: DataFrame) -> DataFrame:
    """The smallest id that links lead to, for every linked id."""
    edges = links.select(F.explode(F.array("a", "b")).alias("member"), F.col("a").alias("group"))
    return bipartite_components(edges.select("member"), edges).select(F.col("member").alias("id"), F.col("component").alias("label"))


def similar_texts(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of each document under links between near-equal shingle sets.

    Returns ``id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to
    from the document, itself included. Null texts and texts without words have no shingles
    and no links. Rows that repeat an id are one document with several texts. Ids are whole
    numbers; rows without one are left out.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text")).where("id is not null")
    profiles = rows.mapInPandas(_profile, _PROFILE).checkpoint()

    # Equal sets are one point from here on, with the smallest id among them.
    same = ["n_shingles", "low", "high"]
    sets = profiles.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"))
    points = profiles.join(sets.select(F.col("first").alias("id"), *same), ["id", *same]).dropDuplicates(["id", *same])

    bands = points.select("id", F.explode("bands").alias("band"))
    # Bands that hold the same texts need one tree.
    shared = (
        bands.groupBy("band")
        .agg(F.count("*").alias("texts"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who"))
        .where("texts > 1")
        .groupBy("texts", "who")
        .agg(F.min("band").alias("band"))
        .select("band", F.ceil(F.col("texts") / TREE_ROWS).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("id", F.lit(1)), "parts").cast("int")
    members = (
        bands.join(shared, "band")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("id", F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("tree"))
        .join(points.select("id", "counts"), "id")
        .checkpoint()
    )
    pairs = _search_trees(members)
    links = _verified(pairs, rows)

    # A pair that failed may hide links between the texts that it was to connect.
    labels = _labels(links)
    failed = pairs.join(links, ["a", "b"], "left_anti").select(F.explode(F.array("a", "b")).alias("id")).distinct()
    again = members.join(failed, "id", "left_semi").select("tree").distinct()
    hidden = members.join(again, "tree").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id")).checkpoint()
    more = _verified(_search_trees(hidden).join(pairs, ["a", "b"], "left_anti"), rows)
    if more.limit(1).count():
        labels = _labels(links.unionByName(more))

    classes = sets.join(labels.select(F.col("id").alias("first"), "label"), "first", "left")
    classes = classes.select(*same, F.coalesce("label", "first").alias("label"))
    return profiles.join(classes, same, "left").select(
        F.col("id").alias(id), "n_shingles", F.coalesce("label", "id").alias("component_id")
    )
