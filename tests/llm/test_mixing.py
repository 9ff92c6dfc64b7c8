"""Mixtures of small made-up sources: targets, evenness and what each document gives."""

import pandas as pd
import pytest

from feedmart.llm.mixing import mix_sources, set_targets

DOCUMENTS = "doc_id long, source string, size long, turn string"


def targets(spark, sizes_and_weights, words):
    rows = [(str(i), size, weight) for i, (size, weight) in enumerate(sizes_and_weights)]
    table = spark.createDataFrame(rows, "source string, size long, weight int")
    return [r.target for r in set_targets(table, words).orderBy("source").collect()]


def test_targets_follow_weights_up_to_the_limit(spark):
    assert targets(spark, [(100, 3), (100, 1), (100, 2)], 60) == [30, 10, 20]
    # The first source is full at 20, then the second at 30; the last one takes the rest.
    assert targets(spark, [(10, 8), (15, 4), (500, 1)], 100) == [20, 30, 50]
    assert targets(spark, [(10, 1), (20, 1)], 1_000) == [20, 40]
    assert targets(spark, [(0, 1), (0, 2)], 0) == [0, 0]
    assert targets(spark, [], 10) == []


def mixed(spark, documents, sources, **options):
    table = spark.createDataFrame(documents, DOCUMENTS)
    facts = spark.createDataFrame(sources, "source string, size long, target double")
    return mix_sources(table, facts, **options).toPandas().sort_values(["turn", "place"], ignore_index=True)


@pytest.fixture(scope="module")
def sizes():
    """Documents of a large, a middling and a tiny source; the last one has no name."""
    rows = [("big", 1 + i * 7 % 90) for i in range(400)] + [("mid", i % 12) for i in range(300)] + [(None, 3)] * 2 + [("idle", 5)]
    return pd.DataFrame([(i, source, size, "kept") for i, (source, size) in enumerate(rows)], columns=["doc_id", "source", "size", "turn"])


def test_sources_reach_their_targets_evenly(spark, sizes):
    total = sizes.groupby("source", dropna=False)["size"].sum().to_dict()
    big, mid = total["big"], total["mid"]
    sources = [("big", big, big * 0.5), ("mid", mid, mid * 1.7), (None, 6, 12.0), ("idle", 5, 0.0)]
    documents = list(sizes.itertuples(index=False, name=None))
    mixture = mixed(spark, documents, sources, block_words=50)
    joined = mixture.merge(sizes[["doc_id", "source", "size"]], on="doc_id")
    assert (joined.start >= 0).all() and (joined.length > 0).all() and (joined.start + joined.length <= joined["size"]).all()
    taken = joined.groupby(joined.source.fillna("nameless")).length.sum().to_dict()
    assert taken == {"big": int(big * 0.5), "mid": int(mid * 1.7), "nameless": 12}
    # No word is taken more than twice, and none is left out of a source that gives all it has.
    words = pd.Series([(r.doc_id, r.start + k) for r in joined.itertuples() for k in range(r.length)]).value_counts()
    assert words.max() == 2
    assert sum(1 for doc_id, _ in words.index if sizes.source[doc_id] == "mid") == mid
    # Blocks fill their turns without gaps, and every half of the mixture has its share of "big".
    assert (mixture.groupby("turn").place.min() == 0).all()
    assert (mixture.place + mixture.length == mixture.groupby("turn").place.shift(-1).fillna(mixture.place + mixture.length)).all()
    share = joined[joined.source == "big"].groupby(joined.turn >= joined.turn.max() / 2).length.sum()
    assert abs(share[True] - share[False]) <= 100
    assert mixture.equals(mixed(spark, documents[::-1], sources, block_words=50))


def test_nothing_to_mix(spark):
    assert not len(mixed(spark, [], []))
    assert not len(mixed(spark, [(1, "a", 0, "x"), (2, None, None, "x")], [("a", 0, 0.0), (None, 0, 0.0)]))
    one = mixed(spark, [(7, "a", 3, "x")], [("a", 3, 4.0)], block_words=1)
    assert one.length.sum() == 4 and one.doc_id.unique().tolist() == [7]
