"""The document pipeline's stages on small made-up tables, and what a stopped run repeats."""

import os
import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
LABELS = "doc_id long, quality int, toxic int"
SYLLABLES = {"aa": ["mi", "ra", "lo", "ten"], "bb": ["grosp", "keth", "unk", "zar"]}


def words(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


@pytest.fixture()
def tables(spark, scratch):
    """Documents in two invented languages, some of them odd, and labels for the toxic ones."""
    rng = random.Random(8)
    texts = {i: (words(rng, lang, 60) + " gromphious" * (i % 10 == 0), lang) for i, lang in enumerate(["aa", "bb"] * 150)}
    texts[301] = texts[302] = texts[7]  # copies
    texts[303], texts[304], texts[305] = (None, None), ("", "aa"), ("123 !?", "bb")
    texts[306] = " ".join("".join(rng.choices("qwxyjvhp", k=7)) for _ in range(60)), None
    texts[307] = texts[11][0] + " write to help@mail.example.com", "bb"
    rows = [(i, text, lang, "s", len(text or "")) for i, (text, lang) in texts.items()]

    def write(documents):
        spark.createDataFrame(documents, DOCUMENTS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
        labels = [(i, 1, int(i % 10 == 0)) for i, *_ in documents if i < 300]
        spark.createDataFrame(labels, LABELS).write.parquet(f"{scratch}/labels.parquet")
        return scratch

    return rows, write


def ids(frame):
    return {row.doc_id for row in frame.select("doc_id").collect()}


def test_each_stage(spark, tables):
    rows, write = tables
    folder = write(rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = {row[0] for row in rows}
    assert every - ids(corpus_pipeline.keep_known_languages(spark, docs, folder)) == {303, 304, 305, 306}
    toxic = every - ids(corpus_pipeline.drop_toxic(spark, docs, folder))
    assert toxic == {i for i in range(0, 300, 10)}
    assert every - ids(corpus_pipeline.keep_one_of_similar(spark, docs, folder)) == {301, 302, 307}
    clean = corpus_pipeline.mask_personal_data(spark, docs, folder)
    assert clean.columns == docs.columns
    changed = {r.doc_id: r for r in clean.exceptAll(docs).collect()}
    assert changed.keys() == {307}
    assert changed[307].text.endswith("write to [EMAIL]") and changed[307].n_chars == len(changed[307].text)
    assert corpus_pipeline.mask_personal_data(spark, docs.drop("n_chars"), folder).count() == len(rows)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR isn't set")
def test_a_stopped_run_goes_on(spark, tables, monkeypatch):
    rows, write = tables
    folder, calls = write(rows), []

    def counted(name, stage):
        def call(*args):
            calls.append(name)
            if calls.count(name) == 1 and name == "personal_data":
                raise RuntimeError("stopped")
            return stage(*args)

        return name, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*stage) for stage in corpus_pipeline.STAGES])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, folder)
    packed = corpus_pipeline.run(spark, folder)
    assert calls == ["language", "toxicity", "similar", "personal_data", "personal_data", "packing"]
    assert ids(packed) == set(range(300)) - set(range(0, 300, 10))


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR isn't set")
def test_an_empty_table(spark, tables):
    _, write = tables
    assert corpus_pipeline.run(spark, write([])).count() == 0
