"""The jobs over a folder of document tables: columns, held-out rows and digests."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from feedmart.llm import queries


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def documents(tables):
    return pd.read_parquet(f"{tables}/documents.parquet").set_index("doc_id").sort_index()


def remainder(id, n):
    return zlib.crc32(str(id).encode()) % n


def result(job, spark, tables, types):
    frame = job(spark, tables)
    assert ", ".join(f"{name} {kind}" for name, kind in frame.dtypes).startswith(types)
    return frame.toPandas()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_language(spark, tables, documents):
    found = result(queries.predict_language, spark, tables, "doc_id bigint, held_out boolean, lang_pred string, score double").set_index("doc_id").sort_index()
    assert sorted(found.index) == sorted(documents.index) and found.score.between(0, 1).all()
    assert all(held == (remainder(i, 4) == 2) for i, held in found.held_out.items())
    letterless = [i for i, text in documents.text.items() if not any(c.isalpha() for c in text or "")]
    assert (found.lang_pred[letterless] == "und").all()
    known = documents[found.held_out & documents.lang.notna() & (documents.text.str.len() > 100)]
    assert len(known) > 50 and np.mean(found.lang_pred[known.index] == known.lang) > 0.95


@pytest.mark.parametrize("job, label, least", [(queries.score_quality, "quality", 0.3), (queries.score_toxicity, "toxic", 0.5)])
def test_scores(spark, tables, documents, job, label, least):
    found = result(job, spark, tables, "doc_id bigint, held_out boolean, score double, predicted int").set_index("doc_id").sort_index()
    assert sorted(found.index) == sorted(documents.index) and found.score.between(0, 1).all()
    assert all(held == (remainder(i, 5) == 0) for i, held in found.held_out.items())
    assert (found.predicted == (found.score >= least)).all()
    labels = pd.read_parquet(f"{tables}/labels.parquet").dropna(subset=[label]).drop_duplicates("doc_id").set_index("doc_id")[label]
    both = labels.index.intersection(found.index[found.held_out])
    assert len(both) > 30 and np.mean(found.predicted[both] == labels[both]) > 0.85


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_personal_data(spark, tables, documents):
    found = result(queries.detect_personal_data, spark, tables, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 13 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
    }
    assert len(found) == len(documents)
    for row in found.itertuples():
        text, spans = documents.text[row.doc_id] or "", []
        for kind, (pattern, holds) in kinds.items():
            own = [m for m in re.finditer(pattern, text) if holds(m[0], re.sub("[^0-9]", "", m[0]))]
            spans += [f"{kind}:{m.start()}:{m.end()}" for m in own]
            assert getattr(row, f"n_{kind}") == len(own)
        assert row.base_sha256 == sha256(",".join(spans))
        assert [s for s in row.spans.split(",") if s and not s.startswith("term")] == spans


def tokenizer(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR isn't set")
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_encoding(spark, tables, documents):
    library = tokenizer("word_bpe_49k.json")
    found = result(queries.encode_documents, spark, tables, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    assert sorted(found.doc_id) == sorted(documents.index)
    for row in found.itertuples():
        ids = library.encode(documents.text[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(" ".join(map(str, ids))))
        assert row.decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False))


def test_packing(spark, tables, documents):
    library = tokenizer("byte_bpe_50k.json")
    found = result(queries.pack_documents, spark, tables, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
    assert set(found.doc_id) == set(documents.index)
    for doc_id, pieces in found.sort_values("piece").groupby("doc_id"):
        ids = np.array([*library.encode(documents.text[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert pieces.length.sum() == len(ids) and (len(pieces) == 1 or (pieces.length[1:] == 2048).all())
        assert pieces.ids_crc32.tolist() == [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(pieces.start, pieces.length)]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 2048
    assert found.sequence_id.nunique() <= 1.01 * found.length.sum() / 2048 + 1


def test_shards(spark, tables, documents):
    found = result(queries.assign_shards, spark, tables, "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int").set_index("doc_id").sort_index()
    texts = documents.text.fillna("").map(str.encode)
    assert (found["size"] == texts.map(len) + 1).all() and (found.text_crc32 == texts.map(zlib.crc32)).all()
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    held = found.groupby("shard")["size"].sum()
    assert held.index.tolist() == list(range(8)) and held.max() - held.min() <= 0.05 * held.mean()


def test_mixture(spark, tables, documents):
    found = result(queries.mix_documents, spark, tables, "doc_id bigint, size bigint, source_size bigint, target double, taken bigint").set_index("doc_id").sort_index()
    sizes = documents.text.fillna("").map(lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text)))
    assert (found["size"] == sizes).all() and (found.taken <= 2 * found["size"]).all()
    sources = documents.source.fillna("\U0010ffff")
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(sources.unique()))}
    totals = sizes.groupby(sources).sum()
    left, targets = dict(totals), defaultdict(float)
    words = 1.5 * totals.sum()
    while left:  # share by weight; full sources leave the rest to the others
        level = words / sum(weights[name] for name in left)
        full = [name for name in left if weights[name] * level >= 2 * left[name]] or list(left)
        for name in full:
            targets[name] = min(weights[name] * level, 2 * left.pop(name))
            words -= targets[name]
    facts = found.groupby(sources).agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"))
    assert np.allclose(facts.target, pd.Series(targets)[facts.index]) and (facts["size"] == totals).all()
    assert (abs(facts.taken - facts.target) < 1).all()
