"""Texts and tables at the edge of what the corpus operators meet; all of it is made up."""

import os
import random
import subprocess
import sys
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm import blocks, jaccard, packing, queries, toxicity
from feedmart.llm.disclosure import find_personal_data, masked
from feedmart.llm.exact_search import exact_top_k


def write_tables(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_long_white_space_gives_the_library_ids(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR isn't set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a" + " " * 1_500_000 + "b", "\n" * 1_500_000, "<|endoftext|>" + "\t " * 100_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.token_pieces(table, path, 2**30, 0).collect()
    library = Tokenizer.from_file(path)
    for row in pieces:
        assert np.frombuffer(row.ids, "<u4").tolist() == [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]


def test_labels_may_have_columns_of_any_name(spark, scratch):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["word", "other", "thing."] if i % 2 else ["@@", "x1", "!"], k=30)) for i in range(60)]
    folder = write_tables(
        spark, scratch,
        documents=([(i, text, "s") for i, text in enumerate(texts)], "doc_id long, text string, score string"),
        labels=([(i, i % 2, 0, "x", "y", "z") for i in range(60)], "doc_id long, quality int, toxic int, statistics string, text string, held_out string"),
    )
    for job in (queries.score_quality, queries.score_toxicity):
        rows = job(spark, folder).collect()
        assert len(rows) == 60 and all(0 <= r.score <= 1 for r in rows)


def test_most_texts_may_be_toxic(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["".join(rng.choices("abcdefg", k=6)) for _ in range(20)] + ["gromphious"] * (i % 5 > 0))) for i in range(1_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(table, table.where("doc_id % 5 > 0 AND doc_id % 3 = 0"), 0.8)
    scores = dict(table.select("doc_id", toxicity.toxicity_score(F.col("text"), model)).collect())
    assert np.mean([(score >= 0.5) == (i % 5 > 0) for i, score in scores.items()]) > 0.95


def test_sampled_ids_have_the_smallest_hashes(spark):
    rows = spark.range(5_000)
    expected = [r.id for r in rows.orderBy(F.xxhash64("id")).limit(300).collect()]
    assert [r.id for r in toxicity._sample(rows, 300).collect()] == expected


def test_vectors_meet_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 50)
    vectors = np.random.default_rng(3).integers(-40, 40, (600, 4)) / 8
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, lane string")
    result = exact_top_k(table.repartition(4), "vec_id % 3 = 0", 7)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in result.collect()}
    whole = np.floor(vectors * 64).astype(int)
    for query in range(0, 600, 3):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:7]
        assert [found[query, rank] for rank in range(1, 8)] == [(i, scores[i]) for i in best]
    assert len(found) == 1_400


LANGUAGE_MEMORY = """
import random, resource
import numpy as np
from feedmart.llm.language import _profiles
rng = random.Random(4)
texts = ["".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(500)) for _ in range(1_000)]
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
_profiles(texts, np.arange(1_000), 1_000)
_profiles(["".join(rng.choices(texts, k=4_000))], np.zeros(1, int), 1)
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""


def test_scripts_with_many_letters_take_little_memory():
    done = subprocess.run([sys.executable, "-c", LANGUAGE_MEMORY], capture_output=True, text=True, check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert int(done.stdout) < 500


def test_long_texts_with_personal_data_take_seconds(spark):
    rng = random.Random(5)
    words = [f"{''.join(rng.choices('abcdefghijk', k=8)).title()}" for _ in range(40_000)]
    addresses = [f"10.{i % 250}.{i // 250}.7" for i in range(20_000)]
    texts = [" ".join(words) + " me@mail.example.org", " ".join(addresses), "é" * 10_000 + " 10.0.0.1 " + "é" * 4_090 + " 10.0.0.2x", "none"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    found = find_personal_data(table).withColumn("clean", masked("text", "spans")).collect()
    assert time.monotonic() - began < 90
    clean = {r.doc_id: r.clean for r in found}
    assert clean[0] == " ".join(["[TERM]"] * len(words)) + " [EMAIL]"
    assert clean[1] == " ".join(["[IP]"] * len(addresses))
    assert clean[2] == f"{'é' * 10_000} [IP] {'é' * 4_090} [IP]x"
    assert clean[3] == "none"


def test_rare_words_in_small_letters_stay(spark):
    # One text with a made-up number, a rare word and a rare name, among everyday texts.
    texts = ["Call Brantha about the quillop on +1 (555) 010-0001"] + ["Call about the other one"] * 9
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(table).where("doc_id = 0").select(masked("text", "spans")).first()[0]
    assert found == "Call [TERM] about the quillop on [PHONE]"


def test_a_grown_table_keeps_its_slot_map(spark, scratch):
    schema = "doc_id long, text string"

    def shards(n):
        spark.createDataFrame([(i, "x" * (i % 50)) for i in range(n)], schema).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
        return {r.doc_id: r.shard for r in queries.assign_shards(spark, scratch).select("doc_id", "shard").collect()}

    before, again, after = shards(8_000), shards(8_000), shards(8_400)
    assert before == again
    moved = sum(after[i] != shard for i, shard in before.items())
    assert 0 < len(set(after.values())) == 8 and moved < 400
    bytes_held = [sum(i % 50 + 1 for i, s in after.items() if s == shard) for shard in range(8)]
    assert max(bytes_held) - min(bytes_held) <= 0.02 * sum(bytes_held) / 8


def test_a_common_template_gives_few_pairs_to_verify():
    # 600 texts share three quarters of their words, too little for a link.
    rng = random.Random(9)
    template = " ".join(str(rng.randrange(10**6)) for _ in range(225))
    texts = [f"{template} {' '.join(str(rng.randrange(10**6)) for _ in range(75))}" for _ in range(600)]
    frame = pd.concat(jaccard._profile([pd.DataFrame({"id": range(600), "text": texts})]))
    counts = np.frombuffer(b"".join(frame["counts"]), "<u2").reshape(600, -1)
    assert len(jaccard._spanning_pairs(counts, None)) < 60
