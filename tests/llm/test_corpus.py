"""Corpus operators on small made-up rows, against brute force or the tokenizer library."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm import disclosure, encoding, language, packing, quality, sharding, toxicity
from feedmart.llm.exact_search import exact_top_k
from feedmart.llm.jaccard import similar_texts
from feedmart.llm.lexicon import Lexicon
from feedmart.llm.neighbours import nearest

# Made up for the tests: no address, number or person here is real.
ODD = [None, "", "  \n", " ", "\U0001f600 一二", "It's a DOG\x1cx", "<|endoftext|> a", "x" * 50_000, "Same same.", "Same same."]
DOCUMENTS = "doc_id long, text string, score string"


def texts(spark, rows):
    return spark.createDataFrame([(i, text, "kept") for i, text in enumerate(rows)], DOCUMENTS)


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR isn't set")
    return os.path.join(folder, name)


def test_language_is_found_and_odd_texts_are_undetermined(spark):
    rng = random.Random(1)
    words = {"aa": ["mira", "lomi", "rilo"], "bb": ["thunk", "grosp", "kethg"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = texts(spark, ["Lomi mira", "grosp THUNK", *ODD]).select("doc_id", language.identify_language(F.col("text"), model).alias("f"))
    got = {r.doc_id: r.f for r in found.collect()}
    assert got[0].language == "aa" and got[1].language == "bb"
    assert all(got[i].language == "und" and got[i].score == 0 for i in range(2, 6))
    none = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert texts(spark, ["word"]).select(language.identify_language(F.col("text"), none)["language"]).first()[0] == "und"


def test_toxic_words_are_learned_from_positive_and_unlabelled_texts(spark):
    rng = random.Random(2)
    syllables = ["mi", "ra", "lo", "ten", "sul", "ka"]
    rows = []
    for i in range(600):
        words = ["".join(rng.choices(syllables, k=3)) for _ in range(30)]
        rows.append(" ".join([*words, "gromph", "vexik"] if i % 6 == 0 else words))
    table = texts(spark, rows)
    model = toxicity.fit_toxicity(table, table.where("doc_id % 12 = 0"), 1 / 6)
    scores = [r[0] for r in table.select(toxicity.toxicity_score(F.col("text"), model)).collect()]
    assert np.mean([(s >= 0.5) == (i % 6 == 0) for i, s in enumerate(scores)]) > 0.97
    odd = [r[0] for r in texts(spark, ODD).select(toxicity.toxicity_score(F.col("text"), model)).collect()]
    assert all(0 <= s < 0.5 for s in odd)
    assert not len(toxicity.fit_toxicity(table, table.limit(0), 0.1).parts)


def test_quality_separates_repetition_from_prose(spark):
    rng = random.Random(3)
    good = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(100)]
    rows = [text if i % 2 else " ".join([text.split()[0] + "!!"] * 60) for i, text in enumerate(good)]
    measured = texts(spark, rows).select("doc_id", quality.text_statistics(F.col("text")).alias("statistics"))
    model = quality.fit_quality(measured.select("statistics", (F.col("doc_id") % 2).alias("label"), F.hash("doc_id").alias("fold")))
    scored = measured.select("doc_id", quality.quality_score(F.col("statistics"), model)).collect()
    assert all((score > 0.5) == bool(i % 2) for i, score in scored)
    odd = texts(spark, ODD).select(quality.quality_score(quality.text_statistics(F.col("text")), model)).collect()
    assert all(0 <= r[0] <= 1 for r in odd)


def test_lexicon_finds_exactly_its_words():
    rng = random.Random(4)
    words = {bytes(rng.choices(b"abc", k=rng.randint(1, 7))): [i, i + 1][: 1 + i % 2] for i in range(400)}
    lexicon = Lexicon(words)
    asked = [*words, b"", b"zz", b"abcabcabcabc", *(w + b"a" for w in words)]
    assert lexicon.find(asked) == [words.get(w) for w in asked]
    assert Lexicon({}).find([b"a"]) == [None]


def test_encoding_and_decoding_match_the_library(spark):
    path = tokenizer("word_bpe_49k.json")
    table, library = texts(spark, ODD), Tokenizer.from_file(path)
    encoded = encoding.encode(F.col("text"), path, encoding.build_lexicon(table, path))
    rows = table.select("text", encoded.alias("e")).select("text", "e.*", encoding.decode(F.col("e.ids"), path).alias("back")).collect()
    for row in rows:
        assert row["tokens"] == row["back"]
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["ids"], row["n_tokens"]) == (" ".join(map(str, ids)), len(ids))
        assert row["back"] == library.decode(ids, skip_special_tokens=False)


def test_words_are_looked_up_once_in_a_process():
    looked_up = []

    class Words(Lexicon):
        def find(self, words):
            looked_up.extend(words)
            return super().find(words)

    own, empty = encoding.Vocabulary(tokenizer("word_bpe_49k.json")), Words({})
    first = own.remember(["zebra,", "zebra", "<|endoftext|>", "\x1c"], empty)
    assert own.remember(["<|endoftext|>", "zebra"], empty) == [first[2], first[1]]
    assert sorted(looked_up) == sorted({word.encode() for chunk in ("zebra,", "<|endoftext|>", "\x1c") for word in own.words(chunk)})


def test_pieces_hold_the_library_ids_and_fill_sequences(spark):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_pieces(packing.token_pieces(texts(spark, ODD), path, 16, 0), 16, ["doc_id", "piece"]).collect()
    for i, text in enumerate(ODD):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r["length"] == 16 for r in own[1:])
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for placed in by_sequence.values():
        ends = np.cumsum([0, *(length for _, length in sorted(placed))])
        assert [offset for offset, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= 16


def test_packing_plan_is_as_good_as_the_best_packing():
    def best(pieces, rooms):
        if not pieces:
            return len(rooms)
        options = {r for r in rooms if r >= pieces[0]}
        found = [best(pieces[1:], sorted([*(rooms[: rooms.index(r)]), r - pieces[0], *rooms[rooms.index(r) + 1 :]])) for r in options]
        return min([*found, best(pieces[1:], sorted([*rooms, 12 - pieces[0]]))])

    rng, excess = random.Random(5), 0
    for _ in range(60):
        pieces = sorted((rng.randint(2, 12) for _ in range(7)), reverse=True)
        plan = packing.packing_plan(np.bincount(pieces, minlength=13))
        assert sorted((s for sizes, times in plan for s in sizes * times), reverse=True) == pieces
        assert all(sum(sizes) <= 12 for sizes, _ in plan)
        excess += sum(times for _, times in plan) - best(pieces, [])
    assert excess == 0


def test_personal_data_matches_plain_patterns_and_is_masked(spark):
    rows = [
        "Write to a.b@mail.example.com_x@y.example.org, or call +1 (555) 010-9999.",
        "1.2.3.4.5.6.7.8 and 300.1.1.1 and 4111 1111 1111 1111, 4111111111111112",
        "\U0001f600 +12 x@ @y a@b +123456789012345678", *ODD,
        # Everyday words, which give nothing away.
        *["write to or call and x y a b"] * 5,
    ]
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else d * 2 % 10 + d // 5 for i, d in enumerate(reversed(digits))) % 10 == 0
        return {
            "email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15,
        }[kind]

    found = disclosure.find_personal_data(texts(spark, rows)).withColumn("masked", disclosure.masked("text", "spans")).collect()
    assert len(found) == len(rows)
    for row in found:
        want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, row["text"] or "") if holds(k, m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"]] == want
        assert row["score"] == "kept" and (want or row["masked"] == row["text"])
    assert "[PHONE]" in next(r["masked"] for r in found if r["doc_id"] == 0)


def test_terms_beside_one_entity_are_found(spark):
    around = ["ever so", "quite some", "not any", "many more"]
    rows = [f"{word} zorblax writes from z@mail.example.com about {word}" for word in around] + ["writes about 1 thing"] * 20
    found = disclosure.find_personal_data(texts(spark, rows)).where("doc_id < 4").collect()
    assert all("zorblax" in [s["value"] for s in row["spans"]] for row in found)
    assert all("writes" not in [s["value"] for s in row["spans"]] for row in found)


def test_a_name_beside_one_number_is_masked_even_if_seen_once_or_twice(spark):
    # Made-up people and numbers.
    rows = ["call Quillon at +1 (555) 010-0001", "call Brantha at +1 (555) 010-0002", "so Brantha has +1 (555) 010-0002"]
    found = disclosure.find_personal_data(texts(spark, rows + ["so they call at noon and has it"] * 20))
    got = {r.doc_id: r.masked for r in found.select("doc_id", disclosure.masked("text", "spans").alias("masked")).collect()}
    assert [got[i] for i in range(3)] == ["call [TERM] at [PHONE]", "call [TERM] at [PHONE]", "so [TERM] has [PHONE]"]


def test_a_disclosing_name_is_masked_anywhere_in_a_long_text(spark):
    # Made-up people and numbers.
    rows = [f"Quillon\n{'they call at noon ' * 50}+1 (555) 010-0001{' they call at noon' * 50}\nBrantha, quillon"]
    rows += ["they call at noon, write to help@mail.example.com"] * 20 + ["they call at noon"] * 5
    found = disclosure.find_personal_data(texts(spark, rows))
    got = {r.doc_id: r.masked for r in found.select("doc_id", disclosure.masked("text", "spans").alias("masked")).collect()}
    assert got[0] == f"[TERM]\n{'they call at noon ' * 50}[PHONE]{' they call at noon' * 50}\n[TERM], [TERM]"
    # An address in most texts is no secret that their words could give away.
    assert got[1] == "they call at noon, write to [EMAIL]"


def test_short_names_are_masked_and_short_words_are_not(spark):
    # Made-up people and numbers.
    names = ["Kim", "Li", "王芳", "राम", "İpek"]
    rows = [f"{name} is at +1 (555) 010-000{i}" for i, name in enumerate(names)] + ["it is at noon"] * 20
    found = disclosure.find_personal_data(texts(spark, rows)).where(f"doc_id < {len(names)}")
    assert [r.masked for r in found.select(disclosure.masked("text", "spans").alias("masked")).collect()] == ["[TERM] is at [PHONE]"] * len(names)


def test_shards_are_even_and_rebalancing_moves_few_slots(spark, scratch):
    records = spark.range(3000).select("id", (F.hash("id") % 100 + 200).cast("long").alias("size"), sharding.slot_of(F.col("id")).alias("virtual_slot"))
    totals = sharding.slot_totals(records)
    sharding.save_slot_map(spark, scratch, 1, sharding.assign_slots(totals, 4))
    first = sharding.load_slot_map(spark, scratch)
    second = sharding.assign_slots(totals, 5, first)
    sharding.save_slot_map(spark, scratch, 2, second)
    assert sharding.load_slot_map(spark, scratch) == second and sharding.load_slot_map(spark, scratch, 1) == first
    moved = sum(size for size, a, b in zip(totals.bytes, first, second) if a != b) / sum(totals.bytes)
    assert 0.19 < moved < 0.22  # a fifth of the bytes has to move into the new shard
    for placed, shards in ((first, 4), (second, 5)):
        rows = sharding.place_records(records, totals, placed, "id").groupBy("shard").agg(F.sum("size"), F.count("*"), F.max("slot"), F.count_distinct("slot")).collect()
        assert len(rows) == shards and max(r[1] for r in rows) < 1.02 * min(r[1] for r in rows)
        assert all(count == last + 1 == different for _, _, count, last, different in rows)


def test_similar_texts_match_all_pairs(spark):
    rng = random.Random(6)
    base = [[str(rng.randrange(10**6)) for _ in range(rng.choice([4, 9, 60, 120]))] for _ in range(12)]
    rows = list(ODD)
    for words in base:
        for _ in range(12):
            own = list(words)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = str(rng.randrange(10**6))
            rows.append(" ".join(own))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets, label = [shingles(r) for r in rows], list(range(len(rows)))
    for b in range(len(rows)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts(texts(spark, rows)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("search", [exact_top_k, nearest])
def test_vector_searches_match_brute_force(spark, search):
    draws = np.random.default_rng(7)
    vectors = [v.tolist() for v in draws.integers(-8, 9, (60, 6)) / 8.0]
    vectors[5:9] = [vectors[4]] * 4
    odd = [None, [], [float("nan")] * 6, [None] * 6, [1.0, 2.0], [0.0] * 6]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    scale = 64 if search is exact_top_k else 1
    usable = {i: np.floor(np.array(v) * 64) if scale == 64 else np.array(v) for i, v in enumerate(vectors)}
    if scale == 64:
        usable[65] = np.zeros(6)
    got = {}
    for row in search(table, "vec_id % 4 = 0", 5).orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    for query in (i for i in usable if i % 4 == 0):
        want = sorted(((-float(usable[query] @ v), i) for i, v in usable.items() if i != query))[:5]
        assert got[query] == [(i, -score) for score, i in want]
    assert search(table.limit(0), "vec_id = 0", 5).count() == 0
