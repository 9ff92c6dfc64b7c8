"""Jobs over a folder of document tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.batches import use_text_batches
from feedmart.llm.disclosure import PATTERNS, find_personal_data
from feedmart.llm.encoding import build_lexicon, decode, encode
from feedmart.llm.exact_search import exact_top_k
from feedmart.llm.jaccard import similar_texts
from feedmart.llm.language import LanguageModel, fit_languages, identify_language
from feedmart.llm.mixing import mix_sources, set_targets
from feedmart.llm.neighbours import nearest
from feedmart.llm.packing import pack_pieces, token_pieces
from feedmart.llm.quality import fit_quality, quality_score, text_statistics
from feedmart.llm.running import sums_before
from feedmart.llm.sharding import assign_slots, latest_slot_map, place_records, save_slot_map, slot_of, slot_totals
from feedmart.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from feedmart.session import ensure_checkpoint_dir, job_folder, read_table


def _remainder(id: str, n: int) -> Column:
    """Deals ids into ``n`` parts by the CRC-32 of the id's decimal text."""
    return F.crc32(F.col(id).cast("string")) % n


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_text_batches(spark)
    return read_table(spark, tables_dir, "documents")


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Language model from three quarters of the documents."""
    return fit_languages(documents.where(_remainder("doc_id", 4) != 2))


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out."""
    documents = _documents(spark, tables_dir)
    found = identify_language(F.col("text"), learn_languages(documents)).alias("found")
    return documents.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), found).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Toxicity classifier from four fifths of the documents and their labels."""
    learn = _remainder("doc_id", 5) != 0
    known = labels.where(learn & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_toxicity(documents.where(learn), known.where("toxic = 1"), prior)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    documents = _documents(spark, tables_dir)
    score = toxicity_score(F.col("text"), learn_toxicity(documents, read_table(spark, tables_dir, "labels")))
    scored = documents.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    ensure_checkpoint_dir(spark)
    documents = _documents(spark, tables_dir)
    # The statistics are a few numbers a text: labels join them, and no text is shuffled.
    measured = documents.select("doc_id", text_statistics(F.col("text")).alias("statistics")).checkpoint()
    labels = read_table(spark, tables_dir, "labels").where(_remainder("doc_id", 5) != 0).select("doc_id", "quality")
    examples = measured.join(labels, "doc_id").select(
        "statistics", F.col("quality").alias("label"), F.xxhash64("doc_id").alias("fold")
    )
    model = fit_quality(examples.checkpoint())
    scored = measured.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), quality_score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def detect_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data and disclosing terms in every document."""
    found = find_personal_data(_documents(spark, tables_dir).select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def assign_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Documents in shards of near-equal bytes.

    The table's slot map is kept in the work folder. When the table has changed, only the slots
    that must move do, and the edited map becomes the next version.
    """
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    records = (
        _documents(spark, tables_dir)
        .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), slot_of(F.col("doc_id")).alias("virtual_slot"))
        .checkpoint()
    )
    totals = slot_totals(records)
    folder = job_folder(spark, "slot-map", tables_dir)
    version, current = latest_slot_map(spark, folder)
    slots = assign_slots(totals, shards, current)
    if slots != current:
        save_slot_map(spark, folder, version + 1, slots)
    placed = place_records(records, totals, slots, "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def pack_texts(documents: DataFrame, max_length: int = 2048) -> DataFrame:
    """Tokens of ``documents`` in as few sequences of at most ``max_length`` as possible."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(documents, tokenizer, max_length, end_id=0)
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), max_length, ["doc_id", "piece"])
    return packed.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset"
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens, packed for training."""
    return pack_texts(_documents(spark, tables_dir))


def search_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest whole-number scores for every twentieth vector."""
    return exact_top_k(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", 20)


def search_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", 20)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ensure_checkpoint_dir(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = _documents(spark, tables_dir)
    encoded = documents.select("doc_id", encode(F.col("text"), tokenizer, build_lexicon(documents, tokenizer)).alias("encoded"))
    return encoded.select(
        "doc_id", "encoded.n_tokens", F.sha2("encoded.ids", 256).alias("ids_sha256"), F.sha2("encoded.tokens", 256).alias("decoded_sha256")
    )


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share at least 80% of their five-word shingles."""
    return similar_texts(_documents(spark, tables_dir))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mixture of half as many words again as there are takes.

    Sources weigh 3, 1, 2 and so on in their order; none gives more than twice what it has.
    """
    ensure_checkpoint_dir(spark)
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", words.alias("size")).checkpoint()
    sources = documents.groupBy("source").agg(F.sum("size").alias("size"))
    order = [F.col("source").isNull(), F.col("source")]
    # Parts by ranges of sources are in order too.
    ranges = sources.repartitionByRange(*order).select("*", F.spark_partition_id().alias("range"), F.lit(0).alias("all"), F.lit(1).alias("one")).checkpoint()
    weight = F.element_at(F.array(*map(F.lit, [3, 1, 2])), (F.col("place") % 3 + 1).cast("int")).alias("weight")
    sources = sums_before(ranges, ["all"], F.col("range"), order, {"place": "one"}).select("source", "size", weight).checkpoint()
    total = sources.agg(F.sum("size")).first()[0] or 0
    sources = set_targets(sources, 1.5 * total)
    taken = mix_sources(documents, sources).groupBy("doc_id").agg(F.sum("length").alias("taken"))
    facts = sources.select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target")
    return documents.join(taken, "doc_id", "left").join(facts, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
