"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)``. All but the last return documents with the
columns that they had. ``run`` writes each stage's result to the shared work folder and
reads it again, so after a stop the next run goes on with the stage that was not finished.

Null texts count as empty. Repeated rows are treated alike, and tables without rows stay empty.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.batches import use_text_batches
from feedmart.llm.disclosure import find_personal_data, masked
from feedmart.llm.jaccard import similar_texts
from feedmart.llm.joins import join_few
from feedmart.llm.language import UNDETERMINED, identify_language
from feedmart.llm.queries import learn_languages, learn_toxicity, pack_texts
from feedmart.llm.toxicity import toxicity_score
from feedmart.operators.state import Ledger, ResumableRun
from feedmart.session import ensure_checkpoint_dir, job_folder, read_table

# A text of so many characters or more is in a known language only if its letters follow one
# at least this much. Real texts of this length reach 0.21, random letters rarely 0.15.
JUDGED_CHARS, LEAST_LIKENESS = 200, 0.15


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose letters follow none of the languages.

    Short texts tell too little for the second rule. Languages are learned from ``lang``; without
    any, every document goes.
    """
    use_text_batches(spark)
    found = identify_language(F.col("text"), learn_languages(docs))
    like_one = (F.length("text") < JUDGED_CHARS) | (found["score"] >= LEAST_LIKENESS)
    return docs.where((found["language"] != UNDETERMINED) & like_one)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; those without text stay."""
    use_text_batches(spark)
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of similar texts.

    Documents without words are similar to none, so they all stay.
    """
    use_text_batches(spark)
    ensure_checkpoint_dir(spark)
    others = similar_texts(docs).where("component_id < doc_id").select("doc_id").distinct().checkpoint()
    return join_few(docs, others, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by placeholders, and remove or generalise the terms that disclose it.

    ``n_chars`` is brought up to date if there is such a column.
    """
    cleaned = find_personal_data(docs, into="_personal_data").withColumn("text", masked("text", "_personal_data"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return cleaned.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document's tokens lies in the training sequences."""
    use_text_batches(spark)
    return pack_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("similar", keep_one_of_similar),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables_dir``.

    A run that was stopped is resumed; after a finished one, a new run starts from the documents.
    """
    root = job_folder(spark, "corpus", tables_dir)
    ledger = Ledger(spark, f"{root}/ledger")
    stages = ResumableRun(ledger, [name for name, _ in STAGES], None, datetime.now(timezone.utc))
    done = {entry["item"]: entry["detail"] for entry in ledger.entries() if entry["run_id"] == stages.run_id}
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        if name not in done:
            # A new folder each time: what a stopped stage left behind is not touched.
            done[name] = f"{root}/{uuid.uuid4().hex}/{name}"
            stage(spark, docs, tables_dir).write.parquet(done[name])
            stages.commit(name, done[name])
        docs = spark.read.parquet(done[name])
    return docs
