"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes ``(spark, docs, folder)``, where ``docs``
is what the step before kept and ``folder`` holds the side tables, and returns documents
with the same columns; the last one returns the packed pieces with their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from bidscope.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the toxicity model rejects. It learns from the labels of the
    documents at hand, except for a third of the ids."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train(docs, labels.where(toxicity.fold(F.col("doc_id"), 3) != 1))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, which share at least 0.8 of
    their shingles."""
    return near_duplicates.without_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.without_contained_items(
        docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind and updates the length of the text."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenized_pieces(docs, tokenizer, keep_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents. Each result is written below the
    session's shared folder before the next stage reads it."""
    out = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
