"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, folder)`` and works on whole tables and whole texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import (clustering, decontamination, fingerprints, language_model, near_duplicates,
                          packing, personal_data, repeated_bytes, repeated_words, sharding,
                          token_alignment, toxicity, warc)
from bidscope.session import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of at most 4096 tokens: where
    each piece of each document lies."""
    pieces = packing.tokenized_pieces(_table(spark, folder, "documents"), _tokenizer())
    return packing.pack(pieces.drop("ids"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC records, pages with a payload seen before as revisits,
    and reads the archives back."""
    run = new_run_folder(spark, "warc")
    index = warc.write_bundles(warc.mark_revisits(_table(spark, folder, "pages")), f"{run}/bundles")
    index.write.parquet(f"{run}/index")
    records = warc.read_records(spark.read.parquet(f"{run}/index"), f"{run}/bundles",
                                with_payload=False)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes",
                          "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    return fingerprints.edit_robustness(_table(spark, folder, "documents"))


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 35 and more words that occur twice."""
    cut = repeated_words.remove_repeated_windows(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the strings of 200 and more bytes that occur twice."""
    cut = repeated_bytes.remove_repeated_strings(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their group of near duplicates."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents. A third of the ids is held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = toxicity.fold(F.col("doc_id"), 3) == 1
    model = toxicity.train(docs, labels.where(~held_out))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model finds each document. It learns from nine tenths of
    the documents; the others show what it makes of unseen text."""
    docs = _table(spark, folder, "documents")
    held_out = toxicity.fold(F.col("doc_id"), 10) == 0
    model = language_model.train(docs.where(~held_out))
    scored = language_model.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and every benchmark item that it contains."""
    return decontamination.contained_items(_table(spark, folder, "documents"),
                                           _table(spark, folder, "benchmark"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in all documents."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    text = lambda kinds: F.array_join(F.concat(*(F.transform(k, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])) for k in kinds)), ",")
    base = personal_data.BASE_KINDS
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in base),
                        F.sha2(text(base), 256).alias("base_sha256"),
                        text([k.name for k in personal_data.KINDS]).alias("spans"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards with nearly equal bytes: where each one went."""
    sharded = sharding.shard_documents(_table(spark, folder, "documents"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return sharded.select("doc_id", "size", F.crc32(text.cast("binary")).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in two tokenizations: how their tokens line up, and how common the
    links between their ids are in the corpus."""
    aligned = token_alignment.align_documents(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return aligned.documents.drop("groups")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All sound embeddings in 16 clusters, with how far they are from their centroids."""
    found = clustering.cluster_vectors(_table(spark, folder, "embeddings"), clusters=16, rounds=3)
    digest = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in found.centroids.tolist()]
    # At most one row per cluster.
    spread = dict(found.assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame(
        [(c, spread[c], sum(spread.values()), digest[c]) for c in spread],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.assigned.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
