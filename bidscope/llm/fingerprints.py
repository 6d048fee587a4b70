"""Compact document fingerprints by one-permutation MinHash.

Each shingle is hashed once and falls into one of ``BINS`` bins, which keep their
smallest hash. An empty bin copies a filled one chosen at random but alike in every
text (optimal densification). The lowest ``BITS`` bits of each bin are stored; since
different values agree in them by chance once in ``2**BITS``, the likeness of two
fingerprints is corrected for that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.hashing import mix, shingles, slices, word_hashes

BINS, BITS, SHINGLE_WORDS = 512, 4, 5
_EMPTY = np.uint64(2**64 - 1)
#: For each bin, the order in which it would copy from the others.
_ORDER = mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS)


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of ``BINS`` small integers per text; 255 throughout for a text without
    words. The task's memory is bounded by hashing the texts in slices."""
    parts = [np.zeros((0, BINS), np.uint8)]
    for low, high in slices(texts):
        hashes, at = shingles(*word_hashes(texts.slice(low, high - low)), shingle_words)
        rows = np.repeat(np.arange(high - low), np.diff(at))
        bins = np.full((high - low) * BINS, _EMPTY)
        np.minimum.at(bins, rows * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes)
        bins = bins.reshape(-1, BINS)
        for i in np.flatnonzero((bins == _EMPTY).any(1) & (np.diff(at) > 0)):
            empty = bins[i] == _EMPTY
            filled = np.flatnonzero(~empty)
            bins[i, empty] = bins[i, filled[_ORDER[np.ix_(empty, filled)].argmin(1)]]
        low_bits = (mix(bins) & np.uint64(2**BITS - 1)).astype(np.uint8)
        low_bits[np.diff(at) == 0] = 255
        parts.append(low_bits)
    return np.concatenate(parts)


def packed(prints: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text, two bins to a byte; empty for no words."""
    pairs = ((prints[:, ::2] << BITS) | (prints[:, 1::2] & 15)).astype(np.uint8)
    return ["" if row[0] == 255 else pair.tobytes().hex() for row, pair in zip(prints, pairs)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles (Jaccard similarity) of fingerprints, row by
    row: 1 for two texts without words, 0 if only one has none."""
    chance = 0.5**BITS
    near = np.clip(((a == b).mean(1) - chance) / (1 - chance), 0, 1)
    return np.where((a[:, 0] == 255) != (b[:, 0] == 255), 0.0, near)


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``doc_id`` and the packed ``fingerprint`` of every text (null: empty)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(packed(fingerprints(batch.column(1))), pa.string())],
                ["doc_id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(add, f"doc_id {kind}, fingerprint string")


def _ranges(docs: DataFrame, partitions: int) -> tuple[Column, Column]:
    """For documents in descending order of id: the number of each one's range, and the
    ranges that need it as the document after their last. Range borders are ids that
    occur, so that document is known beforehand."""
    shares = [i / partitions for i in range(1, partitions)] or [0.5]
    row = docs.agg(F.percentile_approx("doc_id", shares, 10_000).alias("cuts"),
                   F.max("doc_id").alias("last")).first()
    cuts = sorted(set(row.cuts or []) - {row.last})
    borders = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    own = F.coalesce(F.size(F.filter(borders, lambda b: b < F.col("doc_id"))), F.lit(0))
    after = F.filter(F.array(F.when(F.array_contains(borders, F.col("doc_id")), own + 1),
                             F.when(F.col("doc_id") == F.lit(row.last), F.lit(0))),
                     lambda r: r.isNotNull())
    return own, F.coalesce(after, F.array().cast("array<int>"))


def edit_robustness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shows how fingerprints react to an edit: the last third of each text is replaced
    by the beginning of the next document (by descending id, the first one after the
    last; ids are integers, equal ids are ordered by text and null ids come last).

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. Texts are shuffled once, into ranges of ids that tasks
    read in order; only range borders pass through the driver."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own, after = _ranges(rows.select("doc_id"), partitions)
    placed = (rows.withColumn("_own", own).withColumn("_place", F.explode(F.concat(
                  F.array(F.struct(F.col("_own").alias("range"), F.lit(0).alias("after"))),
                  F.transform(after, lambda r: F.struct(r.alias("range"), F.lit(1).alias("after"))))))
              .select("doc_id", "text", F.col("_place.after").alias("after"), F.col("_place.range").alias("range"))
              .repartitionById(partitions, F.col("range")).drop("range")
              .sortWithinPartitions("after", F.col("doc_id").desc_nulls_last(), "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, first, done = None, None, False
        for batch in batches:
            for low, high in slices(batch.column(1)):
                part = batch.slice(low, high - low)
                ids, texts, later = (c.to_pylist() for c in part.columns)
                prints = fingerprints(part.column(1))
                if waiting:
                    ids, texts, later = [waiting[0], *ids], [waiting[1], *texts], [0, *later]
                    prints = np.concatenate([waiting[2][None], prints])
                first = first or (texts[0], prints[0])
                if not done:
                    stop = later.index(1) if 1 in later else len(ids) - 1
                    yield _pairs(ids[:stop], texts[:stop + 1], prints[:stop + 1])
                    done = 1 in later
                waiting = None if done else (ids[-1], texts[-1], prints[-1])
        if waiting:  # only where no row has an id
            yield _pairs([waiting[0]], [waiting[1], first[0]], np.stack([waiting[2], first[1]]))

    return placed.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint "
                             "string, edited_fingerprint string, near_edited double, near_next double")


def _pairs(ids: list, texts: list[str], prints: np.ndarray) -> pa.RecordBatch:
    """Result rows for ``ids``; ``texts`` and ``prints`` also hold the one after the last."""
    edited = []
    for text, following in zip(texts, texts[1:]):
        cut = len(text) // 3
        edited.append(text[:len(text) - cut] + following[:cut])
    changed = fingerprints(pa.array(edited, pa.string()))
    prints, following = prints[:len(ids)], prints[1:len(ids) + 1]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(map(len, texts[:len(ids)]), pa.int64()),
         pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
         pa.array(packed(prints), pa.string()), pa.array(packed(changed), pa.string()),
         pa.array(likeness(prints, changed)), pa.array(likeness(prints, following))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
         "near_edited", "near_next"])
