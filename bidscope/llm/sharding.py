"""Cutting a corpus into shards of equal size with a single exchange.

Documents are ordered by a 64-bit key. Where the shards must be cut is found by counting:
each step counts, over all partitions, the exact number of bytes below a few thousand
candidate keys, and the next one tries keys between the two candidates on either side of a
wanted cut. When all cuts are close enough, every document knows its shard and moves once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.session import new_run_folder

#: Candidate keys per step, and the most ranges that a corpus is cut into.
_PROBES = 1 << 14
_MOST_RANGES = 1 << 16
#: Bytes that one task receives and sorts, for corpora below 2 TB.
_RANGE_BYTES = 32 << 20
#: Keys of equal texts agree above these bits.
_ROW_BITS = 40
_SIGN = np.uint64(1 << 63)


def _literal(numbers: np.ndarray) -> Column:
    """An array constant, passed as one text however long it is."""
    return F.split(F.lit(",".join(map(str, numbers.tolist()))), ",").cast("array<bigint>")


def _count_up_to(borders: np.ndarray, key: Column) -> Column:
    """How many of the sorted ``borders`` are at most ``key``, by binary search."""
    if not len(borders):
        return F.lit(0)
    table = _literal(borders)
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(borders).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= key, at + step).otherwise(at))


def _unsigned(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int64).view(np.uint64) ^ _SIGN


def _signed(keys: np.ndarray) -> np.ndarray:
    return (keys ^ _SIGN).view(np.int64)


def _between(low: np.ndarray, high: np.ndarray, each: int, grain: int) -> np.ndarray:
    """``low``, ``high`` and about ``each`` keys spread between them, for every pair. They
    are multiples of ``grain`` where the two are further apart than that."""
    width = high - low
    part, rest = width // np.uint64(each), width % np.uint64(each)
    i = np.arange(each + 1, dtype=np.uint64)[:, None]
    keys = low + part * i + rest * i // np.uint64(each)
    coarse = np.maximum(keys // np.uint64(grain) * np.uint64(grain), low)
    keys = np.where(width > np.uint64(grain), coarse, keys)
    return np.unique(np.concatenate([keys.ravel(), low, high]))


@dataclass
class Cuts:
    """Keys at which ranges begin (without the first), and the rows below each."""
    keys: np.ndarray
    rows: np.ndarray


def find_cuts(sized: DataFrame, wanted: np.ndarray, tolerance: np.ndarray, grain: int = 1) -> Cuts:
    """For rows ``key long, size long``, keys with about the ``wanted`` (ascending) total
    size below them. Each is at most ``tolerance`` off, or as close as any key gets. Cuts
    keep to multiples of ``grain`` where the tolerance allows.

    Every step is one aggregation over all rows; only its counts, about ``_PROBES`` rows or
    a few for each cut, come to the driver."""
    ends = sized.agg(F.min("key").alias("low"), F.max("key").alias("high")).first()
    keys, rows = np.zeros(len(wanted), np.uint64), np.zeros(len(wanted), np.int64)
    if ends.low is None or not len(wanted):
        return Cuts(_signed(keys), rows)
    low, high = (np.repeat(_unsigned(np.array([k])), len(wanted)) for k in (ends.low, ends.high))
    open_ = np.arange(len(wanted))
    while len(open_):
        pairs = np.unique(np.stack([low[open_], high[open_]], 1), axis=0)
        probes = _between(pairs[:, 0], pairs[:, 1], max(4, _PROBES // len(pairs)), grain)
        counted = (sized.groupBy(_count_up_to(_signed(probes), F.col("key")).alias("place"))
                   .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect())
        place = np.array([r.place for r in counted])
        below = np.zeros((2, len(probes) + 1), np.int64)
        below[:, place] = [[r.size for r in counted], [r.rows for r in counted]]
        size_below, rows_below = below.cumsum(1)[:, :-1]
        left = np.maximum(np.searchsorted(size_below, wanted[open_], "right") - 1, 0)
        right = np.minimum(left + 1, len(probes) - 1)
        off = [np.abs(size_below[at] - wanted[open_]) for at in (left, right)]
        best = np.where(off[1] < off[0], right, left)
        done = (np.minimum(*off) <= tolerance[open_]) | (probes[right] - probes[left] <= 1)
        keys[open_[done]], rows[open_[done]] = probes[best[done]], rows_below[best[done]]
        low[open_], high[open_] = probes[left], probes[right]
        open_ = open_[~done]
    return Cuts(_signed(keys), rows)


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = 0.005,
                    text_col: str = "text") -> DataFrame:
    """Deals all documents into ``shards`` shards with nearly equal bytes.

    Adds ``size`` (UTF-8 bytes of the text plus one, 1 for a null text), ``shard`` (from 0)
    and ``slot``, the document's place in its shard (from 0, without gaps). Input columns
    with these names are replaced; all others pass through, whatever their names. A cut is
    at most ``tolerance`` of a shard off, or as close as single documents allow.

    The order is that of a hash of the text and then of the whole row, so each shard is a
    random sample of the corpus, and copies of a text share a shard unless it would become
    too large. Rows that agree in every column are never parted. An empty table gives no
    rows. ``docs`` is read twice and must give the same rows both times.

    Keys and sizes are written below the session's shared folder. The exchange sends each
    task one range of keys of about 32 MB, or 1/65536 of a larger corpus."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashable = [f"`{f.name}`" for f in docs.schema if "map<" not in f.dataType.simpleString()]
    row_key = F.shiftrightunsigned(F.xxhash64(*hashable), 64 - _ROW_BITS)
    key = F.shiftleft(F.shiftright(F.xxhash64(text), _ROW_BITS), _ROW_BITS).bitwiseOR(row_key)
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"),
                        (F.octet_length(text) + 1).cast("long").alias("size"))
    folder = new_run_folder(spark, "shards")
    keyed.select("key", "size").write.parquet(folder)
    sized = spark.read.parquet(folder)
    total = sized.agg(F.sum("size")).first()[0] or 0

    each = min(max(1, -(-total // (shards * _RANGE_BYTES))), max(1, _MOST_RANGES // shards))
    number = np.arange(1, shards * each)
    exact = number % each == 0
    cuts = find_cuts(sized, total * number / (shards * each),
                     np.where(exact, tolerance * total / shards, total / (shards * each) / 4), 1 << _ROW_BITS)
    # Rows of the same shard in earlier ranges.
    below = np.concatenate([[0], cuts.rows])
    below = below - np.repeat(below[::each], each)

    in_range = Window.partitionBy("range").orderBy("key", "size")
    placed = (keyed.withColumn("range", _count_up_to(cuts.keys, F.col("key")))
              .repartitionById(shards * each, F.col("range"))
              .withColumn("slot", F.row_number().over(in_range) - 1 + F.get(_literal(below), F.col("range"))))
    added = {"size": F.col("size"), "shard": F.floor(F.col("range") / each).cast("int"),
             "slot": F.col("slot").cast("long")}
    return placed.select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c not in added),
                         *(c.alias(name) for name, c in added.items()))
