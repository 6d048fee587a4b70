"""Near-duplicate documents by circulant MinHash.

Two permutations make a whole signature: the first places each shingle on a circle, the
second is read from there on, so the k-th value of a signature is the smallest entry of
the second permutation shifted by k. A shingle thus costs one read of neighbouring
memory instead of one hash per signature value.

Signatures are cut into bands. Documents that agree in a band are candidates, and exact
Jaccard similarity on the full shingle sets decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidscope.llm.hashing import mix, shingles, slices, window_hashes, word_hashes
from bidscope.operators.identity import connected_components
from bidscope.session import new_run_folder

_CIRCLE = 1 << 20
_VALUES = 240
#: The chance that a pair just similar enough agrees in no band stays below this.
_MISSED = 1e-8
_PLANE_LONGS = -(-_VALUES // 64)
#: Bits, and integers of 64 bits, that tell of how many shingles with a given hash a set
#: has an odd number.
_PARITY_BITS = 1024
_PARITY_LONGS = _PARITY_BITS // 64
#: Candidates up to this number are broadcast as a filter (8 bytes each).
_BROADCAST_IDS = 1_000_000

_circle = np.argsort(mix(np.arange(_CIRCLE, dtype=np.uint64))).astype(np.uint32)
_shifted = np.lib.stride_tricks.sliding_window_view(np.append(_circle, _circle[:_VALUES]), _VALUES)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The signature of a non-empty set of shingle hashes."""
    places = (shingle_set >> np.uint64(20)) & np.uint64(_CIRCLE - 1)
    values = _shifted[places[:2048]].min(0)
    for low in range(2048, len(places), 2048):
        np.minimum(values, _shifted[places[low:low + 2048]].min(0), out=values)
    return values


def band_width(percent: int) -> int:
    """The most signature values per band with which a pair of similarity ``percent`` / 100
    is missed with a chance below ``_MISSED``, or 1."""
    widths = [w for w in range(1, _VALUES + 1) if _VALUES % w == 0
              and (1 - (percent / 100) ** w) ** (_VALUES // w) < _MISSED]
    return max(widths, default=1)


def band_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """One hash per band of ``width`` values of a signature."""
    bands = values.reshape(-1, width).astype(np.uint64)
    out = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(width):
        out = mix(out + bands[:, k])
    return out


def bit_planes(values: np.ndarray) -> np.ndarray:
    """The four lowest bits of each signature value, bits of equal weight together in
    ``_PLANE_LONGS`` integers."""
    bits = np.zeros((4, 64 * _PLANE_LONGS), np.uint8)
    bits[:, :_VALUES] = values >> np.arange(4, dtype=np.uint32)[:, None] & np.uint32(1)
    return np.packbits(bits, axis=1).view(np.int64).ravel()


def parity(shingle_set: np.ndarray) -> np.ndarray:
    """For each of ``_PARITY_BITS`` hash values, whether an odd number of shingles has it.
    Two sets differ in at least as many shingles as their parities differ in bits."""
    places = (shingle_set & np.uint64(_PARITY_BITS - 1)).astype(np.int64)
    odd = np.bincount(places, minlength=_PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _few_differ(percent: int) -> Column:
    """Whether the parities of two rows (``n``, ``parity`` and ``other_n``,
    ``other_parity``) allow a similarity of ``percent``. True for every pair that has it:
    such sets differ in at most (100 - percent) / (100 + percent) of their sizes' sum."""
    differ = F.lit(0)
    for i in range(_PARITY_LONGS):
        differ += F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i]))
    return differ * (100 + percent) <= (F.col("n") + F.col("other_n")) * (100 - percent)


def most_different(percent: int) -> int:
    """In how many signature values the bit planes of a pair of similarity ``percent`` / 100
    may differ. The pair exceeds it with a hundredth of the chance ``_MISSED``."""
    differ = (1 - percent / 100) * 15 / 16
    most, above = _VALUES, 0.0
    while most:
        above += comb(_VALUES, most) * differ**most * (1 - differ)**(_VALUES - most)
        if above >= _MISSED / 100:
            break
        most -= 1
    return most


def _may_reach(percent: int) -> Column:
    """Whether the bit planes of two rows (``planes``, ``other_planes``) differ in so few
    values that their similarity may reach ``percent``."""
    differ = F.lit(0)
    for i in range(_PLANE_LONGS):
        either = F.lit(0).cast("long")
        for k in range(i, 4 * _PLANE_LONGS, _PLANE_LONGS):
            either = either.bitwiseOR(F.col("planes")[k].bitwiseXOR(F.col("other_planes")[k]))
        differ += F.bit_count(either)
    return differ <= most_different(percent)


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for low, high in slices(texts):
        hashes, at = shingles(*word_hashes(texts.slice(low, high - low), lower=True), size)
        for a, b in zip(at, at[1:]):
            yield np.unique(hashes[a:b])


def _signed(docs: DataFrame, percent: int, size: int, folder: str) -> DataFrame:
    """Writes and rereads one row per document: a key, the given columns (``doc_id``,
    ``text`` and any others), the size and a 128-bit fingerprint of its shingle set,
    its bands, bit planes and parity."""
    width = band_width(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, low, high, bands, planes, odd = [], [], [], [], [], []
            for own in _sets(batch.column(1), size):
                count.append(len(own))
                low.append(int(own.sum(dtype=np.uint64)))
                high.append(int(mix(own + np.uint64(1)).sum(dtype=np.uint64)))
                values = signature(own) if len(own) else None
                bands.append(band_hashes(values, width).view(np.int64) if len(own) else None)
                planes.append(bit_planes(values) if len(own) else None)
                odd.append(parity(own) if len(own) else None)
            signed = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(count, pa.int64()), signed(low), signed(high),
                 *(pa.array(x, pa.list_(pa.int64())) for x in (bands, planes, odd))],
                [*batch.schema.names, "n", "low", "high", "bands", "planes", "parity"])

    added = "n long, low long, high long, bands array<long>, planes array<long>, parity array<long>"
    (docs.mapInArrow(sign, StructType([*docs.schema, *StructType.fromDDL(added)]))
     .withColumn("key", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def _similar(pairs: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose full shingle sets are similar enough."""
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    if keys.count() <= _BROADCAST_IDS:
        keys = F.broadcast(keys)
    texts = texts.join(keys, "key", "left_semi")
    both = (pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(_sets(batch.column(2), size), _sets(batch.column(3), size)):
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _grouped(docs: DataFrame, percent: int, size: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``_signed`` and, for each distinct shingle set, the group's first row
    (smallest id, then smallest key)."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-duplicates")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = _signed(docs, percent, size, f"{folder}/signed")
    first_row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    sets = saved(rows.where("n > 0").groupBy("low", "high")
                 .agg(F.min("key").alias("key"), F.min(first_row).alias("first")), "sets")
    members = (rows.join(sets.select("key"), "key", "left_semi")
               .select("key", "n", F.explode("bands").alias("band")))
    crowded = members.groupBy("band").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    members = saved(members.join(crowded, "band"), "members")
    central = members.groupBy("key").agg(F.sum("crowd").alias("met"))
    hubs = (members.join(central, "key").groupBy("band")
            .agg(F.max(F.struct("met", F.col("key").alias("hub"), F.col("n").alias("hub_n"))).alias("h"))
            .select("band", "h.hub", "h.hub_n"))
    fits = lambda n, m: F.least(n, m) * 100 >= F.greatest(n, m) * percent
    first = saved(members.join(hubs, "band").where("key != hub").where(fits(F.col("n"), F.col("hub_n")))
                  .select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b"))
                  .distinct(), "first-pairs")
    texts = rows.select("key", "text")
    links = saved(_similar(first, texts, percent, size), "first-links")
    edges = lambda df: df.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    groups = saved(connected_components(edges(links)), "first-groups")

    # Candidates that are still in different groups meet each other.
    placed = (members.join(groups.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("label", F.coalesce("label", "key")))
    mixed = (placed.groupBy("band").agg(F.min("label").alias("x"), F.max("label").alias("y"))
             .where("x != y").select("band"))
    placed = saved(placed.join(mixed, "band").select("band", "key", "n", "label")
                   .join(rows.select("key", "bands", "planes", "parity"), "key"), "undecided")
    other = placed.select(*(F.col(c).alias(f"other_{c}") for c in placed.columns))
    # Each pair is taken in one of its common bands, and only if it may be similar enough.
    second = saved(placed.join(other, (F.col("band") == F.col("other_band")) & (F.col("key") < F.col("other_key"))
                               & (F.col("label") != F.col("other_label")) & fits(F.col("n"), F.col("other_n"))
                               & _may_reach(percent) & _few_differ(percent)
                               & (F.array_min(F.array_intersect("bands", "other_bands")) == F.col("band")))
                   .select(F.col("key").alias("a"), F.col("other_key").alias("b"))
                   .join(first, ["a", "b"], "left_anti"), "second-pairs")
    links = links.union(_similar(second, texts, percent, size))
    groups = connected_components(edges(links)).withColumnRenamed("node", "key")

    named = saved(sets.join(groups, "key", "left").withColumn("label", F.coalesce("label", "key")), "named")
    smallest = named.groupBy("label").agg(F.min("first").alias("first"))
    return rows, named.drop("first").join(smallest, "label").select("low", "high", "first")


def near_duplicate_groups(docs: DataFrame, percent: int = 85, shingle_words: int = 5,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, and names the connected groups.

    Returns ``doc_id, n_shingles, component_id`` (smallest id of the group) and ``kept``
    (true for that document). A-Z are folded; words are runs without ASCII white space.
    A text with fewer words has its whole sequence as its one shingle; a text without
    words, or null, is linked with nothing. Rows without an id are always kept.

    Documents with equal sets count as one from the start. In every bucket of candidates
    the most central one, which meets the most others over all bands, is compared with
    the rest; that joins most of a large group of copies with one comparison each. Then
    only candidates that are still in different groups are compared with each other."""
    rows, groups = _grouped(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                            percent, shingle_words)
    component = F.when(F.col("n") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id"))
    return (rows.select("doc_id", "n", "low", "high").join(groups, ["low", "high"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, percent: int = 85, shingle_words: int = 5,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that come first in their group (see
    ``near_duplicate_groups``); of repeated rows one stays. Texts without words stay."""
    row = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                      F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("rest"))
    rows, groups = _grouped(row, percent, shingle_words)
    kept = (rows.drop("bands", "planes", "parity").join(groups, ["low", "high"], "left")
            .where((F.col("n") == 0) | (F.col("key") == F.col("first.key"))))
    return kept.select(*(F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`").alias(c)
                         for c in docs.columns))
