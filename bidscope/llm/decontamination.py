"""Finding benchmark items inside training documents.

An item counts as contained if a document holds most of its shingles. Documents are far
longer than items, so signatures of whole documents say little; instead the item's
smallest shingle hashes (its MinHash sketch) are looked up among all shingles of the
documents. An item of n shingles that misses at most m of them in a document has a match
among any m + 1, so items are partitioned by size and each partition keeps sketches just
long enough that no contained item can be missed. Candidates are then verified on the
item's full shingle set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.session import new_run_folder

SHINGLE_WORDS = 5
_GAP = r"[\x20\x09-\x0D]+"
#: Sketch and item rows up to this number are broadcast; larger benchmarks are shuffled.
_BROADCAST_ROWS = 500_000


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _GAP), lambda w: w != "")


def shingle_hashes(text: Column) -> Column:
    """Hashes of the five-word shingles of a text; of all words if there are fewer."""
    words = F.transform(_words(text), lambda w: F.xxhash64(w))
    rolled = lambda h: F.when(F.size(h) >= SHINGLE_WORDS, F.transform(
        F.sequence(F.lit(0), F.size(h) - SHINGLE_WORDS),
        lambda i: F.xxhash64(*(h[i + k] for k in range(SHINGLE_WORDS))))).when(
        F.size(h) > 0, F.array(F.xxhash64(h)))
    return F.transform(F.array(words), rolled)[0]  # binds the words, so they are split once


def shingle_texts(text: Column) -> Column:
    """The distinct shingles themselves, words separated by one space."""
    texts = lambda w: F.when(F.size(w) >= SHINGLE_WORDS, F.transform(
        F.sequence(F.lit(1), F.size(w) - SHINGLE_WORDS + 1),
        lambda i: F.array_join(F.slice(w, i, SHINGLE_WORDS), " "))).when(
        F.size(w) > 0, F.array(F.array_join(w, " ")))
    return F.array_distinct(F.transform(F.array(_words(text)), texts)[0])


def item_sketches(items: DataFrame, percent: int = 80) -> DataFrame:
    """``item, shingle``: the smallest hashes of each item. Partitions hold sizes between
    powers of two; the largest size in a partition sets the length of its sketches."""
    sizes = items.withColumn("hashes", F.array_sort(F.array_distinct("hashes")))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    keep = F.floor(largest * (100 - percent) / 100).cast("int") + 1
    return sizes.select("item", F.explode(F.slice("hashes", F.lit(1), keep)).alias("shingle"))


def contained_items(docs: DataFrame, benchmark: DataFrame, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text") -> DataFrame:
    """One row for each document and each item of which it holds at least ``percent`` %
    of the distinct five-word shingles: ``doc_id, item_id, n_shingles, n_found,
    containment``.

    Case is ignored. An item with fewer than five words is contained only in a document
    of just these words. Null and empty texts hold and are nothing; repeated documents
    have rows of their own, repeated items count once."""
    spread = lambda text: (F.xxhash64(text).alias("_a"), F.xxhash64(F.lit(1), text).alias("_b"))
    # Candidates are found per text, so copies are looked up together and ids may repeat.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"),
                        *spread(F.col(text_col))).where("_text is not null")
    items = (benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("_item_text"))
             .distinct().select("item_id", F.xxhash64("item_id", "_item_text").alias("item"),
                                shingle_hashes(F.col("_item_text")).alias("hashes"),
                                shingle_texts(F.col("_item_text")).alias("shingles"))
             .where("hashes is not null"))
    sketches = item_sketches(items.select("item", "hashes"), percent)
    items = items.select("item", "item_id", "shingles")
    if sketches.count() <= _BROADCAST_ROWS:
        sketches, items = F.broadcast(sketches), F.broadcast(items)
    candidates = (texts.select("_a", "_b", F.explode(shingle_hashes(F.col("_text"))).alias("shingle"))
                  .join(sketches, "shingle").select("_a", "_b", "item").distinct())
    held = lambda words: F.transform(
        F.array(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))),
        lambda whole: F.size(F.filter("shingles", lambda s: F.when(
            F.size(F.split(s, " ")) < SHINGLE_WORDS, whole == F.concat(F.lit(" "), s, F.lit(" ")))
            .otherwise(F.contains(whole, F.concat(F.lit(" "), s, F.lit(" ")))))))[0]
    return (texts.join(candidates, ["_a", "_b"]).join(items, "item")
            .select("doc_id", "item_id", F.size("shingles").cast("long").alias("n_shingles"),
                    held(_words(F.col("_text"))).cast("long").alias("n_found"))
            .where(F.col("n_found") * 100 >= F.col("n_shingles") * percent)
            .withColumn("containment", F.col("n_found") / F.col("n_shingles")))


def without_contained_items(docs: DataFrame, benchmark: DataFrame, percent: int = 80,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold none of the items."""
    keys = [F.xxhash64(F.col(text_col)).alias("_a"), F.xxhash64(F.lit(1), F.col(text_col)).alias("_b")]
    by_text = docs.select(*keys, F.col(text_col).alias("_text")).where("_text is not null")
    found = (contained_items(by_text.select(F.struct("_a", "_b").alias("_key"), "_text"), benchmark,
                             percent, "_key", "_text")
             .select("doc_id._a", "doc_id._b").distinct())
    folder = new_run_folder(docs.sparkSession, "decontamination")
    found.write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    if found.count() <= _BROADCAST_ROWS:
        found = F.broadcast(found)
    kept = docs.select(F.struct("*").alias("row"), *keys).join(found, ["_a", "_b"], "left_anti")
    return kept.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
