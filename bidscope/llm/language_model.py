"""A bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word pairs over the whole training text. The counts become sorted
arrays in files, one set per range of word hashes, which scoring tasks map into memory:
a lookup touches a few pages, and workers on one machine share them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.exchange import pack_sorted, range_borders, unpack_sorted
from bidscope.llm.hashing import slices, word_hashes
from bidscope.session import new_run_folder

#: Stand for the beginning of a text (a context only) and its end (a token).
_BEGIN, _END = np.uint64(0), np.uint64(1)
_SLICE_BYTES = 4 << 20
_RANGE_BYTES = 16 << 20
_MESSAGE = "range int, data binary"
#: Distinct entries that a task gathers before it sends them.
_GATHERED = 3_000_000


def _local(folder: str) -> str:
    """The path of a shared folder, which workers must be able to map files from."""
    path = "/" + folder[5:].lstrip("/") if folder.startswith("file:") else folder
    if "://" in path:
        raise ValueError(f"the model needs a folder mounted on every worker, not {folder}")
    return path


def _save(path: str, values: np.ndarray) -> None:
    """Writes a whole file at once, so a repeated task replaces it with an equal one."""
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        np.save(out, values)
    os.replace(part, path)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where each text begins in them."""
    words, first = word_hashes(texts, lower=True)
    at = first + np.arange(len(first))
    tokens = np.full(at[-1], _END)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(first))] = words
    return tokens, at


class _Tally:
    """Counts of 64-bit keys."""

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        self._parts.append(np.unique(keys, return_counts=True) if counts is None else (keys, counts))
        self.size += len(self._parts[-1][0])

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted distinct keys and their counts; the tally is then empty."""
        keys, counts = (np.concatenate(x) for x in zip(*self._parts))
        self._parts, self.size = [], 0
        keys, kind = np.unique(keys, return_inverse=True)
        return keys, np.bincount(kind, counts, len(keys)).astype(np.int64)


def _messages(keys: np.ndarray, counts: np.ndarray, borders: np.ndarray) -> pa.RecordBatch:
    full = np.flatnonzero(np.diff(borders))
    data = [pack_sorted(keys[a:b]) + counts[a:b].astype("<u4").tobytes()
            for a, b in zip(borders[full], borders[full + 1])]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(data, pa.binary())],
                                      ["range", "data"])


def _gathered(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    tally = _Tally()
    for data in table.column("data").to_pylist():
        n = len(data) // 12
        tally.add(unpack_sorted(data[:8 * n]), np.frombuffer(data[8 * n:], "<u4"))
    return table.column("range")[0].as_py(), *tally.take()


def _counted(docs: DataFrame, keys: Callable[[pa.Array], np.ndarray],
             borders: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Counts of ``keys`` of all texts, combined within tasks, by range."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()

        def send() -> pa.RecordBatch:
            own, counts = tally.take()
            return _messages(own, counts, borders(own))

        for batch in batches:
            for low, high in slices(batch.column(0), _SLICE_BYTES):
                tally.add(keys(batch.column(0).slice(low, high - low)))
                if tally.size > _GATHERED:
                    yield send()
        if tally.size:
            yield send()

    return docs.mapInArrow(count, _MESSAGE)


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)] + [int((counts > 2).sum())]


def discounts(n: list[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, given how many counts are 1 to 4."""
    d = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    raw = [k - (k + 1) * d * n[k] / n[k - 1] if n[k - 1] else d * k for k in (1, 2, 3)]
    return np.array([0.0] + [min(max(x, 0.01 * k), 0.99 * k) for k, x in zip((1, 2, 3), raw)])


@dataclass
class LanguageModel:
    """Where the arrays lie and the totals over all training texts."""
    folder: str
    ranges: int
    first_id: np.ndarray
    tokens: int
    types: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_spare: float

    def _array(self, name: str, part: int) -> np.ndarray | None:
        path = f"{self.folder}/{name}-{part}.npy"
        return np.load(path, mmap_mode="r") if os.path.exists(path) else None

    def word_ids(self, words: np.ndarray) -> np.ndarray:
        """Ids of sorted distinct word hashes; -1 for words not seen in training."""
        ids = np.full(len(words), -1)
        at = range_borders(words, self.ranges)
        for part in np.flatnonzero(np.diff(at)):
            own, known = words[at[part]:at[part + 1]], self._array("words", part)
            if known is not None:
                place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                ids[at[part]:at[part + 1]] = np.where(known[place] == own, place + self.first_id[part], -1)
        return ids

    def _of_words(self, names: list[str], ids: np.ndarray) -> list[np.ndarray]:
        """Values of the named arrays (0 where there is none) for sorted ids."""
        out = [np.zeros(len(ids)) for _ in names]
        at = np.searchsorted(ids, self.first_id)
        for part in np.flatnonzero(np.diff(at)):
            for name, values in zip(names, out):
                known = self._array(name, part)
                if known is not None:
                    values[at[part]:at[part + 1]] = known[ids[at[part]:at[part + 1]] - self.first_id[part]]
        return out

    def _pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        out = np.zeros(len(pairs), np.int64)
        at = np.searchsorted(pairs, self.first_id.astype(np.uint64) << np.uint64(32))
        for part in np.flatnonzero(np.diff(at)):
            own, known = pairs[at[part]:at[part + 1]], self._array("pairs", part)
            if known is not None:
                place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                out[at[part]:at[part + 1]] = np.where(
                    known[place] == own, self._array("pair-counts", part)[place], 0)
        return out

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Sums over each text's tokens: how many there are and are known, the score of
        single-word frequencies and the model's, as decimal logarithms."""
        tokens, at = _tokens(texts)
        words, kind = np.unique(np.append(tokens, _BEGIN), return_inverse=True)
        ids = self.word_ids(words)
        order = np.argsort(ids, kind="stable")
        seen = order[np.searchsorted(ids[order], 0):]
        names = ["counts", "contexts", "follow", "once", "twice", "often"]
        count, contexts, follow, once, twice, often = np.zeros((6, len(words)))
        for values, got in zip((count, contexts, follow, once, twice, often),
                               self._of_words(names, ids[seen])):
            values[seen] = got
        base = np.log10((count + 0.1) / (self.tokens + 0.1 * (self.types + 1)))
        word = contexts - self.word_discounts[np.minimum(contexts, 3).astype(int)]
        word = (word + self.word_spare / (self.types + 1)) / max(self.pairs, 1)
        if not self.pairs:
            word[:] = 1.0
        d = self.pair_discounts
        spare = (d[1] * once + d[2] * twice + d[3] * often) / np.maximum(follow, 1)
        spare[follow == 0] = 1.0

        now = kind[:-1]
        before = np.roll(now, 1)
        before[at[:-1]] = kind[-1]
        chance = spare[before] * word[now]
        both = np.flatnonzero((ids[before] >= 0) & (ids[now] >= 0))
        pairs = ids[before[both]].astype(np.uint64) << np.uint64(32) | ids[now[both]].astype(np.uint64)
        pairs, which = np.unique(pairs, return_inverse=True)
        times = self._pair_counts(pairs)
        chance[both] += ((times - d[np.minimum(times, 3)])[which] / np.maximum(follow[before[both]], 1))
        total = lambda x: np.add.reduceat(x, at[:-1])
        return {"n_tokens": np.diff(at), "n_known": total((count[now] > 0).astype(np.int64)),
                "base_score": total(base[now]), "score": total(np.log10(chance))}


def train(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Counts all texts of ``docs`` and writes the model below the session's shared
    folder, which must be mounted on every worker. Words are runs without ASCII white
    space, with A-Z folded; null texts are empty. Only sums and one row per range of
    word hashes pass through the driver."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "language-model")
    path = _local(folder)
    os.makedirs(path, exist_ok=True)
    docs = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _RANGE_BYTES

    def count_words(table: pa.Table) -> pa.Table:
        part, words, counts = _gathered(table)
        counts[words == _BEGIN] = 0
        _save(f"{path}/words-{part}.npy", words)
        _save(f"{path}/counts-{part}.npy", counts)
        return pa.table({"range": pa.array([part], pa.int32()), "size": [len(words)],
                         "types": [int((counts > 0).sum())], "tokens": [int(counts.sum())]})

    found = (_counted(docs, lambda t: np.append(_tokens(t)[0], _BEGIN), lambda k: range_borders(k, ranges))
             .groupBy("range").applyInArrow(count_words, "range int, size long, types long, tokens long")
             .collect())
    sizes = np.zeros(ranges + 1, np.int64)
    for r in found:
        sizes[r.range + 1] = r.size
    model = LanguageModel(path, ranges, np.cumsum(sizes), sum(r.tokens for r in found),
                          sum(r.types for r in found), 0, np.zeros(4), np.zeros(4), 0.0)
    if not found:
        return model
    first_id = model.first_id

    def pairs(texts: pa.Array) -> np.ndarray:
        tokens, at = _tokens(texts)
        words, kind = np.unique(np.append(tokens, _BEGIN), return_inverse=True)
        ids = model.word_ids(words)[kind].astype(np.uint64)
        before = np.roll(ids[:-1], 1)
        before[at[:-1]] = ids[-1]
        return before << np.uint64(32) | ids[:-1]

    def count_pairs(table: pa.Table) -> pa.Table:
        part, keys, counts = _gathered(table)
        _save(f"{path}/pairs-{part}.npy", keys)
        _save(f"{path}/pair-counts-{part}.npy", counts.astype(np.uint32))
        context = (keys >> np.uint64(32)).astype(np.int64) - first_id[part]
        size = int(sizes[part + 1])
        for name, weight in (("follow", counts), ("once", counts == 1), ("twice", counts == 2),
                             ("often", counts > 2)):
            _save(f"{path}/{name}-{part}.npy", np.bincount(context, weight, size).astype(np.int64))
        words, contexts = np.unique(keys & np.uint64(2**32 - 1), return_counts=True)
        sent = _messages(words, contexts, np.searchsorted(words, first_id.astype(np.uint64)))
        return pa.Table.from_batches([sent]).append_column(
            "stats", pa.array([_count_of_counts(counts)] + [None] * (sent.num_rows - 1),
                              pa.list_(pa.int64())))

    (_counted(docs, pairs, lambda k: np.searchsorted(k, first_id.astype(np.uint64) << np.uint64(32)))
     .groupBy("range").applyInArrow(count_pairs, _MESSAGE + ", stats array<long>")
     .write.parquet(f"{folder}/contexts"))
    contexts = spark.read.parquet(f"{folder}/contexts")

    def count_contexts(table: pa.Table) -> pa.Table:
        part, words, counts = _gathered(table)
        values = np.bincount(words.astype(np.int64) - first_id[part], counts, int(sizes[part + 1]))
        _save(f"{path}/contexts-{part}.npy", values.astype(np.int64))
        return pa.table({"stats": pa.array([_count_of_counts(counts) + [int(counts.sum())]],
                                           pa.list_(pa.int64()))})

    def total(stats: DataFrame, n: int) -> list[int]:
        return list(stats.agg(*(F.sum(F.col("stats")[i]).alias(f"n{i}") for i in range(n))).first())

    of_pairs = total(contexts.where("stats is not null"), 5)
    of_words = total(contexts.select("range", "data").groupBy("range")
                     .applyInArrow(count_contexts, "stats array<long>"), 6)
    model.pairs = of_words[5]
    model.pair_discounts, model.word_discounts = discounts(of_pairs), discounts(of_words)
    d = model.word_discounts
    model.word_spare = float(d[1] * of_words[0] + d[2] * of_words[1] + d[3] * of_words[4])
    return model


def score_documents(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Scores every whole text: ``doc_id, n_tokens, n_known, base_score, score``. The
    perplexity of a text is ``10 ** (-score / n_tokens)``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(1), _SLICE_BYTES):
                part = batch.slice(low, high - low)
                sums = model.score(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, sums.values())],
                                                 ["doc_id", *sums])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        judge, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
