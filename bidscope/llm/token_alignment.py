"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes, so their tokens are intervals over one text. Sorted by
start, with the largest end so far carried along, the intervals of both fall into groups:
a new one begins where a token starts at or behind everything before it. Tokens of the two
sides are linked within their group. How many documents link two ids, over the whole
corpus, tells which ids mean the same.

Neither tokenizer joins letters across a space before a word, so words are encoded once per
few megabytes of text, however often they occur.
"""

from __future__ import annotations

import ctypes
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.exchange import write_large_rows
from bidscope.llm.hashing import slices
from bidscope.session import new_run_folder

#: Text that shares its encoded words. A longer text stands for itself.
_SLICE_BYTES = 4 << 20
#: A space before white space or at an end: no new word begins behind it.
_UNCLEAR_SPACE = re.compile(r"(?:\A| )(?:\s|\Z)")
#: Words that the tokenizers get at a time.
_WORDS = 20_000
_SPACE_MARK = "▁"
_COMMA, _SIDE, _GROUP = range(3)


def _return_memory() -> None:
    """Gives freed memory back to the system, where the C library can. A worker waits for
    its next task beside an executor that needs the room."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def split_words(text: str) -> list[str]:
    """Parts of ``text`` that both tokenizers encode on their own, each with a space before
    it. Joined by spaces they give the text."""
    words = text.split(" ")
    if not _UNCLEAR_SPACE.search(text):
        return words
    runs = [[words[0]]]
    for before, word in zip(words, words[1:]):
        if before and word and not word[0].isspace():
            runs.append([word])
        else:
            runs[-1].append(word)
    return [" ".join(run) for run in runs]


def _byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones
    for themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class TokenizerPair:
    """A byte-level BPE file (A) and a SentencePiece model (B), with each id's bytes."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=pieces)
        alphabet = _byte_level_alphabet()
        self.bytes_a = [b""] * (max(self._a.get_vocab().values()) + 1)
        for token, i in self._a.get_vocab().items():
            self.bytes_a[i] = bytes(alphabet.get(c, 0) for c in token)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(_SPACE_MARK, " ").encode()
                        for i, p in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        self.length_a, self.length_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))

    def encode(self, words: list[str]) -> list[tuple[list[str], np.ndarray, np.ndarray]]:
        """The ids of all ``words``, each behind a space, in parts of ``(words, a, b)``.
        Words whose bytes a tokenizer doesn't give back are missing."""
        text = " " + " ".join(words)
        a = np.array(self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        b = np.array(self._b.encode([text[1:]], num_threads=1)[0], np.int64)
        data = text.encode()
        if (b"".join(map(self.bytes_a.__getitem__, a)) == data
                == b"".join(map(self.bytes_b.__getitem__, b))):
            return [(words, a, b)]
        if len(words) == 1:
            return []
        half = len(words) // 2
        return self.encode(words[:half]) + self.encode(words[half:])


def interval_groups(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group, from 0, of each interval: those that overlap, directly or through others,
    share one."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    fresh = np.append(False, starts[order][1:] >= reach[:-1])[:len(order)]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(fresh)
    return group


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of ``count`` numbers from ``first`` on: the range of every number, and the
    numbers."""
    own = np.repeat(np.arange(len(count)), count)
    return own, np.arange(len(own)) - (np.cumsum(count) - count - first)[own]


class AlignedWords:
    """The aligned tokens of distinct words: per word the number of tokens, groups and
    links, its links as ``a << 32 | b`` and its groups as text."""

    def __init__(self, words: list[str], pair: TokenizerPair, labels: list[str]):
        # White space at a word's ends would merge with that of its neighbours.
        alone = {w for w in words if w[-1] == " " or w[0].isspace()}
        together = [w for w in words if w not in alone and _SPACE_MARK not in w]
        known: list[str] = []
        self.text: list[str] = []
        counts, links = [np.zeros((4, 0), np.int64)], [np.zeros(0, np.int64)]
        for own, encode in ((together, pair.encode), (list(alone), lambda ws: [p for w in ws for p in pair.encode([w])])):
            for i in range(0, len(own), _WORDS):
                parts = encode(own[i:i + _WORDS])
                known += [w for part in parts for w in part[0]]
                self._add(parts, pair, labels, counts, links)
        self.place = {w: i for i, w in enumerate(known)}
        self.tokens_a, self.tokens_b, self.groups, self.link_count = np.concatenate(counts, axis=1)
        self.links = np.concatenate(links)

    def _add(self, parts: list[tuple[list[str], np.ndarray, np.ndarray]], pair: TokenizerPair, labels: list[str],
             counts: list[np.ndarray], links: list[np.ndarray]) -> None:
        a, b = (np.concatenate([np.zeros(0, np.int64), *(p[i] for p in parts)]) for i in (1, 2))
        length_a, length_b = pair.length_a[a], pair.length_b[b]
        end_a, end_b = np.cumsum(length_a), np.cumsum(length_b)
        end = np.cumsum([1 + len(w.encode()) for part in parts for w in part[0]], dtype=np.int64)

        group = interval_groups(np.concatenate([end_a - length_a, end_b - length_b]),
                                np.concatenate([end_a, end_b]))
        group_a, group_b = group[:len(a)], group[len(a):]
        groups = int(group.max()) + 1 if len(group) else 0
        count_a, count_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        word_a, word_b = np.searchsorted(end, end_a), np.searchsorted(end, end_b)
        last_a = np.flatnonzero(np.diff(group_a, append=groups))
        last_b = np.flatnonzero(np.diff(group_b, append=groups))

        first_b = np.cumsum(count_b) - count_b
        from_a, to_b = _spread(first_b[group_a], count_b[group_a])
        links.append(a[from_a] << 32 | b[to_b])
        per_word = np.array([np.bincount(word, minlength=len(end)) for word in (
            word_a, word_b, word_a[last_a], word_a[from_a])], np.int64)
        counts.append(per_word)

        # The tokens of each group as text, those of A first.
        mark_a, mark_b = np.full(len(a), _COMMA), np.full(len(b), _COMMA)
        mark_a[last_a], mark_b[last_b] = _SIDE, _GROUP
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + first_b[group_a]] = 3 * a + mark_a
        written[np.arange(len(b)) + np.cumsum(count_a)[group_b]] = 3 * b + mark_b
        spelled = list(map(labels.__getitem__, written.tolist()))
        ends = np.cumsum(per_word[0] + per_word[1]).tolist()
        self.text += ["".join(spelled[i:j]) for i, j in zip([0, *ends], ends)]


@dataclass
class Alignment:
    """``documents``: the tokens, groups and links of each document, and how common its
    links are. ``pairs``: how many ``documents`` link the ids ``a`` and ``b``, and whether
    no other ``b`` is linked with ``a`` in more (``best``)."""
    documents: DataFrame
    pairs: DataFrame


_CHUNK = ("chunk string, ids array<{id}>, counts array<array<long>>, digests array<string>, "
          "groups array<string>, word_ends binary, words binary, link_ends binary, links binary, "
          "pairs array<struct<pair:long,documents:long>>")
_DOCUMENT = ("doc_id {id}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
             "count_sum long, groups_sha256 string, groups string")


def _bytes(numbers: np.ndarray) -> bytes:
    """Numbers below 2**31 with bytes of equal weight together, which compress well."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _one_row(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _align(texts: list[str | None], pair: TokenizerPair, labels: list[str], keep_groups: bool) -> dict[str, pa.Array]:
    """Everything about a slice of the corpus that needs no other slice, as columns of one row."""
    number: dict[str, int] = {}
    split = [np.array([number.setdefault(w, len(number)) for w in split_words(t)] if t else [], np.int32) for t in texts]
    aligned = AlignedWords(list(number), pair, labels)
    place = np.array([aligned.place.get(w, -1) for w in number], np.int32)
    del number
    digests, groups = [], []
    for i, own in enumerate(split):
        own = place[own]
        split[i] = own if (own >= 0).all() else own[:0]
        text = "".join(map(aligned.text.__getitem__, split[i].tolist()))[:-1]
        digests.append(hashlib.sha256(text.encode()).hexdigest() if text else "")
        groups.append(text if keep_groups else None)

    word_ends = np.cumsum([len(own) for own in split], dtype=np.int64)
    words = np.concatenate([np.zeros(0, np.int32), *split])
    totals = [np.diff(np.append(0, np.cumsum(x[words]))[np.append(0, word_ends)])
              for x in (aligned.tokens_a, aligned.tokens_b, aligned.groups, aligned.link_count)]

    pairs, links = np.unique(aligned.links, return_inverse=True)
    link_ends = np.cumsum(aligned.link_count)
    # Every document counts once for each pair that any of its words links.
    documents, first_link = np.zeros(len(pairs), np.int64), link_ends - aligned.link_count
    for own in split:
        word = np.unique(own)
        _, at = _spread(first_link[word], aligned.link_count[word])
        documents[np.unique(links[at])] += 1
    # Pairs that only rejected texts hold are left out; no document refers to them.
    used = documents > 0
    links = np.maximum(np.cumsum(used) - 1, 0)[links] if len(links) else links
    return {"counts": _one_row(pa.array(np.column_stack(totals).tolist(), pa.list_(pa.int64()))),
            "digests": _one_row(pa.array(digests, pa.string())),
            "groups": _one_row(pa.array(groups, pa.string())),
            **{name: pa.array([_bytes(numbers)], pa.binary()) for name, numbers in (
                ("word_ends", word_ends), ("words", words), ("link_ends", link_ends), ("links", links))},
            "pairs": _one_row(pa.StructArray.from_arrays(
                [pa.array(pairs[used], pa.int64()), pa.array(documents[used])], ["pair", "documents"]))}


def align_documents(docs: DataFrame, byte_level: str, pieces: str, keep_groups: bool = False,
                    id_col: str = "doc_id", text_col: str = "text") -> Alignment:
    """Encodes every whole text, behind a space, with both tokenizers and aligns the tokens.

    ``byte_level`` and ``pieces`` are the paths of a byte-level BPE file and a SentencePiece
    model on every worker. ``documents`` has one row per input row: the tokens of both
    sides, groups and links (all pairs of an A and a B token of one group), the links that
    are among the most common ones of their A id (``n_best``), the documents that link each
    link's ids, added up (``count_sum``), and the groups' SHA-256. ``groups`` is their text,
    ``a1,a2|b1;a3|b2``, with ``keep_groups``, else null.

    A null or empty text has no tokens, nor has one that a tokenizer doesn't give back
    byte by byte: all its numbers are 0 and its texts empty. Repeated rows count as often
    as they occur. Other columns are ignored; an empty table gives empty results.

    Slices of about four megabytes are aligned and written below the session's shared
    folder. Each sends its distinct id pairs to be counted and gets their counts back, so
    a pair that every document holds costs one row per slice."""
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    folder = new_run_folder(spark, "alignment")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        pair = TokenizerPair(byte_level, pieces)
        labels = [f"{i}{mark}" for i in range(max(len(pair.bytes_a), len(pair.bytes_b))) for mark in ",|;"]
        task, slice_ = TaskContext.get().partitionId(), 0
        for batch in batches:
            for low, high in slices(batch.column(1), _SLICE_BYTES):
                part = batch.slice(low, high - low)
                row = {"chunk": pa.array([f"{task}-{slice_}"]), "ids": _one_row(part.column(0))}
                row |= _align(part.column(1).to_pylist(), pair, labels, keep_groups)
                slice_ += 1
                _return_memory()
                yield pa.RecordBatch.from_pydict(row)
        del pair, labels
        _return_memory()

    chunks = write_large_rows(docs.select(id_col, text_col).mapInArrow(align, _CHUNK.format(id=kind)), folder)

    found = chunks.select("chunk", F.inline("pairs"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    counted = (found.groupBy("pair").agg(F.sum("documents").alias("total"))
               .withColumn("best", F.col("total") == F.max("total").over(same_a)))
    replies = (found.select("chunk", "pair").join(counted, "pair")
               .groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("pair", "total", "best"))).alias("known")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _with_counts({n: c[i] for n, c in zip(batch.schema.names, batch.columns)})

    documents = chunks.drop("pairs").join(replies, "chunk", "left").mapInArrow(finish, _DOCUMENT.format(id=kind))
    return Alignment(documents, counted.select(
        F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"),
        F.col("total").alias("documents"), "best"))


def _with_counts(chunk: dict[str, pa.Scalar]) -> pa.RecordBatch:
    """The documents of a slice, with the corpus-wide counts of their links."""
    word_ends, words, link_ends, links = (_numbers(chunk[n].as_py()) for n in (
        "word_ends", "words", "link_ends", "links"))
    sums = []
    known = chunk["known"].values
    for name in ("best", "total"):
        if known is None:
            sums.append(np.zeros(len(word_ends), np.int64))
            continue
        value = known.field(name).to_numpy(zero_copy_only=False).astype(np.int64)
        per_link = np.append(0, np.cumsum(value[links]))
        per_word = np.diff(per_link[np.append(0, link_ends)])
        sums.append(np.diff(np.append(0, np.cumsum(per_word[words]))[np.append(0, word_ends)]))
    counts = np.array(chunk["counts"].as_py(), np.int64).reshape(-1, 4)
    return pa.RecordBatch.from_arrays(
        [chunk["ids"].values, *map(pa.array, counts.T), *map(pa.array, sums),
         chunk["digests"].values, chunk["groups"].values],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"])
