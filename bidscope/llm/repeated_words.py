"""Removal of word sequences that occur more than once in a corpus.

A Rabin-Karp hash is taken of every window of a fixed number of words and the windows
are counted over the whole corpus. Overlapping repeated windows merge into maximal
intervals, which are cut out of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidscope.llm.exchange import (range_count, read_shared, rows_of, shared_hashes, write_chunks)
from bidscope.llm.hashing import slices, window_hashes, word_hashes
from bidscope.session import new_run_folder


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows, the position of each one's first word among all words of
    the chunk, and the position of each text's first word."""
    hashes, places, firsts, done = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [[0]], 0
    for low, high in slices(texts):
        words, first = word_hashes(texts.slice(low, high - low))
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
        at = np.flatnonzero(left >= window)
        hashes.append(window_hashes(words, window)[at])
        places.append(at + done)
        firsts.append(first[1:] + done)
        done += len(words)
    return np.concatenate(hashes), np.concatenate(places), np.concatenate(firsts).astype(np.int64)


def covered(places: np.ndarray, length: int, total: int) -> np.ndarray:
    """Marks the positions that lie within ``length`` from any of ``places``."""
    steps = np.zeros(total + 1, np.int32)
    np.add.at(steps, places, 1)
    np.add.at(steps, places + length, -1)
    return np.cumsum(steps[:-1]) > 0


def runs(marks: np.ndarray) -> list[tuple[int, int]]:
    """Start and end (exclusive) of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(marks.astype(np.int8), prepend=0, append=0)).tolist()
    return list(zip(edges[::2], edges[1::2]))


def remove_repeated_windows(docs: DataFrame, window: int = 35, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Removes each word covered by a window of ``window`` words whose word sequence also
    starts anywhere else, in the same or another document. All copies go. Words are runs
    without ASCII white space, compared unchanged.

    Returns ``doc_id, n_words, n_removed``, ``removed`` (the cut intervals, as word
    positions, end exclusive) and ``kept_text`` (the other words with one space between
    them). Null and empty texts have no words and stay as they are; repeated rows are
    copies of each other."""
    folder = new_run_folder(docs.sparkSession, "repeated-words")
    chunks = write_chunks(docs, folder, id_col, text_col)
    ranges = range_count(chunks)
    answers = shared_hashes(chunks.select("chunk", "texts"),
                            lambda row: _windows(row["texts"], window)[0], ranges)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            hashes, places, first = _windows(row["texts"], window)
            own, kind, count = np.unique(hashes, return_inverse=True, return_counts=True)
            repeated = (count > 1) | read_shared(own, row["answers"], ranges)
            removed = covered(places[repeated[kind]], window, first[-1])
            words, cuts, kept = [], [], []
            for i, text in enumerate(row["texts"]):
                gone = removed[first[i]:first[i + 1]]
                own_words = text.as_py().encode().split()
                words.append(len(gone))
                cuts.append([{"start": a, "end": b} for a, b in runs(gone)])
                kept.append(b" ".join(compress(own_words, ~gone) if cuts[-1] else own_words).decode())
            gone = [sum(c["end"] - c["start"] for c in x) for x in cuts]
            yield pa.RecordBatch.from_arrays(
                [row["ids"], pa.array(words, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(cuts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "removed", "kept_text"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (chunks.select("chunk", "ids", "texts").join(answers.hint("shuffle_hash"), "chunk", "left")
            .mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, "
                             "removed array<struct<start:long,end:long>>, kept_text string"))
