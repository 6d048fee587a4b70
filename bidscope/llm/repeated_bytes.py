"""Removal of byte strings that occur more than once in a corpus.

Strings of ``length`` bytes are compared in two steps, because a suffix order of the
whole corpus would take many times its size.

1. Each string is represented by the smallest hash among its short substrings, its
   anchor. Strings next to each other mostly share an anchor and form a run. Chunks
   exchange the anchors and hashes of their runs. A run whose anchor is unique holds no
   repeated string; one that occurs elsewhere as a whole holds nothing else.
2. Only the runs in between, at the borders of repeated passages, are compared string by
   string. Within a chunk this uses a suffix order and the longest previous factor: the
   smaller position next to a suffix in that order is its earlier match. Between chunks
   it uses hashes, sent once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidscope.llm.exchange import (answer, pack_sorted, range_borders, range_count, read_shared,
                                   rows_of, shared_hashes, unpack_sorted, write_chunks,
                                   write_large_rows)
from bidscope.llm.hashing import byte_values, mix, range_hashes, slices, text_bytes, window_hashes
from bidscope.llm.repeated_words import covered, runs
from bidscope.session import new_run_folder

_ANCHOR_BYTES = 32
#: Answers to a run: it is repeated as a whole; its strings must be compared.
_WHOLE, _COMPARE = 1, 2


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


@dataclass
class _Runs:
    """Runs of strings in a chunk: first and last start, anchor, hash of all their text,
    and whether a string may repeat within the run."""
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    inner: np.ndarray


def _find_runs(texts: pa.Array, length: int) -> _Runs:
    anchor_bytes = min(_ANCHOR_BYTES, length)
    width = length - anchor_bytes + 1
    parts, done = [], 0
    for low, high in slices(texts):
        data, at = text_bytes(texts.slice(low, high - low))
        if len(data) >= length:
            values = byte_values(data)
            grams = window_hashes(values, anchor_bytes)
            anchors = _sliding_min(grams, width)
            inside = np.zeros(len(anchors) + 1, np.int32)
            for a, b in zip(at, at[1:]):
                if b - a >= length:
                    inside[a] += 1
                    inside[b - length + 1] -= 1
            inside = np.cumsum(inside[:-1]) > 0
            same = np.zeros(len(anchors) + 1, bool)
            same[1:-1] = (anchors[1:] == anchors[:-1]) & inside[1:] & inside[:-1]
            first = np.flatnonzero(inside & ~same[:-1])
            last = np.flatnonzero(inside & ~same[1:])
            anchor = anchors[first]
            # A string can repeat within its run only if the anchor occurs there twice.
            steps = np.arange(width)
            heads = grams[first[:, None] + steps] == anchor[:, None]
            tails = grams[last[:, None] + steps] == anchor[:, None]
            inner = ((heads.sum(1) > 1) | (tails.sum(1) > 1)
                     | (first + heads.argmax(1) != last + tails.argmax(1)))
            # The smallest of many hashes is a small one; mixed again, anchors spread evenly.
            parts.append((first + done, last + done, mix(anchor),
                          range_hashes(values, first, last + length), inner))
        done += len(data)
    if not parts:
        none = np.zeros(0, np.int64)
        return _Runs(none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool))
    return _Runs(*map(np.concatenate, zip(*parts)))


def _order(found: _Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (anchor, content) pairs in order, how often each occurs, and the pair of
    each run."""
    order = np.lexsort((found.content, found.anchor))
    anchor, content = found.anchor[order], found.content[order]
    new = np.ones(len(order), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
    pair = np.empty(len(order), np.int64)
    pair[order] = np.cumsum(new) - 1
    return anchor[new], content[new], np.bincount(pair, minlength=int(new.sum())), pair


def _reply_runs(messages: list[bytes]) -> list[bytes]:
    sizes = [len(m) // 17 for m in messages]
    anchor = np.concatenate([unpack_sorted(m[:8 * n]) for m, n in zip(messages, sizes)])
    content = np.concatenate([np.frombuffer(m[8 * n:16 * n], np.uint64) for m, n in zip(messages, sizes)])
    count = np.concatenate([np.frombuffer(m[16 * n:], np.uint8) for m, n in zip(messages, sizes)])
    order = np.lexsort((content, anchor))
    anchor, content, count = anchor[order], content[order], count[order].astype(np.int64)
    new_anchor, new_pair = np.ones(len(order), bool), np.ones(len(order), bool)
    new_anchor[1:] = anchor[1:] != anchor[:-1]
    new_pair[1:] = new_anchor[1:] | (content[1:] != content[:-1])
    pairs, anchors = np.cumsum(new_pair) - 1, np.cumsum(new_anchor) - 1
    whole = np.bincount(pairs, count)[pairs] > 1
    known = np.bincount(anchors, count)[anchors] > 1
    border = known & ~whole
    wanted = np.bincount(anchors, border)[anchors] > 0
    codes = np.zeros(len(order), np.uint8)
    codes[order] = (whole * _WHOLE + (border | (whole & wanted & new_pair)) * _COMPARE).astype(np.uint8)
    parts = np.split(codes, np.cumsum(sizes)[:-1])
    return [p.tobytes() if p.any() else b"" for p in parts]


def _codes(found: _Runs, answers: list | None, ranges: int) -> np.ndarray:
    """What the other chunks say about each run."""
    anchor, _, count, pair = _order(found)
    at, codes = range_borders(anchor, ranges), np.zeros(len(anchor), np.uint8)
    for a in answers or ():
        codes[at[a["range"]]:at[a["range"] + 1]] = np.frombuffer(a["data"], np.uint8)
    return codes[pair] | (found.inner * _COMPARE).astype(np.uint8)


def earlier_matches(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of the ascending ``starts``, the index of the previous start whose next
    ``length`` bytes are the same, or -1.

    The starts are put in suffix order, as far as ``length`` bytes tell, by ranking ever
    longer strings; equal ones stand in order of position. The smaller position before a
    start is then its longest previous factor of at least ``length``."""
    places = np.flatnonzero(covered(starts, length, len(data)))
    row = np.zeros(len(data) + 1, np.int32)
    row[places] = np.arange(len(places))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key, size = np.zeros(len(places), np.uint64), min(8, length)
    for k in range(size):
        key = key << np.uint64(8) | padded[places + k]
    rank = np.unique(key, return_inverse=True)[1]
    while size < length:
        # As many neighbouring ranks as fit into 64 bits make the next one.
        bits = max(1, int(rank.max()).bit_length())
        key, reach = rank.astype(np.uint64), size
        for _ in range(64 // bits - 1):
            step = min(size, length - reach)
            if not step:
                break
            there = row[np.minimum(places + reach + step - size, len(data))]
            key = key << np.uint64(bits) | rank[there].astype(np.uint64)
            reach += step
        rank, size = np.unique(key, return_inverse=True)[1], reach
    rank = rank[row[starts]]
    order = np.argsort(rank, kind="stable")
    before = np.full(len(starts), -1)
    same = rank[order[1:]] == rank[order[:-1]]
    before[order[1:][same]] = order[:-1][same]
    return before


def _strings(data: np.ndarray, found: _Runs, codes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Where the strings to compare start, and their hashes."""
    send = codes & _COMPARE > 0
    first, size = found.first[send], (found.last - found.first + 1)[send]
    starts = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
    return starts, (range_hashes(byte_values(data), starts, starts + length) if len(starts)
                    else np.zeros(0, np.uint64))


def remove_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Removes each byte covered by a string of ``length`` UTF-8 bytes that also starts
    anywhere else, in the same or another document. All copies go.

    Returns ``doc_id, n_bytes, n_removed``, ``removed`` (maximal cut intervals, as byte
    positions, end exclusive) and ``kept`` (the other bytes, which may start or end
    within a character). Null texts are empty and, like texts shorter than ``length``,
    lose nothing; repeated rows are copies of each other."""
    folder = new_run_folder(docs.sparkSession, "repeated-strings")
    chunks = write_chunks(docs, folder, id_col, text_col)
    ranges = range_count(chunks)

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            anchor, content, count, _ = _order(_find_runs(row["texts"], length))
            at = range_borders(anchor, ranges)
            full = np.flatnonzero(np.diff(at))
            data = [pack_sorted(anchor[a:b]) + content[a:b].tobytes()
                    + np.minimum(count[a:b], 2).astype(np.uint8).tobytes()
                    for a, b in zip(at[full], at[full + 1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([row["chunk"]] * len(full), pa.string()),
                 pa.array(data, pa.binary())], ["range", "chunk", "data"])

    about_runs = answer(chunks.select("chunk", "texts")
                        .mapInArrow(send_runs, "range int, chunk string, data binary"), _reply_runs)
    about_runs = write_large_rows(about_runs, f"{folder}-runs").withColumnRenamed("answers", "runs")
    # Every chunk with something to compare; the others need no second look.
    with_runs = chunks.select("chunk", "ids", "texts").join(about_runs.hint("shuffle_hash"), "chunk", "left")

    def compared(row: dict) -> np.ndarray:
        found = _find_runs(row["texts"], length)
        return _strings(text_bytes(row["texts"])[0], found, _codes(found, row["runs"], ranges), length)[1]

    about_strings = shared_hashes(with_runs.drop("ids"), compared, ranges)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            data, at = text_bytes(row["texts"])
            found = _find_runs(row["texts"], length)
            codes = _codes(found, row["runs"], ranges)
            starts, hashes = _strings(data, found, codes, length)
            repeated = np.zeros(len(starts), bool)
            if len(starts):
                own, kind = np.unique(hashes, return_inverse=True)
                before = earlier_matches(data, starts, length)
                repeated = (before >= 0) | read_shared(own, row["answers"], ranges)[kind]
                repeated[before[before >= 0]] = True
            whole = codes & _WHOLE > 0
            gone = covered(starts[repeated], length, len(data))
            for a, b in zip(found.first[whole], found.last[whole]):
                gone[a:b + length] = True
            cuts, kept = [], []
            for a, b in zip(at, at[1:]):
                own_gone = gone[a:b]
                cuts.append([{"start": x, "end": y} for x, y in runs(own_gone)])
                kept.append((data[a:b][~own_gone] if cuts[-1] else data[a:b]).tobytes())
            removed = [sum(c["end"] - c["start"] for c in x) for x in cuts]
            yield pa.RecordBatch.from_arrays(
                [row["ids"], pa.array(np.diff(at), pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(cuts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "removed", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    both = about_runs.join(about_strings, "chunk", "full")
    return (chunks.select("chunk", "ids", "texts").join(both.hint("shuffle_hash"), "chunk", "left")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, "
                             "removed array<struct<start:long,end:long>>, kept binary"))
