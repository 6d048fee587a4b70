"""Repeated words and strings against brute force, over several chunks and hash ranges."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bidscope.llm import repeated_bytes, repeated_words
from bidscope.llm.exchange import write_chunks


def texts(seed: int) -> list[str | None]:
    """Made-up texts that share passages, copies, lines and periodic parts."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["ab", "the", "ção", "x", "lorem", "Ipsum", "ß", "é1"]) + str(rng.randrange(40))
    passage = [" ".join(word() for _ in range(rng.randrange(5, 60))) for _ in range(6)]
    out: list[str | None] = [None, "", " ", "one", "a " * 300, "a " * 301, "ab" * 400, "é" * 500]
    for _ in range(40):
        parts = [rng.choice(passage) if rng.random() < 0.4 else " ".join(word() for _ in range(20))
                 for _ in range(rng.randrange(1, 9))]
        out.append(rng.choice([" ", "\n", "  "]).join(parts))
    return out + [out[12], out[12], out[15] + "!", "?" + out[15]]


def repeated(parts: list, length: int) -> list[list[bool]]:
    """For each sequence, which positions a window covers that occurs twice."""
    count = Counter(tuple(p[i:i + length]) for p in parts for i in range(len(p) - length + 1))
    marks = []
    for p in parts:
        gone = [False] * len(p)
        for i in range(len(p) - length + 1):
            if count[tuple(p[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        marks.append(gone)
    return marks


@pytest.fixture(params=[1, 2])
def corpus(request, spark, monkeypatch):
    for module in (repeated_words, repeated_bytes):
        monkeypatch.setattr(module, "range_count", lambda chunks: 3)
    rows = list(enumerate(texts(request.param)))
    return rows, spark.createDataFrame([(i, t, "clash") for i, t in rows],
                                       "doc_id long, text string, removed string").repartition(4)


def test_repeated_words(corpus):
    rows, docs = corpus
    words = [(t or "").encode().split() for _, t in rows]
    got = {r.doc_id: r for r in repeated_words.remove_repeated_windows(docs, 12).collect()}
    assert len(got) == len(rows)
    for (i, _), own, gone in zip(rows, words, repeated(words, 12)):
        assert (got[i].n_words, got[i].n_removed) == (len(own), sum(gone))
        assert got[i].kept_text.encode() == b" ".join(w for w, g in zip(own, gone) if not g)
        assert sum(r.end - r.start for r in got[i].removed) == sum(gone)


@pytest.mark.parametrize("length", [40, 57, 200])
def test_repeated_strings(corpus, length):
    rows, docs = corpus
    data = [(t or "").encode() for _, t in rows]
    got = {r.doc_id: r for r in repeated_bytes.remove_repeated_strings(docs, length).collect()}
    assert len(got) == len(rows)
    for (i, _), own, gone in zip(rows, data, repeated(data, length)):
        assert bytes(got[i].kept) == bytes(b for b, g in zip(own, gone) if not g)
        marks = [False] * len(own)
        for r in got[i].removed:
            marks[r.start:r.end] = [True] * (r.end - r.start)
        assert marks == gone


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_words.remove_repeated_windows(none).count() == 0
    assert repeated_bytes.remove_repeated_strings(none).count() == 0


def test_few_chunks_are_held_at_a_time(spark, scratch):
    docs = spark.range(0, 10, 1, 1).selectExpr("id", "repeat('made up ', 600000) AS text")
    chunks = write_chunks(docs, f"{scratch}/chunks", "id", "text")
    assert chunks.count() == 10
    for file in Path(scratch, "chunks").glob("*.parquet"):
        stored = pq.ParquetFile(file).metadata
        assert max(stored.row_group(i).num_rows for i in range(stored.num_row_groups)) <= 4
