"""Finding out which hashes occur in more than one part of a corpus.

The corpus is written as chunks of a few megabytes. Each chunk sends its distinct
hashes, sorted and packed by hash range, and gets back one small mark for each. A hash
that occurs in every document is thus sent once per chunk, not once per occurrence, and
hash ranges hold equal shares of the work whatever the texts repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.hashing import slices

_CHUNK_BYTES = 4 << 20
#: Text bytes per hash range: bounds what one task compares.
_RANGE_BYTES = 16 << 20
#: Rows that Parquet writers and readers hold at a time, where each has some megabytes.
_ROWS_HELD = 4


def write_large_rows(rows: DataFrame, folder: str) -> DataFrame:
    """Writes rows of some megabytes each to ``folder`` and reads them back. Left to
    itself, Parquet buffers at least a hundred rows, whatever their size."""
    (rows.write.option("compression", "zstd").option("parquet.block.row.count.limit", _ROWS_HELD)
     .parquet(folder))
    return rows.sparkSession.read.parquet(folder)


def write_chunks(docs: DataFrame, folder: str, id_col: str, text_col: str) -> DataFrame:
    """Writes ids and texts to ``folder`` as rows ``chunk, bytes, ids, texts`` of about
    four megabytes (a longer text makes a row of its own) and reads them back, so that
    every later step sees the same chunks, also when tasks are repeated."""

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def row() -> pa.RecordBatch:
            ids, texts = (pa.concat_arrays([b.column(i) for b in held]) for i in (0, 1))
            ends = pa.array([0, len(ids)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([f"{task}-{number}"]), pa.array([size], pa.int64()),
                 pa.ListArray.from_arrays(ends, ids), pa.ListArray.from_arrays(ends, texts)],
                ["chunk", "bytes", "ids", "texts"])

        for batch in batches:
            for low, high in slices(batch.column(1), _CHUNK_BYTES // 4):
                part = batch.slice(low, high - low)
                held.append(part)
                size += part.column(1).nbytes
                if size >= _CHUNK_BYTES:
                    yield row()
                    number, held, size = number + 1, [], 0
        if held:
            yield row()

    kind = docs.schema[id_col].dataType.simpleString()
    return write_large_rows(
        docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
        .mapInArrow(group, f"chunk string, bytes long, ids array<{kind}>, texts array<string>"), folder)


def range_count(chunks: DataFrame) -> int:
    """How many hash ranges suit the size of the corpus."""
    size = chunks.agg(F.sum("bytes").alias("n")).first().n or 0
    return 1 + size // _RANGE_BYTES


def range_borders(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each hash range begins in sorted ``hashes``, and the total length."""
    borders = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
    return np.append(np.searchsorted(hashes, borders), len(hashes))


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Sorted hashes as differences, with bytes of equal weight together: the leading
    ones are nearly all zero and vanish when Spark compresses the shuffle."""
    steps = np.diff(hashes, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def answer(messages: DataFrame, reply: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """Sends ``messages`` (``range, chunk, data``) to their hash ranges. ``reply`` turns
    the data of one range into an answer for each message, empty for nothing to say.
    Returns ``chunk`` and ``answers``, an array of ``range, data``."""

    def respond(table: pa.Table) -> pa.Table:
        data = reply(table.column("data").to_pylist())
        table = table.select(["chunk", "range"]).append_column("data", pa.array(data, pa.binary()))
        return table.filter(pa.array([bool(d) for d in data], pa.bool_()))

    return (messages.groupBy("range")
            .applyInArrow(respond, "chunk string, range int, data binary")
            .groupBy("chunk").agg(F.collect_list(F.struct("range", "data")).alias("answers")))


def _reply_shared(messages: list[bytes]) -> list[bytes]:
    parts = [unpack_sorted(m) for m in messages]
    everything = np.sort(np.concatenate(parts))
    twice = everything[1:][everything[1:] == everything[:-1]]
    if not len(twice):
        return [b""] * len(parts)
    marks = [twice[np.minimum(np.searchsorted(twice, p), len(twice) - 1)] == p for p in parts]
    return [np.packbits(m).tobytes() if m.any() else b"" for m in marks]


def shared_hashes(chunks: DataFrame, hashes: Callable[[dict], np.ndarray], ranges: int) -> DataFrame:
    """For every row of ``chunks``, which of its distinct ``hashes(row)`` occur in
    another chunk too; ``read_shared`` reads the answers."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            own = np.unique(hashes(row))
            at = range_borders(own, ranges)
            full = np.flatnonzero(np.diff(at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([row["chunk"]] * len(full), pa.string()),
                 pa.array([pack_sorted(own[at[i]:at[i + 1]]) for i in full], pa.binary())],
                ["range", "chunk", "data"])

    return answer(chunks.mapInArrow(send, "range int, chunk string, data binary"), _reply_shared)


def read_shared(own: np.ndarray, answers: list | None, ranges: int) -> np.ndarray:
    """Marks those of the sorted distinct hashes ``own`` that another chunk holds."""
    at, shared = range_borders(own, ranges), np.zeros(len(own), bool)
    for a in answers or ():
        low, high = at[a["range"]], at[a["range"] + 1]
        shared[low:high] = np.unpackbits(np.frombuffer(a["data"], np.uint8), count=high - low)
    return shared


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Chunk rows with ``ids`` and ``texts`` as Arrow arrays and the rest as plain values."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(k)[i].values if name in ("ids", "texts")
                   else batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}
