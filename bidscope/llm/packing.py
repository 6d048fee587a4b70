"""Best-fit packing of tokenised documents into sequences of a fixed length.

The plan is made over a histogram: there are at most ``capacity`` different piece
lengths, so the best-fit rule runs over counts of equal pieces and equal sequences and
takes the same time for any number of documents. The pieces then take the planned slots
by their rank among the pieces of their length.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.hashing import slices
from bidscope.session import new_run_folder

_PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long, ids binary"
#: Word encodings that a task remembers before it drops all but those in use.
_REMEMBERED_WORDS = 500_000
_SLICE_BYTES = 2 << 20
_PUNCTUATION = ".,;:!?*#&%$|"
#: Pieces that one task ranks at a time.
_RANK_BLOCK = 100_000


class WordEncoder:
    """Token ids of a text from the ids of its words.

    For tokenizers that fold case, split at white space, drop it and part letters from
    punctuation: a word's ids then do not depend on its neighbours, nor those of its
    letters on the punctuation behind them, so most of a text is looked up instead of
    encoded. New words go to the tokenizer together and are told apart by its
    end-of-word tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._words: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[bytes]) -> None:
        split = []
        for word in words:
            text = word.decode()
            letters = text.rstrip(_PUNCTUATION)
            split.append((letters, text[len(letters):]) if letters.isalpha() else (text, ""))
        new = [part for part in {part for pair in split for part in pair} if part not in self._parts]
        plain = [part for part in new if part.isalpha()]
        ids = self._ids(" ".join(plain))
        ends = 4 * (np.flatnonzero(self._last[ids]) + 1)
        if len(ends) == len(plain):
            data = ids.tobytes()
            self._parts.update((w, data[a:b]) for w, a, b in zip(plain, [0, *ends.tolist()], ends.tolist()))
        self._parts.update((part, self._ids(part).tobytes()) for part in new if part not in self._parts)
        self._words.update((word, self._parts[a] + self._parts[b]) for word, (a, b) in zip(words, split))

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        encoded = [(text or "").encode() for text in texts]
        # Special tokens are told by their exact spelling.
        split = [(data if b"<|" in data else data.lower()).split() for data in encoded]
        used = set().union(*split)
        new = [w for w in used if w not in self._words]
        if len(self._words) + len(new) > _REMEMBERED_WORDS:
            self._words = {w: self._words[w] for w in used if w in self._words}
            self._parts = {"": b""}
        if new:
            self._learn(new)
        return [b"".join(map(self._words.__getitem__, words)) for words in split]


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                     id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = False) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut into pieces of at most
    ``capacity`` ids. Returns ``doc_id, piece, start, length, ids_crc32`` and ``ids``
    (little-endian 32-bit integers; null unless ``keep_ids``). ``tokenizer`` is the path
    of a tokenizer file that every worker can read. A null text is empty and gives one
    piece with the end id alone."""
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = WordEncoder(tokenizer)
        for batch in (b.slice(low, high - low) for b in batches for low, high in slices(b.column(1), _SLICE_BYTES)):
            rows, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, data in enumerate(encode(batch.column(1).to_pylist())):
                data += end
                for k, at in enumerate(range(0, len(data), width)):
                    part = data[at:at + width]
                    rows.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    ids.append(part if keep_ids else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(crc, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, _PIECES.format(id=kind))


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest pieces first, over ``counts`` of pieces by length.

    Returns runs ``(length, first_rank, last_rank, per_sequence, first_sequence,
    first_offset)``: the pieces of that length with those ranks fill the sequences from
    ``first_sequence`` on, ``per_sequence`` to each, from ``first_offset`` on."""
    runs = []
    # Sequences with equal free space, as (free, first sequence, how many), sorted.
    open_: list[tuple[int, int, int]] = []
    fresh = 0
    for length in sorted((n for n in counts if counts[n] > 0), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(open_, (length, -1, -1))
            if at < len(open_):
                free, first, many = open_.pop(at)
            else:
                per = capacity // length
                free, first, many = capacity, fresh, -(-left // per)
                fresh += many
            per = free // length
            full = min(many, left // per)
            if full:
                runs.append((length, rank, rank + full * per - 1, per, first, capacity - free))
                rank, left = rank + full * per, left - full * per
                if free - per * length:
                    bisect.insort(open_, (free - per * length, first, full))
                first, many = first + full, many - full
            if many and left and left < per:
                runs.append((length, rank, rank + left - 1, left, first, capacity - free))
                if free - left * length:
                    bisect.insort(open_, (free - left * length, first, 1))
                rank, left, first, many = rank + left, 0, first + 1, many - 1
            if many:
                bisect.insort(open_, (free, first, many))
    return runs


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces`` (any columns, with a ``length``
    between 1 and ``capacity``): no two pieces overlap and each sequence is filled from
    0 on without gaps. Pieces of another length, or none, are left out; repeated ones get
    places of their own; an empty table gives no rows. Columns that are called like the
    added ones are replaced, all others stay as they are.

    The pieces are written once below the session's shared folder. Their ranks come from
    counts per length and block of rows, so a length that most documents share is still
    ranked by many tasks. Only the histogram, at most ``capacity`` rows, and the plan
    made from it pass through the driver."""
    spark = pieces.sparkSession
    folder = new_run_folder(spark, "packing")
    pieces.write.parquet(folder)
    pieces = spark.read.parquet(folder)
    pieces = pieces.where(F.col("length").between(1, capacity))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    blocks = max(1, -(-sum(counts.values()) // _RANK_BLOCK))
    own = F.struct(*(f"`{c}`" for c in pieces.columns if c != "ids"))
    blocked = pieces.select("length", F.struct("*").alias("piece"), own.alias("own"),
                            F.pmod(F.xxhash64(own), F.lit(blocks)).alias("block"))
    before = (blocked.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n"))
              .drop("n"))
    ranked = (blocked.withColumn("rank", F.row_number().over(
                  Window.partitionBy("length", "block").orderBy("own")) - 1)
              .join(before, ["length", "block"])
              .select("length", "piece", (F.col("rank") + F.col("before")).alias("rank")))
    # The plan has a few runs per length, whatever the number of documents.
    plan = spark.createDataFrame(
        plan_slots(counts, capacity),
        "length long, low long, high long, per long, sequence long, start long")
    slot = F.col("rank") - F.col("low")
    added = {"sequence_id": F.col("sequence") + F.floor(slot / F.col("per")),
             "offset": F.col("start") + F.pmod(slot, F.col("per")) * F.col("length")}
    return (ranked.join(F.broadcast(plan), "length").where(F.col("rank").between(F.col("low"), F.col("high")))
            .select(*(F.col("piece").getField(c).alias(c) for c in pieces.columns if c not in added),
                    *(c.alias(name) for name, c in added.items())))
