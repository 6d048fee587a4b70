"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. Each bundle ends with a
seek table (in a skippable frame, so ordinary Zstandard tools read the bundle too), and
an index maps every record id to its bundle, frame and offset within the frame. Reading
one record therefore decompresses one frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Magic numbers of the seekable format: skippable frame and seek-table footer.
_SKIPPABLE, _FOOTER = 0x184D2A5E, 0x8F92EAB1
_FRAME_BYTES = 1 << 20
_BUNDLE_BYTES = 256 << 20
_TASK_BYTES = 32 << 20
_ID = "urn:record:"
_INDEX = "record_id string, bundle string, frame int, offset long, length long"
_RECORDS = ("record_id string, target_uri string, record_type string, payload_digest string, "
            "payload_bytes long, refers_to string, payload binary")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that Spark names by path or URI."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def mark_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_bytes: int = 100) -> DataFrame:
    """Prepares one record per row: ``record_id, target_uri, payload, payload_digest,
    refers_to``. Rows with equal payloads of at least ``min_bytes`` bytes refer to the
    one with the smallest id; that one, shorter payloads and rows without an id refer to
    nothing. A null payload is empty."""
    rows = (pages.select(F.col(id_col).alias("record_id"), F.col(url_col).alias("target_uri"),
                         F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
            .withColumn("payload_digest", F.sha2("payload", 256)))
    first = (rows.where(F.octet_length("payload") >= min_bytes).groupBy("payload_digest")
             .agg(F.min("record_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .where("_n > 1").drop("_n"))
    refers = F.when(F.col("_first") != F.col("record_id"), F.col("_first"))
    return (rows.join(first, "payload_digest", "left")
            .select(F.col("record_id").cast("string"), "target_uri", "payload", "payload_digest",
                    refers.cast("string").alias("refers_to")))


def _record(record_id: str | None, uri: str | None, payload: bytes, digest: str,
            refers_to: str | None, date: str) -> bytes:
    """A revisit keeps the HTTP header, with the payload's length, and not the payload.
    A record without an id gets a random one."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{f'{_ID}{record_id}' if record_id is not None else uuid.uuid4().urn}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + " ".join(uri.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Bundle:
    """Writes frames to one file; ``close`` appends the seek table."""

    def __init__(self, folder: str):
        import zstandard
        system, path = _open(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self._out = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self._compress = zstandard.ZstdCompressor(level=3).compress
        self._frames: list[tuple[int, int]] = []
        self._frame = bytearray()
        self.size = 0

    def add(self, record: bytes) -> tuple[int, int]:
        if self._frame and len(self._frame) + len(record) > _FRAME_BYTES:
            self._flush()
        at = len(self._frames), len(self._frame)
        self._frame += record
        return at

    def _flush(self) -> None:
        data = self._compress(bytes(self._frame))
        self._out.write(data)
        self._frames.append((len(data), len(self._frame)))
        self.size += len(data)
        self._frame.clear()

    def close(self) -> None:
        if self._frame:
            self._flush()
        table = b"".join(struct.pack("<II", *f) for f in self._frames)
        table += struct.pack("<IBI", len(self._frames), 0, _FOOTER)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._out.close()


def write_bundles(records: DataFrame, folder: str, written_at: datetime | None = None) -> DataFrame:
    """Writes the rows of ``mark_revisits`` to new bundles in ``folder``, which all
    workers must share, and returns the index that maps record ids to offsets. All records
    carry the date ``written_at``, by default the time of this call.

    The index is lazy: write it to a table and read that. A task that is repeated writes
    a bundle of its own, which only the index rows of that attempt name."""
    date = (written_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    _open(folder)[0].create_dir(_open(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for record_id, uri, payload, digest, refers_to in zip(*(c for c in batch.columns)):
                bundle = bundle or _Bundle(folder)
                key = record_id.as_py()
                record = _record(key, uri.as_py(), payload.as_py().encode(), digest.as_py(),
                                 refers_to.as_py(), date)
                rows.append((key, bundle.name, *bundle.add(record), len(record)))
                if bundle.size > _BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5,
                 (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                ["record_id", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return (records.select("record_id", "target_uri", "payload", "payload_digest", "refers_to")
            .mapInArrow(write, _INDEX))


def _frame_starts(file, size: int) -> list[int]:
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _FOOTER:
        raise ValueError("the bundle has no seek table")
    file.seek(size - 9 - 8 * count)
    starts = [0]
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        starts.append(starts[-1] + packed)
    return starts


def _parse(record: bytes, with_payload: bool) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")
    plain = lambda name: (fields[name][1 + len(_ID):-1] if fields.get(name, "").startswith(f"<{_ID}") else None)
    return (plain("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], digest,
            size, plain("WARC-Refers-To"), payload if response and with_payload else None)


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Reads the records that ``index`` names (all of them or a selection) and checks
    the digest of every stored payload. Revisits have a null ``payload``; their digest
    and size are those of the payload they refer to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        system, path = _open(folder)
        unpack = zstandard.ZstdDecompressor().decompress
        name = file = frame = data = starts = None
        for batch in batches:
            rows = []
            for bundle, number, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle != name:
                    name, frame = bundle, None
                    file = system.open_input_file(f"{path}/{bundle}")
                    starts = _frame_starts(file, file.size())
                if number != frame:
                    frame = number
                    file.seek(starts[number])
                    data = unpack(file.read(starts[number + 1] - starts[number]))
                rows.append(_parse(data[offset:offset + length], with_payload))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7,
                 (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(),
                  pa.binary()))],
                ["record_id", "target_uri", "record_type", "payload_digest", "payload_bytes",
                 "refers_to", "payload"])

    # Index rows are tiny; what tasks share out is the size of the records they name.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // _TASK_BYTES
    return (index.select("bundle", "frame", "offset", "length").repartition(tasks, "bundle", "frame")
            .sortWithinPartitions("bundle", "frame", "offset").mapInArrow(read, _RECORDS))
