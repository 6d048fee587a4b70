"""Device identity: the ids an event carries and the user key picked from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device-id columns in priority order with the prefix each id gets. The sha1 of
# androidid shares the prefix of the imei sha1, as the log's consumers expect.
ID_PRIORITY: list[tuple[str, str]] = [
    ("imei", "IM:"), ("imeimd5", "IMD:"), ("imeisha1", "IMS:"),
    ("idfa", "ID:"), ("idfamd5", "IDM:"), ("idfasha1", "IDS:"),
    ("mac", "MAC:"), ("macmd5", "MACM:"), ("macsha1", "MACS:"),
    ("androidid", "AD:"), ("androididmd5", "ADM:"), ("androididsha1", "IMS:"),
    ("openudid", "OP:"), ("openudidmd5", "OPM:"), ("openudidsha1", "OPS:"),
]

ID_COLUMNS = [c for c, _ in ID_PRIORITY]


def _prefixed(column: str, prefix: str) -> Column:
    c = F.col(column)
    return F.when(F.coalesce(c, F.lit("")) != "", F.concat(F.lit(prefix), F.upper(c)))


def device_ids() -> Column:
    """The event's non-empty ids in priority order, upper-cased and prefixed."""
    return F.array_compact(F.array(*[_prefixed(c, p) for c, p in ID_PRIORITY]))


def user_key() -> Column:
    """The first id in priority order, or null when the event has none."""
    return F.coalesce(*[_prefixed(c, p) for c, p in ID_PRIORITY])


def is_identified() -> Column:
    """True when any id column is non-empty (null when all are null, which a filter
    drops). Written as plain comparisons so the Parquet reader can push it down."""
    cond = F.col(ID_COLUMNS[0]) != ""
    for c in ID_COLUMNS[1:]:
        cond = cond | (F.col(c) != "")
    return cond
