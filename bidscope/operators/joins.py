"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it has at most this many rows; above it the
# join is a shuffle join, where adaptive execution splits skewed partitions.
BROADCAST_ROW_LIMIT = 2_000_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows. Scans at most ``rows + 1`` rows."""
    return df.limit(rows + 1).count() <= rows


def all_have_at_most(tables: list[DataFrame], rows: int) -> bool:
    """True when every table has at most ``rows`` rows, checked in one Spark job (the
    tables' limited scans run as parallel stages). Scans at most ``rows + 1`` rows of
    each."""
    if not tables:
        return True
    tagged = [t.limit(rows + 1).select(F.lit(i).alias("_table")) for i, t in enumerate(tables)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    counts = union.groupBy("_table").count().collect()
    return all(r["count"] <= rows for r in counts)


def lookup_join(left: DataFrame, right: DataFrame, on, how: str = "left",
                max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``left`` to a lookup table, broadcasting the lookup only when its row
    count is proven to be within ``max_broadcast_rows``."""
    if has_at_most(right, max_broadcast_rows):
        right = F.broadcast(right)
    return left.join(right, on, how)


def salted_left_join(left: DataFrame, right: DataFrame, on: list[str], salt_of: Column,
                     salts: int = 32) -> DataFrame:
    """Left join for a large ``left`` whose join keys may be very skewed (one key can
    hold a third of the rows) and a ``right`` side that is unique on ``on`` but too
    large to broadcast.

    Each left row gets a salt in ``[0, salts)`` from a hash of ``salt_of`` (a column of
    the row, so the salt is the same when a lost task recomputes the row), and the right
    side is repeated once per salt. A hot key's rows are thereby spread over ``salts``
    shuffle partitions instead of one."""
    salt = F.pmod(F.xxhash64(salt_of), F.lit(salts)).cast("int")
    salted_left = left.withColumn("_salt", salt)
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_left.join(salted_right, on + ["_salt"], "left").drop("_salt")
