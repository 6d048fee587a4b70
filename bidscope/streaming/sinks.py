"""Stream state in Parquet tables, written once per micro-batch.

Every attempt to write a micro-batch fills a new partition ``batch=<n>/attempt=<id>`` and,
once that is complete, adds a row to the table of complete attempts. Readers join the two
and take one attempt per batch. A repeated micro-batch thus counts once and a half-written
one never, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Turns the rows of several batches, with their number as ``batch``, into current state.
Fold = Callable[[DataFrame], DataFrame]


def write_batch(df: DataFrame, table: str, batch: int) -> None:
    """Stores ``df`` as the content of ``batch``."""
    attempt = f"try-{uuid.uuid4().hex}"
    df.write.parquet(f"{table}/rows/batch={batch}/attempt={attempt}")
    (df.sparkSession.range(0, 1, 1, 1).select(F.lit(batch).cast("long").alias("batch"), F.lit(attempt).alias("attempt"))
     .write.mode("append").parquet(f"{table}/complete"))


def _complete(spark: SparkSession, table: str) -> DataFrame:
    schema = "batch long, attempt string"
    try:
        attempts = spark.read.schema(schema).parquet(f"{table}/complete")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        attempts = spark.createDataFrame([], schema)
    return attempts.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def newest_batch(spark: SparkSession, table: str, before: int | None = None) -> int:
    """The highest complete batch, of those below ``before`` if given, or -1."""
    done = _complete(spark, table)
    if before is not None:
        done = done.where(F.col("batch") < before)
    return done.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]


def read_batches(spark: SparkSession, table: str, first: int, last: int) -> DataFrame:
    """Rows of the complete batches from ``first`` to ``last``, of which ``last`` exists,
    with the number as ``batch``."""
    wanted = F.col("batch").between(first, last)
    done = _complete(spark, table).where(wanted)
    return (spark.read.parquet(f"{table}/rows").where(wanted)
            .join(done, ["batch", "attempt"], "left_semi").drop("attempt"))


def latest_of(keys: list[str]) -> Fold:
    """For batches that hold the new values of the keys they touched."""
    def fold(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*keys, "batch")]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_newest"))
        return newest.select(*keys, *(F.col("_newest")[c].alias(c) for c in values))
    return fold


def sum_of(keys: list[str], value: str) -> Fold:
    """For batches that hold what to add to the keys they touched."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum(value).alias(value))


def _state(spark: SparkSession, table: str, fold: Fold) -> tuple[int, int, DataFrame | None]:
    """The batches that the last snapshot and the state reach to, and the state."""
    covered, newest = newest_batch(spark, f"{table}/snapshots"), newest_batch(spark, table)
    parts = []
    if covered >= 0:
        parts.append(read_batches(spark, f"{table}/snapshots", covered, covered))
    if newest > covered:
        parts.append(read_batches(spark, table, covered + 1, newest))
    if not parts:
        return -1, -1, None
    return covered, newest, fold(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))


def read_state(spark: SparkSession, table: str, fold: Fold) -> DataFrame:
    """The current state: the newest snapshot and the batches after it."""
    state = _state(spark, table, fold)[2]
    if state is None:
        raise ValueError(f"no batch has been written to {table} yet")
    return state


def write_snapshot(spark: SparkSession, table: str, fold: Fold) -> int:
    """Stores the current state, so that later reads need only the batches after it.
    Returns the last batch it covers (-1 when there is none). The stream may go on
    meanwhile."""
    covered, newest, state = _state(spark, table, fold)
    if newest > covered:
        write_batch(state, f"{table}/snapshots", newest)
    return newest
