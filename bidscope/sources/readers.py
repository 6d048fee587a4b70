"""Readers. Each returns a lazy DataFrame, so Spark prunes columns and pushes filters
down into the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ["ad_events", "raw_log_lines", "app_mapping_lines", "app_directory",
          "stop_word_lines", "geo_replies"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_ad_log(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """The typed ad log. Files may name the longitude ``long`` or ``longitude``; the other
    columns are those of the file that Spark takes the schema from, so that planning does
    not read the footers of a large log. With ``view``, the log is also registered as a
    temporary SQL view."""
    schema = spark.read.parquet(path).schema
    names = {"long", "longitude"}
    found = [f for f in schema if f.name in names]
    if found:
        for name in sorted(names - {f.name for f in found}):
            schema = schema.add(name, found[0].dataType)
        df = spark.read.schema(schema).parquet(path)
        df = df.withColumn("longitude", F.coalesce("longitude", "long")).drop("long")
    else:
        df = spark.read.schema(schema).parquet(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text, one event per line, as a single ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with a ``line_no`` that sorts in file order, for inputs where the
    last line of a key wins.

    ``line_no`` is a struct of the file path, the split's start offset and the row's
    position within its split, so it orders lines correctly however the files are split
    across tasks, without numbering them in one task."""
    return spark.read.text(path).select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            (F.monotonically_increasing_id() % F.lit(1 << 33)).alias("pos"),
        ).alias("line_no"),
        F.col("value").alias("line"),
    )


def read_stop_word_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stop-word file: one word per line, taken exactly as written."""
    return spark.read.text(path).withColumnRenamed("value", "word")


def read_app_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """An ``appid:appname`` text file as one name per app id, the last line winning."""
    from bidscope.operators.lookups import parse_app_dictionary
    return parse_app_dictionary(read_numbered_lines(spark, path))


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """A stop-word text file as a set of exact words."""
    from bidscope.operators.lookups import stop_word_set
    return stop_word_set(read_stop_word_lines(spark, path))
