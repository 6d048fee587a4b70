"""Report jobs that write their files to a fresh folder below the session's shared folder and
return what they read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.plans import dictionary, profiles, raw, reports
from bidscope.session import new_run_folder
from bidscope.sources import writers


def city_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events per province and city as one JSON-lines file, fewest first."""
    out = new_run_folder(spark, "city-counts")
    reports.write_city_counts_json_report(spark, folder, out)
    return spark.read.schema("provincename string, cityname string, ct long").json(out)


def province_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events per province as one JSON-lines file, fewest first."""
    out = new_run_folder(spark, "province-counts")
    reports.write_province_counts_json_report(spark, folder, out)
    return spark.read.schema("provincename string, ct long").json(out)


def _read_counts(spark: SparkSession, out: str, pattern: str) -> DataFrame:
    """Counts from text lines. Names come from between commas, so they hold none."""
    line = spark.read.option("lineSep", "\n").text(out).select("value")
    part = lambda i: F.regexp_extract("value", pattern, i)
    return line.select(part(1).alias("provincename"), part(2).alias("cityname"), part(3).cast("long").alias("ct"))


def hashed_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines per province and city as ``(province,(city,ct))`` lines, one file per
    province."""
    out = new_run_folder(spark, "hashed-counts")
    raw.write_raw_city_counts_hashed(spark, folder, out)
    return _read_counts(spark, out, r"(?s)\A\(([^,]*),\(([^,]*),([0-9]+)\)\)\z")


def city_counts_per_province(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines per province and city as ``((province,city),ct)`` lines, one folder per
    province."""
    out = new_run_folder(spark, "province-folders")
    raw.write_raw_city_counts_per_province(spark, folder, out)
    return _read_counts(spark, out, r"(?s)\A\(\(([^,]*),([^,]*)\),([0-9]+)\)\z")


def published_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The next snapshot of the app directory."""
    out = new_run_folder(spark, "directory")
    writers.write_snapshot(dictionary.publish_app_dictionary(spark, folder), out)
    return spark.read.parquet(out)


def written_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """User tag profiles as text, one line per user, and as a table, which is returned."""
    out = new_run_folder(spark, "profiles")
    writers.write_profiles(profiles.user_tag_profiles(spark, folder), f"{out}/text", f"{out}/table")
    return spark.read.parquet(f"{out}/table")
