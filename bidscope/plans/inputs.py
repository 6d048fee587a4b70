"""Loading the job inputs from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators.geo import business_districts
from bidscope.operators.lookups import parse_app_dictionary, stop_word_set
from bidscope.sources.readers import read_ad_log, read_table


def events(spark: SparkSession, folder: str) -> DataFrame:
    """The typed ad log."""
    return read_ad_log(spark, f"{folder.rstrip('/')}/ad_events.parquet")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines (``line``)."""
    return read_table(spark, folder, "raw_log_lines")


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The app dictionary file parsed to one name per app id."""
    return parse_app_dictionary(read_table(spark, folder, "app_mapping_lines"))


def directory(spark: SparkSession, folder: str) -> DataFrame:
    """The published app directory snapshot."""
    return read_table(spark, folder, "app_directory")


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return stop_word_set(read_table(spark, folder, "stop_word_lines"))


def districts(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate -> business district from the stored geocoding replies."""
    return business_districts(read_table(spark, folder, "geo_replies"))


def replies(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reverse-geocoding replies (``lat``, ``longitude``, ``body``)."""
    return read_table(spark, folder, "geo_replies")
