"""Streaming jobs run to completion over a data folder.

Each job streams ``<folder>/ad_events.parquet`` (or the dictionary lines) through its
streaming query with an ``availableNow`` trigger, keeping checkpoint and output in a
fresh folder below the session's shared checkpoint folder, and returns the current
result read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.plans import inputs
from bidscope.session import new_run_folder
from bidscope.streaming import jobs


CLICK_MATCHES_SQL = r"""
WITH e AS (SELECT *, CASE WHEN regexp_full_match(requestdate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                          THEN TRY_CAST(requestdate AS TIMESTAMP) END AS t FROM served_ads WHERE iseffective = 1)
SELECT c.event_no AS click_no, i.event_no AS impression_no, date_diff('second', i.t, c.t) AS delay_seconds
FROM e c LEFT JOIN e i ON i.requestmode = 2 AND i.sessionid = c.sessionid
  AND i.t BETWEEN c.t - INTERVAL 10 MINUTE AND c.t
WHERE c.requestmode = 3
"""


def _table_glob(folder: str, table: str) -> str:
    # A glob, because the file stream source expects a folder or a pattern.
    name = table + ".parquet"
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]"


def stream_region_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per-city measures kept current while events stream in."""
    run = new_run_folder(spark, "region-kpis-stream")
    jobs.run_region_kpis_stream(spark, _table_glob(folder, "ad_events"), f"{run}/out",
                                f"{run}/checkpoint")
    return jobs.read_region_kpis(spark, f"{run}/out")


def stream_user_tag_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """User tag profiles kept current while events stream in."""
    run = new_run_folder(spark, "profile-stream")
    jobs.run_user_tag_profiles_stream(
        spark, _table_glob(folder, "ad_events"), f"{run}/out", f"{run}/checkpoint",
        inputs.dictionary(spark, folder), inputs.districts(spark, folder),
        inputs.stop_words(spark, folder))
    return jobs.read_user_tag_profiles(spark, f"{run}/out")


def stream_app_dictionary_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The app directory after applying the dictionary lines as a stream."""
    run = new_run_folder(spark, "dictionary-stream")
    jobs.run_app_dictionary_stream(spark, _table_glob(folder, "app_mapping_lines"),
                                   inputs.directory(spark, folder), f"{run}/out",
                                   f"{run}/checkpoint")
    return jobs.read_app_directory(spark, f"{run}/out")


def stream_hourly_kpis_watermarked(spark: SparkSession, folder: str,
                                   lateness: str = "6 hours") -> DataFrame:
    """Hourly measures by event time for the hours the watermark has closed.

    An hour is written once events ``lateness`` after its end have arrived, so the last
    hours of the log are still open when the job stops and are not in the result. Events
    without a readable time belong to no hour, and events of a closed hour are dropped."""
    run = new_run_folder(spark, "hourly-stream")
    jobs.run_hourly_kpis_stream(spark, _table_glob(folder, "ad_events"), f"{run}/out",
                                f"{run}/checkpoint", lateness)
    return spark.read.parquet(f"{run}/out")


def stream_click_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and the impressions they came from, matched while both stream in."""
    run = new_run_folder(spark, "click-stream")
    jobs.run_click_matches_stream(spark, _table_glob(folder, "served_ads"), f"{run}/out", f"{run}/checkpoint")
    return jobs.read_click_matches(spark, f"{run}/out")
