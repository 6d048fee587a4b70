"""App dictionary, published directory and stop-word jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import lookups as L
from bidscope.plans import inputs
from bidscope.sources import writers

APP_DICTIONARY_ENTRIES_SQL = """
WITH d0 AS (SELECT split_part(line, ':', 1) AS appid, string_split(line, ':')[2] AS appname, line_no
            FROM app_mapping_lines WHERE contains(line, ':'))
SELECT appid, arg_max(appname, line_no) AS appname, max(line_no) AS line_no FROM d0 GROUP BY appid
"""

PUBLISH_APP_DICTIONARY_SQL = f"""
WITH e AS ({APP_DICTIONARY_ENTRIES_SQL})
SELECT appid, appname FROM e
UNION ALL
SELECT appid, appname FROM app_directory WHERE appid NOT IN (SELECT appid FROM e)
"""

STOP_WORD_SET_SQL = "SELECT DISTINCT word FROM stop_word_lines"

UNKNOWN_APP_IDS_SQL = """
SELECT appid, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(coalesce(appname, '') = '') AS BIGINT) AS nameless_events
FROM ad_events
WHERE appid <> '' AND appid NOT IN (SELECT appid FROM app_directory)
GROUP BY appid
"""


APP_NAME_CONFLICTS_SQL = """
WITH n AS (SELECT appid, appname, count(*) AS events FROM ad_events
           WHERE coalesce(appname, '') <> '' GROUP BY 1, 2)
SELECT n.appid, d.appname AS directory_name,
       CAST(sum(n.events) AS BIGINT) AS conflicting_events,
       CAST(count(*) AS BIGINT) AS conflicting_names
FROM n JOIN app_directory d ON n.appid = d.appid
WHERE n.appname <> d.appname
GROUP BY 1, 2
"""


def app_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """App ids whose logged names differ from the published directory name: the
    directory name, how many events carry another name and how many other names there
    are. Events are aggregated per (app id, logged name) before the join."""
    return L.app_name_conflicts(inputs.events(spark, folder), inputs.directory(spark, folder))


def app_dictionary_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary file as one name per app id, the last line winning."""
    return inputs.dictionary(spark, folder)


def publish_app_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The next directory snapshot: the dictionary file upserted into the current one."""
    return L.publish_app_dictionary(inputs.directory(spark, folder),
                                    inputs.dictionary(spark, folder))


def stop_word_set(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.stop_words(spark, folder)


def unknown_app_ids(spark: SparkSession, folder: str) -> DataFrame:
    """App ids in the log that the published directory does not know."""
    return L.unknown_app_ids(inputs.events(spark, folder), inputs.directory(spark, folder))


def run_publish_app_dictionary(spark: SparkSession, directory_path: str, lines_path: str,
                               out: str) -> None:
    """Reads the current snapshot and the dictionary lines (Parquet with ``line_no``,
    ``line``) and writes the next snapshot to ``out``, never over the one being read."""
    if out.rstrip("/") == directory_path.rstrip("/"):
        raise ValueError("the new snapshot must not overwrite the one being read")
    current = spark.read.parquet(directory_path)
    entries = L.parse_app_dictionary(spark.read.parquet(lines_path))
    writers.write_snapshot(L.publish_app_dictionary(current, entries), out)
