"""Jobs over raw log lines: ingest, quick region counts without typing, the
rejected-line quarantine, parse-failure counts and the app funnel from raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import lookups as L
from bidscope.operators import parse as P
from bidscope.operators import reports as R
from bidscope.plans import inputs
from bidscope.schema import FIELD_COUNT
from bidscope.session import new_run_folder
from bidscope.sources import writers
from bidscope.sources.readers import read_raw_log, read_table

# DuckDB text: a line's fields split at every comma, for lines with 85 fields or more.
VALID_FIELDS_SQL = """
  SELECT string_split(line, ',') AS f FROM raw_log_lines WHERE len(string_split(line, ',')) >= 85
"""

# A field read as an int the way the log writer does: optional sign and decimal digits
# in the 32-bit range, else 0. This check maps the Arabic-Indic digit sets to ASCII.
_DIGITS_SQL = "translate({x}, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789')"
_INT_SQL = ("coalesce(CASE WHEN regexp_full_match(" + _DIGITS_SQL + ", '[+-]?[0-9]+') "
            "THEN TRY_CAST(" + _DIGITS_SQL + " AS INTEGER) END, 0)")

APP_REQUEST_FUNNEL_SQL = f"""
WITH v AS ({VALID_FIELDS_SQL}),
e AS (SELECT {_INT_SQL.format(x='f[9]')} AS requestmode, f[14] AS appid, f[15] AS appname,
             {_INT_SQL.format(x='f[36]')} AS processnode FROM v WHERE f[14] <> ''),
d0 AS (SELECT split_part(line, ':', 1) AS appid, string_split(line, ':')[2] AS appname, line_no
       FROM app_mapping_lines WHERE contains(line, ':')),
d AS (SELECT appid, arg_max(appname, line_no) AS appname FROM d0 GROUP BY appid)
SELECT CASE WHEN e.appname <> '' THEN e.appname
            WHEN d.appid IS NOT NULL THEN d.appname ELSE '不明确' END AS appname,
  CAST(count_if(requestmode = 1 AND processnode >= 1) AS BIGINT) AS raw_requests,
  CAST(count_if(requestmode = 1 AND processnode >= 2) AS BIGINT) AS valid_requests,
  CAST(count_if(requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_requests
FROM e LEFT JOIN d ON e.appid = d.appid GROUP BY 1
"""

APP_REQUEST_FUNNEL_FROM_STORE_SQL = f"""
WITH v AS ({VALID_FIELDS_SQL}),
e AS (SELECT {_INT_SQL.format(x='f[9]')} AS requestmode, f[14] AS appid, f[15] AS appname,
             {_INT_SQL.format(x='f[36]')} AS processnode FROM v WHERE f[14] <> '')
SELECT CASE WHEN e.appname <> '' THEN e.appname
            WHEN d.appid IS NOT NULL THEN d.appname END AS appname,
  CAST(count_if(requestmode = 1 AND processnode >= 1) AS BIGINT) AS raw_requests,
  CAST(count_if(requestmode = 1 AND processnode >= 2) AS BIGINT) AS valid_requests,
  CAST(count_if(requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_requests
FROM e LEFT JOIN app_directory d ON e.appid = d.appid GROUP BY 1
"""

APP_REQUEST_FUNNEL_FIRST_MATCH_SQL = f"""
WITH v AS ({VALID_FIELDS_SQL})
SELECT f[15] AS appname, CAST(count_if({_INT_SQL.format(x='f[9]')} = 1
         AND {_INT_SQL.format(x='f[36]')} >= 1) AS BIGINT) AS raw_requests,
       CAST(0 AS BIGINT) AS valid_requests, CAST(0 AS BIGINT) AS ad_requests
FROM v WHERE f[14] <> '' GROUP BY 1
"""

INGEST_ROUND_TRIP_SQL = """
WITH l AS (SELECT file_name, len(string_split(line, ',')) >= 85 AS good FROM raw_file_lines)
SELECT file_name, CAST(count(*) AS BIGINT) AS lines_read, CAST(count_if(good) AS BIGINT) AS kept,
       CAST(count_if(NOT good) AS BIGINT) AS rejected, CAST(count_if(good) AS BIGINT) AS rows_written
FROM l GROUP BY 1
"""

RAW_CITY_COUNTS_SQL = f"""
WITH v AS ({VALID_FIELDS_SQL})
SELECT f[25] AS provincename, f[26] AS cityname, CAST(count(*) AS BIGINT) AS ct
FROM v GROUP BY 1, 2
"""

DISTINCT_PROVINCE_COUNT_SQL = f"""
WITH v AS ({VALID_FIELDS_SQL})
SELECT CAST(count(DISTINCT f[25]) AS BIGINT) AS provinces FROM v
"""

REJECTED_RAW_LINES_SQL = """
SELECT line, CAST(len(string_split(line, ',')) AS INTEGER) AS fields
FROM raw_log_lines WHERE len(string_split(line, ',')) < 85
"""


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.raw_lines(spark, folder)


def _raw_funnel_fields(spark: SparkSession, folder: str) -> DataFrame:
    return P.typed_fields(_raw(spark, folder), ["requestmode", "appid", "appname", "processnode"])


def app_request_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Request funnel per app name from raw lines; empty names are filled from the app
    dictionary file, and apps it lacks group under 不明确."""
    return L.app_funnel_from_dictionary(_raw_funnel_fields(spark, folder),
                                        inputs.dictionary(spark, folder))


def app_request_funnel_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Request funnel per app name from raw lines, names filled from the published
    directory; misses form one null group."""
    return L.app_funnel_from_store(_raw_funnel_fields(spark, folder),
                                   inputs.directory(spark, folder))


def app_request_funnel_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Request funnel per app name as logged, under the first-match rules, to compare with
    figures reported that way. Names are not looked up: empty ones form one group."""
    return R.request_funnel(_raw_funnel_fields(spark, folder).where("appid != ''"), ["appname"],
                            rules="first_match")


def ingest_round_trip(lines: DataFrame, out: str) -> DataFrame:
    """Writes the kept ``lines`` (``file_name, line``) as the typed log to the new folder
    ``out`` and reconciles it with them, file by file: lines read, kept and rejected, and
    the rows found in the written log. In a sound run all kept lines were written."""
    P.parse_ad_log(lines, keep=("file_name",)).write.mode("errorifexists").parquet(out)
    kept = P.comma_count(F.col("line")) >= FIELD_COUNT - 1
    read = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_read"), F.count_if(kept).alias("kept"), F.count_if(~kept).alias("rejected"))
    written = (lines.sparkSession.read.parquet(out).groupBy("file_name")
               .agg(F.count(F.lit(1)).alias("rows_written")))
    return (read.join(written, "file_name", "left")
            .withColumn("rows_written", F.coalesce("rows_written", F.lit(0).cast("long"))))


def ingest_round_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingests the delivered log files and reconciles each with what was written."""
    return ingest_round_trip(read_table(spark, folder, "raw_file_lines"),
                             new_run_folder(spark, "ingest") + "/ad_log")


def raw_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept raw lines per province and city (fields 24 and 25), without typing."""
    regions = P.raw_regions(_raw(spark, folder))
    return regions.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct"))


def distinct_province_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct province texts over kept raw lines (empty included)."""
    return R.distinct_count(P.raw_regions(_raw(spark, folder)), "provincename", "provinces")


def rejected_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that ingest skips, with their field count."""
    return P.rejected_lines(_raw(spark, folder))


def numeric_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric field: kept lines with an empty value and with a non-number."""
    return P.numeric_parse_failures(_raw(spark, folder))


def ingested_ad_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log lines of ``folder`` as the typed 85-column log, exactly as the ingest
    job writes them."""
    return P.parse_ad_log(_raw(spark, folder))


def ingest_to_parquet(spark: SparkSession, src: str, dst: str) -> None:
    """Raw text log at ``src`` to the typed Parquet log at ``dst`` (fails if ``dst``
    exists). One narrow stage: scan, split, filter, type, write; no shuffle."""
    P.parse_ad_log(read_raw_log(spark, src)).write.mode("errorifexists").parquet(dst)


def write_raw_city_counts_hashed(spark: SparkSession, folder: str, out: str) -> None:
    """City counts from raw lines as ``(province,(city,ct))`` text, one file per
    province."""
    counts = raw_city_counts(spark, folder).cache()
    writers.write_hashed_by_province(counts, out)
    counts.unpersist()


def write_raw_city_counts_per_province(spark: SparkSession, folder: str, out: str) -> None:
    """City counts from raw lines, one folder per province, ascending by count."""
    writers.write_per_province(raw_city_counts(spark, folder), out)
