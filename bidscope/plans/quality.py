"""Jobs about the log's timing and sessions: how late events arrive (to choose a stream
lateness bound) and how sessions move from request to impression to click."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscope.functions.measures import measure_tests
from bidscope.functions.time import event_day, event_instant
from bidscope.plans import inputs

ARRIVAL_DELAY_PROFILE_SQL = """
WITH t AS (
  SELECT CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END AS ev,
         CASE WHEN regexp_full_match(callbackdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(callbackdate, '%Y-%m-%d %H:%M:%S') END AS arr
  FROM ad_events),
d AS (SELECT CAST(floor((epoch(arr) - epoch(ev)) / 3600) AS INTEGER) AS delay_hours,
             CAST(count(*) AS BIGINT) AS events
      FROM t WHERE ev IS NOT NULL AND arr IS NOT NULL GROUP BY 1)
SELECT delay_hours, events,
       sum(events) OVER (ORDER BY delay_hours) / sum(events) OVER () AS cumulative_share
FROM d
"""

SESSION_FUNNEL_SQL = """
WITH s AS (
  SELECT coalesce(appid, '') AS appid, sessionid,
         bool_or(coalesce(requestmode = 1 AND processnode >= 1, false)) AS requested,
         bool_or(coalesce(requestmode = 2 AND iseffective = 1, false)) AS shown,
         bool_or(coalesce(requestmode = 3 AND iseffective = 1, false)) AS clicked
  FROM ad_events GROUP BY 1, 2)
SELECT appid, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count_if(requested) AS BIGINT) AS requested_sessions,
       CAST(count_if(shown) AS BIGINT) AS shown_sessions,
       CAST(count_if(clicked) AS BIGINT) AS clicked_sessions,
       CAST(count_if(requested AND shown AND clicked) AS BIGINT) AS full_funnel_sessions
FROM s GROUP BY 1
"""


DUPLICATE_EVENT_ROWS_SQL = """
WITH g AS (SELECT *, count(*) AS copies FROM ad_events GROUP BY ALL)
SELECT CAST(CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                 THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_rows
FROM g GROUP BY 1
"""


def duplicate_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day (null when the time is unreadable): rows, distinct rows and rows
    that exactly repeat another row in all 85 fields. The reports count repeats; this
    sizes their effect. Rows are compared by day and a 256-bit digest of all fields, so
    only digests are shuffled."""
    ev = inputs.events(spark, folder)
    row = F.to_json(F.struct(*ev.columns), {"ignoreNullFields": "false"})
    copies = (ev.groupBy(event_day().alias("day"), F.unhex(F.sha2(row, 256)).alias("row"))
              .agg(F.count(F.lit(1)).alias("copies")))
    return copies.groupBy("day").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"))


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Events per whole hour of arrival delay (``callbackdate`` minus ``requestdate``,
    rounded down), with the cumulative share of events arriving within that delay.
    Rows without both times are left out. The distribution tells how long a stream
    should keep an hour open before closing it."""
    ev = inputs.events(spark, folder)
    delay = F.floor((F.unix_seconds(event_instant("callbackdate"))
                     - F.unix_seconds(event_instant("requestdate"))) / 3600).cast("int")
    counts = (ev.select(delay.alias("delay_hours")).where(F.col("delay_hours").isNotNull())
              .groupBy("delay_hours").agg(F.count(F.lit(1)).alias("events")))
    # The window runs over one row per delay hour, a small bounded table.
    upto = Window.orderBy("delay_hours").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(1))
    return counts.select("delay_hours", "events",
                         (F.sum("events").over(upto) / F.sum("events").over(everything))
                         .alias("cumulative_share"))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per app id: sessions seen, and how many had a request, an effective impression,
    an effective click, and all three. Events are first reduced to one row of flags
    per (app, session), combined inside each task before the shuffle."""
    tests = measure_tests()
    ev = inputs.events(spark, folder)
    per_session = (ev.groupBy(F.coalesce("appid", F.lit("")).alias("appid"), "sessionid")
                   .agg(F.bool_or(tests["raw_requests"]).alias("requested"),
                        F.bool_or(tests["impressions"]).alias("shown"),
                        F.bool_or(tests["clicks"]).alias("clicked")))
    return per_session.groupBy("appid").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("requested").alias("requested_sessions"),
        F.count_if("shown").alias("shown_sessions"),
        F.count_if("clicked").alias("clicked_sessions"),
        F.count_if(F.col("requested") & F.col("shown") & F.col("clicked"))
        .alias("full_funnel_sessions"))
