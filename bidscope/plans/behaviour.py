"""Jobs on user behaviour: click attribution, visits, click bursts, reach and frequency,
and the credit of channels for clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import behaviour as B
from bidscope.plans import inputs
from bidscope.plans.identity import USER_KEY_SQL

# A requestdate as a time, or null when it doesn't read yyyy-MM-dd HH:mm:ss.
_TIME_SQL = r"""CASE WHEN regexp_full_match(requestdate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN TRY_CAST(requestdate AS TIMESTAMP) END"""
_TIMED_SQL = f"""e AS (SELECT *, {_TIME_SQL} AS t, {USER_KEY_SQL} AS uk,
    coalesce(requestmode = 2 AND iseffective = 1, false) AS imp,
    coalesce(requestmode = 3 AND iseffective = 1, false) AS clk FROM ad_events)"""

CLICK_ATTRIBUTION_SQL = f"""
WITH {_TIMED_SQL},
c AS (SELECT row_number() OVER () AS no, sessionid, t FROM e WHERE clk),
m AS (SELECT c.*, i.t AS shown, i.advertisersid, i.adcreativeid, row_number() OVER (
        PARTITION BY no ORDER BY i.t DESC, i.advertisersid NULLS LAST, i.adcreativeid NULLS LAST) AS pick
      FROM c LEFT JOIN (SELECT * FROM e WHERE imp) i ON i.sessionid = c.sessionid AND i.t <= c.t)
SELECT sessionid, t AS clicked_at, shown AS shown_at, date_diff('second', shown, t) AS delay_seconds,
       advertisersid, adcreativeid FROM m WHERE pick = 1
"""

USER_VISITS_SQL = f"""
WITH {_TIMED_SQL},
g AS (SELECT uk, t, imp, clk, CASE WHEN t <= lag(t) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
      FROM e WHERE uk IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY uk ORDER BY t)),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY uk ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT uk AS user_key, min(t) AS started_at, max(t) AS ended_at,
       date_diff('second', min(t), max(t)) AS duration_seconds, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(imp) AS BIGINT) AS impressions, CAST(count_if(clk) AS BIGINT) AS clicks
FROM v GROUP BY uk, visit
"""

CLICK_BURSTS_SQL = f"""
WITH {_TIMED_SQL},
c AS (SELECT uk, t, count(*) OVER (PARTITION BY uk ORDER BY t
        RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS n
      FROM e WHERE clk AND uk IS NOT NULL AND t IS NOT NULL)
SELECT DISTINCT uk AS user_key, t AS clicked_at, CAST(n AS BIGINT) AS clicks, n >= 3 AS burst FROM c
"""

REACH_FREQUENCY_SQL = f"""
WITH {_TIMED_SQL},
s AS (SELECT advertisersid, uk, count(*) AS frequency FROM e WHERE imp AND uk IS NOT NULL GROUP BY 1, 2)
SELECT advertisersid, CAST(frequency AS BIGINT) AS frequency, CAST(count(*) AS BIGINT) AS users
FROM s GROUP BY 1, 2
"""


def click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every effective click with the impression that it came from and the delay."""
    return B.attribute_clicks(inputs.events(spark, folder))


def user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's events as visits that end after half an hour without events."""
    return B.user_visits(inputs.events(spark, folder))


def click_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Users who click suspiciously often within ten minutes, to keep invalid clicks out of
    billing."""
    return B.click_bursts(inputs.events(spark, folder))


def advertiser_reach_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How many users saw each advertiser's ads once, twice and so on."""
    return B.reach_frequency(inputs.events(spark, folder))


def channel_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Shares the credit for clicked sessions among the channels that showed ads before the
    click, by what losing each channel would cost."""
    return B.channel_credits(inputs.events(spark, folder))
