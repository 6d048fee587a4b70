"""Report jobs over the typed ad log: KPI reports by any dimension, counts, rates and
top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.functions.measures import is_win
from bidscope.functions.time import event_day, event_hour
from bidscope.operators import reports as R
from bidscope.plans import inputs
from bidscope.sources import writers

# DuckDB text of the eleven measures, shared by the KPI checks below.
MEASURES_SQL = """
  CAST(count_if(requestmode = 1 AND processnode >= 1) AS BIGINT) AS raw_requests,
  CAST(count_if(requestmode = 1 AND processnode >= 2) AS BIGINT) AS valid_requests,
  CAST(count_if(requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_requests,
  CAST(count_if(adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                AND isbid = 1 AND adorderid <> 0) AS BIGINT) AS bids,
  CAST(count_if(adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                AND iswin = 1) AS BIGINT) AS wins,
  CAST(count_if(requestmode = 2 AND iseffective = 1) AS BIGINT) AS impressions,
  CAST(count_if(requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks,
  CAST(count_if(requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS BIGINT) AS media_impressions,
  CAST(count_if(requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS BIGINT) AS media_clicks,
  coalesce(sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                    AND iswin = 1 THEN winprice / 1000 END), 0)::DOUBLE AS spend,
  coalesce(sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                    AND iswin = 1 THEN adpayment / 1000 END), 0)::DOUBLE AS cost
"""

REGION_KPIS_SQL = f"""
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
{MEASURES_SQL}
FROM ad_events GROUP BY 1, 2
"""

KPI_CUBE_SQL = f"""
WITH e AS (SELECT * REPLACE (coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname),
  CAST(CASE WHEN regexp_full_match(requestdate, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
       THEN TRY_CAST(requestdate AS TIMESTAMP) END AS DATE) AS day FROM ad_events)
SELECT day, provincename, cityname, adplatformproviderid,
  grouping(day) = 1 AS all_days, grouping(provincename) = 1 AS all_provinces,
  grouping(cityname) = 1 AS all_cities, grouping(adplatformproviderid) = 1 AS all_channels,
{MEASURES_SQL}
FROM e GROUP BY GROUPING SETS ((), (day)),
  GROUPING SETS ((), (provincename), (provincename, cityname)), GROUPING SETS ((), (adplatformproviderid))
"""

BID_WIN_CURVE_SQL = """
WITH b AS (SELECT adplatformproviderid AS ch, coalesce(iswin = 1, false) AS w,
             CASE WHEN iswin = 1 THEN winprice ELSE bidprice END AS p
           FROM ad_events WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
             AND isbid = 1 AND adorderid <> 0),
l AS (SELECT * FROM b WHERE p > 0 AND NOT isnan(p)),
r AS (SELECT ch, p, count_if(w) AS won, (SELECT count(*) FROM l x WHERE x.ch = l.ch AND x.p >= l.p) AS at_risk
      FROM l GROUP BY ch, p)
SELECT ch AS adplatformproviderid, p AS price, CAST(won AS BIGINT) AS won, CAST(at_risk AS BIGINT) AS at_risk,
  round(1 - product(1 - won / at_risk) OVER (PARTITION BY ch ORDER BY p), 12) AS win_probability
FROM r WHERE won > 0
"""

REGION_KPIS_FIRST_MATCH_SQL = """
WITH t AS (
  SELECT *,
    coalesce(adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
             AND isbid = 1 AND adorderid <> 0, false) AS b,
    coalesce(adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
             AND iswin = 1, false) AS w
  FROM ad_events)
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
  CAST(count_if(requestmode = 1 AND processnode >= 1) AS BIGINT) AS raw_requests,
  CAST(0 AS BIGINT) AS valid_requests,
  CAST(0 AS BIGINT) AS ad_requests,
  CAST(count_if(b OR w) AS BIGINT) AS bids,
  CAST(count_if(w AND NOT b) AS BIGINT) AS wins,
  CAST(count_if(requestmode IN (2, 3) AND iseffective = 1) AS BIGINT) AS impressions,
  CAST(count_if(requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks,
  CAST(count_if(requestmode IN (2, 3) AND iseffective = 1 AND isbilling = 1) AS BIGINT) AS media_impressions,
  CAST(count_if(requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS BIGINT) AS media_clicks,
  coalesce(sum(CASE WHEN w THEN winprice / 1000 END), 0)::DOUBLE AS spend,
  coalesce(sum(CASE WHEN w THEN adpayment / 1000 END), 0)::DOUBLE AS cost
FROM t GROUP BY 1, 2
"""

PROVINCE_KPIS_SQL = f"""
SELECT coalesce(provincename, '') AS provincename, {MEASURES_SQL}
FROM ad_events GROUP BY 1
"""

APP_KPIS_SQL = f"SELECT coalesce(appid, '') AS appid, {MEASURES_SQL} FROM ad_events GROUP BY 1"
CHANNEL_KPIS_SQL = f"SELECT adplatformproviderid, {MEASURES_SQL} FROM ad_events GROUP BY 1"
OS_KPIS_SQL = f"SELECT client, {MEASURES_SQL} FROM ad_events GROUP BY 1"
NETWORK_KPIS_SQL = (f"SELECT coalesce(networkmannername, '') AS networkmannername, "
                    f"{MEASURES_SQL} FROM ad_events GROUP BY 1")
CARRIER_KPIS_SQL = f"SELECT coalesce(ispname, '') AS ispname, {MEASURES_SQL} FROM ad_events GROUP BY 1"
DEVICE_TYPE_KPIS_SQL = f"SELECT devicetype, {MEASURES_SQL} FROM ad_events GROUP BY 1"
AD_SLOT_KPIS_SQL = f"SELECT adspacetype, {MEASURES_SQL} FROM ad_events GROUP BY 1"

DAILY_REGION_KPIS_SQL = f"""
SELECT CAST(CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day,
       coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
{MEASURES_SQL}
FROM ad_events GROUP BY 1, 2, 3
"""

HOURLY_KPIS_SQL = f"""
SELECT date_trunc('hour', CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END) AS hour,
{MEASURES_SQL}
FROM ad_events GROUP BY 1
"""

CITY_COUNTS_SQL = """
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
       CAST(count(*) AS BIGINT) AS ct
FROM ad_events GROUP BY 1, 2 ORDER BY ct, provincename, cityname
"""

PROVINCE_COUNTS_SQL = """
SELECT coalesce(provincename, '') AS provincename, CAST(count(*) AS BIGINT) AS ct
FROM ad_events GROUP BY 1 ORDER BY ct, provincename
"""

REGION_RATES_SQL = """
WITH c AS (
  SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
    CAST(count_if(adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                  AND isbid = 1 AND adorderid <> 0) AS BIGINT) AS bids,
    CAST(count_if(adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                  AND iswin = 1) AS BIGINT) AS wins,
    CAST(count_if(requestmode = 2 AND iseffective = 1) AS BIGINT) AS impressions,
    CAST(count_if(requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks
  FROM ad_events GROUP BY 1, 2)
SELECT *, wins / nullif(bids, 0) AS win_rate, clicks / nullif(impressions, 0) AS ctr FROM c
"""

TOP_SPEND_CITIES_SQL = """
WITH s AS (
  SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
    coalesce(sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                      AND iswin = 1 THEN winprice / 1000 END), 0)::DOUBLE AS spend
  FROM ad_events GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY provincename
                                        ORDER BY spend DESC, cityname) AS INTEGER) AS rank FROM s)
SELECT * FROM r WHERE rank <= 3
"""

TOP_APPS_BY_IMPRESSIONS_SQL = """
WITH c AS (
  SELECT appid, CAST(count_if(requestmode = 2 AND iseffective = 1) AS BIGINT) AS impressions
  FROM ad_events WHERE appid <> '' GROUP BY 1)
SELECT appid, impressions,
       CAST(row_number() OVER (ORDER BY impressions DESC, appid) AS INTEGER) AS rank
FROM c ORDER BY rank LIMIT 10
"""


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.events(spark, folder)


def region_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Request funnel, auction, delivery and money measures per province and city:
    the flagship report."""
    return R.region_kpis(_events(spark, folder))


def region_kpis_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """The per-city measures under the first-match rule set."""
    return R.region_kpis(_events(spark, folder), rules="first_match")


def kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """All measures by day, region and channel with every subtotal, for a dashboard."""
    return R.kpi_cube(_events(spark, folder))


def bid_win_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, how likely a bid of a given price wins, to set bid prices."""
    return R.bid_win_curve(_events(spark, folder))


def province_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpis(_events(spark, folder), R.text_keys(["provincename"]))


def app_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The media report: all measures per publishing app id."""
    return R.kpis(_events(spark, folder), R.text_keys(["appid"]))


def channel_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpis(_events(spark, folder), ["adplatformproviderid"])


def os_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpis(_events(spark, folder), ["client"])


def network_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpis(_events(spark, folder), R.text_keys(["networkmannername"]))


def carrier_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpis(_events(spark, folder), R.text_keys(["ispname"]))


def device_type_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpis(_events(spark, folder), ["devicetype"])


def ad_slot_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpis(_events(spark, folder), ["adspacetype"])


def daily_region_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Measures per event day, province and city; rows without a readable time group
    under a null day."""
    return R.kpis(_events(spark, folder),
                  [event_day().alias("day")] + R.text_keys(R.REGION))


def hourly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Measures per event hour across the whole log."""
    return R.kpis(_events(spark, folder), [event_hour().alias("hour")])


def city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per province and city, ascending by count (ties by keys)."""
    return R.order_by_count(R.event_counts(_events(spark, folder), R.REGION), R.REGION)


def province_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per province, ascending by count (ties by province)."""
    return R.order_by_count(R.event_counts(_events(spark, folder), ["provincename"]),
                            ["provincename"])


def city_counts_unordered(spark: SparkSession, folder: str) -> DataFrame:
    """Events per province and city, for loading into a database table."""
    return R.event_counts(_events(spark, folder), R.REGION)


def region_rates(spark: SparkSession, folder: str) -> DataFrame:
    return R.region_rates(_events(spark, folder))


def top_spend_cities_per_province(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_spend_cities(_events(spark, folder), 3)


def top_apps_by_impressions(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_apps_by_impressions(_events(spark, folder), 10)


def approx_win_price_quantiles(spark: SparkSession, folder: str,
                               accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile clearing price per channel over won
    auctions with a price. Each task keeps a fixed-size quantile summary per channel;
    summaries merge in the shuffle, so no channel's prices are gathered in one place."""
    won = _events(spark, folder).where(is_win() & F.col("winprice").isNotNull())
    q = F.percentile_approx("winprice", [0.5, 0.9, 0.99], accuracy)
    return (won.groupBy("adplatformproviderid")
            .agg(F.count(F.lit(1)).alias("wins"), q.alias("q"))
            .select("adplatformproviderid", "wins", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def write_city_counts_json_report(spark: SparkSession, folder: str, out: str) -> None:
    """Writes the ordered city counts as one JSON-lines file to the new folder
    ``out``."""
    writers.write_json_report(city_counts(spark, folder), out)


def write_province_counts_json_report(spark: SparkSession, folder: str, out: str) -> None:
    """Writes the ordered province counts as one JSON-lines file to the new folder
    ``out``."""
    writers.write_json_report(province_counts(spark, folder), out)


def write_region_kpis_to_database(spark: SparkSession, folder: str, url: str, table: str,
                                  properties: dict[str, str]) -> None:
    """Replaces a database report table with the region KPIs."""
    writers.write_jdbc_report(region_kpis(spark, folder), url, table, properties)


def write_city_counts_to_database(spark: SparkSession, folder: str, url: str, table: str,
                                  properties: dict[str, str]) -> None:
    """Replaces a database report table (provincename, cityname, ct) with city counts."""
    writers.write_jdbc_report(city_counts_unordered(spark, folder), url, table, properties)
