"""Device identity jobs: ids per event, user keys, unique devices and id linking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.functions.identity import ID_PRIORITY
from bidscope.operators import identity as ID
from bidscope.plans import inputs

# DuckDB text of one event's prefixed, upper-cased ids in priority order.
_ID_ITEMS_SQL = ", ".join(
    f"CASE WHEN coalesce({c}, '') <> '' THEN '{p}' || upper({c}) END" for c, p in ID_PRIORITY)
DEVICE_IDS_SQL = f"list_filter([{_ID_ITEMS_SQL}], lambda x: x IS NOT NULL)"
USER_KEY_SQL = f"coalesce({_ID_ITEMS_SQL})"

EVENT_DEVICE_IDS_SQL = f"SELECT sessionid, {DEVICE_IDS_SQL} AS device_ids FROM ad_events"

EVENT_USER_KEYS_SQL = f"""
SELECT {USER_KEY_SQL} AS user_key, CAST(count(*) AS BIGINT) AS events
FROM ad_events WHERE {USER_KEY_SQL} IS NOT NULL GROUP BY 1
"""

REGION_UNIQUE_DEVICES_SQL = f"""
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
       CAST(count(DISTINCT {USER_KEY_SQL}) AS BIGINT) AS devices
FROM ad_events WHERE {USER_KEY_SQL} IS NOT NULL GROUP BY 1, 2
"""

APP_UNIQUE_DEVICES_SQL = f"""
SELECT coalesce(appid, '') AS appid, CAST(count(DISTINCT {USER_KEY_SQL}) AS BIGINT) AS devices
FROM ad_events WHERE {USER_KEY_SQL} IS NOT NULL GROUP BY 1
"""

DEVICE_ID_LINKS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, {DEVICE_IDS_SQL} AS ids FROM ad_events),
u AS (SELECT DISTINCT rid, unnest(ids) AS x FROM r)
SELECT a.x AS id_a, b.x AS id_b, CAST(count(*) AS BIGINT) AS events
FROM u a JOIN u b ON a.rid = b.rid AND a.x < b.x GROUP BY 1, 2
"""

DEVICE_ID_GROUPS_SQL = f"""
WITH RECURSIVE r AS (SELECT row_number() OVER () AS rid, {DEVICE_IDS_SQL} AS ids FROM ad_events),
u AS (SELECT DISTINCT rid, unnest(ids) AS x FROM r),
e AS (SELECT DISTINCT a.x AS a, b.x AS b FROM u a JOIN u b ON a.rid = b.rid),
reach(node, lab) AS (
  SELECT DISTINCT x, x FROM u
  UNION
  SELECT e.b, reach.lab FROM reach JOIN e ON reach.node = e.a)
SELECT node AS device_id, min(lab) AS group_id FROM reach GROUP BY 1
"""


def event_device_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ID.event_device_ids(inputs.events(spark, folder))


def event_user_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ID.user_key_counts(inputs.events(spark, folder))


def region_unique_devices(spark: SparkSession, folder: str) -> DataFrame:
    return ID.unique_devices(inputs.events(spark, folder), ["provincename", "cityname"])


def app_unique_devices(spark: SparkSession, folder: str) -> DataFrame:
    return ID.unique_devices(inputs.events(spark, folder), ["appid"])


def approx_region_unique_devices(spark: SparkSession, folder: str) -> DataFrame:
    return ID.approx_unique_devices(inputs.events(spark, folder), ["provincename", "cityname"])


def approx_app_unique_devices(spark: SparkSession, folder: str) -> DataFrame:
    return ID.approx_unique_devices(inputs.events(spark, folder), ["appid"])


def device_id_links(spark: SparkSession, folder: str) -> DataFrame:
    return ID.device_id_links(inputs.events(spark, folder))


def device_id_groups(spark: SparkSession, folder: str) -> DataFrame:
    return ID.device_id_groups(inputs.events(spark, folder))
