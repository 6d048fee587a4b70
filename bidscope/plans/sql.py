"""Spark SQL access for teams that keep reports as SQL text.

``register_views`` exposes the tables of a data folder as temporary views under their
table names; the flagship report is then plain Spark SQL over the ``ad_events`` view,
with the same measure definitions as the DataFrame job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.sources.readers import TABLES, read_ad_log, read_table

REGION_KPIS_SPARK_SQL = """
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
  count_if(requestmode = 1 AND processnode >= 1) AS raw_requests,
  count_if(requestmode = 1 AND processnode >= 2) AS valid_requests,
  count_if(requestmode = 1 AND processnode = 3) AS ad_requests,
  count_if(adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
           AND isbid = 1 AND adorderid <> 0) AS bids,
  count_if(adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
           AND iswin = 1) AS wins,
  count_if(requestmode = 2 AND iseffective = 1) AS impressions,
  count_if(requestmode = 3 AND iseffective = 1) AS clicks,
  count_if(requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS media_impressions,
  count_if(requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS media_clicks,
  coalesce(sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                    AND iswin = 1 THEN winprice / 1000 END), 0D) AS spend,
  coalesce(sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                    AND iswin = 1 THEN adpayment / 1000 END), 0D) AS cost
FROM ad_events
GROUP BY 1, 2
"""


def register_views(spark: SparkSession, folder: str, tables: list[str] | None = None) -> None:
    """Registers ``<folder>/<table>.parquet`` as temporary views named after the tables
    (``ad_events`` through the typed-log reader)."""
    for name in tables or TABLES:
        if name == "ad_events":
            read_ad_log(spark, f"{folder.rstrip('/')}/ad_events.parquet", view=name)
        else:
            read_table(spark, folder, name).createOrReplaceTempView(name)


def region_kpis_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report as Spark SQL over the ``ad_events`` view."""
    register_views(spark, folder, ["ad_events"])
    return spark.sql(REGION_KPIS_SPARK_SQL)
