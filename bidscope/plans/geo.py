"""Geocoding jobs: signed requests for new coordinates, parsed replies, the coordinates
still missing a reply, and KPIs per business district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.functions.measures import MEASURE_AMOUNTS, MEASURE_COUNTS
from bidscope.operators import geo as G
from bidscope.operators import reports as R
from bidscope.plans import inputs

# Placeholder credentials for dry runs; real ones come from the session settings
# spark.bidscope.geocoder.key and spark.bidscope.geocoder.secret.
PLACEHOLDER_KEY, PLACEHOLDER_SECRET = "test-key", "test-secret"

BUSINESS_DISTRICTS_SQL = r"""
WITH r AS (SELECT lat, longitude, max(body) AS body FROM geo_replies GROUP BY 1, 2),
j AS (SELECT lat, longitude,
        CASE WHEN starts_with(body, 'renderReverse&&renderReverse(')
             THEN regexp_extract(body, '^renderReverse&&renderReverse\((.*)\)', 1, 's') END AS js
      FROM r),
p AS (SELECT lat, longitude,
        CASE WHEN js IS NOT NULL AND js <> '' AND json_valid(js) THEN js END AS js FROM j)
SELECT lat, longitude,
  CASE WHEN js IS NULL THEN ''
       WHEN coalesce(json_extract_string(js, '$.result.business'), '') <> ''
            THEN json_extract_string(js, '$.result.business')
       WHEN json_type(js, '$.pois') = 'ARRAY' AND json_array_length(js, '$.pois') > 0
            THEN coalesce(json_extract_string(js, '$.pois[0].tag'), '')
       ELSE '' END AS business
FROM p
"""

COORDINATES_WITHOUT_REPLY_SQL = """
SELECT lat, longitude, CAST(count(*) AS BIGINT) AS events FROM ad_events
WHERE coalesce(lat, '') <> '' AND coalesce(longitude, '') <> ''
  AND (lat, longitude) NOT IN (SELECT (lat, longitude) FROM geo_replies)
GROUP BY 1, 2
"""


NEAREST_DISTRICTS_SQL = rf"""
WITH d AS ({BUSINESS_DISTRICTS_SQL}),
c AS (SELECT DISTINCT lat, longitude FROM ad_events
      WHERE (lat, longitude) NOT IN (SELECT (lat, longitude) FROM d WHERE business <> '')),
valid AS (SELECT *, radians(CAST(lat AS DOUBLE)) AS a, radians(CAST(longitude AS DOUBLE)) AS o FROM (
      SELECT lat, longitude, NULL AS business FROM c UNION ALL SELECT * FROM d WHERE business <> '')
    WHERE regexp_full_match(lat, '-?(\d+(\.\d*)?|\.\d+)') AND regexp_full_match(longitude, '-?(\d+(\.\d*)?|\.\d+)')
      AND abs(TRY_CAST(lat AS DOUBLE)) <= 90 AND abs(TRY_CAST(longitude AS DOUBLE)) <= 180),
m AS (SELECT w.lat, w.longitude, k.business, k.lat AS klat, k.longitude AS klon, round(2 * 6371 * asin(sqrt(
        pow(sin((w.a - k.a) / 2), 2) + cos(w.a) * cos(k.a) * pow(sin((w.o - k.o) / 2), 2))), 9) AS km
      FROM valid w JOIN valid k ON w.business IS NULL AND k.business IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY lat, longitude ORDER BY km, klat, klon) AS pick FROM m WHERE km <= 2)
SELECT w.lat, w.longitude, n.business, n.km AS distance_km
FROM valid w LEFT JOIN n ON n.lat = w.lat AND n.longitude = w.longitude AND n.pick = 1 WHERE w.business IS NULL
"""


def _credentials(spark: SparkSession) -> tuple[str, str]:
    key = spark.conf.get("spark.bidscope.geocoder.key", None) or PLACEHOLDER_KEY
    secret = spark.conf.get("spark.bidscope.geocoder.secret", None) or PLACEHOLDER_SECRET
    return key, secret


def geocode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One signed request per distinct non-empty coordinate in the log."""
    key, secret = _credentials(spark)
    return G.geocode_requests(inputs.events(spark, folder), key, secret)


def business_districts(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.districts(spark, folder)


def coordinates_without_reply(spark: SparkSession, folder: str) -> DataFrame:
    return G.coordinates_without_reply(inputs.events(spark, folder),
                                       inputs.replies(spark, folder))


def nearest_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Gives logged coordinates without a business district that of the nearest known one,
    to save requests to the map service."""
    return G.nearest_districts(inputs.events(spark, folder), inputs.districts(spark, folder))


def district_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """All eleven measures per business district. Events without a stored reply or
    with an empty district group under ``""``.

    The measures are sums, so they are first aggregated per coordinate (one row per
    distinct coordinate instead of per event), then joined to the district table and
    summed again per district."""
    per_coord = R.kpis(inputs.events(spark, folder), ["lat", "longitude"])
    joined = per_coord.join(inputs.districts(spark, folder), ["lat", "longitude"], "left")
    sums = [F.sum(m).cast("long").alias(m) for m in MEASURE_COUNTS] + \
           [F.sum(m).alias(m) for m in MEASURE_AMOUNTS]
    return joined.groupBy(F.coalesce(F.col("business"), F.lit("")).alias("business")).agg(*sums)
