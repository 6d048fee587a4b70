"""Reverse geocoding without per-row service calls.

Instead of one blocking request per event, the job (1) builds one signed request per
distinct coordinate, (2) lets the caller fetch and store the replies, and (3) parses the
stored replies into a coordinate -> business district table that events join to.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import non_empty
from bidscope.session import new_run_folder

GEOCODER_PATH = "/reverse_geocoding/v3/?"
REPLY_PREFIX = "renderReverse&&renderReverse("
REPLY_SCHEMA = "result struct<business: string>, pois array<struct<tag: string>>"


def _encode(c: Column) -> Column:
    """Form encoding: letters, digits and ``.-*_`` stay, space becomes ``+``, other
    UTF-8 bytes become ``%XX``."""
    return F.url_encode(c)


def distinct_coordinates(events: DataFrame) -> DataFrame:
    """Distinct (lat, longitude) pairs where both are non-empty, with event counts."""
    return (events.where((F.col("lat") != "") & (F.col("longitude") != ""))
            .groupBy("lat", "longitude").agg(F.count(F.lit(1)).alias("events")))


def geocode_requests(events: DataFrame, key: str, secret: str) -> DataFrame:
    """One signed reverse-geocoding request per distinct non-empty coordinate.

    The query is ``callback=renderReverse&output=json&location=<lat>,<longitude>
    &pois=1&ak=<key>`` with each value form-encoded; the signature ``sn`` is the hex MD5
    of the form-encoded path, query and secret. The secret is a literal in the plan, so
    do not log this plan."""
    coords = distinct_coordinates(events).select("lat", "longitude")
    query = F.concat(
        F.lit("callback="), _encode(F.lit("renderReverse")),
        F.lit("&output="), _encode(F.lit("json")),
        F.lit("&location="), _encode(F.concat(F.col("lat"), F.lit(","), F.col("longitude"))),
        F.lit("&pois="), _encode(F.lit("1")),
        F.lit("&ak="), _encode(F.lit(key)),
    )
    signed = F.md5(_encode(F.concat(F.lit(GEOCODER_PATH), query, F.lit(secret))))
    return coords.select("lat", "longitude", F.concat(F.lit(GEOCODER_PATH), query, F.lit("&sn="),
                                                      signed).alias("request"))


def reply_business(body: Column, poi_path: str = "pois") -> Column:
    """The business district in one stored reply.

    Empty unless the body starts with the JSONP wrapper; the JSON runs to the last
    ``)``. The answer is ``result.business`` when non-empty, else the first top-level
    POI's tag (``poi_path="result.pois"`` reads POIs inside ``result`` instead), else
    empty. Unreadable JSON gives empty; commas inside the name stay."""
    inner = F.regexp_extract(body, r"(?s)^renderReverse&&renderReverse\((.*)\)", 1)
    schema = REPLY_SCHEMA if poi_path == "pois" else \
        "result struct<business: string, pois: array<struct<tag: string>>>"
    parsed = F.from_json(inner, schema)
    pois = parsed.getField("pois") if poi_path == "pois" else parsed.getField("result").getField("pois")
    # As the only element of an array, the text must be one JSON value with nothing behind.
    clean = F.coalesce(F.json_array_length(F.concat(F.lit("["), inner, F.lit("]"))) == 1, F.lit(False))
    is_text = F.schema_of_variant(F.try_variant_get(F.try_parse_json(inner), "$.result.business", "variant")) == "STRING"
    business = F.when(is_text, parsed.getField("result").getField("business"))
    first_tag = F.get(pois, 0).getField("tag")
    answer = (F.when(non_empty(business), business)
              .when(F.size(pois) > 0, F.coalesce(first_tag, F.lit("")))
              .otherwise(F.lit("")))
    wrapped = F.coalesce(body.startswith(REPLY_PREFIX), F.lit(False))
    return F.when(wrapped & clean, F.coalesce(answer, F.lit(""))).otherwise(F.lit(""))


def business_districts(replies: DataFrame, poi_path: str = "pois") -> DataFrame:
    """One business district per stored coordinate. Replies repeated for a coordinate
    are identical copies, so exact duplicates are dropped (a hash aggregation on the
    row) before parsing."""
    one = replies.select("lat", "longitude", "body").distinct()
    return one.select("lat", "longitude",
                      reply_business(F.col("body"), poi_path).alias("business"))


def attach_business_district(events: DataFrame, districts: DataFrame) -> DataFrame:
    """Adds ``business`` (null when the coordinate has no stored reply) by an exact
    match on the (lat, longitude) text. ``districts`` is unique on the coordinate and
    is broadcast only when proven small."""
    from bidscope.operators.joins import lookup_join
    return lookup_join(events, districts.select("lat", "longitude", "business"),
                       ["lat", "longitude"], "left")


def coordinates_without_reply(events: DataFrame, replies: DataFrame) -> DataFrame:
    """Logged coordinates with no stored reply, with their event counts: the work list
    for the next geocoding fetch."""
    return distinct_coordinates(events).join(
        replies.select("lat", "longitude"), ["lat", "longitude"], "left_anti")


EARTH_RADIUS_KM = 6371.0
#: Distances within which neighbours are looked for, one after the other.
SEARCH_STEPS_KM = (0.125, 0.5)
_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def located(coordinates: DataFrame) -> DataFrame:
    """The rows whose ``lat`` and ``longitude`` are decimal numbers on the globe, with both
    as radians and the point (``x, y, z``) in kilometres from the earth's centre."""
    lat, lon = (F.when(F.col(c).rlike(_DECIMAL), F.col(c).try_cast("double")) for c in ("lat", "longitude"))
    phi, lam = F.col("phi"), F.col("lam")
    return (coordinates.withColumn("phi", F.radians(F.when(lat.between(-90, 90), lat)))
            .withColumn("lam", F.radians(F.when(lon.between(-180, 180), lon)))
            .where("phi is not null and lam is not null")
            .withColumns({"x": EARTH_RADIUS_KM * F.cos(phi) * F.cos(lam),
                          "y": EARTH_RADIUS_KM * F.cos(phi) * F.sin(lam), "z": EARTH_RADIUS_KM * F.sin(phi)}))


def nearest_districts(coordinates: DataFrame, districts: DataFrame, within_km: float = 2.0) -> DataFrame:
    """Gives every distinct coordinate that has no district of its own that of the nearest
    one in ``districts`` (``lat, longitude, business``), at most ``within_km`` away on the
    great circle: ``lat, longitude, business, distance_km``, the last two null if there is
    none. At equal distance (to a micrometre) the smaller texts win. Coordinates that are
    no decimal numbers on the globe are left out on both sides.

    Space is cut into cubes as wide as the search distance, so a neighbour lies in the same
    cube or one next to it, also at the poles and the date line. Short distances are tried
    first, so in a dense city only few points are compared with each other."""
    spark = coordinates.sparkSession
    run = new_run_folder(spark, "nearest-districts")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    with_business = districts.where(non_empty("business"))
    known = saved(located(with_business.select("lat", "longitude", "business")), "known")
    left = saved(located(coordinates.select("lat", "longitude").distinct().join(
        with_business.select("lat", "longitude"), ["lat", "longitude"], "left_anti")), "wanted")
    wanted, found = left, []
    for step in [s for s in SEARCH_STEPS_KM if s < within_km] + [within_km]:
        cube = [F.floor(F.col(c) / step) for c in "xyz"]
        around = F.array(*(F.struct(*((c + d).alias(n) for c, d, n in zip(cube, shift, ("i", "j", "k"))))
                           for shift in product((-1, 0, 1), repeat=3)))
        there = known.select(F.struct(*(c.alias(n) for c, n in zip(cube, ("i", "j", "k")))).alias("cube"),
                             F.col("phi").alias("phi2"), F.col("lam").alias("lam2"),
                             F.struct("lat", "longitude", "business").alias("there"))
        half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
        arc = half("phi", "phi2") + F.cos("phi") * F.cos("phi2") * half("lam", "lam2")
        distance = F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(arc, F.lit(1.0)))), 9)
        near = (left.select("lat", "longitude", "phi", "lam", F.explode(around).alias("cube")).join(there, "cube")
                .withColumn("distance_km", distance).where(F.col("distance_km") <= within_km if step == within_km
                                                           else F.col("distance_km") < step)
                .groupBy("lat", "longitude").agg(F.min(F.struct("distance_km", "there")).alias("nearest")))
        found.append(saved(near.select("lat", "longitude", "nearest.there.business", "nearest.distance_km"),
                           f"found-{len(found)}"))
        left = left.join(found[-1], ["lat", "longitude"], "left_anti")
    return wanted.select("lat", "longitude").join(reduce(DataFrame.union, found), ["lat", "longitude"], "left")
