"""Audiences: users who resemble those who clicked, how many users two tags share, and
segments of users with similar profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bidscope.functions.measures import measure_tests
from bidscope.operators.identity import identified_events
from bidscope.operators.joins import BROADCAST_ROW_LIMIT, has_at_most, salted_left_join

#: A tag's summary keeps at most 2**SKETCH_SIZE hashed users (8 bytes each): exact below
#: that, and within 1 % of the larger of two tags' common audience above, typically.
SKETCH_SIZE = 14


def unit_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles (``user_key, tag, weight``) with each user's weights divided by the length
    of the user's vector."""
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("user_key")))
    return profiles.select("user_key", "tag", (F.col("weight") / length).alias("weight"))


def clicking_users(events: DataFrame) -> DataFrame:
    """User keys with at least one effective click."""
    return identified_events(events).where(measure_tests()["clicks"]).select("user_key").distinct()


def lookalikes(profiles: DataFrame, seeds: DataFrame,
               max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """How much every user outside ``seeds`` resembles them: ``user_key, score``.

    The score is the cosine between the user's profile and the sum of all seed users'
    profiles, each of length one: 0 without a common tag (or without seeds), 1 for the same
    proportions. Both are sparse, so they meet in a join on the tag. The seed profile has one
    row per tag; it is broadcast when that is few, and else the many users of a common tag
    are spread over several tasks. ``profiles`` is read twice and should be a written table."""
    units = unit_profiles(profiles)
    centre = (units.join(seeds, "user_key", "left_semi").groupBy("tag").agg(F.sum("weight").alias("centre")))
    length = centre.agg(F.sqrt(F.sum(F.col("centre") * F.col("centre")))).first()[0] or 1.0
    centre = centre.select("tag", (F.col("centre") / length).alias("centre"))
    others = units.join(seeds, "user_key", "left_anti")
    met = (others.join(F.broadcast(centre), "tag", "left") if has_at_most(centre, max_broadcast_rows)
           else salted_left_join(others, centre, ["tag"], F.col("user_key")))
    score = F.coalesce(F.sum(F.col("weight") * F.col("centre")), F.lit(0.0))
    return met.groupBy("user_key").agg(F.least(score, F.lit(1.0)).alias("score"))


def tag_summaries(profiles: DataFrame) -> DataFrame:
    """One sketch of bounded size per tag (``tag, users``) that stands for its users."""
    return profiles.groupBy("tag").agg(F.theta_sketch_agg("user_key", SKETCH_SIZE).alias("users"))


def audience_overlap(summaries: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Estimates for each of the distinct ``pairs`` of tags how many users have both
    (``both_estimate``) or only one (``only_a_estimate``, ``only_b_estimate``), from the
    ``summaries`` alone. A tag without a summary has no users."""
    spark = summaries.sparkSession
    wanted = spark.createDataFrame(sorted(set(pairs)), "tag_a string, tag_b string")
    tags = sorted({t for pair in pairs for t in pair})
    # At most one sketch per listed tag.
    found = summaries.where(F.col("tag").isin(tags))
    side = lambda s: found.select(F.col("tag").alias(f"tag_{s}"), F.col("users").alias(s))
    both = wanted.join(F.broadcast(side("a")), "tag_a", "left").join(F.broadcast(side("b")), "tag_b", "left")

    def only(one: str, other: str) -> Column:
        return F.when(F.col(other).isNull(), F.theta_sketch_estimate(one)).otherwise(
            F.theta_sketch_estimate(F.theta_difference(one, other)))

    estimates = {"both": F.theta_sketch_estimate(F.theta_intersection("a", "b")),
                 "only_a": only("a", "b"), "only_b": only("b", "a")}
    return both.select("tag_a", "tag_b", *(F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"{name}_estimate")
                                           for name, c in estimates.items()))


#: Places of a user's vector; tags are dealt to them by a hash. Spark's k-means sends its
#: driver all segments' centres in each of up to 100 rounds: 1 MB for eight segments.
SEGMENT_PLACES = 1 << 14


def profile_vectors(profiles: DataFrame, folder: str) -> DataFrame:
    """``user_key`` and ``features``: each user's profile as a sparse vector of length one,
    ready for Spark's machine learning. Tags that share a place count with a sign of their
    own, so that on average they leave the distances between users as they are. Written to
    the new ``folder``, because Spark reads vectors from Parquet but has no function that
    makes sparse ones."""
    spark = profiles.sparkSession
    place = F.pmod(F.xxhash64("tag"), F.lit(SEGMENT_PLACES)).cast("int")
    signed = F.when(F.xxhash64("tag") < 0, -F.col("weight")).otherwise(F.col("weight"))
    placed = profiles.groupBy("user_key", place.alias("place")).agg(F.sum(signed).cast("double").alias("weight"))
    entries = F.array_sort(F.collect_list(F.struct("place", "weight")))
    length = F.sqrt(F.aggregate("entries", F.lit(0.0), lambda s, e: s + e["weight"] * e["weight"]))
    (placed.groupBy("user_key").agg(entries.alias("entries")).select("user_key", F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.lit(SEGMENT_PLACES).alias("size"),
        F.transform("entries", lambda e: e["place"]).alias("indices"),
        F.transform("entries", lambda e: F.when(length > 0, e["weight"] / length).otherwise(0.0)).alias("values"))
        .alias("features"))
     .write.mode("errorifexists").parquet(folder))
    return spark.read.schema(StructType([StructField("user_key", StringType()),
                                         StructField("features", VectorUDT())])).parquet(folder)


def segment_users(vectors: DataFrame, segments: int = 8, seed: int = 1) -> DataFrame:
    """Users (``profile_vectors``) grouped by k-means into ``segments`` segments with similar
    profiles: ``user_key, segment``. With fewer different profiles than segments there are
    as many segments as profiles; without users there are none."""
    if vectors.isEmpty():
        return vectors.select("user_key", F.lit(None).cast("int").alias("segment"))
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=1e-5, featuresCol="features",
                   predictionCol="segment").fit(vectors)
    return model.transform(vectors).select("user_key", "segment")


def settle_segments(profiles: DataFrame, segmented: DataFrame, folder: str, tolerance: float = 0.002,
                    rounds: int = 50, max_broadcast_rows: int = 100_000) -> DataFrame:
    """Moves the users of ``segmented`` (``user_key, segment``) to the segment with the
    nearest centre, by all tags of their ``profiles``, until at most a share of ``tolerance``
    would move again or a segment would become empty, for at most ``rounds`` rounds.

    Centres stay a table with a row per tag; only sums per segment pass through the driver,
    and the centres themselves while they have few rows. ``folder`` is a new one."""
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return df.sparkSession.read.parquet(f"{folder}/{name}")

    units, own = stored(unit_profiles(profiles), "units"), stored(segmented, "segments-0")
    for turn in range(1, rounds + 1):
        sizes = {r.segment: r["count"] for r in own.groupBy("segment").count().collect()}
        if len(sizes) < 2:
            break
        mean = lambda s: F.sum(F.when(F.col("segment") == s, F.col("weight")).otherwise(0.0)) / sizes[s]
        centres = stored(units.join(own, "user_key").groupBy("tag").agg(*(mean(s).alias(f"c{s}") for s in sizes)),
                         f"centres-{turn}")
        square = centres.agg(*(F.sum(F.col(f"c{s}") * F.col(f"c{s}")).alias(f"c{s}") for s in sizes)).first()
        met = (units.join(F.broadcast(centres), "tag", "left") if has_at_most(centres, max_broadcast_rows)
               else salted_left_join(units, centres, ["tag"], F.col("user_key")))
        # The squared distance, less the user's own square, with the sign changed.
        near = met.groupBy("user_key").agg(*(
            (2 * F.sum(F.col("weight") * F.col(f"c{s}")) - square[f"c{s}"]).alias(f"n{s}") for s in sizes))
        nearest = F.greatest(*(f"n{s}" for s in sizes))
        moved = stored(near.join(own.withColumnRenamed("segment", "before"), "user_key").select(
            "user_key", "before", F.coalesce(*(F.when(F.col(f"n{s}") == nearest, s) for s in sizes)).alias("segment")),
            f"segments-{turn}")
        found = moved.agg(F.countDistinct("segment").alias("segments"),
                          F.count_if(F.col("segment") != F.col("before")).alias("moved")).first()
        if found.segments < len(sizes) or found.moved <= tolerance * sum(sizes.values()):
            break
        own = moved.select("user_key", "segment")
    return own
