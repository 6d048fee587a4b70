"""Jobs on audiences, made from the users' tag profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import audiences as A
from bidscope.plans import inputs
from bidscope.plans.identity import USER_KEY_SQL
from bidscope.plans.profiles import USER_TAG_PROFILES_SQL, user_tag_profiles
from bidscope.session import new_run_folder

LOOKALIKE_USERS_SQL = f"""
WITH p AS MATERIALIZED ({USER_TAG_PROFILES_SQL}),
u AS (SELECT user_key, tag, weight / sqrt(sum(weight * weight) OVER (PARTITION BY user_key)) AS w FROM p),
seeds AS (SELECT DISTINCT {USER_KEY_SQL} AS user_key FROM ad_events WHERE requestmode = 3 AND iseffective = 1),
s AS (SELECT tag, sum(w) AS c FROM u WHERE user_key IN (SELECT user_key FROM seeds WHERE user_key IS NOT NULL) GROUP BY 1)
SELECT u.user_key, coalesce(sum(w * c) / (SELECT sqrt(sum(c * c)) FROM s), 0.0) AS score
FROM u LEFT JOIN s USING (tag)
WHERE u.user_key NOT IN (SELECT user_key FROM seeds WHERE user_key IS NOT NULL) GROUP BY 1
"""

#: The pairs that the registered overlap job reports: Android and iOS users on China Mobile,
#: Wi-Fi and 4G users, and a tag that nobody has.
DEFAULT_PAIRS = [("D00010001", "D00030001"), ("D00010002", "D00030001"), ("D00020001 ", "D00020002"),
                 ("D00010001", "no such tag")]


def _written_profiles(spark: SparkSession, folder: str, run: str) -> DataFrame:
    user_tag_profiles(spark, folder).write.parquet(f"{run}/profiles")
    return spark.read.parquet(f"{run}/profiles")


def lookalike_users(spark: SparkSession, folder: str) -> DataFrame:
    """How much users who never clicked resemble those who did, to extend an audience."""
    profiles = _written_profiles(spark, folder, new_run_folder(spark, "lookalikes"))
    return A.lookalikes(profiles, A.clicking_users(inputs.events(spark, folder)))


def audience_overlap(spark: SparkSession, folder: str,
                     pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """How many users pairs of tags share, from a stored summary per tag."""
    run = new_run_folder(spark, "audiences")
    A.tag_summaries(user_tag_profiles(spark, folder)).write.parquet(f"{run}/summaries")
    return A.audience_overlap(spark.read.parquet(f"{run}/summaries"), pairs or DEFAULT_PAIRS)


def user_segments(spark: SparkSession, folder: str, segments: int = 8) -> DataFrame:
    """Users in segments with similar tag profiles, to plan campaigns without picking tags."""
    run = new_run_folder(spark, "segments")
    profiles = _written_profiles(spark, folder, run)
    segmented = A.segment_users(A.profile_vectors(profiles, f"{run}/vectors"), segments)
    return A.settle_segments(profiles, segmented, f"{run}/settled")
