"""Tagging and profile jobs: tag counts per family, the long (event, tag) list, user
profiles (long, nested and by linked identity), audiences and keyword rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.functions import tags as T
from bidscope.functions.time import event_time
from bidscope.operators import identity as ID
from bidscope.operators import tagging as TG
from bidscope.operators.reports import top_by_count
from bidscope.plans import inputs
from bidscope.plans.dictionary import APP_DICTIONARY_ENTRIES_SQL
from bidscope.plans.geo import BUSINESS_DISTRICTS_SQL
from bidscope.plans.identity import DEVICE_IDS_SQL, USER_KEY_SQL

# --- DuckDB checks -----------------------------------------------------------------
# One CTE per tag family over numbered events, each written straight from the rules.
_FAMILY_SQL = {
    "slot": """
      SELECT rid, 'LC' || CASE WHEN adspacetype > 9 THEN '' ELSE '0' END
                  || CAST(adspacetype AS VARCHAR) AS tag FROM base WHERE adspacetype IS NOT NULL
      UNION ALL
      SELECT rid, 'LN' || adspacetypename FROM base WHERE coalesce(adspacetypename, '') <> ''""",
    "app": """
      SELECT rid, 'APP' || CASE WHEN coalesce(base.appname, '') <> '' THEN base.appname
                                WHEN d.appid IS NOT NULL THEN d.appname ELSE '未知' END AS tag
      FROM base LEFT JOIN dict d ON base.appid = d.appid""",
    "channel": """
      SELECT rid, 'CN' || CAST(adplatformproviderid AS VARCHAR) AS tag FROM base
      WHERE adplatformproviderid IS NOT NULL""",
    "os": """
      SELECT rid, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002'
                              WHEN 3 THEN 'D00010003' ELSE 'D00010004' END AS tag FROM base""",
    "network": """
      SELECT rid, CASE networkmannername WHEN 'WIFI' THEN 'D00020001 ' WHEN '4G' THEN 'D00020002'
                  WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004'
                  ELSE 'D00020005' END AS tag FROM base""",
    "carrier": """
      SELECT rid, CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
                  WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END AS tag FROM base""",
    "keyword": r"""
      SELECT DISTINCT rid, 'K' || tok AS tag FROM (
        SELECT rid, unnest(string_split(coalesce(keywords, ''), '|')) AS tok FROM base) k
      WHERE length(regexp_replace(tok, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) BETWEEN 3 AND 8
        AND tok NOT IN (SELECT word FROM stop_word_lines)""",
    "region": """
      SELECT rid, 'ZP' || provincename AS tag FROM base WHERE coalesce(provincename, '') <> ''
      UNION ALL
      SELECT rid, 'ZL' || cityname FROM base WHERE coalesce(cityname, '') <> ''""",
    "district": """
      SELECT rid, 'SN' || g.business AS tag FROM base
      JOIN districts g ON base.lat = g.lat AND base.longitude = g.longitude
      WHERE g.business <> ''""",
}


def _tag_rows_sql(families: list[str]) -> str:
    body = "\n      UNION ALL".join(_FAMILY_SQL[f] for f in families)
    return f"""
base AS (SELECT row_number() OVER () AS rid, *, {USER_KEY_SQL} AS uk FROM ad_events),
dict AS ({APP_DICTIONARY_ENTRIES_SQL}),
districts AS ({BUSINESS_DISTRICTS_SQL}),
tags AS ({body})"""


def _tag_count_sql(family: str) -> str:
    return (f"WITH {_tag_rows_sql([family])}\n"
            "SELECT tag, CAST(count(*) AS BIGINT) AS events FROM tags GROUP BY tag")


SLOT_TAG_COUNTS_SQL = _tag_count_sql("slot")
APP_TAG_COUNTS_SQL = _tag_count_sql("app")
CHANNEL_TAG_COUNTS_SQL = _tag_count_sql("channel")
OS_TAG_COUNTS_SQL = _tag_count_sql("os")
NETWORK_TAG_COUNTS_SQL = _tag_count_sql("network")
CARRIER_TAG_COUNTS_SQL = _tag_count_sql("carrier")
KEYWORD_TAG_COUNTS_SQL = _tag_count_sql("keyword")
REGION_TAG_COUNTS_SQL = _tag_count_sql("region")
DISTRICT_TAG_COUNTS_SQL = _tag_count_sql("district")

EVENT_TAGS_SQL = f"""
WITH {_tag_rows_sql(T.FAMILIES)}
SELECT base.sessionid, tags.tag, CAST(1 AS BIGINT) AS weight FROM tags JOIN base USING (rid)
"""

USER_TAG_PROFILES_SQL = f"""
WITH {_tag_rows_sql(T.FAMILIES)}
SELECT base.uk AS user_key, tags.tag, CAST(count(*) AS BIGINT) AS weight
FROM tags JOIN base USING (rid) WHERE base.uk IS NOT NULL GROUP BY 1, 2
"""

USER_TAG_PROFILE_MAPS_SQL = f"""
WITH p AS ({USER_TAG_PROFILES_SQL})
SELECT user_key, map_from_entries(list(struct_pack(k := tag, v := weight))) AS tags
FROM p GROUP BY user_key
"""

AUDIENCE_SIZES_SQL = f"""
WITH {_tag_rows_sql(T.FAMILIES)}
SELECT tags.tag, CAST(count(DISTINCT base.uk) AS BIGINT) AS users
FROM tags JOIN base USING (rid) WHERE base.uk IS NOT NULL GROUP BY 1
"""

# The audience asked for by the registered audience job: Android users on China Mobile.
DEFAULT_AUDIENCE = ["D00010001", "D00030001"]

AUDIENCE_MEMBERS_SQL = f"""
WITH {_tag_rows_sql(T.FAMILIES)}
SELECT base.uk AS user_key FROM tags JOIN base USING (rid)
WHERE base.uk IS NOT NULL AND tags.tag IN ({", ".join(f"'{t}'" for t in DEFAULT_AUDIENCE)})
GROUP BY 1 HAVING count(DISTINCT tags.tag) = {len(DEFAULT_AUDIENCE)}
"""

TOP_KEYWORDS_SQL = f"""
WITH {_tag_rows_sql(["keyword"])},
c AS (SELECT substr(tag, 2) AS keyword, CAST(count(*) AS BIGINT) AS events FROM tags GROUP BY 1)
SELECT keyword, events, CAST(row_number() OVER (ORDER BY events DESC, keyword) AS INTEGER) AS rank
FROM c ORDER BY rank LIMIT 20
"""

LINKED_USER_PROFILES_SQL = f"""
WITH RECURSIVE {_tag_rows_sql(T.FAMILIES)},
r AS (SELECT rid, {DEVICE_IDS_SQL} AS ids FROM base),
u AS (SELECT DISTINCT rid, unnest(ids) AS x FROM r),
e AS (SELECT DISTINCT a.x AS a, b.x AS b FROM u a JOIN u b ON a.rid = b.rid),
reach(node, lab) AS (
  SELECT DISTINCT x, x FROM u
  UNION
  SELECT e.b, reach.lab FROM reach JOIN e ON reach.node = e.a),
grp AS (SELECT node, min(lab) AS group_id FROM reach GROUP BY 1)
SELECT grp.group_id, tags.tag, CAST(count(*) AS BIGINT) AS weight
FROM tags JOIN base USING (rid) JOIN grp ON grp.node = base.uk
GROUP BY 1, 2
"""


# --- Jobs ----------------------------------------------------------------------------
def _lookups(spark: SparkSession, folder: str):
    return (inputs.dictionary(spark, folder), inputs.districts(spark, folder),
            inputs.stop_words(spark, folder))


def _family_counts(family: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        d, g, s = _lookups(spark, folder)
        return TG.tag_counts(inputs.events(spark, folder), family, d, g, s)
    job.__name__ = f"{family}_tag_counts"
    job.__doc__ = f"Events per {family} tag (``tag``, ``events``)."
    return job


ad_slot_tag_counts = _family_counts("slot")
app_tag_counts = _family_counts("app")
channel_tag_counts = _family_counts("channel")
os_tag_counts = _family_counts("os")
network_tag_counts = _family_counts("network")
carrier_tag_counts = _family_counts("carrier")
keyword_tag_counts = _family_counts("keyword")
region_tag_counts = _family_counts("region")
district_tag_counts = _family_counts("district")


def event_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every (event, tag) pair in one scan of the log."""
    d, g, s = _lookups(spark, folder)
    return TG.event_tags(inputs.events(spark, folder), d, g, s)


def user_tag_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Tag weights per user key: the long profile table."""
    d, g, s = _lookups(spark, folder)
    return TG.user_profiles(inputs.events(spark, folder), d, g, s)


def user_tag_profile_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles nested as one tag -> weight map per user key."""
    return TG.profile_maps(user_tag_profiles(spark, folder))


def audience_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return TG.audience_sizes(user_tag_profiles(spark, folder))


def audience_members(spark: SparkSession, folder: str,
                     tags: list[str] | None = None) -> DataFrame:
    """User keys carrying every tag of ``tags`` (by default Android users on China
    Mobile)."""
    return TG.audience_members(user_tag_profiles(spark, folder), tags or DEFAULT_AUDIENCE)


def _keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    d, g, s = _lookups(spark, folder)
    counts = TG.tag_counts(inputs.events(spark, folder), "keyword", d, g, s)
    return counts.select(F.substring("tag", 2, 1 << 30).alias("keyword"), "events")


def top_keywords(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` keywords carried by most events, after length and stop-word filters."""
    return top_by_count(_keyword_counts(spark, folder), "keyword", "events", k)


#: Groups of tasks whose keyword sketches merge first.
SKETCH_GROUPS = 64


def approx_top_keywords(spark: SparkSession, folder: str, k: int = 20,
                        tracked: int = 100_000) -> DataFrame:
    """Estimated ``k`` most frequent keywords from a frequent-items sketch.

    Each task builds a sketch of at most ``tracked`` items over its events' kept
    keywords (it starts small and grows only as needed). The sketches merge within
    ``SKETCH_GROUPS`` groups of tasks and then into one, so no task reads a sketch of
    every other, and memory stays bounded however many distinct keywords there are. A count's
    error is at most a few times ``total / tracked``, so ``tracked`` is set well above
    the number of keywords whose counts must be estimated to a few percent. Stop words
    are removed before sketching."""
    events = inputs.events(spark, folder)
    tokens = events.select(F.explode(T.keyword_tokens()).alias("keyword"))
    kept = tokens.join(inputs.stop_words(spark, folder).withColumnRenamed("word", "keyword"),
                       "keyword", "left_anti")
    merged = (kept.withColumn("part", F.spark_partition_id() % SKETCH_GROUPS).groupBy("part")
              .agg(F.expr(f"approx_top_k_accumulate(keyword, {int(tracked)})").alias("sketch"))
              .agg(F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch")))
    top = merged.select(F.expr(f"approx_top_k_estimate(sketch, {int(k)})").alias("top"))
    return (top.select(F.inline("top"))
            .select(F.col("item").alias("keyword"), F.col("count").cast("double")
                    .alias("events_estimate")))


def linked_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Tag weights per linked identity: profiles by user key, re-keyed to the group of
    ids that appear together (one device's ids share one profile).

    Every id of an event is in the same group, so an event's group is its user key's
    group; the profile is therefore aggregated by user key first and only the
    aggregate is joined to the id groups and summed again."""
    events = inputs.events(spark, folder)
    d, g, s = _lookups(spark, folder)
    profiles = TG.user_profiles(events, d, g, s)
    groups = ID.device_id_groups(events).withColumnRenamed("device_id", "user_key")
    return (profiles.join(groups, "user_key")
            .groupBy("group_id", "tag").agg(F.sum("weight").cast("long").alias("weight")))


def _weighted(tag: Column, weight: Column) -> Column:
    return F.array_compact(F.array(F.when(tag.isNotNull(), F.struct(
        tag.alias("tag"), weight.cast("long").alias("weight")))))


def example_taggers() -> dict[str, Column]:
    """Two custom tag families built from log columns: the part of day of the event
    (``TDnight``/``TDmorning``/``TDafternoon``/``TDevening``, weight 1) and the device type
    (``DT<code>``, weight 2, as a stronger signal)."""
    hour = F.hour(event_time())
    daypart = (F.when(hour < 6, "night").when(hour < 12, "morning").when(hour < 18, "afternoon")
               .when(hour.isNotNull(), "evening"))
    return {
        "daypart": _weighted(F.concat(F.lit("TD"), daypart), F.lit(1)),
        "device_type": _weighted(F.concat(F.lit("DT"), F.col("devicetype").cast("string")),
                                 F.lit(2)),
    }


def custom_tag_profiles(spark: SparkSession, folder: str,
                        taggers: dict[str, Column] | None = None) -> DataFrame:
    """User profiles with user-supplied tag families added to the built-in ones, in the
    same single scan and aggregation as the built-in profile."""
    d, g, s = _lookups(spark, folder)
    return TG.user_profiles(inputs.events(spark, folder), d, g, s,
                            extra=taggers or example_taggers())
