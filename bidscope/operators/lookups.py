"""App dictionary, published app directory and stop words.

The dictionary file holds ``appid:appname`` lines. A line without a colon is skipped;
the key is the text before the first colon and the name the text up to the next colon,
with no trimming; for a repeated key the last line (highest ``line_no``) wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import non_empty
from bidscope.operators.joins import lookup_join

UNCLEAR_APP = "不明确"  # group name when an app has no name in the log or dictionary


def parse_app_dictionary(lines: DataFrame) -> DataFrame:
    """One row per app id: ``appid``, ``appname`` and the winning ``line_no``.

    ``lines`` has ``line_no`` (any orderable type, unique) and ``line``. The winner is
    picked with ``max(struct(line_no, name))``, a plain aggregate that combines in each
    task before the shuffle."""
    parts = F.split(F.col("line"), ":", -1)
    entries = (lines.where(F.col("line").contains(":"))
               .select(F.get(parts, 0).alias("appid"), F.get(parts, 1).alias("appname"),
                       "line_no"))
    return (entries.groupBy("appid")
            .agg(F.max(F.struct("line_no", "appname")).alias("w"))
            .select("appid", F.col("w.appname").alias("appname"), F.col("w.line_no").alias("line_no")))


def stop_word_set(words: DataFrame) -> DataFrame:
    """Distinct exact stop words (no trimming or case folding)."""
    return words.select("word").distinct()


def publish_app_dictionary(current: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert parsed dictionary ``entries`` into the ``current`` directory: every entry
    key takes its winning name (even empty); other keys keep their current name."""
    updates = entries.select("appid", "appname")
    kept = current.select("appid", "appname").join(updates.select("appid"), "appid", "left_anti")
    return updates.unionByName(kept)


def events_with_app_id(events: DataFrame) -> DataFrame:
    """Events whose app id is non-empty (the app reports skip the others)."""
    return events.where(F.col("appid") != "")


def fill_app_name(df: DataFrame, apps: DataFrame, default) -> DataFrame:
    """Replaces an empty or null ``appname`` by the lookup's name for ``appid`` (even an
    empty one); ids the lookup lacks get ``default`` (a Column or text). ``apps`` is
    unique on ``appid`` and is broadcast only when proven small."""
    default = default if isinstance(default, Column) else F.lit(default).cast("string")
    lk = apps.select("appid", F.col("appname").alias("_dict_name"), F.lit(True).alias("_hit"))
    named = lookup_join(df, lk, "appid", "left")
    name = (F.when(non_empty("appname"), F.col("appname"))
            .when(F.col("_hit"), F.col("_dict_name"))
            .otherwise(default))
    return named.withColumn("appname", name).drop("_dict_name", "_hit").select(*df.columns)


def app_funnel(events: DataFrame, lookup: DataFrame, miss_name, rules: str = "standard") -> DataFrame:
    """Request funnel per app name for events with an app id.

    Events are first aggregated per (appname, appid), so the name lookup and the final
    regrouping only see one row per distinct pair, never one per event."""
    from bidscope.operators.reports import request_funnel

    pre = request_funnel(events_with_app_id(events), ["appname", "appid"], rules)
    sums = [F.sum(c).cast("long").alias(c) for c in ("raw_requests", "valid_requests", "ad_requests")]
    return fill_app_name(pre, lookup, miss_name).groupBy("appname").agg(*sums)


def app_funnel_from_dictionary(events: DataFrame, dictionary: DataFrame,
                               rules: str = "standard") -> DataFrame:
    """Funnel per app name, filling empty names from the parsed dictionary file;
    apps it lacks group under 不明确."""
    return app_funnel(events, dictionary, UNCLEAR_APP, rules)


def app_funnel_from_store(events: DataFrame, directory: DataFrame,
                          rules: str = "standard") -> DataFrame:
    """Funnel per app name, filling empty names from the published directory; all
    misses form one null group."""
    return app_funnel(events, directory, None, rules)


def unknown_app_ids(events: DataFrame, directory: DataFrame) -> DataFrame:
    """App ids in the log that the directory lacks, with their event counts and how
    many of those events have no app name. Counts are taken before the anti join."""
    counts = (events_with_app_id(events)
              .groupBy("appid")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_if(~non_empty("appname")).alias("nameless_events")))
    return counts.join(directory.select("appid"), "appid", "left_anti")


def app_name_conflicts(events: DataFrame, directory: DataFrame) -> DataFrame:
    """Per app id known to the directory: logged non-empty names that differ from the
    directory name, as event and name counts."""
    named = (events.where(non_empty("appname"))
             .groupBy("appid", "appname").agg(F.count(F.lit(1)).alias("events")))
    lk = directory.select("appid", F.col("appname").alias("directory_name"))
    return (named.join(lk, "appid")
            .where(F.col("appname") != F.col("directory_name"))
            .groupBy("appid", "directory_name")
            .agg(F.sum("events").cast("long").alias("conflicting_events"),
                 F.count(F.lit(1)).alias("conflicting_names")))
