"""Event tags, tag counts and user profiles.

Two execution paths share the tag rules of ``functions.tags``:

* ``event_tags`` lists every (event, tag) row. It joins each event to the app
  dictionary and the district table (broadcast when proven small, else a salted
  shuffle join that spreads hot keys), then expands all tag families in one scan.
* ``tag_weights`` sums tag weights per group (all events, a user key, ...). When the
  dictionary and district table are proven small it broadcasts them and tags events in
  one pass before a single aggregation. Otherwise it first aggregates each event's tags
  *and its lookup keys* (app id, coordinate) per group and joins only that much smaller
  aggregate to the lookups, so no per-event row is shuffled for a join. Stop words are
  removed after aggregation, which is exact because a stop word only ever removes whole
  rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions import tags as T
from bidscope.functions.text import non_empty
from bidscope.operators.identity import identified_events
from bidscope.operators.joins import BROADCAST_ROW_LIMIT, all_have_at_most, salted_left_join


def _item(kind: str, a: Column, b: Column | None = None, w: Column | None = None) -> Column:
    b = F.lit(None).cast("string") if b is None else b
    w = F.lit(1).cast("long") if w is None else w.cast("long")
    return F.struct(F.lit(kind).alias("_kind"), a.alias("_a"), b.alias("_b"), w.alias("_w"))


def _as_weighted(tagger: Column) -> Column:
    """A custom tagger's items as ``struct<tag: string, weight: bigint>``."""
    return F.transform(tagger, lambda t: F.struct(
        t.getField("tag").cast("string").alias("tag"),
        t.getField("weight").cast("long").alias("weight")))


#: Stands before the tags of custom taggers while stop words are removed.
_CUSTOM = "\0"


def _marked(extra: Mapping[str, Column] | None) -> dict[str, Column]:
    """Custom taggers whose tags cannot be taken for keywords."""
    return {name: F.transform(_as_weighted(column), lambda t: F.struct(
        F.concat(F.lit(_CUSTOM), t.getField("tag")).alias("tag"), t.getField("weight").alias("weight")))
        for name, column in (extra or {}).items()}


def _unmarked(rows: DataFrame) -> DataFrame:
    tag = F.col("tag")
    return rows.withColumn("tag", F.when(tag.startswith(_CUSTOM), F.substr(tag, F.lit(2))).otherwise(tag))


def _direct_arrays(families: Iterable[str]) -> list[Column]:
    rules = {"slot": T.slot_tags, "channel": T.channel_tags, "os": T.os_tags,
             "network": T.network_tags, "carrier": T.carrier_tags, "region": T.region_tags,
             "keyword": T.keyword_tags}
    return [rules[f]() for f in families if f in rules]


def tag_items(families: Iterable[str], extra: Mapping[str, Column] | None = None) -> Column:
    """Per event: an array of (kind, a, b, weight) items. Kind T is a finished tag in
    ``a``; kind A asks for the dictionary name of app id ``a``; kind G asks for the
    district of coordinate (``a``, ``b``). Built-in tags weigh 1; ``extra`` taggers
    bring their own weights."""
    families = list(families)
    items = [F.transform(column, lambda t: _item("T", t.getField("tag"), w=t.getField("weight")))
             for column in (extra or {}).values()]
    direct = _direct_arrays(families)
    if direct:
        items.append(F.transform(F.concat(*direct), lambda t: _item("T", t)))
    extra = []
    if "app" in families:
        extra.append(F.when(non_empty("appname"),
                            _item("T", F.concat(F.lit("APP"), F.col("appname"))))
                     .otherwise(_item("A", F.coalesce(F.col("appid"), F.lit("")))))
    if "district" in families:
        extra.append(F.when(F.col("lat").isNotNull() & F.col("longitude").isNotNull(),
                            _item("G", F.col("lat"), F.col("longitude"))))
    if extra:
        items.append(F.array_compact(F.array(*extra)))
    return F.concat(*items) if len(items) > 1 else items[0]


def drop_stop_words(rows: DataFrame, stop: DataFrame | None, tag: str = "tag") -> DataFrame:
    """Remove keyword tags whose word is a stop word (exact match). The join strategy is
    left to Spark: the planner broadcasts the stop list when its estimated size is under
    the broadcast threshold and shuffles both sides otherwise."""
    if stop is None:
        return rows
    stop_tags = stop.select(F.concat(F.lit("K"), F.col("word")).alias(tag)).distinct()
    return rows.join(stop_tags, tag, "left_anti").select(*rows.columns)


def _with_lookups(events: DataFrame, families: list[str], dictionary: DataFrame | None,
                  districts: DataFrame | None, small: bool) -> DataFrame:
    """Events joined to the app dictionary (``_dict_name``, ``_hit``) and the district
    table (``_business``) as far as ``families`` need them. With ``small`` the lookups
    are broadcast (their size was checked). Otherwise the joins shuffle, salted so that
    a hot app id or a hot coordinate (blank coordinates are common) is spread over many
    tasks."""
    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if small:
            return left.join(F.broadcast(right), on, "left")
        return salted_left_join(left, right, on, F.concat_ws("|", "sessionid", "requestdate"))

    if "app" in families:
        # A missing app id counts as empty.
        events = join(events.withColumn("_app", F.coalesce("appid", F.lit(""))), dictionary.select(
            F.col("appid").alias("_app"), F.col("appname").alias("_dict_name"), F.lit(True).alias("_hit")), ["_app"])
    if "district" in families:
        events = join(events, districts.select(
            "lat", "longitude", F.col("business").alias("_business")), ["lat", "longitude"])
    return events


def event_tag_array(families: Iterable[str]) -> Column:
    """All tags of one event (after ``_with_lookups``) as an array of texts."""
    families = list(families)
    arrays = _direct_arrays(families)
    if "app" in families:
        arrays.append(F.array(T.app_tag(F.col("_dict_name"),
                                        F.coalesce(F.col("_hit"), F.lit(False)))))
    if "district" in families:
        arrays.append(F.array_compact(F.array(T.district_tag(F.col("_business")))))
    return F.concat(*arrays) if len(arrays) > 1 else arrays[0]


def _lookups_are_small(families: list[str], dictionary: DataFrame | None,
                       districts: DataFrame | None, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    needed = [t for f, t in (("app", dictionary), ("district", districts)) if f in families]
    return all_have_at_most(needed, limit)


def tag_weights(events: DataFrame, keys: list[Column], families: Iterable[str] = T.FAMILIES,
                dictionary: DataFrame | None = None, districts: DataFrame | None = None,
                stop: DataFrame | None = None,
                max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
                extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Sum of tag weights per group of ``keys``: for built-in tags the number of events
    carrying the tag, for ``extra`` taggers (Columns of ``array<struct<tag, weight>>``)
    the sum of the weights they give.

    When the lookup tables are proven small they are broadcast and every event is tagged
    in one pass before a single aggregation. Otherwise the events' tags and lookup keys
    are aggregated first and only that aggregate is joined to the lookups, so no
    per-event row is shuffled for a join. Stop words are removed after aggregation in
    both cases, from keyword tags only. Returns the key columns, ``tag`` and ``weight``
    (bigint)."""
    families = list(families)
    if extra:
        marked = _unmarked(_weights_by_tagger(events, keys, families, dictionary, districts, stop,
                                                 max_broadcast_rows, _marked(extra)))
        names = [c for c in marked.columns if c != "weight"]
        return marked.groupBy(*names).agg(F.sum("weight").cast("long").alias("weight"))
    return _weights_by_tagger(events, keys, families, dictionary, districts, stop, max_broadcast_rows, None)


def _weights_by_tagger(events: DataFrame, keys: list[Column], families: list[str],
                          dictionary: DataFrame | None, districts: DataFrame | None,
                          stop: DataFrame | None, max_broadcast_rows: int,
                          extra: Mapping[str, Column] | None) -> DataFrame:
    """``tag_weights`` with the tags of ``extra`` still marked as custom."""
    if _lookups_are_small(families, dictionary, districts, max_broadcast_rows):
        tagged = _with_lookups(events, families, dictionary, districts, small=True)
        weighted = F.transform(event_tag_array(families), lambda t: F.struct(
            t.alias("tag"), F.lit(1).cast("long").alias("weight")))
        for column in (extra or {}).values():
            weighted = F.concat(weighted, _as_weighted(column))
        rows = tagged.select(*keys, F.inline(weighted)).where(F.col("tag").isNotNull())
        key_names = [c for c in rows.columns if c not in ("tag", "weight")]
        counted = rows.groupBy(*key_names, "tag").agg(F.sum("weight").cast("long").alias("weight"))
        if "keyword" in families:
            counted = drop_stop_words(counted, stop)
        return counted
    return _weights_after_aggregation(events, keys, families, dictionary, districts, stop, extra)


def _weights_after_aggregation(events: DataFrame, keys: list[Column], families: list[str],
                               dictionary: DataFrame | None, districts: DataFrame | None,
                               stop: DataFrame | None,
                               extra: Mapping[str, Column] | None = None) -> DataFrame:
    rows = events.select(*keys, F.inline(tag_items(families, extra)))
    key_names = [c for c in rows.columns if c not in ("_kind", "_a", "_b", "_w")]
    agg = rows.groupBy(*key_names, "_kind", "_a", "_b").agg(F.sum("_w").alias("_n"))
    kind = F.col("_kind")
    tag = F.when(kind == "T", F.col("_a"))
    if "app" in families:
        lk = dictionary.select(F.col("appid").alias("_da"), F.col("appname").alias("_dict_name"),
                               F.lit(True).alias("_hit"))
        agg = agg.join(lk, (kind == "A") & (F.col("_a") == F.col("_da")), "left")
        name = F.when(F.col("_hit"), F.coalesce(F.col("_dict_name"), F.lit(""))) \
            .otherwise(F.lit(T.APP_UNKNOWN))
        tag = tag.when(kind == "A", F.concat(F.lit("APP"), name))
    if "district" in families:
        lk = districts.select(F.col("lat").alias("_glat"), F.col("longitude").alias("_glon"),
                              F.col("business").alias("_business"))
        agg = agg.join(lk, (kind == "G") & (F.col("_a") == F.col("_glat"))
                       & (F.col("_b") == F.col("_glon")), "left")
        tag = tag.when(kind == "G", T.district_tag(F.col("_business")))
    tagged = agg.select(*key_names, tag.alias("tag"), "_n").where(F.col("tag").isNotNull())
    if "keyword" in families:
        tagged = drop_stop_words(tagged, stop)
    return tagged.groupBy(*key_names, "tag").agg(F.sum("_n").cast("long").alias("weight"))


def tag_counts(events: DataFrame, family: str, dictionary: DataFrame | None = None,
               districts: DataFrame | None = None, stop: DataFrame | None = None) -> DataFrame:
    """Events per tag of one family (``tag``, ``events``)."""
    w = tag_weights(events, [], [family], dictionary, districts, stop)
    return w.select("tag", F.col("weight").alias("events"))


def user_profiles(events: DataFrame, dictionary: DataFrame, districts: DataFrame,
                  stop: DataFrame, families: Iterable[str] = T.FAMILIES,
                  max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
                  extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Weighted tag profile per user key: one row per (user_key, tag) with the number
    of the user's events carrying the tag (plus the weights of any ``extra`` taggers).
    Only events with an id take part."""
    ident = identified_events(events)
    return tag_weights(ident, [F.col("user_key")], families, dictionary, districts, stop,
                       max_broadcast_rows, extra)


def profile_maps(profiles: DataFrame) -> DataFrame:
    """Profiles nested as one row per user with a tag -> weight map. A user's list is
    bounded by the number of distinct tags, not by the user's event count."""
    return profiles.groupBy("user_key").agg(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct("tag", "weight")))).alias("tags"))


def audience_sizes(profiles: DataFrame) -> DataFrame:
    """Distinct users carrying each tag. Profile rows are unique per (user, tag), so
    this is a plain count."""
    return profiles.groupBy("tag").agg(F.count(F.lit(1)).alias("users"))


def audience_members(profiles: DataFrame, tags: list[str]) -> DataFrame:
    """User keys whose profile holds every listed tag."""
    wanted = sorted(set(tags))
    if not wanted:
        raise ValueError("audience needs at least one tag")
    return (profiles.where(F.col("tag").isin(wanted))
            .groupBy("user_key").agg(F.count(F.lit(1)).alias("_hits"))
            .where(F.col("_hits") == len(wanted)).select("user_key"))


def event_tags(events: DataFrame, dictionary: DataFrame | None, districts: DataFrame | None,
               stop: DataFrame | None, extra: Mapping[str, Column] | None = None,
               max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
               families: Iterable[str] = T.FAMILIES) -> DataFrame:
    """Every (event, tag) pair in one scan: ``sessionid``, ``tag``, ``weight`` (1, or
    the weight a custom tagger gives). Rows compare as a multiset; repeated events
    repeat their tags. The lookups are broadcast when proven small. ``families``
    restricts the output to some tag families (then only their lookups are needed)."""
    families = list(families)
    extra = _marked(extra)
    small = _lookups_are_small(families, dictionary, districts, max_broadcast_rows)
    joined = _with_lookups(events, families, dictionary, districts, small)
    weighted = F.transform(event_tag_array(families), lambda t: F.struct(
        t.alias("tag"), F.lit(1).cast("long").alias("weight")))
    for column in (extra or {}).values():
        weighted = F.concat(weighted, _as_weighted(column))
    rows = joined.select("sessionid", F.inline(weighted)).where(F.col("tag").isNotNull())
    rows = drop_stop_words(rows, stop) if "keyword" in families else rows
    return _unmarked(rows) if extra else rows


def custom_tag_weights(events: DataFrame, keys: list[Column],
                       taggers: Mapping[str, Column]) -> DataFrame:
    """Weights of user-defined tag families per group. A tagger is a Column of type
    ``array<struct<tag: string, weight: bigint>>`` evaluated per event."""
    items = F.concat(*taggers.values()) if len(taggers) > 1 else next(iter(taggers.values()))
    rows = events.select(*keys, F.inline(items))
    key_names = [c for c in rows.columns if c not in ("tag", "weight")]
    return (rows.where(F.col("tag").isNotNull())
            .groupBy(*key_names, "tag").agg(F.sum("weight").cast("long").alias("weight")))
