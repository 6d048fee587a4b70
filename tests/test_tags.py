"""Tag rules on hand-made events, including odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidscope.functions import tags as T
from bidscope.operators import tagging as TG


def _one_column(spark, expr, values, type_):
    df = spark.createDataFrame([(v,) for v in values], f"c {type_}")
    return df, [r.t for r in df.select(expr.alias("t")).collect()]


def test_slot_codes(spark):
    df = spark.createDataFrame([(9, ""), (10, "slot1"), (123, None), (-1, " "), (0, "x"), (None, "y")],
                               "adspacetype int, adspacetypename string")
    got = [r.t for r in df.select(T.slot_tags().alias("t")).collect()]
    assert got == [["LC09"], ["LC10", "LNslot1"], ["LC123"], ["LC0-1", "LN "], ["LC00", "LNx"], ["LNy"]]


def test_device_codes(spark):
    df = spark.createDataFrame(
        [(1, "WIFI", "移动"), (2, "Wifi", "移动 "), (3, "4G", "联通"), (7, "5G", "电信"), (None, None, None)],
        "client int, networkmannername string, ispname string")
    got = [(r.o, r.n, r.c) for r in df.select(T.os_tags()[0].alias("o"), T.network_tags()[0].alias("n"),
                                              T.carrier_tags()[0].alias("c")).collect()]
    assert got == [("D00010001", "D00020001 ", "D00030001"), ("D00010002", "D00020005", "D00030004"),
                   ("D00010003", "D00020002", "D00030002"), ("D00010004", "D00020005", "D00030003"),
                   ("D00010004", "D00020005", "D00030004")]


def test_keyword_tokens_count_utf16_units(spark):
    two_emoji, five_emoji = "🚀🌟", "🚀🌟🚀🌟🚀"
    df = spark.createDataFrame([(f"ab|abc|abc|eightchr|ninechars||{two_emoji}|{five_emoji}",), (None,)],
                               "keywords string")
    got = [r.t for r in df.select(T.keyword_tags().alias("t")).collect()]
    assert got == [["Kabc", "Keightchr", f"K{two_emoji}"], []]


def test_region_tags_skip_blanks(spark):
    df = spark.createDataFrame([("", None), ("P", "P"), (" ", "c")], "provincename string, cityname string")
    got = [r.t for r in df.select(T.region_tags().alias("t")).collect()]
    assert got == [[], ["ZPP", "ZLP"], ["ZP ", "ZLc"]]


def test_tag_counts_with_lookups_and_stop_words(spark):
    # Made-up events, dictionary and districts for this test.
    events = spark.createDataFrame(
        [("s1", "A1", "", "abc|stop", "1.0", "2.0"),
         ("s2", "A1", "", "abc", "1.0", "2.0"),
         ("s3", "A2", "", "", "9.0", "9.0"),
         ("s4", "A3", "Named", "", None, "2.0"),
         ("s5", "A4", None, "", "", "")],
        "sessionid string, appid string, appname string, keywords string, lat string, longitude string")
    dictionary = spark.createDataFrame([("A1", "One", 3), ("A4", "", 9)], "appid string, appname string, line_no int")
    districts = spark.createDataFrame([("1.0", "2.0", "Mall,East"), ("9.0", "9.0", "")],
                                      "lat string, longitude string, business string")
    stop = spark.createDataFrame([("stop",)], "word string")
    apps = {r.tag: r.events for r in TG.tag_counts(events, "app", dictionary, districts, stop).collect()}
    assert apps == {"APPOne": 2, "APP未知": 1, "APPNamed": 1, "APP": 1}
    kws = {r.tag: r.events for r in TG.tag_counts(events, "keyword", dictionary, districts, stop).collect()}
    assert kws == {"Kabc": 2}
    sn = {r.tag: r.events for r in TG.tag_counts(events, "district", dictionary, districts, stop).collect()}
    assert sn == {"SNMall,East": 2}
    rows = TG.event_tags(
        events.withColumns({c: F.lit(None).cast(t) for c, t in [
            ("adspacetype", "int"), ("adspacetypename", "string"), ("adplatformproviderid", "int"),
            ("client", "int"), ("networkmannername", "string"), ("ispname", "string"),
            ("provincename", "string"), ("cityname", "string")]}),
        dictionary, districts, stop).collect()
    by_event = {}
    for r in rows:
        by_event.setdefault(r.sessionid, set()).add(r.tag)
    assert by_event["s1"] >= {"APPOne", "Kabc", "SNMall,East", "D00010004"}
    assert "Kstop" not in by_event["s1"]


def test_custom_tag_families(spark):
    events = spark.createDataFrame([("u1", 3), ("u1", 3), ("u2", None)], "user_key string, devicetype int")
    tagger = F.array(F.struct(F.concat(F.lit("DT"), F.col("devicetype").cast("string")).alias("tag"),
                              F.lit(2).cast("long").alias("weight")))
    got = {(r.user_key, r.tag): r.weight
           for r in TG.custom_tag_weights(events, [F.col("user_key")], {"dt": tagger}).collect()}
    assert got == {("u1", "DT3"): 4}


def test_audiences(spark):
    profiles = spark.createDataFrame([("u1", "A", 2), ("u1", "B", 1), ("u2", "A", 5), ("u3", "B", 1)],
                                     "user_key string, tag string, weight long")
    assert sorted(r.user_key for r in TG.audience_members(profiles, ["A", "B"]).collect()) == ["u1"]
    assert {r.tag: r.users for r in TG.audience_sizes(profiles).collect()} == {"A": 2, "B": 2}


def test_both_weight_paths_agree(spark, small):
    from bidscope.plans import inputs
    events = inputs.events(spark, small)
    d, g, s = inputs.dictionary(spark, small), inputs.districts(spark, small), inputs.stop_words(spark, small)
    broadcast_path = TG.user_profiles(events, d, g, s)
    aggregate_first = TG.user_profiles(events, d, g, s, max_broadcast_rows=0)
    assert sorted(map(tuple, broadcast_path.collect())) == sorted(map(tuple, aggregate_first.collect()))


def test_event_tags_broadcast_and_salted_paths_agree(spark, odd):
    from bidscope.plans import inputs
    events = inputs.events(spark, odd)
    d, g, s = inputs.dictionary(spark, odd), inputs.districts(spark, odd), inputs.stop_words(spark, odd)
    broadcast_path = TG.event_tags(events, d, g, s)
    salted = TG.event_tags(events, d, g, s, max_broadcast_rows=0)
    assert salted.count() == broadcast_path.count()
    assert salted.exceptAll(broadcast_path).count() == 0


def test_custom_families_join_the_profile_on_both_paths(spark, small):
    from bidscope.plans import inputs, profiles
    events = inputs.events(spark, small)
    d, g, s = inputs.dictionary(spark, small), inputs.districts(spark, small), inputs.stop_words(spark, small)
    taggers = profiles.example_taggers()
    builtin = TG.user_profiles(events, d, g, s)
    custom = TG.custom_tag_weights(TG.identified_events(events), [F.col("user_key")], taggers)
    expected = sorted(map(tuple, builtin.unionByName(custom).collect()))
    for limit in (TG.BROADCAST_ROW_LIMIT, 0):
        got = TG.user_profiles(events, d, g, s, max_broadcast_rows=limit, extra=taggers)
        assert sorted(map(tuple, got.collect())) == expected


def test_single_family_event_tags(spark, small):
    from bidscope.plans import inputs
    events = inputs.events(spark, small)
    d, g, s = inputs.dictionary(spark, small), inputs.districts(spark, small), inputs.stop_words(spark, small)
    all_tags = TG.event_tags(events, d, g, s)
    for family, prefix in [("os", "D0001"), ("keyword", "K"), ("district", "SN"), ("slot", "L")]:
        one = TG.event_tags(events, d if family == "app" else None, g if family == "district" else None,
                            s if family == "keyword" else None, families=[family])
        expected = all_tags.where(F.col("tag").startswith(prefix))
        assert one.count() == expected.count()
        assert one.exceptAll(expected).count() == 0


@pytest.mark.parametrize("limit", [0, 1000])
def test_missing_app_id_and_custom_tags(spark, limit):
    """A missing app id counts as empty, and stop words leave custom tags alone, however
    large the lookups are."""
    from bidscope.operators import tagging
    from pyspark.sql import functions as F
    events = spark.range(1).select(*(F.lit(None).cast("string").alias(f)
                                     for f in ("appid", "appname", "sessionid", "requestdate")),
                                   F.lit("ing|good").alias("keywords"))
    apps = spark.createDataFrame([("", "Nameless")], "appid string, appname string")
    stop = spark.createDataFrame([("ing",), ("good",)], "word string")
    custom = {"own": F.array(F.struct(F.lit("King").alias("tag"), F.lit(3).alias("weight")))}
    rows = tagging.tag_weights(events, [], ["app"], apps, None, stop, limit, custom).collect()
    assert sorted((r.tag, r.weight) for r in rows) == [("APPNameless", 1), ("King", 3)]
    tags = tagging.event_tags(events, apps, None, stop, custom, limit, ["app", "keyword"]).collect()
    assert {r.tag for r in tags} >= {"APPNameless", "King"}
    assert "Kgood" not in {r.tag for r in tags}
