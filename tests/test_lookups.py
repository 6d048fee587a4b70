"""App dictionary parsing, directory upsert and stop words on hand-made lines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bidscope.operators import lookups as L


def test_dictionary_rules(spark):
    lines = spark.createDataFrame(
        [(1, "a1:One"), (2, "no separator"), (3, "a2:Two:ignored"), (4, " a1:Spaced"),
         (5, "a1:One again "), (6, "a3:"), (7, ""), (8, "#comment"), (9, "a2:Second")],
        "line_no long, line string")
    got = {r.appid: (r.appname, r.line_no) for r in L.parse_app_dictionary(lines).collect()}
    assert got == {"a1": ("One again ", 5), " a1": ("Spaced", 4), "a2": ("Second", 9), "a3": ("", 6)}


def test_publish_is_an_idempotent_upsert(spark):
    current = spark.createDataFrame([("a1", "Old"), ("a9", "Kept")], "appid string, appname string")
    lines = spark.createDataFrame([(1, "a1:New"), (2, "a2:"), (3, "a2:Later")], "line_no long, line string")
    entries = L.parse_app_dictionary(lines)
    once = L.publish_app_dictionary(current, entries)
    twice = L.publish_app_dictionary(once, entries)
    expected = {("a1", "New"), ("a2", "Later"), ("a9", "Kept")}
    assert set(map(tuple, once.collect())) == expected
    assert set(map(tuple, twice.collect())) == expected


def test_stop_words_are_exact(spark):
    words = spark.createDataFrame([("ab",), ("ab ",), ("AB",), ("ab",), ("",)], "word string")
    assert sorted(r.word for r in L.stop_word_set(words).collect()) == ["", "AB", "ab", "ab "]


def test_app_funnel_names(spark):
    events = spark.createDataFrame(
        [(1, 1, "a1", ""), (1, 3, "a2", ""), (1, 2, "a3", "Given"), (1, 1, "a4", ""), (2, 1, "", "x")],
        "requestmode int, processnode int, appid string, appname string")
    dictionary = spark.createDataFrame([("a1", "One"), ("a4", "")], "appid string, appname string")
    got = {r.appname: (r.raw_requests, r.valid_requests, r.ad_requests)
           for r in L.app_funnel_from_dictionary(events, dictionary).collect()}
    assert got == {"One": (1, 0, 0), "不明确": (1, 1, 1), "Given": (1, 1, 0), "": (1, 0, 0)}
    store = {r.appname: r.raw_requests for r in L.app_funnel_from_store(events, dictionary).collect()}
    assert store == {"One": 1, None: 1, "Given": 1, "": 1}


def test_text_dictionary_last_line_wins_in_file_order(spark, scratch):
    from bidscope.sources.readers import read_app_dictionary, read_stop_words
    folder = f"{scratch}/dict"
    os.makedirs(folder)
    # made-up dictionary files; b.txt sorts after a.txt, so its lines come later
    with open(f"{folder}/a.txt", "w", encoding="utf-8") as fh:
        fh.write("app1:First\napp2:Two\nno colon\napp1:Second:extra\n")
    with open(f"{folder}/b.txt", "w", encoding="utf-8") as fh:
        fh.write("app2:Later\n app1:spaced\n")
    got = {r.appid: r.appname for r in read_app_dictionary(spark, folder).collect()}
    assert got == {"app1": "Second", "app2": "Later", " app1": "spaced"}
    with open(f"{scratch}/stop.txt", "w", encoding="utf-8") as fh:
        fh.write("ab\nab \nAB\nab\n")
    assert sorted(r.word for r in read_stop_words(spark, f"{scratch}/stop.txt").collect()) == ["AB", "ab", "ab "]


def test_app_funnel_under_first_match_rules(spark):
    events = spark.createDataFrame([("a", "App", 1, 1), ("a", "App", 1, 3), ("a", "App", 2, 3)],
                                   "appid string, appname string, requestmode int, processnode int")
    for name in ("iseffective", "isbilling", "isbid", "iswin", "adorderid",
                 "adplatformproviderid"):
        events = events.withColumn(name, F.lit(0))
    for name in ("winprice", "adpayment"):
        events = events.withColumn(name, F.lit(0.0))
    names = spark.createDataFrame([], "appid string, appname string")
    funnel = lambda **kw: [tuple(r) for r in L.app_funnel_from_dictionary(events, names, **kw).collect()]
    assert funnel() == [("App", 2, 1, 1)]
    assert funnel(rules="first_match") == [("App", 2, 0, 0)]
