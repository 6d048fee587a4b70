"""Behaviour, audience, location and ingest jobs on small made-up logs with known answers."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bidscope.operators import audiences as A
from bidscope.operators import behaviour as B
from bidscope.operators import geo as G
from bidscope.functions.identity import ID_COLUMNS
from bidscope.plans.raw import ingest_round_trip
from bidscope.session import new_run_folder
from bidscope.streaming import jobs

REQUEST, SHOWN, CLICK = 1, 2, 3


def log(spark, rows):
    """A log of ``(session, mode, time of 2026-10-01, imei, advertiser, creative, channel)``."""
    ids = ", ".join(f"{c} string" for c in ID_COLUMNS)
    measures = "adplatformproviderid int, requestmode int, processnode int, iseffective int, isbilling int, " \
               "isbid int, iswin int, adorderid int, winprice double, adpayment double"
    return spark.createDataFrame(
        [(s, t if t is None or " " in t else f"2026-10-01 {t}", a, c, *[i if n == "imei" else None for n in ID_COLUMNS],
          ch, m, 0, 1, 0, 0, 0, 0, 0.0, 0.0) for s, m, t, i, a, c, ch in rows],
        f"sessionid string, requestdate string, advertisersid int, adcreativeid int, {ids}, {measures}")


def clock(t):
    return t and t.strftime("%H:%M:%S")


def test_clicks_go_to_the_last_impression_before_them(spark):
    events = log(spark, [
        ("a", SHOWN, "10:00:00", "", 1, 1, 1), ("a", SHOWN, "10:05:00", "", None, 1, 1),
        ("a", SHOWN, "10:05:00", "", 7, None, 1), ("a", SHOWN, "10:05:00", "", 7, 9, 1),
        ("a", CLICK, "10:05:00", "", None, None, 1), ("a", CLICK, "10:04:59", "", None, None, 1),
        ("a", CLICK, "10:04:59", "", None, None, 1), ("a", SHOWN, "10:09:00", "", 2, 2, 1),
        ("b", CLICK, "11:00:00", "", 5, 5, 1), ("b", SHOWN, "11:00:01", "", 5, 5, 1),
        ("b", SHOWN, "2026/10/01 10:00:00", "", 5, 5, 1), ("c", CLICK, None, "", 5, 5, 1)])
    got = Counter((r.sessionid, clock(r.clicked_at), clock(r.shown_at), r.delay_seconds, r.advertisersid,
                   r.adcreativeid) for r in B.attribute_clicks(events).collect())
    assert got == {("a", "10:05:00", "10:05:00", 0, 7, 9): 1, ("a", "10:04:59", "10:00:00", 299, 1, 1): 2,
                   ("b", "11:00:00", None, None, None, None): 1, ("c", None, None, None, None, None): 1}


def test_a_visit_lasts_through_exactly_the_gap(spark):
    events = log(spark, [("s", mode, t, user, 1, 1, 1) for user, mode, t in (
        ("u", SHOWN, "10:30:00"), ("u", REQUEST, "10:00:00"), ("u", CLICK, "11:00:01"), ("u", CLICK, "11:00:01"),
        ("v", REQUEST, "10:30:00"), ("", REQUEST, "10:30:00"), ("v", REQUEST, "bad time"))])
    got = sorted((r.user_key, clock(r.started_at), r.duration_seconds, r.events, r.impressions, r.clicks)
                 for r in B.user_visits(events).collect())
    assert got == [("IM:U", "10:00:00", 1800, 2, 1, 0), ("IM:U", "11:00:01", 0, 2, 0, 2), ("IM:V", "10:30:00", 0, 1, 0, 0)]


def test_bursts_are_counted_across_blocks(spark):
    times = ["11:50:00", "11:55:00", "11:59:59", "12:00:00", "12:00:01", "12:05:00", "12:05:00"]
    events = log(spark, [("s", CLICK, t, "u", 1, 1, 1) for t in times])
    second = lambda t: sum(int(x) * y for x, y in zip(t.split(":"), (3600, 60, 1)))
    expected = {t: sum(0 <= second(t) - second(x) <= 600 for x in times) for t in times}
    got = {clock(r.clicked_at): (r.clicks, r.burst) for r in B.click_bursts(events).collect()}
    assert got == {t: (n, n >= 3) for t, n in expected.items()}


def test_frequencies_add_up_to_the_impressions(spark):
    seen = {(1, "a"): 3, (1, "b"): 1, (1, "c"): 1, (None, "a"): 2}
    events = log(spark, [("s", SHOWN, None, user, adv, 1, 1) for (adv, user), n in seen.items() for _ in range(n)])
    got = {(r.advertisersid, r.frequency): r.users for r in B.reach_frequency(events).collect()}
    assert got == {(1, 3): 1, (1, 1): 2, (None, 2): 1}


def test_channel_credits_match_a_case_worked_out_by_hand(spark):
    # Paths: 1-2-click, 1-none, 2-click, and one click before any impression.
    rows = [("a", SHOWN, "10:00:00", "", 1, 1, 1), ("a", SHOWN, "10:01:00", "", 1, 1, 2),
            ("a", CLICK, "10:02:00", "", 1, 1, 9), ("a", SHOWN, "10:03:00", "", 1, 1, 3),
            ("b", SHOWN, "10:00:00", "", 1, 1, 1), ("c", SHOWN, "10:00:00", "", 1, 1, 2),
            ("c", CLICK, "10:00:00", "", 1, 1, 2), ("d", CLICK, "09:00:00", "", 1, 1, 2), ("d", SHOWN, "10:00:00", "", 1, 1, 4)]
    # P = 2/3 * 1/2 + 1/3 = 2/3; without channel 1 it is 1/3, without channel 2 it is 0.
    expected = {1: (0.5, 2 / 3), 2: (1.0, 4 / 3)}
    for events in (log(spark, rows), log(spark, rows * 2)):
        got = {r.adplatformproviderid: (r.removal_effect, r.credit) for r in B.channel_credits(events).collect()}
        assert got.keys() == expected.keys()
        assert all(got[c] == pytest.approx(expected[c]) for c in expected)
    no_click = B.channel_credits(log(spark, [r for r in rows if r[1] == SHOWN])).collect()
    assert {tuple(r)[1:] for r in no_click} == {(0.0, 0.0)} and len(no_click) == 4
    assert B.channel_credits(log(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("limit", [100, 0])
def test_lookalikes_by_direct_computation(spark, limit):
    weights = {"s1": {"x": 3, "y": 4}, "s2": {"x": 1}, "a": {"x": 5}, "b": {"z": 2}, "c": {"y": 1, "z": 1}}
    profiles = spark.createDataFrame([(u, t, w) for u, p in weights.items() for t, w in p.items()],
                                     "user_key string, tag string, weight long")
    seeds = spark.createDataFrame([("s1",), ("s2",), ("never profiled",)], "user_key string")
    x, y = 0.6 + 1, 0.8
    expected = {"a": x / math.hypot(x, y), "b": 0.0, "c": y / math.sqrt(2) / math.hypot(x, y)}
    scores = lambda p, s: {r.user_key: r.score for r in A.lookalikes(p, s, max_broadcast_rows=limit).collect()}
    assert scores(profiles, seeds) == pytest.approx(expected)
    assert scores(profiles.withColumn("weight", F.col("weight") * 2), seeds) == pytest.approx(expected)
    assert scores(profiles, seeds.limit(0)) == dict.fromkeys(weights, 0.0)


def test_overlap_of_large_audiences_stays_within_its_error(spark):
    users = spark.range(120_000).select(F.col("id").cast("string").alias("user_key"), "id")
    profiles = (users.where("id < 80000").select("user_key", F.lit("a").alias("tag"))
                .union(users.where("id >= 50000").select("user_key", F.lit("b"))))
    got = {(r.tag_a, r.tag_b): tuple(r)[2:] for r in A.audience_overlap(
        A.tag_summaries(profiles), [("a", "b"), ("b", "a"), ("a", "none"), ("none", "none"), ("a", "b")]).collect()}
    for pair, exact in {("a", "b"): (30_000, 50_000, 40_000), ("b", "a"): (30_000, 40_000, 50_000),
                        ("a", "none"): (0, 80_000, 0), ("none", "none"): (0, 0, 0)}.items():
        assert all(abs(x - y) <= 0.05 * 120_000 for x, y in zip(got.pop(pair), exact))
    assert not got


def test_nearest_districts_cross_the_date_line_and_poles(spark):
    known = [("0", "179.995", "east"), ("89.999", "10", "pole"), ("10", "10", ""), ("10.001", "10", "b"),
             ("9.999", "10", "a"), ("bad", "10", "bad")]
    wanted = [("0", "-179.995"), ("89.999", "-170"), ("10", "10"), ("50", "50"), ("1e1", "10"), (None, "1"), ("95", "1"),
              ("10.001", "10"), ("0", "-179.995")]
    got = {(r.lat, r.longitude): (r.business, r.distance_km) for r in G.nearest_districts(
        spark.createDataFrame(wanted, "lat string, longitude string"),
        spark.createDataFrame(known, "lat string, longitude string, business string")).collect()}
    degree = math.radians(1) * G.EARTH_RADIUS_KM
    assert {k: v[0] for k, v in got.items()} == {("0", "-179.995"): "east", ("89.999", "-170"): "pole",
                                                 ("10", "10"): "b" if "10.001" < "9.999" else "a", ("50", "50"): None}
    assert got["0", "-179.995"][1] == pytest.approx(0.01 * degree) and got["89.999", "-170"][1] == pytest.approx(0.002 * degree)


def test_every_delivered_file_is_reconciled(spark):
    good, header = ",".join(["1"] * 85), ",".join(["name"] * 85)
    lines = [("a b.LOG", good), ("a b.LOG", header), ("a b.LOG", good + ",extra"), ("a b.LOG", "cut,short"),
             ("empty.log", ""), ("empty.log", "")]
    out = f"{new_run_folder(spark, 'ingest-test')}/log"
    got = ingest_round_trip(spark.createDataFrame(lines, "file_name string, line string"), out)
    assert sorted(map(tuple, got.collect())) == [("a b.LOG", 4, 3, 1, 3), ("empty.log", 2, 0, 2, 0)]
    assert len(spark.read.parquet(out).columns) == 86


def test_click_matches_survive_restarts(spark):
    folder = new_run_folder(spark, "click-test")
    row = lambda no, session, mode, at: (no, session, mode, 1, at and f"2026-10-{at}")
    files = [[row(1, "a", SHOWN, "01 10:00:00"), row(2, "b", CLICK, "01 10:10:00")],
             [row(3, "a", CLICK, "01 10:10:00"), row(4, "b", SHOWN, "01 10:00:00"), row(5, "a", CLICK, "01 10:10:01")],
             [row(6, "a", SHOWN, "01 10:05:00"), row(7, "c", CLICK, None)]]
    for rows in files:
        (spark.createDataFrame(rows, "event_no long, sessionid string, requestmode int, iseffective int, requestdate string")
         .coalesce(1).write.mode("append").parquet(f"{folder}/in"))
        jobs.run_click_matches_stream(spark, f"{folder}/in", f"{folder}/out", f"{folder}/checkpoint")
    got = Counter(map(tuple, jobs.read_click_matches(spark, f"{folder}/out").collect()))
    assert got == dict.fromkeys([(3, 1, 600), (3, 6, 300), (5, 6, 301), (2, 4, 600), (7, None, None)], 1)


def test_segments_separate_users_with_different_tags(spark):
    rows = [(f"{kind}{i}", f"{kind}-{t}", 1 + i % 3) for kind in "abc" for i in range(20) for t in range(4)]
    profiles = spark.createDataFrame(rows, "user_key string, tag string, weight long")
    folder = new_run_folder(spark, "segments-test")
    vectors = A.profile_vectors(profiles, f"{folder}/a")
    assert all(r.features.norm(2) == pytest.approx(1) for r in vectors.collect())
    got = {r.user_key: r.segment for r in A.segment_users(vectors, 3).collect()}
    assert len(got) == 60 and set(got.values()) == {0, 1, 2}
    assert all(len({s for u, s in got.items() if u[0] == kind}) == 1 for kind in "abc")
    assert A.segment_users(A.profile_vectors(profiles.limit(0), f"{folder}/b")).count() == 0


def test_segment_centres_are_small_enough_to_collect_in_every_round(spark):
    profiles = spark.createDataFrame([("u", f"tag {i}", 1) for i in range(50)], "user_key string, tag string, weight long")
    vector = A.profile_vectors(profiles, new_run_folder(spark, "segments-test")).first().features
    assert 100 * 8 * 8 * vector.size < 200e6  # rounds, segments, bytes of a number


@pytest.mark.parametrize("max_broadcast_rows", [100, 0])
def test_users_move_to_the_segment_with_the_nearest_centre(spark, max_broadcast_rows):
    rows = [(f"{kind}{i}", f"{kind}-{t}", 1 + i % 3) for kind in "ab" for i in range(10) for t in range(3)]
    profiles = spark.createDataFrame(rows, "user_key string, tag string, weight long")
    start = spark.createDataFrame([(f"{kind}{i}", int((kind == "a") != (i == 4))) for kind in "ab" for i in range(10)],
                                  "user_key string, segment int")
    settled = A.settle_segments(profiles, start, new_run_folder(spark, "settled-test"),
                                max_broadcast_rows=max_broadcast_rows)
    assert dict(settled.collect()) == {f"{kind}{i}": int(kind == "a") for kind in "ab" for i in range(10)}
    none = A.settle_segments(profiles.limit(0), start.limit(0), new_run_folder(spark, "settled-test"))
    assert none.count() == 0
