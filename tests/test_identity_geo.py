"""Device ids, user keys, id linking (against union-find) and geocoding helpers."""

from __future__ import annotations

import hashlib
import urllib.parse

from pyspark.sql import functions as F

from bidscope.functions.identity import ID_COLUMNS, ID_PRIORITY
from bidscope.operators import geo as G
from bidscope.operators import identity as ID
from bidscope.plans import identity as plans_identity
from bidscope.plans import inputs


def _events(spark, rows):
    schema = "sessionid string, " + ", ".join(f"{c} string" for c in ID_COLUMNS)
    full = []
    for sid, ids in rows:
        full.append(tuple([sid] + [ids.get(c) for c in ID_COLUMNS]))
    return spark.createDataFrame(full, schema)


def test_priority_and_prefixes(spark):
    df = _events(spark, [("a", {"imeimd5": "ab", "idfa": "cd"}), ("b", {"androididsha1": "ab"}),
                         ("c", {}), ("d", {"mac": " x", "imei": ""})])
    got = {r.sessionid: r.device_ids for r in ID.event_device_ids(df).collect()}
    assert got == {"a": ["IMD:AB", "ID:CD"], "b": ["IMS:AB"], "c": [], "d": ["MAC: X"]}
    keys = {r.user_key: r.events for r in ID.user_key_counts(df).collect()}
    assert keys == {"IMD:AB": 1, "IMS:AB": 1, "MAC: X": 1}


def test_every_priority_position(spark):
    for i, (col, prefix) in enumerate(ID_PRIORITY):
        later = {c: f"v{j}" for j, (c, _) in enumerate(ID_PRIORITY) if j > i}
        later[col] = "me"
        key = ID.identified_events(_events(spark, [("s", later)])).collect()[0].user_key
        assert key == prefix + "ME"


def _union_find(groups):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in groups:
        for x in ids:
            find(x)
        for x in ids[1:]:
            a, b = find(ids[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark):
    # a chain that needs several rounds, a star, lone ids and a repeated row
    rows = [("1", {"imei": "e"}), ("2", {"imei": "e", "mac": "d"}), ("3", {"mac": "d", "idfa": "c"}),
            ("4", {"idfa": "c", "openudid": "b"}), ("5", {"openudid": "b", "androidid": "a"}),
            ("6", {"imeimd5": "z"}), ("7", {"imeimd5": "z", "macmd5": "y", "idfamd5": "x"}),
            ("8", {"openudidsha1": "q"}), ("8", {"openudidsha1": "q"})]
    df = _events(spark, rows)
    id_lists = [r.device_ids for r in ID.event_device_ids(df).collect()]
    expected = _union_find(id_lists)
    # union-find roots are smallest ids because the smaller root always wins
    got = {r.device_id: r.group_id for r in ID.device_id_groups(df).collect()}
    assert got == expected


def test_links_on_small_data(spark, small):
    events = inputs.events(spark, small)
    lists = [r.device_ids for r in ID.event_device_ids(events).collect()]
    expected = {}
    for ids in lists:
        u = sorted(set(ids))
        for i in range(len(u)):
            for j in range(i + 1, len(u)):
                expected[(u[i], u[j])] = expected.get((u[i], u[j]), 0) + 1
    got = {(r.id_a, r.id_b): r.events for r in plans_identity.device_id_links(spark, small).collect()}
    assert got == expected


def test_approx_unique_devices_within_bound(spark, small):
    exact = {(r.provincename, r.cityname): r.devices
             for r in plans_identity.region_unique_devices(spark, small).collect()}
    approx = {(r.provincename, r.cityname): r.devices_estimate
              for r in plans_identity.approx_region_unique_devices(spark, small).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _java_form_encode(text: str) -> str:
    return urllib.parse.quote_plus(text, safe="*").replace("~", "%7E")


def test_geocode_request_signature(spark):
    # "test-key" and "test-secret" are made-up credentials for this test.
    df = spark.createDataFrame([("39.10", "116.10"), ("39.10", "116.10"), ("", "1"), ("1 ~", "2*")],
                               "lat string, longitude string")
    got = {(r.lat, r.longitude): r.request for r in G.geocode_requests(df, "test-key", "test-secret").collect()}
    assert set(got) == {("39.10", "116.10"), ("1 ~", "2*")}
    assert got[("39.10", "116.10")].endswith("&sn=cfa486b2017a3ed1f9e4ed339ea51c43")
    for (lat, lon), request in got.items():
        query = ("callback=renderReverse&output=json&location=" + _java_form_encode(f"{lat},{lon}")
                 + "&pois=1&ak=test-key")
        sn = hashlib.md5(_java_form_encode("/reverse_geocoding/v3/?" + query + "test-secret")
                         .encode()).hexdigest()
        assert request == "/reverse_geocoding/v3/?" + query + "&sn=" + sn


def test_reply_parser_branches(spark):
    # Made-up replies, including deliberately broken ones, for this test.
    wrap = "renderReverse&&renderReverse({})"
    cases = [
        (wrap.format('{"result":{"business":"Area 1"}}'), "Area 1"),
        (wrap.format('{"result":{"business":"Old Town,Market (east)"}}'), "Old Town,Market (east)"),
        (wrap.format('{"result":{"business":""},"pois":[{"tag":"mall"},{"tag":"park"}]}'), "mall"),
        (wrap.format('{"result":{"business":"","pois":[{"tag":"nested"}]}}'), ""),
        (wrap.format('{"result":{}}'), ""),
        (wrap.format('{"result":{"business":""},"pois":[{}]}'), ""),
        ('{"status":1}', ""),
        (None, ""),
        ('renderReverse&&renderReverse({"result":{"business":"cut"', ""),
        (wrap.format('{"status":0,"result":{"business":"x"') + ")", ""),
    ]
    df = spark.createDataFrame([(b,) for b, _ in cases], "body string")
    got = [r.b for r in df.select(G.reply_business(F.col("body")).alias("b")).collect()]
    assert got == [e for _, e in cases]
    nested = df.select(G.reply_business(F.col("body"), "result.pois").alias("b")).collect()
    assert nested[3].b == "nested"


def test_theta_estimate_on_a_large_group(spark):
    # 60,000 made-up device ids in one group and 3 in another: the small group is
    # counted exactly, the large one within 5 % even with a small sketch.
    big = spark.range(60000).select(F.lit("P").alias("provincename"), F.lit("C").alias("cityname"),
                                    F.concat(F.lit("d"), F.col("id").cast("string")).alias("imei"))
    small = spark.createDataFrame([("Q", "C", "x"), ("Q", "C", "y"), ("Q", "C", "z"), ("Q", "C", "x")],
                                  "provincename string, cityname string, imei string")
    events = big.unionByName(small)
    for c in ID_COLUMNS:
        if c != "imei":
            events = events.withColumn(c, F.lit(None).cast("string"))
    got = {r.provincename: r.devices_estimate
           for r in ID.approx_unique_devices(events, ["provincename", "cityname"], lg_entries=12).collect()}
    assert got["Q"] == 3.0
    assert abs(got["P"] - 60000) <= 0.05 * 60000


def test_long_chains_and_hubs_are_linked(spark):
    from bidscope.operators.identity import connected_components
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(500)]
    hub = [("hub", f"h{i:06}") for i in range(20_000)]
    groups = connected_components(spark.createDataFrame(chain + hub, "src string, dst string"))
    got = {(r.label, r["count"]) for r in groups.groupBy("label").count().collect()}
    assert got == {("c0000", 501), ("h000000", 20_001)}


def test_business_district_needs_text_and_clean_json(spark):
    from bidscope.operators.geo import reply_business
    from pyspark.sql import functions as F
    cases = {'{"result":{"business":"Old Town"}}': "Old Town", '{"result":{"business":5}}': "",
             '{"result":{"business":{"a":1}}}': "", '{"result":{"business":"x"}} junk': "",
             '{"result":{"business":5},"pois":[{"tag":"shop"}]}': "shop", '{"result"': ""}
    rows = spark.createDataFrame([(k, f"renderReverse&&renderReverse({k})") for k in cases], "k string, body string")
    assert {r.k: r.b for r in rows.select("k", reply_business(F.col("body")).alias("b")).collect()} == cases
