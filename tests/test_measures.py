"""The eleven measures under both rule sets against a plain-Python model, over every
combination of flag values, including nulls."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from bidscope.functions.measures import MEASURES
from bidscope.operators import reports as R

FLAGS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin"]
DOMAIN = {"requestmode": [1, 2, 3, None], "processnode": [0, 2, 3, 4, None],
          "iseffective": [0, 1, None], "isbilling": [1, None], "isbid": [0, 1], "iswin": [0, 1]}


def model(row: dict, rules: str) -> dict:
    def eq(k, v):
        return row[k] is not None and row[k] == v

    mode, node = row["requestmode"], row["processnode"]
    base = (row["adplatformproviderid"] is not None and row["adplatformproviderid"] >= 100000
            and eq("iseffective", 1) and eq("isbilling", 1))
    b = base and eq("isbid", 1) and row["adorderid"] is not None and row["adorderid"] != 0
    w = base and eq("iswin", 1)
    raw = mode == 1 and node is not None and node >= 1
    out = {"raw_requests": raw}
    if rules == "standard":
        imp, clk = mode == 2 and eq("iseffective", 1), mode == 3 and eq("iseffective", 1)
        out.update(valid_requests=mode == 1 and node is not None and node >= 2,
                   ad_requests=mode == 1 and node == 3, bids=b, wins=w)
    else:
        imp, clk = mode in (2, 3) and eq("iseffective", 1), mode == 3 and eq("iseffective", 1)
        out.update(valid_requests=False, ad_requests=False, bids=b or w, wins=w and not b)
    out.update(impressions=imp, clicks=clk, media_impressions=imp and eq("isbilling", 1),
               media_clicks=clk and eq("isbilling", 1))
    out = {k: int(bool(v)) for k, v in out.items()}
    price = row["winprice"] or 0.0
    out["spend"] = price / 1000 if w else 0.0
    out["cost"] = (row["adpayment"] or 0.0) / 1000 if w else 0.0
    return out


def test_truth_table(spark):
    rows = []
    for i, combo in enumerate(itertools.product(*[DOMAIN[f] for f in FLAGS])):
        r = dict(zip(FLAGS, combo))
        r.update(key=f"k{i}", adplatformproviderid=[99999, 100000, None][i % 3],
                 adorderid=[0, 5, None][(i // 3) % 3], winprice=[1500.0, None][i % 2],
                 adpayment=750.0)
        rows.append(r)
    schema = ("key string, requestmode int, processnode int, iseffective int, isbilling int, "
              "isbid int, iswin int, adplatformproviderid int, adorderid int, winprice double, "
              "adpayment double")
    df = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows],
                               schema)
    for rules in ("standard", "first_match"):
        got = {r.key: r.asDict() for r in R.kpis(df, ["key"], rules).collect()}
        for r in rows:
            exp = model(r, rules)
            for m in MEASURES:
                assert got[r["key"]][m] == exp[m], (rules, r, m)


def test_empty_group_reports_zero(spark):
    df = spark.createDataFrame([("a", 2, 0, 0, 0, 0, 0, 1, 0, None, 0.0)],
                               "provincename string, requestmode int, processnode int, "
                               "iseffective int, isbilling int, isbid int, iswin int, "
                               "adplatformproviderid int, adorderid int, winprice double, "
                               "adpayment double").withColumn("cityname", F.lit(None).cast("string"))
    row = R.region_kpis(df).collect()[0]
    assert row.cityname == "" and row.spend == 0.0 and row.bids == 0
