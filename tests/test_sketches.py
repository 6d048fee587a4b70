"""Sketch-based jobs against brute-force answers computed in plain Python."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bidscope.functions.measures import is_win
from bidscope.plans import inputs, profiles, reports


def test_win_price_quantiles_within_bound(spark, odd):
    won = (inputs.events(spark, odd).where(is_win() & F.col("winprice").isNotNull())
           .groupBy("adplatformproviderid").agg(F.sort_array(F.collect_list("winprice")).alias("v"))
           .collect())
    got = {r.adplatformproviderid: r for r in reports.approx_win_price_quantiles(spark, odd).collect()}
    assert set(got) == {r.adplatformproviderid for r in won}
    for r in won:
        assert got[r.adplatformproviderid].wins == len(r.v)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = r.v[max(1, math.ceil(q * len(r.v) - 1e-9)) - 1]
            assert abs(getattr(got[r.adplatformproviderid], name) - exact) <= 0.05 * abs(exact)


def test_approx_top_keywords_within_bound(spark, odd):
    exact = {r.keyword: r.events for r in profiles.top_keywords(spark, odd, k=10**6).collect()}
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = profiles.approx_top_keywords(spark, odd).collect()
    assert len(got) == 20
    for r in got:
        assert exact[r.keyword] >= 0.9 * twentieth
        assert abs(r.events_estimate - exact[r.keyword]) <= 0.05 * exact[r.keyword]
