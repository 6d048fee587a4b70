"""Invariants across jobs, and plan properties: built-in expressions only, one scan of
the log where one is enough, filters and columns pushed into the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from bidscope.jobs import JOBS
from bidscope.operators import geo as G
from bidscope.operators import lookups as L
from bidscope.operators import reports as R
from bidscope.plans import inputs, reports

STREAMING = {n for n in JOBS if n.startswith("stream_")}
ITERATIVE = {"device_id_groups", "linked_user_profiles", "click_probability_model"}


def _rounded(df) -> list[tuple]:
    return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_city_counts_add_up_to_province_counts(spark, odd):
    cities = reports.city_counts(spark, odd).groupBy("provincename").agg(F.sum("ct").alias("ct"))
    provinces = reports.province_counts(spark, odd)
    assert sorted(map(tuple, cities.collect())) == sorted(map(tuple, provinces.collect()))


def test_lookups_keep_row_counts(spark, odd):
    events = inputs.events(spark, odd)
    n = events.count()
    assert L.fill_app_name(events, inputs.dictionary(spark, odd), "x").count() == n
    assert L.fill_app_name(events, inputs.directory(spark, odd), None).count() == n
    assert G.attach_business_district(events, inputs.districts(spark, odd)).count() == n


def test_results_do_not_depend_on_partitioning(spark, odd):
    events = inputs.events(spark, odd)
    one = R.region_kpis(events.coalesce(1))
    many = R.region_kpis(events.repartition(7, "sessionid"))
    assert _rounded(one) == _rounded(many)


@pytest.mark.parametrize("name", sorted(set(JOBS) - STREAMING - ITERATIVE))
def test_no_python_evaluation_in_plans(spark, small, name):
    plan = _plan(JOBS[name](spark, small))
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas)", plan)


def test_flagship_reads_the_log_once_with_pruned_columns(spark, small):
    plan = _plan(reports.region_kpis(spark, small))
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 1
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert len(schema.split(",")) == 12  # keys, six flags, channel, order, two prices


def test_profiles_read_the_log_once(spark, small):
    from bidscope.plans import profiles
    plan = _plan(profiles.user_tag_profiles(spark, small))
    assert len(re.findall(r"Location: [^\n]*ad_events\.parquet", plan)) == 1


def test_sql_route_matches_the_dataframe_job(spark, odd):
    from bidscope.plans import sql
    assert _rounded(sql.region_kpis_sql(spark, odd)) == _rounded(reports.region_kpis(spark, odd))
    assert sql.region_kpis_sql(spark, odd).columns == reports.region_kpis(spark, odd).columns
