"""Report writers: contents, order and file layout, read back from fresh folders."""

from __future__ import annotations

import glob
import json
import os

import pytest

from bidscope.operators import reports as R
from bidscope.plans import raw, reports, written
from bidscope.sources import writers


def test_json_report_keeps_order_in_one_file(spark, small, scratch):
    out = f"{scratch}/json"
    reports.write_city_counts_json_report(spark, small, out)
    files = glob.glob(f"{out}/part-*")
    assert len(files) == 1
    rows = [json.loads(x) for x in open(files[0], encoding="utf-8")]
    expected = [r.asDict() for r in reports.city_counts(spark, small).collect()]
    assert rows == expected
    assert [r["ct"] for r in rows] == sorted(r["ct"] for r in rows)
    with pytest.raises(Exception):
        reports.write_city_counts_json_report(spark, small, out)  # never overwrites
    assert len(glob.glob(f"{out}/part-*")) == 1


def test_jdbc_report_round_trip(spark, small):
    # An in-memory embedded database: it lives inside this JVM and opens no port.
    url = "jdbc:derby:memory:reports;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for _ in range(2):  # the second write replaces the table
        reports.write_city_counts_to_database(spark, small, url, "CITY_COUNTS", props)
    back = spark.read.jdbc(url, "CITY_COUNTS", properties=props)
    assert sorted(c.lower() for c in back.columns) == ["cityname", "ct", "provincename"]
    got = sorted(tuple(r) for r in back.collect())
    expected = sorted(tuple(r) for r in reports.city_counts_unordered(spark, small).collect())
    assert got == expected


def test_hashed_by_province_layout(spark, small, scratch):
    out = f"{scratch}/hashed"
    raw.write_raw_city_counts_hashed(spark, small, out)
    files = sorted(glob.glob(f"{out}/part-*"))
    provinces = raw.distinct_province_count(spark, small).collect()[0].provinces
    assert len(files) == provinces
    seen = {}
    for i, f in enumerate(files):
        for line in open(f, encoding="utf-8"):
            prov = line[1:line.index(",(")]
            assert seen.setdefault(prov, i) == i
    total = sum(1 for f in files for _ in open(f, encoding="utf-8"))
    assert total == raw.raw_city_counts(spark, small).count()


def test_per_province_folders_sorted(spark, small, scratch):
    out = f"{scratch}/per-province"
    raw.write_raw_city_counts_per_province(spark, small, out)
    counts = raw.raw_city_counts(spark, small).collect()
    folders = [d for d in os.listdir(out) if d.startswith("provincename=")]
    assert len(folders) == len({r.provincename for r in counts})
    lines_back = 0
    for d in folders:
        files = glob.glob(f"{out}/{d}/part-*")
        assert len(files) == 1
        lines = [x.rstrip("\n") for x in open(files[0], encoding="utf-8")]
        parsed = [(ln[2:ln.index(",")], int(ln[ln.rindex(",") + 1:-1])) for ln in lines]
        cts = [ct for _, ct in parsed]
        assert cts == sorted(cts)
        assert len({p for p, _ in parsed}) == 1
        lines_back += len(lines)
    assert lines_back == len(counts)


def test_profile_lines(spark, scratch):
    profiles = spark.createDataFrame([("IM:A", "ZPx", 2), ("IM:A", "CN1", 1), ("ID:B", "Ké", 3)],
                                     "user_key string, tag string, weight long")
    writers.write_profiles(profiles, f"{scratch}/text", f"{scratch}/table")
    lines = sorted(x.rstrip("\n") for f in glob.glob(f"{scratch}/text/part-*")
                   for x in open(f, encoding="utf-8"))
    assert lines == ["(ID:B,List((Ké,3)))", "(IM:A,List((CN1,1), (ZPx,2)))"]
    assert spark.read.parquet(f"{scratch}/table").count() == 3


def test_order_by_count_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("c", 0)], "provincename string, ct long")
    assert [r.provincename for r in R.order_by_count(df, ["provincename"]).collect()] == ["c", "a", "b"]


def test_region_kpis_replace_a_database_table(spark, small):
    # An in-memory embedded database inside this JVM; no server, no port.
    url = "jdbc:derby:memory:kpis;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for _ in range(2):
        reports.write_region_kpis_to_database(spark, small, url, "REGION_KPIS", props)
    back = spark.read.jdbc(url, "REGION_KPIS", properties=props)
    assert back.count() == reports.region_kpis(spark, small).count()
    assert {c.lower() for c in back.columns} >= {"provincename", "cityname", "spend", "cost"}


@pytest.mark.parametrize("job, plain", [
    (written.city_counts_report, reports.city_counts), (written.province_counts_report, reports.province_counts),
    (written.hashed_city_counts, raw.raw_city_counts), (written.city_counts_per_province, raw.raw_city_counts)])
def test_written_reports_read_back_whole(spark, odd, job, plain):
    got, expected = job(spark, odd), plain(spark, odd)
    assert got.columns == expected.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
