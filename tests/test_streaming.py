"""Streaming jobs: results equal the batch jobs after restarts, and late rows are
dropped once their hour has closed."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bidscope.plans import dictionary, inputs, profiles, reports
from bidscope.streaming import jobs, sinks


def _stage_in_order(spark, folder, table, target, parts=4):
    """Writes a table as ``parts`` files in row order (row order is arrival order)."""
    df = spark.read.parquet(f"{folder}/{table}.parquet").withColumn("_pos", F.monotonically_increasing_id())
    staged = f"{target}/staged"
    (df.repartitionByRange(parts, "_pos").sortWithinPartitions("_pos").drop("_pos")
     .write.parquet(staged))
    return sorted(glob.glob(f"{staged}/part-*.parquet"))


def _feed(files, source):
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, source)


def _same(a, b):
    def rows(df):
        return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())
    return rows(a.select(*b.columns)) == rows(b)


def test_region_kpis_resume_without_double_counting(spark, small, scratch):
    files = _stage_in_order(spark, small, "ad_events", scratch)
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _feed(files[:2], src)
    jobs.run_region_kpis_stream(spark, src, out, ck, files_per_batch=1)
    jobs.run_region_kpis_stream(spark, src, out, ck, files_per_batch=1)  # nothing new
    assert jobs.compact_region_kpis(spark, out) == 1
    _feed(files[2:], src)
    jobs.run_region_kpis_stream(spark, src, out, ck, files_per_batch=1)
    expected = reports.region_kpis(spark, small)
    assert _same(jobs.read_region_kpis(spark, out), expected)
    assert jobs.compact_region_kpis(spark, out) == 3
    assert _same(jobs.read_region_kpis(spark, out), expected)


def test_profile_stream_resume(spark, small, scratch):
    files = _stage_in_order(spark, small, "ad_events", scratch, parts=3)
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    lookups = (inputs.dictionary(spark, small), inputs.districts(spark, small),
               inputs.stop_words(spark, small))
    _feed(files[:1], src)
    jobs.run_user_tag_profiles_stream(spark, src, out, ck, *lookups)
    assert jobs.compact_user_tag_profiles(spark, out) == 0
    _feed(files[1:], src)
    jobs.run_user_tag_profiles_stream(spark, src, out, ck, *lookups, files_per_batch=1)
    expected = profiles.user_tag_profiles(spark, small)
    assert _same(jobs.read_user_tag_profiles(spark, out), expected)
    assert jobs.compact_user_tag_profiles(spark, out) == 2
    assert jobs.compact_user_tag_profiles(spark, out) == 2
    assert _same(jobs.read_user_tag_profiles(spark, out), expected)


def test_profile_stream_knows_both_names_of_the_longitude(spark, small, scratch):
    events = inputs.events(spark, small)
    half = F.crc32("sessionid") % 2 == 0
    events.where(half).withColumnRenamed("longitude", "long").write.parquet(f"{scratch}/src/old")
    events.where(~half).write.parquet(f"{scratch}/src/new")
    out = f"{scratch}/out"
    jobs.run_user_tag_profiles_stream(spark, f"{scratch}/src/*", out, f"{scratch}/ck", inputs.dictionary(spark, small),
                                      inputs.districts(spark, small), inputs.stop_words(spark, small))
    assert _same(jobs.read_user_tag_profiles(spark, out), profiles.user_tag_profiles(spark, small))


def test_dictionary_stream_any_batching(spark, small, scratch):
    files = _stage_in_order(spark, small, "app_mapping_lines", scratch, parts=3)
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    # later lines arrive first: the highest line number must still win
    _feed(files[2:], src)
    jobs.run_app_dictionary_stream(spark, src, inputs.directory(spark, small), out, ck)
    _feed(files[:2], src)
    jobs.run_app_dictionary_stream(spark, src, inputs.directory(spark, small), out, ck,
                                   files_per_batch=1)
    assert _same(jobs.read_app_directory(spark, out), dictionary.publish_app_dictionary(spark, small))


def test_watermark_drops_late_rows(spark, scratch):
    schema = "requestdate string, requestmode int, processnode int, provincename string"
    batches = [
        [("2026-10-01 10:05:00", 1, 1, "a"), ("2026-10-01 10:40:00", 1, 1, "a")],
        [("2026-10-01 20:10:00", 1, 1, "a")],
        [("2026-10-01 10:30:00", 1, 1, "late"), ("2026-10-01 19:30:00", 1, 1, "ok"),
         ("bad/date", 1, 1, "x")],
    ]
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/b{i}")
        _feed(glob.glob(f"{scratch}/b{i}/part-*.parquet"), src)
        jobs.run_hourly_kpis_stream(spark, src, out, ck, lateness="6 hours")
    got = {str(r.hour): r.raw_requests for r in spark.read.parquet(out).collect()}
    assert got == {"2026-10-01 10:00:00": 2}


def test_running_stream_with_a_trigger(spark, small, scratch):
    files = _stage_in_order(spark, small, "ad_events", scratch, parts=2)
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _feed(files, src)
    query = jobs.run_region_kpis_stream(spark, src, out, ck, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert _same(jobs.read_region_kpis(spark, out), reports.region_kpis(spark, small))


def test_replayed_and_half_written_batches_are_not_counted(spark, scratch):
    table, state = f"{scratch}/state", sinks.sum_of(["user_key", "tag"], "weight")

    def now():
        return {(r.user_key, r.tag): r.weight for r in sinks.read_state(spark, table, state).collect()}

    first = spark.createDataFrame([("u1", "A", 2), ("u2", "B", 1)], "user_key string, tag string, weight long")
    second = spark.createDataFrame([("u1", "A", 5)], "user_key string, tag string, weight long")
    with pytest.raises(ValueError):
        now()
    assert sinks.write_snapshot(spark, table, state) == -1
    sinks.write_batch(first, table, 0)
    sinks.write_batch(first, table, 0)   # the same batch again, as after a restart
    second.write.parquet(f"{table}/rows/batch=1/attempt=try-0")   # stopped before it was complete
    assert now() == {("u1", "A"): 2, ("u2", "B"): 1}
    sinks.write_batch(second, table, 1)
    assert now() == {("u1", "A"): 7, ("u2", "B"): 1}
    assert sinks.write_snapshot(spark, table, state) == 1
    sinks.write_batch(second, table, 2)
    assert now() == {("u1", "A"): 12, ("u2", "B"): 1}


def test_dictionary_stream_refuses_to_go_on_without_its_directory(spark, small, scratch):
    files = _stage_in_order(spark, small, "app_mapping_lines", scratch, parts=2)
    src, ck = f"{scratch}/src", f"{scratch}/ck"
    directory = inputs.directory(spark, small)
    _feed(files[:1], src)
    jobs.run_app_dictionary_stream(spark, src, directory, f"{scratch}/out", ck)
    _feed(files[1:], src)
    with pytest.raises(StreamingQueryException):
        jobs.run_app_dictionary_stream(spark, src, directory, f"{scratch}/elsewhere", ck)
