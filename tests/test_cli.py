"""The command line runs jobs and writers end to end."""

from __future__ import annotations

import glob

from bidscope.__main__ import main
from bidscope.plans import reports


def test_run_named_job(spark, small, scratch):
    main(["run", "region_kpis", small, f"{scratch}/kpis"])
    back = spark.read.parquet(f"{scratch}/kpis")
    assert back.count() == reports.region_kpis(spark, small).count()


def test_ingest_and_profiles(spark, small, scratch):
    spark.read.parquet(f"{small}/raw_log_lines.parquet").select("line").write.text(f"{scratch}/raw")
    main(["ingest", f"{scratch}/raw", f"{scratch}/typed"])
    assert spark.read.parquet(f"{scratch}/typed").count() > 0
    main(["profiles", small, f"{scratch}/lines", "--table", f"{scratch}/table"])
    assert glob.glob(f"{scratch}/lines/part-*")
    assert spark.read.parquet(f"{scratch}/table").count() > 0


def test_publish_dictionary_never_overwrites_its_input(spark, small, scratch):
    directory = f"{small}/app_directory.parquet"
    lines = f"{small}/app_mapping_lines.parquet"
    main(["publish-dictionary", directory, lines, f"{scratch}/next"])
    assert spark.read.parquet(f"{scratch}/next").count() > 0
    try:
        main(["publish-dictionary", directory, lines, directory])
        raised = False
    except ValueError:
        raised = True
    assert raised


def test_stream_command_resumes(spark, small, scratch):
    from bidscope.streaming import jobs
    src = f"{scratch}/src"
    spark.read.parquet(f"{small}/ad_events.parquet").write.parquet(src)
    for _ in range(2):  # the second run finds nothing new
        main(["stream-region-kpis", src, f"{scratch}/out", f"{scratch}/ck"])
    got = sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r)
                 for r in jobs.read_region_kpis(spark, f"{scratch}/out").collect())
    expected = sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r)
                      for r in reports.region_kpis(spark, small).collect())
    assert got == expected
