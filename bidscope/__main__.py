"""Command line: ``python -m bidscope <command> ...``.

Data folders hold the inputs as ``<table>.parquet`` (ad_events, raw_log_lines,
app_mapping_lines, app_directory, stop_word_lines, geo_replies). Run under
``spark-submit`` on a cluster; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse

from bidscope.jobs import JOBS
from bidscope.session import build_session


def _props(args) -> dict[str, str]:
    props = {}
    for key in ("user", "password", "driver"):
        if getattr(args, key):
            props[key] = getattr(args, key)
    return props


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="bidscope")
    p.add_argument("--master", default=None)
    sub = p.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run a named job and write its result as Parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder")
    run.add_argument("out")

    ing = sub.add_parser("ingest", help="raw text log to the typed Parquet log")
    ing.add_argument("src")
    ing.add_argument("dst")

    for name in ("city-counts-json", "province-counts-json", "raw-city-counts-hashed",
                 "raw-city-counts-per-province", "profiles"):
        c = sub.add_parser(name)
        c.add_argument("folder")
        c.add_argument("out")
        if name == "profiles":
            c.add_argument("--table", default=None, help="also write the typed long table here")

    for name in ("city-counts-jdbc", "region-kpis-jdbc"):
        c = sub.add_parser(name, help="replace a database report table")
        c.add_argument("folder")
        c.add_argument("url")
        c.add_argument("table")
        c.add_argument("--user")
        c.add_argument("--password")
        c.add_argument("--driver")

    pub = sub.add_parser("publish-dictionary", help="upsert dictionary lines into a new snapshot")
    pub.add_argument("directory")
    pub.add_argument("lines")
    pub.add_argument("out")

    for name in ("stream-region-kpis", "stream-hourly-kpis", "stream-profiles",
                 "stream-dictionary"):
        c = sub.add_parser(name, help="process new files of a streaming source, then stop")
        c.add_argument("source", help="folder or glob of new Parquet files")
        c.add_argument("out")
        c.add_argument("checkpoint")
        if name in ("stream-profiles", "stream-dictionary"):
            c.add_argument("folder", help="data folder holding the side tables")
        if name == "stream-hourly-kpis":
            c.add_argument("--lateness", default="6 hours")

    args = p.parse_args(argv)
    spark = build_session(args.master)
    from bidscope.plans import dictionary, profiles, raw, reports
    from bidscope.sources import writers

    if args.command == "run":
        JOBS[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.out)
    elif args.command == "ingest":
        raw.ingest_to_parquet(spark, args.src, args.dst)
    elif args.command == "city-counts-json":
        reports.write_city_counts_json_report(spark, args.folder, args.out)
    elif args.command == "province-counts-json":
        reports.write_province_counts_json_report(spark, args.folder, args.out)
    elif args.command == "raw-city-counts-hashed":
        raw.write_raw_city_counts_hashed(spark, args.folder, args.out)
    elif args.command == "raw-city-counts-per-province":
        raw.write_raw_city_counts_per_province(spark, args.folder, args.out)
    elif args.command == "profiles":
        writers.write_profiles(profiles.user_tag_profiles(spark, args.folder), args.out, args.table)
    elif args.command == "city-counts-jdbc":
        reports.write_city_counts_to_database(spark, args.folder, args.url, args.table, _props(args))
    elif args.command == "region-kpis-jdbc":
        reports.write_region_kpis_to_database(spark, args.folder, args.url, args.table, _props(args))
    elif args.command == "publish-dictionary":
        dictionary.run_publish_app_dictionary(spark, args.directory, args.lines, args.out)
    elif args.command.startswith("stream-"):
        _stream(spark, args)


def _stream(spark, args) -> None:
    from bidscope.plans import inputs
    from bidscope.streaming import jobs

    if args.command == "stream-region-kpis":
        jobs.run_region_kpis_stream(spark, args.source, args.out, args.checkpoint)
    elif args.command == "stream-hourly-kpis":
        jobs.run_hourly_kpis_stream(spark, args.source, args.out, args.checkpoint, args.lateness)
    elif args.command == "stream-profiles":
        jobs.run_user_tag_profiles_stream(
            spark, args.source, args.out, args.checkpoint, inputs.dictionary(spark, args.folder),
            inputs.districts(spark, args.folder), inputs.stop_words(spark, args.folder))
    elif args.command == "stream-dictionary":
        jobs.run_app_dictionary_stream(spark, args.source, inputs.directory(spark, args.folder),
                                       args.out, args.checkpoint)


if __name__ == "__main__":
    main()
