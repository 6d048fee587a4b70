"""The incremental daily report: however files are delivered, it equals one made from the
last copy of each file. All log lines are made up for the test."""

from __future__ import annotations

import glob
import os
from datetime import date

import pytest

from bidscope.operators.deliveries import create_store, load_delivery, read_daily_report
from bidscope.schema import FIELD_COUNT, position_of
from bidscope.session import new_run_folder

SCHEMA = "file_name string, line string"


def line(time: str, mode: int = 1) -> str:
    fields = ["0"] * FIELD_COUNT
    for name, value in (("requestdate", time), ("requestmode", mode), ("processnode", 3), ("iseffective", 1)):
        fields[position_of(name)] = str(value)
    return ",".join(fields)


def test_redelivered_files_replace_their_earlier_copy(spark):
    store = new_run_folder(spark, "deliveries-test")
    create_store(spark, store)
    first, second, third = date(2026, 10, 1), date(2026, 10, 2), date(2026, 10, 3)

    def load(number: int, *rows: tuple[str, str]) -> dict:
        load_delivery(spark.createDataFrame(rows, SCHEMA), store, number)
        return {r.day: tuple(r)[1:] for r in read_daily_report(spark, store).collect()}

    assert load(1, ("a", line(f"{first} 10:00:00")), ("a", line(f"{second} 10:00:00", 2)),
                ("b", line(f"{second} 11:00:00", 3)), ("b", line("no time")), ("c", line(f"{third} 00:00:00"))) == {
        first: (1, 1, 1, 1, 0, 0), second: (2, 0, 0, 0, 1, 1), None: (1, 1, 1, 1, 0, 0), third: (1, 1, 1, 1, 0, 0)}
    # File b comes again with other rows: its old day, its new one and the null day change.
    assert load(2, ("b", line(f"{first} 11:00:00")), ("b", line(f"{first} 11:00:00"))) == {
        first: (3, 3, 3, 3, 0, 0), second: (1, 0, 0, 0, 1, 0), third: (1, 1, 1, 1, 0, 0)}
    # Without a valid line a file still replaces its earlier copy.
    assert load(3, ("c", "cut,short")) == {first: (3, 3, 3, 3, 0, 0), second: (1, 0, 0, 0, 1, 0)}
    # A delivery that broke off before its last step doesn't count.
    spark.createDataFrame([(first, 99, 0, 0, 0, 0, 0)], spark.read.parquet(f"{store}/report").drop("delivery").schema) \
        .write.parquet(f"{store}/report/delivery=4")
    assert load(5, ("d", line(f"{third} 12:00:00")))[first] == (3, 3, 3, 3, 0, 0)


def test_only_touched_days_are_counted_again(spark):
    store = new_run_folder(spark, "deliveries-test")
    create_store(spark, store)
    load_delivery(spark.createDataFrame([("a", line("2026-10-01 10:00:00"))], SCHEMA), store, 1)
    load_delivery(spark.createDataFrame([("b", line("2026-10-02 10:00:00"))], SCHEMA), store, 2)
    changed = spark.read.parquet(f"{store}/report/delivery=2").collect()
    assert [r.day for r in changed] == [date(2026, 10, 2)]
    days = glob.glob(f"{store.removeprefix('file:')}/log/delivery=*/day=*")
    assert sorted(map(os.path.basename, days)) == ["day=2026-10-01", "day=2026-10-02"]
    with pytest.raises(Exception):
        create_store(spark, store)
