"""Raw-line splitting and number parsing against a plain-Python model of the JVM
parsing rules, on small hand-made lines that include odd cases."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from bidscope.functions.numbers import is_double_text, is_int_text, parse_double, parse_int
from bidscope.operators import parse as P
from bidscope.plans import raw
from bidscope.schema import AD_LOG_FIELDS, FIELD_COUNT, ad_log_schema
from bidscope.sources.readers import read_ad_log


def java_int_or_none(text: str) -> int | None:
    """Integer.parseInt semantics: optional sign, decimal digits of any script in the
    Basic Multilingual Plane, 32-bit range; None when the text is not a valid int."""
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all(ch.isdecimal() and ord(ch) < 0x10000 for ch in body):
        return None
    value = int("".join(str(int(ch)) for ch in body)) * (-1 if text[:1] == "-" else 1)
    return value if -2**31 <= value < 2**31 else None


def java_int(text: str) -> int:
    value = java_int_or_none(text)
    return 0 if value is None else value


def java_double(text: str) -> float:
    t = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", text)
    if not re.fullmatch(r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))", t):
        return 0.0
    return float(re.sub(r"[fFdD]$", "", t))


INT_CASES = ["7", "+7", "-0", "", " 7", "7 ", "1.5", "2147483647", "2147483648", "-2147483648",
             "x", "+", "-", "٣", "۱۲", "１２", "1e3", "007", "3\r", "\U0001D7D1"]
DOUBLE_CASES = ["1.5", "1e3", "1d", "1F", "", "inf", "NaN", "-Infinity", " 2.5 ", "\t3\n", ".5",
                "5.", "x", "1,5", "0x10", "1e", "+-1", "٣", "1.5e-3D"]


def test_int_rules(spark):
    df = spark.createDataFrame([(s,) for s in INT_CASES], "t string")
    got = df.select("t", parse_int(F.col("t")).alias("v"), is_int_text(F.col("t")).alias("ok")).collect()
    for r in got:
        assert r.v == java_int(r.t), r.t
        assert r.ok == (java_int_or_none(r.t) is not None), r.t


def test_double_rules(spark):
    df = spark.createDataFrame([(s,) for s in DOUBLE_CASES], "t string")
    got = df.select("t", parse_double(F.col("t")).alias("v"), is_double_text(F.col("t")).alias("ok")).collect()
    for r in got:
        expected = java_double(r.t)
        if expected != expected:
            assert r.v != r.v, r.t
        else:
            assert r.v == expected, r.t
    oks = {r.t: r.ok for r in got}
    assert oks["1d"] and oks[" 2.5 "] and oks["NaN"] and not oks["inf"] and not oks[""]
    assert not oks["0x10"] and not oks["٣"]


def _types(schema):
    return [(f.name, f.dataType) for f in schema]


def _line(fields: list[str]) -> str:
    return ",".join(fields)


def _fields(**overrides) -> list[str]:
    values = []
    for name, kind in AD_LOG_FIELDS:
        values.append(overrides.get(name, {"string": f"{name}v", "int": "1", "double": "0.5"}[kind]))
    return values


def test_field_counts_and_quotes(spark):
    # Made-up log lines, some deliberately damaged, for this test.
    base = _fields(requestmode="2", title='"a,b"')
    lines = [
        _line(_fields()[:84]),                 # 84 fields: dropped
        _line(_fields()),                      # 85: kept
        _line(_fields() + ["extra"]),          # 86: kept, extra ignored
        _line(base),                           # quoted comma shifts later fields
        "",                                    # empty line: 1 field
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = P.parse_ad_log(df).collect()
    assert len(parsed) == 3
    assert parsed[0].mediatype == 1 and parsed[1].mediatype == 1
    shifted = parsed[2]
    assert shifted.title == '"a' and shifted.keywords == 'b"'
    rejected = sorted((r.fields for r in P.rejected_lines(df).collect()))
    assert rejected == [1, 84]


def test_parse_types_match_schema(spark):
    df = spark.createDataFrame([(_line(_fields(adorderid="x", winprice="1e3")),)], "line string")
    out = P.parse_ad_log(df)
    assert _types(out.schema) == _types(ad_log_schema())
    row = out.collect()[0]
    assert row.adorderid == 0 and row.winprice == 1000.0 and row.sessionid == "sessionidv"
    assert len(out.columns) == FIELD_COUNT


def test_numeric_parse_failures_against_python(spark, small):
    lines = [r.line for r in spark.read.parquet(f"{small}/raw_log_lines.parquet").collect()]
    kept = [ln.split(",") for ln in lines if len(ln.split(",")) >= FIELD_COUNT]
    expected = {}
    for pos, (name, kind) in enumerate(AD_LOG_FIELDS):
        if kind == "string":
            continue
        empty = sum(1 for f in kept if f[pos] == "")
        if kind == "int":
            bad = sum(1 for f in kept if f[pos] != "" and java_int_or_none(f[pos]) is None)
        else:
            bad = sum(1 for f in kept if f[pos] != "" and not re.fullmatch(
                r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))",
                re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", f[pos])))
        expected[name] = (pos, empty, bad)
    got = {r.column_name: (r.position, r.empty, r.invalid)
           for r in raw.numeric_parse_failures(spark, small).collect()}
    assert got == expected
    assert len(got) == 37


def test_ingest_round_trip(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/raw_log_lines.parquet")
    lines.select("line").write.text(f"{scratch}/text")
    raw.ingest_to_parquet(spark, f"{scratch}/text", f"{scratch}/typed")
    typed = spark.read.parquet(f"{scratch}/typed")
    assert _types(typed.schema) == _types(ad_log_schema())
    # Text files end lines at \n, \r\n or \r, so a trailing \r is not part of a line.
    expected = P.parse_ad_log(lines.select(F.regexp_replace("line", "\r$", "").alias("line")))
    assert typed.count() == expected.count()
    assert typed.exceptAll(expected).count() == 0 and expected.exceptAll(typed).count() == 0


def test_event_time_reads_only_real_times(spark):
    from bidscope.functions.time import event_day, event_hour, event_time
    texts = ["2026-10-01 23:59:59", "2026/10/01 10:00:00", "", None, "2026-02-30 10:00:00",
             "2026-10-01 24:00:00", "2026-10-01 10:60:00", "2026-10-01 10:00:60", "2026-10-01 7:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "requestdate string")
    rows = df.select(event_time().alias("t"), event_day().alias("d"), event_hour().alias("h")).collect()
    assert str(rows[0].t) == "2026-10-01 23:59:59" and str(rows[0].d) == "2026-10-01"
    assert str(rows[0].h) == "2026-10-01 23:00:00"
    assert all(r.t is None and r.d is None and r.h is None for r in rows[1:])


def test_log_files_name_the_longitude_either_way(spark, scratch):
    spark.createDataFrame([("s1", "116.3")], "sessionid string, long string").write.parquet(f"{scratch}/log")
    spark.createDataFrame([("s2", "121.5")], "sessionid string, longitude string").write.mode("append").parquet(f"{scratch}/log")
    log = read_ad_log(spark, f"{scratch}/log")
    assert set(log.columns) == {"sessionid", "longitude"}
    assert {(r.sessionid, r.longitude) for r in log.collect()} == {("s1", "116.3"), ("s2", "121.5")}
