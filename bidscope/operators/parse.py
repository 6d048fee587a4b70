"""Raw log lines to fields and to the typed ad log.

A line is split at every comma, keeping empty fields, with no quoting: a comma inside a
title shifts the later fields. Lines with fewer than 85 fields are skipped, and fields
after the 85th are ignored. A bad number becomes 0 and the row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.numbers import is_double_text, is_int_text, parse_double, parse_int
from bidscope.schema import AD_LOG_FIELDS, FIELD_COUNT, I, S, numeric_fields, position_of


def split_lines(raw: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``fields``, the line split at every comma with empty fields kept."""
    return raw.withColumn("fields", F.split(F.col(line), ",", -1))


def split_valid_lines(raw: DataFrame, line: str = "line") -> DataFrame:
    """Split lines that have at least the 85 log fields. Lines are kept by counting
    commas first, so each kept line is split once (a filter on the split's size would
    split every line twice)."""
    return split_lines(valid_lines(raw, line), line)


def field(i: int) -> F.Column:
    return F.get(F.col("fields"), i)


def comma_count(line: F.Column) -> F.Column:
    """Number of commas in the line (fields minus one), without splitting it."""
    return F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))


def nth_field(line: F.Column, i: int) -> F.Column:
    """Field ``i`` (from 0) of a line that has more than ``i`` fields. Cuts the text
    between the i-th and (i+1)-th comma directly on the line's bytes, so reading a few
    fields of a long line allocates only those fields."""
    return F.substring_index(F.substring_index(line, ",", i + 1), ",", -1)


def valid_lines(raw: DataFrame, line: str = "line") -> DataFrame:
    """Lines with at least the 85 log fields (84 commas), unsplit."""
    return raw.where(comma_count(F.col(line)) >= FIELD_COUNT - 1)


def _typed(f: F.Column, kind: str) -> F.Column:
    return f if kind == S else parse_int(f) if kind == I else parse_double(f)


def raw_fields(raw: DataFrame, names: list[str], line: str = "line") -> DataFrame:
    """Selected fields of the valid lines as untyped text, by log field name."""
    return valid_lines(raw, line).select(
        *[nth_field(F.col(line), position_of(n)).alias(n) for n in names])


def typed_fields(raw: DataFrame, names: list[str], line: str = "line") -> DataFrame:
    """Selected fields of the valid lines, typed like the ad log (bad numbers are 0).
    Meant for a few fields; ``parse_ad_log`` splits each line once for all of them."""
    types = dict(AD_LOG_FIELDS)
    return valid_lines(raw, line).select(
        *[_typed(nth_field(F.col(line), position_of(n)), types[n]).alias(n) for n in names])


def parse_ad_log(raw: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed 85-column ad log from raw lines: one split per line, one projection.
    Columns of ``raw`` named in ``keep`` come first."""
    return split_valid_lines(raw, line).select(
        *keep, *[_typed(field(i), kind).alias(n) for i, (n, kind) in enumerate(AD_LOG_FIELDS)])


def raw_regions(raw: DataFrame, line: str = "line") -> DataFrame:
    """Province and city text of the valid lines, with no other parsing."""
    return raw_fields(raw, ["provincename", "cityname"], line)


def rejected_lines(raw: DataFrame, line: str = "line") -> DataFrame:
    """Lines that ingest skips, with their field count (an empty line has 1 field)."""
    return (split_lines(raw, line)
            .select(F.col(line).alias("line"), F.size("fields").cast("int").alias("fields"))
            .where(F.col("fields") < FIELD_COUNT))


def numeric_parse_failures(raw: DataFrame, line: str = "line") -> DataFrame:
    """For each int and double field, how many valid lines hold an empty value and how
    many a non-empty value that is not a number.

    Each valid line is expanded into its 37 numeric (position, text) pairs and one small
    validity expression is applied to all of them; the counts combine per position
    inside each task, so only 37 partial rows per task reach the shuffle."""
    nums = numeric_fields()
    pairs = F.array(*[F.struct(F.lit(pos).alias("position"), F.lit(kind == I).alias("is_int"),
                               field(pos).alias("text")) for pos, _, kind in nums])
    values = split_valid_lines(raw, line).select(F.inline(pairs))
    text = F.col("text")
    valid = F.when(F.col("is_int"), is_int_text(text)).otherwise(is_double_text(text))
    counts = values.groupBy("position").agg(
        F.count_if(text == "").alias("empty"),
        F.count_if((text != "") & ~valid).alias("invalid"))
    fields = raw.sparkSession.createDataFrame([(name, pos) for pos, name, _ in nums],
                                              "column_name string, position int")
    none = F.lit(0).cast("long")
    return (fields.join(F.broadcast(counts), "position", "left")
            .select("column_name", "position", F.coalesce("empty", none).alias("empty"),
                    F.coalesce("invalid", none).alias("invalid")))
