"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_empty(c: Column | str) -> Column:
    """Null text counts as empty text."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def non_empty(c: Column | str) -> Column:
    """True when the text is neither null nor empty (no trimming)."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) != F.lit("")


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as JVM strings count it (an emoji counts 2)."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def split_keep_empty(c: Column, delimiter_regex: str) -> Column:
    """Split at every delimiter, keeping empty and trailing fields; null gives ['']."""
    return F.split(F.coalesce(c, F.lit("")), delimiter_regex, -1)
