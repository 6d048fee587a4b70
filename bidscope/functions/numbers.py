"""Number parsing with the JVM's lenient-but-strict rules used by the log writer.

Raw log fields are text. An int field holds a value only when the whole text is an
optional sign and decimal digits (digits of any script count, as for
``Integer.parseInt``) within the 32-bit range. A double field holds a value when,
after dropping surrounding spaces and control characters, it is a signed decimal with
an optional point, exponent and ``f``/``F``/``d``/``D`` suffix, or ``NaN`` or
``Infinity`` (as ``Double.parseDouble`` reads it). Anything else parses to 0 on ingest.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"\A[+-]?[0-9]+\z"
DOUBLE_TEXT = r"\A[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))\z"
# Characters at or below U+0020 are what the JVM trims around a double.
EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


@lru_cache(maxsize=1)
def _digit_translation() -> tuple[str, str]:
    """Every non-ASCII decimal digit (Unicode category Nd) of the Basic Multilingual
    Plane and its ASCII value. The JVM reads digits one UTF-16 unit at a time, so digits
    outside that plane are not numbers to it and are left alone."""
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(text: Column) -> Column:
    """Rewrite decimal digits of any script as ASCII digits."""
    src, dst = _digit_translation()
    return F.translate(text, src, dst)


NON_ASCII = r"[^\x00-\x7F]"


def _int_value(text: Column) -> Column:
    """The int value of valid text, else null. Plain ASCII text is cast directly; only
    text with non-ASCII characters pays for the digit translation."""
    direct = F.when(text.rlike(INT_TEXT), text.try_cast("int"))
    digits = ascii_digits(text)
    translated = F.when(digits.rlike(INT_TEXT), digits.try_cast("int"))
    return F.when(text.rlike(NON_ASCII), translated).otherwise(direct)


def is_int_text(text: Column) -> Column:
    """True when the text is a valid 32-bit integer; null text gives false."""
    return F.coalesce(_int_value(text).isNotNull(), F.lit(False))


def is_double_text(text: Column) -> Column:
    """True when the text reads as a double; null text gives false."""
    trimmed = F.regexp_replace(text, EDGE_CONTROL, "")
    return F.coalesce(trimmed.rlike(DOUBLE_TEXT), F.lit(False))


def parse_int(text: Column) -> Column:
    """The field's int value, or 0 when the text is empty or not a valid int."""
    return F.coalesce(_int_value(text), F.lit(0))


def parse_double(text: Column) -> Column:
    """The field's double value, or 0.0 when the text is empty or not a number."""
    trimmed = F.regexp_replace(text, EDGE_CONTROL, "")
    return F.coalesce(F.when(trimmed.rlike(DOUBLE_TEXT), trimmed.try_cast("double")),
                      F.lit(0.0))
