"""Tag rules: each family turns one event into zero or more tag texts.

Families and their prefixes: ad slot (``LC``, ``LN``), app (``APP``), channel (``CN``),
operating system, network and carrier codes (``D0001``, ``D0002``, ``D0003``),
keywords (``K``), region (``ZP``, ``ZL``) and business district (``SN``). No family's
prefix starts another's, so tags of different families never collide. An event carries
each of its tags once, with weight 1.

The app and district families need a lookup (app dictionary, stored geocoding replies)
and the keyword family a stop-word filter; the operators in ``operators.tagging``
resolve those. The functions here are plain per-row expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidscope.functions.text import non_empty, split_keep_empty, utf16_length

# Operating-system codes by the log's client value; anything else is "other".
OS_TAGS = [(1, "D00010001"), (2, "D00010002"), (3, "D00010003")]
OS_OTHER = "D00010004"
# Network codes by the logged network name, matched exactly. The WIFI code ends in a
# space, as downstream profile consumers expect it.
NETWORK_TAGS = [("WIFI", "D00020001 "), ("4G", "D00020002"), ("3G", "D00020003"),
                ("2G", "D00020004")]
NETWORK_OTHER = "D00020005"
# Carrier codes by the logged carrier name (China Mobile, Unicom, Telecom), exact text.
CARRIER_TAGS = [("移动", "D00030001"), ("联通", "D00030002"), ("电信", "D00030003")]
CARRIER_OTHER = "D00030004"

APP_UNKNOWN = "未知"  # app name used when neither the log nor the dictionary has one
KEYWORD_MIN_UNITS, KEYWORD_MAX_UNITS = 3, 8  # kept keyword lengths, in UTF-16 units

FAMILIES = ["slot", "app", "channel", "os", "network", "carrier", "keyword", "region",
            "district"]


def _one(tag: Column) -> Column:
    """A single optional tag as an array (empty when the tag is null)."""
    return F.array_compact(F.array(tag))


def slot_tags() -> Column:
    """LC plus the slot code, zero-padded below 10 (LC09, LC0-1, LC123); LN plus the
    slot name when it is non-empty."""
    code = F.col("adspacetype")
    lc = F.when(code > 9, F.concat(F.lit("LC"), code.cast("string"))).when(
        code.isNotNull(), F.concat(F.lit("LC0"), code.cast("string")))
    ln = F.when(non_empty("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename")))
    return F.array_compact(F.array(lc, ln))


def app_tag(dictionary_name: Column, dictionary_hit: Column) -> Column:
    """APP plus the logged name; else plus the dictionary's name (possibly empty);
    else APP未知."""
    name = F.when(non_empty("appname"), F.col("appname")).when(
        dictionary_hit, F.coalesce(dictionary_name, F.lit(""))).otherwise(F.lit(APP_UNKNOWN))
    return F.concat(F.lit("APP"), name)


def channel_tags() -> Column:
    """CN plus the channel id in plain decimal."""
    return _one(F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string")))


def _code(column: str, table: list, other: str) -> Column:
    c = F.col(column)
    expr = None
    for value, tag in table:
        expr = (F.when(c == value, F.lit(tag)) if expr is None
                else expr.when(c == value, F.lit(tag)))
    return expr.otherwise(F.lit(other))


def os_tags() -> Column:
    return F.array(_code("client", OS_TAGS, OS_OTHER))


def network_tags() -> Column:
    return F.array(_code("networkmannername", NETWORK_TAGS, NETWORK_OTHER))


def carrier_tags() -> Column:
    return F.array(_code("ispname", CARRIER_TAGS, CARRIER_OTHER))


def region_tags() -> Column:
    """ZP plus the province and ZL plus the city, each when non-empty."""
    zp = F.when(non_empty("provincename"), F.concat(F.lit("ZP"), F.col("provincename")))
    zl = F.when(non_empty("cityname"), F.concat(F.lit("ZL"), F.col("cityname")))
    return F.array_compact(F.array(zp, zl))


def keyword_tokens() -> Column:
    """Distinct tokens of the pipe-separated keywords, 3 to 8 UTF-16 units long.
    Stop words are removed later by a join."""
    tokens = split_keep_empty(F.col("keywords"), r"\|")
    kept = F.filter(tokens, lambda t: utf16_length(t).between(KEYWORD_MIN_UNITS,
                                                               KEYWORD_MAX_UNITS))
    return F.array_distinct(kept)


def keyword_tags() -> Column:
    return F.transform(keyword_tokens(), lambda t: F.concat(F.lit("K"), t))


def district_tag(business: Column) -> Column:
    """SN plus the business district when it is non-empty."""
    return F.when(F.coalesce(business, F.lit("")) != "", F.concat(F.lit("SN"), business))


def direct_tags() -> Column:
    """All tags that need no lookup: slot, channel, os, network, carrier, region."""
    return F.concat(slot_tags(), channel_tags(), os_tags(), network_tags(), carrier_tags(),
                    region_tags())
