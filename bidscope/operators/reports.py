"""Grouped reports over the typed ad log.

Every report is one ``groupBy().agg()``: Spark computes partial aggregates in each
task before the shuffle, so a hot key (one app or one city holding a large share of
the rows) is combined map-side and never gathered whole into one task. Text keys treat
null as empty; int keys keep null as its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.measures import (MEASURES, PRICE_SCALE, is_bid, is_win, measure_aggregates,
                                         measure_tests)
from bidscope.functions.text import blank_to_empty
from bidscope.functions.time import event_day

REGION = ["provincename", "cityname"]


def text_keys(names: list[str]) -> list[Column]:
    """Grouping keys for text columns: null counts as empty, text is exact."""
    return [blank_to_empty(n).alias(n) for n in names]


def kpis(df: DataFrame, keys: list[Column | str], rules: str = "standard") -> DataFrame:
    """All eleven measures per group of ``keys`` (columns or names)."""
    return df.groupBy(*keys).agg(*measure_aggregates(rules))


def region_kpis(df: DataFrame, rules: str = "standard") -> DataFrame:
    """The eleven measures per province and city."""
    return kpis(df, text_keys(REGION), rules)


def kpi_cube(df: DataFrame) -> DataFrame:
    """The eleven measures in 12 groupings: by day or over all days, by channel or over all
    channels, and by city, by province or over all regions.

    A column that a grouping sums over is null and its flag (``all_days`` and so on) is true,
    which tells a subtotal from a group whose key is null. Events are aggregated once, to
    the finest groups; the subtotals are sums of those."""
    day, (province, city), channel = "day", REGION, "adplatformproviderid"
    keys = {day: "all_days", province: "all_provinces", city: "all_cities", channel: "all_channels"}
    finest = kpis(df, [event_day().alias(day), *text_keys(REGION), channel])
    groupings = [[*d, *r, *c] for d in ([day], []) for r in (REGION, [province], []) for c in ([channel], [])]
    return (finest.groupingSets([[F.col(k) for k in g] for g in groupings], *keys)
            .agg(*((F.grouping(k) == 1).alias(flag) for k, flag in keys.items()),
                 *(F.sum(m).alias(m) for m in MEASURES)))


def bid_win_curve(df: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate, per channel, that the price to beat is at most ``price``,
    for every price at which a bid was won: ``adplatformproviderid, price, won, at_risk,
    win_probability``.

    A lost bid tells only that the price to beat was higher than it. Such bids count in
    ``at_risk``, the bids that reached the price, up to their own price. Bids are first
    counted by price, so the running totals see one row per price of a channel."""
    level = F.when(F.col("iswin") == 1, F.col("winprice")).otherwise(F.col("bidprice"))
    levels = (df.where(is_bid()).select("adplatformproviderid", level.alias("price"), (F.col("iswin") == 1).alias("won"))
              .where((F.col("price") > 0) & ~F.isnan("price")).groupBy("adplatformproviderid", "price")
              .agg(F.count_if("won").alias("won"), F.count(F.lit(1)).alias("bids")))
    channel = Window.partitionBy("adplatformproviderid")
    from_here = channel.orderBy(F.desc("price"))
    lasting = F.col("at_risk") - F.col("won")
    # A product of shares is the exponential of a sum; from a share of 0 on, all win.
    survival = F.exp(F.sum(F.when(lasting > 0, F.log(lasting / F.col("at_risk")))).over(channel.orderBy("price")))
    certain = F.max(lasting == 0).over(channel.orderBy("price"))
    return (levels.withColumn("at_risk", F.sum("bids").over(from_here)).where("won > 0")
            .select("adplatformproviderid", "price", "won", "at_risk",
                    F.round(F.when(certain, 1.0).otherwise(1 - survival), 12).alias("win_probability")))


def request_funnel(df: DataFrame, keys: list[Column | str], rules: str = "standard") -> DataFrame:
    """Raw, valid and ad requests per group."""
    return df.groupBy(*keys).agg(*measure_aggregates(
        rules, ["raw_requests", "valid_requests", "ad_requests"]))


def auction_counts(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Bids and wins per group."""
    return df.groupBy(*keys).agg(*measure_aggregates("standard", ["bids", "wins"]))


def ad_delivery(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Effective impressions and clicks per group."""
    return df.groupBy(*keys).agg(*measure_aggregates("standard", ["impressions", "clicks"]))


def media_delivery(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Billed impressions and clicks per group."""
    return df.groupBy(*keys).agg(*measure_aggregates(
        "standard", ["media_impressions", "media_clicks"]))


def spend_and_cost(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Money on won auctions per group."""
    return df.groupBy(*keys).agg(*measure_aggregates("standard", ["spend", "cost"]))


def event_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of rows (``ct``) per group of text keys, repeats included."""
    return df.groupBy(*text_keys(keys)).agg(F.count(F.lit(1)).alias("ct"))


def order_by_count(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Groups by ascending count, ties broken by the keys in binary text order."""
    return counts.orderBy(F.col("ct").asc(), *[F.col(k).asc() for k in keys])


def distinct_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Exact number of distinct values of one column, as a single row."""
    return df.agg(F.count_distinct(F.col(column)).alias(alias))


def region_rates(df: DataFrame) -> DataFrame:
    """Bids, wins, impressions, clicks, win rate and click-through rate per city.
    A rate is null when its divisor is 0."""
    counts = df.groupBy(*text_keys(REGION)).agg(*measure_aggregates(
        "standard", ["bids", "wins", "impressions", "clicks"]))
    return counts.select(
        *REGION, "bids", "wins", "impressions", "clicks",
        (F.col("wins") / F.nullif(F.col("bids"), F.lit(0))).alias("win_rate"),
        (F.col("clicks") / F.nullif(F.col("impressions"), F.lit(0))).alias("ctr"),
    )


def top_spend_cities(df: DataFrame, per_province: int = 3) -> DataFrame:
    """The ``per_province`` cities with the highest spend in each province, ranked
    from 1 (ties by city name). Spend is aggregated first, so the ranking window only
    sees one row per city."""
    spend = df.groupBy(*text_keys(REGION)).agg(
        F.coalesce(F.sum(F.when(is_win(), F.col("winprice") / PRICE_SCALE)), F.lit(0.0))
        .alias("spend"))
    w = Window.partitionBy("provincename").orderBy(F.col("spend").desc(), F.col("cityname").asc())
    return (spend.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= per_province)
            .select("provincename", "cityname", "spend", F.col("rank").cast("int")))


def top_by_count(counts: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``key`` ascending, ranked from
    1. Spark keeps a k-row heap per task and merges the heaps, so nothing is sorted
    whole."""
    top = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_apps_by_impressions(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` app ids with the most effective impressions (ids with none take
    part with 0)."""
    counts = (df.where(F.col("appid") != "")
              .groupBy("appid")
              .agg(F.count_if(measure_tests()["impressions"]).alias("impressions")))
    return top_by_count(counts, "appid", "impressions", k)
