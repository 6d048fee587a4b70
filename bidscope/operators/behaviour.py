"""What users do over time: which impression a click belongs to, visits, bursts of clicks,
how often users see an advertiser, and what each channel adds to clicked sessions.

Log times have whole seconds. The operators that need an order first combine all rows of a
session or user in the same second, so even a key that holds much of the log brings at most
one row per second to the task that sorts it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.measures import measure_tests
from bidscope.functions.time import event_time
from bidscope.operators.identity import identified_events

#: A visit ends when the next event comes later than this.
VISIT_GAP_MINUTES = 30
#: Clicks within this time count together, and so many make a burst.
BURST_SECONDS, BURST_CLICKS = 600, 3
_BLOCK_SECONDS = 6 * 3600


def is_impression() -> Column:
    return measure_tests()["impressions"]


def is_click() -> Column:
    return measure_tests()["clicks"]


def seconds(time: Column | str) -> Column:
    """A time without zone as seconds since 1970, whatever the session's time zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            F.col(time) if isinstance(time, str) else time)


def attribute_clicks(events: DataFrame) -> DataFrame:
    """Every effective click with the last effective impression before it, or in the same
    second, in its session: ``sessionid, clicked_at, shown_at, delay_seconds, advertisersid,
    adcreativeid``.

    Of several impressions in one second, that with the smallest advertiser and creative
    counts, nulls last. Clicks without an earlier impression, or without a readable time,
    stay with nulls; repeated clicks repeat."""
    # False sorts before true, so a null id comes last.
    ids = ["advertisersid", "adcreativeid"]
    shown = F.struct(*(c for i in ids for c in (F.col(i).isNull().alias(f"no_{i}"), F.col(i))))
    timed = events.select("sessionid", event_time().alias("at"), is_impression().alias("impression"),
                          is_click().alias("click"), shown.alias("ad"))
    moments = (timed.where("at is not null and (impression or click)").groupBy("sessionid", "at")
               .agg(F.min(F.when(F.col("impression"), F.col("ad"))).alias("ad"), F.bool_or("click").alias("click")))
    seen = F.when(F.col("ad").isNotNull(), F.struct(F.col("at").alias("shown_at"), "ad"))
    last = (moments.withColumn("last", F.last(seen, ignorenulls=True).over(
                Window.partitionBy("sessionid").orderBy("at")))
            .where("click and last is not null").select("sessionid", "at", "last"))
    return (timed.where("click").select("sessionid", "at").join(last, ["sessionid", "at"], "left")
            .select("sessionid", F.col("at").alias("clicked_at"), "last.shown_at",
                    (seconds("at") - seconds("last.shown_at")).alias("delay_seconds"),
                    *(f"last.ad.{i}" for i in ids)))


def _user_moments(events: DataFrame) -> DataFrame:
    """Events, impressions and clicks per user key and second."""
    return (identified_events(events).select("user_key", event_time().alias("at"),
                                             is_impression().alias("impression"), is_click().alias("click"))
            .where("at is not null").groupBy("user_key", "at")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if("impression").alias("impressions"),
                 F.count_if("click").alias("clicks")))


def user_visits(events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Each user's events split into visits: an event that comes at most ``gap_minutes``
    after the one before it belongs to the same visit. Rows without a user key or a
    readable time are left out; session ids play no part."""
    # Half a second more than the gap, so that exactly the gap still joins two events.
    visit = F.session_window("at", f"{60 * gap_minutes} seconds 500 milliseconds")
    return (_user_moments(events).groupBy("user_key", visit)
            .agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"),
                 *(F.sum(c).alias(c) for c in ("events", "impressions", "clicks")))
            .select("user_key", "started_at", "ended_at",
                    (seconds("ended_at") - seconds("started_at")).alias("duration_seconds"),
                    "events", "impressions", "clicks"))


def click_bursts(events: DataFrame, within: int = BURST_SECONDS, least: int = BURST_CLICKS) -> DataFrame:
    """For every second in which a user clicked, the user's effective clicks from ``within``
    seconds before it up to it, and whether they are at least ``least``.

    A user's clicks are counted in blocks of six hours. The last ``within`` seconds of a
    block are sent to the next one too, so no task gets all clicks of a busy user."""
    clicks = (identified_events(events).where(is_click())
              .select("user_key", event_time().alias("clicked_at")).where("clicked_at is not null")
              .groupBy("user_key", "clicked_at").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("second", seconds("clicked_at")))
    block = lambda second: F.floor(second / _BLOCK_SECONDS)
    own = block(F.col("second"))
    spread = clicks.withColumn("block", F.explode(F.array_distinct(F.array(own, block(F.col("second") + within)))))
    recent = Window.partitionBy("user_key", "block").orderBy("second").rangeBetween(-within, 0)
    return (spread.withColumn("clicks", F.sum("n").over(recent)).where(F.col("block") == own)
            .select("user_key", "clicked_at", "clicks", (F.col("clicks") >= least).alias("burst")))


def reach_frequency(events: DataFrame) -> DataFrame:
    """How many users saw an advertiser's ads once, twice and so on: ``advertisersid,
    frequency, users``. Impressions are first counted per advertiser and user, so an
    advertiser with most of the log is spread over tasks by user."""
    seen = (identified_events(events).where(is_impression()).groupBy("advertisersid", "user_key")
            .agg(F.count(F.lit(1)).alias("frequency")))
    return seen.groupBy("advertisersid", "frequency").agg(F.count(F.lit(1)).alias("users"))


_START, _CLICK, _NONE = "start", "click", "none"


def channel_steps(events: DataFrame) -> DataFrame:
    """How often a session goes from one channel's impression to another's: ``source,
    target, steps``. Every session with an impression goes from ``start`` through the
    channels of its effective impressions, by time and then by id, to ``click`` or ``none``.
    Impressions after the first effective click don't count.

    Steps from a channel to itself are left out: they change no chance of ever reaching a
    click. So repeated impressions of one second can be taken once. Impressions without a
    channel id don't count."""
    timed = (events.select("sessionid", event_time().alias("at"), "adplatformproviderid",
                           is_impression().alias("impression"), is_click().alias("click"))
             .where("at is not null and (impression or click)"))
    clicked = timed.where("click").groupBy("sessionid").agg(F.min("at").alias("clicked_at"))
    shown = timed.where("impression and adplatformproviderid is not null").select("sessionid", "at", "adplatformproviderid").distinct()
    order = Window.partitionBy("sessionid").orderBy("at", "adplatformproviderid")
    channel = F.col("adplatformproviderid").cast("string")
    ahead = (shown.join(clicked, "sessionid", "left").where("clicked_at is null or at <= clicked_at")
             .select(channel.alias("channel"), F.lag(channel).over(order).alias("before"),
                     F.lead(channel).over(order).isNull().alias("last"), F.col("clicked_at").isNotNull().alias("click")))
    steps = F.array_compact(F.array(
        F.struct(F.coalesce("before", F.lit(_START)).alias("source"), F.col("channel").alias("target")),
        F.when(F.col("last"), F.struct(F.col("channel").alias("source"), F.when(
            F.col("click"), _CLICK).otherwise(_NONE).alias("target")))))
    return (ahead.select(F.inline(steps)).where("source != target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("steps")))


def removal_effects(steps: list[tuple[str, str, int]]) -> dict[str, tuple[float, float]]:
    """Each channel's removal effect and credit from the counts of ``channel_steps``.

    A removed channel loses the sessions that would pass it and then click: the chance of
    ever reaching it times that of a click from there. Both follow from the expected number
    of visits between channels, the inverse of one matrix."""
    channels = sorted({c for s, t, _ in steps for c in (s, t)} - {_START, _CLICK, _NONE})
    at = {c: i for i, c in enumerate([_START, *channels])}
    between, clicks = np.zeros((len(at), len(at))), np.zeros(len(at))
    total = np.zeros(len(at))
    for source, target, n in steps:
        total[at[source]] += n
        if target in at:
            between[at[source], at[target]] += n
        elif target == _CLICK:
            clicks[at[source]] += n
    paths = clicks.sum()
    if not paths:
        return {c: (0.0, 0.0) for c in channels}
    visits = np.linalg.inv(np.eye(len(at)) - between / total[:, None])
    click = visits @ (clicks / total)
    lost = visits[0] / visits.diagonal() * click / click[0]
    return {c: (float(lost[at[c]]), float(lost[at[c]] / lost[1:].sum() * paths)) for c in channels}


def channel_credits(events: DataFrame) -> DataFrame:
    """The credit of every channel for the clicked sessions: ``adplatformproviderid,
    removal_effect, credit``. Credits add up to the number of sessions that click after an
    impression. Only the step counts, one row per pair of channels, come to the driver."""
    effects = removal_effects([tuple(r) for r in channel_steps(events).collect()])
    return events.sparkSession.createDataFrame(
        [(int(c), *e) for c, e in effects.items()], "adplatformproviderid int, removal_effect double, credit double")
