"""Streaming jobs.

* ``stream_region_kpis``: running per-city totals kept in Spark's state store
  (update mode); each micro-batch upserts the cities it changed.
* ``stream_user_tag_profiles``: each micro-batch is profiled with the batch code (tags
  aggregated per user before any lookup join) and its weight increments are stored;
  the profile is the sum of increments. No unbounded state store is needed.
* ``stream_app_dictionary_updates``: each micro-batch of dictionary lines is merged
  into the latest directory snapshot, giving a new snapshot; the highest line number
  of a key wins whichever batch it came in.
* ``stream_hourly_kpis_watermarked``: hourly measures by event time; an hour is
  emitted once the watermark (latest event time minus the lateness bound) passes its
  end, and rows older than the watermark are dropped.
* ``stream_click_matches``: impressions and clicks are joined as two streams within a time
  bound, after which their state is dropped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from bidscope.functions.measures import MEASURES, measure_aggregates
from bidscope.functions.time import event_hour, event_instant
from bidscope.operators import lookups as L
from bidscope.operators import reports as R
from bidscope.operators import tagging as TG
from bidscope.schema import ad_log_schema
from bidscope.streaming import sinks

_LINE_SCHEMA = "line_no bigint, line string"
_REGION_STATE = sinks.latest_of(R.REGION)
_PROFILE_STATE = sinks.sum_of(["user_key", "tag"], "weight")


def _events_stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    """Ad-log files as they arrive. Those of older writers have their longitude in ``long``."""
    reader = spark.readStream.schema(ad_log_schema().add("long", "string"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).withColumn("longitude", F.coalesce("longitude", "long")).drop("long")


def _run(query_writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery | None:
    """Starts the query. Without ``trigger`` it processes everything available now and
    returns when done; with one (for example ``{"processingTime": "1 minute"}``) it keeps
    running and the started query is returned."""
    writer = query_writer.option("checkpointLocation", checkpoint)
    if trigger is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(**trigger).start()


def run_region_kpis_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           files_per_batch: int | None = None,
                           trigger: dict | None = None) -> StreamingQuery | None:
    """Processes every not-yet-seen file of ``source`` (a folder or glob of ad-log
    Parquet files) and updates the per-city totals stored in ``out``."""
    events = _events_stream(spark, source, files_per_batch)
    totals = events.groupBy(*R.text_keys(R.REGION)).agg(*measure_aggregates())
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: sinks.write_batch(df, out, bid)))
    return _run(writer, checkpoint, trigger)


def read_region_kpis(spark: SparkSession, out: str) -> DataFrame:
    """Current per-city totals of a region KPI stream."""
    return sinks.read_state(spark, out, _REGION_STATE)


def compact_region_kpis(spark: SparkSession, out: str) -> int:
    """Folds the written updates into one snapshot row per city, so reads stay
    proportional to the number of cities plus recent updates."""
    return sinks.write_snapshot(spark, out, _REGION_STATE)


def run_user_tag_profiles_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                                 dictionary: DataFrame, districts: DataFrame,
                                 stop: DataFrame, files_per_batch: int | None = None,
                                 trigger: dict | None = None) -> StreamingQuery | None:
    """Profiles every not-yet-seen ad-log file of ``source`` and stores the weight
    increments per (user_key, tag) in ``out``. The static lookups are persisted (memory,
    spilling to disk) for a run to completion, since every micro-batch reads them."""
    events = _events_stream(spark, source, files_per_batch)
    lookups = [t.persist(StorageLevel.MEMORY_AND_DISK) for t in (dictionary, districts, stop)]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(TG.user_profiles(batch, *lookups), out, batch_id)

    if trigger is not None:
        return _run(events.writeStream.foreachBatch(upsert), checkpoint, trigger)
    try:
        return _run(events.writeStream.foreachBatch(upsert), checkpoint)
    finally:
        for t in lookups:
            t.unpersist()


def read_user_tag_profiles(spark: SparkSession, out: str) -> DataFrame:
    """Current (user_key, tag, weight) of a profile stream: the newest compacted totals
    plus the increments written since."""
    return sinks.read_state(spark, out, _PROFILE_STATE)


def compact_user_tag_profiles(spark: SparkSession, out: str) -> int:
    """Folds the increments of a profile stream into a new totals snapshot, so reads stay
    proportional to the recent increments rather than the stream's whole history. Safe
    to run while the stream runs."""
    return sinks.write_snapshot(spark, out, _PROFILE_STATE)


def run_app_dictionary_stream(spark: SparkSession, source: str, directory: DataFrame,
                              out: str, checkpoint: str,
                              files_per_batch: int | None = None,
                              trigger: dict | None = None) -> StreamingQuery | None:
    """Applies every not-yet-seen file of dictionary lines (Parquet ``line_no``,
    ``line``) to the directory. The snapshot of batch ``n`` is built from the newest
    committed snapshot before batch ``n`` (or ``directory`` for the first), so a
    replayed batch rebuilds the same snapshot. Directory entries carry no line number and lose to any
    dictionary line."""
    reader = spark.readStream.schema(_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source)
    base = directory.select("appid", "appname", F.lit(None).cast("bigint").alias("line_no"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = sinks.newest_batch(spark, out, before=batch_id)
        if newest < 0 < batch_id:
            raise ValueError(f"{out} lacks the directory of the batches before {batch_id}")
        current = base if newest < 0 else sinks.read_batches(spark, out, newest, newest).drop("batch")
        entries = L.parse_app_dictionary(batch)
        merged = (current.unionByName(entries)
                  .groupBy("appid")
                  .agg(F.max(F.struct(F.coalesce("line_no", F.lit(-1)).alias("n"), "appname",
                                      "line_no")).alias("w"))
                  .select("appid", "w.appname", "w.line_no"))
        sinks.write_batch(merged, out, batch_id)

    return _run(lines.writeStream.foreachBatch(merge), checkpoint, trigger)


def read_app_directory(spark: SparkSession, out: str) -> DataFrame:
    """The newest directory snapshot of a dictionary stream."""
    newest = sinks.newest_batch(spark, out)
    return sinks.read_batches(spark, out, newest, newest).select("appid", "appname")


def run_hourly_kpis_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           lateness: str = "6 hours", files_per_batch: int | None = None,
                           trigger: dict | None = None) -> StreamingQuery | None:
    """Hourly measures by event time, appended to ``out`` as each hour closes."""
    events = (_events_stream(spark, source, files_per_batch)
              .withColumn("event_ts", event_instant())
              .withColumn("hour", event_hour()))
    # The window (on the instant) drives the watermark; ``hour`` names the same hour as
    # wall-clock time without zone.
    hourly = (events.withWatermark("event_ts", lateness)
              .groupBy(F.window("event_ts", "1 hour").alias("w"), "hour")
              .agg(*measure_aggregates())
              .select("hour", *MEASURES))
    return _run(hourly.writeStream.outputMode("append").format("parquet").option("path", out),
                checkpoint, trigger)


#: A click comes at most this long after its impression.
CLICK_WINDOW = "10 minutes"
#: How far event times may be out of order before rows miss their match.
CLICK_LATENESS = "8 days"


def run_click_matches_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                             lateness: str = CLICK_LATENESS, files_per_batch: int | None = None) -> None:
    """Matches the effective clicks of ``source`` (a folder or glob of Parquet files with
    ``event_no, sessionid, requestmode, iseffective, requestdate``) to the effective
    impressions of the same session up to ``CLICK_WINDOW`` before them.

    Processes every file not seen before and returns. Both sides wait in the state store
    until the latest event time is ``lateness`` and the window past them, and are then let
    go. Matches and clicks are appended to ``out``; Spark's file sink lists each batch once,
    so a restart from ``checkpoint`` neither loses nor repeats rows."""
    schema = "event_no long, sessionid string, requestmode int, iseffective int, requestdate string"

    def rows(mode: int, name: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (reader.parquet(source).where((F.col("requestmode") == mode) & (F.col("iseffective") == 1))
                .select(F.col("event_no").alias(f"{name}_no"), F.col("sessionid").alias(f"{name}_session"),
                        event_instant().alias(f"{name}_at")))

    clicks, shown = rows(3, "click"), rows(2, "impression")
    matches = (clicks.where("click_at is not null").withWatermark("click_at", lateness)
               .join(shown.where("impression_at is not null").withWatermark("impression_at", lateness), F.expr(
                   f"click_session = impression_session and impression_at <= click_at "
                   f"and impression_at >= click_at - interval {CLICK_WINDOW}"))
               .select("click_no", "impression_no",
                       (F.unix_timestamp("click_at") - F.unix_timestamp("impression_at")).alias("delay_seconds")))
    for name, stream in (("matches", matches), ("clicks", clicks.select("click_no"))):
        _run(stream.writeStream.format("parquet").option("path", f"{out}/{name}"), f"{checkpoint}/{name}")


def read_click_matches(spark: SparkSession, out: str) -> DataFrame:
    """All matches so far, and the clicks without one with nulls: ``click_no, impression_no,
    delay_seconds``."""
    matches = spark.read.schema("click_no long, impression_no long, delay_seconds long").parquet(f"{out}/matches")
    return spark.read.schema("click_no long").parquet(f"{out}/clicks").join(matches, "click_no", "left")
