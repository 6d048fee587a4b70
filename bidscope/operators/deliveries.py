"""A daily traffic report that is kept current while log files are delivered.

A store is a folder with three tables, each with one folder per delivery: ``log`` (typed
rows by day), ``report`` (the days that the delivery changed) and ``files`` (what it
delivered). ``files`` is written last and makes the delivery count, so one that broke off
leaves nothing behind that is read; it is then loaded again under the next number. Nothing
is ever overwritten. One delivery is loaded at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidscope.functions.measures import measure_aggregates
from bidscope.functions.time import event_day
from bidscope.operators.parse import parse_ad_log
from bidscope.schema import ad_log_schema

COUNTS = ["raw_requests", "valid_requests", "ad_requests", "impressions", "clicks"]
_FILES = "file_name string, delivery int"
_REPORT = "day date, events long, " + ", ".join(f"{c} long" for c in COUNTS) + ", delivery int"


def create_store(spark: SparkSession, store: str) -> None:
    """An empty store in the new folder ``store``. Deliveries are numbered from 1."""
    spark.createDataFrame([], "file_name string").write.mode("errorifexists").parquet(f"{store}/files/delivery=0")


def _files(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_FILES).parquet(f"{store}/files")


def load_delivery(lines: DataFrame, store: str, delivery: int) -> None:
    """Loads the files of ``lines`` (``file_name, line``). A file that came before is replaced,
    also by one without a valid line. Only days that the new files or the replaced ones have
    rows of are counted again; Spark reads no other day of the log.

    ``delivery`` is a number above those of all earlier ones. Days are those of
    ``requestdate``; rows without a readable time form a group with a null day."""
    spark = lines.sparkSession
    (parse_ad_log(lines, keep=("file_name",)).withColumn("day", event_day())
     .write.mode("errorifexists").partitionBy("day").parquet(f"{store}/log/delivery={delivery}"))
    names = lines.select("file_name").distinct()
    earlier = _files(spark, store)
    latest = (earlier.union(names.select("file_name", F.lit(delivery)))
              .groupBy("file_name").agg(F.max("delivery").alias("delivery")))
    schema = StructType.fromDDL("file_name string").fields + ad_log_schema().fields
    log = spark.read.schema(StructType(schema + StructType.fromDDL("delivery int, day date").fields)).parquet(f"{store}/log")

    replaced = earlier.join(names, "file_name").groupBy("file_name").agg(F.max("delivery").alias("delivery"))
    touched = (log.where(F.col("delivery") == delivery).select("day")
               .union(log.join(replaced, ["file_name", "delivery"]).select("day")).distinct())
    # One row per day.
    days = [r.day for r in touched.collect()]
    chosen = F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() & F.lit(None in days))
    counted = (log.where(chosen).join(latest, ["file_name", "delivery"]).groupBy("day")
               .agg(F.count(F.lit(1)).alias("events"), *measure_aggregates("standard", COUNTS)))
    # A day whose last rows were replaced stays in the report with no events.
    all_days = spark.createDataFrame([(d,) for d in days], "day date").withColumnRenamed("day", "d")
    (all_days.join(counted, F.col("d").eqNullSafe(F.col("day")), "left")
     .select(F.col("d").alias("day"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ["events", *COUNTS]))
     .write.mode("errorifexists").parquet(f"{store}/report/delivery={delivery}"))
    names.write.mode("errorifexists").parquet(f"{store}/files/delivery={delivery}")


def read_daily_report(spark: SparkSession, store: str) -> DataFrame:
    """The current report, one row per day: ``day, events`` and the request, impression and
    click counts."""
    counted = spark.read.schema(_REPORT).parquet(f"{store}/report")
    done = _files(spark, store).select("delivery").distinct()
    newest = (counted.join(done, "delivery").groupBy("day")
              .agg(F.max_by(F.struct("events", *COUNTS), "delivery").alias("row")))
    return newest.select("day", "row.*").where("events > 0")
