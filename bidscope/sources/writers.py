"""Report writers.

All writers take a finished DataFrame and an explicit target. Reports that must land in
one file (JSON report) are small aggregates; the large tables are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def write_json_report(report: DataFrame, path: str) -> None:
    """Writes the report to the new folder ``path`` as one JSON-lines file in its row
    order (fails if ``path`` exists: this library never deletes a folder it did not
    create in the same run, so a refreshed report goes to a new folder). The sort stays
    distributed; ``coalesce(1)`` then reads the sorted partitions in order into one
    writer. Meant for aggregated reports only."""
    report.coalesce(1).write.mode("errorifexists").json(path)


def write_jdbc_report(report: DataFrame, url: str, table: str,
                      properties: dict[str, str] | None = None) -> None:
    """Replaces a database table with the report (drops and recreates it). Each task
    inserts its own rows in batches."""
    report.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def write_hashed_by_province(counts: DataFrame, path: str) -> None:
    """Text lines ``(province,(city,ct))`` in as many part files as there are provinces,
    each with all lines of one province. Provinces are numbered in text order (one small
    row each), and a province's number is its partition."""
    provinces = counts.select("provincename").distinct()
    numbers = provinces.select("provincename", F.row_number().over(Window.orderBy("provincename"))
                               .alias("number"))
    (counts.join(numbers, "provincename")
     .select(F.format_string("(%s,(%s,%d))", "provincename", "cityname", "ct").alias("line"), "number")
     .repartitionById(max(1, provinces.count()), "number").select("line")
     .write.mode("errorifexists").text(path))


def write_per_province(counts: DataFrame, path: str) -> None:
    """One folder per province (``provincename=<name>``), each holding one file with
    lines ``((province,city),ct)`` by ascending count, then city. The province is kept
    in every line, so an empty province name (stored as the default partition) stays
    recoverable."""
    lines = counts.select(
        F.format_string("((%s,%s),%d)", "provincename", "cityname", "ct").alias("line"),
        "provincename", "ct", "cityname")
    (lines.repartition("provincename")
     .sortWithinPartitions("provincename", "ct", "cityname")
     .select("line", "provincename")
     .write.mode("errorifexists").partitionBy("provincename").text(path))


def write_snapshot(table: DataFrame, path: str) -> None:
    """Writes a new table snapshot. Fails if ``path`` exists, so a job never overwrites
    the snapshot it reads."""
    table.write.mode("errorifexists").parquet(path)


def profile_lines(profiles: DataFrame) -> DataFrame:
    """One text line per user: ``(key,List((tag,n), (tag,n)))`` with tags sorted."""
    grouped = profiles.groupBy("user_key").agg(
        F.array_sort(F.collect_list(F.struct("tag", "weight"))).alias("tags"))
    body = F.array_join(F.transform("tags", lambda t: F.format_string(
        "(%s,%d)", t.getField("tag"), t.getField("weight"))), ", ")
    return grouped.select(F.format_string("(%s,List(%s))", F.col("user_key"), body).alias("line"))


def write_profiles(profiles: DataFrame, text_path: str, table_path: str | None = None) -> None:
    """Writes profile text lines and, optionally, the typed long table as Parquet. With a
    table, the lines are made from what was written, so profiles are computed once."""
    if table_path:
        profiles.write.mode("errorifexists").parquet(table_path)
        profiles = profiles.sparkSession.read.parquet(table_path)
    profile_lines(profiles).write.mode("errorifexists").text(text_path)
