"""Join helpers: size checks and the salted join for hot keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidscope.operators.joins import all_have_at_most, has_at_most, salted_left_join


def test_size_checks(spark):
    small, big = spark.range(5), spark.range(50)
    assert has_at_most(small, 5) and not has_at_most(big, 5)
    assert all_have_at_most([small, small], 5) and not all_have_at_most([small, big], 5)
    assert all_have_at_most([], 0)


def test_salted_join_spreads_a_hot_key_and_keeps_rows(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # one key holds most rows, plus a key missing on the right and a null key
        left = spark.range(20000).select(
            F.when(F.col("id") % 10 < 8, F.lit("hot")).when(F.col("id") % 10 == 8, F.lit("miss"))
            .otherwise(F.lit(None)).alias("k"), F.col("id").cast("string").alias("row"))
        right = spark.createDataFrame([("hot", 1), ("cold", 2)], "k string, v int")
        joined = salted_left_join(left, right, ["k"], F.col("row"), salts=16)
        plain = left.join(right, "k", "left")
        assert joined.count() == 20000
        assert joined.exceptAll(plain.select(*joined.columns)).count() == 0
        hot_tasks = (joined.where(F.col("k") == "hot")
                     .select(F.spark_partition_id().alias("p")).distinct().count())
        assert hot_tasks > 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
