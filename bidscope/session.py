"""Session helpers: a tuned SparkSession and the shared folder for written state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "bidscope",
                  shuffle_partitions: int | None = None,
                  max_partition_bytes: str = "256m") -> SparkSession:
    """A session with adaptive execution (partition coalescing, skew-join splitting) on.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so that one
    shuffle partition of the largest stage holds about 256 MB (for a 100 TB log whose
    first shuffle carries a few TB after partial aggregation, some 10,000-20,000); AQE
    then coalesces small partitions and splits skewed ones. Scan splits are
    ``max_partition_bytes`` each."""
    b = (SparkSession.builder.appName(app_name)
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
         .config("spark.ui.enabled", "false"))
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or set with
    ``setCheckpointDir``). Written tables and stream checkpoints go below it, so they
    survive the loss of any executor."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run's output."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
