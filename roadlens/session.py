"""Spark session construction and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Target size of post-shuffle partitions; AQE coalesces small ones to it.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "roadlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings (explicit ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and staged tables.

    Uses the cluster's ``spark.checkpoint.dir``. Where the session names none, a
    folder under the warehouse directory (shared storage on a cluster) is used,
    and RDD checkpoints go there too.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getConf().get("spark.checkpoint.dir", None))
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_roadlens_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the work root for one run of ``name``."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    For compact intermediates that several outputs (or several passes) reuse:
    later stages read the stored rows instead of recomputing the lineage, and a
    lost executor costs a re-read rather than a recomputation from raw data.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, for repartitions that must keep it.

    Adaptive execution coalesces shuffle output by bytes; a repartition with an
    explicit count is left alone, which keeps CPU-heavy grouped fits (small in
    bytes, large in compute) spread over all tasks.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(rows: DataFrame, task_rows: int) -> int:
    """Partitions that hold about ``task_rows`` of ``rows`` each, or the session's count if that is more.

    For repartitions whose tasks must not grow with the table. Counting the rows of a stored table reads no column.
    """
    return max(shuffle_partitions(rows.sparkSession), -(-rows.count() // task_rows))
