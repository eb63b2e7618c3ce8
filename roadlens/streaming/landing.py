"""Exactly-once sinks for micro-batches (used from ``foreachBatch``).

Spark re-runs a failed micro-batch with the same batch id. Every writer here
keys its output by that id and overwrites only its own partitions, so a re-run
replaces what a stopped attempt left and never doubles it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import materialize


def read_landed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows landed at ``path`` with their batch_id; none if nothing was landed yet."""
    schema = f"{schema}, batch_id long"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch_versions(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows under ``batch_id=<id>`` (a re-run replaces that folder)."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def latest_versions(landed: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For update-mode output: per key, the values of the highest batch that emitted it."""
    latest = F.max(F.struct("batch_id", *values)).alias("v")
    return landed.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}") for c in values])


def first_per_key(batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per key by ``order``.

    Rows are dealt out first: most keys are new, so grouping where rows are read would only sort whole files in memory.
    """
    first = F.min(F.struct(*order, *[c for c in batch.columns if c not in (*keys, *order)]))
    return batch.repartition(*keys).groupBy(*keys).agg(first.alias("r")).select(*keys, "r.*").select(*batch.columns)


def land_new_keys(batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[str],
                  partition: str, batch_id: int) -> None:
    """Append the batch's first row per key (by ``order``) unless the key was landed before.

    Landed rows are never retracted. The target is partitioned by ``partition``
    (a date) and batch id; only the partitions the batch touches are read for
    the check, so the kept state is bounded by date.
    """
    spark = batch.sparkSession
    reduced = first_per_key(batch, keys, order)
    touched = [r[0] for r in reduced.select(partition).distinct().collect()]
    kinds = dict(batch.dtypes)
    seen = (read_landed(spark, path, ", ".join(f"{k} {kinds[k]}" for k in dict.fromkeys([*keys, partition])))
            .where(F.col(partition).isin(touched) & (F.col("batch_id") != batch_id))
            .select(*[F.col(k).alias(f"_seen_{k}") for k in keys]))
    # Keys compare null-safely: a null vehicle id is one vehicle.
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_seen_{k}")) for k in keys])
    # Cut the lineage to the folder being written before writing into it.
    reduced = materialize(reduced.join(seen, same, "left_anti"))
    (reduced.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition, "batch_id").parquet(path))
