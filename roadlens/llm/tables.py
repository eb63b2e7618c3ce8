"""Read the corpus tables with the columns the operators need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``base_dir``: documents, labels, pages, ..."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
