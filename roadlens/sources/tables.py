"""Load the network's tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table (a file or a directory of part
files). Each is read with its declared schema; Parquet matches columns by name.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from roadlens.sources.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: new part files become new micro-batches."""
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream source must name a directory: a single-file table is streamed
    # from its folder with a filter on the file name. Any file system works,
    # since the check asks Spark which files the path holds.
    files = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).inputFiles()
    name_of_file = posixpath.basename(path.rstrip("/"))
    if len(files) == 1 and posixpath.basename(files[0]) == name_of_file:
        return (reader.option("pathGlobFilter", name_of_file)
                .parquet(posixpath.dirname(path.rstrip("/"))))
    return reader.parquet(path)
