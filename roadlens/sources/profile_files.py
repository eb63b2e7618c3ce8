"""Plan profiles as wide CSV files, one per intersection, as signal engineers receive them."""

from __future__ import annotations

import csv
import io
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_NAME = "traffic_characteristics_{}.csv"
CELLS = "crsrd_id long, day_type int, tod int, position int, header string, value double"


def _quoted(text: Column) -> Column:
    """``text`` as a CSV field; names with commas, quotes, blanks or line breaks are put in quotes."""
    return F.when(text.rlike(r'[",\s]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def profile_texts(profile: DataFrame) -> DataFrame:
    """crsrd_id and the text of its file: a header, and a line per day type and plan in that order.

    Columns are TOD, a rate per camera and movement named ``<camera>_GO_RATE`` and ``<camera>_LEFT_RATE``, TOTAL_TRF
    and DAY. Cameras are sorted by id, which stays as it is.
    """
    moves = F.array_sort(F.collect_list(F.struct("cctv_id", "movement", "rate")))
    plans = profile.groupBy("crsrd_id", "day_type", "tod").agg(moves.alias("moves"), F.first("total_trf").alias("total_trf"))
    names = F.transform("moves", lambda m: _quoted(F.concat(m["cctv_id"], F.lit("_"), m["movement"], F.lit("_RATE"))))
    rates = F.transform("moves", lambda m: m["rate"].cast("string"))
    lines = plans.select("crsrd_id", F.concat_ws(",", F.lit("TOD"), names, F.lit("TOTAL_TRF"), F.lit("DAY")).alias("header"), F.struct(
        "day_type", "tod", F.concat_ws(",", "tod", rates, "total_trf", "day_type").alias("line")).alias("plan"))
    files = lines.groupBy("crsrd_id").agg(F.first("header").alias("header"), F.array_sort(F.collect_list("plan")).alias("plans"))
    return files.select("crsrd_id", F.concat_ws("\n", "header", "plans.line").alias("text"))


def write_profile_files(profile: DataFrame, out_dir: str) -> None:
    """Write ``traffic_characteristics_<crsrd_id>.csv`` to ``out_dir`` for every intersection of ``profile``.

    Spark writes the files to a folder of this run first. Each is then moved to its name in one step, which
    replaces an older file of the intersection; other files stay.
    """
    spark = profile.sparkSession
    staged = f"{out_dir.rstrip('/')}/_staged_{uuid.uuid4().hex}"
    profile_texts(profile).repartition("crsrd_id").write.partitionBy("crsrd_id").text(staged)

    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    folder = hadoop.Path(staged)
    folder = folder.getFileSystem(conf).makeQualified(folder)
    files = hadoop.FileContext.getFileContext(folder.toUri(), conf)
    rename = getattr(hadoop, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    for path in spark.read.text(staged).inputFiles():
        crsrd_id = re.search(r"/crsrd_id=(-?\d+)/", path)[1]
        files.rename(hadoop.Path(spark._jvm.java.net.URI(path)), hadoop.Path(folder.getParent(), FILE_NAME.format(crsrd_id)), replace)
    files.delete(folder, True)


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            crsrd_id = int(re.search(r"_(-?\d+)\.csv$", path)[1])
            header, *lines = csv.reader(io.StringIO(content.decode(), newline=""))
            rows += [(crsrd_id, int(line[-1]), int(line[0]), i + 1, header[i], float(line[i]))
                     for line in lines for i in range(1, len(header) - 1)]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in CELLS.split(", ")])


def read_profile_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every number of the profile files in ``out_dir``, with its column's name and place (from 1) in the file."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", FILE_NAME.format("*")).load(out_dir)
    return files.select("path", "content").mapInPandas(_cells, CELLS)
