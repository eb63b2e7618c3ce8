"""Command line for the jobs: ``python -m roadlens.cli <job> ...``.

Inputs are given as paths; ``.csv`` files are read by header name, ``.xlsx``
workbooks (passages only) through the workbook reader, anything else as
Parquet.

  intersection-plans  --camera-log P --camera-master P --out DIR [--k 4]
                      [--crsrd-id ID ...] [--legacy-total]
  group-plans         --direction-counts P --membership P --out DIR [--max-tod 10]
  travel-report       --passages P --out DIR (--sections P | --section FROM-TO ...)
                      [--date YYYYMMDD ...] [--spot READER ...] [--start HHMMSS]
                      [--end HHMMSS] [--code N]
  load-archive        --archive DIR --tables DIR [--load-id NAME]
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import passages as ps
from roadlens.operators.direction_profiles import parse_direction_counts
from roadlens.plans import group, intersection, travel
from roadlens.sources import files, schemas
from roadlens.sources.archive import load_archive
from roadlens.session import build_session


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    if path.lower().endswith(".csv"):
        return files.read_csv_table(spark, path, schema)
    if path.lower().endswith(".xlsx"):
        return files.read_passage_workbooks(spark, path)
    return spark.read.schema(schema).parquet(path)


def _sections(spark: SparkSession, args) -> DataFrame:
    if args.sections:
        return _read(spark, args.sections, schemas.RSE_SECTIONS)
    rows = [(i + 1, s, *s.split("-", 1), None) for i, s in enumerate(args.section)]
    return spark.createDataFrame(rows, schemas.RSE_SECTIONS)


def run(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadlens")
    jobs = parser.add_subparsers(dest="job", required=True)

    e1 = jobs.add_parser("intersection-plans")
    e1.add_argument("--camera-log", required=True)
    e1.add_argument("--camera-master", required=True)
    e1.add_argument("--out", required=True)
    e1.add_argument("--k", type=int, default=4)
    e1.add_argument("--crsrd-id", type=int, nargs="*")
    e1.add_argument("--legacy-total", action="store_true")

    e2 = jobs.add_parser("group-plans")
    e2.add_argument("--direction-counts", required=True)
    e2.add_argument("--membership", required=True)
    e2.add_argument("--out", required=True)
    e2.add_argument("--max-tod", type=int, default=10)

    e3 = jobs.add_parser("travel-report")
    e3.add_argument("--passages", required=True)
    e3.add_argument("--out", required=True)
    e3.add_argument("--sections")
    e3.add_argument("--section", nargs="*", default=[])
    e3.add_argument("--date", nargs="*")
    e3.add_argument("--spot", nargs="*")
    e3.add_argument("--start", type=int, default=ps.WINDOW_START)
    e3.add_argument("--end", type=int, default=ps.WINDOW_END)
    e3.add_argument("--code", type=int, default=ps.KEPT_CODE)

    load = jobs.add_parser("load-archive")
    load.add_argument("--archive", required=True)
    load.add_argument("--tables", required=True)
    load.add_argument("--load-id", default="archive")

    args = parser.parse_args(argv)
    spark = spark or build_session(f"roadlens {args.job}")

    if args.job == "intersection-plans":
        log = _read(spark, args.camera_log, schemas.CCTV_LOG)
        master = _read(spark, args.camera_master, schemas.CCTV_MASTER).select(
            "cctv_id", "crsrd_id")
        if args.crsrd_id:
            master = master.where(F.col("crsrd_id").isin(args.crsrd_id))
        plan, profile = intersection.intersection_plans(log, master, args.k, args.legacy_total,
                                                        reuse=True)
        intersection.write_intersection_plans(plan, profile, args.out)
    elif args.job == "group-plans":
        counts = _read(spark, args.direction_counts, schemas.TRAFFIC_INPUT)
        membership = _read(spark, args.membership, schemas.CRSRD_SA)
        plans = group.group_plans(parse_direction_counts(counts), membership, args.max_tod)
        group.write_group_plans(plans, args.out)
    elif args.job == "load-archive":
        load_archive(spark, args.archive, args.tables, args.load_id)
    else:
        if not args.sections and not args.section:
            parser.error("travel-report needs --sections or --section")
        rows = ps.typed_passages(_read(spark, args.passages, schemas.RSE_PASSAGES))
        dates = ([dt.datetime.strptime(d, "%Y%m%d").date() for d in args.date]
                 if args.date else None)
        report = travel.travel_time_report(rows, _sections(spark, args), dates, args.spot,
                                           args.start, args.end, args.code)
        travel.write_travel_time_report(report, args.out)


if __name__ == "__main__":
    run()
