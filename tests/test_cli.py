"""The command line runs each job from explicit input paths."""

from __future__ import annotations

import glob
import os

from roadlens import cli
from tests.conftest import data_dir


def _p(name: str) -> str:
    return os.path.join(data_dir("sf0.001"), f"{name}.parquet")


def test_intersection_plans(spark, scratch_dir):
    out = f"{scratch_dir}/tod"
    cli.run(["intersection-plans", "--camera-log", _p("cctv_log"), "--camera-master",
             _p("cctv_master"), "--out", out, "--k", "3"], spark)
    assert glob.glob(f"{out}/plan/crsrd_id=*/part-*.csv")
    assert glob.glob(f"{out}/profile/crsrd_id=*/part-*.csv")
    assert glob.glob(f"{out}/wide/traffic_characteristics_*.csv")


def test_group_plans(spark, scratch_dir):
    out = f"{scratch_dir}/groups"
    cli.run(["group-plans", "--direction-counts", _p("traffic_input"), "--membership",
             _p("crsrd_sa"), "--out", out], spark)
    assert len(glob.glob(f"{out}/part-*.csv")) == 1


def test_travel_report_with_listed_sections(spark, scratch_dir):
    out = f"{scratch_dir}/travel"
    sections = [r.sect_nm for r in spark.read.parquet(_p("rse_sections")).collect()]
    cli.run(["travel-report", "--passages", _p("rse_passages"), "--out", out,
             "--section", *sections, "--start", "0", "--end", "235959"], spark)
    for name in ("daily", "sections", "boxes", "outliers"):
        assert spark.read.parquet(f"{out}/{name}").count() >= 0
    assert spark.read.parquet(f"{out}/sections").count() > 0
