"""Edges of the feeds: decimal counts, trailing newlines, equal vectors, case in directions, sparse workbooks."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import numpy as np
import pandas as pd

from roadlens.operators import direction_profiles as dp
from roadlens.operators import intersection_models as im
from roadlens.operators import kernels
from roadlens.operators import passages as ps
from roadlens.sources import schemas
from roadlens.streaming import landing

COUNTS = "reg_dt string, crsrd_id long, dir string, trf long"


def test_stamp_with_trailing_newline_is_rejected(spark):
    rows = spark.createDataFrame([("2025-03-03 07:00:00\n", 1, "E", 1), ("2025-03-03 07:00:00", 1, "E", 2)], COUNTS)
    parsed = dp.parse_direction_counts(rows)
    assert [r.trf for r in dp.accepted_counts(parsed).collect()] == [2] and dp.rejected_counts(parsed).count() == 1


def test_equal_vectors_have_no_component():
    for value in (0.1, 100 / 3, 1e-9):
        scores, ratio = kernels.pca(np.full((72, 5), value))
        assert scores.shape == (72, 0) and len(ratio) == 0


def test_wide_profiles_keep_movements_that_differ_in_case(spark, tmp_path):
    rows = [(f"2025-03-03 0{h}:00:00", c, d, 10 * h + n) for h in (7, 8) for c in (1, 2) for n, d in enumerate(("E", "e", " E"))]
    hourly = dp.hourly_volumes(dp.accepted_counts(dp.parse_direction_counts(spark.createDataFrame(rows, COUNTS))))
    members = spark.createDataFrame([(5, 1), (6, 1), (6, 2)], "sa long, crsrd_id long")
    profile = dp.typical_profile(hourly, members)
    dp.profile_wide(profile).write.parquet(str(tmp_path / "wide"))
    wide = {(r.sa, r.day_type, r.hour): r for r in spark.read.parquet(str(tmp_path / "wide")).collect()}
    slots = dp.group_slots(profile).collect()
    assert len(wide) == len(slots) == 144
    for slot in slots:
        row = wide[slot.sa, slot.day_type, slot.hour]
        n = len(row.movements)
        assert n == {5: 3, 6: 6}[slot.sa] == len(set(row.movements))
        assert [row[f"share_{i + 1}"] for i in range(6)] + [row.volume_share] == slot.features[:n] + [None] * (6 - n) + slot.features[n:]


def test_wide_plan_profile_names_its_rates(spark):
    rows = [(1, 0, 0, "A", "GO", 0.5, 9.0), (1, 0, 0, "A", "LEFT", 0.1, 9.0), (1, 0, 0, "a", "GO", 0.4, 9.0), (2, 0, 0, "B", "GO", 1.0, 3.0)]
    wide = im.profile_wide(spark.createDataFrame(
        rows, "crsrd_id long, day_type int, tod int, cctv_id string, movement string, rate double, total_trf double"))
    got = {r.crsrd_id: (r.rates, r.rate_1, r.rate_2, r.rate_3) for r in wide.collect()}
    assert got == {1: (["A_GO_RATE", "A_LEFT_RATE", "a_GO_RATE"], 0.5, 0.1, 0.4), 2: (["B_GO_RATE"], 1.0, None, None)}


def test_direction_loads_are_kept_apart_and_rerun_safely(spark, tmp_path):
    rows = [(f"2025-03-03 07:{m:02}:00", 1, "E", m) for m in range(20)] + [("bad", 1, "E", 1), (None, 1, "E", 2)]
    parsed = dp.parse_direction_counts(spark.createDataFrame(rows, COUNTS))
    parts = {"one": parsed.where("trf % 2 = 0"), "two": parsed.where("trf % 2 = 1")}
    for load in ("one", "two", "one"):
        dp.write_direction_ingest(parts[load], str(tmp_path / "t"), str(tmp_path / "q"), load)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 20
    assert sorted(str(r.reg_dt) for r in spark.read.parquet(str(tmp_path / "q")).collect()) == ["None", "bad"]


def test_rows_are_dealt_out_before_copies_are_dropped(spark):
    """Dropping copies where rows are read would sort whole input files in memory."""
    raw = spark.createDataFrame([], schemas.RSE_PASSAGES)
    once = landing.first_per_key(raw, ["src_file", "src_row"], [])
    for found in (ps.passage_table(raw), once):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.rindex("Exchange") > plan.rindex("Aggregate") > 0
