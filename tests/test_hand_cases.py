"""Hand-worked cases on tiny made-up inputs, one rule each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadlens.functions.calendar import date_span, listed_dates
from roadlens.functions.numeric import round_half_even
from roadlens.operators import camera_volumes as cv
from roadlens.operators import direction_profiles as dp
from roadlens.operators import intersection_models as im
from roadlens.operators import passages as ps
from roadlens.sources.schemas import CCTV_LOG, COUNT_COLUMNS, TRAFFIC_INPUT

MON = dt.datetime(2025, 3, 3)


def _log(spark, readings):
    """Camera log rows from (time, camera, {column: value}) (made-up readings)."""
    rows = []
    for ts, cam, cells in readings:
        rows.append((ts, cam, *[cells.get(c) for c in COUNT_COLUMNS], ts))
    return spark.createDataFrame(rows, CCTV_LOG)


def _master(spark, cams):
    return spark.createDataFrame(cams, "cctv_id string, crsrd_id long")


def test_imputation_frame_is_12_back_11_ahead(spark):
    # One silent camera reports only in slot 0 (10) and slot 25 (40); a second
    # camera reports in every slot so all 26 slots are observed.
    readings = [(MON + dt.timedelta(minutes=30 * i), "B", {"go_car": 1}) for i in range(26)]
    readings += [(MON, "A", {"go_car": 10}), (MON + dt.timedelta(minutes=30 * 25), "A",
                                               {"go_car": 40})]
    log, master = _log(spark, readings), _master(spark, [("A", 1), ("B", 1)])
    aligned = cv.aligned_movements(cv.camera_slot_volumes(log, master), master)
    got = (cv.impute_rolling_mean(aligned).where((F.col("cctv_id") == "A")
                                                 & (F.col("movement") == "GO"))
           .orderBy("date", "hour", "minute").select("filled").toPandas().filled.tolist())
    assert got == [10.0] + [10.0] * 12 + [0.0] + [40.0] * 11 + [40.0]


def test_legacy_total_leaves_out_last_left(spark):
    log = _log(spark, [(MON, "A", {"go_car": 60, "left_car": 10}),
                       (MON, "B", {"go_car": 20, "left_car": 10})])
    master = _master(spark, [("A", 1), ("B", 1)])
    imputed = cv.impute_rolling_mean(cv.aligned_movements(cv.camera_slot_volumes(log, master),
                                                          master))
    assert cv.slot_vectors(imputed).first().total_trf == 100
    assert cv.slot_vectors(imputed, legacy_total=True).first().total_trf == 90


def test_missing_cells_count_zero(spark):
    log = _log(spark, [(MON, "A", {"go_car": 1}), (MON + dt.timedelta(minutes=5), "A",
                                                   {"right_car": 2})])
    r = cv.camera_slot_volumes(log, _master(spark, [("A", 1)])).first()
    assert (r.go_trf, r.left_trf) == (3, 0)


def test_constant_totals_scale_to_zero(spark):
    log = _log(spark, [(MON + dt.timedelta(minutes=30 * i), "A", {"go_car": v})
                       for i, v in enumerate([5, 5])]
               + [(MON + dt.timedelta(days=5, minutes=30 * i), "A", {"go_car": v})
                  for i, v in enumerate([10, 20, 50])])
    master = _master(spark, [("A", 1)])
    imputed = cv.impute_rolling_mean(cv.aligned_movements(cv.camera_slot_volumes(log, master),
                                                          master))
    got = cv.slot_vectors(imputed).orderBy("date", "hour", "minute").toPandas()
    assert got.scaled.tolist() == [0.0, 0.0, 0.0, 0.25, 1.0]


def test_tied_vote_goes_to_label_seen_first(spark):
    rows = [(1, 0, dt.date(2025, 3, d), 8, 0, lab) for d, lab in zip((3, 4, 5, 6), (3, 1, 3, 1))]
    labelled = spark.createDataFrame(
        rows, "crsrd_id long, day_type int, date date, hour int, minute int, label int")
    r = im.modal_plan(labelled).first()
    assert (r.tod, r.votes, r.dates) == (3, 2, 4)


def test_turning_rate_is_a_ratio_of_means(spark):
    rows = [(1, 0, 0, 10.0, ["A"], ["GO"], [10.0]), (1, 0, 0, 90.0, ["A"], ["GO"], [10.0])]
    labelled = spark.createDataFrame(
        rows, "crsrd_id long, day_type int, label int, total_trf double, cams array<string>, "
              "kinds array<string>, fills array<double>")
    r = im.plan_profile(labelled).first()
    assert (r.rate, r.total_trf) == (0.2, 50.0)


def test_rates_round_like_numpy(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (0.575,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 0.55, 0.57]


def test_typical_profile_averages_dates_with_data(spark):
    counts = spark.createDataFrame([
        ("2025-03-03 08:00:00", 1, "E", 10), ("2025-03-03 08:15:00", 1, "E", 20),
        ("2025-03-05 08:30:00", 1, "E", 50)], TRAFFIC_INPUT)
    membership = spark.createDataFrame([(1, "made-up", 9), (1, "made-up ", 9)],
                                       "crsrd_id long, crsrd_nm string, sa long")
    hourly = dp.hourly_volumes(dp.accepted_counts(dp.parse_direction_counts(counts)))
    prof = dp.typical_profile(hourly, membership).toPandas()
    assert len(prof) == 72
    assert prof[(prof.day_type == 0) & (prof.hour == 8)].mean_trf.tolist() == [40.0]
    assert prof.mean_trf.sum() == 40.0


def _passages(spark, rows):
    """Typed passages from (file, row, vehicle, before, current, stamp, seconds) (made up)."""
    schema = ("src_file string, src_row long, obe_id string, before_rse_id string, "
              "rse_id string, now_colct_ymdhms long, before_now_trvl_tm double")
    raw = spark.createDataFrame(rows, schema).select(
        F.lit("2025-03-03 11:00:00").alias("reg_ymdhms"), "obe_id", "before_rse_id", "rse_id",
        F.lit(None).cast("long").alias("before_colct_ymdhms"), "now_colct_ymdhms",
        "before_now_trvl_tm", F.lit(1305).cast("long").alias("before_now_process_error_cd"),
        "src_file", "src_row")
    return ps.passage_table(raw)


def _sections(spark):
    return spark.createDataFrame([(1, "R1-R2", "R1", "R2", 500), (2, "R2-R1", "R2", "R1", 500)],
                                 "sect_seq int, sect_nm string, before_rse_id string, "
                                 "rse_id string, length_m int")


def test_window_includes_both_ends(spark):
    stamps = [20250303092959, 20250303093000, 20250303103000, 20250303103001]
    p = _passages(spark, [("f", i, "v", "R1", "R2", s, 60.0) for i, s in enumerate(stamps)])
    kept = ps.filter_passages(p, _sections(spark)).select("now_hms").toPandas().now_hms
    assert sorted(kept) == [93000, 103000]


def test_first_passage_is_first_in_file_order(spark):
    p = _passages(spark, [("f", 1, "v", "R1", "R2", 20250303100000, 90.0),
                          ("f", 2, "v", "R1", "R2", 20250303094000, 40.0)])
    first = ps.first_passages(ps.label_sections(ps.filter_passages(p, _sections(spark)),
                                                _sections(spark)))
    assert [r.trvl_tm for r in first.collect()] == [90.0]


def test_box_statistics_and_empty_section(spark):
    times = [10, 20, 30, 40, 50, 600]
    p = _passages(spark, [("f", i, f"v{i}", "R1", "R2", 20250303094000, float(t))
                          for i, t in enumerate(times)])
    first = ps.first_passages(ps.label_sections(ps.filter_passages(p, _sections(spark)),
                                                _sections(spark)))
    box = ps.box_stats(first).first()
    assert (box.q1, box.median, box.q3, box.whisker_lo, box.whisker_hi, box.mean) == \
        (22.5, 35.0, 47.5, 10.0, 50.0, 125.0)
    assert [r.trvl_tm for r in ps.outliers(first, ps.box_stats(first)).collect()] == [600.0]
    stats = ps.section_travel_stats(first, _sections(spark), listed_dates(spark, [dt.date(2025, 3, 3)])).toPandas()
    full = stats[stats.sect_nm == "R1-R2"].iloc[0]
    empty = stats[stats.sect_nm == "R2-R1"].iloc[0]
    assert (full.sum_tt, full.mean_tt, full.median_tt) == (750.0, 125.0, 35.0)
    assert (empty.vehicles, empty.passages, empty.n_times, empty.sum_tt) == (0, 0, 0, 0.0)
    assert empty.mean_tt != empty.mean_tt and empty.median_tt != empty.median_tt  # NaN from null


def test_null_vehicle_counts_once_as_a_vehicle(spark):
    p = _passages(spark, [("f", i, v, "R1", "R2", 20250303094000, 60.0)
                          for i, v in enumerate(["a", "a", "b", None])])
    counts = ps.daily_counts(ps.filter_passages(p, _sections(spark)), listed_dates(spark, [dt.date(2025, 3, 3)]))
    r = counts.first()
    assert (r.passages, r.vehicles) == (3, 3)


def test_stray_far_date_does_not_enlarge_the_plan(spark):
    stamps = [20250303094000, 99991231094000]
    p = _passages(spark, [("f", i, "v", "R1", "R2", stamp, 60.0) for i, stamp in enumerate(stamps)])
    span = date_span(p, "now_date")
    counts = ps.daily_counts(ps.filter_passages(p, _sections(spark)), span)
    assert counts.count() == (dt.date(9999, 12, 31) - dt.date(2025, 3, 3)).days + 1
    assert len(counts._jdf.queryExecution().optimizedPlan().toString()) < 20_000
    assert ps.daily_counts(p, date_span(p.limit(0), "now_date")).count() == 0
