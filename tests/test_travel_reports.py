"""Travel-time reports against independent DuckDB SQL, on clean and dirty tables."""

from __future__ import annotations

import datetime as dt

import pytest

from roadlens.operators import passages as ps
from roadlens.plans import travel as X
from roadlens.plans import travel_sql as Q
from tests.conftest import data_dir
from tests.support import assert_same

FILE_ROW = ["src_file", "src_row"]
CASES = [
    (X.passage_ingest, Q.PASSAGE_INGEST, FILE_ROW),
    (X.filtered_passages, Q.FILTERED_PASSAGES, FILE_ROW),
    (X.section_passages, Q.SECTION_PASSAGES, FILE_ROW),
    (X.first_passages, Q.FIRST_PASSAGES, ["now_date", "obe_id", "sect_nm"]),
    (X.daily_passage_counts, Q.DAILY_PASSAGE_COUNTS, ["date"]),
    (X.section_travel_stats, Q.SECTION_TRAVEL_STATS, ["date", "sect_nm"]),
    (X.section_box_stats, Q.SECTION_BOX_STATS, ["date", "sect_nm"]),
    (X.section_outliers, Q.SECTION_OUTLIERS, FILE_ROW),
    (X.section_hourly_travel_stats, Q.SECTION_HOURLY_TRAVEL_STATS, ["date", "hour", "sect_nm"]),
    (X.reader_daily_volumes, Q.READER_DAILY_VOLUMES, ["date", "rse_id"]),
    (X.passage_error_codes, Q.PASSAGE_ERROR_CODES, ["date", "error_cd"]),
    (X.late_passages, Q.LATE_PASSAGES, FILE_ROW),
    (X.passage_stamp_check, Q.PASSAGE_STAMP_CHECK, FILE_ROW),
    (X.section_speeds, Q.SECTION_SPEEDS, ["date", "sect_nm"]),
    (X.section_travel_time_index, Q.SECTION_TRAVEL_TIME_INDEX, ["date", "sect_nm"]),
    (X.reader_pair_volumes, Q.READER_PAIR_VOLUMES, ["date", "hour", "before_rse_id", "rse_id"]),
    (X.road_daily_volumes, Q.ROAD_DAILY_VOLUMES, ["date", "road_nm"]),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, dataset, report, sql, keys):
    base = data_dir(dataset)
    assert_same(report(spark, base), sql, base, keys)


def test_section_output_is_ordered_by_date_then_section(spark):
    rows = X.section_travel_stats(spark, data_dir("sf0.001")).select("date", "sect_seq").collect()
    assert rows == sorted(rows)


def test_one_day_report_scans_that_day(spark, capsys):
    base, day = data_dir("sf0.001"), dt.date(2025, 3, 5)
    rows, sections = X.load_rows(spark, base), X.load_sections(spark, base)
    one = ps.filter_passages(rows, sections, [day])
    one.explain("formatted")
    pushed = next(x for x in capsys.readouterr().out.splitlines() if "PushedFilters" in x and "now_colct" in x)
    assert "GreaterThanOrEqual(now_colct_ymdhms,20250305000000)" in pushed
    assert one.count() == ps.filter_passages(rows, sections).where(ps.F.col("now_date") == day).count() > 0


def _rank_ok(values, target, p, n):
    """Some value equal to ``target`` has ascending rank within 0.01 n + 1 of ceil(p n)."""
    import math
    want = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == target]
    return any(abs(r - want) <= 0.01 * n + 1 for r in ranks)


def test_approximate_quartiles_are_within_rank_tolerance(spark):
    base = data_dir("sf0.01")
    from pyspark.sql import functions as F
    approx = X.approx_section_quartiles(spark, base).toPandas()
    exact = (X._all_day_sections(spark, base)
             .groupBy(F.col("now_date").alias("date"), "sect_nm")
             .agg(F.collect_list("trvl_tm").alias("v")).toPandas())
    merged = approx.merge(exact, on=["date", "sect_nm"])
    assert len(merged) == len(approx) == len(exact)
    for r in merged.itertuples():
        assert r.n == len(r.v)
        for p, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(list(r.v), value, p, r.n)


def test_approximate_vehicles_are_within_five_percent(spark):
    base = data_dir("sf0.01")
    est = X.approx_daily_vehicles(spark, base).toPandas()
    exact = X.reader_daily_volumes(spark, base).toPandas()
    merged = est.merge(exact, on=["date", "rse_id"])
    assert len(merged) == len(exact)
    assert (merged.passages_x == merged.passages_y).all()
    for r in merged.itertuples():
        limit = 1 if r.vehicles < 20 else 0.05 * r.vehicles
        assert abs(r.vehicles_est - r.vehicles) <= limit
