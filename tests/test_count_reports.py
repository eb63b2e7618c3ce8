"""Count sheets, estimates, forecasts and profile files: independent SQL, and what must hold for any counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadlens.operators.camera_volumes import aligned_movements, camera_slot_volumes
from roadlens.operators.estimates import HIDDEN_SHARE, silent_estimates, weekly_forecast
from roadlens.operators.turning_counts import busiest_hours
from roadlens.plans import counts as X
from roadlens.plans import counts_sql as Q
from roadlens.plans import group, intersection
from roadlens.sources.profile_files import read_profile_files, write_profile_files
from tests.conftest import data_dir
from tests.support import assert_same

CASES = [
    (X.turning_count_report, Q.TURNING_COUNT_REPORT, ["cctv_id", "date", "turn"]),
    (X.silent_camera_estimates, Q.SILENT_CAMERA_ESTIMATES, ["cctv_id", "movement", "date", "hour", "minute"]),
    (X.volume_forecast, Q.VOLUME_FORECAST, ["crsrd_id", "date", "hour"]),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("report,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, dataset, report, sql, keys):
    base = data_dir(dataset)
    assert_same(report(spark, base), sql, base, keys)


def test_busiest_hours_against_a_plain_search_and_without_work_per_list_item(spark):
    """Hours at both ends of a day, equal hours, a lone quarter-hour and a day without vehicles."""
    days = [{0: 5, 1: 1, 95: 6}, {92: 1, 93: 2, 94: 3, 95: 4}, {8: 7, 40: 7}, {50: 3}, {10: 0}, {q: q * 37 % 11 for q in range(96)}]
    rows = [(day, quarter, n) for day, counts in enumerate(days) for quarter, n in counts.items()]
    quarters = spark.createDataFrame(rows, "crsrd_id long, quarter int, n long").selectExpr(
        "crsrd_id", "date'2025-03-03' as date", "quarter", "array(struct('go' as turn, n as vehicles, 0L as heavy)) as turns")
    found = busiest_hours(quarters)
    want = {}
    for day, counts in enumerate(days):
        hours = [[counts.get(q, 0) for q in range(first, first + 4)] for first in range(93)]
        best = max(range(93), key=lambda first: (sum(hours[first]), -first))
        if sum(hours[best]):
            want[day] = (best, sum(hours[best]), sum(hours[best]) / (4 * max(hours[best])))
    assert {r.crsrd_id: (r["first"], r.hour_volume, r.peak_factor) for r in found.collect()} == want
    # functions of list items aren't compiled, and those of a day's 93 hours took most of the report's time
    assert "array_max" not in found._jdf.queryExecution().executedPlan().toString()


def test_estimates_do_not_see_hidden_volumes_and_beat_the_moving_mean(spark):
    log, master = intersection.load_inputs(spark, data_dir("sf0.01"))
    aligned = aligned_movements(camera_slot_volumes(log, master), master)
    place = F.floor(F.col("movement_index") / 2)
    hidden = F.pmod(F.unix_date("date") + place, F.lit(HIDDEN_SHARE)) == 0
    key = ["cctv_id", "movement", "date", "hour", "minute"]
    before = silent_estimates(aligned).toPandas().sort_values(key, ignore_index=True)
    changed = aligned.withColumn("volume", F.when(hidden, F.col("volume") * 7 + 1000).otherwise(F.col("volume")))
    after = silent_estimates(changed).toPandas().sort_values(key, ignore_index=True)
    assert (before["estimate"] - after["estimate"]).abs().max() < 1e-9
    known = before.dropna(subset="volume")
    off = lambda guess: (known["volume"] - known[guess]).abs().sum()
    assert len(known) >= 500 and off("estimate") < off("moving_mean")


def test_forecast_of_the_last_week_is_the_one_made_a_week_earlier(spark):
    hours = group.network_hourly_volumes(spark, data_dir("sf0.1"))
    last = hours.agg(F.max("date")).first()[0]
    key = ["crsrd_id", "date", "hour"]
    now = weekly_forecast(hours).where(F.col("date") <= last)
    earlier = weekly_forecast(hours.where(F.col("date") <= F.date_sub(F.lit(last), 7))).where(F.col("date") > F.date_sub(F.lit(last), 7))
    both = now.join(earlier.select(*key, F.col("forecast").alias("then")), key)
    assert both.count() == earlier.count() > 0
    assert both.where(F.abs(F.col("forecast") - F.col("then")) > 1e-9).count() == 0


def test_profile_files_keep_odd_ids_and_are_replaced_one_by_one(spark, scratch_dir):
    # camera ids made up for the test
    odd = ['b,1 ', 'a"2"', 'c\r\nd', ' e\nf', 'ü']
    rows = [(crsrd, 0, tod, cctv, movement, 0.25, 8.5) for crsrd in (1, -2) for tod in (0, 1) for cctv in odd for movement in ("GO", "LEFT")]
    schema = "crsrd_id long, day_type int, tod int, cctv_id string, movement string, rate double, total_trf double"
    write_profile_files(spark.createDataFrame(rows, schema), scratch_dir)
    write_profile_files(spark.createDataFrame([(1, 2, 3, "x", m, 0.5, 4.0) for m in ("GO", "LEFT")], schema), scratch_dir)
    assert sorted(f for f in os.listdir(scratch_dir) if not f.startswith(".")) == [
        "traffic_characteristics_-2.csv", "traffic_characteristics_1.csv"]
    cells = read_profile_files(spark, scratch_dir).toPandas()
    new, old = cells[cells.crsrd_id == 1], cells[(cells.crsrd_id == -2) & (cells.tod == 1)].sort_values("position")
    assert sorted(zip(new.position, new.header, new.value)) == [(2, "x_GO_RATE", 0.5), (3, "x_LEFT_RATE", 0.5), (4, "TOTAL_TRF", 4.0)]
    assert list(old.header) == [f"{c}_{m}_RATE" for c in sorted(odd) for m in ("GO", "LEFT")] + ["TOTAL_TRF"]


def test_profile_files_of_an_empty_profile(spark, scratch_dir):
    schema = "crsrd_id long, day_type int, tod int, cctv_id string, movement string, rate double, total_trf double"
    write_profile_files(spark.createDataFrame([], schema), scratch_dir)
    assert read_profile_files(spark, scratch_dir).count() == 0
