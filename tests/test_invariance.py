"""Properties: results do not depend on row order, partitioning or other keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadlens.operators import camera_volumes as cv
from roadlens.plans import intersection
from roadlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.support import close, rows

BASE = "odd"
SLOT = ["crsrd_id", "date", "hour", "minute"]


def _inputs(spark):
    return intersection.load_inputs(spark, data_dir(BASE))


def test_vectors_ignore_row_order_and_partitioning(spark):
    log, master = _inputs(spark)
    shuffled = log.repartition(7).orderBy(F.rand(seed=5)).repartition(3)
    cols = ["crsrd_id", "date", "hour", "minute", "total_trf", "features"]
    a = rows(intersection.intersection_vectors(log, master).select(*cols).toPandas(), cols)
    b = rows(intersection.intersection_vectors(shuffled, master).select(*cols).toPandas(), cols)
    assert a == b  # bit-equal, not only close


def test_one_intersection_plan_does_not_depend_on_others(spark):
    log, master = _inputs(spark)
    one = master.select("crsrd_id").distinct().orderBy("crsrd_id").first()[0]
    alone, _ = intersection.intersection_plans(log, master.where(F.col("crsrd_id") == one))
    together, _ = intersection.intersection_plans(log, master)
    cols = ["crsrd_id", "day_type", "hour", "minute", "tod"]
    assert rows(alone.toPandas(), cols) == rows(
        together.where(F.col("crsrd_id") == one).toPandas(), cols)


def test_imputation_keeps_observed_values(spark):
    log, master = _inputs(spark)
    imputed = cv.impute_rolling_mean(cv.aligned_movements(cv.camera_slot_volumes(log, master),
                                                          master))
    changed = imputed.where(F.col("volume").isNotNull() & (F.col("filled") != F.col("volume")))
    assert changed.count() == 0
    assert imputed.where(F.col("imputed") != F.col("volume").isNull()).count() == 0


def test_shares_of_a_slot_sum_to_one(spark):
    shares = intersection.movement_shares(spark, data_dir(BASE))
    sums = shares.groupBy(*SLOT).agg(F.sum("share").alias("s")).toPandas()
    assert all(close(float(s), 1.0, 1e-9) for s in sums.s)


def test_unknown_and_silent_cameras(spark):
    log, master = _inputs(spark)
    known = {r[0] for r in master.select("cctv_id").collect()}
    vols = cv.camera_slot_volumes(log, master)
    assert {r[0] for r in vols.select("cctv_id").distinct().collect()} <= known
    aligned = cv.aligned_movements(vols, master)
    per_cam = aligned.groupBy("cctv_id").agg(F.count(F.lit(1)).alias("n")).toPandas()
    slots = intersection.observed_slots(spark, data_dir(BASE))
    cams = read_table(spark, data_dir(BASE), "cctv_master").select("cctv_id", "crsrd_id")
    expected = (slots.join(cams, "crsrd_id").groupBy("cctv_id").count().toPandas()
                .set_index("cctv_id")["count"] * 2)
    assert (per_cam.set_index("cctv_id").n == expected.loc[per_cam.cctv_id].values).all()
