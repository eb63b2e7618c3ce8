"""Intersection reports against independent DuckDB SQL, on clean and dirty tables."""

from __future__ import annotations

import pytest

from roadlens.plans import intersection as X
from roadlens.plans import intersection_sql as Q
from tests.conftest import data_dir
from tests.support import assert_same

DATASETS = ["sf0.01", "odd"]
SLOT = ["crsrd_id", "date", "hour", "minute"]

CASES = [
    (X.camera_slot_volumes, Q.CAMERA_SLOT_VOLUMES, ["cctv_id", "date", "hour", "minute"]),
    (X.observed_slots, Q.OBSERVED_SLOTS, SLOT),
    (X.aligned_movements, Q.ALIGNED_MOVEMENTS, ["cctv_id", "movement", "date", "hour", "minute"]),
    (X.imputed_movements, Q.IMPUTED_MOVEMENTS, ["cctv_id", "movement", "date", "hour", "minute"]),
    (X.intersection_slot_totals, Q.INTERSECTION_SLOT_TOTALS, SLOT),
    (X.movement_shares, Q.MOVEMENT_SHARES, ["cctv_id", "movement", "date", "hour", "minute"]),
    (X.scaled_slot_totals, Q.SCALED_SLOT_TOTALS, SLOT),
    (X.intersection_feature_vectors, Q.INTERSECTION_FEATURE_VECTORS, SLOT),
    (X.modal_plan_vote, Q.MODAL_PLAN_VOTE, ["crsrd_id", "day_type", "hour", "minute"]),
    (X.plan_turning_rates, Q.PLAN_TURNING_RATES, ["crsrd_id", "day_type", "tod", "cctv_id", "movement"]),
    (X.plan_profile_files, Q.PLAN_PROFILE_FILES, ["crsrd_id", "day_type", "tod", "position"]),
    (X.intersection_silhouette, Q.INTERSECTION_SILHOUETTE, ["crsrd_id", "day_type"]),
    (X.tod_plan_intervals, Q.TOD_PLAN_INTERVALS, ["crsrd_id", "day_type", "start_hhmm"]),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("report,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, dataset, report, sql, keys):
    base = data_dir(dataset)
    assert_same(report(spark, base), sql, base, keys)


def test_legacy_total_matches_sql(spark):
    base = data_dir("sf0.01")
    assert_same(X.intersection_slot_totals(spark, base, legacy_total=True),
                Q.INTERSECTION_SLOT_TOTALS_LEGACY, base, SLOT)
