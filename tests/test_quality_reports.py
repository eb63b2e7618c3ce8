"""Data-quality and ingest reports against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from roadlens.plans import quality as X
from roadlens.plans import quality_sql as Q
from tests.conftest import data_dir
from tests.support import assert_same

CASES = [
    (X.camera_master_load, Q.CAMERA_MASTER_LOAD, ["cctv_id"]),
    (X.camera_log_ingest, Q.CAMERA_LOG_INGEST, ["cctv_id", "reg_dt", "ins_dt"]),
    (X.camera_log_duplicates, Q.CAMERA_LOG_DUPLICATES, ["cctv_id", "reg_dt"]),
    (X.camera_completeness, Q.CAMERA_COMPLETENESS, ["cctv_id", "date"]),
    (X.orphan_camera_readings, Q.ORPHAN_CAMERA_READINGS, ["cctv_id"]),
    (X.membership_audit, Q.MEMBERSHIP_AUDIT, ["crsrd_id"]),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, dataset, report, sql, keys):
    base = data_dir(dataset)
    assert_same(report(spark, base), sql, base, keys)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_upsert_keys_loads_and_versions_match_sql(spark, dataset):
    base = data_dir(dataset)
    cols = ["cctv_id", "reg_dt", "ins_dt", "versions"]
    sql = f"SELECT {', '.join(cols)} FROM ({Q.CAMERA_LOG_UPSERT})"
    assert_same(X.camera_log_upsert(spark, base).select(*cols), sql, base, cols[:2])
