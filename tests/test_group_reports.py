"""Group-plan reports up to the slot vectors against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from roadlens.plans import group as X
from roadlens.plans import group_sql as Q
from tests.conftest import data_dir
from tests.support import assert_same

CASES = [
    (X.direction_counts_ingest, Q.DIRECTION_COUNTS_INGEST, ["crsrd_id", "dir", "ts"]),
    (X.direction_counts_rejects, Q.DIRECTION_COUNTS_REJECTS, ["crsrd_id", "dir"]),
    (X.hourly_direction_volumes, Q.HOURLY_DIRECTION_VOLUMES, ["crsrd_id", "dir", "date", "hour"]),
    (X.network_hourly_volumes, Q.NETWORK_HOURLY_VOLUMES, ["crsrd_id", "date", "hour"]),
    (X.group_membership_load, Q.GROUP_MEMBERSHIP_LOAD, ["sa", "crsrd_id"]),
    (X.group_typical_profile, Q.GROUP_TYPICAL_PROFILE, ["sa", "crsrd_id", "dir", "day_type", "hour"]),
    (X.group_volume_share, Q.GROUP_VOLUME_SHARE, ["sa", "day_type", "hour"]),
    (X.group_feature_vectors, Q.GROUP_FEATURE_VECTORS, ["sa", "day_type", "hour"]),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("report,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, dataset, report, sql, keys):
    base = data_dir(dataset)
    assert_same(report(spark, base), sql, base, keys)
