"""Reports that compare counts and plans against independent SQL, and their laws."""

from __future__ import annotations

import pytest

from roadlens.operators import count_checks as cc
from roadlens.plans import comparison as X
from roadlens.plans import comparison_sql as Q
from tests.conftest import data_dir
from tests.support import assert_same

CASES = [
    (X.count_source_comparison, Q.COUNT_SOURCE_COMPARISON, ["crsrd_id", "date", "hour"]),
    (X.holiday_like_dates, Q.HOLIDAY_LIKE_DATES, ["crsrd_id", "date"]),
    (X.intersection_group_fit, Q.INTERSECTION_GROUP_FIT, ["crsrd_id"]),
    (X.latest_week_plan_fit, Q.LATEST_WEEK_PLAN_FIT, ["crsrd_id", "date", "hour", "minute"]),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("report,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, dataset, report, sql, keys):
    base = data_dir(dataset)
    assert_same(report(spark, base), sql, base, keys)


def test_blocks_do_not_change_the_best_group(spark, monkeypatch):
    base = data_dir("sf0.1")
    whole = X.intersection_group_fit(spark, base).toPandas().sort_values("crsrd_id", ignore_index=True)
    monkeypatch.setattr(cc, "BLOCK", 4)
    dealt = X.intersection_group_fit(spark, base).toPandas().sort_values("crsrd_id", ignore_index=True)
    assert len(whole) > 4 and whole.drop(columns="distance").equals(dealt.drop(columns="distance"))
