"""Trips, flows, routes and congestion against independent SQL, a plain search, and hand cases."""

from __future__ import annotations

import datetime as dt
import heapq
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadlens.operators import road_network as rn
from roadlens.operators import trips as tr
from roadlens.plans import network as X
from roadlens.plans import network_sql as Q
from roadlens.plans.travel import load_rows
from roadlens.session import tasks_for
from tests.conftest import data_dir
from tests.support import assert_same

CASES = [
    (X.vehicle_trips, Q.VEHICLE_TRIPS, ["obe_id", "started"]),
    (X.origin_destination_flows, Q.ORIGIN_DESTINATION_FLOWS, ["date", "hour", "origin", "destination"]),
    (X.trip_flow_release, Q.TRIP_FLOW_RELEASE, ["level", "date", "hour", "origin", "destination"]),
    (X.congestion_episodes, Q.CONGESTION_EPISODES, ["sect_nm", "started"]),
    (X.retiming_effect, Q.RETIMING_EFFECT, ["sect_nm", "day_type", "hour"]),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, dataset, report, sql, keys):
    base = data_dir(dataset)
    assert_same(report(spark, base), sql, base, keys)


def _sightings(spark, rows):
    return spark.createDataFrame([(v, r, dt.datetime.fromisoformat(t)) for v, r, t in rows], "obe_id string, reader string, seen timestamp_ntz")


def test_trips_end_after_a_long_pause_only(spark):
    rows = [("a", "R1", "2025-03-03 23:40:00"), ("a", "R2", "2025-03-04 00:10:00"),  # 1800 s over midnight: one trip
            ("a", "R3", "2025-03-04 00:40:01"),                                       # 1801 s: the next one
            ("b", "R9", "2025-03-03 08:00:00"), ("b", "R1", "2025-03-03 08:00:00")]   # two readers at one time
    found = {(r.obe_id, str(r.started)): r for r in tr.vehicle_trips(_sightings(spark, rows)).collect()}
    assert len(found) == 3
    night = found["a", "2025-03-03 23:40:00"]
    assert (night.origin, night.destination, night.sightings, night.readers) == ("R1", "R2", 2, 2)
    tied = found["b", "2025-03-03 08:00:00"]
    assert (tied.origin, tied.destination, tied.sightings) == ("R1", "R1", 2)


def test_a_trip_may_last_several_days(spark):
    start = dt.datetime(2025, 3, 3, 12)
    rows = [("a", f"R{i % 7}", str(start + dt.timedelta(minutes=30 * i))) for i in range(150)]
    trip, = tr.vehicle_trips(_sightings(spark, rows)).collect()
    assert (trip.started, trip.ended) == (start, start + dt.timedelta(minutes=30 * 149))
    assert (trip.sightings, trip.readers, trip.destination) == (150, 7, f"R{149 % 7}")


def test_larger_tables_are_dealt_out_to_more_tasks(spark):
    """Repeats are dropped after sightings are dealt out, so a task never holds all that it reads."""
    rows = [("a", "R1", "2025-03-03 08:00:00"), ("a", "R1", "2025-03-03 08:00:00"), ("a", "R2", "2025-03-03 08:10:00")]
    trips = tr.vehicle_trips(_sightings(spark, rows), tasks=23)
    assert [(t.sightings, t.readers) for t in trips.collect()] == [(2, 2)]
    plan = trips._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(obe_id" in plan and ", 23)" in plan and plan.rindex("Exchange") > plan.rindex("Aggregate")
    assert tasks_for(spark.range(95), 5) == 19 and tasks_for(spark.range(3), 5) == 8


def _fastest(links: dict, start: str) -> dict:
    """(cost, route) to every place by a plain search; of equal costs the least route."""
    best, heap = {}, [(0, (start,))]
    while heap:
        cost, route = heapq.heappop(heap)
        if route[-1] not in best:
            best[route[-1]] = (cost, route)
            for end, more in links[route[-1]].items():
                heapq.heappush(heap, (cost + more, (*route, end)))
    del best[start]
    return best


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_routes_match_a_plain_search(spark, dataset):
    base = data_dir(dataset)
    links = defaultdict(dict)
    for r in rn.reader_links(load_rows(spark, base)).collect():
        links[r.before_rse_id][r.rse_id] = r.seconds
    found = {(r.from_rse_id, r.to_rse_id): r for r in X.reader_fastest_routes(spark, base).collect()}
    wanted = {(start, end): cost for start in list(links) for end, (cost, _) in _fastest(links, start).items()}
    assert found.keys() == wanted.keys() and wanted
    for pair, row in found.items():
        assert row.seconds == pytest.approx(wanted[pair])
        assert (row.route[0], row.route[-1]) == pair
        assert sum(links[a][b] for a, b in zip(row.route, row.route[1:])) == pytest.approx(row.seconds)


def test_long_routes_and_equal_costs(spark):
    chain = [(f"N{i:03}", f"N{i + 1:03}", 1) for i in range(45)]
    ties = [("A", "C", 2), ("C", "D", 2), ("A", "B", 1), ("B", "D", 3), ("A", "D", 5), ("D", "D", 1)]
    found = {(r.start, r.end): r for r in rn.fastest_routes(spark.createDataFrame(chain + ties, "start string, end string, cost long")).collect()}
    assert found["N000", "N045"].cost == 45 and len(found["N000", "N045"].route) == 46
    assert found["A", "D"].route == ["A", "B", "D"] and ("D", "D") not in found
    assert rn.fastest_routes(spark.createDataFrame([], "start string, end string, cost long")).count() == 0


def test_assigned_trips_match_a_plain_search(spark):
    base = data_dir("sf0.001")
    rows = X.demand_assignment(spark, base).collect()
    links = defaultdict(dict)
    for r in rows:
        links[r.before_rse_id][r.rse_id] = r.ms
    loads = Counter()
    for r in X.vehicle_trips(spark, base).where("origin != destination").groupBy("origin", "destination").count().collect():
        _, route = _fastest(links, r.origin).get(r.destination, (0, ()))
        for hop in zip(route, route[1:]):
            loads[hop] += r["count"]
    assert {(r.before_rse_id, r.rse_id): r.assigned for r in rows if r.assigned} == loads and loads


def test_swapping_the_sides_of_a_retiming_mirrors_its_effect(spark):
    from roadlens.operators.congestion import retiming_effect
    day = dt.date(2025, 3, 17)
    times = [("A-B", dt.datetime(2025, 3, 10 + 7 * later, 8, i), float(t))
             for later, side in enumerate([(90, 80, 80, 70), (60, 80, 75)]) for i, t in enumerate(side)]
    there = spark.createDataFrame(times, "sect_nm string, detected timestamp_ntz, trvl_tm double")
    week = F.expr("interval 7 days")
    back = there.withColumn("detected", F.when(F.col("detected") < F.lit(day), F.col("detected") + week).otherwise(F.col("detected") - week))
    a, b = retiming_effect(there, day).first(), retiming_effect(back, day).first()
    assert a.faster == pytest.approx(1 - b.faster) == pytest.approx(9 / 12) and a.z == pytest.approx(-b.z)
    same = there.withColumn("trvl_tm", F.lit(5.0))
    assert retiming_effect(same, day).first().z is None
