"""Incidents, warnings, conflicts and places worked out by hand; all reports are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from roadtime.operators import arrival
from roadtime.operators.asof import nearest_rows
from roadtime.operators.spans import join_spans
from roadtime.plans.incidents import brake_incidents, brake_warnings, conflicting_vehicles, query_places

SCHEMA = "report_id long, type int, time_s long, vid long, speed int, xway int, dir int, seg int, pos int"


def reports(spark, rows):
    """Rows of ``time_s, vid, speed`` and, where given, ``dir, pos, type, xway``."""
    full = []
    for n, (time_s, vid, speed, *more) in enumerate(rows):
        dir_, pos, type_, xway = [*more, *(0, 1000, 0, 3)[len(more):]]
        full.append((n, type_, time_s, vid, speed, xway, dir_, None if pos is None else pos // 5280, pos))
    return spark.createDataFrame(full, SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def fast(vid, *times):
    return [(t, vid, 60) for t in times]


def test_incidents(spark):
    # Windows end at 30, 90, 150 ...; the mean stays above 20 as long as enough fast reports are in them.
    table = reports(spark, [*fast(1, 0, 10, 20, 61, 62, 63, 64), (100, 1, 5), (100, 1, 5), (140, 1, 0), (201, 1, 9), (205, 1, -1), (206, 1, 10), (207, 1, 50),
                            *fast(2, 0, 10, 20), (40, 2, 4), (50, 2, 9), (51, 2, None)])
    found = [(r.vid, r.start_s, r.end_s, r.alerts, r.resumed_s) for r in brake_incidents(table).collect()]
    assert sorted(found) == [(1, 100, 140, 3, 206), (1, 201, 201, 1, 206), (2, 40, 50, 2, None)]
    assert {r.vid: round(r.brake_factor) for r in brake_incidents(table, gap_s=61).where("vid = 1").collect()}[1] > 30_000
    assert brake_incidents(table, gap_s=61).where("vid = 1").count() == 1


def test_an_incident_crosses_hours(spark):
    spans = spark.createDataFrame([(1, h, t, t) for t in range(3000, 12_000, 50) for h in [t // 3600]], "vid long, hour long, start_s long, end_s long")
    for keys in (("vid", "hour"), ("vid",)):
        spans = join_spans(spans, 60, keys)
    assert rows(spans) == [(1, 3000, 11_950)]
    extreme = spark.createDataFrame([(1, -2**63, -2**63), (1, 2**63 - 1, 2**63 - 1)], "vid long, start_s long, end_s long")
    assert join_spans(extreme, 60, ("vid",)).count() == 2


def test_warnings(spark):
    braking = [*fast(1, 0, 10), (40, 1, 5, 0, 10_000), *fast(2, 0, 10), (41, 2, 5, 0, 11_000), *fast(3, 0, 10), (40, 3, 5, 1, 10_000)]
    others = [(40, 7, 30, 0, 10_000), (100, 7, None, 0, 4_720), (101, 7, 30, 0, 9_000), (60, 7, 30, 0, 4_719), (60, 7, 30, 0, 10_001),
              (39, 7, 30, 0, 9_999), (60, 7, 30, 1, 15_280), (60, 7, 30, 1, 9_999), (60, 7, 30, 0, None), (60, 7, 30, 0, 9_000, 0, 4), (60, 7, 30, -1, 9_000)]
    table = reports(spark, braking + others)
    found = {(r.time_s, r.vid, r.braking_vehicles, r.nearest_ft) for r in brake_warnings(table.union(table)).collect()}
    assert found == {(40, 7, 1, 0), (100, 7, 1, 5280), (101, 7, 1, 2000), (60, 7, 1, 999), (60, 7, 1, 5280)}


def test_warnings_of_a_large_table_use_more_tasks(spark, monkeypatch):
    table = reports(spark, [*fast(1, 0, 10), (40, 1, 5, 0, 10_000), *((50, vid, 30, 0, 9_000) for vid in range(2, 40))])
    expected = rows(brake_warnings(table))
    monkeypatch.setattr(arrival, "RANGE_ROWS", 2)
    found = brake_warnings(table.union(table))
    tasks = 4 * arrival.wide_shuffle(table.union(table))
    assert f", {tasks}), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert len(expected) == 38 and rows(found) == expected


def test_conflicts(spark):
    table = reports(spark, [*fast(1, 0, 10), (40, 1, 5), (40, 1, 5, 1), (50, 1, 60), (50, 1, 60), *fast(2, 0, 0), (0, 2, 60, 0, None), (0, 2, 60, 0, 9, 2)])
    assert rows(conflicting_vehicles(table)) == [(1, 4, 1, 2, 1)]


def test_places(spark):
    table = reports(spark, [(10, 1, 30, 0, 5_280), (20, 1, 30, 1, 10_560), (20, 1, 30, 1, 15_840), (20, 1, -1, -1, -1, 2), (19, 1, -1, -1, -1, 3), (9, 1, -1, -1, -1, 4),
                            (9_000, 1, -1, -1, -1, 2), (30, 1, 30, 0, None), (5, 2, -1, -1, -1, 2)])
    assert rows(query_places(table.union(table)).select("time_s", "vid", "dir", "seg", "age_s")) == [
        (19, 1, 0, 1, 9), (20, 1, 1, 3, 0), (5, 2, None, None, None), (9, 1, None, None, None), (9000, 1, 1, 3, 8980)]


@pytest.mark.parametrize("forward", [False, True])
def test_nearest_rows_equal_brute_force(spark, forward):
    rng = random.Random(1)
    held = [(rng.randint(1, 4), rng.randint(-90, 90), rng.randint(0, 9)) for _ in range(60)]
    asked = [(rng.randint(1, 5), rng.randint(-99, 99)) for _ in range(120)]
    expected = set()
    for vid, t in asked:
        side = [(-u if forward else u, v, u) for who, u, v in held if who == vid and (u >= t if forward else u <= t)]
        if side:
            _, value, found = max(side)
            expected.add((vid, t, found, value))
    got = nearest_rows(spark.createDataFrame(asked, "vid long, time_s long"), spark.createDataFrame(held, "vid long, time_s long, value int"), forward, block_s=20)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_empty_tables(spark):
    table = reports(spark, [(0, 1, 1)]).where(F.lit(False))
    for job in (brake_incidents, brake_warnings, conflicting_vehicles, query_places):
        assert job(table).collect() == []
