"""The two-vehicle scenario and boundary cases, stage by stage."""

import numpy as np
from pyspark.sql import functions as F

from fixtures import EDGE_CASES, TWO_VEHICLES, reports
from roadtime.operators.argmax import hardest_brake
from roadtime.operators.join import interval_join
from roadtime.operators.projection import project_essential
from roadtime.operators.windows import closed_windows, sliding_avg_speed
from roadtime.plans.alerts import brake_alerts, hardest_brake_batch


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sliding_average_two_vehicles(spark):
    avgs = sliding_avg_speed(reports(spark, TWO_VEHICLES))
    got = {(r.window_ts_ms, r.vid): r.avg_speed for r in avgs.collect()}
    assert len(got) == 10
    assert got[(29999, 41)] == np.float32(40.0)
    assert got[(89999, 42)] == np.float32(28.0)
    assert got[(209999, 41)] == np.float32(20.5)
    assert got[(269999, 42)] == np.float32(7.0)


def test_closed_windows_keep_six(spark):
    reps = reports(spark, TWO_VEHICLES)
    assert closed_windows(sliding_avg_speed(reps), reps).count() == 6


def test_join_five_rows_first_reports_unmatched(spark):
    reps = reports(spark, TWO_VEHICLES)
    joined = interval_join(sliding_avg_speed(reps), reps)
    got = rows(joined)
    assert len(got) == 5
    assert all(t not in (12, 20) for t, *_ in got)


def test_brake_alerts_two_vehicles(spark):
    got = rows(brake_alerts(reports(spark, TWO_VEHICLES)))
    assert got == [(160, 41, 5, np.float32(40.0)), (165, 42, 7, np.float32(28.0))]


def test_hardest_brake_two_vehicles(spark):
    got = rows(hardest_brake_batch(reports(spark, TWO_VEHICLES)))
    assert got == [(299999, 41, np.float32(7.9984))]


def test_edge_cases(spark):
    reps = reports(spark, EDGE_CASES)
    alerts = rows(brake_alerts(reps))
    assert (30, 1, 9, np.float32(20.0)) not in alerts
    assert all(v not in (2, 8) for _, v, _, _ in alerts)
    winners = {r.window_ts_ms: (r.vid, r.brake_factor) for r in hardest_brake_batch(reps).collect()}
    assert winners[299999] == (3, np.float32(2.333074))
    assert winners[599999] == (4, np.float32(40000.0))
    assert winners[899999] == (0, np.float32(0.0))
    assert winners[1199999] == (7, np.float32(7.9984))


def test_join_partitions_change_no_row(spark):
    reps = reports(spark, EDGE_CASES + TWO_VEHICLES)
    assert rows(hardest_brake_batch(reps)) == rows(hardest_brake_batch(reps, join_partitions=3))


def test_repeated_report_counts_twice(spark):
    reps = reports(spark, TWO_VEHICLES + [(165, 42, 7)])
    alerts = rows(brake_alerts(reps))
    assert alerts.count((165, 42, 7, np.float32(28.0))) == 2


def test_projection_keeps_nulls_and_all_rows(spark):
    df = spark.createDataFrame([(1, 2, None), (1, 2, None), (3, 4, -1)], "time_s long, vid long, speed int")
    assert project_essential(df).count() == 3
    assert project_essential(df).where(F.col("speed").isNull()).count() == 2


def test_hardest_brake_ignores_repeats(spark):
    reps = reports(spark, EDGE_CASES)
    alerts = brake_alerts(reps)
    assert rows(hardest_brake(alerts)) == rows(hardest_brake(alerts.unionAll(alerts)))


def test_alerts_ignore_row_order_and_partitioning(spark):
    import random
    rnd = random.Random(11)
    data = [(rnd.randint(0, 1500), rnd.randint(1, 6), rnd.choice([0, 4, 9, 25, 40, 80, -1])) for _ in range(500)]
    base = rows(brake_alerts(reports(spark, data)))
    shuffled = data[:]
    rnd.shuffle(shuffled)
    assert rows(brake_alerts(reports(spark, shuffled).repartition(7))) == base
    assert rows(brake_alerts(reports(spark, data).coalesce(1), partitions=5)) == base
