"""Running maximum in arrival order, copy folding and expansion, against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from roadtime.operators import arrival
from roadtime.operators.arrival import arrival_positions
from roadtime.operators.replicate import expand_copies
from roadtime.operators.windows import sliding_avg_speed
from roadtime.plans.delays import delay_tradeoff
from roadtime.plans.disorder import disorder_audit, late_data_avg, late_rows_per_window, strict_brake_alerts


def _feed(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = rnd.randint(0, 900)
        arrival = 1_700_000_000_000_000 + t * 1_000_000 + rnd.choice([0, 0, 0, 5, 40, 300]) * 1_000_000
        speed = rnd.choice([None, -1, 0, 5, 9, 30, 60, 255])
        row = (i, arrival, t, rnd.randint(1, 6), speed)
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)
    return rows


def _df(spark, rows):
    df = spark.createDataFrame(rows, "report_id long, arrival_us long, time_s long, vid long, speed int")
    return df.withColumn("arrival_ts", F.timestamp_micros("arrival_us")).drop("arrival_us")


def _brute_prior(rows):
    keyed = sorted(rows, key=lambda r: (r[1], r[0]))
    out = {}
    for r in keyed:
        earlier = [x[2] for x in keyed if (x[1], x[0]) < (r[1], r[0])]
        out[r[0]] = max(earlier) if earlier else None
    return out


@pytest.mark.parametrize("buckets", [1, 3, 17])
def test_prior_max_matches_brute_force(spark, buckets):
    rows = _feed(buckets)
    pos = arrival_positions(_df(spark, rows), buckets=buckets)
    got = {r.report_id: (r.prior_max, r.copies) for r in pos.collect()}
    want = _brute_prior(rows)
    assert {k: v[0] for k, v in got.items()} == want
    assert sum(v[1] for v in got.values()) == len(rows)


def test_audit_repeats_late_copies(spark):
    rows = _feed(7)
    got = sorted((r.report_id, r.lateness_s) for r in disorder_audit(_df(spark, rows), buckets=5).collect())
    prior = _brute_prior(rows)
    want = sorted((r[0], prior[r[0]] - r[2]) for r in rows if prior[r[0]] is not None and r[2] < prior[r[0]])
    assert got == want


def test_ordered_input_loses_nothing(spark):
    rows = [(i, 1_700_000_000_000_000 + t * 1_000_000, t, 1 + i % 3, 20 + i % 40)
            for i, t in enumerate(range(0, 2000, 7))]
    df = _df(spark, rows)
    a = sorted(tuple(r) for r in late_data_avg(df, buckets=4).collect())
    b = sorted(tuple(r) for r in sliding_avg_speed(df).collect())
    assert a == b


def test_expand_copies_splits_hot_groups(spark):
    df = spark.createDataFrame([("hot", 10_000), ("a", 1), ("b", 3), ("c", 7)], "k string, copies long")
    got = expand_copies(df, chunk=64).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in got} == {"hot": 10_000, "a": 1, "b": 3, "c": 7}


def test_one_hot_arrival_instant_is_split(spark):
    """A third of the reports share one arrival instant; ranges still split them."""
    from roadtime.operators.arrival import composite_key, range_splits, with_bucket
    rows = [(i, 1_700_000_000_000_000 if i % 3 == 0 else 1_700_000_000_000_000 + i * 1000,
             i % 500, 1, 30) for i in range(3000)]
    df = _df(spark, rows)
    key = composite_key(df, ("arrival_ts", "report_id"))
    buckets = with_bucket(df, key, range_splits(df, key, 8)).groupBy("bucket").count().collect()
    assert max(r["count"] for r in buckets) < 1000
    got = {r.report_id: r.prior_max for r in arrival_positions(df, buckets=8).collect()}
    assert got == _brute_prior(rows)


def test_ranges_of_a_large_table_stay_small(spark, monkeypatch):
    """More rows give more tasks, not larger sorts, whatever the session's shuffle width."""
    from roadtime.operators import arrival

    monkeypatch.setattr(arrival, "RANGE_ROWS", 50)
    feed = spark.range(3000).select(F.col("id").alias("report_id"), F.timestamp_seconds("id").alias("arrival_ts"), (F.col("id") - F.col("id") % 7 * 3).alias("time_s"), F.lit(1).alias("vid"), F.lit(30).alias("speed"))
    pos = arrival_positions(feed, fold_copies=False)
    sizes = [r["count"] for r in pos.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 50 and max(sizes) < 150
    best, want = None, {}
    for i in range(3000):
        want[i] = best
        best = i - i % 7 * 3 if best is None else max(best, i - i % 7 * 3)
    assert {r.report_id: r.prior_max for r in pos.collect()} == want


def test_a_large_table_gets_more_tasks_than_the_session_has(spark, monkeypatch):
    rows = _df(spark, _feed(5))
    jobs = {late_data_avg: 1, late_rows_per_window: 1, strict_brake_alerts: 1, delay_tradeoff: 0}
    before = {job: sorted(map(tuple, job(rows).collect()), key=repr) for job in jobs}
    monkeypatch.setattr(arrival, "RANGE_ROWS", 20)
    for job, wide in jobs.items():
        found = job(rows)
        assert sorted(map(tuple, found.collect()), key=repr) == before[job]
        assert not wide or found.rdd.getNumPartitions() >= 20
