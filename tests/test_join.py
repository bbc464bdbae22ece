"""The enumerated equi-join equals a brute-force range join for any bounds."""

import random

import pytest

from roadtime.operators.join import interval_join
from roadtime.operators.windows import sliding_avg_speed


@pytest.mark.parametrize("size,slide,lower,upper", [(150, 60, 0, 60), (150, 60, 0, 150), (150, 60, 10, 200),
                                                    (300, 30, 0, 30), (100, 40, 5, 7), (90, 60, -30, 45)])
def test_join_matches_range_join(spark, size, slide, lower, upper):
    rnd = random.Random(size + lower + upper)
    rows = [(rnd.randint(-200, 1500), rnd.randint(1, 4), rnd.choice([None, -1, 3, 25, 70])) for _ in range(300)]
    reps = spark.createDataFrame(rows, "time_s long, vid long, speed int")
    avgs = sliding_avg_speed(reps, size, slide)
    got = sorted(tuple(r) for r in interval_join(avgs, reps, size, slide, lower, upper, keep_window=True).collect())
    a = avgs.collect()
    want = sorted((t, v, s, x.window_ts_ms, x.avg_speed) for (t, v, s) in rows if s is not None for x in a
                  if x.vid == v and x.window_ts_ms + lower * 1000 <= t * 1000 <= x.window_ts_ms + upper * 1000)
    assert got == want


def test_hot_vehicle_is_split_between_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5k"}
    old = {k: spark.conf.get(k) for k in settings}
    # One vehicle sends nearly all its reports in the minute after one window.
    reps = spark.range(60_000).selectExpr("if(id % 10 = 0, id % 900, 160 + id % 40) time_s", "if(id % 10 = 0, id % 97, 500) vid", "int(id % 70) speed").repartition(12)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = interval_join(sliding_avg_speed(reps), reps)
        n = len(joined.collect())
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert n == interval_join(sliding_avg_speed(reps), reps).count()
