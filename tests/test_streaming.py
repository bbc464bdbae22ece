"""Streams equal their batch forms on ordered input, across a stop and restart."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import EDGE_CASES, TWO_VEHICLES, reports
from roadtime.operators.windows import sliding_avg_speed
from roadtime.plans.alerts import brake_alerts, hardest_brake_batch, joined_reports
from roadtime.streaming import ingest
from roadtime.streaming import jobs as sj
from roadtime.streaming.monitor import ProgressLog
from roadtime.streaming.runner import run_to_end, start_to_files
from roadtime.streaming.source import typed_report_stream


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def _files(spark, table, folder, chunks, flush=True):
    """Write ordered slices of ``table`` as Parquet files with rising modification times."""
    ordered = sorted(table.collect(), key=lambda r: (r.time_s, r.report_id))
    step = max(1, len(ordered) // chunks)
    slices = [ordered[i:i + step] for i in range(0, len(ordered), step)]
    top = max(r.time_s for r in ordered)
    flush = [(-1, 0, top + 1000, -1, 0, 0, 0, 0, 0, 0)] if flush else None
    paths = []
    for i, part in enumerate(slices + ([flush] if flush is not None else [])):
        path = os.path.join(folder, f"stage-{i:03d}")
        spark.createDataFrame([tuple(r) for r in part], table.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _run_two_rounds(spark, scratch, table, build, flush=True):
    staged = _files(spark, table, os.path.join(scratch, "stage"), 3, flush)
    watched, sink, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(watched)
    n = 0
    for group in (staged[:2], staged[2:]):
        for path in group:
            for name in sorted(os.listdir(path)):
                if name.endswith(".parquet"):
                    target = os.path.join(watched, f"{n:03d}.parquet")
                    with open(os.path.join(path, name), "rb") as src, open(target, "wb") as dst:
                        dst.write(src.read())
                    os.utime(target, (1_000_000 + n, 1_000_000 + n))
                    n += 1
        stream = typed_report_stream(spark, watched, table.schema)
        run_to_end(start_to_files(build(stream), sink, ckpt, partitions=2))
    return spark.read.parquet(sink)


def test_stream_chain_equals_batch(spark, scratch):
    table = reports(spark, TWO_VEHICLES + EDGE_CASES)
    got = _run_two_rounds(spark, scratch, table, sj.hardest_brake_stream)
    assert rows(got) == rows(hardest_brake_batch(table))


def test_stream_alerts_and_averages_equal_batch(spark, scratch):
    table = reports(spark, TWO_VEHICLES)
    alerts = _run_two_rounds(spark, os.path.join(scratch, "a"), table,
                             lambda s: sj.brake_alert_stream(s).drop("event_time"))
    assert rows(alerts) == [(160, 41, 5, np.float32(40.0)), (165, 42, 7, np.float32(28.0))]
    assert rows(alerts) == rows(brake_alerts(table))
    avgs = _run_two_rounds(spark, os.path.join(scratch, "b"), table,
                           lambda s: sj.stream_sliding_avg(sj.watermarked(s)).drop("avg_time"))
    assert rows(avgs) == rows(sliding_avg_speed(table))


def test_ingest_restart_reads_each_file_once(spark, scratch):
    watched = os.path.join(scratch, "feed")
    os.makedirs(os.path.join(watched, "gw"))
    table, quarantine, ckpt = (os.path.join(scratch, d) for d in ("table", "quarantine", "ckpt"))
    contents = ["0,1,1,30,0,0,0,0,0\n0,2,1,x,0,0,0,0,0\n", "0,3,2,40,0,0,0,0,0\n\n", "0,4,2,5,0,0,0,0,0"]
    for i, text in enumerate(contents):
        with open(os.path.join(watched, "gw", f"f{i}.csv"), "w") as f:
            f.write(text)
        os.utime(os.path.join(watched, "gw", f"f{i}.csv"), (1_000_000 + i, 1_000_000 + i))
        run_to_end(ingest.start_ingest(spark, watched, table, quarantine, ckpt))
    got = ingest.ingested_lines(spark, table, quarantine)
    assert got.count() == 5
    assert got.where(F.col("is_valid")).count() == 3
    bad = {(r.path, r.line_no, r.reason) for r in spark.read.parquet(quarantine).collect()}
    assert bad == {("gw/f0.csv", 2, "bad_token"), ("gw/f1.csv", 2, "blank")}
    ids = spark.createDataFrame([("gw/f0.csv", 1, 10), ("gw/f0.csv", 2, 11), ("gw/f1.csv", 1, 12), ("gw/f1.csv", 2, 13)], "path string, line_no int, line_id long")
    named = ingest.ingested_lines(spark, table, quarantine, ids)
    assert {(r.line_id, r.is_valid) for r in named.collect()} == {(10, True), (11, False), (12, True), (13, False), (None, True)}


def test_trace_tap_keeps_its_run_across_restarts(spark, scratch):
    from roadtime.streaming.trace import tap_run_folder
    base = os.path.join(scratch, "traces")
    first = tap_run_folder(spark, base, os.path.join(scratch, "ck1"))
    os.makedirs(first)
    assert first.endswith("run=0")
    assert tap_run_folder(spark, base, os.path.join(scratch, "ck1")) == first
    second = tap_run_folder(spark, base, os.path.join(scratch, "ck2"))
    assert second.endswith("run=1") and os.path.isdir(first)


def test_stream_arrival_audit_equals_batch_audit(spark, scratch):
    import random

    from roadtime.plans.disorder import disorder_audit
    from roadtime.streaming.disorder import read_audit, start_arrival_audit

    rnd = random.Random(3)
    data = []
    for i in range(300):
        t = rnd.randint(0, 600)
        arrival = 1_700_000_000_000_000 + (t + rnd.choice([0, 0, 2, 45, 200])) * 1_000_000 + i
        row = (i, arrival, t, rnd.randint(1, 5), rnd.choice([None, 5, 30]))
        data.append(row)
        if rnd.random() < 0.05:
            data.append(row)
    table = (spark.createDataFrame(data, "report_id long, arrival_us long, time_s long, vid long, speed int")
             .withColumn("arrival_ts", F.timestamp_micros("arrival_us")).drop("arrival_us"))
    ordered = sorted(table.collect(), key=lambda r: (r.arrival_ts, r.report_id))
    watched, out, state, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "state", "ckpt"))
    cuts = [0, 100, 200, len(ordered)]
    for k in range(3):
        path = os.path.join(scratch, f"stage-{k}")
        spark.createDataFrame([tuple(r) for r in ordered[cuts[k]:cuts[k + 1]]], table.schema) \
            .coalesce(1).write.parquet(path)
        name = next(n for n in os.listdir(path) if n.endswith(".parquet"))
        os.makedirs(watched, exist_ok=True)
        target = os.path.join(watched, f"{k}.parquet")
        with open(os.path.join(path, name), "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        os.utime(target, (1_000_000 + k, 1_000_000 + k))
        if k != 1:
            stream = typed_report_stream(spark, watched, table.schema)
            run_to_end(start_arrival_audit(stream, out, state, ckpt))
    got = read_audit(spark, out).select("report_id", "lateness_s")
    want = disorder_audit(table).select("report_id", "lateness_s")
    assert rows(got) == rows(want) and got.count() > 0


def test_watermark_follows_all_reports_not_only_slow_ones(spark, scratch):
    """Fast reports after the last slow one still close the braking period."""
    fast = [(t, 9, 50) for t in range(0, 1500, 30)]
    table = reports(spark, TWO_VEHICLES + fast)
    got = _run_two_rounds(spark, scratch, table, sj.hardest_brake_stream, flush=False)
    assert (299999, 41, np.float32(7.9984)) in rows(got)


def test_stream_audit_of_ordered_feed_is_empty(spark, scratch):
    from roadtime.streaming.disorder import read_audit, start_arrival_audit

    data = [(i, 1_700_000_000_000_000 + t * 1_000_000, t, 1 + i % 4, 30) for i, t in enumerate(range(0, 900, 3))]
    table = (spark.createDataFrame(data, "report_id long, arrival_us long, time_s long, vid long, speed int")
             .withColumn("arrival_ts", F.timestamp_micros("arrival_us")).drop("arrival_us"))
    watched = os.path.join(scratch, "in")
    table.coalesce(1).write.parquet(watched)
    stream = typed_report_stream(spark, watched, table.schema)
    out = os.path.join(scratch, "out")
    run_to_end(start_arrival_audit(stream, out, os.path.join(scratch, "state"), os.path.join(scratch, "ck")))
    assert read_audit(spark, out).count() == 0


def test_ingest_numbers_lines_across_file_splits(spark, scratch):
    watched = os.path.join(scratch, "feed")
    os.makedirs(watched)
    lines = [f"0,{i},1,50,0,0,0,0,0" if i % 211 else f"junk {i}" for i in range(8000)]
    with open(os.path.join(watched, "big.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        table, quarantine, ckpt = (os.path.join(scratch, d) for d in ("table", "quarantine", "ckpt"))
        run_to_end(ingest.start_ingest(spark, watched, table, quarantine, ckpt))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = sorted((r.line_no, r.line) for r in spark.read.parquet(quarantine).collect())
    assert got == [(i + 1, s) for i, s in enumerate(lines) if s.startswith("junk")]
    assert spark.read.parquet(table).count() == sum(1 for s in lines if not s.startswith("junk"))


def test_rows_without_speed_advance_the_watermark(spark, scratch):
    table = reports(spark, [(10, 1, 30), (100, 1, 50), (400, 2, None)])
    avgs = _run_two_rounds(spark, scratch, table, lambda s: sj.stream_sliding_avg(sj.watermarked(s)).drop("avg_time"), flush=False)
    assert rows(avgs) == [(29999, 1, 30.0), (89999, 1, 30.0), (149999, 1, 40.0), (209999, 1, 50.0)]


@pytest.mark.parametrize("salts, last_stage", [(1, False), (4, False), (1, True), (4, True)])
def test_stream_join_equals_batch_join(spark, scratch, salts, last_stage):
    """Also for repeated reports, and for those without a vehicle, which meet no average."""
    table = reports(spark, TWO_VEHICLES + TWO_VEHICLES[-3:] + EDGE_CASES + [(t, None, 30) for t in range(0, 400, 20)])

    def build(s):
        ess = sj.watermarked(s)
        joined = sj.stream_interval_join(sj.stream_sliding_avg(ess), ess, salts=salts, last_stage=last_stage)
        assert ("Join" in joined._jdf.queryExecution().analyzed().toString()) != last_stage
        return joined

    got = _run_two_rounds(spark, scratch, table, build)
    assert rows(got.drop("event_time")) == rows(joined_reports(table)) and got.count() > 0
    assert got.where(F.unix_seconds("event_time") != F.col("time_s") + sj.ORIGIN_S).count() == 0


def test_hardest_brake_stream_traces_joined_rows_and_winners(spark, scratch):
    table = reports(spark, TWO_VEHICLES + [(2000, 9, 50)])
    table.coalesce(1).write.parquet(os.path.join(scratch, "in"))
    stream = typed_report_stream(spark, os.path.join(scratch, "in"), table.schema)
    out, ckpt, traces = (os.path.join(scratch, d) for d in ("out", "ckpt", "traces"))
    for query in sj.start_hardest_brake(stream, out, ckpt, traces, partitions=2):
        run_to_end(query)
    winners = spark.read.parquet(out).count()
    assert winners > 0 and spark.read.text(f"{traces}/hardest/run=0").count() == winners
    assert spark.read.text(f"{traces}/join/run=0").where(F.col("value").contains("Joined{")).count() == joined_reports(table).count()


def test_progress_log_keeps_every_batch(spark, scratch):
    table = reports(spark, TWO_VEHICLES)
    watched = os.path.join(scratch, "in")
    table.repartition(4).write.parquet(watched)
    log = ProgressLog()
    spark.streams.addListener(log)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    try:
        stream = typed_report_stream(spark, watched, table.schema, max_files_per_trigger=1)
        query = start_to_files(sj.stream_sliding_avg(sj.watermarked(stream)), os.path.join(scratch, "out"), os.path.join(scratch, "ck"), partitions=2)
        run_to_end(query)
        got = log.table(spark, [query]).collect()
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
        spark.streams.removeListener(log)
    assert len(query.recentProgress) <= 1 and len({r.batch_id for r in got}) >= 4
    assert sum(r.input_rows for r in got) >= table.count()


@pytest.mark.parametrize("lower, upper", [(0, 60), (5, 200), (30, 30), (-90, 20)])
def test_join_keys_hold_every_pair_of_the_interval_once(spark, lower, upper):
    ends = spark.range(-2, 9).select(F.lit(7).alias("vid"), (F.timestamp_seconds(F.col("id") * 60 + 150) - F.expr("INTERVAL 1 MICROSECOND")).alias("avg_time"))
    seconds = spark.range(-100, 700).select(F.lit(7).alias("vid"), F.col("id").alias("time_s"), F.timestamp_seconds("id").alias("event_time"))
    avgs, reports, meet = sj.with_join_keys(ends, seconds, lower, upper, salts=2)
    got = reports.join(avgs, meet).select("time_s", F.ceil(F.unix_micros("avg_time") / 1_000_000)).collect()
    # The average's time is a microsecond before its window's end.
    want = [(t, e) for e in range(30, 631, 60) for t in range(-100, 700) if e + lower <= t < e + upper]
    assert rows(spark.createDataFrame(got, "t long, e long")) == sorted(want) if want else not got


def test_stream_join_compares_reports_with_averages_of_their_time_only(spark):
    """Keys without a time would meet all averages of the vehicle that the state holds."""
    ends = spark.range(0, 100).select(F.lit(7).alias("vid"), (F.timestamp_seconds(F.col("id") * 60 + 150) - F.expr("INTERVAL 1 MICROSECOND")).alias("avg_time"))
    avgs, _, _ = sj.with_join_keys(ends, ends.select("vid", F.lit(0).alias("time_s"), F.col("avg_time").alias("event_time")))
    assert avgs.count() == 100 and avgs.groupBy("_avid", "_avg_cell", "_avg_salt").count().agg(F.max("count")).first()[0] == 1
