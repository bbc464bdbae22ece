"""The braking chain on streams.

One event-time watermark, highest time seen minus 1 ms, is set once on the input
before it forks into the average branch and the report branch; setting it per
branch lets the two branches disagree and holds results back.  Event time is the
payload seconds shifted by a whole day (``ORIGIN_S``): a stream's first watermark
sits at the epoch, and rows stamped exactly there would count as late.  Output
columns are shifted back, so they equal the batch jobs'.

Stages, each with state bounded by the watermark:
1. sliding-window mean per vehicle, emitted once when the watermark passes the window;
2. stream-stream join of each average to the same vehicle's reports in the next 60 s,
   with the range condition on event time from which Spark derives state eviction;
3. strong-brake filter, then per 300 s period the arg-max of the brake factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtime.functions.speed import brake_factor, mean_speed
from roadtime.functions.time import event_time, stamp_ms, window_end_from_struct
from roadtime.operators.projection import strong_brake_filter
from roadtime.schema import AVG_SIZE_S, AVG_SLIDE_S, JOIN_LOWER_S, JOIN_UPPER_S, PERIOD_S
from roadtime.streaming.runner import start_to_files
from roadtime.streaming.trace import start_trace_tap

ORIGIN_S = 86_400
WATERMARK_DELAY = "1 millisecond"


def watermarked(reports: DataFrame, delay: str = WATERMARK_DELAY, origin_s: int = ORIGIN_S) -> DataFrame:
    """Essential rows with ``event_time`` and the shared watermark, which rows without a speed advance too."""
    ess = reports.select("time_s", "vid", "speed", event_time("time_s", origin_s).alias("event_time"))
    return ess.withWatermark("event_time", delay)


def stream_sliding_avg(ess: DataFrame, size_s: int = AVG_SIZE_S, slide_s: int = AVG_SLIDE_S,
                       origin_s: int = ORIGIN_S) -> DataFrame:
    """``window_ts_ms, vid, avg_speed`` plus ``avg_time`` (event time of the average)."""
    win = F.window("event_time", f"{size_s} seconds", f"{slide_s} seconds")
    agg = ess.groupBy(win.alias("window"), "vid").agg(mean_speed("speed").alias("avg_speed"))
    agg = agg.where(F.col("avg_speed").isNotNull())
    return agg.select(stamp_ms(window_end_from_struct("window", origin_s)).alias("window_ts_ms"), "vid",
                      "avg_speed", F.window_time("window").alias("avg_time"))


def with_join_keys(avgs: DataFrame, ess: DataFrame, lower_s: int = JOIN_LOWER_S, upper_s: int = JOIN_UPPER_S,
                   salts: int = 1) -> tuple[DataFrame, DataFrame, Column]:
    """Averages and reports with the keys on which they can meet, and the condition of their join.

    Time is cut into cells as long as the join interval, so a report is compared with the
    averages of its vehicle in one cell instead of all that the state holds.  A report is
    in one cell; an average is repeated for each cell that its interval touches, which is
    one for windows of the default size and slide.  Reports fall on whole seconds.

    ``salts`` spreads every vehicle over that many join keys, and so over as many tasks
    and state partitions: reports are dealt by their time and the few averages are
    repeated for each key.  It is fixed for the life of a checkpoint.
    """
    def cell(second: Column) -> Column:
        return F.floor((second - F.lit(AVG_SIZE_S)) / F.lit(max(1, upper_s - lower_s)))

    micros = F.unix_micros("avg_time")
    first, last = F.ceil(micros / F.lit(1_000_000)) + F.lit(lower_s), F.floor(micros / F.lit(1_000_000)) + F.lit(upper_s)
    a = avgs.withColumnRenamed("vid", "_avid").withColumn("_avg_cell", F.explode(F.sequence(cell(first), cell(F.greatest(first, last)))))
    a = a.withColumn("_avg_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    ess = (ess.withColumn("_cell", cell(F.unix_seconds("event_time")))
           .withColumn("_salt", F.pmod(F.xxhash64("time_s"), F.lit(salts)).cast("int")))
    cond = ((F.col("vid") == F.col("_avid")) & (F.col("_cell") == F.col("_avg_cell")) & (F.col("_salt") == F.col("_avg_salt"))
            & (F.col("event_time") >= F.col("avg_time") + F.expr(f"INTERVAL {lower_s} SECONDS"))
            & (F.col("event_time") <= F.col("avg_time") + F.expr(f"INTERVAL {upper_s} SECONDS")))
    return a, ess, cond


def stream_interval_join(avgs: DataFrame, ess: DataFrame, lower_s: int = JOIN_LOWER_S,
                         upper_s: int = JOIN_UPPER_S, salts: int = 1, last_stage: bool = False) -> DataFrame:
    """Averages joined to the same vehicle's reports ``lower_s`` to ``upper_s`` later.

    The average's event time is its window end minus 1 µs, which selects the same
    whole-second reports as the end minus 1 ms stamp.  The joined row keeps the
    report's event time.  ``salts`` splits busy vehicles (see ``with_join_keys``).

    ``last_stage`` tells that no other stage that works with event time follows.  The join
    over one slide is then an aggregation by vehicle and minute, which needs far less work
    on its state (see ``with_recent_average``).
    """
    if last_stage and (lower_s, upper_s) == (0, AVG_SLIDE_S):
        known = ess.where(F.col("vid").isNotNull())  # unlike groups, joins don't match nulls
        joined = with_recent_average(avgs, known, salts).where(F.col("avg_speed").isNotNull())
    else:
        a, ess, cond = with_join_keys(avgs.select("vid", "avg_speed", "avg_time"), ess, lower_s, upper_s, salts)
        joined = ess.where(F.col("speed").isNotNull()).join(a, cond, "inner")
    return joined.select("time_s", "vid", "speed", "avg_speed", "event_time")


def with_recent_average(avgs: DataFrame, ess: DataFrame, salts: int = 1) -> DataFrame:
    """Every measured report with ``avg_speed`` of its vehicle's window that closed in the minute before, or null.

    The minute that starts with a window's end holds one average of a vehicle and all reports
    that it is for, so one aggregation brings them together.  Its state has a row per vehicle and
    minute, where a join of two streams stores and removes every row of both.  Reports come out
    when their minute is over, too late for another stage that works with event time.

    ``salts`` splits busy vehicles (see ``with_join_keys``).
    """
    report = F.struct(*(c for c in ess.columns if c != "vid")).alias("report")
    salt = F.pmod(F.xxhash64("time_s"), F.lit(salts)).cast("int").alias("_salt")
    reports = ess.where(F.col("speed").isNotNull()).select("event_time", "vid", salt, report)
    every_salt = F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt")
    avgs = avgs.select(F.col("avg_time").alias("event_time"), "vid", every_salt, "avg_speed")
    # An average is stamped one microsecond before the end of its window.
    offset_us = AVG_SIZE_S % AVG_SLIDE_S * 1_000_000 - 1
    minute = F.window("event_time", f"{AVG_SLIDE_S} seconds", startTime=f"{offset_us} microseconds")
    met = reports.unionByName(avgs, allowMissingColumns=True).groupBy(minute, "vid", "_salt").agg(
        F.collect_list("report").alias("reports"), F.max("avg_speed").alias("avg_speed"))
    return met.select("vid", "avg_speed", F.explode("reports").alias("report")).select("report.*", "vid", "avg_speed")


def stream_hardest_brake(alerts: DataFrame, period_s: int = PERIOD_S, origin_s: int = ORIGIN_S) -> DataFrame:
    """Per period, the alert with the largest brake factor, emitted once the period closes."""
    c = F.struct((-brake_factor("avg_speed", "speed")).alias("neg"), F.col("time_s"), F.col("vid"))
    agg = alerts.groupBy(F.window("event_time", f"{period_s} seconds").alias("window")).agg(F.min(c).alias("_b"))
    top = -F.col("_b.neg")
    return agg.select(
        stamp_ms(window_end_from_struct("window", origin_s)).alias("window_ts_ms"),
        F.when(top > 0, F.col("_b.vid")).otherwise(F.lit(0).cast("long")).alias("vid"),
        F.when(top > 0, top).otherwise(F.lit(0.0)).cast("float").alias("brake_factor"))


def brake_alert_stream(reports: DataFrame, origin_s: int = ORIGIN_S, salts: int = 1) -> DataFrame:
    """Strong-braking alerts of a report stream (``time_s, vid, speed, avg_speed, event_time``)."""
    ess = watermarked(reports, origin_s=origin_s)
    joined = stream_interval_join(stream_sliding_avg(ess, origin_s=origin_s), ess, salts=salts)
    return strong_brake_filter(joined)


def hardest_brake_stream(reports: DataFrame, origin_s: int = ORIGIN_S, salts: int = 1) -> DataFrame:
    """Three stateful stages in one query: averages, join, per-period arg-max."""
    return stream_hardest_brake(brake_alert_stream(reports, origin_s, salts), origin_s=origin_s)


def start_hardest_brake(reports: DataFrame, sink_path: str, checkpoint: str, trace_dir: str | None = None,
                        partitions: int | None = None, salts: int = 1) -> list[StreamingQuery]:
    """Start the hardest-brake stream into ``sink_path``.

    With ``trace_dir``, two more queries trace the joined rows to ``trace_dir/join/run=N``
    and the winners to ``trace_dir/hardest/run=N``; a restart continues its run.
    """
    winners = hardest_brake_stream(reports, salts=salts)
    started = [start_to_files(winners, sink_path, f"{checkpoint}/winners", partitions=partitions)]
    if trace_dir:
        ess = watermarked(reports)
        joined = stream_interval_join(stream_sliding_avg(ess), ess, salts=salts)
        started.append(start_trace_tap(joined, f"{trace_dir}/join", f"{checkpoint}/join-trace", "Joined",
                                       ("time_s", "vid", "speed", "avg_speed"), partitions=partitions))
        started.append(start_trace_tap(winners, f"{trace_dir}/hardest", f"{checkpoint}/hardest-trace", "Brake",
                                       ("window_ts_ms", "vid", "brake_factor"), F.col("window_ts_ms"), partitions=partitions))
    return started
