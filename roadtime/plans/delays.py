"""How long to wait for late reports: what each delay costs in alerts and in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtime.functions.speed import mean_speed_of
from roadtime.functions.time import end_from_stamp, stamp_ms
from roadtime.operators.arrival import is_late, wide_shuffle
from roadtime.operators.join import interval_join
from roadtime.operators.scans import extreme_beside, in_ranges
from roadtime.operators.windows import by_window, with_window_ends
from roadtime.plans.disorder import WATERMARK_DELAYS, report_positions
from roadtime.schema import AVG_ABOVE, SPEED_BELOW
from roadtime.session import scratch_path
from roadtime.sinks.tables import write_table


def _alerts(reports: DataFrame, delays: Sequence[int], buckets: int | None) -> DataFrame:
    """Slow reports that are an alert under some delay, or with all reports in time.

    ``time_s, vid, speed, end_s, arrival_us``, ``is_true`` and ``issued``, a flag per delay.
    All delays share one aggregation and one join.
    """
    positions = report_positions(reports, buckets).where("speed IS NOT NULL").select("arrival_ts", "time_s", "vid", "speed", "prior_max")
    positions = write_table(positions, scratch_path(reports.sparkSession, "report-positions"))

    def mean_where(counts: Column) -> Column:
        speed = F.when(counts, F.col("speed"))
        return mean_speed_of(F.sum(speed), F.count(speed))

    in_time = [F.col("prior_max").isNull() | (F.col("end_s") > F.col("prior_max") - F.lit(d)) for d in delays]
    means = F.array(*map(mean_where, [*in_time, F.lit(True)]))
    tasks = wide_shuffle(positions)
    averages = by_window(with_window_ends(positions), tasks).agg(means.alias("avg_speed"))
    averages = averages.where(F.exists("avg_speed", lambda a: a > AVG_ABOVE)).select(stamp_ms(F.col("end_s")).alias("window_ts_ms"), "vid", "avg_speed")
    joined = interval_join(averages, positions.where(F.col("speed") < SPEED_BELOW), keep_window=True, partitions=tasks, report_cols=("arrival_ts", "prior_max"))
    fast = [F.coalesce(F.col("avg_speed")[k] > AVG_ABOVE, F.lit(False)) for k in range(len(delays) + 1)]
    return joined.select("time_s", "vid", "speed", end_from_stamp().alias("end_s"), F.unix_micros("arrival_ts").alias("arrival_us"), fast[-1].alias("is_true"),
                         F.array(*[f & ~is_late(delay_s=d) for f, d in zip(fast, delays)]).alias("issued"))


def _closings(reports: DataFrame, ends: DataFrame, delays: Sequence[int], buckets: int | None) -> DataFrame:
    """``end_s, closes``: per window end, when it closes under each delay, in microseconds.

    That is the first arrival of any report at or after the end plus the delay; null if none comes.
    """
    moments = ends.distinct().select("end_s", F.posexplode(F.array(*[F.col("end_s") + F.lit(d) for d in delays])).alias("k", "time_s"))
    first = reports.groupBy("time_s").agg(F.min(F.unix_micros("arrival_ts")).alias("first_us"))
    seconds = first.unionByName(moments.select("time_s").distinct(), allowMissingColumns=True).groupBy("time_s").agg(F.min("first_us").alias("first_us"))
    # One row per second, stored: finding the ranges and the minima would read all reports again.
    seconds = write_table(seconds, scratch_path(reports.sparkSession, "first-arrivals"))
    seconds = extreme_beside(in_ranges(seconds, F.col("time_s").cast("double"), buckets), F.min, "first_us", "later_us", ("time_s",), after=True)
    closed = moments.join(seconds.select("time_s", F.least("first_us", "later_us").alias("closes_us")), "time_s")
    return closed.groupBy("end_s").agg(F.array(*[F.max(F.when(F.col("k") == k, F.col("closes_us"))) for k in range(len(delays))]).alias("closes"))


def delay_tradeoff(reports: DataFrame, delays: Sequence[int] = WATERMARK_DELAYS, buckets: int | None = None) -> DataFrame:
    """For each delay of the watermark: ``delay_s, alerts, missed, false_alerts, mean_wait_s``.

    ``alerts`` are issued by a stream that waits so long for late reports; ``missed`` are
    alerts of the complete reports that it doesn't issue, and ``false_alerts`` those that it
    alone issues, told apart by time, vehicle and speed.  An alert goes out once its window has
    closed; ``mean_wait_s`` is the mean time from its report's arrival to that moment, over
    alerts whose window closes.  Without reports the counts are 0.
    """
    alerts = write_table(_alerts(reports, delays, buckets), scratch_path(reports.sparkSession, "alerts-by-delay"))
    alerts = alerts.join(_closings(reports, alerts.select("end_s"), delays, buckets), "end_s", "left")
    each = range(len(delays))
    issued = [F.col("issued")[k] for k in each]
    closes = [F.col("closes")[k] for k in each]
    waits = [F.when(i & c.isNotNull(), F.greatest(c - F.col("arrival_us"), F.lit(0))) for i, c in zip(issued, closes)]
    alike = alerts.groupBy("time_s", "vid", "speed").agg(
        F.count_if("is_true").alias("n"), *[F.count_if(i).alias(f"m{k}") for k, i in enumerate(issued)],
        *[F.sum(w.cast("decimal(20,0)")).alias(f"wait{k}") for k, w in enumerate(waits)], *[F.count(w).alias(f"closed{k}") for k, w in enumerate(waits)])

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0))

    rows = [F.struct(F.lit(d).cast("long").alias("delay_s"), total(F.col(f"m{k}")).alias("alerts"),
                     total(F.greatest(F.col("n") - F.col(f"m{k}"), F.lit(0))).alias("missed"),
                     total(F.greatest(F.col(f"m{k}") - F.col("n"), F.lit(0))).alias("false_alerts"),
                     (F.sum(f"wait{k}").cast("double") / F.nullif(F.sum(f"closed{k}"), F.lit(0)) / 1e6).alias("mean_wait_s"))
            for k, d in enumerate(delays)]
    return alike.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
