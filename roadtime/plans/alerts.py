"""The braking jobs on bounded report tables.

``brake_alerts``: every report where the vehicle's mean speed over the window that
closed in the preceding 60 s is above 20 while its own speed is below 10.

``hardest_brake_batch``: per five-minute period, the alert with the largest ratio of
mean speed to current speed (the flagship job).

Plan shape: project to ``time_s, vid, speed``; expand each report into its 2-3
sliding windows and aggregate per (window end, vehicle) with map-side partial
sums; join each report to the one window end it can meet, an equi-join on
``(vid, end)``; filter (Catalyst pushes ``speed < 10`` below the join onto the
report side and ``avg > 20`` onto the average side, so few rows shuffle for the
join); finally a partial-then-final arg-max per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.functions.time import period_end, stamp_ms
from roadtime.operators.argmax import hardest_brake, with_brake_factor
from roadtime.operators.join import interval_join
from roadtime.operators.projection import project_essential, strong_brake_filter
from roadtime.operators.windows import closed_windows, sliding_avg_speed
from roadtime.schema import (
    AVG_ABOVE,
    AVG_SIZE_S,
    AVG_SLIDE_S,
    JOIN_LOWER_S,
    JOIN_UPPER_S,
    PERIOD_S,
    SPEED_BELOW,
)
from roadtime.session import kept_on_disk
from roadtime.sinks.trace import TraceRun, as_run

REPORT_TRACE_FIELDS = ("time_s", "type", "vid", "speed", "xway", "lane", "dir", "seg", "pos")


def joined_reports(reports: DataFrame, size_s: int = AVG_SIZE_S, slide_s: int = AVG_SLIDE_S,
                   lower_s: int = JOIN_LOWER_S, upper_s: int = JOIN_UPPER_S,
                   partitions: int | None = None) -> DataFrame:
    """Every report joined to its vehicle's window averages (null speeds ignored)."""
    essential = project_essential(reports).where(F.col("speed").isNotNull())
    averages = sliding_avg_speed(essential, size_s, slide_s)
    return interval_join(averages, essential, size_s, slide_s, lower_s, upper_s, partitions=partitions)


def brake_alerts(reports: DataFrame, trace_dir: str | TraceRun | None = None, size_s: int = AVG_SIZE_S,
                 slide_s: int = AVG_SLIDE_S, lower_s: int = JOIN_LOWER_S, upper_s: int = JOIN_UPPER_S,
                 avg_above: float = AVG_ABOVE, speed_below: int = SPEED_BELOW,
                 partitions: int | None = None, input_order: tuple[str, ...] | None = None) -> DataFrame:
    """Strong-braking reports: ``time_s, vid, speed, avg_speed``.

    Arrival order, partitioning and file layout do not change the rows.  Only windows
    that end at or before the last report can meet a later report, so no end-of-input
    cutoff is needed for the result; the traced averages show the closed ones.

    With ``trace_dir``, four taps go to ``trace_dir/run=N/{input,essential,average,alert}``;
    ``input_order`` sorts the input tap (for example by delivery order).
    """
    run = as_run(reports.sparkSession, trace_dir)
    if run:
        reports = reports.select(*dict.fromkeys(REPORT_TRACE_FIELDS + (input_order or ())))
    essential = project_essential(reports)
    measured = essential.where(F.col("speed").isNotNull())
    averages = sliding_avg_speed(measured, size_s, slide_s)
    joined = interval_join(averages, measured, size_s, slide_s, lower_s, upper_s, partitions=partitions)
    alerts = strong_brake_filter(joined, avg_above, speed_below)
    if run:
        # Every tap needs the reports, and two need the averages.
        with kept_on_disk(reports), kept_on_disk(averages):
            run.tap(reports, "input", "Report", REPORT_TRACE_FIELDS, order=input_order)
            run.tap(essential, "essential", "Essential", ("time_s", "vid", "speed"))
            run.tap(closed_windows(averages, reports), "average", "Average", ("window_ts_ms", "vid", "avg_speed"),
                    event_ms=F.col("window_ts_ms"))
            run.tap(alerts, "alert", "Joined", ("time_s", "vid", "speed", "avg_speed"))
    return alerts


def hardest_brake_batch(reports: DataFrame, join_partitions: int | None = None,
                        trace_dir: str | TraceRun | None = None, size_s: int = AVG_SIZE_S,
                        slide_s: int = AVG_SLIDE_S, lower_s: int = JOIN_LOWER_S,
                        upper_s: int = JOIN_UPPER_S, avg_above: float = AVG_ABOVE,
                        speed_below: int = SPEED_BELOW, period_s: int = PERIOD_S) -> DataFrame:
    """Per period, the vehicle that braked hardest: ``window_ts_ms, vid, brake_factor``.

    ``join_partitions`` sets the width of the join; it changes no row.  With
    ``trace_dir``, taps ``join`` (every joined row) and ``hardest`` (every winner)
    go to ``trace_dir/run=N``.
    """
    joined = joined_reports(reports, size_s, slide_s, lower_s, upper_s, join_partitions)
    run = as_run(reports.sparkSession, trace_dir)
    if run:
        run.tap(joined, "join", "Joined", ("time_s", "vid", "speed", "avg_speed"))
    winners = hardest_brake(strong_brake_filter(joined, avg_above, speed_below), period_s)
    if run:
        run.tap(winners, "hardest", "Brake", ("window_ts_ms", "vid", "brake_factor"),
                event_ms=F.col("window_ts_ms"))
    return winners


def alerts_per_segment(reports: DataFrame, period_s: int = PERIOD_S, size_s: int = AVG_SIZE_S,
                       slide_s: int = AVG_SLIDE_S, avg_above: float = AVG_ABOVE,
                       speed_below: int = SPEED_BELOW) -> DataFrame:
    """Strong-braking alerts per road stretch and period, to find dangerous segments.

    One row per (period, expressway, direction, segment) with an alert:
    ``window_ts_ms, xway, dir, seg, alerts`` (repeats counted), ``vehicles`` (distinct)
    and ``max_brake_factor``.  The road position is the braking report's own.
    """
    essential = project_essential(reports, keep=("xway", "dir", "seg")).where(F.col("speed").isNotNull())
    averages = sliding_avg_speed(essential, size_s, slide_s)
    joined = interval_join(averages, essential, size_s, slide_s, report_cols=("xway", "dir", "seg"))
    alerts = with_brake_factor(strong_brake_filter(joined, avg_above, speed_below))
    period = stamp_ms(period_end(F.col("time_s"), period_s)).alias("window_ts_ms")
    return alerts.groupBy(period, "xway", "dir", "seg").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("vid").alias("vehicles"),
        F.max("brake_factor").alias("max_brake_factor"))
