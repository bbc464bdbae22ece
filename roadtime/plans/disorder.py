"""What arrival order does to event-time results.

Reports reach the collector out of event-time order.  A zero-delay event-time
watermark sits at the newest time seen so far, so a report that arrives behind a
newer one is late: it misses every window already closed and finds no average to
join.  These jobs measure that on a bounded table whose arrival order is
``(arrival_ts, report_id)``, deterministically, as a strict per-row watermark would
behave.  Identical repeated records share one arrival position.

All of them start from ``report_positions``: every row with ``prior_max``, the newest
time that arrived before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.functions.speed import mean_speed
from roadtime.functions.time import stamp_ms
from roadtime.operators.argmax import hardest_brake
from roadtime.operators.arrival import arrival_positions, is_late, lateness, wide_shuffle
from roadtime.operators.join import interval_join
from roadtime.operators.projection import strong_brake_filter
from roadtime.operators.replicate import expand_copies
from roadtime.operators.windows import by_window, sliding_avg_speed, with_window_ends
from roadtime.schema import AVG_ABOVE, AVG_SIZE_S, AVG_SLIDE_S, SPEED_BELOW
from roadtime.session import materialize

WATERMARK_DELAYS = (0, 1, 5, 30, 60, 120, 300, 600, 1800, 3600)
LATENESS_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def report_positions(reports: DataFrame, buckets: int | None = None) -> DataFrame:
    """The report feed with ``prior_max`` of every row; ``copies`` is 1.

    Repeated records need no folding: an earlier copy has the same time, so it can
    neither make a later one late nor close its windows.
    """
    return arrival_positions(reports, carry=("time_s", "vid", "speed"), fold_copies=False, buckets=buckets)


def disorder_audit(reports: DataFrame, buckets: int | None = None) -> DataFrame:
    """Reports that arrive behind a report with a later event time, and by how much.

    ``report_id, arrival_ts, time_s, vid, speed, lateness_s``; a repeated late row
    appears as often as it occurs.
    """
    pos = report_positions(reports, buckets)
    late = pos.where(F.col("time_s") < F.col("prior_max")).select(
        "report_id", "arrival_ts", "time_s", "vid", "speed",
        lateness().alias("lateness_s"))
    return late


def bounded_delay_avg(reports: DataFrame, delay_s: int = 60, size_s: int = AVG_SIZE_S,
                      slide_s: int = AVG_SLIDE_S, buckets: int | None = None,
                      positions: DataFrame | None = None) -> DataFrame:
    """Sliding-window means under a watermark ``delay_s`` behind the newest arrival.

    A report counts in a window ending at ``e`` unless ``e <= prior_max - delay_s``,
    i.e. unless that window had already closed when the report arrived.
    """
    pos = positions if positions is not None else report_positions(reports, buckets)
    counted = _counted_rows(pos, delay_s, size_s, slide_s)
    avgs = by_window(counted, wide_shuffle(reports)).agg(mean_speed("speed", "copies").alias("avg_speed"))
    cols = [stamp_ms(F.col("end_s")).alias("window_ts_ms"), "vid", "avg_speed"]
    return avgs.select(*cols)


def late_data_avg(reports: DataFrame, size_s: int = AVG_SIZE_S, slide_s: int = AVG_SLIDE_S,
                  buckets: int | None = None) -> DataFrame:
    """Sliding-window means as a zero-lateness stream computes them in arrival order."""
    return bounded_delay_avg(reports, 0, size_s, slide_s, buckets)


def _counted_rows(pos: DataFrame, delay_s: int, size_s: int, slide_s: int) -> DataFrame:
    rows = with_window_ends(pos.where(F.col("speed").isNotNull()), size_s, slide_s)
    open_window = F.col("prior_max").isNull() | (F.col("end_s") > F.col("prior_max") - F.lit(delay_s))
    return rows.where(open_window)


def late_rows_per_window(reports: DataFrame, size_s: int = AVG_SIZE_S, slide_s: int = AVG_SLIDE_S,
                         buckets: int | None = None) -> DataFrame:
    """Per (window, vehicle), reports a zero-lateness stream leaves out: ``all_reports, left_out``."""
    pos = report_positions(reports, buckets)
    rows = with_window_ends(pos.where(F.col("speed").isNotNull()), size_s, slide_s)
    left_out = F.col("prior_max").isNotNull() & (F.col("end_s") <= F.col("prior_max"))
    agg = by_window(rows, wide_shuffle(reports)).agg(
        F.sum("copies").alias("all_reports"),
        F.sum(F.when(left_out, F.col("copies")).otherwise(F.lit(0))).alias("left_out"))
    return agg.where(F.col("left_out") > 0).select(
        stamp_ms(F.col("end_s")).alias("window_ts_ms"), "vid",
        F.col("all_reports").cast("long").alias("all_reports"), F.col("left_out").cast("long").alias("left_out"))


def lateness_per_vehicle(reports: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per vehicle with a late report: ``reports, late_reports, max_lateness_s``."""
    pos = report_positions(reports, buckets)
    agg = pos.groupBy("vid").agg(
        F.sum("copies").alias("reports"),
        F.sum(F.when(is_late(), F.col("copies")).otherwise(F.lit(0))).alias("late_reports"),
        F.max(lateness()).alias("max_lateness_s"))
    return agg.where(F.col("late_reports") > 0).select(
        "vid", F.col("reports").cast("long").alias("reports"),
        F.col("late_reports").cast("long").alias("late_reports"), "max_lateness_s")


def lateness_profile(reports: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per UTC minute of arrival: ``reports, late_reports, max_lateness_s``."""
    pos = report_positions(reports, buckets)
    micros = F.unix_micros(F.col("arrival_ts"))
    minute = F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))
    agg = pos.groupBy(minute.alias("arrival_minute")).agg(
        F.sum("copies").alias("reports"),
        F.sum(F.when(is_late(), F.col("copies")).otherwise(F.lit(0))).alias("late_reports"),
        F.max(lateness()).alias("max_lateness_s"))
    return agg.select("arrival_minute", F.col("reports").cast("long").alias("reports"),
                      F.col("late_reports").cast("long").alias("late_reports"), "max_lateness_s")


def watermark_delay_sweep(reports: DataFrame, delays: Sequence[int] = WATERMARK_DELAYS,
                          buckets: int | None = None) -> DataFrame:
    """For each candidate delay, the reports a bounded-delay watermark would drop.

    One pass: every delay is a conditional sum in the same aggregation, then the
    single result row is unpivoted.
    """
    pos = report_positions(reports, buckets)
    late_by = lateness()
    sums = [F.sum(F.when(late_by > F.lit(d), F.col("copies")).otherwise(F.lit(0))).cast("long").alias(f"d{i}")
            for i, d in enumerate(delays)]
    agg = pos.agg(F.sum("copies").cast("long").alias("total_reports"), *sums)
    pairs = F.array(*[F.struct(F.lit(d).cast("long").alias("delay_s"), F.col(f"d{i}").alias("dropped_reports"))
                      for i, d in enumerate(delays)])
    out = agg.select("total_reports", F.explode(pairs).alias("p"))
    return out.select(
        "p.delay_s", "p.dropped_reports", "total_reports",
        (F.col("p.dropped_reports").cast("double") / F.col("total_reports").cast("double")).alias("dropped_fraction"))


def lateness_quantiles(reports: DataFrame, quantiles: Sequence[float] = LATENESS_QUANTILES,
                       accuracy: int = 10_000, buckets: int | None = None) -> DataFrame:
    """Approximate quantiles of lateness among late reports (``q, lateness_s, late_reports``).

    ``percentile_approx`` merges per-task sketches, so there is no global sort; its
    rank error is about ``1/accuracy`` of the late count, and every answer is a
    lateness that occurs.  ``late_reports`` is exact.
    """
    pos = report_positions(reports, buckets)
    late = pos.where(F.col("time_s") < F.col("prior_max")).select(lateness().alias("lateness_s"))
    agg = late.agg(F.percentile_approx("lateness_s", list(quantiles), accuracy).alias("v"),
                   F.count(F.lit(1)).alias("late_reports"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    out = agg.select(F.posexplode(qs).alias("i", "q"), "v", "late_reports")
    return out.select("q", F.get(F.col("v"), F.col("i")).cast("long").alias("lateness_s"), "late_reports")


def _strict_alert_positions(reports: DataFrame, delay_s: int, size_s: int, slide_s: int,
                            avg_above: float, speed_below: int, buckets: int | None,
                            positions: DataFrame | None = None) -> DataFrame:
    pos = positions if positions is not None else report_positions(reports, buckets)
    averages = bounded_delay_avg(reports, delay_s, size_s, slide_s, positions=pos)
    on_time = pos.where(~is_late(delay_s=delay_s))
    joined = interval_join(averages, on_time, size_s, slide_s, report_cols=("copies",), partitions=wide_shuffle(reports))
    return strong_brake_filter(joined, avg_above, speed_below)


def bounded_delay_brake_alerts(reports: DataFrame, delay_s: int = 60, size_s: int = AVG_SIZE_S,
                               slide_s: int = AVG_SLIDE_S, avg_above: float = AVG_ABOVE,
                               speed_below: int = SPEED_BELOW, buckets: int | None = None) -> DataFrame:
    """Alerts in arrival order under a watermark that waits ``delay_s`` seconds.

    A report more than ``delay_s`` behind the newest arrival is dropped (joins
    nothing); a report counts in the averages of windows still open when it arrived.
    """
    alerts = _strict_alert_positions(reports, delay_s, size_s, slide_s, avg_above, speed_below, buckets)
    return alerts.drop("copies")


def strict_brake_alerts(reports: DataFrame, **kwargs) -> DataFrame:
    """Alerts of a strict (zero-delay) event-time stream fed in arrival order."""
    return bounded_delay_brake_alerts(reports, delay_s=0, **kwargs)


def strict_hardest_brake(reports: DataFrame, size_s: int = AVG_SIZE_S, slide_s: int = AVG_SLIDE_S,
                         avg_above: float = AVG_ABOVE, speed_below: int = SPEED_BELOW,
                         period_s: int = 300, buckets: int | None = None) -> DataFrame:
    """Hardest brake per period from the strict arrival-order alerts.

    Repeated alerts cannot change a winner.
    """
    alerts = _strict_alert_positions(reports, 0, size_s, slide_s, avg_above, speed_below, buckets)
    return hardest_brake(alerts, period_s)


def lost_brake_alerts(reports: DataFrame, size_s: int = AVG_SIZE_S, slide_s: int = AVG_SLIDE_S,
                      avg_above: float = AVG_ABOVE, speed_below: int = SPEED_BELOW,
                      buckets: int | None = None) -> DataFrame:
    """Alerts of the time-ordered job that the strict arrival-order job misses.

    Multiset difference on ``time_s, vid, speed, avg_speed`` with a ``cause``:
    ``late_report`` for rows whose report arrived late, else ``changed_average``.
    """
    # Three branches read the positions: write them once.
    pos = materialize(report_positions(reports, buckets))
    key = ["time_s", "vid", "speed", "avg_speed"]
    all_avgs = sliding_avg_speed(pos, size_s, slide_s, weight="copies")
    every = interval_join(all_avgs, pos.withColumn("_late", is_late()), size_s, slide_s,
                          report_cols=("copies", "_late"))
    every = strong_brake_filter(every, avg_above, speed_below)
    a = every.groupBy(*key).agg(
        F.sum("copies").alias("n_all"),
        F.sum(F.when(F.col("_late"), F.col("copies")).otherwise(F.lit(0))).alias("n_late"))
    strict = _strict_alert_positions(reports, 0, size_s, slide_s, avg_above, speed_below, buckets, positions=pos)
    s = strict.groupBy(*key).agg(F.sum("copies").alias("n_strict"))
    diff = a.join(s, key, "left").withColumn(
        "_lost", F.greatest(F.col("n_all") - F.coalesce(F.col("n_strict"), F.lit(0)), F.lit(0)))
    diff = diff.withColumn("_by_late", F.least(F.col("_lost"), F.col("n_late")))
    parts = F.array(
        F.struct(F.lit("late_report").alias("cause"), F.col("_by_late").alias("copies")),
        F.struct(F.lit("changed_average").alias("cause"), (F.col("_lost") - F.col("_by_late")).alias("copies")))
    rows = diff.where(F.col("_lost") > 0).select(*key, F.explode(parts).alias("_p"))
    rows = rows.select(*key, "_p.cause", "_p.copies").where(F.col("copies") > 0)
    return expand_copies(rows)


def lateness_quantiles_exact(reports: DataFrame, quantiles: Sequence[float] = LATENESS_QUANTILES,
                             buckets: int | None = None) -> DataFrame:
    """Exact quantiles of lateness among late reports, from a histogram.

    Lateness is whole seconds, so the histogram has at most one row per second of
    the run's time span however many reports there are.  The answer for ``q`` is
    the smallest lateness whose cumulative count reaches ``ceil(q * n)``.
    """
    from pyspark.sql import Window

    pos = report_positions(reports, buckets)
    late = pos.where(F.col("time_s") < F.col("prior_max")).select(lateness().alias("lateness_s"), "copies")
    hist = late.groupBy("lateness_s").agg(F.sum("copies").alias("n"))
    # One row per distinct lateness second: bounded by the time span, not the data size.
    cum = hist.select("lateness_s", F.sum("n").over(
        Window.orderBy("lateness_s").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(Window.partitionBy()).alias("total"))
    qs = F.explode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("q")
    asked = cum.select("*", qs).where(F.col("cum") >= F.ceil(F.col("q") * F.col("total")))
    out = asked.groupBy("q").agg(F.min("lateness_s").alias("lateness_s"), F.first("total").alias("late_reports"))
    return out.select("q", "lateness_s", F.col("late_reports").cast("long").alias("late_reports"))
