"""The average-to-report interval join, written as an equi-join.

A report at second ``t`` meets its vehicle's average stamped ``window_ts_ms`` when
``window_ts_ms + lower*1000 <= t*1000 <= window_ts_ms + upper*1000``.  Averages are
stamped one millisecond before their window end ``e`` and reports fall on whole
seconds, so the test is ``t - upper < e <= t - lower``.  Window ends are
``k*slide + size``, so the ends a report can meet are known from ``t`` alone: the
join enumerates them and matches on ``(vid, end)``.  That is a hash-partitioned
equi-join instead of a range join that compares each report with the whole
history of its vehicle.  For the default bounds (0 to one slide) there is exactly
one candidate end and no expansion at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtime.functions.time import end_from_stamp
from roadtime.schema import AVG_SIZE_S, AVG_SLIDE_S, JOIN_LOWER_S, JOIN_UPPER_S


def candidate_ends(time_s: Column, size_s: int, slide_s: int, lower_s: int, upper_s: int) -> Column:
    """Array of window ends ``e`` with ``t - upper < e <= t - lower`` and ``e = k*slide + size``."""
    hi = time_s - F.lit(lower_s)
    lo = time_s - F.lit(upper_s)
    last = hi - F.pmod(hi - F.lit(size_s), F.lit(slide_s))
    first = lo - F.pmod(lo - F.lit(size_s), F.lit(slide_s)) + F.lit(slide_s)
    return F.when(first <= last, F.sequence(first, last, F.lit(slide_s).cast("long"))).otherwise(
        F.array().cast("array<bigint>"))


def interval_join(averages: DataFrame, reports: DataFrame, size_s: int = AVG_SIZE_S,
                  slide_s: int = AVG_SLIDE_S, lower_s: int = JOIN_LOWER_S,
                  upper_s: int = JOIN_UPPER_S, keep_window: bool = False,
                  partitions: int | None = None, report_cols: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of averages to the same vehicle's reports ``lower_s`` to ``upper_s`` later.

    Emits the report's ``time_s, vid, speed`` and the average's ``avg_speed`` (and
    ``window_ts_ms`` with ``keep_window``).  Reports with a null speed are ignored.
    ``partitions`` fixes the join width; it changes no row.  ``report_cols`` carries
    extra report columns through (such as ``event_time`` or a copy count).

    A vehicle with a very large share of the reports makes its ``(vid, end)`` keys hot.
    Both sides get a shuffle of their own for this join, so Spark's adaptive skew-join
    handling can split such keys at run time; a fixed ``partitions`` turns that off.
    """
    if upper_s < lower_s:
        raise ValueError("upper_s must not be below lower_s")
    rep = reports.select("time_s", "vid", "speed", *report_cols).where(F.col("speed").isNotNull())
    t = F.col("time_s")
    if lower_s == 0 and upper_s == slide_s:
        rep = rep.withColumn("_end_s", t - F.pmod(t - F.lit(size_s), F.lit(slide_s)))
    else:
        rep = rep.withColumn("_end_s", F.explode(candidate_ends(t, size_s, slide_s, lower_s, upper_s)))
    # The end comes from the stamp, not from the aggregation's own key: reusing that
    # key's partitioning would save a small shuffle but keep a hot key in one task.
    end = end_from_stamp("window_ts_ms")
    avg = averages.select(F.col("vid").alias("_avid"), end.alias("_aend"), "window_ts_ms", "avg_speed")
    keys_rep, keys_avg = ["vid", "_end_s"], ["_avid", "_aend"]
    if partitions:
        rep = rep.repartition(partitions, *keys_rep)
        avg = avg.repartition(partitions, *keys_avg)
    cond = None
    for a, b in zip(keys_rep, keys_avg):
        c = rep[a] == avg[b]
        cond = c if cond is None else cond & c
    joined = rep.join(avg, cond, "inner")
    cols = ["time_s", "vid", "speed"]
    if keep_window:
        cols.append("window_ts_ms")
    cols.append("avg_speed")
    return joined.select(*cols, *report_cols)
