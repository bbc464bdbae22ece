"""Sliding-window mean speeds per vehicle, window stamps and the end-of-input cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from roadtime.functions.speed import mean_speed
from roadtime.functions.time import sliding_window_ends, stamp_ms
from roadtime.schema import AVG_SIZE_S, AVG_SLIDE_S


def with_window_ends(df: DataFrame, size_s: int = AVG_SIZE_S, slide_s: int = AVG_SLIDE_S,
                     time_col: str = "time_s", out_col: str = "end_s") -> DataFrame:
    """One row per (row, window holding its time): the window end in seconds."""
    return df.withColumn(out_col, F.explode(sliding_window_ends(F.col(time_col), size_s, slide_s)))


def by_window(rows: DataFrame, tasks: int | None = None) -> GroupedData:
    """Rows of ``with_window_ends`` grouped by window and vehicle, in ``tasks`` tasks if given."""
    rows = rows.repartition(tasks, "end_s", "vid") if tasks else rows
    return rows.groupBy("end_s", "vid")


def window_stamps(reports: DataFrame, size_s: int = AVG_SIZE_S, slide_s: int = AVG_SLIDE_S,
                  id_col: str = "report_id") -> DataFrame:
    """``id_col`` and ``window_ts_ms`` for every window containing each row (all rows kept)."""
    ends = with_window_ends(reports.select(id_col, "time_s"), size_s, slide_s)
    return ends.select(id_col, stamp_ms(F.col("end_s")).alias("window_ts_ms"))


def sliding_avg_speed(essential: DataFrame, size_s: int = AVG_SIZE_S, slide_s: int = AVG_SLIDE_S,
                      weight: str | None = None, tasks: int | None = None) -> DataFrame:
    """Unweighted mean speed per vehicle and sliding window ``[k*slide, k*slide + size)``.

    Null speeds are ignored; windows without reports emit nothing.  Each report is
    expanded to its two or three windows and the (window, vehicle) groups are summed
    with map-side partial aggregation, so a busy vehicle is pre-aggregated per task
    before the shuffle.  ``weight`` names a copy-count column for folded input.
    ``tasks`` spreads the groups of a large table over more tasks than the session's shuffles have.
    """
    cols = ["time_s", "vid", "speed"] + ([weight] if weight else [])
    rows = with_window_ends(essential.select(*cols).where(F.col("speed").isNotNull()), size_s, slide_s)
    avgs = by_window(rows, tasks).agg(mean_speed("speed", weight).alias("avg_speed"))
    return avgs.select(stamp_ms(F.col("end_s")).alias("window_ts_ms"), "vid", "avg_speed")


def closed_windows(averages: DataFrame, reports: DataFrame) -> DataFrame:
    """Averages whose window a single end-of-input watermark closes.

    The watermark is the largest report time plus one millisecond, so a window is
    closed when it ends at or before that time.  The maximum is a scalar subquery:
    Spark computes it once and compares each average with it, without a join.
    """
    top = reports.agg(F.max("time_s")).scalar()
    return averages.where(F.col("window_ts_ms") <= top * F.lit(1000) + F.lit(1))
