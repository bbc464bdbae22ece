"""Lateness and distinct vehicles over any span of hours, from small stored summaries.

An hour's summary has two counts and two sketches, whose size doesn't grow with its reports.
Sketches of several hours merge into that of all their reports, so a day is answered from 24
rows, and no report is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.operators.arrival import lateness
from roadtime.plans.disorder import report_positions

HOUR_S = 3600
SPAN_HOURS = (1, 3, 24)
#: Sketch sizes: distinct vehicles within about 2 %, ranks within about 0.3 %.
VEHICLE_SKETCH, LATENESS_SKETCH = 14, 1200


def summarize_hours(reports: DataFrame) -> DataFrame:
    """One row per hour of arrival: ``hour_s, reports, late_reports, vehicles, lateness``, the last two as sketches."""
    arrived = F.unix_seconds("arrival_ts")
    late_by = F.when(F.col("time_s") < F.col("prior_max"), lateness())
    return (report_positions(reports).withColumns({"late_by": late_by, "hour_s": arrived - F.pmod(arrived, F.lit(HOUR_S))})
            .groupBy("hour_s").agg(F.count("*").alias("reports"), F.count("late_by").alias("late_reports"),
                                   F.hll_sketch_agg("vid", F.lit(VEHICLE_SKETCH)).alias("vehicles"),
                                   F.kll_sketch_agg_bigint("late_by", F.lit(LATENESS_SKETCH)).alias("lateness")))


def store_summaries(summaries: DataFrame, folder: str) -> None:
    """Add summaries to the table in ``folder``; an hour's newest one replaces the earlier ones."""
    summaries.withColumn("stored_us", F.unix_micros(F.current_timestamp())).write.mode("append").parquet(folder)


def feed_spans(spark: SparkSession, folder: str, hours: Sequence[int] = SPAN_HOURS) -> DataFrame:
    """One row per stored hour and span length: ``last_hour, hours, reports, late_reports, vehicles, lateness_p99_s``.

    A span ends with its ``last_hour`` and includes it.  Counts are exact; ``vehicles`` and
    the 99th percentile of lateness (null without late reports) are estimates.
    """
    stored = spark.read.parquet(folder)
    columns = [c for c in stored.columns if c not in ("hour_s", "stored_us")]
    newest = stored.groupBy("hour_s").agg(F.max_by(F.struct(*columns), "stored_us").alias("summary")).select("hour_s", "summary.*")
    spans = newest.withColumn("hours", F.explode(F.array(*map(F.lit, hours))))
    spans = spans.withColumn("last_s", F.explode(F.expr(f"transform(sequence(0, hours - 1), k -> hour_s + k * {HOUR_S})")))
    spans = spans.join(newest.select(F.col("hour_s").alias("last_s")), "last_s", "left_semi")
    merged = spans.groupBy("last_s", "hours").agg(
        F.sum("reports").alias("reports"), F.sum("late_reports").alias("late_reports"),
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles"), F.kll_merge_agg_bigint("lateness").alias("lateness"))
    p99 = F.when(F.col("late_reports") > 0, F.kll_sketch_get_quantile_bigint("lateness", F.lit(0.99)))
    return merged.select(F.timestamp_seconds("last_s").alias("last_hour"), "hours", "reports", "late_reports", "vehicles", p99.alias("lateness_p99_s"))
