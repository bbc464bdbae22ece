"""Per tumbling period, the strong-braking row with the largest brake factor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.functions.speed import brake_factor
from roadtime.functions.time import period_end, stamp_ms
from roadtime.schema import PERIOD_S


def with_brake_factor(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn("brake_factor", brake_factor("avg_speed", "speed"))


def hardest_brake(alerts: DataFrame, period_s: int = PERIOD_S) -> DataFrame:
    """One row per period ``[p*size, (p+1)*size)`` of ``time_s`` holding an alert.

    The winner has the largest factor; ties go to the lowest ``time_s``, then the
    lowest ``vid``.  The search starts from factor 0 and vehicle 0, so a period whose
    best factor is not above 0 reports vehicle 0 and factor 0.0.  The arg-max is one
    ``min`` over a struct, which Spark aggregates partially in every task before
    the shuffle by period.
    """
    scored = alerts.select(
        stamp_ms(period_end(F.col("time_s"), period_s)).alias("window_ts_ms"),
        F.struct((-brake_factor("avg_speed", "speed")).alias("neg"), F.col("time_s"), F.col("vid")).alias("_c"),
    )
    best = scored.groupBy("window_ts_ms").agg(F.min("_c").alias("_b"))
    top = -F.col("_b.neg")
    return best.select(
        "window_ts_ms",
        F.when(top > 0, F.col("_b.vid")).otherwise(F.lit(0).cast("long")).alias("vid"),
        F.when(top > 0, top).otherwise(F.lit(0.0)).cast("float").alias("brake_factor"),
    )
