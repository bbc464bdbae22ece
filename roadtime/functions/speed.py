"""Speed arithmetic, in 32-bit float like the record layout.

Spark widens ``float / float`` to double.  Each step is computed in double and
rounded straight back to float; for one addition or one division that gives the
correctly rounded 32-bit result, so the values equal native float arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtime.schema import BRAKE_EPSILON


def float32(c: Column) -> Column:
    return c.cast("float")


def mean_speed_of(speed_sum: Column, speed_count: Column) -> Column:
    """Integer sum over count, both rounded to float, quotient rounded to float.

    The sum is a 64-bit integer and does not wrap.
    """
    return float32(float32(speed_sum).cast("double") / F.nullif(float32(speed_count).cast("double"), F.lit(0.0)))


def mean_speed(speed: str = "speed", weight: str | None = None) -> Column:
    """Aggregate: mean speed of the non-null speeds in a group; null if there are none.

    ``weight`` names a column of copy counts when identical rows were folded into one.
    """
    s = F.col(speed)
    if weight is None:
        return mean_speed_of(F.sum(s), F.count(s))
    w = F.col(weight)
    return mean_speed_of(F.sum(s.cast("long") * w), F.sum(F.when(s.isNotNull(), w)))


def brake_factor(avg_speed: str | Column = "avg_speed", speed: str | Column = "speed",
                 epsilon: float = BRAKE_EPSILON) -> Column:
    """``avg_speed / (speed + epsilon)``, every step in 32-bit float."""
    a = F.col(avg_speed) if isinstance(avg_speed, str) else avg_speed
    s = F.col(speed) if isinstance(speed, str) else speed
    denom = float32(float32(s).cast("double") + float32(F.lit(epsilon)).cast("double"))
    return float32(float32(a).cast("double") / denom.cast("double"))
