"""Projection and the strong-brake predicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.schema import AVG_ABOVE, ESSENTIAL_FIELDS, SPEED_BELOW


def project_essential(reports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep event time, vehicle and speed, plus ``event_time`` when present and any ``keep``."""
    cols = list(ESSENTIAL_FIELDS)
    if "event_time" in reports.columns:
        cols.append("event_time")
    cols += [c for c in keep if c not in cols]
    return reports.select(*cols)


def strong_brake_filter(joined: DataFrame, avg_above: float = AVG_ABOVE,
                        speed_below: int = SPEED_BELOW) -> DataFrame:
    """Rows whose recent mean is above ``avg_above`` while the speed is below ``speed_below``.

    Both tests are strict.  Written as one predicate so Catalyst can push each half
    to its own side of the join that produced the rows.
    """
    return joined.where((F.col("avg_speed") > F.lit(avg_above)) & (F.col("speed") < F.lit(speed_below)))
