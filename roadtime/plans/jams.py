"""Traffic jams as connected stretches of road and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.operators.groups import linked_groups
from roadtime.schema import PERIOD_S
from roadtime.session import materialize

JAM_VEHICLES = 2
JAM_SPEED_BELOW = 40
CELL = ("xway", "dir", "period", "seg")


def traffic_jams(reports: DataFrame, period_s: int = PERIOD_S, vehicles: int = JAM_VEHICLES, speed_below: int = JAM_SPEED_BELOW) -> DataFrame:
    """One row per jam: ``xway, dir, start_s, start_seg, end_s, first_seg, last_seg, cells, vehicles``.

    A cell is one segment for ``period_s`` seconds.  It is jammed when at least ``vehicles``
    vehicles report in it, on average slower than ``speed_below``.  Jammed cells of one road
    and direction that are neighbours in place or time belong to one jam.  The jam began in its
    first period, at ``start_seg``, the lowest segment jammed then.
    """
    placed = reports.where("type = 0 AND speed >= 0 AND xway IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL")
    period = F.expr(f"(time_s - pmod(time_s, {period_s})) div {period_s}").alias("period")
    present = materialize(placed.groupBy("xway", "dir", period, "seg", "vid").agg(F.sum("speed").alias("speeds"), F.count("*").alias("reports")))
    slow = present.groupBy(*CELL).agg(F.count("*").alias("n"), F.sum("speeds").alias("speeds"), F.sum("reports").alias("reports"))
    cell = F.struct(*CELL).alias("cell")
    jammed = materialize(slow.where((F.col("n") >= vehicles) & (F.col("speeds") < F.col("reports") * speed_below)).select(cell))
    after = F.explode(F.array(*(F.struct("cell.xway", "cell.dir", (F.col("cell.period") + p).alias("period"), (F.col("cell.seg") + s).alias("seg")) for p, s in ((1, 0), (0, 1)))))
    touching = jammed.select(F.col("cell").alias("a"), after.alias("b")).join(jammed.select(F.col("cell").alias("b")), "b", "left_semi")
    jams = jammed.join(linked_groups(touching).withColumnRenamed("node", "cell"), "cell", "left").select("cell", F.coalesce("first", "cell").alias("jam"))
    held = jams.join(present.select(cell, "vid"), "cell").groupBy("jam").agg(F.countDistinct("vid").alias("vehicles"))
    spread = jams.groupBy("jam").agg(F.max("cell.period").alias("last"), F.min("cell.seg").alias("first_seg"), F.max("cell.seg").alias("last_seg"), F.count("*").alias("cells"))
    return spread.join(held, "jam").select(
        "jam.xway", "jam.dir", (F.col("jam.period") * period_s).alias("start_s"), F.col("jam.seg").alias("start_seg"),
        ((F.col("last") + 1) * period_s).alias("end_s"), "first_seg", "last_seg", "cells", "vehicles")
