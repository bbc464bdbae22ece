"""What strong braking means on the road: incidents, warnings to those behind, and reports not to be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.operators.argmax import hardest_brake, with_brake_factor
from roadtime.operators.arrival import wide_shuffle
from roadtime.operators.asof import BLOCK_S, nearest_rows
from roadtime.operators.join import interval_join
from roadtime.operators.projection import project_essential, strong_brake_filter
from roadtime.operators.spans import join_spans
from roadtime.operators.windows import sliding_avg_speed
from roadtime.plans.alerts import brake_alerts
from roadtime.schema import SPEED_BELOW

INCIDENT_GAP_S = 60
WARNING_S = 60
WARNING_FT = 5280


def brake_incidents(reports: DataFrame, gap_s: int = INCIDENT_GAP_S, moving_from: int = SPEED_BELOW) -> DataFrame:
    """One row per vehicle and stop: ``vid, start_s, end_s, alerts, brake_factor, resumed_s``.

    Alerts of a vehicle at most ``gap_s`` apart are one incident, however long it lasts.
    ``resumed_s`` is the first time after it at which the vehicle reports a speed of
    ``moving_from`` or more, null when it never does: a jam dissolves, an accident stays.
    Alerts with a negative speed (none was measured) are left out.

    Alerts are counted per second, then joined within hours, and only what is left of an
    hour is joined over the whole day, so no vehicle's alerts are ordered in one task.
    """
    alerts = with_brake_factor(brake_alerts(reports).where("speed >= 0"))
    seconds = alerts.groupBy("vid", "time_s").agg(F.count("*").alias("alerts"), F.max("brake_factor").alias("brake_factor"))
    spans = seconds.select("vid", F.expr(f"time_s div {BLOCK_S}").alias("hour"), F.col("time_s").alias("start_s"), F.col("time_s").alias("end_s"), "alerts", "brake_factor")
    for keys in (("vid", "hour"), ("vid",)):
        spans = join_spans(spans, gap_s, keys, alerts=F.sum("alerts"), brake_factor=F.max("brake_factor"))
    moving = reports.where(F.col("speed") >= moving_from).select("vid", "time_s", F.lit(True).alias("value"))
    resumed = nearest_rows(spans.select("vid", (F.col("end_s") + 1).alias("time_s")), moving, forward=True)
    resumed = resumed.select("vid", (F.col("time_s") - 1).alias("end_s"), F.col("found_s").alias("resumed_s"))
    return spans.join(resumed, ["vid", "end_s"], "left").select("vid", "start_s", "end_s", "alerts", "brake_factor", "resumed_s")


def placed_alerts(reports: DataFrame, tasks: int | None = None) -> DataFrame:
    """Alerts with a measured speed and their place: ``time_s, vid, xway, dir, pos``, each once."""
    columns = ("xway", "dir", "pos")
    essential = project_essential(reports, keep=columns).where(F.col("speed").isNotNull())
    joined = interval_join(sliding_avg_speed(essential, tasks=tasks), essential, report_cols=columns)
    return strong_brake_filter(joined).where("speed >= 0").select("time_s", "vid", *columns).distinct()


def brake_warnings(reports: DataFrame, within_s: int = WARNING_S, within_ft: int = WARNING_FT) -> DataFrame:
    """Reports of vehicles close behind another one that braked hard: ``report_id, time_s, vid, braking_vehicles, nearest_ft``.

    An alert warns the same road and direction for ``within_s`` seconds and ``within_ft`` feet
    back, both inclusive.  Road and time are cut into cells of that size, so an alert
    reaches two cells each way and meets only the reports in them.  Copies of a report share its
    cell, so what warns it is counted where it is found.  On busier roads a report has more
    alerts ahead of it, so a large table has a task for each quarter of a million reports.
    """
    tasks, cell = wide_shuffle(reports), ("xway", "dir", "cell_s", "cell_ft")
    # Feet in the direction of travel: what is behind has fewer of them.
    along = F.when(F.col("dir") == 0, F.col("pos").cast("long")).when(F.col("dir") == 1, -F.col("pos").cast("long"))
    cell_s, cell_ft = max(within_s, 1), max(within_ft, 1)
    alerts = placed_alerts(reports, tasks).select("xway", "dir", F.col("vid").alias("braking"), F.col("time_s").alias("braked_s"), along.alias("ahead_ft")).where("ahead_ft IS NOT NULL")
    alerts = (alerts.withColumn("cell_s", F.explode(F.expr(f"sequence(braked_s div {cell_s}, (braked_s + {within_s}) div {cell_s})")))
              .withColumn("cell_ft", F.explode(F.expr(f"sequence((ahead_ft - {within_ft}) div {cell_ft}, ahead_ft div {cell_ft})"))))
    warned = reports.select("report_id", "time_s", "vid", "xway", "dir", along.alias("at_ft")).where("at_ft IS NOT NULL")
    warned = warned.withColumn("cell_s", F.expr(f"time_s div {cell_s}")).withColumn("cell_ft", F.expr(f"at_ft div {cell_ft}"))
    close = (F.col("vid") != F.col("braking")) & (F.col("time_s") - F.col("braked_s")).between(0, within_s) & (F.col("ahead_ft") - F.col("at_ft")).between(0, within_ft)
    if tasks:
        warned, alerts = (rows.repartition(4 * tasks, *cell) for rows in (warned, alerts))
    met = warned.join(alerts, [*cell]).where(close)
    return met.groupBy(*cell, "report_id", "time_s", "vid").agg(
        F.countDistinct("braking").alias("braking_vehicles"), F.min(F.col("ahead_ft") - F.col("at_ft")).cast("int").alias("nearest_ft")).drop(*cell)


def conflicting_vehicles(reports: DataFrame) -> DataFrame:
    """Vehicles that report from two places in one second, and what rests on them.

    ``vid, seconds, conflicting_seconds, alerts, periods_won``: two vehicles may share an
    id, or a transponder is broken.  Only position reports (type 0) tell a place.
    """
    places = ("xway", "dir", "pos")
    seconds = reports.where("type = 0").groupBy("vid", "time_s").agg(*(f(p).alias(f"{name}_{p}") for p in places for name, f in (("least", F.min), ("most", F.max))))
    apart = F.coalesce(F.greatest(*((F.col(f"least_{p}") != F.col(f"most_{p}")).cast("long") for p in places)), F.lit(0))
    vehicles = seconds.groupBy("vid").agg(F.count("*").alias("seconds"), F.sum(apart).alias("conflicting_seconds")).where("conflicting_seconds > 0")
    alerts = brake_alerts(reports)
    counted = alerts.where("speed >= 0").groupBy("vid").agg(F.count("*").alias("alerts"))
    won = hardest_brake(alerts).where("brake_factor > 0").groupBy("vid").agg(F.count("*").alias("periods_won"))
    return vehicles.join(counted, "vid", "left").join(won, "vid", "left").select(
        "vid", "seconds", "conflicting_seconds", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("alerts", "periods_won")))


def query_places(reports: DataFrame) -> DataFrame:
    """Where each vehicle was when it sent a query record: ``report_id, type, time_s, vid, xway, dir, seg, age_s``.

    The place is the vehicle's latest position report up to then, whenever it arrived, and
    ``age_s`` how old it was; both are null when there is none.
    """
    records = reports.where("type IN (2, 3, 4)").select("report_id", "type", "time_s", "vid").dropDuplicates(["report_id"])
    placed = reports.where("type = 0 AND xway IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL")
    places = placed.select("vid", "time_s", F.struct("report_id", "xway", "dir", "seg").alias("value"))
    found = nearest_rows(records.select("vid", "time_s"), places)
    return records.join(found, ["vid", "time_s"], "left").select(
        "report_id", "type", "time_s", "vid", "value.xway", "value.dir", "value.seg", (F.col("time_s") - F.col("found_s")).alias("age_s"))
