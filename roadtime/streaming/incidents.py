"""Incidents of a live feed, and the reports that can't be judged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.functions.time import event_time
from roadtime.operators.argmax import with_brake_factor
from roadtime.operators.projection import strong_brake_filter
from roadtime.plans.incidents import INCIDENT_GAP_S
from roadtime.schema import SPEED_BELOW
from roadtime.streaming.jobs import ORIGIN_S, WATERMARK_DELAY, stream_interval_join, stream_sliding_avg, with_recent_average

DISORDER_S = 60


def live_incidents(reports: DataFrame, disorder_s: int = DISORDER_S, gap_s: int = INCIDENT_GAP_S, salts: int = 1) -> DataFrame:
    """Each braking incident once it is over: ``vid, start_s, end_s, alerts, brake_factor``.

    Reports may come up to ``disorder_s`` seconds behind a later one, and again in a later
    batch: a copy has the time of its original, so the watermark tells how long an id must
    be remembered.  Alerts of a vehicle at most ``gap_s`` apart are one incident, which is
    emitted when the watermark has passed the last moment at which another alert could join it.
    """
    # One millisecond more than asked for: a row exactly at the watermark counts as late, and
    # an alert exactly at the end of a session starts a new one.
    known = reports.select("report_id", "time_s", "vid", "speed", event_time("time_s", ORIGIN_S).alias("event_time"))
    known = known.withWatermark("event_time", f"{disorder_s * 1000 + 1} milliseconds")

    def once(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(["report_id", "event_time"]).select("time_s", "vid", "speed", "event_time")

    # Copies are equal, so only the ids of slow reports need be remembered to find the alerts.
    slow = once(known.where((F.col("speed") >= 0) & (F.col("speed") < SPEED_BELOW)))
    alerts = strong_brake_filter(stream_interval_join(stream_sliding_avg(once(known)), slow, salts=salts))
    session = F.session_window("event_time", f"{gap_s * 1000 + 1} milliseconds")
    return with_brake_factor(alerts).groupBy(session, "vid").agg(
        F.min("time_s").alias("start_s"), F.max("time_s").alias("end_s"), F.count("*").alias("alerts"), F.max("brake_factor").alias("brake_factor"),
    ).select("vid", "start_s", "end_s", "alerts", "brake_factor")


def unjudged_reports(reports: DataFrame, salts: int = 1) -> DataFrame:
    """Reports whose vehicle has no recent average: ``report_id, time_s, vid, speed``.

    The vehicle is new on the road or was silent, so the alert job can't judge it.  A report
    is emitted once the watermark shows that no average can come for it any more.
    ``salts`` deals a vehicle's reports to that many join keys, as in the alert job.
    """
    known = reports.select("report_id", "time_s", "vid", "speed", event_time("time_s", ORIGIN_S).alias("event_time")).withWatermark("event_time", WATERMARK_DELAY)
    judged = with_recent_average(stream_sliding_avg(known), known, salts=salts)
    return judged.where(F.col("avg_speed").isNull()).select("report_id", "time_s", "vid", "speed")
