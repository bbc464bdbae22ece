"""Window averages kept right while late reports trickle in.

Reports are loaded hour by hour of their arrival.  A load writes, for every window and
vehicle its reports touch, the new totals and whether the average changed.  The current
table of averages is the last row of each window and vehicle; the rows that changed are the log.

A load is written once, to a folder of its own, and counts as soon as Spark marks it complete.
So a load that failed half way is ignored and done again, and one that succeeded is never repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.functions.speed import mean_speed_of
from roadtime.functions.time import stamp_ms
from roadtime.operators.windows import with_window_ends
from roadtime.schema import AVG_SIZE_S, AVG_SLIDE_S
from roadtime.session import hadoop_fs

HOUR_S = 3600
ROWS = "end_s long, vid long, speeds long, reports long, avg_speed float, changed boolean, load_s long, window_hour long"


def completed_loads(spark: SparkSession, folder: str) -> dict[int, str]:
    """The folder of every completed load, by the start of its hour in seconds since 1970."""
    fs, root = hadoop_fs(spark, folder)
    loads: dict[int, str] = {}
    for status in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()) if fs.exists(root) else []:
        path = status.getPath()
        if fs.exists(path.suffix("/_SUCCESS")):
            loads.setdefault(int(path.getName().removeprefix("load=").split("-")[0]), path.toString())
    return loads


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that a completed load wrote."""
    paths = completed_loads(spark, folder).values()
    return spark.read.schema(ROWS).option("basePath", folder).parquet(*paths).drop("load") if paths else spark.createDataFrame([], ROWS)


def _current(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("speeds", "reports", "avg_speed"), "load_s").alias("last")
    return rows.groupBy("window_hour", "end_s", "vid").agg(last).select("window_hour", "end_s", "vid", "last.*")


def load_hour(reports: DataFrame, hour_s: int, folder: str, size_s: int = AVG_SIZE_S, slide_s: int = AVG_SLIDE_S) -> None:
    """Add the reports that arrived in one hour to the averages in ``folder``.

    Loading an hour again changes nothing.  Hours must come in order: an hour before one
    that is loaded already raises an error.  Only windows near the touched ones are read again.
    """
    spark = reports.sparkSession
    loads = completed_loads(spark, folder)
    if hour_s in loads:
        return
    if any(done > hour_s for done in loads):
        raise ValueError(f"a later hour than {hour_s} is loaded already")
    arrived = F.col("arrival_ts")
    new = reports.where((arrived >= F.timestamp_seconds(F.lit(hour_s))) & (arrived < F.timestamp_seconds(F.lit(hour_s + HOUR_S))) & F.col("speed").isNotNull())
    new = with_window_ends(new.select("time_s", "vid", "speed"), size_s, slide_s).groupBy("end_s", "vid").agg(
        F.sum("speed").alias("new_speeds"), F.count("*").alias("new_reports")).withColumn("window_hour", F.expr(f"end_s div {HOUR_S}"))
    before = _current(_rows(spark, folder))
    both = new.join(before, ["window_hour", "end_s", "vid"], "left")
    speeds, count = (F.col(f"new_{c}") + F.coalesce(c, F.lit(0)) for c in ("speeds", "reports"))
    average = mean_speed_of(speeds, count)
    rows = both.select("end_s", "vid", speeds.alias("speeds"), count.alias("reports"), average.alias("avg_speed"),
                       (~average.eqNullSafe(F.col("avg_speed"))).alias("changed"), F.lit(hour_s).cast("long").alias("load_s"), "window_hour")
    rows.repartition("window_hour").write.partitionBy("window_hour").parquet(f"{folder}/load={hour_s}-{uuid.uuid4().hex}")


def load_all_hours(reports: DataFrame, folder: str, size_s: int = AVG_SIZE_S, slide_s: int = AVG_SLIDE_S) -> None:
    """Load every hour in which a report arrived, earliest first; those loaded before are left alone."""
    hour = F.expr(f"unix_seconds(arrival_ts) - pmod(unix_seconds(arrival_ts), {HOUR_S})")
    for row in reports.select(hour.alias("hour_s")).where("hour_s IS NOT NULL").distinct().orderBy("hour_s").collect():  # one row per hour
        load_hour(reports, row.hour_s, folder, size_s, slide_s)


def current_averages(spark: SparkSession, folder: str) -> DataFrame:
    """``window_ts_ms, vid, avg_speed`` after all loads so far."""
    return _current(_rows(spark, folder)).select(stamp_ms(F.col("end_s")).alias("window_ts_ms"), "vid", "avg_speed")


def revision_log(spark: SparkSession, folder: str) -> DataFrame:
    """``load_hour, window_ts_ms, vid, avg_speed`` of every average that a load made or corrected."""
    rows = _rows(spark, folder).where("changed")
    return rows.select(F.timestamp_seconds("load_s").alias("load_hour"), stamp_ms(F.col("end_s")).alias("window_ts_ms"), "vid", "avg_speed")
