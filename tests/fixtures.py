"""Small report tables built by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ESSENTIAL = "time_s long, vid long, speed int"

# Two vehicles, each slowing sharply on its last report.
TWO_VEHICLES = [(12, 41, 40), (20, 42, 30), (48, 41, 44), (70, 42, 26), (84, 41, 36), (160, 41, 5), (165, 42, 7)]

# Boundary cases: thresholds, join bounds, ties, zero and negative speeds.
EDGE_CASES = [
    (0, 1, 20), (30, 1, 9),          # mean exactly 20: dropped
    (0, 2, 21), (30, 2, 10),         # speed exactly 10: dropped
    (0, 3, 21), (30, 3, 9),          # first joinable second
    (300, 5, 40), (330, 5, 0), (300, 4, 40), (330, 4, 0),  # tie at speed 0: lowest vid wins
    (600, 6, 40), (630, 6, -1),      # only a negative speed: vehicle 0, factor 0.0
    (900, 7, 40), (1109, 7, 5),      # last joinable second
    (900, 8, 40), (1110, 8, 5),      # one second too late
]


def reports(spark: SparkSession, rows) -> DataFrame:
    full = [(i, 0, t, v, s, 3, 1, 1, 17, 90_000) for i, (t, v, s) in enumerate(rows)]
    return spark.createDataFrame(
        full, "report_id long, type int, time_s long, vid long, speed int, xway int, lane int, dir int, "
              "seg int, pos int")
