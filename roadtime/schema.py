"""Record layouts and default parameters of the braking analytics.

Every job is a ``DataFrame -> DataFrame`` function, so the same code runs on
bounded tables and on streams.  Column names carry their unit: ``time_s`` is
event time in whole seconds, ``window_ts_ms`` the last millisecond of a window.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine leading fields of a report line, in line order.
REPORT_FIELDS = ("type", "time_s", "vid", "speed", "xway", "lane", "dir", "seg", "pos")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("type", T.IntegerType()),
        T.StructField("time_s", T.LongType()),
        T.StructField("vid", T.LongType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("xway", T.IntegerType()),
        T.StructField("lane", T.IntegerType()),
        T.StructField("dir", T.IntegerType()),
        T.StructField("seg", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

ESSENTIAL_FIELDS = ("time_s", "vid", "speed")
AVERAGE_FIELDS = ("window_ts_ms", "vid", "avg_speed")
JOINED_FIELDS = ("time_s", "vid", "speed", "avg_speed")
BRAKE_FIELDS = ("window_ts_ms", "vid", "brake_factor")

# Sliding window of the per-vehicle mean speed.
AVG_SIZE_S = 150
AVG_SLIDE_S = 60
# A report meets the average whose window closed 0 to 60 s before it.
JOIN_LOWER_S = 0
JOIN_UPPER_S = 60
# Strong brake: recent mean above 20 while the current speed is below 10.
AVG_ABOVE = 20.0
SPEED_BELOW = 10
# Added to the speed before dividing, so that a stopped vehicle scores high.
BRAKE_EPSILON = 0.001
# Tumbling period of the hardest-brake search.
PERIOD_S = 300

# Arrival order of typed reports and delivery order of report lines.
ARRIVAL_ORDER = ("arrival_ts", "report_id")
