"""Which gateway holds event time back, file by file.

A stream fed by several gateways can keep one clock per gateway, the highest event time it
has delivered, and trust the slowest: its watermark is the lowest clock.  Fewer reports are
late than under a single clock, but one silent gateway stops everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.operators.arrival import composite_key
from roadtime.operators.scans import extreme_beside, in_ranges
from roadtime.session import scratch_path
from roadtime.sinks.tables import write_table
from roadtime.sources.lines import parse_lines

FILE_ORDER = ("modified_ts", "file_id")


def gateway_watermarks(lines: DataFrame, line_files: DataFrame, buckets: int | None = None) -> DataFrame:
    """One row per delivered file with the state after it.

    ``file_id, gateway``; ``watermark_s``, the lowest clock of all gateways, null while one
    has delivered no valid line; ``held_by``, the gateway with that clock, the first by name
    of several; ``lag_s``, the highest clock minus the watermark, null beyond 64 bits;
    ``late_lines``, the file's valid lines below the watermark before it; and
    ``late_lines_single``, those below the highest clock before it.

    Clocks never go back, so the lowest clock after a file is also the lowest of all values
    that any clock will still leave behind or end with.  That is a minimum over later files,
    and no file has to be compared with every gateway.
    """
    valid = parse_lines(lines.select("line_id", "file_id", "line_no", "line")).where("is_valid")
    # A file's lines are read once; what follows needs only how many it has of each second.
    seconds = write_table(valid.groupBy("file_id", "time_s").agg(F.count("*").alias("n")), scratch_path(lines.sparkSession, "file-seconds"))
    files = line_files.select("file_id", "gateway", "modified_ts").join(seconds.groupBy("file_id").agg(F.max("time_s").alias("top_s")), "file_id", "left")
    files = in_ranges(files, composite_key(line_files, FILE_ORDER), buckets)

    clocks = extreme_beside(files, F.max, "top_s", "highest_before", FILE_ORDER)
    clocks = extreme_beside(clocks, F.max, "top_s", "clock_s", FILE_ORDER, groups=("gateway",))
    clocks = clocks.withColumn("left_behind", F.struct("clock_s", "gateway"))
    last = files.groupBy("gateway").agg(F.max("top_s").alias("clock_s")).agg(F.min(F.struct("clock_s", "gateway"))).scalar()
    states = extreme_beside(clocks, F.min, "left_behind", "later", FILE_ORDER, after=True).withColumn("lowest", F.least("later", last))
    states = states.select("file_id", "gateway", "lowest", "highest_before", F.greatest("highest_before", "top_s").alias("highest"),
                           F.least("lowest", "left_behind")["clock_s"].alias("watermark_before"))

    late = (seconds.join(states.select("file_id", "highest_before", "watermark_before"), "file_id").where("time_s < highest_before")
            .groupBy("file_id").agg(F.sum(F.when(F.col("time_s") < F.col("watermark_before"), F.col("n"))).alias("late"), F.sum("n").alias("single")))
    watermark = F.col("lowest")["clock_s"]
    return states.join(late, "file_id", "left").select(
        "file_id", "gateway", watermark.alias("watermark_s"), F.when(watermark.isNotNull(), F.col("lowest")["gateway"]).alias("held_by"),
        F.try_subtract("highest", watermark).alias("lag_s"), F.coalesce("late", F.lit(0)).alias("late_lines"), F.coalesce("single", F.lit(0)).alias("late_lines_single"))
