"""The latest row before a moment, or the earliest after it, without one task per vehicle.

Time is cut into blocks.  Within a block, one pass in order of time finds the nearest row.
Where it lies in another block, it is that block's outermost row, and these few are
passed on from block to block.  Rows are reduced to one per vehicle and second
first, so a vehicle that sends a large share of all rows costs no more than its seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_S = 3600


def nearest_rows(moments: DataFrame, rows: DataFrame, forward: bool = False, block_s: int = BLOCK_S) -> DataFrame:
    """``vid, time_s, found_s, value``: for each moment, the row of its vehicle at the latest time not after it.

    ``moments`` has ``vid, time_s`` and ``rows`` has ``vid, time_s, value``.  With ``forward``
    it is the row at the earliest time not before the moment.  Of several rows in one
    second the largest ``value`` counts.  Moments without such a row are left out, and
    repeated moments give one row.
    """
    sign = -1 if forward else 1
    order = (F.col("time_s") * F.lit(sign)).alias("order_s")
    block = F.expr(f"order_s div {block_s}")
    rows = (rows.select("vid", order, "value").groupBy("vid", "order_s").agg(F.max("value").alias("value"))
            .select("vid", block.alias("block"), F.struct("order_s", "value").alias("row")))
    moments = moments.select("vid", order).distinct().withColumn("block", block)

    outermost = rows.groupBy("vid", "block").agg(F.max("row").alias("row"))
    asked = moments.select("vid", "block").distinct().withColumn("asked", F.lit(True))
    blocks = outermost.unionByName(asked, allowMissingColumns=True).groupBy("vid", "block").agg(F.max("row").alias("row"), F.max("asked").alias("asked"))
    earlier = Window.partitionBy("vid").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    passed_on = blocks.withColumn("row", F.last("row", ignorenulls=True).over(earlier)).where("asked AND row IS NOT NULL").drop("asked")

    events = (rows.withColumn("order_s", F.col("row.order_s")).unionByName(passed_on, allowMissingColumns=True)
              .withColumn("moment", F.lit(False)).unionByName(moments.withColumn("moment", F.lit(True)), allowMissingColumns=True))
    so_far = (Window.partitionBy("vid", "block").orderBy(F.col("order_s").asc_nulls_first(), "moment")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("row", F.last("row", ignorenulls=True).over(so_far)).where("moment AND row IS NOT NULL")
            .select("vid", (F.col("order_s") * sign).alias("time_s"), (F.col("row.order_s") * sign).alias("found_s"), F.col("row.value").alias("value")))
