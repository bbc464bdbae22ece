"""Continuous audit of arrival order on a report stream.

For every micro-batch the highest event time of all earlier batches is the
carry-in; inside the batch the distributed running maximum of
``roadtime.operators.arrival`` gives each report the highest time that arrived
before it.  Reports behind that maximum are written out with their lateness and
the number of their sliding windows that had already closed.

Every batch stores the highest time so far in one row, which the next one reads.  It
overwrites its own output and state folders, so a batch replayed after a failure
replaces what it wrote; with the checkpoint the output is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtime.functions.time import sliding_window_ends
from roadtime.operators.arrival import arrival_positions
from roadtime.operators.replicate import expand_copies
from roadtime.schema import ARRIVAL_ORDER, AVG_SIZE_S, AVG_SLIDE_S


def _carry_in(spark, state_path: str, batch_id: int) -> Column:
    """Highest event time of all earlier batches, as the previous one stored it (null before the first)."""
    if batch_id == 0:
        return F.lit(None).cast("long")
    return spark.read.parquet(f"{state_path}/batch_id={batch_id - 1}").scalar()


def late_rows(batch: DataFrame, carry: Column, size_s: int, slide_s: int) -> DataFrame:
    """Late reports of one batch given the carry-in maximum of earlier batches."""
    pos = arrival_positions(batch, carry=("time_s", "vid", "speed"), order=ARRIVAL_ORDER)
    pos = pos.withColumn("prior_max", F.greatest("prior_max", carry))
    late = pos.where(F.col("time_s") < F.col("prior_max"))
    ends = sliding_window_ends(F.col("time_s"), size_s, slide_s)
    closed = F.size(F.filter(ends, lambda e: e <= F.col("prior_max")))
    return late.select("report_id", "arrival_ts", "time_s", "vid", "speed",
                       (F.col("prior_max") - F.col("time_s")).alias("lateness_s"),
                       F.when(F.col("speed").isNotNull(), closed).otherwise(F.lit(0)).alias("closed_windows"),
                       "copies")


def start_arrival_audit(stream: DataFrame, out_path: str, state_path: str, checkpoint: str,
                        size_s: int = AVG_SIZE_S, slide_s: int = AVG_SLIDE_S,
                        available_now: bool = True) -> StreamingQuery:
    """Follow a report stream in arrival order and append its late reports to ``out_path``."""
    spark = stream.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            carry = _carry_in(spark, state_path, batch_id)
            expand_copies(late_rows(batch, carry, size_s, slide_s)).write.mode("overwrite").parquet(
                f"{out_path}/batch_id={batch_id}")
            highest = batch.agg(F.max("time_s").alias("max_time_s")).select(F.greatest("max_time_s", carry).alias("max_time_s"))
            highest.write.mode("overwrite").parquet(f"{state_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_audit(spark, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).drop("batch_id")
