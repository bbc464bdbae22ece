"""Continuous ingestion of report files into a typed table and a quarantine.

Files are read line by line and stay splittable.  Each micro-batch is numbered
(a count per file split gives each split its offset), cached for the two writes,
and split into valid typed reports and malformed lines with their reason.  Both go to a folder named after
the batch id, overwritten as a whole, so a batch retried after a failure replaces
its own output instead of adding to it; with the checkpoint that makes the
output exactly-once across restarts.  Files already read are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtime.schema import REPORT_FIELDS
from roadtime.sources.lines import number_lines, parse_lines
from roadtime.streaming.runner import state_partitions
from roadtime.streaming.source import relative_paths, text_stream


def flag_lines(text: DataFrame, folder: str) -> DataFrame:
    """Number, locate and check the lines of one micro-batch of ``text_stream`` output."""
    lines = relative_paths(number_lines(text, text), folder)
    return parse_lines(lines.drop("_start", "_rid", "modified_ts"))


def start_ingest(spark: SparkSession, folder: str, table_path: str, quarantine_path: str,
                 checkpoint: str, max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Follow ``folder`` and append typed reports and quarantined lines per micro-batch."""
    stream = text_stream(spark, folder, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        text = batch.withColumn("_rid", F.monotonically_increasing_id()).persist()
        try:
            flagged = flag_lines(text, folder)
            (flagged.where(F.col("is_valid")).select("path", "line_no", "line", *REPORT_FIELDS)
             .write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}"))
            (flagged.where(~F.col("is_valid")).select("path", "line_no", "line", "reason")
             .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
        finally:
            text.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_partitions(spark, None):
        return writer.start()


def ingested_lines(spark: SparkSession, table_path: str, quarantine_path: str, line_ids: DataFrame | None = None) -> DataFrame:
    """The ingested table and quarantine read back as one flagged table of lines.

    ``line_ids`` (``path, line_no, line_id`` with paths relative to the followed folder) is a
    catalog of line identities to attach, once for all batches.
    """
    good = spark.read.parquet(table_path).drop("batch_id").withColumn("is_valid", F.lit(True))
    bad = spark.read.parquet(quarantine_path).drop("batch_id", "reason").withColumn("is_valid", F.lit(False))
    lines = good.unionByName(bad, allowMissingColumns=True)
    return lines if line_ids is None else lines.join(line_ids.select("path", "line_no", "line_id"), ["path", "line_no"], "left")
