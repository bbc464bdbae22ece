"""Streaming sources: folders of report files followed as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtime.sources.lines import parse_lines, valid_reports


def typed_report_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """Follow a folder of typed report files with a fixed schema (no inference)."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .format(fmt).load(path))


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Follow a folder of report text files line by line, files kept splittable.

    Columns: ``path``, ``modified_ts`` (file modification time), ``_start`` (start of
    the file split) and ``line``.  Lines split on ``\n`` only.  Line numbers are
    attached per micro-batch where they are needed (see ``roadtime.streaming.ingest``).
    """
    return (spark.readStream.option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .text(path, lineSep="\n")
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_modification_time").alias("modified_ts"),
                    F.col("_metadata.file_block_start").alias("_start"),
                    F.col("value").alias("line")))


def report_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Typed reports of the valid lines of a followed folder; malformed lines give no row."""
    return valid_reports(parse_lines(text_stream(spark, path, max_files_per_trigger)))


def relative_paths(df: DataFrame, folder: str, col: str = "path") -> DataFrame:
    """Replace absolute file URIs by paths relative to the followed ``folder``."""
    root = folder.replace("file://", "").replace("file:", "").rstrip("/") + "/"
    pos = F.instr(F.col(col), root)
    rel = F.when(pos > 0, F.expr(f"substring({col}, instr({col}, '{root}') + {len(root)})")).otherwise(F.col(col))
    return df.withColumn(col, rel)
