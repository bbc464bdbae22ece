"""Trace taps: a readable line with event time for every row passing a stage.

Each tap writes ``timestamp: <event ms> -- Label{field=value, ...}`` lines as text
and hands its input on unchanged.  A run takes ``run=N`` with N the first number
not yet used under the trace folder, so earlier runs are never overwritten.  Files
are written by Spark's committed, parallel text writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.functions.render import record_text, trace_line
from roadtime.session import next_run_folder


def trace_lines(df: DataFrame, label: str, fields: Sequence[str] | None = None,
                event_ms: Column | None = None) -> DataFrame:
    """``line`` per row; event time defaults to ``time_s * 1000``."""
    ms = event_ms if event_ms is not None else F.col("time_s") * F.lit(1000)
    return df.select(trace_line(ms, record_text(df, label, fields)).alias("line"))


class TraceRun:
    """One numbered run folder holding one sub-folder per tap."""

    def __init__(self, spark: SparkSession, base: str, single_tap: bool = False):
        self.spark = spark
        self.path = next_run_folder(spark, base)
        self.single_tap = single_tap

    def tap_path(self, tap: str) -> str:
        return self.path if self.single_tap else f"{self.path}/{tap}"

    def tap(self, df: DataFrame, tap: str, label: str, fields: Sequence[str] | None = None,
            event_ms: Column | None = None, order: Sequence[str] | None = None) -> DataFrame:
        """Write the tap's lines and return ``df`` unchanged.

        ``order`` writes the lines sorted (a range-partitioned sort), for taps whose
        file order should show arrival order.
        """
        src = df.orderBy(*order) if order else df
        trace_lines(src, label, fields, event_ms).write.text(self.tap_path(tap))
        return df


def as_run(spark: SparkSession, trace: "str | TraceRun | None") -> "TraceRun | None":
    """Accept a trace folder (a new run is numbered in it) or an open run."""
    if trace is None or isinstance(trace, TraceRun):
        return trace
    return TraceRun(spark, trace)


def trace_sink(df: DataFrame, base: str, label: str = "Joined", fields: Sequence[str] | None = None,
               event_ms: Column | None = None) -> DataFrame:
    """Write one tap to ``base/run=N`` and pass the rows on unchanged."""
    run = TraceRun(df.sparkSession, base, single_tap=True)
    return run.tap(df, "", label, fields, event_ms)


def read_trace_run(spark: SparkSession, run_path: str) -> DataFrame:
    """``tap, line`` of every line of a multi-tap run folder."""
    df = spark.read.text(f"{run_path}/*")
    tap = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    return df.select(tap.alias("tap"), F.col("value").alias("line"))


def read_trace_lines(spark: SparkSession, run_path: str) -> DataFrame:
    return spark.read.text(run_path).select(F.col("value").alias("line"))
