"""Trace taps on streams: text files with event time, exactly once across restarts.

A tap is its own streaming query with its own checkpoint.  Its run folder
``base/run=N`` is chosen when the checkpoint is new and recorded inside the
checkpoint, so a restart keeps writing to the same run; a new checkpoint starts
a new run and leaves earlier ones intact.  The text file sink's log makes every
line appear once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadtime.session import hadoop_fs, next_run_folder
from roadtime.sinks.trace import trace_lines
from roadtime.streaming.runner import start_to_files


def _read_marker(spark, path: str) -> str | None:
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _write_marker(spark, path: str, text: str) -> None:
    fs, hpath = hadoop_fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def tap_run_folder(spark, base: str, checkpoint: str) -> str:
    """The run folder bound to ``checkpoint``, allocating ``run=N`` on first use."""
    marker = f"{checkpoint.rstrip('/')}/trace-run"
    run = _read_marker(spark, marker)
    if run is None:
        run = next_run_folder(spark, base)
        _write_marker(spark, marker, run)
    return run


def start_trace_tap(df: DataFrame, base: str, checkpoint: str, label: str,
                    fields: Sequence[str] | None = None, event_ms: Column | None = None,
                    available_now: bool = True, partitions: int | None = None) -> StreamingQuery:
    """Trace every row of a streaming stage to ``base/run=N`` as text lines."""
    spark = df.sparkSession
    run = tap_run_folder(spark, base, checkpoint)
    lines = trace_lines(df, label, fields, event_ms).withColumnRenamed("line", "value")
    return start_to_files(lines, run, f"{checkpoint.rstrip('/')}/stream", fmt="text",
                          available_now=available_now, partitions=partitions)
