"""The whole braking program on a folder of report files: traces of two stages, and a quarantine.

Three queries follow the folder.  They share one definition of event time and watermark
(the highest time seen minus 1 ms), and each has a checkpoint and an exactly-once file sink
of its own, so a slow trace holds back neither the other one nor the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtime.operators.projection import strong_brake_filter
from roadtime.sinks.trace import read_trace_lines
from roadtime.sources.lines import parse_lines, quarantine, valid_reports
from roadtime.streaming import jobs
from roadtime.streaming.runner import start_to_files
from roadtime.streaming.source import text_stream
from roadtime.streaming.trace import start_trace_tap, tap_run_folder

#: The traced stages: label of a record, its fields, and the column with its time in milliseconds if that isn't ``time_s``.
TAPS = {
    "join": ("Joined", ("time_s", "vid", "speed", "avg_speed"), None),
    "hardest": ("Brake", ("window_ts_ms", "vid", "brake_factor"), "window_ts_ms"),
}


def start_program(spark: SparkSession, folder: str, output: str, checkpoint: str, max_files_per_trigger: int = 1,
                  salts: int = 1, partitions: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Follow ``folder``; trace every joined report and every period's winner.

    Lines go to ``output/join/run=N`` and ``output/hardest/run=N``, malformed ones with
    file and reason to ``output/quarantine``.  A new checkpoint takes the first unused ``N``
    and leaves earlier runs as they are; a restart on the same checkpoint goes on with
    its own.  ``salts`` splits busy vehicles and is fixed for the life of a checkpoint.
    """
    parsed = parse_lines(text_stream(spark, folder, max_files_per_trigger))
    essential = jobs.watermarked(valid_reports(parsed))
    averages = jobs.stream_sliding_avg(essential)
    # Only few reports can win a period; the trace of all of them needs a join with less state.
    traced = jobs.with_recent_average(averages, essential, salts=salts).where(F.col("avg_speed").isNotNull())
    joined = jobs.stream_interval_join(averages, essential, salts=salts)
    stages = {"join": traced, "hardest": jobs.stream_hardest_brake(strong_brake_filter(joined))}
    started = [start_to_files(quarantine(parsed), f"{output}/quarantine", f"{checkpoint}/quarantine", fmt="json", available_now=available_now)]
    for tap, rows in stages.items():
        label, fields, event_ms = TAPS[tap]
        started.append(start_trace_tap(rows, f"{output}/{tap}", f"{checkpoint}/{tap}", label, fields, event_ms and F.col(event_ms),
                                       available_now=available_now, partitions=partitions))
    return started


def program_traces(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """``tap, line`` of everything that the runs of this checkpoint have traced so far."""
    join, hardest = (read_trace_lines(spark, tap_run_folder(spark, f"{output}/{tap}", f"{checkpoint}/{tap}")).select(F.lit(tap).alias("tap"), "line") for tap in TAPS)
    return join.union(hardest)
