"""Ready-to-run jobs over a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``position_reports.parquet``, ``report_lines.parquet``,
``line_files.parquet``) and returns the job's result as a DataFrame.  Jobs that
write (traces, quarantine, tables) take their output folder as a keyword argument
and otherwise write below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.functions.render import render_records as render
from roadtime.functions.speed import mean_speed
from roadtime.operators.argmax import hardest_brake, with_brake_factor
from roadtime.operators.join import interval_join
from roadtime.operators.projection import project_essential, strong_brake_filter
from roadtime.operators.windows import closed_windows, sliding_avg_speed, window_stamps
from roadtime.plans import alerts, delays, disorder, gateways, incidents, jams, lines, revisions, summaries
from roadtime.session import scratch_path
from roadtime.sinks.trace import TraceRun, read_trace_lines, read_trace_run
from roadtime.sources.lines import lines_from_tables, number_lines, read_report_text, scan_reports, validate_reports
from roadtime.sources.tables import read_position_reports


def position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_position_reports(spark, f"{data_dir}/position_reports.parquet")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines with path and delivery time, from the line tables."""
    return lines_from_tables(spark.read.parquet(f"{data_dir}/report_lines.parquet"),
                             spark.read.parquet(f"{data_dir}/line_files.parquet"))


# --- projections, expressions and single operators -------------------------------------

def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """``report_id, event_ms`` for every report: payload seconds in milliseconds."""
    return position_reports(spark, data_dir).select("report_id", (F.col("time_s") * 1000).alias("event_ms"))


def project_essential_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_essential(position_reports(spark, data_dir))


def window_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report stamped with the last millisecond of each sliding window holding it."""
    return window_stamps(position_reports(spark, data_dir))


def mean_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, integer sum of speeds over their count in 32-bit float."""
    reps = position_reports(spark, data_dir).where(F.col("speed").isNotNull())
    return reps.groupBy("vid").agg(mean_speed("speed").alias("avg_speed"))


def sliding_avg_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding_avg_speed(position_reports(spark, data_dir))


def sliding_avg_speed_300_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows advancing every 30 seconds."""
    return sliding_avg_speed(position_reports(spark, data_dir), size_s=300, slide_s=30)


def closed_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reps = position_reports(spark, data_dir)
    return closed_windows(sliding_avg_speed(reps), reps)


def interval_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.joined_reports(position_reports(spark, data_dir))


def interval_join_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The join with bounds 0 to 150 s: a report meets up to three averages."""
    reps = position_reports(spark, data_dir)
    return interval_join(sliding_avg_speed(reps), reps, lower_s=0, upper_s=150, keep_window=True)


def strong_brake_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strong_brake_filter(alerts.joined_reports(position_reports(spark, data_dir)))


def brake_alerts_job(spark: SparkSession, data_dir: str, trace_dir: str | None = None) -> DataFrame:
    return alerts.brake_alerts(position_reports(spark, data_dir), trace_dir=trace_dir)


def brake_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_brake_factor(alerts.brake_alerts(position_reports(spark, data_dir)))


def hardest_brake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hardest_brake(alerts.brake_alerts(position_reports(spark, data_dir)))


def hardest_brake_batch(spark: SparkSession, data_dir: str, join_partitions: int | None = None,
                        trace_dir: str | None = None) -> DataFrame:
    """The flagship job: hardest-braking vehicle per five-minute period."""
    return alerts.hardest_brake_batch(position_reports(spark, data_dir), join_partitions, trace_dir)


def render_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows as ``Joined{time_s=..., vid=..., speed=..., avg_speed=...}``."""
    return render(alerts.brake_alerts(position_reports(spark, data_dir)), "Joined")


def trace_sink_job(spark: SparkSession, data_dir: str, trace_dir: str | None = None) -> DataFrame:
    """Trace the alerts to ``trace_dir/run=N`` and return the written lines."""
    base = trace_dir or scratch_path(spark, "trace-sink")
    rows = alerts.brake_alerts(position_reports(spark, data_dir))
    run = TraceRun(spark, base, single_tap=True)
    run.tap(rows, "", "Joined", ("time_s", "vid", "speed", "avg_speed"))
    return read_trace_lines(spark, run.path)


def hardest_brake_traces(spark: SparkSession, data_dir: str, trace_dir: str | None = None) -> DataFrame:
    """The flagship job's trace taps ``join`` and ``hardest``, read back as ``tap, line``."""
    run = TraceRun(spark, trace_dir or scratch_path(spark, "hardest-brake-traces"))
    alerts.hardest_brake_batch(position_reports(spark, data_dir), trace_dir=run)
    return read_trace_run(spark, run.path)


def alerts_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong-braking alerts per expressway, direction, segment and five-minute period."""
    return alerts.alerts_per_segment(position_reports(spark, data_dir))


# --- arrival order -----------------------------------------------------------------------

def disorder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return disorder.disorder_audit(position_reports(spark, data_dir))


def late_data_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return disorder.late_data_avg(position_reports(spark, data_dir))


def bounded_delay_avg(spark: SparkSession, data_dir: str, delay_s: int = 60) -> DataFrame:
    return disorder.bounded_delay_avg(position_reports(spark, data_dir), delay_s)


def late_rows_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return disorder.late_rows_per_window(position_reports(spark, data_dir))


def lateness_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return disorder.lateness_per_vehicle(position_reports(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return disorder.lateness_profile(position_reports(spark, data_dir))


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return disorder.lateness_quantiles(position_reports(spark, data_dir))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return disorder.watermark_delay_sweep(position_reports(spark, data_dir))


def strict_brake_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return disorder.strict_brake_alerts(position_reports(spark, data_dir))


def bounded_delay_brake_alerts(spark: SparkSession, data_dir: str, delay_s: int = 60) -> DataFrame:
    return disorder.bounded_delay_brake_alerts(position_reports(spark, data_dir), delay_s)


def strict_hardest_brake(spark: SparkSession, data_dir: str) -> DataFrame:
    return disorder.strict_hardest_brake(position_reports(spark, data_dir))


def lost_brake_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return disorder.lost_brake_alerts(position_reports(spark, data_dir))


# --- delivered lines ---------------------------------------------------------------------

def validate_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_reports(spark.read.parquet(f"{data_dir}/report_lines.parquet"))


def ingest_report_lines(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Type every delivered line in one pass: a typed table and a quarantine, both written.

    ``output_path/status=valid`` holds the typed reports, ``output_path/status=quarantine``
    the malformed lines with path, line number and reason.
    """
    return lines.ingest_in_one_pass(report_lines(spark, data_dir),
                                    output_path or scratch_path(spark, "ingest-report-lines"))


def ingest_report_files(spark: SparkSession, paths: str | list[str], output_path: str | None = None) -> DataFrame:
    """``ingest_report_lines`` straight from headerless text files, with their paths and line numbers."""
    text = read_report_text(spark, paths)
    return lines.ingest_in_one_pass(number_lines(text, text), output_path or scratch_path(spark, "ingest-report-files"))


def quarantine_report_lines(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write malformed lines with path, line number and reason to a quarantine and return them."""
    return lines.quarantine_report_lines(report_lines(spark, data_dir),
                                         quarantine_path or scratch_path(spark, "quarantine"))


def disorder_audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.disorder_audit_lines(spark.read.parquet(f"{data_dir}/report_lines.parquet"),
                                      spark.read.parquet(f"{data_dir}/line_files.parquet"))


def brake_alerts_from_files(spark: SparkSession, paths: str | list[str], quarantine_path: str | None = None,
                            trace_dir: str | None = None, output_path: str | None = None) -> DataFrame:
    """Alerts straight from report text files (folders and globs accepted)."""
    return lines.brake_alerts_from_lines(read_report_text(spark, paths), quarantine_path, trace_dir, output_path)


def hardest_brake_from_files(spark: SparkSession, paths: str | list[str], join_partitions: int | None = None,
                             quarantine_path: str | None = None, trace_dir: str | None = None,
                             output_path: str | None = None) -> DataFrame:
    """Hardest brake per period straight from report text files."""
    return lines.hardest_brake_from_lines(read_report_text(spark, paths), join_partitions, quarantine_path,
                                          trace_dir, output_path)


def scan_report_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return scan_reports(spark, paths)


def lateness_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return disorder.lateness_quantiles_exact(position_reports(spark, data_dir))


def delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts missed, false and held back for each time a stream could wait for late reports."""
    return delays.delay_tradeoff(position_reports(spark, data_dir))


def gateway_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each delivered file, the gateway that holds event time back and the late lines it saves."""
    return gateways.gateway_watermarks(spark.read.parquet(f"{data_dir}/report_lines.parquet"),
                                       spark.read.parquet(f"{data_dir}/line_files.parquet"))


# --- incidents, warnings and corrections -----------------------------------------------

def brake_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vehicle and stop, with the time it drove on."""
    return incidents.brake_incidents(position_reports(spark, data_dir))


def brake_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of vehicles less than a minute and a mile behind one that braked hard."""
    return incidents.brake_warnings(position_reports(spark, data_dir))


def conflicting_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles that report from two places in the same second."""
    return incidents.conflicting_vehicles(position_reports(spark, data_dir))


def query_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last known place of the vehicle behind each query record."""
    return incidents.query_places(position_reports(spark, data_dir))


def average_revisions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every average that an hourly load made or corrected; the averages are kept in ``folder``."""
    folder = folder or scratch_path(spark, "average-revisions")
    revisions.load_all_hours(position_reports(spark, data_dir), folder)
    return revisions.revision_log(spark, folder)


def traffic_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow traffic as connected stretches of road and time."""
    return jams.traffic_jams(position_reports(spark, data_dir))


def feed_spans(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Lateness and distinct vehicles of the last 1, 3 and 24 hours; the hourly summaries are kept in ``folder``."""
    folder = folder or scratch_path(spark, "hour-summaries")
    summaries.store_summaries(summaries.summarize_hours(position_reports(spark, data_dir)), folder)
    return summaries.feed_spans(spark, folder)
