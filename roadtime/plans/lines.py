"""Jobs over delivered report files.

Lines are validated with column expressions (see ``roadtime.sources.lines``); the
valid ones are typed reports for the braking jobs, the malformed ones go to a
quarantine with their file path, line number, text and first failing check.
Delivery order is ``modified_ts`` of the file, then ``file_id``, then ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.functions.time import has_event_ms
from roadtime.operators.argmax import hardest_brake
from roadtime.operators.arrival import arrival_positions, lateness
from roadtime.operators.projection import strong_brake_filter
from roadtime.plans.alerts import brake_alerts, joined_reports
from roadtime.schema import REPORT_FIELDS
from roadtime.sinks.tables import write_table
from roadtime.sinks.trace import TraceRun, as_run
from roadtime.sources.lines import number_lines, parse_lines, quarantine, valid_reports

DELIVERY_ORDER = ("modified_ts", "file_id", "line_no")


def ingest_report_lines(lines: DataFrame, table_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Every line flagged and typed: ``line_id, line, is_valid`` and the nine fields.

    With ``table_path`` the valid reports are written as a typed table; with
    ``quarantine_path`` the malformed lines are written with path, line number and
    reason.  Each output is its own scan of the lines; ``ingest_in_one_pass`` writes
    both from one.
    """
    parsed = parse_lines(lines)
    if table_path:
        write_table(valid_reports(parsed, keep=tuple(c for c in ("path", "line_no") if c in parsed.columns)),
                    table_path)
    if quarantine_path:
        write_table(quarantine(parsed), quarantine_path)
    return parsed.select("line_id", "line", "is_valid", *REPORT_FIELDS)


def ingest_in_one_pass(lines: DataFrame, output_path: str) -> DataFrame:
    """Read the lines once and write the typed table and the quarantine together.

    One Parquet dataset partitioned by ``status``: ``output_path/status=valid`` is
    the typed report table, ``output_path/status=quarantine`` holds the malformed
    lines with their reason.  Returns the written lines (``line_id, line, is_valid``
    and the nine fields), read back rather than recomputed.
    """
    parsed = parse_lines(lines)
    status = F.when(F.col("is_valid"), F.lit("valid")).otherwise(F.lit("quarantine")).alias("status")
    where = [c for c in ("line_id", "path", "line_no") if c in parsed.columns]
    parsed.select(*where, "line", "reason", *REPORT_FIELDS, status).write.partitionBy("status").parquet(output_path)
    written = lines.sparkSession.read.parquet(output_path)
    return written.select(*[c for c in ("line_id",) if c in where], "line",
                          (F.col("status") == "valid").alias("is_valid"), *REPORT_FIELDS)


def quarantine_report_lines(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Malformed lines: ``line_id, path, line_no, line, reason``."""
    bad = quarantine(parse_lines(lines))
    if quarantine_path:
        bad = write_table(bad, quarantine_path)
    return bad.select("line_id", "path", "line_no", "line", "reason")


# Delivery order of lines read straight from files (see ``read_report_text``).
FILE_ORDER = ("modified_ts", "path", "_start", "_rid")


def _reports_from_lines(lines: DataFrame, quarantine_path: str | None) -> DataFrame:
    parsed = parse_lines(lines)
    if quarantine_path:
        bad = parsed.where(~F.col("is_valid"))
        if "_rid" in parsed.columns and "line_no" not in parsed.columns:
            # Lines straight from files: number only the malformed ones.
            bad = number_lines(bad, lines)
        write_table(quarantine(bad), quarantine_path)
    keep = tuple(c for c in DELIVERY_ORDER + FILE_ORDER if c in parsed.columns)
    return valid_reports(parsed, keep=tuple(dict.fromkeys(keep))).where(has_event_ms())


def _delivery_order(reports: DataFrame) -> tuple[str, ...]:
    if "_rid" in reports.columns:
        return FILE_ORDER
    return tuple(c for c in DELIVERY_ORDER if c in reports.columns) or ("path", "line_no")


def brake_alerts_from_lines(lines: DataFrame, quarantine_path: str | None = None,
                            trace_dir: str | TraceRun | None = None, output_path: str | None = None,
                            **params) -> DataFrame:
    """Strong-braking alerts from delivered lines.

    ``lines`` is either a table of delivered lines (``path, line_no, line`` and
    optionally ``modified_ts, file_id``) or ``read_report_text`` output.  Malformed
    lines go to ``quarantine_path``; the alerts to ``output_path``.
    """
    reports = _reports_from_lines(lines, quarantine_path)
    alerts = brake_alerts(reports, trace_dir=trace_dir, input_order=_delivery_order(reports), **params)
    return write_table(alerts, output_path) if output_path else alerts


def hardest_brake_from_lines(lines: DataFrame, join_partitions: int | None = None,
                             quarantine_path: str | None = None, trace_dir: str | TraceRun | None = None,
                             output_path: str | None = None) -> DataFrame:
    """Per five-minute period, the hardest-braking vehicle, from delivered lines."""
    reports = _reports_from_lines(lines, quarantine_path)
    joined = joined_reports(reports, partitions=join_partitions)
    run = as_run(lines.sparkSession, trace_dir)
    if run:
        run.tap(joined, "join", "Joined", ("time_s", "vid", "speed", "avg_speed"))
    winners = hardest_brake(strong_brake_filter(joined))
    if run:
        run.tap(winners, "hardest", "Brake", ("window_ts_ms", "vid", "brake_factor"),
                event_ms=F.col("window_ts_ms"))
    return write_table(winners, output_path) if output_path else winners


def file_ranks(line_files: DataFrame) -> DataFrame:
    """``file_id, file_rank``: a number that increases along delivery order of files.

    A distributed sort of the file catalog followed by a monotonically increasing
    id: the ids are not consecutive, but they never decrease along the order, which
    is all the arrival-order buckets need.  No single task sees the whole catalog.
    """
    ordered = line_files.select("file_id", "modified_ts").orderBy("modified_ts", "file_id")
    return ordered.select("file_id", F.monotonically_increasing_id().alias("file_rank"))


def disorder_audit_lines(lines: DataFrame, line_files: DataFrame, buckets: int | None = None) -> DataFrame:
    """Valid lines whose event time is behind an earlier-delivered valid line.

    ``line_id, path, line_no, time_s, vid, lateness_s``.  Invalid lines neither
    appear nor move the running maximum.  The arrival-order buckets use the numeric
    key ``file_rank * 2^31 + line_no``, which never decreases along delivery order.
    """
    parsed = parse_lines(lines.select("line_id", "file_id", "line_no", "line"))
    valid = parsed.where(F.col("is_valid")).select("line_id", "file_id", "line_no", "time_s", "vid")
    files = line_files.select("file_id", "path", "modified_ts")
    valid = valid.join(files.join(file_ranks(line_files), "file_id"), "file_id")
    # Never decreases along delivery order; rounding of the double only merges
    # neighbouring lines into the same bucket.
    key = (F.col("file_rank").cast("double") * F.lit(2.0 ** 31) + F.col("line_no").cast("double"))
    pos = arrival_positions(valid, carry=("line_id", "path", "file_rank", "time_s", "vid"),
                            order=DELIVERY_ORDER, fold_copies=False, key=key, buckets=buckets)
    late = pos.where(F.col("time_s") < F.col("prior_max"))
    return late.select("line_id", "path", "line_no", "time_s", "vid", lateness().alias("lateness_s"))


def disorder_traces(lines: DataFrame, trace_dir: str | TraceRun, quarantine_path: str | None = None) -> DataFrame:
    """Trace the alert job at four taps (input, essential, average, alert).

    The input tap is written in delivery order, so its file shows arrival order next
    to the event times.  Returns the alerts.
    """
    return brake_alerts_from_lines(lines, quarantine_path=quarantine_path, trace_dir=trace_dir)
