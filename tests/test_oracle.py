"""Every batch job against SQL stating its expected rows, run in DuckDB over the same tables."""

import pytest

from oracle import compare
from roadtime import jobs
from roadtime.plans import alerts_sql as A
from roadtime.plans import disorder_sql as D
from roadtime.plans import incidents_sql as I
from roadtime.plans import lines_sql as L

CASES = {
    "assign_event_time": (jobs.assign_event_time, A.ASSIGN_EVENT_TIME_SQL),
    "project_essential": (jobs.project_essential_job, A.PROJECT_ESSENTIAL_SQL),
    "window_timestamp": (jobs.window_timestamp, A.WINDOW_TIMESTAMP_SQL),
    "mean_speed": (jobs.mean_speed_job, A.MEAN_SPEED_SQL),
    "sliding_avg_speed": (jobs.sliding_avg_speed_job, A.SLIDING_AVG_SPEED_SQL),
    "sliding_avg_speed_300_30": (jobs.sliding_avg_speed_300_30, A.SLIDING_AVG_SPEED_300_30_SQL),
    "closed_windows": (jobs.closed_windows_job, A.CLOSED_WINDOWS_SQL),
    "interval_join": (jobs.interval_join_job, A.INTERVAL_JOIN_SQL),
    "interval_join_wide": (jobs.interval_join_wide, A.INTERVAL_JOIN_WIDE_SQL),
    "strong_brake_filter": (jobs.strong_brake_filter_job, A.STRONG_BRAKE_FILTER_SQL),
    "brake_alerts": (jobs.brake_alerts_job, A.BRAKE_ALERTS_SQL),
    "brake_factor": (jobs.brake_factor_job, A.BRAKE_FACTOR_SQL),
    "hardest_brake": (jobs.hardest_brake_job, A.HARDEST_BRAKE_SQL),
    "hardest_brake_batch": (jobs.hardest_brake_batch, A.HARDEST_BRAKE_SQL),
    "render_records": (jobs.render_records, A.RENDER_RECORDS_SQL),
    "trace_sink": (jobs.trace_sink_job, A.TRACE_SINK_SQL),
    "hardest_brake_traces": (jobs.hardest_brake_traces, A.HARDEST_BRAKE_TRACES_SQL),
    "disorder_audit": (jobs.disorder_audit, D.DISORDER_AUDIT_SQL),
    "late_data_avg": (jobs.late_data_avg, D.LATE_DATA_AVG_SQL),
    "bounded_delay_avg": (jobs.bounded_delay_avg, D.BOUNDED_DELAY_AVG_SQL),
    "late_rows_per_window": (jobs.late_rows_per_window, D.LATE_ROWS_PER_WINDOW_SQL),
    "lateness_per_vehicle": (jobs.lateness_per_vehicle, D.LATENESS_PER_VEHICLE_SQL),
    "lateness_profile": (jobs.lateness_profile, D.LATENESS_PROFILE_SQL),
    "watermark_delay_sweep": (jobs.watermark_delay_sweep, D.WATERMARK_DELAY_SWEEP_SQL),
    "strict_brake_alerts": (jobs.strict_brake_alerts, D.STRICT_BRAKE_ALERTS_SQL),
    "bounded_delay_brake_alerts": (jobs.bounded_delay_brake_alerts, D.BOUNDED_DELAY_BRAKE_ALERTS_SQL),
    "strict_hardest_brake": (jobs.strict_hardest_brake, D.STRICT_HARDEST_BRAKE_SQL),
    "lost_brake_alerts": (jobs.lost_brake_alerts, D.LOST_BRAKE_ALERTS_SQL),
    "alerts_per_segment": (jobs.alerts_per_segment, A.ALERTS_PER_SEGMENT_SQL),
    "lateness_quantiles_exact": (jobs.lateness_quantiles_exact, D.LATENESS_QUANTILES_EXACT_SQL),
    "delay_tradeoff": (jobs.delay_tradeoff, D.DELAY_TRADEOFF_SQL),
    "gateway_watermarks": (jobs.gateway_watermarks, L.GATEWAY_WATERMARKS_SQL),
    "brake_incidents": (jobs.brake_incidents, I.BRAKE_INCIDENTS_SQL),
    "brake_warnings": (jobs.brake_warnings, I.BRAKE_WARNINGS_SQL),
    "conflicting_vehicles": (jobs.conflicting_vehicles, I.CONFLICTING_VEHICLES_SQL),
    "query_places": (jobs.query_places, I.QUERY_PLACES_SQL),
    "average_revisions": (jobs.average_revisions, I.AVERAGE_REVISIONS_SQL),
    "validate_reports": (jobs.validate_reports_job, L.VALIDATE_REPORTS_SQL),
    "ingest_report_lines": (jobs.ingest_report_lines, L.INGEST_REPORT_LINES_SQL),
    "quarantine_report_lines": (jobs.quarantine_report_lines, L.QUARANTINE_REPORT_LINES_SQL),
    "disorder_audit_lines": (jobs.disorder_audit_lines, L.DISORDER_AUDIT_LINES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    ok, msg = compare(fn(spark, data_dir), data_dir, sql)
    assert ok, msg


def test_lateness_quantiles_rank_error(spark, data_root):
    """Each answer is a lateness that occurs, within 1% of the asked rank."""
    from oracle import duckdb_rows
    data_dir = f"{data_root}/odd"
    got = jobs.lateness_quantiles(spark, data_dir).toPandas()
    late = sorted(duckdb_rows(data_dir, D.DISORDER_AUDIT_SQL)["lateness_s"].tolist())
    n = len(late)
    assert list(got["late_reports"]) == [n] * 4
    for q, v in zip(got["q"], got["lateness_s"]):
        lo = next(i for i, x in enumerate(late) if x == v) + 1
        hi = max(i for i, x in enumerate(late) if x == v) + 1
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
