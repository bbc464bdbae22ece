"""Expected-result SQL (DuckDB dialect) for the report-line jobs.

Views ``report_lines`` and ``line_files``.  The line rule is restated with RE2
regular expressions and ``TRY_CAST``, independently of the Spark expressions.
"""

from roadtime.plans.alerts_sql import HARDEST_BRAKE_TRACES, REPORTS_CTE

PARSED_CTE = r"""
stripped AS (
  SELECT l.*, f.path, f.modified_ts,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM report_lines l LEFT JOIN line_files f USING (file_id)
),
tokens AS (SELECT *, string_split(s, ',') AS t FROM stripped),
checked AS (
  SELECT *,
    CASE WHEN s = '' THEN 'blank'
         WHEN len(t) < 9 THEN 'too_few_tokens'
         WHEN NOT (regexp_full_match(t[1], '[+-]?[0-9]+') AND regexp_full_match(t[2], '[+-]?[0-9]+')
                   AND regexp_full_match(t[3], '[+-]?[0-9]+') AND regexp_full_match(t[4], '[+-]?[0-9]+')
                   AND regexp_full_match(t[5], '[+-]?[0-9]+') AND regexp_full_match(t[6], '[+-]?[0-9]+')
                   AND regexp_full_match(t[7], '[+-]?[0-9]+') AND regexp_full_match(t[8], '[+-]?[0-9]+')
                   AND regexp_full_match(t[9], '[+-]?[0-9]+')) THEN 'bad_token'
         WHEN TRY_CAST(t[1] AS INTEGER) IS NULL OR TRY_CAST(t[2] AS BIGINT) IS NULL
              OR TRY_CAST(t[3] AS INTEGER) IS NULL OR TRY_CAST(t[4] AS INTEGER) IS NULL
              OR TRY_CAST(t[5] AS INTEGER) IS NULL OR TRY_CAST(t[6] AS INTEGER) IS NULL
              OR TRY_CAST(t[7] AS INTEGER) IS NULL OR TRY_CAST(t[8] AS INTEGER) IS NULL
              OR TRY_CAST(t[9] AS INTEGER) IS NULL THEN 'out_of_range'
    END AS reason
  FROM tokens
),
parsed AS (
  SELECT line_id, file_id, line_no, line, path, modified_ts, reason, reason IS NULL AS is_valid,
    CASE WHEN reason IS NULL THEN TRY_CAST(t[1] AS INTEGER) END AS type,
    CASE WHEN reason IS NULL THEN TRY_CAST(t[2] AS BIGINT) END AS time_s,
    CASE WHEN reason IS NULL THEN TRY_CAST(t[3] AS INTEGER)::BIGINT END AS vid,
    CASE WHEN reason IS NULL THEN TRY_CAST(t[4] AS INTEGER) END AS speed,
    CASE WHEN reason IS NULL THEN TRY_CAST(t[5] AS INTEGER) END AS xway,
    CASE WHEN reason IS NULL THEN TRY_CAST(t[6] AS INTEGER) END AS lane,
    CASE WHEN reason IS NULL THEN TRY_CAST(t[7] AS INTEGER) END AS dir,
    CASE WHEN reason IS NULL THEN TRY_CAST(t[8] AS INTEGER) END AS seg,
    CASE WHEN reason IS NULL THEN TRY_CAST(t[9] AS INTEGER) END AS pos
  FROM checked
)
"""


def _with(select: str) -> str:
    return "WITH " + PARSED_CTE.strip() + "\n" + select


VALIDATE_REPORTS_SQL = _with("SELECT line_id, line, is_valid FROM parsed")

INGEST_REPORT_LINES_SQL = _with(
    "SELECT line_id, line, is_valid, type, time_s, vid, speed, xway, lane, dir, seg, pos FROM parsed")

QUARANTINE_REPORT_LINES_SQL = _with(
    "SELECT line_id, path, line_no, line, reason FROM parsed WHERE NOT is_valid")

STREAM_REPORTS_SQL = _with(
    "SELECT type, time_s, vid, speed, xway, lane, dir, seg, pos FROM parsed WHERE is_valid")

DISORDER_AUDIT_LINES_SQL = _with("""
SELECT line_id, path, line_no, time_s, vid, prior_max - time_s AS lateness_s
FROM (SELECT *, max(time_s) OVER (ORDER BY modified_ts, file_id, line_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM parsed WHERE is_valid)
WHERE time_s < prior_max
""")

_FROM_LINES = "WITH " + PARSED_CTE.strip() + ",\nposition_reports AS (SELECT line_id AS report_id, * EXCLUDE (line_id) FROM parsed WHERE is_valid),\n" + REPORTS_CTE.strip() + "\n"

BRAKE_ALERTS_FROM_LINES_SQL = _FROM_LINES + "SELECT * FROM alerts"

HARDEST_BRAKE_FROM_LINES_SQL = _FROM_LINES + "SELECT * FROM hardest"

DISORDER_TRACES_SQL = _FROM_LINES + """
SELECT 'input' AS tap, concat('timestamp: ', time_s * 1000, ' -- Report{time_s=', time_s, ', type=', type,
       ', vid=', vid, ', speed=', speed, ', xway=', xway, ', lane=', lane, ', dir=', dir, ', seg=', seg,
       ', pos=', pos, '}') AS line FROM position_reports
UNION ALL
SELECT 'essential', concat('timestamp: ', time_s * 1000, ' -- Essential{time_s=', time_s, ', vid=', vid,
       ', speed=', speed, '}') FROM position_reports
UNION ALL
SELECT 'average', concat('timestamp: ', window_ts_ms, ' -- Average{window_ts_ms=', window_ts_ms, ', vid=', vid,
       ', avg_speed=', avg_speed::VARCHAR, '}') FROM averages
WHERE window_ts_ms <= (SELECT max(time_s) * 1000 + 1 FROM position_reports)
UNION ALL
SELECT 'alert', concat('timestamp: ', time_s * 1000, ' -- Joined{time_s=', time_s, ', vid=', vid,
       ', speed=', speed, ', avg_speed=', avg_speed::VARCHAR, '}') FROM alerts
"""

STREAM_TRACES_SQL = _FROM_LINES + HARDEST_BRAKE_TRACES

GATEWAY_WATERMARKS_SQL = "WITH " + PARSED_CTE.strip() + """,
valid AS (SELECT file_id, time_s FROM parsed WHERE is_valid),
ordered AS (SELECT *, row_number() OVER (ORDER BY modified_ts, file_id) AS n FROM line_files),
tops AS (SELECT n, gateway, max(time_s) AS top_s FROM ordered JOIN valid USING (file_id) GROUP BY ALL),
clocks AS (
  SELECT f.n, g.gateway, max(t.top_s) AS clock_s
  FROM ordered f CROSS JOIN (SELECT DISTINCT gateway FROM line_files) g LEFT JOIN tops t ON t.gateway = g.gateway AND t.n <= f.n
  GROUP BY ALL
),
states AS (
  SELECT n, max(clock_s) AS highest_s, CASE WHEN count(clock_s) = count(*) THEN min(clock_s) END AS watermark_s,
         CASE WHEN count(clock_s) = count(*) THEN first(gateway ORDER BY clock_s, gateway) END AS held_by
  FROM clocks GROUP BY n
)
SELECT f.file_id, f.gateway, s.watermark_s, s.held_by, s.highest_s - s.watermark_s AS lag_s,
       count(*) FILTER (WHERE v.time_s < b.watermark_s) AS late_lines, count(*) FILTER (WHERE v.time_s < b.highest_s) AS late_lines_single
FROM ordered f JOIN states s USING (n) LEFT JOIN states b ON b.n = f.n - 1 LEFT JOIN valid v ON v.file_id = f.file_id
GROUP BY ALL
"""
