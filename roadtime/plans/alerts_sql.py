"""Expected-result SQL (DuckDB dialect) for the braking jobs on ``position_reports``.

Each constant is a complete query over a view named ``position_reports``; tests
run it in DuckDB and compare the rows with the Spark job.  The window arithmetic
is written independently of the Spark code: every report is placed in its last
window and the two before it, and windows that do not hold it are filtered out.
"""

REPORTS_CTE = """
rep AS (SELECT report_id, time_s, vid, speed FROM position_reports WHERE speed IS NOT NULL),
members AS (
  SELECT rep.*, time_s - (((time_s % 60) + 60) % 60) + 150 - 60 * k AS end_s
  FROM rep, range(3) g(k)
),
averages AS (
  SELECT end_s * 1000 - 1 AS window_ts_ms, vid,
         (sum(speed)::FLOAT / count(*)::FLOAT)::FLOAT AS avg_speed
  FROM members WHERE end_s - 150 <= time_s AND time_s < end_s GROUP BY end_s, vid
),
joined AS (
  SELECT r.time_s, r.vid, r.speed, a.avg_speed
  FROM averages a JOIN rep r
    ON a.vid = r.vid AND r.time_s * 1000 BETWEEN a.window_ts_ms AND a.window_ts_ms + 60000
),
alerts AS (SELECT * FROM joined WHERE avg_speed > 20 AND speed < 10),
scored AS (
  SELECT *, (avg_speed / (speed::FLOAT + 0.001::FLOAT))::FLOAT AS brake_factor FROM alerts
),
winners AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY floor(time_s / 300) ORDER BY brake_factor DESC, time_s, vid) = 1
),
hardest AS (
  SELECT ((floor(time_s / 300) + 1) * 300000 - 1)::BIGINT AS window_ts_ms,
         CASE WHEN brake_factor > 0 THEN vid ELSE 0 END AS vid,
         (CASE WHEN brake_factor > 0 THEN brake_factor ELSE 0 END)::FLOAT AS brake_factor
  FROM winners
)
"""


def _with(select: str) -> str:
    return "WITH " + REPORTS_CTE.strip() + "\n" + select


ASSIGN_EVENT_TIME_SQL = "SELECT report_id, time_s * 1000 AS event_ms FROM position_reports"

PROJECT_ESSENTIAL_SQL = "SELECT time_s, vid, speed FROM position_reports"

WINDOW_TIMESTAMP_SQL = """
SELECT report_id, (end_s * 1000 - 1) AS window_ts_ms
FROM (SELECT report_id, time_s, time_s - (((time_s % 60) + 60) % 60) + 150 - 60 * k AS end_s
      FROM position_reports, range(3) g(k))
WHERE time_s < end_s
"""

MEAN_SPEED_SQL = """
SELECT vid, (sum(speed)::FLOAT / count(speed)::FLOAT)::FLOAT AS avg_speed
FROM position_reports WHERE speed IS NOT NULL GROUP BY vid
"""

SLIDING_AVG_SPEED_SQL = _with("SELECT * FROM averages")

SLIDING_AVG_SPEED_300_30_SQL = """
SELECT (end_s * 1000 - 1) AS window_ts_ms, vid, (sum(speed)::FLOAT / count(*)::FLOAT)::FLOAT AS avg_speed
FROM (SELECT time_s, vid, speed, time_s - (((time_s % 30) + 30) % 30) + 300 - 30 * k AS end_s
      FROM position_reports, range(10) g(k) WHERE speed IS NOT NULL)
WHERE end_s - 300 <= time_s AND time_s < end_s
GROUP BY end_s, vid
"""

CLOSED_WINDOWS_SQL = _with(
    "SELECT * FROM averages WHERE window_ts_ms <= (SELECT max(time_s) * 1000 + 1 FROM position_reports)")

INTERVAL_JOIN_SQL = _with("SELECT * FROM joined")

INTERVAL_JOIN_WIDE_SQL = _with("""
SELECT r.time_s, r.vid, r.speed, a.window_ts_ms, a.avg_speed
FROM averages a JOIN rep r
  ON a.vid = r.vid AND r.time_s * 1000 BETWEEN a.window_ts_ms AND a.window_ts_ms + 150000
""")

STRONG_BRAKE_FILTER_SQL = _with("SELECT * FROM alerts")

BRAKE_ALERTS_SQL = _with("SELECT * FROM alerts")

BRAKE_FACTOR_SQL = _with("SELECT * FROM scored")

HARDEST_BRAKE_SQL = _with("SELECT * FROM hardest")

RENDER_RECORDS_SQL = _with("""
SELECT concat('Joined{time_s=', time_s, ', vid=', vid, ', speed=', speed,
              ', avg_speed=', avg_speed::VARCHAR, '}') AS record
FROM alerts
""")

TRACE_SINK_SQL = _with("""
SELECT concat('timestamp: ', time_s * 1000, ' -- Joined{time_s=', time_s, ', vid=', vid,
              ', speed=', speed, ', avg_speed=', avg_speed::VARCHAR, '}') AS line
FROM alerts
""")

HARDEST_BRAKE_TRACES = """
SELECT 'join' AS tap, concat('timestamp: ', time_s * 1000, ' -- Joined{time_s=', time_s, ', vid=', vid,
              ', speed=', speed, ', avg_speed=', avg_speed::VARCHAR, '}') AS line
FROM joined
UNION ALL
SELECT 'hardest' AS tap, concat('timestamp: ', window_ts_ms, ' -- Brake{window_ts_ms=', window_ts_ms,
              ', vid=', vid, ', brake_factor=', brake_factor::VARCHAR, '}') AS line
FROM hardest
"""

HARDEST_BRAKE_TRACES_SQL = _with(HARDEST_BRAKE_TRACES)

# With ordered replay and a flush, nothing is late: streams equal their batch forms.
ASCENDING_WATERMARK_SQL = _with(
    "SELECT * FROM averages WHERE (window_ts_ms + 1) / 1000 < (SELECT max(time_s) FROM position_reports)")

ALERTS_PER_SEGMENT_SQL = """
WITH rep AS (SELECT time_s, vid, speed, xway, dir, seg FROM position_reports WHERE speed IS NOT NULL),
members AS (
  SELECT rep.*, time_s - (((time_s % 60) + 60) % 60) + 150 - 60 * k AS end_s FROM rep, range(3) g(k)
),
averages AS (
  SELECT end_s * 1000 - 1 AS window_ts_ms, vid, (sum(speed)::FLOAT / count(*)::FLOAT)::FLOAT AS avg_speed
  FROM members WHERE end_s - 150 <= time_s AND time_s < end_s GROUP BY end_s, vid
),
alerts AS (
  SELECT r.*, a.avg_speed, (a.avg_speed / (r.speed::FLOAT + 0.001::FLOAT))::FLOAT AS f
  FROM averages a JOIN rep r
    ON a.vid = r.vid AND r.time_s * 1000 BETWEEN a.window_ts_ms AND a.window_ts_ms + 60000
  WHERE a.avg_speed > 20 AND r.speed < 10
)
SELECT ((floor(time_s / 300) + 1) * 300000 - 1)::BIGINT AS window_ts_ms, xway, dir, seg,
       count(*) AS alerts, count(DISTINCT vid) AS vehicles, max(f) AS max_brake_factor
FROM alerts GROUP BY ALL
"""
