"""Expected-result SQL (DuckDB dialect) for the arrival-order jobs on ``position_reports``.

Arrival order is ``(arrival_ts, report_id)`` and identical copies share one
position, so ``prior_max`` is computed once per distinct position with a single
global window, then attached to every copy.
"""

from roadtime.plans.alerts_sql import REPORTS_CTE

AUDIT_CTE = """
positions AS (SELECT DISTINCT arrival_ts, report_id, time_s FROM position_reports),
prior AS (
  SELECT arrival_ts, report_id,
         max(time_s) OVER (ORDER BY arrival_ts, report_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM positions
),
audited AS (SELECT r.*, p.prior_max FROM position_reports r JOIN prior p USING (arrival_ts, report_id)),
late AS (SELECT *, prior_max - time_s AS lateness_s FROM audited WHERE time_s < prior_max)
"""


def _open_members(delay: int) -> str:
    return f"""
open_members AS (
  SELECT * FROM (
    SELECT a.*, time_s - (((time_s % 60) + 60) % 60) + 150 - 60 * k AS end_s
    FROM audited a, range(3) g(k) WHERE speed IS NOT NULL)
  WHERE time_s < end_s AND (prior_max IS NULL OR end_s > prior_max - {delay})
),
open_avgs AS (
  SELECT end_s * 1000 - 1 AS window_ts_ms, vid, (sum(speed)::FLOAT / count(*)::FLOAT)::FLOAT AS avg_speed
  FROM open_members GROUP BY end_s, vid
),
strict_joined AS (
  SELECT r.time_s, r.vid, r.speed, a.avg_speed
  FROM open_avgs a JOIN audited r
    ON a.vid = r.vid AND r.time_s * 1000 BETWEEN a.window_ts_ms AND a.window_ts_ms + 60000
  WHERE r.speed IS NOT NULL AND NOT coalesce(r.time_s < r.prior_max - {delay}, false)
),
strict_alerts AS (SELECT * FROM strict_joined WHERE avg_speed > 20 AND speed < 10)
"""


def _with(select: str, delay: int = 0) -> str:
    return "WITH " + AUDIT_CTE.strip() + "," + _open_members(delay).rstrip() + "\n" + select


DISORDER_AUDIT_SQL = _with(
    "SELECT report_id, arrival_ts, time_s, vid, speed, lateness_s FROM late")

LATE_DATA_AVG_SQL = _with("SELECT * FROM open_avgs")

BOUNDED_DELAY_AVG_SQL = _with("SELECT * FROM open_avgs", delay=60)

STRICT_BRAKE_ALERTS_SQL = _with("SELECT * FROM strict_alerts")

BOUNDED_DELAY_BRAKE_ALERTS_SQL = _with("SELECT * FROM strict_alerts", delay=60)

STRICT_HARDEST_BRAKE_SQL = _with("""
SELECT ((floor(time_s / 300) + 1) * 300000 - 1)::BIGINT AS window_ts_ms,
       CASE WHEN f > 0 THEN vid ELSE 0 END AS vid,
       (CASE WHEN f > 0 THEN f ELSE 0 END)::FLOAT AS brake_factor
FROM (SELECT *, (avg_speed / (speed::FLOAT + 0.001::FLOAT))::FLOAT AS f FROM strict_alerts)
QUALIFY row_number() OVER (PARTITION BY floor(time_s / 300) ORDER BY f DESC, time_s, vid) = 1
""")

LATE_ROWS_PER_WINDOW_SQL = _with("""
SELECT end_s * 1000 - 1 AS window_ts_ms, vid, count(*) AS all_reports,
       count(*) FILTER (WHERE prior_max IS NOT NULL AND end_s <= prior_max) AS left_out
FROM (SELECT a.*, time_s - (((time_s % 60) + 60) % 60) + 150 - 60 * k AS end_s
      FROM audited a, range(3) g(k) WHERE speed IS NOT NULL)
WHERE time_s < end_s
GROUP BY end_s, vid
HAVING count(*) FILTER (WHERE prior_max IS NOT NULL AND end_s <= prior_max) > 0
""")

LATENESS_PER_VEHICLE_SQL = _with("""
SELECT vid, count(*) AS reports, count(*) FILTER (WHERE time_s < prior_max) AS late_reports,
       max(CASE WHEN time_s < prior_max THEN prior_max - time_s END) AS max_lateness_s
FROM audited GROUP BY vid HAVING count(*) FILTER (WHERE time_s < prior_max) > 0
""")

LATENESS_PROFILE_SQL = _with("""
SELECT date_trunc('minute', arrival_ts) AS arrival_minute, count(*) AS reports,
       count(*) FILTER (WHERE time_s < prior_max) AS late_reports,
       max(CASE WHEN time_s < prior_max THEN prior_max - time_s END) AS max_lateness_s
FROM audited GROUP BY 1
""")

WATERMARK_DELAY_SWEEP_SQL = _with("""
SELECT d.delay_s, count(a.time_s) FILTER (WHERE a.time_s < a.prior_max - d.delay_s) AS dropped_reports,
       count(a.time_s) AS total_reports,
       (count(a.time_s) FILTER (WHERE a.time_s < a.prior_max - d.delay_s))::DOUBLE / count(a.time_s) AS dropped_fraction
FROM audited a,
     (SELECT unnest([0, 1, 5, 30, 60, 120, 300, 600, 1800, 3600])::BIGINT AS delay_s) d
GROUP BY d.delay_s
""")

LOST_BRAKE_ALERTS_SQL = "WITH " + AUDIT_CTE.strip() + "," + _open_members(0).rstrip() + ",\n" + REPORTS_CTE.strip() + """,
all_alerts AS (
  SELECT r.time_s, r.vid, r.speed, a.avg_speed, coalesce(r.time_s < r.prior_max, false) AS late
  FROM averages a JOIN audited r
    ON a.vid = r.vid AND r.time_s * 1000 BETWEEN a.window_ts_ms AND a.window_ts_ms + 60000
  WHERE r.speed IS NOT NULL AND a.avg_speed > 20 AND r.speed < 10
),
a_counts AS (
  SELECT time_s, vid, speed, avg_speed, count(*) AS n_all, count(*) FILTER (WHERE late) AS n_late
  FROM all_alerts GROUP BY ALL
),
s_counts AS (SELECT time_s, vid, speed, avg_speed, count(*) AS n_strict FROM strict_alerts GROUP BY ALL),
diff AS (
  SELECT a.*, greatest(n_all - coalesce(n_strict, 0), 0) AS lost
  FROM a_counts a LEFT JOIN s_counts s USING (time_s, vid, speed, avg_speed)
),
parts AS (
  SELECT time_s, vid, speed, avg_speed, 'late_report' AS cause, least(lost, n_late) AS n FROM diff
  UNION ALL
  SELECT time_s, vid, speed, avg_speed, 'changed_average', lost - least(lost, n_late) FROM diff
)
SELECT time_s, vid, speed, avg_speed, cause FROM parts, range(n) WHERE n > 0
"""

LATENESS_QUANTILES_EXACT_SQL = _with("""
SELECT q, min(lateness_s) AS lateness_s, any_value(total) AS late_reports
FROM (SELECT lateness_s, sum(n) OVER (ORDER BY lateness_s) AS cum, sum(n) OVER () AS total
      FROM (SELECT lateness_s, count(*) AS n FROM late GROUP BY lateness_s)),
     (SELECT unnest([0.5, 0.9, 0.99, 0.999]) AS q)
WHERE cum >= ceil(q * total)
GROUP BY q
""")

DELAY_TRADEOFF_SQL = "WITH " + AUDIT_CTE.strip() + ",\n" + REPORTS_CTE.strip() + """,
delays AS (SELECT unnest([0, 1, 5, 30, 60, 120, 300, 600, 1800, 3600])::BIGINT AS delay_s),
windows AS (
  SELECT * FROM (SELECT a.*, time_s - (((time_s % 60) + 60) % 60) + 150 - 60 * k AS end_s
                 FROM audited a, range(3) g(k) WHERE speed IS NOT NULL)
  WHERE time_s < end_s
),
means AS (
  SELECT delay_s, end_s, vid, (sum(speed)::FLOAT / count(*)::FLOAT)::FLOAT AS avg_speed
  FROM windows, delays WHERE prior_max IS NULL OR end_s > prior_max - delay_s GROUP BY ALL
),
issued AS (
  SELECT m.delay_s, m.end_s, r.time_s, r.vid, r.speed, r.arrival_ts
  FROM means m JOIN audited r ON m.vid = r.vid AND r.time_s >= m.end_s AND r.time_s < m.end_s + 60
  WHERE m.avg_speed > 20 AND r.speed < 10 AND NOT coalesce(r.time_s < r.prior_max - m.delay_s, false)
),
closings AS (
  SELECT i.delay_s, i.end_s, min(p.arrival_ts) AS closes
  FROM (SELECT DISTINCT delay_s, end_s FROM issued) i JOIN position_reports p ON p.time_s >= i.end_s + i.delay_s
  GROUP BY ALL
),
waits AS (
  SELECT delay_s, count(*) AS alerts, avg(greatest(epoch_us(closes) - epoch_us(arrival_ts), 0)) FILTER (WHERE closes IS NOT NULL) / 1e6 AS mean_wait_s
  FROM issued LEFT JOIN closings USING (delay_s, end_s) GROUP BY delay_s
),
alike AS (
  SELECT delay_s, time_s, vid, speed, sum(n) AS n, sum(m) AS m
  FROM (SELECT delay_s, time_s, vid, speed, 1 AS n, 0 AS m FROM alerts, delays
        UNION ALL SELECT delay_s, time_s, vid, speed, 0, 1 FROM issued)
  GROUP BY ALL
),
differences AS (SELECT delay_s, sum(greatest(n - m, 0)) AS missed, sum(greatest(m - n, 0)) AS false_alerts FROM alike GROUP BY delay_s)
SELECT delay_s, coalesce(alerts, 0) AS alerts, coalesce(missed, 0)::BIGINT AS missed, coalesce(false_alerts, 0)::BIGINT AS false_alerts, mean_wait_s
FROM delays LEFT JOIN waits USING (delay_s) LEFT JOIN differences USING (delay_s)
"""
