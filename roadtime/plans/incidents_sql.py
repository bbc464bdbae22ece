"""Expected-result SQL (DuckDB dialect) for incidents, warnings, conflicts, places and revisions."""

from roadtime.plans.alerts_sql import REPORTS_CTE

WITH_REPORTS = "WITH " + REPORTS_CTE.strip()

INCIDENTS_CTE = """,
marked AS (
  SELECT *, CASE WHEN time_s - lag(time_s) OVER (PARTITION BY vid ORDER BY time_s) <= 60 THEN 0 ELSE 1 END AS new
  FROM scored WHERE speed >= 0
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY vid ORDER BY time_s) AS incident FROM marked),
incidents AS (
  SELECT vid, min(time_s) AS start_s, max(time_s) AS end_s, count(*) AS alerts, max(brake_factor) AS brake_factor
  FROM numbered GROUP BY vid, incident
)
"""

BRAKE_INCIDENTS_SQL = WITH_REPORTS + INCIDENTS_CTE + """
SELECT i.*, (SELECT min(r.time_s) FROM rep r WHERE r.vid = i.vid AND r.time_s > i.end_s AND r.speed >= 10) AS resumed_s
FROM incidents i
"""

BRAKE_WARNINGS_SQL = WITH_REPORTS + """,
placed AS (
  SELECT DISTINCT p.time_s, p.vid, p.xway, p.dir, p.pos
  FROM position_reports p JOIN averages a
    ON a.vid = p.vid AND p.time_s * 1000 BETWEEN a.window_ts_ms AND a.window_ts_ms + 60000
  WHERE a.avg_speed > 20 AND p.speed BETWEEN 0 AND 9 AND p.dir IN (0, 1)
)
SELECT r.report_id, r.time_s, r.vid, count(DISTINCT a.vid) AS braking_vehicles, min(abs(a.pos - r.pos))::INT AS nearest_ft
FROM position_reports r JOIN placed a
  ON a.xway = r.xway AND a.dir = r.dir AND a.vid <> r.vid AND r.time_s BETWEEN a.time_s AND a.time_s + 60
 AND CASE WHEN a.dir = 0 THEN r.pos BETWEEN a.pos - 5280 AND a.pos ELSE r.pos BETWEEN a.pos AND a.pos + 5280 END
GROUP BY ALL
"""

CONFLICTING_VEHICLES_SQL = WITH_REPORTS + """,
seconds AS (
  SELECT vid, time_s, count(DISTINCT xway) > 1 OR count(DISTINCT dir) > 1 OR count(DISTINCT pos) > 1 AS conflict
  FROM position_reports WHERE type = 0 GROUP BY vid, time_s
)
SELECT vid, count(*) AS seconds, count(*) FILTER (conflict) AS conflicting_seconds,
       (SELECT count(*) FROM alerts a WHERE a.vid = s.vid AND a.speed >= 0) AS alerts,
       (SELECT count(*) FROM hardest h WHERE h.vid = s.vid AND h.brake_factor > 0) AS periods_won
FROM seconds s GROUP BY vid HAVING bool_or(conflict)
"""

QUERY_PLACES_SQL = """
SELECT q.report_id, q.type, q.time_s, q.vid, p.xway, p.dir, p.seg, q.time_s - p.time_s AS age_s
FROM (SELECT DISTINCT report_id, type, time_s, vid FROM position_reports WHERE type IN (2, 3, 4)) q
LEFT JOIN position_reports p
  ON p.vid = q.vid AND p.time_s <= q.time_s AND p.type = 0 AND p.xway IS NOT NULL AND p.dir IS NOT NULL AND p.seg IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY q.report_id ORDER BY p.time_s DESC NULLS LAST, p.report_id DESC) = 1
"""

AVERAGE_REVISIONS_SQL = """
WITH members AS (
  SELECT date_trunc('hour', arrival_ts) AS load_hour, vid, speed, time_s - (((time_s % 60) + 60) % 60) + 150 - 60 * k AS end_s, time_s
  FROM position_reports, range(3) g(k) WHERE speed IS NOT NULL
),
loads AS (
  SELECT load_hour, end_s, vid, sum(speed) AS speeds, count(*) AS reports FROM members WHERE time_s < end_s GROUP BY ALL
),
totals AS (
  SELECT load_hour, end_s, vid, (sum(speeds) OVER so_far::FLOAT / sum(reports) OVER so_far::FLOAT)::FLOAT AS avg_speed
  FROM loads WINDOW so_far AS (PARTITION BY end_s, vid ORDER BY load_hour)
)
SELECT load_hour, end_s * 1000 - 1 AS window_ts_ms, vid, avg_speed FROM totals
QUALIFY avg_speed IS DISTINCT FROM lag(avg_speed) OVER (PARTITION BY end_s, vid ORDER BY load_hour)
"""

LIVE_INCIDENTS_SQL = """
WITH position_reports AS (SELECT DISTINCT ON (report_id) * FROM main.position_reports),
""" + REPORTS_CTE.strip() + INCIDENTS_CTE + "SELECT * FROM incidents"

UNJUDGED_REPORTS_SQL = WITH_REPORTS + """
SELECT r.* FROM rep r ANTI JOIN averages a
  ON a.vid = r.vid AND r.time_s * 1000 BETWEEN a.window_ts_ms AND a.window_ts_ms + 60000
"""
