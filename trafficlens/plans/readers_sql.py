"""Reference SQL (DuckDB dialect) for the reader jobs."""

from trafficlens.plans.analytics_sql import PAGE_VIEW_SURGES_SQL
from trafficlens.plans.lines_sql import CLEAN_ASCII_SQL

REQUESTS_DURING_SURGES_SQL = rf"""
WITH views AS (
    SELECT client_ip, CAST(ts AS DATE) AS day, regexp_extract(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)', 1) AS project,
           regexp_extract(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)', 2) AS raw
    FROM (SELECT DISTINCT * FROM access_log) WHERE regexp_matches(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)')
),
cleaned AS (SELECT *, {CLEAN_ASCII_SQL.format(col='raw')} AS title FROM views)
SELECT s.pagename, s.projectcode, s.first_day, s.last_day, client_ip, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY s.pagename, s.projectcode, s.first_day) AS share
FROM ({PAGE_VIEW_SURGES_SQL}) s JOIN cleaned c
  ON c.project = s.projectcode AND c.title = s.pagename AND c.day BETWEEN s.first_day AND s.last_day
GROUP BY s.pagename, s.projectcode, s.first_day, s.last_day, client_ip
"""

EXACT_RETURNING_CLIENTS_SQL = """
WITH weeks AS (SELECT DISTINCT CAST(date_trunc('week', ts) AS DATE) AS week_start, client_ip FROM access_log)
SELECT w.week_start, count(*) AS clients, count(n.client_ip) AS returning
FROM weeks w LEFT JOIN weeks n ON n.client_ip = w.client_ip AND n.week_start = w.week_start + 7
WHERE w.week_start + 7 IN (SELECT week_start FROM weeks)
GROUP BY 1
"""
