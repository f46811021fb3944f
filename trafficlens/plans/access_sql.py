"""Reference SQL (DuckDB dialect) for the request-log jobs."""

from trafficlens.plans.lines_sql import ACCEPTED_LINES_SQL, CLEAN_ASCII_SQL

DEDUPE_ACCESS_LOG_SQL = "SELECT DISTINCT * FROM access_log"

ACCESS_LOG_HOURLY_COUNTS_SQL = r"""
SELECT regexp_extract(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)', 1) AS projectcode,
       regexp_extract(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)', 2) AS pagename,
       date_trunc('hour', ts) AS hour_start,
       count(*) AS pageviews, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM (SELECT DISTINCT * FROM access_log)
WHERE regexp_matches(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)')
GROUP BY 1, 2, 3
"""

HEAVY_CLIENTS_HOURLY_SQL = """
WITH r AS (SELECT date_trunc('hour', ts) AS hour_start, client_ip FROM (SELECT DISTINCT * FROM access_log)),
c AS (SELECT hour_start, client_ip, count(*) AS requests FROM r GROUP BY 1, 2),
h AS (SELECT hour_start, sum(requests) AS hour_requests FROM c GROUP BY 1)
SELECT c.hour_start, client_ip, requests, CAST(hour_requests AS BIGINT) AS hour_requests,
       requests / hour_requests AS share
FROM c JOIN h USING (hour_start)
WHERE requests >= 20 AND requests * 2 > hour_requests
"""

STREAM_ACCESS_HOURLY_COUNTS_SQL = r"""
SELECT regexp_extract(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)', 1) AS projectcode,
       regexp_extract(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)', 2) AS pagename,
       date_trunc('hour', ts) AS hour_start,
       count(*) AS pageviews, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM (SELECT DISTINCT * FROM access_log)
WHERE regexp_matches(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)')
  AND received_at < date_trunc('hour', ts) + INTERVAL 3 HOUR
GROUP BY 1, 2, 3
"""

PAGE_VIEW_SESSIONS_SQL = r"""
WITH gaps AS (
    SELECT *, lag(ts) OVER (PARTITION BY client_ip ORDER BY ts) AS before FROM (SELECT DISTINCT * FROM access_log)
),
numbered AS (
    SELECT *, CASE WHEN regexp_matches(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)')
                   THEN regexp_extract(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)') END AS page,
           sum(CASE WHEN ts < before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
               OVER (PARTITION BY client_ip ORDER BY ts) AS session
    FROM gaps
)
SELECT client_ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(page) AS page_views, count(DISTINCT page) AS pages
FROM numbered GROUP BY client_ip, session
"""

STREAM_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, lag(ts) OVER (PARTITION BY client_ip ORDER BY ts) AS before FROM (SELECT DISTINCT * FROM access_log)
),
numbered AS (
    SELECT *, sum(CASE WHEN ts < before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY client_ip ORDER BY ts) AS session
    FROM gaps
)
SELECT client_ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(*) FILTER (received_at >= ts + INTERVAL 30 MINUTE) AS late_requests,
       CASE WHEN max(ts) > (SELECT max(ts) FROM access_log) - INTERVAL 30 MINUTE THEN 'open' ELSE 'ended' END AS state
FROM numbered GROUP BY client_ip, session
"""

PAGE_TRANSITIONS_SQL = rf"""
WITH gaps AS (
    SELECT *, lag(ts) OVER (PARTITION BY client_ip ORDER BY ts) AS before FROM (SELECT DISTINCT * FROM access_log)
),
numbered AS (
    SELECT *, sum(CASE WHEN ts < before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY client_ip ORDER BY ts) AS session
    FROM gaps
),
views AS (
    SELECT client_ip, session, ts, regexp_extract(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)', 1) AS project,
           regexp_extract(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)', 2) AS raw
    FROM numbered WHERE regexp_matches(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)')
),
cleaned AS (SELECT *, {CLEAN_ASCII_SQL.format(col='raw')} AS title FROM views),
steps AS (
    SELECT client_ip, project, title, lag(project) OVER w AS from_project, lag(title) OVER w AS from_title
    FROM cleaned WINDOW w AS (PARTITION BY client_ip, session ORDER BY ts, project, title)
)
SELECT from_project AS from_projectcode, from_title AS from_pagename, project AS to_projectcode, title AS to_pagename,
       count(*) AS transitions, count(DISTINCT client_ip) AS clients,
       count(*) / sum(count(*)) OVER (PARTITION BY from_project, from_title) AS share
FROM steps WHERE from_project IS NOT NULL AND (from_project, from_title) != (project, title)
GROUP BY 1, 2, 3, 4
"""

COMPARE_REQUESTS_WITH_SNAPSHOTS_SQL = rf"""
WITH r AS (
    SELECT regexp_extract(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)', 1) AS projectcode,
           strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day, strftime(ts, '%H') AS hour,
           count(*) AS requests
    FROM (SELECT DISTINCT * FROM access_log)
    WHERE regexp_matches(url, '^http://([^.]+)\.encyclo\.example/wiki/([^?]+)') GROUP BY ALL
),
v AS (SELECT projectcode, year, month, day, hour, sum(pageviews) AS pageviews FROM ({ACCEPTED_LINES_SQL}) GROUP BY ALL),
b AS (
    SELECT projectcode, year, month, day, hour, CAST(coalesce(pageviews, 0) AS BIGINT) AS pageviews,
           coalesce(requests, 0) AS requests
    FROM r FULL JOIN v USING (projectcode, year, month, day, hour)
    WHERE projectcode IN (SELECT projectcode FROM r) AND projectcode IN (SELECT projectcode FROM v)
)
SELECT *, CAST(pageviews AS DOUBLE) * sum(requests) OVER p / nullif(sum(pageviews) OVER p, 0) AS expected_requests
FROM b WINDOW p AS (PARTITION BY projectcode)
"""
