"""Reference SQL (DuckDB dialect) for the analytics jobs."""

from trafficlens.plans.leaderboards_sql import RANK_MONTH_SQL, ROLLUP_DAY_SQL, ROLLUP_MONTH_SQL
from trafficlens.plans.leaderboards_sql import TOP_PAGES_MONTH_SQL
from trafficlens.plans.lines_sql import ACCEPTED_LINES_SQL, CLASSIFIED_LINES_SQL, REJECT_REASON_SQL

HOURLY_TOTALS_BY_PROJECT_SQL = f"""
SELECT projectcode, year, month, day, hour, CAST(sum(pageviews) AS BIGINT) AS pageviews,
       count(*) AS lines, count(DISTINCT pagename) AS titles
FROM ({ACCEPTED_LINES_SQL}) GROUP BY projectcode, year, month, day, hour
"""

DISTINCT_PAGES_BY_MONTH_SQL = f"""
SELECT projectcode, year, month, count(*) AS pages, CAST(sum(pageviews) AS BIGINT) AS pageviews
FROM ({ROLLUP_MONTH_SQL}) GROUP BY projectcode, year, month
"""

PROJECT_SHARE_BY_DAY_SQL = f"""
WITH p AS (SELECT projectcode, year, month, day, sum(pageviews) AS views
           FROM ({ACCEPTED_LINES_SQL}) GROUP BY projectcode, year, month, day),
t AS (SELECT *, sum(views) OVER (PARTITION BY year, month, day) AS total FROM p)
SELECT projectcode, year, month, day, CAST(views AS BIGINT) AS pageviews, CAST(total AS BIGINT) AS total_pageviews,
       CASE WHEN total = 0 THEN 0.0 ELSE views / total END AS share
FROM t
"""

BLANK_TITLE_SHARE_MONTH_SQL = f"""
WITH l AS ({ACCEPTED_LINES_SQL})
SELECT projectcode, year, month,
       CAST(coalesce(sum(CASE WHEN pagename = '' THEN pageviews END), 0) AS BIGINT) AS blank_views,
       CAST(sum(pageviews) AS BIGINT) AS total_views,
       CASE WHEN sum(pageviews) = 0 THEN 0.0
            ELSE coalesce(sum(CASE WHEN pagename = '' THEN pageviews END), 0) / sum(pageviews) END AS share,
       count(DISTINCT CASE WHEN pagename = '' THEN raw_pagename END) AS blank_titles
FROM l GROUP BY projectcode, year, month
"""

_HOURS = f"""
SELECT make_timestamp(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT), CAST(hour AS INT), 0, 0) AS hour_start,
       count(*) AS lines, CAST(sum(pageviews) AS BIGINT) AS pageviews
FROM ({ACCEPTED_LINES_SQL}) GROUP BY year, month, day, hour
"""

TRAFFIC_SPIKE_HOURS_SQL = f"""
WITH h AS ({_HOURS})
SELECT hour_start, lines, pageviews, (SELECT CAST(median(lines) AS DOUBLE) FROM h) AS median_lines
FROM h WHERE lines > 5 * (SELECT median(lines) FROM h)
"""

MISSING_HOURS_SQL = f"""
WITH h AS ({_HOURS})
SELECT hour_start FROM (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM h)
WHERE hour_start NOT IN (SELECT hour_start FROM h)
"""

TRENDING_PAGES_DAILY_SQL = f"""
WITH d AS (SELECT *, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS dt FROM ({ROLLUP_DAY_SQL}))
SELECT t.pagename, t.projectcode, t.year, t.month, t.day, t.pageviews,
       CAST(coalesce(p.pageviews, 0) AS BIGINT) AS prev_pageviews
FROM d t LEFT JOIN d p ON p.pagename = t.pagename AND p.projectcode = t.projectcode AND p.dt = t.dt - 1
WHERE t.dt - 1 IN (SELECT dt FROM d)
  AND t.pageviews >= 100 AND t.pageviews >= 5 * coalesce(p.pageviews, 0)
"""

PAGE_VIEW_SURGES_SQL = f"""
WITH d AS (SELECT *, try_cast(year || '-' || month || '-' || day AS DATE) AS date FROM ({ROLLUP_DAY_SQL})),
filled AS (
    SELECT p.pagename, p.projectcode, t.date, coalesce(d.pageviews, 0) AS views
    FROM (SELECT DISTINCT pagename, projectcode FROM d WHERE pageviews >= 100) p
    CROSS JOIN (SELECT DISTINCT date FROM d WHERE date IS NOT NULL) t
    LEFT JOIN d ON d.pagename = p.pagename AND d.projectcode = p.projectcode AND d.date = t.date
),
u AS (SELECT *, CAST(median(views) OVER (PARTITION BY pagename, projectcode) AS DOUBLE) AS usual FROM filled),
s AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY pagename, projectcode ORDER BY date) AS INTEGER) AS run
      FROM u WHERE views >= 100 AND views >= 5 * usual)
SELECT pagename, projectcode, min(date) AS first_day, max(date) AS last_day, count(*) AS days,
       CAST(sum(views) AS BIGINT) AS pageviews, arg_max(date, (views, -epoch(date))) AS peak_day,
       max(views) AS peak_views, any_value(usual) AS usual_views
FROM s GROUP BY pagename, projectcode, run
"""

_MONTH_INDEX = "(CAST(year AS INT) * 12 + CAST(month AS INT))"

RANK_CHANGES_MONTH_SQL = f"""
WITH r AS (SELECT *, {_MONTH_INDEX} AS m FROM ({RANK_MONTH_SQL}))
SELECT t.pagename, t.projectcode, t.year, t.month, t.pageviews, t.month_rank,
       p.month_rank AS prev_month_rank, p.month_rank - t.month_rank AS rank_change
FROM r t LEFT JOIN r p ON p.pagename = t.pagename AND p.projectcode = t.projectcode AND p.m = t.m - 1
WHERE t.month_rank <= 200
"""

NEW_ENTRIES_MONTH_SQL = f"""
WITH t AS (SELECT *, {_MONTH_INDEX} AS m FROM ({TOP_PAGES_MONTH_SQL})),
     months AS (SELECT DISTINCT {_MONTH_INDEX} AS m FROM ({ROLLUP_MONTH_SQL}))
SELECT pagename, projectcode, year, month, bytes, pageviews, month_rank FROM t
WHERE t.m - 1 IN (SELECT m FROM months)
  AND NOT EXISTS (SELECT 1 FROM t p WHERE p.pagename = t.pagename AND p.projectcode = t.projectcode
                  AND p.m = t.m - 1)
"""

PAGE_DAILY_SERIES_FILLED_SQL = f"""
WITH d AS (SELECT *, make_timestamp(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT), 0, 0, 0) AS day_start
           FROM ({ROLLUP_DAY_SQL})),
r AS (SELECT *, dense_rank() OVER (PARTITION BY year, month, day ORDER BY pageviews DESC) AS rk FROM d),
p AS (SELECT DISTINCT pagename, projectcode FROM r WHERE rk <= 25),
c AS (SELECT pagename, projectcode,
             unnest(generate_series((SELECT min(day_start) FROM d), (SELECT max(day_start) FROM d),
                                    INTERVAL 1 DAY)) AS day_start
      FROM p)
SELECT c.pagename, c.projectcode, c.day_start, CAST(coalesce(d.pageviews, 0) AS BIGINT) AS pageviews
FROM c LEFT JOIN d ON d.pagename = c.pagename AND d.projectcode = c.projectcode AND d.day_start = c.day_start
"""

FILE_AUDIT_SQL = f"""
WITH t AS (SELECT file_name, count(*) AS table_rows, max(file_modified) AS file_modified
           FROM pagecount_lines GROUP BY file_name),
c AS (SELECT file_name, count(*) AS lines,
             count(*) FILTER (WHERE ({REJECT_REASON_SQL}) IS NOT NULL) AS rejected,
             CAST(coalesce(sum(pageviews) FILTER (WHERE ({REJECT_REASON_SQL}) IS NULL), 0) AS BIGINT) AS pageviews,
             any_value(year) AS y, any_value(month) AS mo, any_value(day) AS d, any_value(hour) AS h
      FROM ({CLASSIFIED_LINES_SQL}) GROUP BY file_name),
s AS (SELECT *, try_cast(strptime(y || mo || d || h, '%Y%m%d%H') AS TIMESTAMP) AS stamp_hour FROM c)
SELECT t.file_name, t.file_modified, t.table_rows, s.lines, t.table_rows - s.lines AS repeated, s.rejected,
       s.pageviews, s.stamp_hour,
       CAST(floor(date_diff('microsecond', s.stamp_hour + INTERVAL 1 HOUR, t.file_modified) / 60000000.0) AS BIGINT)
         AS delay_minutes
FROM t JOIN s USING (file_name)
"""
