"""Reference SQL (DuckDB dialect) for the ingest jobs."""

from trafficlens.plans.leaderboards_sql import TOP_PAGES_MONTH_SQL
from trafficlens.plans.lines_sql import ACCEPTED_LINES_SQL, CLASSIFIED_LINES_SQL, REJECT_REASON_SQL

INGEST_HOURLY_FILES_SQL = f"""
SELECT c.file_name, c.line_no, m.file_modified, c.projectcode, c.raw_pagename AS pagename,
       c.pageviews, c.bytes, c.year, c.month, c.day, c.hour
FROM ({CLASSIFIED_LINES_SQL}) c
JOIN (SELECT DISTINCT file_name, line_no, file_modified FROM pagecount_lines) m USING (file_name, line_no)
WHERE ({REJECT_REASON_SQL}) IS NULL
"""

MONTHLY_REPORT_FOR_MONTH_SQL = f"SELECT * FROM ({TOP_PAGES_MONTH_SQL}) WHERE year = '2010' AND month = '01'"

ARCHIVE_HOURLY_FILES_SQL = f"""
WITH h AS (SELECT projectcode, raw_pagename AS pagename, year, month, day, hour, sum(pageviews) AS views, max(bytes) AS bytes
           FROM ({ACCEPTED_LINES_SQL}) GROUP BY ALL)
SELECT projectcode, pagename, year, month, day, CAST(sum(views) AS BIGINT) AS pageviews, max(bytes) AS bytes,
       string_agg(hour || ':' || views, ',' ORDER BY hour) AS hourly_views
FROM h GROUP BY projectcode, pagename, year, month, day
"""

LEADERBOARD_CORRECTIONS_DAY_SQL = f"""
WITH l AS (
    SELECT a.*, m.file_modified, try_cast(year || '-' || month || '-' || day AS DATE) AS date
    FROM ({ACCEPTED_LINES_SQL}) a
    JOIN (SELECT DISTINCT file_name, line_no, file_modified FROM pagecount_lines) m USING (file_name, line_no)
),
f AS (SELECT pagename, projectcode, year, month, day, CAST(sum(pageviews) AS BIGINT) AS views,
             CAST(dense_rank() OVER (PARTITION BY year, month, day ORDER BY sum(pageviews) DESC) AS INTEGER) AS rank
      FROM l WHERE date IS NOT NULL GROUP BY pagename, projectcode, year, month, day
      QUALIFY rank <= 200),
p AS (SELECT pagename, projectcode, year, month, day, CAST(sum(pageviews) AS BIGINT) AS views,
             CAST(dense_rank() OVER (PARTITION BY year, month, day ORDER BY sum(pageviews) DESC) AS INTEGER) AS rank
      FROM l WHERE file_modified < date + INTERVAL 26 HOUR GROUP BY pagename, projectcode, year, month, day
      QUALIFY rank <= 200)
SELECT pagename, projectcode, year, month, day,
       CASE WHEN p.rank IS NULL THEN 'added' WHEN f.rank IS NULL THEN 'removed' ELSE 'changed' END AS change,
       p.views AS published_views, p.rank AS published_rank, f.views AS final_views, f.rank AS final_rank
FROM p FULL JOIN f USING (pagename, projectcode, year, month, day)
WHERE p.views IS DISTINCT FROM f.views OR p.rank IS DISTINCT FROM f.rank
"""
