"""Reference SQL (DuckDB dialect) for the export and chart jobs."""

from trafficlens.plans.leaderboards_sql import TOP_PAGES_DAY_SQL, TOP_PAGES_HOUR_SQL
from trafficlens.plans.leaderboards_sql import TOP_PAGES_MONTH_SQL, TOP_PAGES_YEAR_SQL

#: The monthly leaderboard as the text its CSV file holds.
CSV_EXPORT_SQL = f"""
SELECT pagename, projectcode, year, month, CAST(bytes AS VARCHAR) AS bytes,
       CAST(pageviews AS VARCHAR) AS pageviews, CAST(month_rank AS VARCHAR) AS month_rank
FROM ({TOP_PAGES_MONTH_SQL})
"""

CSV_READ_LEADERBOARD_SQL = f"""
SELECT 'plain' AS source, * FROM ({TOP_PAGES_MONTH_SQL})
UNION ALL
SELECT 'bom' AS source, * FROM ({TOP_PAGES_MONTH_SQL})
"""

LABEL_BLANK_TITLES_SQL = f"""
SELECT CASE WHEN pagename IS NULL OR pagename = '' THEN 'main page' ELSE pagename END AS pagename,
       projectcode, year, month, bytes, pageviews, month_rank
FROM ({TOP_PAGES_MONTH_SQL})
"""

SERIES_KEY_SQL = f"""
SELECT pagename || '_' || projectcode AS pagename_projectcode, year, month, pageviews, month_rank
FROM ({TOP_PAGES_MONTH_SQL})
"""

_KEY = "CASE WHEN pagename IS NULL OR pagename = '' THEN 'main page' ELSE pagename END || '_' || projectcode"

CHART_SERIES_SQL = f"""
SELECT 'hour' AS grain, make_timestamp(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT), CAST(hour AS INT), 0, 0) AS time,
       {_KEY} AS pagename_projectcode, pageviews FROM ({TOP_PAGES_HOUR_SQL}) WHERE hour_rank <= 25
UNION ALL
SELECT 'day', make_timestamp(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT), 0, 0, 0),
       {_KEY}, pageviews FROM ({TOP_PAGES_DAY_SQL}) WHERE day_rank <= 25
UNION ALL
SELECT 'month', make_timestamp(CAST(year AS INT), CAST(month AS INT), 1, 0, 0, 0),
       {_KEY}, pageviews FROM ({TOP_PAGES_MONTH_SQL}) WHERE month_rank <= 25
UNION ALL
SELECT 'year', make_timestamp(CAST(year AS INT), 1, 1, 0, 0, 0),
       {_KEY}, pageviews FROM ({TOP_PAGES_YEAR_SQL}) WHERE year_rank <= 25
"""

TOP_PAGES_REPORT_SQL = f"""
SELECT 'hour' AS grain, pagename, projectcode, year, month, day, hour, bytes, pageviews, hour_rank AS period_rank
FROM ({TOP_PAGES_HOUR_SQL})
UNION ALL
SELECT 'day', pagename, projectcode, year, month, day, NULL, bytes, pageviews, day_rank FROM ({TOP_PAGES_DAY_SQL})
UNION ALL
SELECT 'month', pagename, projectcode, year, month, NULL, NULL, bytes, pageviews, month_rank FROM ({TOP_PAGES_MONTH_SQL})
UNION ALL
SELECT 'year', pagename, projectcode, year, NULL, NULL, NULL, bytes, pageviews, year_rank FROM ({TOP_PAGES_YEAR_SQL})
"""
