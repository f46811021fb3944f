"""Reference SQL (DuckDB dialect) for rollups, ranks and leaderboards.

Direct aggregation from the accepted lines, and plain window ranks: the
simplest statement of the result, used by the tests as an oracle for the
Spark plans (which cascade grains and rank through distinct view counts).
"""

from trafficlens.plans.lines_sql import ACCEPTED_LINES_SQL

_PERIODS = {
    "hour": "year, month, day, hour",
    "day": "year, month, day",
    "month": "year, month",
    "year": "year",
}


def rollup_sql(grain: str) -> str:
    cols = _PERIODS[grain]
    return f"""
SELECT pagename, projectcode, {cols}, max(bytes) AS bytes, CAST(sum(pageviews) AS BIGINT) AS pageviews
FROM ({ACCEPTED_LINES_SQL})
GROUP BY pagename, projectcode, {cols}
"""


def rank_sql(grain: str) -> str:
    cols = _PERIODS[grain]
    return f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY {cols} ORDER BY pageviews DESC) AS INTEGER) AS {grain}_rank
FROM ({rollup_sql(grain)})
"""


def top_sql(grain: str, n: int = 200) -> str:
    return f"SELECT * FROM ({rank_sql(grain)}) WHERE {grain}_rank <= {n}"


ROLLUP_HOUR_SQL = rollup_sql("hour")
ROLLUP_DAY_SQL = rollup_sql("day")
ROLLUP_MONTH_SQL = rollup_sql("month")
ROLLUP_YEAR_SQL = rollup_sql("year")
RANK_HOUR_SQL = rank_sql("hour")
RANK_DAY_SQL = rank_sql("day")
RANK_MONTH_SQL = rank_sql("month")
RANK_YEAR_SQL = rank_sql("year")
TOP_PAGES_HOUR_SQL = top_sql("hour")
TOP_PAGES_DAY_SQL = top_sql("day")
TOP_PAGES_MONTH_SQL = top_sql("month")
TOP_PAGES_YEAR_SQL = top_sql("year")
NARROW_LEADERBOARD_SQL = f"SELECT * FROM ({TOP_PAGES_MONTH_SQL}) WHERE month_rank <= 25"

ROLLUP_ALL_GRAINS_SQL = f"""
SELECT 'hour' AS grain, pagename, projectcode, year, month, day, hour, bytes, pageviews FROM ({ROLLUP_HOUR_SQL})
UNION ALL
SELECT 'day', pagename, projectcode, year, month, day, NULL, bytes, pageviews FROM ({ROLLUP_DAY_SQL})
UNION ALL
SELECT 'month', pagename, projectcode, year, month, NULL, NULL, bytes, pageviews FROM ({ROLLUP_MONTH_SQL})
UNION ALL
SELECT 'year', pagename, projectcode, year, NULL, NULL, NULL, bytes, pageviews FROM ({ROLLUP_YEAR_SQL})
"""

TOP_PAGES_BY_PROJECT_MONTH_SQL = f"""
SELECT projectcode, year, month, pagename, bytes, pageviews, project_rank FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY projectcode, year, month ORDER BY pageviews DESC)
                 AS INTEGER) AS project_rank
  FROM ({ROLLUP_MONTH_SQL}))
WHERE project_rank <= 10
"""

ROLLUP_CONSISTENCY_CHECK_SQL = f"""
WITH l AS (SELECT count(*) AS lines FROM ({ACCEPTED_LINES_SQL}))
SELECT grain, rollup_rows, pageviews, (SELECT lines FROM l) AS lines FROM (
  SELECT 'hour' AS grain, count(*) AS rollup_rows, CAST(sum(pageviews) AS BIGINT) AS pageviews FROM ({ROLLUP_HOUR_SQL})
  UNION ALL SELECT 'day', count(*), CAST(sum(pageviews) AS BIGINT) FROM ({ROLLUP_DAY_SQL})
  UNION ALL SELECT 'month', count(*), CAST(sum(pageviews) AS BIGINT) FROM ({ROLLUP_MONTH_SQL})
  UNION ALL SELECT 'year', count(*), CAST(sum(pageviews) AS BIGINT) FROM ({ROLLUP_YEAR_SQL}))
"""
