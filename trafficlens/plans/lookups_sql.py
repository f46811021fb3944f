"""Reference SQL (DuckDB dialect) for the jobs that look up one page."""

from trafficlens.plans.leaderboards_sql import ROLLUP_HOUR_SQL

PAGE_HISTORY_SQL = f"SELECT * FROM ({ROLLUP_HOUR_SQL}) WHERE projectcode = 'en' AND pagename = 'special find'"
