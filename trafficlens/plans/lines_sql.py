"""Reference SQL (DuckDB dialect) for the line-level steps.

These statements restate, in plain SQL over the input tables registered as
views, what the Spark jobs compute.  The test suite runs them in DuckDB and
compares the results with the Spark output; they are not used by the jobs.
"""

#: Each distinct line, split into fields, with the stamp of its file name and
#: the reason it is rejected (null when accepted).
CLASSIFIED_LINES_SQL = r"""
SELECT file_name, line_no, value, f,
       NULLIF(regexp_extract(file_name, '(\d{4})(\d{2})(\d{2})-(\d{2})\d{4}', 1), '') AS year,
       NULLIF(regexp_extract(file_name, '(\d{4})(\d{2})(\d{2})-(\d{2})\d{4}', 2), '') AS month,
       NULLIF(regexp_extract(file_name, '(\d{4})(\d{2})(\d{2})-(\d{2})\d{4}', 3), '') AS day,
       NULLIF(regexp_extract(file_name, '(\d{4})(\d{2})(\d{2})-(\d{2})\d{4}', 4), '') AS hour,
       f[1] AS projectcode, f[2] AS raw_pagename,
       CASE WHEN regexp_full_match(f[3], '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS BIGINT) END AS pageviews,
       CASE WHEN regexp_full_match(f[4], '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS BIGINT) END AS bytes
FROM (SELECT DISTINCT file_name, line_no, value, string_split(value, ' ') AS f
      FROM pagecount_lines)
"""

REJECT_REASON_SQL = """
CASE WHEN year IS NULL THEN 'no_stamp'
     WHEN len(f) < 4 THEN 'too_few_fields'
     WHEN pageviews IS NULL THEN 'bad_pageviews'
     WHEN bytes IS NULL THEN 'bad_bytes' END
"""

#: The ASCII title cleaning of the leaderboards.
CLEAN_ASCII_SQL = r"""
trim(replace(lower(regexp_replace(replace(replace(
  url_decode(regexp_replace(replace({col}, '+', ' '), '%[89A-Fa-f][0-9A-Fa-f]', '?', 'g')),
  '_', ' '), '  ', ' '), '[^A-Za-z0-9]', ' ', 'g')), '  ', ' '))
"""

#: Accepted lines with the cleaned title: the input of every rollup.
ACCEPTED_LINES_SQL = f"""
SELECT file_name, line_no, projectcode, raw_pagename,
       {CLEAN_ASCII_SQL.format(col='raw_pagename')} AS pagename,
       pageviews, bytes, year, month, day, hour
FROM ({CLASSIFIED_LINES_SQL})
WHERE ({REJECT_REASON_SQL}) IS NULL
"""

PARSE_LINES_SQL = f"""
SELECT file_name, line_no, projectcode, raw_pagename AS pagename, pageviews, bytes
FROM ({CLASSIFIED_LINES_SQL})
WHERE len(f) >= 4 AND pageviews IS NOT NULL AND bytes IS NOT NULL
"""

QUARANTINE_LINES_SQL = f"""
SELECT file_name, line_no, value, ({REJECT_REASON_SQL}) AS reason
FROM ({CLASSIFIED_LINES_SQL})
WHERE ({REJECT_REASON_SQL}) IS NOT NULL
"""

DEDUPE_LINES_SQL = """
SELECT DISTINCT file_name, file_modified, line_no, value FROM pagecount_lines
"""

PERIODS_FROM_FILE_NAME_SQL = r"""
SELECT file_name,
       NULLIF(regexp_extract(file_name, '(\d{4})(\d{2})(\d{2})-(\d{2})\d{4}', 1), '') AS year,
       NULLIF(regexp_extract(file_name, '(\d{4})(\d{2})(\d{2})-(\d{2})\d{4}', 2), '') AS month,
       NULLIF(regexp_extract(file_name, '(\d{4})(\d{2})(\d{2})-(\d{2})\d{4}', 3), '') AS day,
       NULLIF(regexp_extract(file_name, '(\d{4})(\d{2})(\d{2})-(\d{2})\d{4}', 4), '') AS hour
FROM (SELECT DISTINCT file_name FROM pagecount_lines)
"""

CLEAN_TITLES_SQL = f"""
SELECT DISTINCT pagename AS raw_pagename, {CLEAN_ASCII_SQL.format(col='pagename')} AS pagename
FROM ({PARSE_LINES_SQL})
"""

PERIOD_START_SQL = f"""
SELECT year, month, day, hour,
       make_timestamp(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT), CAST(hour AS INT), 0, 0) AS hour_start,
       make_timestamp(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT), 0, 0, 0) AS day_start,
       make_timestamp(CAST(year AS INT), CAST(month AS INT), 1, 0, 0, 0) AS month_start,
       make_timestamp(CAST(year AS INT), 1, 1, 0, 0, 0) AS year_start
FROM (SELECT DISTINCT year, month, day, hour FROM ({PERIODS_FROM_FILE_NAME_SQL}) WHERE year IS NOT NULL)
"""

TOKENIZE_TITLES_SQL = f"""
SELECT pagename, list_filter(regexp_split_to_array(pagename, '\\s+'), lambda w: length(w) > 1) AS words
FROM (SELECT DISTINCT pagename FROM ({CLEAN_TITLES_SQL}))
"""
