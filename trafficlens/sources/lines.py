"""Snapshot lines: scanning files, de-duplicating, parsing and quarantining.

A snapshot line is ``projectcode pagename pageviews bytes`` separated by single
spaces.  Lines arrive either as files in a folder (:func:`scan_logs`) or as a
table of lines that already carries ``file_name``, ``file_modified`` and
``line_no`` (the ``pagecount_lines`` table, where a chunk read twice shows up
as exact repeated rows).

Parsing is pure column expressions (``split``/``get``/``try_cast``), so it
stays inside whole-stage code generation and prunes to the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.periods import PERIOD_COLUMNS, with_periods
from trafficlens.functions.titles import clean_title

#: A count field: a base-10 integer, optionally signed, with surrounding white
#: space (a trailing carriage return included) allowed.  Range is checked by
#: the cast to bigint.
INTEGER_FIELD = r"^\s*[+-]?[0-9]+\s*$"

#: Rejection reasons, in the order they are tested.
REASONS = ("no_stamp", "too_few_fields", "bad_pageviews", "bad_bytes")

ON_MALFORMED = ("fail", "drop")


def scan_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file in ``folder``, plain or gzip, with its file name.

    Columns ``file_name`` (base name, no directory) and ``value`` (the line
    without its terminator; ``\\n``, ``\\r\\n`` and a lone ``\\r`` each end a
    line).  Nothing is parsed, dropped or decoded.  Gzip files cannot be split,
    so each is one task; a folder of hourly files still gives one task per hour.
    """
    return (spark.read.text(folder)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line, dropping chunks delivered twice.

    ``lines`` has ``file_name`` and ``line_no``, which copies of a line share
    along with every other column, so whole rows are compared.  Copies collapse
    in hash aggregates before the shuffle, and filters on the line move below it.
    """
    return lines.distinct()


def _count_field(fields: Column, index: int) -> Column:
    raw = F.get(fields, index)
    return F.when(raw.rlike(INTEGER_FIELD), raw.try_cast("bigint"))


def parse_fields(lines: DataFrame, col: str = "value") -> DataFrame:
    """Add ``projectcode, pagename, pageviews, bytes`` and ``n_fields``.

    The line is split at every single space.  ``pagename`` is kept raw (not
    decoded); fields after the fourth are ignored.  Counts that are not
    integers come out null.
    """
    with_fields = lines.withColumn("_fields", F.split(F.col(col), " ", -1))
    fields = F.col("_fields")
    return with_fields.withColumns({
        "n_fields": F.size(fields),
        "projectcode": F.get(fields, 0),
        "pagename": F.get(fields, 1),
        "pageviews": _count_field(fields, 2),
        "bytes": _count_field(fields, 3),
    }).drop("_fields")


def reject_reason(check_stamp: bool = True) -> Column:
    """The first reason a parsed line is rejected, or null when it is accepted."""
    reason = F.when(F.col("n_fields") < 4, F.lit("too_few_fields")) \
        .when(F.col("pageviews").isNull(), F.lit("bad_pageviews")) \
        .when(F.col("bytes").isNull(), F.lit("bad_bytes"))
    if check_stamp:
        reason = F.when(F.col("year").isNull(), F.lit("no_stamp")).otherwise(reason)
    return reason


def classify_lines(lines: DataFrame, col: str = "value", file_col: str = "file_name") -> DataFrame:
    """Parse lines and add periods from the file name and a ``reason`` column."""
    parsed = with_periods(parse_fields(lines, col), file_col)
    return parsed.withColumn("reason", reject_reason())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines as typed columns; the file name is not checked.

    Expects a table of lines (``file_name, line_no, value``); repeated rows
    count once.
    """
    parsed = parse_fields(distinct_lines(lines.select("file_name", "line_no", "value")))
    return (parsed.where(reject_reason(check_stamp=False).isNull())
            .select("file_name", "line_no", "projectcode", "pagename", "pageviews", "bytes"))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with the first reason that applies.

    Together with the accepted lines they are all distinct lines, without
    overlap.  Expects a table of lines (``file_name, line_no, value``).
    """
    classified = classify_lines(distinct_lines(lines.select("file_name", "line_no", "value")))
    return (classified.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "value", "reason"))


def _guard(classified: DataFrame, on_malformed: str) -> DataFrame:
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, not {on_malformed!r}")
    reason = F.col("reason")
    if on_malformed == "drop":
        return classified.where(reason.isNull())
    # Evaluated on every row inside the scan stage: the first bad line stops
    # the job with its file name and reason.
    message = F.concat(F.lit("malformed snapshot line ("), reason, F.lit(") in "),
                       F.coalesce(F.col("file_name"), F.lit("?")), F.lit(": "),
                       F.coalesce(F.col("value"), F.lit("")))
    return classified.where(F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message)))


def accepted_lines(lines: DataFrame, mode: str = "ascii", on_malformed: str = "fail",
                   keep: tuple = (), raw_title: bool = False) -> DataFrame:
    """Lines ready to roll up: cleaned title, project, counts and periods.

    ``lines`` has ``file_name`` and ``value`` (from :func:`scan_logs`, or a
    table already reduced with :func:`distinct_lines`).  ``mode`` picks the
    title cleaning (``None`` keeps titles raw); ``on_malformed='fail'`` (the
    default) stops the job on the first malformed line or unstamped file name,
    ``'drop'`` leaves them out.  Columns ``keep`` are carried through unchanged, and
    ``raw_title`` adds the title as written (``raw_pagename``).
    """
    classified = _guard(classify_lines(lines), on_malformed)
    title = F.col("pagename") if mode is None else clean_title(F.col("pagename"), mode)
    raw = [F.col("pagename").alias("raw_pagename")] if raw_title else []
    return classified.select(
        *keep, *raw, title.alias("pagename"),
        "projectcode", "pageviews", "bytes", *PERIOD_COLUMNS)


def table_lines(table: DataFrame, mode: str = "ascii", on_malformed: str = "fail",
                keep: tuple = (), raw_title: bool = False) -> DataFrame:
    """:func:`accepted_lines` for a table of lines, counting each line once."""
    cols = sorted({"file_name", "line_no", "value", *keep})
    return accepted_lines(distinct_lines(table.select(*cols)), mode, on_malformed, keep, raw_title)
