"""Parsing snapshot lines, stamps in file names, quarantine reasons."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from trafficlens.functions.periods import with_periods
from trafficlens.sources.lines import (accepted_lines, classify_lines, parse_fields, parse_lines,
                                       quarantine_lines)

# Eight sample lines in the snapshot format; the titles mix plain, escaped
# ASCII and escaped UTF-8 spellings.
SAMPLE = ["ace Beubiri 10 12744", "ace Bhutan 20 31284", "ace Bireu%c3%abn 30 20356",
          "ace Bireuen 40 20347", "ace Bishkek 50 14665", "ace John_Person%27s_first_100_days 60 14576",
          "ace Bolivia 70 32058", "ace Bosnia_H%c3%a8rz%c3%a8govina 80 38777"]


def lines_df(spark, values, file_name="pagecounts-20090430-230000.gz"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_sample_lines_parse(spark):
    df = parse_fields(lines_df(spark, SAMPLE))
    assert df.count() == 8
    assert df.where(F.col("pagename") == "Bolivia").select("bytes").first()[0] == 32058


def test_sample_titles_clean_to_their_keys(spark):
    df = accepted_lines(lines_df(spark, SAMPLE))
    assert df.where(F.col("pageviews") == 60).select("pagename").first()[0] == "john person s first 100 days"
    cleaned = {r[0] for r in df.select("pagename").collect()}
    assert {"bireu n", "bosnia h rz govina", "beubiri"} <= cleaned


@pytest.mark.parametrize("value,expected", [
    ("en A 3 3978688348", ("en", "A", 3, 3978688348)),
    ('en "Q 2 20', ("en", '"Q', 2, 20)),
    ("en D 5 6 7", ("en", "D", 5, 6)),
    ("en  8 9", ("en", "", 8, 9)),
    ("en E 4 5\r", ("en", "E", 4, 5)),
    ("en F +7 -1", ("en", "F", 7, -1)),
])
def test_well_formed_variants(spark, value, expected):
    row = parse_lines(lines_df(spark, [value])).first()
    assert (row.projectcode, row.pagename, row.pageviews, row.bytes) == expected


@pytest.mark.parametrize("value,reason", [
    ("en B x 3", "bad_pageviews"), ("en C 4", "too_few_fields"), ("", "too_few_fields"),
    ("en G 3.0 4", "bad_pageviews"), ("en H 3 -", "bad_bytes"), ("en I 3 99999999999999999999", "bad_bytes"),
])
def test_malformed_lines_are_quarantined_with_reason(spark, value, reason):
    rejected = quarantine_lines(lines_df(spark, [value])).collect()
    assert [(r.value, r.reason) for r in rejected] == [(value, reason)]
    assert parse_lines(lines_df(spark, [value])).count() == 0


def test_unstamped_file_is_quarantined_first(spark):
    rejected = quarantine_lines(lines_df(spark, ["en C 4", "en A 1 1"], "md5sums.txt")).collect()
    assert sorted(r.reason for r in rejected) == ["no_stamp", "no_stamp"]


def test_fail_mode_stops_on_first_bad_line(spark):
    with pytest.raises(Exception, match="malformed snapshot line"):
        accepted_lines(lines_df(spark, ["en A 1 1", "en B x 3"]), on_malformed="fail").collect()


def test_repeated_rows_count_once_and_distinct_lines_stay(spark):
    rows = [("pagecounts-20090430-230000.gz", 1, "en A 1 1")] * 3 + [("pagecounts-20090430-230000.gz", 2, "en A 1 1")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    assert parse_lines(df).count() == 2


@pytest.mark.parametrize("name,periods", [
    ("pagecounts-20091231-000001.gz", ("2009", "12", "31", "00")),
    ("pagecounts-20090430-230000", ("2009", "04", "30", "23")),
    ("pagecounts-20100113-040000.txt", ("2010", "01", "13", "04")),
    ("md5sums.txt", (None, None, None, None)),
])
def test_periods_from_file_names(spark, name, periods):
    df = spark.createDataFrame([(name,)], "file_name string")
    row = with_periods(df).first()
    assert (row.year, row.month, row.day, row.hour) == periods


def test_classification_partitions_all_lines(spark):
    values = SAMPLE + ["en B x 3", "en C 4", ""]
    classified = classify_lines(lines_df(spark, values))
    assert classified.count() == len(values)
    assert classified.where(F.col("reason").isNull()).count() == len(SAMPLE)


def _parse_by_rules(value: str):
    """The parsing rules written out: four single-space fields, integer counts in 64 bits."""
    fields = value.split(" ")
    if len(fields) < 4:
        return "too_few_fields", None

    def count(text):
        core = text.strip(" \t\n\r\x0b\x0c")
        if not re.fullmatch(r"[+-]?[0-9]+", core):
            return None
        number = int(core)
        return number if -(2 ** 63) <= number < 2 ** 63 else None

    views, size = count(fields[2]), count(fields[3])
    if views is None:
        return "bad_pageviews", None
    if size is None:
        return "bad_bytes", None
    return None, (fields[0], fields[1], views, size)


def test_parser_matches_written_rules_on_random_lines(spark):
    rnd = random.Random(5)
    parts = ["en", "de.d", "", "Foo", "a%20b", '"q', "7", "+7", "-7", "007", "3.0", "x", "-", "\t5", "5\r",
             " ", "99999999999999999999", "9223372036854775807", "9223372036854775808", "1e3", "٣"]
    values = [" ".join(rnd.choice(parts) for _ in range(rnd.randint(0, 6))) for _ in range(3000)]
    df = lines_df(spark, values)
    got = {r.line_no: r for r in classify_lines(df).collect()}
    for i, value in enumerate(values, start=1):
        reason, parsed = _parse_by_rules(value)
        row = got[i]
        assert row.reason == reason, (value, row.reason, reason)
        if parsed is not None:
            assert (row.projectcode, row.pagename, row.pageviews, row.bytes) == parsed, value
