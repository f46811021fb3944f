"""Leaderboard CSV files: single file, header, blank titles, padding, BOM, no overwrite."""

from __future__ import annotations

import os
import tempfile

import pytest

from trafficlens.functions.periods import MONTH
from trafficlens.sources import csv
from trafficlens.sources.csv import read_csv_text, read_leaderboard, write_leaderboard

# Leaderboard rows made up for the test: a blank title, a real 'main page',
# quotes and commas, tied ranks, a null title and a byte count above 32 bits.
ROWS = [("", "ja", "2010", "01", 1302826394, 4948889, 1),
        ("main page", "en", "2010", "01", 3766023132, 827893, 2),
        ('say "hi", ok', "en", "2010", "01", 5, 7, 3),
        ("tie a", "de", "2009", "12", 10, 9, 1), ("tie b", "de", "2009", "12", 11, 9, 1),
        (None, "fr", "2009", "12", 1, 1, 2)]
SCHEMA = "pagename string, projectcode string, year string, month string, bytes bigint, pageviews bigint, month_rank int"


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_round_trip_single_file(spark):
    out = os.path.join(tempfile.mkdtemp(), "monthly")
    board = spark.createDataFrame(ROWS, SCHEMA)
    write_leaderboard(board, out, MONTH)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(out, files[0]), encoding="utf-8").read()
    assert text.splitlines()[0] == "pagename,projectcode,year,month,bytes,pageviews,month_rank"
    assert '"",ja,2010,01,1302826394,4948889,1' in text and '\\N,fr' in text
    assert '"say ""hi"", ok"' in text
    back = read_leaderboard(spark, out, MONTH)
    assert sorted(back.collect(), key=str) == sorted(board.collect(), key=str)
    assert read_csv_text(spark, out, board.columns).where("month = '01'").count() == 3
    with pytest.raises(Exception):
        write_leaderboard(board, out, MONTH)


def test_byte_order_mark_is_skipped(spark):
    out = os.path.join(tempfile.mkdtemp(), "plain")
    board = spark.createDataFrame(ROWS, SCHEMA)
    write_leaderboard(board, out, MONTH)
    name = [f for f in os.listdir(out) if f.endswith(".csv")][0]
    bom_dir = os.path.join(tempfile.mkdtemp(), "bom")
    os.makedirs(bom_dir)
    with open(os.path.join(out, name), "rb") as src, open(os.path.join(bom_dir, name), "wb") as dst:
        dst.write(b"\xef\xbb\xbf" + src.read())
    back = read_leaderboard(spark, bom_dir, MONTH)
    assert sorted(back.collect(), key=str) == sorted(board.collect(), key=str)


def test_tasks_share_the_sorting_and_encoding_of_a_single_file(spark, monkeypatch):
    parts = os.path.join(tempfile.mkdtemp(), "parts")
    monkeypatch.setattr(csv, "scratch_path", lambda *_: parts)
    out = os.path.join(tempfile.mkdtemp(), "monthly")
    pages = [(f"page {i:04d}", "en", "2010", "01", i, 5000 - i, i + 1) for i in range(2000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_leaderboard(spark.createDataFrame(pages[::-1], SCHEMA), out, MONTH)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([name for name in os.listdir(parts) if name.startswith("part-")]) > 1
    assert len(os.listdir(out)) == 1
    header = "pagename,projectcode,year,month,bytes,pageviews,month_rank\n"
    with open(os.path.join(out, os.listdir(out)[0]), encoding="utf-8") as file:
        assert file.read() == header + "".join(f'{",".join(map(str, page))}\n' for page in pages)
