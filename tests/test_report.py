"""The batch job end to end on a small folder of snapshot files (made up for the test)."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

import pytest

from trafficlens.cli import main as cli_main

FILES = {
    "pagecounts-20091231-230000.gz": ["en Main_Page 50 500", "en Foo 7 70", "de Hauptseite 9 90",
                                      "ja %E3%83%A1 40 400"],
    "pagecounts-20100101-000000.gz": ["en Main_Page 30 300", "en foo 7 71", "en Bar_days 8 80"],
    "pagecounts-20100101-010000": ["en Main_Page 20 200", "en Bar_days 2 20"],
}


def _folder(extra: dict | None = None) -> str:
    folder = os.path.join(tempfile.mkdtemp(), "snapshots")
    os.makedirs(folder)
    for name, lines in {**FILES, **(extra or {})}.items():
        opener = gzip.open if name.endswith(".gz") else open
        with opener(os.path.join(folder, name), "wt", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
    return folder


def test_command_line_query(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(), "q")
    cli_main(["query", "top_pages_year", "--tables", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_command_line_report(spark):
    dest = os.path.join(tempfile.mkdtemp(), "out")
    cli_main(["report", "--src", _folder({"notes.txt": ["not a snapshot"]}), "--dest", dest, "--drop-malformed"])
    assert sorted(os.listdir(dest)) == ["daily", "hourly", "monthly", "yearly"]
