"""Stored tables for one page or one search, and the released request log, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from trafficlens.operators.suggest import suggestions
from trafficlens.plans.lookups import page_histories, page_history, search_suggestions
from trafficlens.plans.release import daily_alias, without_addresses
from trafficlens.tables import ACCESS_LOG, read_table


def test_a_lookup_opens_no_other_file(spark, sf0001, tmp_path):
    path = tmp_path / "histories"
    expected = page_history(spark, sf0001, path=str(path)).collect()
    store = page_histories(str(path))
    other = store.read(spark).where("pagename != 'special find'").first()
    pages = {row.pagename for row in store.read(spark).select("pagename").distinct().collect()}
    holding = {Path(row[0].removeprefix("file:")).parent.name for row in store.read(spark, "special find", "en")
               .selectExpr("input_file_name()").distinct().collect()}
    assert expected and len(holding) == 1 and len(pages) > 100
    assert store.read(spark, other.pagename, other.projectcode).count() > 0
    assert store.read(spark, "no such page", "en").count() == 0
    for file in path.glob("bucket=*/*.parquet"):
        if file.parent.name not in holding:
            file.write_bytes(b"made unreadable for this test")
    assert sorted(store.read(spark, "special find", "en").collect()) == sorted(expected)


def test_suggestions_match_plain_python(spark):
    rng = random.Random(4)
    titles = ["", "!?", "Été_À_Paris", "ete", "A", "a-a", "A__A", "42", "Ω_mega"]
    titles += ["".join(rng.choices("aAbB_-.é", k=rng.randint(1, 9))) for _ in range(300)]
    pages = [(rng.choice(["en", "fr"]), i, title, rng.choice([0, 0, 1, 5, 9])) for i, title in enumerate(titles)]
    by_beginning = defaultdict(list)
    for project, page, title, views in pages:
        folded = " ".join("".join(c if c.isalnum() else " " for c in title.lower()).split())
        for n in range(1, len(folded) + 1):
            if folded[n - 1] != " ":
                by_beginning[project, folded[:n]].append((-views, page, title))
    expected = {(project, typed, rank, page, title, -views) for (project, typed), found in by_beginning.items()
                for rank, (views, page, title) in enumerate(sorted(found)[:10], 1)}
    table = spark.createDataFrame(pages, "projectcode string, page_id long, title string, pageviews long")
    rows = suggestions(table).select("projectcode", "typed", "suggestion_rank", "page_id", "title", "pageviews").collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_released_requests_hide_addresses_from_day_to_day(spark, sf0001):
    """The requests are made up, one URL each, so that every released row can be told."""
    rng = random.Random(3)
    rows = [(datetime(2010, 1, rng.randint(1, 3), 12), datetime(2010, 1, 5), "edge", f"10.0.0.{rng.randint(1, 9)}", "GET",
             f"http://x/{i}?q=secret", 200, None, rng.choice([None, "http://y/?q=words", "http://z/"]), "made up")
            for i in range(200)]
    log = spark.createDataFrame([*rows, *rows[:20]], ACCESS_LOG)
    first, second = ({row.url: row for row in without_addresses(log).collect()} for _ in range(2))
    assert len(first) == 200 == without_addresses(log).count()
    client = {}
    for i, row in enumerate(rows):
        shown = first[f"http://x/{i}"]
        assert client.setdefault((row[0].date(), row[3]), shown.client) == shown.client
        assert shown.client != second[shown.url].client and row[3] not in shown.client
        assert shown.referer == (row[8] and row[8].split("?")[0]) and shown.ts == row[0]
    assert len(set(client.values())) == len(client) == 27
    given = read_table(spark, sf0001, "access_log")
    assert without_addresses(given).count() == given.distinct().count()
    named = log.select(daily_alias(F.col("client_ip"), F.col("ts").cast("date"), b"Z" * 32))
    assert "ZZZ" not in named._jdf.queryExecution().toString()
