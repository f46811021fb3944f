"""Ranked search against scoring every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trafficlens.llm import search as engine
from trafficlens.llm.search import Queries, search
from trafficlens.operators.materialize import materialize

VOCABULARY = [f"word{i}" for i in range(300)] + ["The", "the", "früh", "a_b"]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, queries, top):
    """The best documents of each query by scoring all of them."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    total, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    spread = Counter(term for _, c in counts for term in c)
    asked: dict = {}
    for item_id, text in queries:
        asked.setdefault(item_id, set()).update(terms(text))
    result = []
    for item_id, wanted in asked.items():
        scores = []
        for doc_id, c in counts:
            size = 10 + 90 * sum(c.values()) * total // max(length, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * spread[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 8 * size)) for t in wanted if c[t]), doc_id))
        best = sorted((score, -1 if doc_id is None else doc_id) for score, doc_id in scores if score < 0)[:top]
        result += [(item_id, rank, None if doc_id < 0 else doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(result, key=repr)


def test_ranking_matches_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(engine, "TERMS_PER_BLOCK", 100)                     # several blocks of queries
    rng = random.Random(2)
    often = [1 / (i + 1) for i in range(len(VOCABULARY))]
    docs = [(i, " ".join(rng.choices(VOCABULARY, often, k=rng.randint(1, 80))), 0) for i in range(700)]
    docs += [(1000 - i, docs[3][1], 0) for i in range(40)]                   # ties
    docs += [(2000, None, 0), (2001, "", 0), (2002, "the " * 50_000, 0), (None, docs[9][1], 0), (4, docs[4][1], 0)]
    queries = [(i, " ".join(rng.choices(VOCABULARY, k=rng.randint(1, 12)))) for i in range(40)]
    queries += [(50, docs[3][1]), (51, None), (52, "unknown"), (None, "the word5"), (1, queries[1][1]), (2, "word7")]
    found = search(spark.createDataFrame(docs, "doc_id long, text string, score long").repartition(5),
                   spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == plain(docs, queries, 10)


def test_blocks_that_cannot_reach_the_best_are_skipped(monkeypatch):
    rng = np.random.default_rng(4)
    table = np.where(rng.random((4000, 20)) < 0.1, rng.integers(1, 1000, (4000, 20)), 0).astype(np.float32)
    table[:2000, 0], table[2000:, 0] = 1, 900                                # two kinds of documents share a term
    pairs = pa.StructArray.from_arrays([pa.array([7, 7]), pa.array([0, 1]), pa.array([50, 1])], ["item_id", "term", "weight"])
    queries, read = Queries(pairs, 10), []
    queries.terms = np.arange(20, dtype=np.uint64)
    monkeypatch.setattr(np, "ix_", lambda docs, columns, own=np.ix_: read.append(len(docs)) or own(docs, columns))
    queries.search(table, np.arange(4000))
    exact = table[:, [0, 1]].astype(float) @ [50, 1]
    assert queries.best[0][1].tolist() == np.lexsort((np.arange(4000), -exact))[:10].tolist()
    assert 10 <= sum(read) < 2500


def test_empty_tables(spark):
    docs, queries = (spark.createDataFrame([(1, "a b c")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert search(docs.filter("false"), queries).collect() == []
    assert search(docs, queries.filter("false")).collect() == []
    assert [row.doc_id for row in search(docs, queries).collect()] == [1]


def test_files_of_the_index_hold_few_segments(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(engine, "materialize", lambda *args: stored.append(materialize(*args)) or stored[-1])
    # One document at a time makes each a segment of its own.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        docs = spark.createDataFrame([(i, f"word{i} rare") for i in range(40)], "doc_id long, text string").coalesce(1)
        search(docs, spark.createDataFrame([("a", "rare")], "item_id string, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    index = next(table for table in stored if "entries" in table.columns)
    files = index.groupBy(F.input_file_name()).count().collect()
    assert sum(row["count"] for row in files) == 40 and max(row["count"] for row in files) <= 8
