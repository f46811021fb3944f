"""Passages shared with a benchmark against plain comparison of all windows, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from trafficlens.llm.decontamination import find_leaks

WORDS = "stone River light früh 7 of the the-end carries _ winter".split()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, length):
    """Spans and items per document by comparing every window with every other."""
    result = []
    for doc_id, text, *_ in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            asked = words(item)
            size = min(length, len(asked))
            runs = {tuple(asked[i:i + size]) for i in range(len(asked) - size + 1)} if asked else set()
            starts = [i for i in range(len(own) - size + 1) if tuple(own[i:i + size]) in runs]
            hit |= {i + k for i in starts for k in range(size)}
            found |= {str(item_id)} if starts and item_id is not None else set()
        result.append((doc_id, len(own), sorted(hit), sorted(found)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("length", [4, 10])
def test_spans_and_items_match_plain_comparison(spark, length):
    rng = random.Random(length)
    items = [(i, " ".join(rng.choices(WORDS, k=rng.randint(3, 40)))) for i in range(30)]
    items += [(None, "light light light light"), (30, None), (31, "..."), (3, items[3][1]), (32, "Winter 7")]
    docs = [(i, " ".join(rng.choices(WORDS, k=rng.randint(1, 60))), "clash") for i in range(60)]
    docs += [(60 + i, f"before, {text} after {text}", "clash") for i, (_, text) in enumerate(items[:9])]
    docs += [(80, None, ""), (81, "", ""), (82, "light " * 30_000, ""), (5, docs[5][1], ""), (None, items[2][1], "")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item_ids string").repartition(4),
                       spark.createDataFrame(items, "item_id long, text string"), length, min(5, length - 1))
    rows = [(row.doc_id, row.n_words, [i for span in row.spans for i in range(span.begin, span.end)], row.item_ids)
            for row in found.collect()]
    assert sorted(rows, key=repr) == plain(docs, items, length)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b c")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert find_leaks(docs.filter("false"), items).collect() == []
    assert [row.spans for row in find_leaks(docs, items.filter("false")).collect()] == [[]]
    assert [row.item_ids for row in find_leaks(docs, items).collect()] == [["1"]]
