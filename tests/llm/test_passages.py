"""Which windows the sketch lets through, and that no repeat is lost, on made-up words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from trafficlens.llm.hashing import word_hashes
from trafficlens.llm.passages import SKETCH_ROWS, add_up, anchors, count_anchors, cut_repeats, likely_repeated, window_hashes


def through(texts: list[str], length: int, bits: int, folder: str) -> tuple[int, set[tuple[int, int]]]:
    """How many windows there are, and those that the sketch lets through."""
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(len(texts))), "text": texts})
    list(add_up(count_anchors([batch], length, bits), folder, bits))
    rows = [row for found in likely_repeated([batch], length, bits, folder) for row in found.to_pylist()]
    return len(window_hashes(*word_hashes(batch["text"]), length)[0]), {(row["doc_id"], row["start"]) for row in rows}


def test_few_unique_windows_pass_a_full_sketch(tmp_path):
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(0, 5000, 2000))) for _ in range(200)]
    # As full as 2**32 counters are with the anchors of 100 GB of text: 1.2 billion.
    bits = 17
    count = len(np.unique(anchors(*word_hashes(pa.array(texts)), 35)[1]))
    assert 0.2 < count / 2 ** bits < 0.3 and SKETCH_ROWS == 2
    windows, found = through(texts, 35, bits, str(tmp_path))
    assert len(found) < 0.1 * windows


@pytest.mark.parametrize("length", [3, 8, 9, 35])
def test_every_repeated_window_passes(tmp_path, length):
    rng = np.random.default_rng(length)

    def words(count: int, kinds: int) -> str:
        return " ".join(map(str, rng.integers(0, kinds, count)))

    shared = words(60, 4000)
    texts = [words(300, 4000), words(80, 4000) + " " + shared, shared + " " + words(50, 4000), "a b c " * 40, "x " * 90,
             words(400, 2), "", "short one", words(30, 4000) + " " + shared[5:]]
    seen: dict = {}
    for doc, text in enumerate(texts):
        own = text.split()
        for start in range(len(own) - length + 1):
            seen.setdefault(tuple(own[start:start + length]), []).append((doc, start))
    repeated = {place for places in seen.values() if len(places) > 1 for place in places}
    _, found = through(texts, length, 20, str(tmp_path))
    assert repeated <= found and len(repeated) > 100


def test_texts_without_an_id_or_with_a_shared_one_are_told_apart(spark):
    """Made-up texts: a passage stands in three of five; the others, longer and shorter, must stay as they are."""
    def text(start: int, count: int) -> str:
        return " ".join(f"w{i}" for i in range(start, start + count))

    passage = text(0, 40)
    rows = [(7, f"{text(100, 50)} {passage}", text(100, 50) + " "), (7, text(200, 20), text(200, 20)), (7, text(300, 99), text(300, 99)),
            (None, f"{passage}\n{text(400, 9)}", "\n" + text(400, 9)), (None, text(500, 60), text(500, 60)), (None, None, None),
            (8, passage, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts string")
    found = [(row.doc_id, row.text, row.cut.kept_text) for row in cut_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted(rows, key=str)
    alone = docs.filter("doc_id = 8 or text like '%w400%'")                  # a single row without an id
    assert {row.doc_id: row.cut.n_removed for row in cut_repeats(alone).collect()} == {8: 40, None: 40}
