"""The document operators against plain Python, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trafficlens.llm import language_model, mixing, packing, quality_model, quality_rules, set_hash, warc
from trafficlens.llm.batches import pack
from trafficlens.llm.components import components
from trafficlens.llm.near_copies import near_copies, near_pairs
from trafficlens.llm.passages import cut_repeats, document_passages

WORDS = "the a of and river stone light carries winter under Bridge früh año 123 $$$ | end.".split()


def made_up(count: int, seed: int = 5) -> list[tuple[int, str | None, str | None, str]]:
    """Invented documents: doc_id, text, source and a column whose name clashes with results."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(count)]
    shared = " ".join(rng.choices(WORDS, k=45))
    texts[3] = texts[4] = texts[5] + "\n" + shared
    texts[6] = shared + " " + texts[7]
    texts[8:12] = ["", None, " \t\n", "x" * 50_000]
    return [(i * 3, text, [None, "a", "b", "c"][i % 4], "size") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(80), "doc_id long, text string, source string, score string").repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, score string")


def words(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


def test_quality_rules_count_like_plain_python(docs, empty):
    texts = {i: text or "" for i, text, *_ in made_up(80)}
    rows = quality_rules.apply_rules(docs).collect()
    assert len(rows) == 80 and not quality_rules.apply_rules(empty).collect()
    for row in rows:
        found = words(texts[row.doc_id])
        windows = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        repeated = {i + k for i in range(len(found) - 7) if windows[tuple(found[i:i + 8])] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert row.n_symbols == sum(texts[row.doc_id].count(c) for c in "#*$%&|<>")


def test_classifier_learns_a_held_out_difference(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(w + "###" * (i % 2) for w in rng.choices(WORDS[:9], k=40)), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    labels = docs.filter("doc_id < 400").select("doc_id", (1 - F.col("bad")).alias("quality"))
    scored = quality_model.score_quality(docs, labels).join(docs, "doc_id").filter("doc_id >= 400").collect()
    assert all((row.score >= 0.5) == (row.bad == 0) for row in scored)
    unlabelled = quality_model.score_quality(docs, labels.filter("false"))
    assert {row.score for row in unlabelled.collect()} == {0.5}


def test_mix_meets_targets_within_a_block_and_repeats_itself(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(2)).collect()) and len(rows) == 80
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    for source in (None, "a", "b", "c"):
        own = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) <= mixing.BLOCK_WORDS
        assert own[0].target <= 2 * own[0].source_size
    assert not mixing.mix_sources(empty).collect()


def test_blocks_go_to_the_highest_quotients(spark):
    claims = {"a": 530.0, "b": 240.0, "c": 230.0, "d": 3.0}
    given = Counter()
    for _ in range(41):
        given[max(claims, key=lambda c: (claims[c] / (2 * given[c] + 1)))] += 1
    frame = spark.createDataFrame(list(claims.items()), "who string, claim double")
    assert {r.who: r.quota for r in mixing.apportion(frame, [], "claim", F.lit(41)).collect()} == {
        who: given[who] for who in claims}


def test_near_copies_are_the_components_of_close_fingerprints(spark, docs, empty):
    rng = random.Random(2)
    base = [rng.getrandbits(63) for _ in range(60)]
    values = sorted({0, -1, *base, *(b ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for b in base),
                     *(b ^ (7 << rng.randrange(60)) for b in base), *(b ^ (15 << rng.randrange(59)) for b in base)})
    near = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    found = near_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert {tuple(row) for row in found.collect()} == near
    groups = {row.doc_id: row.component_id for row in near_copies(docs).collect()}
    assert groups[12] == groups[9] == 9 and groups[24] == groups[27] == groups[30] == 24 and len(groups) == 80
    assert not near_copies(empty).collect()


def test_repeated_passages_go_and_nothing_else(docs, empty):
    texts = {i: words(text) for i, text, *_ in made_up(80)}
    windows = Counter(tuple(w[i:i + 35]) for w in texts.values() for i in range(len(w) - 34))
    rows = cut_repeats(docs).collect()
    assert len(rows) == 80 and sum(row.cut.n_removed for row in rows) > 0
    for row in rows:
        own = texts[row.doc_id]
        gone = {i + k for i in range(len(own) - 34) if windows[tuple(own[i:i + 35])] > 1 for k in range(35)}
        assert words(row.cut.kept_text) == [w for i, w in enumerate(own) if i not in gone]
        assert row.cut.n_removed == len(gone) and (gone or row.cut.kept_text == row.text)
    assert not cut_repeats(empty).collect()


def test_cutting_passages_leaves_line_breaks_alone(spark, tmp_path):
    passage = "\n".join(f"line {i}" for i in range(20))
    texts = ["A clean text.\n\n  Its second\tparagraph.\n", f"Before:\n\n{passage}\n\nafter,\nand on.", f"{passage} End.", None]
    docs = spark.createDataFrame([(i, text, len(text or "")) for i, text in enumerate(texts)],
                                 "doc_id long, text string, n_chars long")
    kept = [texts[0], "Before:\n\n\n\nafter,\nand on.", " End.", None]
    rows = corpus_pipeline.cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(row) for row in rows] == [(i, text, len(text or "")) for i, text in enumerate(kept)]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digests = {row.doc_id: row.kept_sha256 for row in document_passages(spark, str(tmp_path)).collect()}
    assert digests == {i: hashlib.sha256(" ".join(words(text)).encode()).hexdigest() for i, text in enumerate(kept)}


def test_mixed_documents_keep_columns_of_any_name(spark, docs):
    named = docs.filter("text is not null").withColumnsRenamed({"score": "_copies"})
    rows = corpus_pipeline.mix_to_weights(spark, named, "").collect()
    texts = {i: text for i, text, *_ in made_up(80)}
    assert rows and all((row._copies, row.text) == ("size", texts[row.doc_id]) for row in rows)
    assert max(Counter(row.doc_id for row in rows).values()) <= 2


def test_stages_keep_texts_without_an_id_and_texts_that_share_one(spark, tmp_path):
    rng = random.Random(8)                               # made-up texts, far from being copies of each other
    texts = [" ".join(f"w{rng.randrange(9000)}" for _ in range(60)) for _ in range(6)]
    rows = [(None, texts[0], "a"), (None, texts[1], "a"), (7, texts[2], "a"), (7, texts[3], "a"), (7, texts[3], "a"),
            (8, texts[4], "a"), (9, texts[4].upper(), "a"), (10, None, "a")]
    odd = spark.createDataFrame(rows, "doc_id long, text string, document string")
    spark.createDataFrame([(8, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert Counter(map(tuple, corpus_pipeline.keep_good_texts(spark, odd, str(tmp_path)).collect())) == Counter(rows)
    once = corpus_pipeline.keep_one_of_near_copies(spark, odd, "").collect()
    assert Counter(map(tuple, once)) == Counter(dict.fromkeys(rows, 1)) - Counter([rows[6]])
    mixed = corpus_pipeline.mix_to_weights(spark, odd.withColumnRenamed("document", "source"), "").collect()
    assert {(row.doc_id, row.text) for row in mixed} == {(i, text) for i, text, _ in rows if text}


def test_components_of_a_star_and_a_chain(spark):
    """One node with very many neighbours, and a chain, whose ends are far from each other."""
    links = [(5, i) for i in range(100, 900)] + [(i, i + 1) for i in range(1000, 1060)] + [(3, 899)]
    found = {row.node: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {3: 3, 5: 3} | dict.fromkeys(range(100, 900), 3) | dict.fromkeys(range(1000, 1061), 1000)


def test_language_model_is_a_distribution_and_prefers_known_order(spark, docs, empty):
    model = language_model.train(docs)
    rows = language_model.score_texts(docs, model).collect()
    assert len(rows) == 80 and all(math.isfinite(row.score) and row.score < 0 for row in rows)
    assert sum(row.n_tokens for row in rows) == model.total
    known = made_up(80)[20][1]
    probe = spark.createDataFrame([(1, known), (2, " ".join(reversed(words(known))))], "doc_id long, text string")
    scores = {row.doc_id: row.score for row in language_model.score_texts(probe, model).collect()}
    assert scores[1] > scores[2]
    # Every possible next word of an empty history: the probabilities of all known words and a new one sum to 1.
    vocabulary = sorted({w.lower() for _, text, *_ in made_up(80) for w in words(text)})
    ones = spark.createDataFrame(list(enumerate([*vocabulary, "neverseen"])), "doc_id long, text string")
    lookup = language_model.score_texts(ones, model).filter("n_known = n_tokens").count()
    assert lookup == len(vocabulary)
    assert language_model.score_texts(docs, language_model.train(empty)).count() == 80


def kneser_ney(texts: list[list[str]], probe: list[str]) -> float:
    """The log10 probability of a text by a plain bigram model; None stands for both ends."""
    pairs = Counter(pair for text in texts for pair in zip([None, *text], [*text, None]))
    tokens = Counter(token for text in texts for token in [*text, None])
    before = Counter(token for _, token in pairs)
    times, follower_times = (language_model.discounts(Counter(c.values())) for c in (pairs, before))

    def off(count, taken):
        return taken[min(count, 3) - 1] if count else 0

    new = sum(off(n, follower_times) for n in before.values()) / len(pairs) / (len(tokens) + 1)
    total = 0.0
    for first, second in zip([None, *probe], [*probe, None]):
        follows = (before[second] - off(before[second], follower_times)) / len(pairs) + new
        rest = sum(off(n, times) for (a, _), n in pairs.items() if a == first) / tokens[first] if tokens[first] else 1
        seen = (pairs[first, second] - off(pairs[first, second], times)) / tokens[first] if tokens[first] else 0
        total += math.log10(seen + rest * follows)
    return total


def test_language_model_matches_plain_kneser_ney(spark, docs):
    model = language_model.train(docs)
    texts = [[w.lower() if w.isascii() else w for w in words(text)] for _, text, *_ in made_up(80)]
    probes = [(1000, "the river carries"), (1001, "unknown the stone unknown"), (1002, "")]
    scored = language_model.score_texts(docs.select("doc_id", "text").union(
        spark.createDataFrame(probes, "doc_id long, text string")), model).collect()
    plain = {i: [w.lower() if w.isascii() else w for w in words(text)] for i, text, *_ in [*made_up(80), *probes]}
    assert len(scored) == 83
    for row in scored:
        assert row.score == pytest.approx(kneser_ney(texts, plain[row.doc_id]), rel=1e-5)


def test_words_with_equal_half_keys_share_their_pair_counts(spark):
    names = np.array([f"w{i}" for i in range(400_000)])
    halves = language_model.word_hashes(pa.array(names), lower=True)[0] >> language_model.HALF
    order = np.argsort(halves, kind="stable")
    at = np.flatnonzero(np.diff(halves[order]) == 0)[0]
    often, rare = names[order[at]], names[order[at + 1]]
    texts = [f"{often} stone"] * 30 + [f"a {often}"] * 9 + [f"{rare} river"]
    model = language_model.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    # The probabilities of a text of one word and of each longer one with a known second word stay below 1 in sum.
    probes = [f"{first} {second}".strip() for first in ("", often, rare, "a") for second in ("", often, rare, "a", "stone", "river")]
    frame = spark.createDataFrame(list(enumerate(dict.fromkeys(probes))), "doc_id long, text string")
    assert sum(10 ** row.score for row in language_model.score_texts(frame, model).collect()) < 1


def test_language_model_counts_past_32_bits(tmp_path):
    # Made-up counts, as two tasks would hand them on for one token and one pair of a very large corpus.
    key, count = np.array([7], np.uint64), np.array([3_000_000_000], np.uint32)
    counted = [pa.RecordBatch.from_pydict({"cell": pa.array([cell], pa.int32()), "keys": [pack(key)],
                                           "counts": [count.tobytes()]}) for cell in (-1, 0, -1, 0)]
    rows = [row for batch in language_model.add_counts(counted, str(tmp_path)) for row in batch.to_pylist()]
    assert [row["a"] for row in rows if row["kind"] == 0] == [6_000_000_000]
    known = pa.RecordBatch.from_pydict({"keys": [7], "counts": [6_000_000_000], "left_over": [0.5], "follows": [0.5],
                                            "share": [1.0]})
    assert len(list(language_model.store_tokens([known], str(tmp_path), 0))) == 1
    lookup = language_model.Lookup(language_model.Model(str(tmp_path), 0, 6_000_000_000, 1, 0.1, (0.5, 1.0, 1.5)))
    assert lookup.find(key, "pairs", language_model.PAIR_ARRAYS)[0].tolist() == [6_000_000_000]
    assert lookup.find(key, "tokens", language_model.TOKEN_ARRAYS)[1].tolist() == [6_000_000_000]


def test_archive_round_trip_with_revisits_and_rolled_files(spark, tmp_path):
    page = "<p>" + "é" * 200
    pages = [(5, "http://a.example/1", page), (2, None, page), (9, "http://a b", page), (3, "u", None), (4, "u", ""),
             (6, "u", "short"), (7, "u", "short"), (8, "u", "y" * 5000 + "\r\n\r\nWARC/1.1\r\n")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folders = [str(tmp_path / name) for name in "ab"]
    for folder, parts in zip(folders, (1, 4), strict=True):
        warc.write_warc(frame.repartition(parts), folder, file_bytes=300)
    files = [{p.name: p.read_bytes() for p in (tmp_path / name).glob("*.warc.gz")} for name in "ab"]
    assert files[0] == files[1] and len(files[0]) > 1
    rows = {row.page_id: row for row in warc.read_warc(spark, folders[0]).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        revisit = page_id in (5, 9)
        assert rows[page_id].refers_to == (2 if revisit else None)
        assert rows[page_id].payload == (None if revisit else payload)
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (
            len(payload), hashlib.sha256(payload).hexdigest())


def test_archive_keeps_every_payload_of_a_page(spark, tmp_path):
    shared, own = "same " * 40, "own " * 40
    pages = [(5, "u", shared), (2, "u", shared), (5, "u", own), (5, "u", "third " * 40), (6, "u", "third " * 40)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    rows = warc.read_warc(spark, str(tmp_path / "archive")).collect()
    digests = {name: hashlib.sha256(text.encode()).hexdigest() for name, text in (("shared", shared), ("own", own), ("third", "third " * 40))}
    assert sorted((row.page_id, row.payload_digest, row.refers_to or 0) for row in rows) == sorted([
        (2, digests["shared"], 0), (5, digests["shared"], 2), (5, digests["own"], 0), (5, digests["third"], 0), (6, digests["third"], 5)])


def test_places_of_a_set_hash_do_not_depend_on_each_other(spark):
    rows = spark.range(4000).select(set_hash.set_hash(F.col("id").cast("string")).alias("places")).collect()
    low = np.array([row.places[:set_hash.PARAGRAPH_PLACES] for row in rows]) & 0xFF
    assert abs(np.corrcoef(low.T) - np.eye(set_hash.PARAGRAPH_PLACES)).max() < 0.1
    many = spark.createDataFrame([("again\n" * 40_000, "again\n" * 39_000)], "one string, other string")
    assert many.select(set_hash.likeness(set_hash.set_hash(F.col("one")), set_hash.set_hash(F.col("other")))).first()[0] > 0.99


def test_set_hash_ignores_order_and_takes_paragraphs_in_and_out(spark):
    row = spark.createDataFrame([("one two three\nfour five", "four five\none two three", "four five", "one two three")],
                                "text string, turned string, part string, rest string")
    whole, turned, part, rest = (set_hash.set_hash(F.col(c)) for c in row.columns)
    found = row.select(whole == turned, set_hash.with_paragraphs(rest, part) == whole,
                       set_hash.without_paragraphs(whole, part) == rest, whole == part,
                       set_hash.likeness(whole, turned), set_hash.likeness(whole, set_hash.set_hash(F.lit(None))))
    assert tuple(found.first()) == (True, True, True, False, 1.0, 0.0)


def test_packing_balances_shards_and_keeps_equal_texts_together(docs, empty):
    rows = packing.shard_documents(docs.filter("length(text) < 1000 or text is null"), 4).collect()
    sizes, shard_of = Counter(), {}
    for row in rows:
        sizes[row.shard] += row.size
        assert shard_of.setdefault(row.text_crc32, row.shard) == row.shard
    assert max(sizes.values()) - min(sizes.values()) < 200
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert not packing.shard_documents(empty, 4).collect()


def test_best_fit_takes_the_tightest_shard():
    sizes = sorted(random.Random(3).choices(range(1, 60), k=500), reverse=True)
    rooms, expected = [], []
    for size in sizes:
        fitting = [(room, at) for at, room in enumerate(rooms) if room >= size]
        at = min(fitting)[1] if fitting else len(rooms)
        rooms += [] if fitting else [100]
        rooms[at] -= size
        expected.append(at)
    assert list(packing.best_fit(sizes, [], 100)) == expected


def test_packing_by_capacity_never_overfills(spark):
    groups = spark.createDataFrame([(b"%d" % i, 1 + i % 40) for i in range(300)], "key binary, size long")
    filled = packing.pack_by_capacity(groups, 50).groupBy("shard").agg(F.sum("size").alias("size")).collect()
    assert max(row.size for row in filled) <= 50 and len(filled) <= 1.1 * sum(1 + i % 40 for i in range(300)) / 50 + 1
