"""Token ids against an independent implementation, and back to the same bytes."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from trafficlens.llm import byte_pairs

tiktoken = pytest.importorskip("tiktoken")
PARTS = ["a", "th", "er", "ing", "é", "中文", "ß", "1", "'s", "!", " ", "  ", "\n", "\t", " ", "😀", "Q", "<|endoftext|>"]


def test_ids_equal_those_of_another_encoder_and_decode_to_the_text(spark):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE))
    other = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 60))) for _ in range(400)] + [None, "", "ab" * 9000]
    rows = (byte_pairs.encode_documents(spark.createDataFrame([(t,) for t in texts], "text string"), ranks)
            .withColumn("decoded", byte_pairs.decode(F.col("ids"), ranks)).collect())
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == other.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
