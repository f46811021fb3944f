"""From raw documents to training tokens, in five stages.

Each stage takes what the one before it kept: poor texts go, near copies are
reduced to one, repeated passages are cut out, sources are mixed to their
weights, and the texts become token ids.  Every stage takes ``(spark, docs,
tables_dir)``; between stages the documents are stored as Parquet.

    python -c "import corpus_pipeline; ..."      # or: corpus_pipeline.run(spark, "/data/tables")
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.byte_pairs import VOCABULARY_FILE, encode_documents, read_ranks
from trafficlens.llm.mixing import mix_sources
from trafficlens.llm.near_copies import near_copies
from trafficlens.llm.passages import cut_repeats
from trafficlens.llm.quality_model import score_quality
from trafficlens.operators.materialize import materialize
from trafficlens.tables import table_path


def row_key(docs: DataFrame) -> Column:
    """Tells documents apart, also different texts that share an id or have none."""
    return F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("text_hash"))


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document's key as ``doc_id`` and its own columns, which may have any name, as ``document``."""
    return docs.select(row_key(docs).alias("doc_id"), F.struct(*docs.columns).alias("document"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier, learned from the labelled ones, scores at a half or more.

    A null text is judged as an empty one.
    """
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    good = score_quality(docs, labels).filter("score >= 0.5").select(F.struct("doc_id", "text_hash").alias("key"))
    return docs.join(good, row_key(docs) == good["key"], "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; a repeated row stays once."""
    keyed = docs.select(row_key(docs).alias("doc_id"), "text")
    first = near_copies(keyed).filter("doc_id = component_id").select("doc_id")
    return whole_rows(docs).join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 35 words or more that occur more than once.  Other text stays as it is."""
    text = F.col("cut.kept_text")
    n_chars = F.when(F.col("cut.n_removed") > 0, F.char_length(text).cast("long")).otherwise(F.col("n_chars"))
    changed = {"text": text} | ({"n_chars": n_chars} if "n_chars" in docs.columns else {})
    return cut_repeats(docs).withColumns(changed).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice.

    The mix counts in words, so a document of which it takes a part stays whole
    if that is half of it or more.  Documents without words go.
    """
    copies = F.round(F.try_divide("taken", "size")).cast("int")
    taken = (mix_sources(docs.select(row_key(docs).alias("doc_id"), "source", "text"))
             .select("doc_id", copies.alias("copies")).filter("copies > 0").dropDuplicates(["doc_id"]))
    return (whole_rows(docs).join(taken, "doc_id").select("document", F.explode(F.sequence(F.lit(1), "copies")))
            .select("document.*"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document in place of its text, by the vocabulary in the folder TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return encode_documents(docs, ranks).drop("text")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
