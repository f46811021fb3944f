"""Text-feature jobs over page titles.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
Stemming is the only Python step (an Arrow-batched UDF with a word cache);
everything else is built-in expressions and MLlib transformers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions import text as X
from trafficlens.operators.materialize import materialize
from trafficlens.operators.ranking import dense_rank_within
from trafficlens.plans import leaderboards
from trafficlens.plans.lines import clean_titles
from trafficlens.tables import read_table

DOC_KEYS = ["pagename", "projectcode", "year", "month", "day", "hour"]
TOP_TERMS = 20


def stop_words(spark: SparkSession, tables_dir: str) -> list[str]:
    return X.load_stop_words(read_table(spark, tables_dir, "stop_words"))


def tokenize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each distinct cleaned title (one-character words dropped)."""
    titles = clean_titles(spark, tables_dir).select("pagename").distinct()
    return titles.select("pagename", X.tokenize(F.col("pagename")).alias("words"))


def stem_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Porter stems of each distinct cleaned title's words: ``rawTokens``."""
    words = tokenize_titles(spark, tables_dir)
    return words.select("pagename", X.stem_tokens(F.col("words")).alias("rawTokens"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems of each distinct cleaned title without stop words: ``tokens``."""
    stems = stem_tokens(spark, tables_dir)
    return X.remove_stop_words(stems, "rawTokens", "tokens", stop_words(spark, tables_dir))


def title_terms(docs: DataFrame, stop: list[str], title_col: str = "pagename") -> DataFrame:
    """Each distinct title with its number of ``docs`` and its ``terms`` (hashed bucket and count), stored.

    Terms depend on the title alone, so every title is stemmed once, however
    many rows and readers it has.
    """
    titles = X.with_tokens(docs.groupBy(title_col).agg(F.count(F.lit(1)).alias("docs")), title_col, stop)
    terms = X.with_term_frequency(titles, "tokens", "_tf").select(title_col, "docs", X.vector_entries("_tf").alias("terms"))
    return materialize(terms)


def hourly_terms(hourly: DataFrame, titles: DataFrame) -> DataFrame:
    """``tf`` of every bucket used by each row of the hourly rollup, from the ``terms`` of its titles."""
    rows = hourly.select(*DOC_KEYS).join(titles.where(F.size("terms") > 0).select("pagename", "terms"), on="pagename")
    return rows.select(*DOC_KEYS, F.explode("terms").alias("_e")).select(
        *DOC_KEYS, "_e.bucket", F.col("_e.value").cast("bigint").alias("tf"))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts per hourly page row and bucket (100,000 buckets)."""
    hourly = materialize(leaderboards.rollup_hour(spark, tables_dir))
    return hourly_terms(hourly, title_terms(hourly, stop_words(spark, tables_dir)))


def idf_of_titles(titles: DataFrame) -> DataFrame:
    """Document frequency and IDF per bucket, fitted over every document.

    Each title's buckets count as many documents as the title has rows.
    ``N`` is the number of documents, those without terms included.
    """
    n_docs = titles.agg(F.sum("docs")).first()[0] or 0
    counts = titles.select("docs", F.explode("terms.bucket").alias("bucket")).groupBy("bucket").agg(F.sum("docs").alias("df"))
    return counts.select("bucket", "df", F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)).alias("idf"))


def idf_table(docs: DataFrame, stop: list[str], title_col: str = "pagename") -> DataFrame:
    """Document frequency and IDF per bucket over ``docs``, whose terms are those of their titles."""
    return idf_of_titles(title_terms(docs, stop, title_col))


def inverse_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDF per bucket fitted on all hourly page rows, before any leaderboard cut."""
    hourly = materialize(leaderboards.rollup_hour(spark, tables_dir))
    return idf_table(hourly, stop_words(spark, tables_dir))


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts weighted by IDF per hourly page row and bucket, unnormalised.

    The IDF side has at most one row per bucket (100,000), a bound fixed by
    the hashing width, so it is broadcast.
    """
    hourly = materialize(leaderboards.rollup_hour(spark, tables_dir))
    titles = title_terms(hourly, stop_words(spark, tables_dir))
    idf = materialize(idf_of_titles(titles))
    weighted = hourly_terms(hourly, titles).join(F.broadcast(idf.select("bucket", "idf")), on="bucket", how="inner")
    return weighted.select(*DOC_KEYS, "bucket", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight"))


def top_terms_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most-viewed title tokens of each month (dense ranks, ties kept).

    A row's views count once for every distinct token of its title.  A title's
    months are put in one row first, so that it is stemmed once.
    """
    monthly = leaderboards.rollup_month(spark, tables_dir).groupBy("pagename", "year", "month").agg(
        F.sum("pageviews").alias("pageviews"), F.count(F.lit(1)).alias("pages"))
    titles = monthly.groupBy("pagename").agg(
        F.collect_list(F.struct("year", "month", "pageviews", "pages")).alias("months"))
    tokens = X.with_tokens(titles, "pagename", stop_words(spark, tables_dir)).select(
        "months", F.explode(F.array_distinct("tokens")).alias("token"))
    totals = materialize(tokens.select("token", F.inline("months")).groupBy("year", "month", "token").agg(
        F.sum("pageviews").alias("pageviews"), F.sum("pages").alias("pages")))
    ranked = dense_rank_within(totals, ["year", "month"], "term_rank", limit=TOP_TERMS)
    return ranked.select("year", "month", "token", "pageviews", "pages", "term_rank")
