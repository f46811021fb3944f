"""Jobs that build a stored table for looking up one page or one search at a time.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.periods import HOUR
from trafficlens.operators.lookup import LookupTable
from trafficlens.operators.suggest import suggestions
from trafficlens.plans.leaderboards import rollup_hour
from trafficlens.plans.pages import views_per_page_month
from trafficlens.session import scratch_path
from trafficlens.tables import read_table

HISTORY_SCHEMA = T.StructType([
    *(T.StructField(name, T.StringType()) for name in ("pagename", "projectcode", *HOUR.period_cols)),
    T.StructField("bytes", T.LongType()), T.StructField("pageviews", T.LongType())])
SUGGESTION_SCHEMA = T.StructType([
    T.StructField("projectcode", T.StringType()), T.StructField("typed", T.StringType()),
    T.StructField("suggestion_rank", T.IntegerType()), T.StructField("page_id", T.LongType()),
    T.StructField("title", T.StringType()), T.StructField("pageviews", T.LongType())])


def page_histories(path: str, buckets: int = 64) -> LookupTable:
    """The store of every page's hourly views at ``path``."""
    return LookupTable(path, HISTORY_SCHEMA, ("pagename", "projectcode"), buckets)


def search_box(path: str, buckets: int = 64) -> LookupTable:
    """The store of suggestions for every beginning of a title at ``path``."""
    return LookupTable(path, SUGGESTION_SCHEMA, ("projectcode", "typed"), buckets)


def page_history(spark: SparkSession, tables_dir: str, projectcode: str = "en", pagename: str = "special find",
                 path: str | None = None) -> DataFrame:
    """One page's hourly views over the whole span, by its cleaned title.

    All pages are stored by page first, under ``path`` (a fresh folder by
    default); ``page_histories(path).read(spark, pagename, projectcode)`` answers
    for any other page without building the store again.
    """
    store = page_histories(path or scratch_path(spark, "page-histories"))
    store.store(rollup_hour(spark, tables_dir))
    return store.read(spark, pagename, projectcode)


def search_suggestions(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The ten most viewed articles for everything a reader may have typed so far, case and punctuation aside.

    Pages without views are suggested last.  The table is stored under ``path``
    (a fresh folder by default), from which one search reads one file.
    """
    views = views_per_page_month(spark, tables_dir).groupBy("page_id").agg(F.sum("pageviews").alias("pageviews"))
    articles = read_table(spark, tables_dir, "wiki_pages").where("namespace = 0").join(views, "page_id", "left")
    store = search_box(path or scratch_path(spark, "suggestions"))
    store.store(suggestions(articles.select("projectcode", "page_id", "title",
                                            F.coalesce("pageviews", F.lit(0)).alias("pageviews"))))
    return store.read(spark)
