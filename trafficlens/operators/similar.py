"""Finding the most similar titles by cosine of their TF-IDF vectors.

Comparing all titles that share a word would put every title with a frequent
word in one group.  A title's terms are therefore put in order, rarest first.
Two titles with a cosine of ``least`` or more share a term before the point at
which the rest of either title weighs less than ``least``, so only those terms
are indexed.  A frequent word is indexed only for titles with little besides it,
and titles with the same terms are compared as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.operators.materialize import materialize


def unit_vectors(words: DataFrame) -> DataFrame:
    """``pagename`` and ``entries`` (term and weight, rarest first) of length 1, for titles with any weight.

    ``words`` has the number of rows of each distinct ``pagename`` as ``docs``
    and its ``tokens``.  A term's weight is its count times ``ln((N + 1) / (df + 1))``.
    """
    documents = words.agg(F.sum("docs")).first()[0] or 0
    counts = materialize(words.select("pagename", "docs", F.explode("tokens").alias("term")).groupBy(
        "pagename", "docs", "term").count())
    spread = counts.groupBy("term").agg(F.log((F.lit(documents) + 1) / (F.sum("docs") + 1)).alias("idf"))
    rows = counts.join(spread.where("idf > 0"), "term").groupBy("pagename").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("idf")).alias("order"), "term", (F.col("count") * F.col("idf")).alias("weight")))).alias("entries"))
    length = F.sqrt(F.aggregate("entries", F.lit(0.0), lambda total, e: total + e["weight"] * e["weight"]))
    return rows.select("pagename", F.transform("entries", lambda e: F.struct(
        e["term"].alias("term"), (e["weight"] / length).alias("weight"))).alias("entries"))


def _indexed_terms(entries: Column, least: float) -> Column:
    """The terms from which on a vector still weighs at least ``least``."""
    def rest(at: Column) -> Column:
        return F.aggregate(F.slice(entries, at + 1, F.size(entries)), F.lit(0.0), lambda total, e: total + e["weight"] * e["weight"])

    # A little less than the bound, so that rounding leaves nothing out.
    kept = F.filter(entries, lambda e, at: rest(at) >= least * least - 1e-9)
    return F.transform(kept, lambda e: e["term"])


def similar_titles(asked: DataFrame, vectors: DataFrame, least: float = 0.5, top: int = 10) -> DataFrame:
    """The ``top`` most similar other titles of each title ``asked`` for, with a cosine of at least ``least``.

    ``vectors`` are :func:`unit_vectors` of all titles, ``asked`` has some of
    their ``pagename``.  Columns: ``pagename, similar_pagename, similarity,
    similar_rank``; equal cosines go by title.  Nothing similar, no row.
    """
    alike = Window.partitionBy("entries").orderBy("pagename")
    # Of titles with the same terms, no more than the first few and the title itself can be in a result.
    groups = (vectors.withColumn("_place", F.row_number().over(alike)).where(F.col("_place") <= top + 1)
              .groupBy("entries").agg(F.array_sort(F.collect_list("pagename")).alias("titles")))
    indexed = groups.select("titles", F.col("entries").alias("other"), F.explode(_indexed_terms(F.col("entries"), least)).alias("term"))
    queries = vectors.join(asked.select("pagename").distinct(), "pagename").select(
        "pagename", "entries", F.explode(_indexed_terms(F.col("entries"), least)).alias("term"))
    weights = F.map_from_entries("other")
    cosine = F.aggregate("entries", F.lit(0.0), lambda total, e: total + e["weight"] * F.coalesce(
        F.try_element_at(weights, e["term"]), F.lit(0.0)))
    # A pair meets at every indexed term it shares; the first one counts.
    first = F.get(F.array_intersect("entries.term", "other.term"), F.lit(0))
    pairs = queries.join(indexed, "term").where(first == F.col("term")).select(
        "pagename", "titles", F.least(F.round(cosine, 12), F.lit(1.0)).alias("similarity")).where(F.col("similarity") >= least)
    found = pairs.select("pagename", "similarity", F.explode("titles").alias("similar_pagename")).where(
        F.col("pagename") != F.col("similar_pagename"))
    best = F.row_number().over(Window.partitionBy("pagename").orderBy(F.desc("similarity"), "similar_pagename"))
    return found.withColumn("similar_rank", best).where(F.col("similar_rank") <= top).select(
        "pagename", "similar_pagename", "similarity", "similar_rank")
