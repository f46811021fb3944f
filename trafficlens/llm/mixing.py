"""Mixing sources to target weights.

Each source gets a target number of words.  Targets become whole blocks of
equal size by Sainte-Lague apportionment: block after block goes to whoever
has the highest quotient target / (2 * blocks so far + 1).  The blocks of a
source are dealt to its shards in the same way, so each shard can pick its own
blocks without looking at any other: documents stand in a seeded random order,
and the shard takes its quota from the front, starting over when it has taken
every document once.

Only source and shard totals are ever ordered in one place; documents are
ordered within shards of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.text import words_of
from trafficlens.operators.materialize import materialize
from trafficlens.tables import table_path

BLOCK_WORDS = 32
SHARD_WORDS = 4_000_000
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """The target of each source: ``share`` of all words, divided by weight.

    ``sizes`` has ``source``, ``source_size`` and ``weight``.  No target
    exceeds ``most_repeats`` times its source; what is cut off goes to the
    others by weight.  With the sources in order of size per weight, the ones
    that are cut come first, so one running sum finds the level of the rest.
    """
    level = F.col("most") / F.col("weight")
    before = Window.orderBy(level, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
              .withColumn("left", F.lit(float(share)) * F.sum("source_size").over(everything)
                          - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
              .withColumn("weights_left", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("open_level", F.col("left") / F.col("weights_left"))
              .withColumn("level", F.min(F.when(F.col("open_level") <= level, F.struct(level, "open_level")))
                          .over(everything)["open_level"]))
    return ranked.select("source", "source_size",
                         F.least("most", F.coalesce(F.col("weight") * F.col("level"), F.col("most"))).alias("target"))


def apportion(claims: DataFrame, group: list[str], claim: str, seats: Column) -> DataFrame:
    """Add ``quota``: ``seats`` whole blocks per group, divided by Sainte-Lague in proportion to ``claim``.

    ``seats`` is constant within a group.  Rounding every claim at the mean
    divisor is off by at most half a block per claimant, so only the quotients
    around that point are compared: about three per claimant, whatever the
    number of blocks.  Ties go to the claimant first in order.
    """
    within = Window.partitionBy(*group)
    claims = (claims.withColumn("_seats", seats.cast("long"))
              .withColumn("_exact", F.coalesce(F.try_divide(F.col(claim) * F.col("_seats"), F.sum(claim).over(within)),
                                               F.lit(0.0)))
              .withColumn("_claimants", F.count("*").over(within))
              .withColumn("_reach", F.ceil(2 * F.col("_claimants") * F.coalesce(
                  F.try_divide(F.col("_exact"), F.col("_seats")), F.lit(0.0))) + 1)
              .withColumn("_sure", F.greatest(F.floor(F.col("_exact")) - F.col("_reach"), F.lit(0))))
    keys = [c for c in claims.columns if not c.startswith("_")]
    order = Window.partitionBy(*group).orderBy(F.desc("_quotient"), *(F.col(c).asc_nulls_last() for c in keys))
    rivals = (claims
              .withColumn("_open", F.col("_seats") - F.sum("_sure").over(within))
              .withColumn("_next", F.explode(F.sequence("_sure", F.floor("_exact") + F.col("_reach"))))
              .withColumn("_quotient", F.col("_exact") / (2 * F.col("_next") + 1))
              .withColumn("_won", (F.row_number().over(order) <= F.col("_open")).cast("long")))
    return rivals.groupBy(*keys).agg((F.first("_sure") + F.sum("_won")).cast("long").alias("quota"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most_repeats: float = 2.0,
                seed: int = 0) -> DataFrame:
    """Each document with the number of its words that the mix takes (``taken``), repeats counted.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``taken``.  ``weights`` has ``source`` and ``weight``;
    without it the sources in code point order, null last, weigh 5, 2 and 1 in
    turn.  Documents without words take part with nothing; an empty table
    gives an empty mix.  The same documents and seed give the same mix.
    """
    sized = materialize(docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size")))
    shard_of = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards"))
    source_sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        weighed = source_sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)),
                                                                 (turn % len(WEIGHTS) + 1).cast("int")))
    else:
        weighed = (source_sizes.join(weights.select(F.col("source").alias("_source"), F.col("weight").cast("double")),
                                     F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    targets = source_targets(weighed, share, most_repeats)
    quotas = materialize(apportion(targets, [], "target", F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS))
              .withColumn("shards", F.floor(F.col("source_size") / SHARD_WORDS) + 1))

    same_source = F.col("source").eqNullSafe(F.col("_source"))
    placed = (sized.join(quotas.withColumnRenamed("source", "_source"), same_source).drop("_source")
              .withColumn("shard", shard_of))
    shards = placed.groupBy("source", "shard", "quota").agg(F.sum("size").alias("shard_size"))
    shard_quotas = (apportion(shards.withColumnRenamed("quota", "source_quota"), ["source"], "shard_size",
                              F.col("source_quota"))
                    .select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size",
                            F.least(F.col("quota") * BLOCK_WORDS, F.floor(F.col("shard_size") * F.lit(most_repeats)))
                            .alias("words")))
    seeded = (Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    in_order = placed.withColumn("before", F.coalesce(F.sum("size").over(seeded), F.lit(0)))
    rounds = F.floor(F.try_divide("words", "shard_size"))
    rest = F.col("words") - rounds * F.col("shard_size") - F.col("before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return (in_order.join(shard_quotas, same_source & (F.col("shard") == F.col("_shard")))
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce(taken, F.lit(0)).cast("long").alias("taken")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to 150% of their words, no source or document more than twice."""
    return mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
