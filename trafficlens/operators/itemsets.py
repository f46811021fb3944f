"""Sets of items that occur together in many baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.materialize import materialize
from trafficlens.operators.recommend import numbered


def frequent_sets(baskets: DataFrame, least: int = 2, largest: int = 3) -> DataFrame:
    """``items`` (in order), ``baskets`` and ``lift`` of each set of 2 to ``largest`` items in ``least`` baskets or more.

    ``baskets`` has each ``item`` of a ``basket`` once, and baskets of bounded
    size.  A set can only be frequent if it is without its last item, so sets
    grow one item at a time from those that proved frequent.  ``lift`` is how
    many times more baskets hold the set than if its items were independent.
    Sets hold the numbers of their items until the end, which are shorter.
    """
    baskets = materialize(baskets.select("basket", "item"))
    total = baskets.agg(F.count_distinct("basket")).first()[0]
    single = materialize(numbered(baskets.groupBy("item").agg(F.count(F.lit(1)).alias("with_item"))
                                  .where(F.col("with_item") >= least), "no"))
    held = (baskets.join(single, "item").groupBy("basket").agg(F.array_sort(F.collect_list("no")).alias("later"))
            .where(F.size("later") > 1).select("later"))
    grown = held.select(F.array().cast(held.schema["later"].dataType).alias("items"), "later")
    levels = []
    for size in range(1, largest + 1):
        grown = grown.select("items", "later", F.posexplode("later").alias("at", "no")).select(
            F.concat("items", F.array("no")).alias("items"),
            F.slice("later", F.col("at") + 2, F.size("later")).alias("later"))
        if size > 1:
            levels.append(materialize(grown.groupBy("items").agg(F.count(F.lit(1)).alias("baskets"))
                                      .where(F.col("baskets") >= least)))
            grown = grown.join(levels[-1].select("items"), "items", "left_semi")
    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    rarity = F.sum(F.log(F.lit(total) / F.col("with_item")))
    return (found.select(F.col("items").alias("set"), "baskets", F.explode("items").alias("no")).join(single, "no")
            .groupBy("set", "baskets").agg(F.array_sort(F.collect_list("item")).alias("items"),
                                           (F.exp(rarity) * F.col("baskets") / total).alias("lift"))
            .select("items", "baskets", "lift"))
