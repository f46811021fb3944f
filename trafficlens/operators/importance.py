"""Ranking pages by where readers' paths lead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.materialize import materialize
from trafficlens.operators.recommend import numbered

FOLLOW = 0.85
#: Steps between two looks at how much still changes.
STEPS = 5
#: The largest relative change of a page over so many steps at which the values are final.
STILL = 1e-5


def page_importance(pages: DataFrame, steps: DataFrame) -> DataFrame:
    """``page`` and ``importance``: the share of steps that an endless reader spends on each page.

    The reader follows one of the ``steps`` (``from, to, share``; the shares of
    a page add up to 1) with a probability of 0.85.  Otherwise, and where no
    step leaves, any of the ``pages`` (``page, views``) comes next, in proportion
    to its views.

    These jumps reach every page in proportion to its views, whatever leads to
    them.  So the values are those of a reader who stops where no step leaves,
    scaled to a sum of 1, and an iteration needs no totals over all pages.  Pages
    go by number meanwhile, which is shorter than their titles.
    """
    total = pages.agg(F.sum("views")).first()[0]
    pages = materialize(numbered(pages, "no"))
    ranks = pages.select("no", (F.col("views") / F.lit(total or 1)).alias("base")).withColumn("value", F.col("base"))
    leaving, reached = (pages.select(F.col("page").alias(end), F.col("no").alias(f"{end}_no")) for end in ("from", "to"))
    links = materialize(steps.join(leaving, "from").join(reached, "to").select("from_no", "to_no", "share"))
    change = 1.0
    while change > STILL:
        now = ranks.withColumnRenamed("value", "before").withColumn("value", F.col("before"))
        for _ in range(STEPS):
            arriving = (links.join(now.select(F.col("no").alias("from_no"), "value"), "from_no")
                        .groupBy(F.col("to_no").alias("no")).agg(F.sum(F.col("share") * F.col("value")).alias("arriving")))
            now = now.join(arriving, "no", "left").select(
                "no", "base", "before", (F.col("base") + FOLLOW * F.coalesce("arriving", F.lit(0.0))).alias("value"))
        ranks = materialize(now)
        change = ranks.agg(F.max((F.col("value") - F.col("before")) / F.col("value"))).first()[0] or 0.0
        ranks = ranks.drop("before")
    everything = ranks.agg(F.sum("value")).first()[0]
    return ranks.join(pages.select("no", "page"), "no").select("page", (F.col("value") / F.lit(everything or 1.0)).alias("importance"))
