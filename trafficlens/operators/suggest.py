"""What a search box suggests while a title is being typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.titles import fold_title


def suggestions(pages: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` viewed pages for every beginning of a folded title, by project.

    ``pages`` has ``projectcode, page_id, title, pageviews``.  Ties go to the
    smaller page id.  Spark keeps each task's own best ``most`` pages per
    beginning before it shuffles them, so one letter that very many titles
    begin with fills no task.
    """
    folded = pages.withColumn("folded", fold_title(F.col("title"))).where("folded != ''")
    typed = folded.select("projectcode", "page_id", "title", "pageviews", "folded",
                          F.explode(F.sequence(F.lit(1), F.char_length("folded"))).alias("n")).select(
        "projectcode", F.expr("left(folded, n)").alias("typed"), "page_id", "title", "pageviews").where(
        ~F.endswith("typed", F.lit(" ")))
    best = Window.partitionBy("projectcode", "typed").orderBy(F.desc("pageviews"), "page_id")
    return typed.withColumn("suggestion_rank", F.row_number().over(best)).where(F.col("suggestion_rank") <= most)
