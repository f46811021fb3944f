"""Shared inputs of the jobs: the accepted lines of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.sources.lines import table_lines
from trafficlens.tables import read_table


def log_lines(spark: SparkSession, tables_dir: str, mode: str | None = "ascii", keep: tuple = (),
              raw_title: bool = False) -> DataFrame:
    """Accepted lines of ``pagecount_lines``: each line once, stamped, well-formed.

    ``mode`` picks the title cleaning (``None`` keeps titles as written);
    ``raw_title`` also keeps the written title as ``raw_pagename``.
    """
    return table_lines(read_table(spark, tables_dir, "pagecount_lines"), mode=mode,
                       on_malformed="drop", keep=keep, raw_title=raw_title)
