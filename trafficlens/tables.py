"""Declared schemas of the input tables and a reader that enforces them.

Tables are stored one Parquet dataset per name under a folder
(``<folder>/<name>.parquet``).  Schemas are declared, never inferred, so a
drifted file fails at read time instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGECOUNT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_modified", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

WIKI_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("projectcode", T.StringType()),
    T.StructField("namespace", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("is_redirect", T.BooleanType()),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("page_len", T.LongType()),
    T.StructField("touched", T.TimestampNTZType()),
    T.StructField("latest_rev", T.LongType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("edge_host", T.StringType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("referer", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "pagecount_lines": PAGECOUNT_LINES,
    "wiki_pages": WIKI_PAGES,
    "access_log": ACCESS_LOG,
    "stop_words": STOP_WORDS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
