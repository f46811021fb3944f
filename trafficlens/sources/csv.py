"""Leaderboards as CSV: one file with a header per folder, and reading it back.

Blank titles are written as a quoted empty string and nulls as ``\\N``, so the
two stay apart on the way back; period columns are strings, so zero padding
(``01``) survives.  Fields with a comma, quote or line break are quoted with
doubled quotes.  Reading declares the schema instead of inferring it (which
would turn ``01`` into ``1``), and a UTF-8 byte-order mark before the header
is skipped with the header line.

A folder's single file can be large: ties are never cut from a leaderboard.
Tasks therefore sort and encode its rows in parallel, as compressed parts in the
shared checkpoint folder, and one last task only joins their bytes.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trafficlens.functions.periods import Grain, grain
from trafficlens.session import scratch_path
from trafficlens.sources.snapshots import folder_exists, open_folder, qualified_path

NULL_TOKEN = "\\N"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def folder_paths_exist(paths: list[str]) -> list[str]:
    """The paths among ``paths`` that already exist."""
    return [p for p in paths if folder_exists(p)]


def _joined(parts: str, folder: str, header: str):
    """A task that joins the compressed parts, in the order of their names, to one file with a header."""
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSelector

        for batch in batches:
            source, root = open_folder(parts)
            names = sorted(f.path for f in source.get_file_info(FileSelector(root)) if f.base_name.startswith("part-"))
            target, out = open_folder(folder)
            target.create_dir(out, recursive=True)
            name = f"part-00000-{uuid.uuid4()}.csv"
            with target.open_output_stream(f"{out}/.{name}.tmp") as stream:
                stream.write(header.encode("utf-8"))
                for part in names:
                    with source.open_input_stream(part, compression="gzip") as rows:
                        shutil.copyfileobj(rows, stream, 1 << 22)
            target.move(f"{out}/.{name}.tmp", f"{out}/{name}")
            yield batch

    return join


def write_csv(df: DataFrame, path: str, single_file: bool = True,
              sort_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header into a new folder ``path``.

    With ``single_file`` the folder gets one file, sorted as a whole; otherwise
    each task writes and sorts a file of its own.  An existing folder is an
    error and is left untouched.
    """
    spark = df.sparkSession
    if not single_file:
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
        return
    if folder_exists(path):
        raise FileExistsError(f"output folder already exists: {path}")
    parts = scratch_path(spark, "csv-parts")
    rows = df.sort(*sort_by) if sort_by else df
    rows.write.options(**CSV_WRITE_OPTIONS | {"header": "false", "compression": "gzip"}).csv(parts)
    names = [f'"{c.replace('"', '""')}"' if set(c) & set(',"\r\n') else c for c in df.columns]
    join = _joined(qualified_path(parts), qualified_path(path), ",".join(names) + "\n")
    spark.range(1).coalesce(1).mapInPandas(join, "id long").collect()


def leaderboard_schema(g: Grain | str, extra: list[T.StructField] | None = None) -> T.StructType:
    """Declared schema of an exported leaderboard at grain ``g``."""
    g = grain(g)
    fields = [T.StructField("pagename", T.StringType()), T.StructField("projectcode", T.StringType())]
    fields += [T.StructField(p, T.StringType()) for p in g.period_cols]
    fields += [T.StructField("bytes", T.LongType()), T.StructField("pageviews", T.LongType())]
    fields += list(extra or [])
    fields.append(T.StructField(g.rank_col, T.IntegerType()))
    return T.StructType(fields)


def hourly_feature_fields() -> list[T.StructField]:
    """The JSON-encoded text feature columns of the hourly leaderboard."""
    return [T.StructField(c, T.StringType()) for c in ("rawTokens", "tokens", "rawFeatures", "features")]


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema)
    for key, value in CSV_READ_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_leaderboard(spark: SparkSession, path: str, g: Grain | str,
                     with_features: bool = False) -> DataFrame:
    """Read an exported leaderboard back with declared types."""
    extra = hourly_feature_fields() if with_features else None
    return read_csv(spark, path, leaderboard_schema(g, extra))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows of a CSV folder as text: every column a string, ``\\N`` as null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv(spark, path, schema)


def write_leaderboard(board: DataFrame, path: str, g: Grain | str, single_file: bool = True) -> None:
    """Write a leaderboard in its export column order, sorted by period and rank."""
    g = grain(g)
    write_csv(board, path, single_file, sort_by=[*g.period_cols, g.rank_col, "pagename", "projectcode"])
