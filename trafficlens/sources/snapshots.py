"""Writing hourly snapshot files: one named file per snapshot, lines in order.

Spark's own writers name their files ``part-*``; a snapshot must carry its
stamp in its own name (``pagecounts-YYYYMMDD-HH0000.gz``), which is the only
place downstream readers find its hour.  Rows are hash-partitioned by file
name and sorted within partitions, and each task streams its files through
``pyarrow.fs`` (local disk, HDFS or an object store alike).  A file is written
under a temporary name and moved into place when complete, so a task that is
lost and retried rewrites whole files and never leaves a partial one.

A single file is one task by construction (a gzip stream cannot be written in
parallel); a folder of many hourly files spreads over all executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "file_name string, lines long"


def open_folder(folder: str):
    """The file system of a path that Spark can write to, for use inside tasks."""
    from pyarrow import fs

    scheme, found, rest = folder.partition("://")
    if found and scheme in ("s3a", "s3n"):          # Hadoop's names for what others call s3
        folder = f"s3://{rest}"
    filesystem, root = fs.FileSystem.from_uri(folder)
    return filesystem, root.rstrip("/")


def folder_exists(folder: str) -> bool:
    """Whether a path exists, in any storage that the active session reaches."""
    context = SparkSession.active().sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(context._jsc.hadoopConfiguration()).exists(path)


def qualified_path(folder: str) -> str:
    """A path with its scheme and all its folders, as tasks need it."""
    context = SparkSession.active().sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _writer(folder: str, name_col: str, value_col: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = open_folder(folder)
        filesystem.create_dir(root, recursive=True)
        names, counts = [], []
        current, stream, temp, count = None, None, None, 0

        def finish():
            if stream is not None:
                stream.close()
                filesystem.move(temp, f"{root}/{current}")
                names.append(current)
                counts.append(count)

        for batch in batches:
            if batch.empty:
                continue
            # Rows arrive grouped by file name (sorted within the partition).
            change = batch[name_col].ne(batch[name_col].shift()).cumsum()
            for _, group in batch.groupby(change, sort=False):
                name = group[name_col].iloc[0]
                if name != current:
                    finish()
                    current, count = name, 0
                    temp = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
                    compression = "gzip" if name.endswith(".gz") else None
                    stream = filesystem.open_output_stream(temp, compression=compression)
                text = "".join(v + "\n" for v in group[value_col].fillna(""))
                stream.write(text.encode("utf-8"))
                count += len(group)
        finish()
        yield pd.DataFrame({"file_name": names, "lines": counts})

    return write


def write_snapshot_files(lines: DataFrame, folder: str, name_col: str = "file_name",
                         order_col: str = "line_no", value_col: str = "value") -> int:
    """Write one file per distinct ``name_col`` into ``folder``; return the line count.

    Lines of a file are written in ``order_col`` order, each ended by ``\\n``;
    names ending in ``.gz`` are gzip-compressed, others plain.  Fails when the
    folder already exists, leaving it untouched.
    """
    if folder_exists(folder):
        raise FileExistsError(f"output folder already exists: {folder}")
    ordered = (lines.select(F.col(name_col).alias("_name"), F.col(order_col).alias("_order"),
                            F.col(value_col).alias("_value"))
               .repartition("_name").sortWithinPartitions("_name", "_order"))
    summary = ordered.mapInPandas(_writer(folder, "_name", "_value"), SUMMARY_SCHEMA)
    total = summary.agg(F.sum("lines")).first()[0]
    return int(total or 0)
