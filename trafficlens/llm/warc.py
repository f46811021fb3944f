"""Archives of web pages: WARC files written in shards and read back.

Records are sorted by hash of their page id; a shard holds an equal range of
hashes, so the same pages always make the same files.  A shard starts a new
file when the compressed size reaches a bound.  Files appear under their name
only when they are whole, and a manifest, written last, names those that count.
A page whose payload another page has too is stored as a revisit of the one with
the smallest id.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.storage import new_file, open_folder
from trafficlens.operators.materialize import materialize
from trafficlens.session import scratch_path
from trafficlens.tables import table_path

#: Payload bytes of a shard, and compressed bytes at which a file of it is full.
SHARD_BYTES, FILE_BYTES = 32 << 20, 8 << 20
#: Shorter payloads are stored again rather than as revisits.
LEAST_SHARED_BYTES = 100
#: Records that a reading task returns at a time.
RECORDS_AT_A_TIME = 500
MANIFEST = "manifest"
ID = "urn:page:"


def record_id(page_id: int | None, digest: str) -> str:
    """A page may have been fetched with several payloads, so its records differ by digest as well."""
    return f"<{ID}{'' if page_id is None else page_id}:{digest}>"


def page_of(record: str) -> int | None:
    number = record.strip("<>").removeprefix(ID).partition(":")[0]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record with fresh headers and digests; ``refers_to`` makes it a revisit, without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": record_id(refers_to, digest),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_shards(batches: Iterable[pa.RecordBatch], folder: str, date: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    """Write sorted rows; return a manifest row for each file.

    Rows without payload come just before their page.  They name the digests of
    which another page has the payload, so the page's records with them are revisits.
    """
    shard, number, written, count = None, 0, 0, 0
    shared: tuple[int | None, dict[str, int]] = (None, {})
    name = ""
    done: list[dict] = []
    with ExitStack() as open_file:
        out = None

        def close() -> None:
            if out is not None:
                open_file.close()
                done.append({"file": name, "records": count, "bytes": written})

        for batch in batches:
            for row in batch.to_pylist():
                if row["html"] is None:
                    known = shared[1] if shared[0] == row["page_id"] else {}
                    shared = (row["page_id"], known | {row["digest"]: row["refers_to"]})
                    continue
                if out is None or row["shard"] != shard or written >= file_bytes:
                    close()
                    number = number + 1 if row["shard"] == shard else 0
                    shard, written, count = row["shard"], 0, 0
                    name = f"pages-{shard:06}-{number:05}.warc.gz"
                    out = open_file.enter_context(new_file(folder, name))
                payload = row["html"].encode()
                digest = sha256(payload).hexdigest()
                target = shared[1].get(digest) if shared[0] == row["page_id"] else None
                data = gzip.compress(record(row["page_id"], row["url"], payload, digest, target, date), 5, mtime=0)
                out.write(data)
                written, count = written + len(data), count + 1
        close()
    if done:
        yield pa.RecordBatch.from_pylist(done, pa.schema([("file", pa.string()), ("records", pa.int64()),
                                                         ("bytes", pa.int64())]))


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> None:
    """Archive ``page_id``, ``url`` and ``html`` into a folder, with ``date`` as the date of every record.

    A null payload is empty.  Rows that repeat a page are archived again each,
    whether or not their payload is the same.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", F.octet_length(html).alias("size"), F.sha2(html, 256).alias("digest"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    shards = total // SHARD_BYTES + 1
    place = F.shiftrightunsigned(F.xxhash64("page_id"), 33)                 # 31 bits

    long_enough = sized.filter(F.col("size") >= LEAST_SHARED_BYTES)
    # Stored before the join, so that a payload that very many pages share can be split over tasks there.
    shared = materialize(long_enough.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("times"))
                         .filter("times > 1").drop("times"))
    revisits = long_enough.join(shared, "digest").filter("page_id != refers_to").select("page_id", "refers_to", "digest").distinct()
    nothing = F.lit(None).cast("string")
    rows = revisits.select("page_id", nothing.alias("url"), nothing.alias("html"), "refers_to", "digest").union(
        pages.select("page_id", "url", html, F.lit(None).cast("long"), nothing))
    placed = rows.select("*", place.alias("place"),
                         F.shiftright(place * F.lit(shards).cast("long"), 31).cast("int").alias("shard"))
    (placed.repartitionById(shards, "shard")
     .sortWithinPartitions("shard", "place", "page_id", F.col("html").isNotNull(), "url", F.length("html"))
     .mapInArrow(partial(write_shards, folder=folder, date=date, file_bytes=file_bytes),
                 "file string, records long, bytes long")
     .write.parquet(f"{folder}/{MANIFEST}"))


def records_of(stream: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of an archive."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not the start of a record: {line[:80]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if f"sha256:{sha256(block).hexdigest()}" != headers["WARC-Block-Digest"] or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        yield headers, block


def read_files(batches: Iterable[pa.RecordBatch], folder: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    store, path = open_folder(folder)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])
    rows = []
    for batch in batches:
        for name in batch["file"].to_pylist():
            with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for headers, block in records_of(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["WARC-Type"] == "revisit"
                    rows.append({
                        "page_id": page_of(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"],
                        "record_type": headers["WARC-Type"],
                        "payload_bytes": int(http.rpartition(b":")[2]),
                        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:") if revisit
                        else sha256(payload).hexdigest(),
                        "refers_to": page_of(headers["WARC-Refers-To"]) if revisit else None,
                        "payload": payload if payloads and not revisit else None})
                    if len(rows) >= RECORDS_AT_A_TIME:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of an archive folder; a damaged record is an error.

    ``payload`` is null for revisits, and for all records without ``payloads``.
    """
    files = spark.read.parquet(f"{folder}/{MANIFEST}").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(
        partial(read_files, folder=folder, payloads=payloads),
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
        "payload binary")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the session's shared folder and list the records read back."""
    folder = scratch_path(spark, "archive")
    write_warc(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    return read_warc(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
