"""Releasing the request log to people outside, without its clients' addresses."""

from __future__ import annotations

import secrets
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import scratch_path
from trafficlens.sources.access_log import distinct_requests
from trafficlens.tables import ACCESS_LOG, read_table


def daily_alias(address: Column, day: Column, secret: bytes) -> Column:
    """A name for an address that holds for one day, and that nobody can work out without the secret.

    The secret stays inside a function: as a literal it would stand in query
    plans and Spark's event logs.
    """
    @F.arrow_udf("string")
    def alias(addresses: pa.Array, days: pa.Array) -> pa.Array:
        def of(address: str | None, day: str | None) -> str:
            return blake2b(repr((day, address)).encode(), key=secret, digest_size=16).hexdigest()

        return pa.array(map(of, addresses.to_pylist(), days.to_pylist()), pa.string())

    return alias(address, day.cast("string"))


def without_addresses(log: DataFrame) -> DataFrame:
    """Distinct requests with ``client`` in place of ``client_ip``, and URLs and referers without their queries.

    The secret behind the aliases is drawn for each call and kept nowhere.
    Rows are dealt and ordered by what is released: their place after
    de-duplication follows from the address and would give hints of it.
    """
    client = daily_alias(F.col("client_ip"), F.col("ts").cast("date"), secrets.token_bytes(32)).alias("client")
    shown = {"client_ip": client} | {c: F.substring_index(c, "?", 1).alias(c) for c in ("url", "referer")}
    released = distinct_requests(log).select(*(shown.get(c, F.col(c)) for c in ACCESS_LOG.names))
    return released.repartition("ts", "client").sortWithinPartitions(*released.columns)


def release_request_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The request log for outside researchers, stored under ``out`` (a fresh folder by default).

    A client keeps its alias for a calendar day, so that sessions can be
    followed within the day but not from day to day.
    """
    path = out or scratch_path(spark, "released-requests")
    released = without_addresses(read_table(spark, tables_dir, "access_log"))
    released.write.parquet(path)
    return spark.read.schema(released.schema).parquet(path)
