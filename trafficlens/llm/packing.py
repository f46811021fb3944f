"""Packing indivisible groups of documents into shards of fixed capacity.

Best-fit decreasing: groups in order of size, largest first, each enter the
shard with the least room that still holds them.  A balanced tree of the
shards by room left finds that shard in logarithmic time.

The order cannot be followed over all groups in one place, so only the few
groups above a fixed share of the total are packed first, together.  The rest
falls into cells by hash; each cell packs its groups on its own into its part
of the room that is left in every shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.numbering import numbered_within
from trafficlens.operators.materialize import materialize
from trafficlens.tables import table_path

#: A group above this share of all bytes is packed before the others; there are at most 1 / share.
LARGE_SHARE = 1 / 4096
GROUPS_PER_CELL = 10_000


class RoomTree:
    """Shards by room left: a treap whose priorities are hashes, so it is balanced whatever the order of use."""

    def __init__(self) -> None:
        self.root: list | None = None          # [(room, shard), priority, left, right]

    def _split(self, node: list | None, key: tuple[float, int]) -> tuple[list | None, list | None]:
        """The subtrees below the key, and from the key on."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], above = self._split(node[3], key)
            return node, above
        below, node[2] = self._split(node[2], key)
        return below, node

    def _join(self, below: list | None, above: list | None) -> list | None:
        if below is None or above is None:
            return below or above
        if below[1] > above[1]:
            below[3] = self._join(below[3], above)
            return below
        above[2] = self._join(below, above[2])
        return above

    def add(self, room: float, shard: int) -> None:
        below, above = self._split(self.root, (room, shard))
        node = [(room, shard), crc32(b"%d" % shard), None, None]
        self.root = self._join(self._join(below, node), above)

    def take(self, size: float) -> tuple[float, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        below, above = self._split(self.root, (size, -1))
        found = above
        while found is not None and found[2] is not None:
            found = found[2]
        if found is None:
            self.root = below
            return None
        _, rest = self._split(above, (found[0][0], found[0][1] + 1))
        self.root = self._join(below, rest)
        return found[0]

    def take_roomiest(self) -> tuple[float, int]:
        found = self.root
        while found[3] is not None:
            found = found[3]
        self.root, _ = self._split(self.root, found[0])
        return found[0]


def best_fit(sizes: Iterable[float], rooms: Iterable[float], capacity: float | None = None) -> Iterator[int]:
    """The shard of each group; ``sizes`` come largest first.

    ``rooms`` are the shards at hand.  What fits in none opens a new shard of
    ``capacity``; without a capacity it enters the one with the most room.
    """
    tree, shards = RoomTree(), 0
    for room in rooms:
        tree.add(room, shards)
        shards += 1
    for size in sizes:
        found = tree.take(size)
        if found is None:
            if capacity is None:
                found = tree.take_roomiest()
            else:
                found, shards = (max(capacity, size), shards), shards + 1
        tree.add(found[0] - size, found[1])
        yield found[1]


def pack_into(groups: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to ``groups`` of ``key`` and ``size``, total sizes near equal."""
    total, count = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    is_large = F.col("size") > F.lit(int(total * LARGE_SHARE))
    large = groups.filter(is_large).orderBy(F.desc("size"), "key").collect()
    rooms = [total / shards] * shards
    first = []
    for row, shard in zip(large, best_fit([row["size"] for row in large], rooms), strict=True):
        first.append((row["key"], row["size"], shard))
        rooms[shard] -= row["size"]
    room_left = sum(room for room in rooms if room > 0) or 1.0
    parts = [max(room, 0) / room_left for room in rooms]

    def pack_cell(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["size", "key"], ascending=[False, True])
        own = [part * int(cell["size"].sum()) for part in parts]
        return cell[["key", "size"]].assign(shard=list(best_fit(cell["size"].tolist(), own)))

    schema = "key binary, size long, shard int"
    cells = F.pmod(F.xxhash64("key"), F.lit(count // GROUPS_PER_CELL + 1))
    small = groups.filter(~is_large).groupBy(cells.alias("cell")).applyInPandas(pack_cell, schema)
    return small.union(groups.sparkSession.createDataFrame(first, schema))


def pack_by_capacity(groups: DataFrame, capacity: int) -> DataFrame:
    """Add ``shard`` to ``groups`` of ``key`` and ``size``: as few shards of ``capacity`` as best fit finds.

    A group above the capacity gets a shard of its own.  Each cell of many
    shards is packed on its own, so at most one shard per cell is left part full.
    """
    total, count = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    cells = max(1, min(count // GROUPS_PER_CELL, total // (100 * capacity)))

    def pack_cell(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["size", "key"], ascending=[False, True])
        return cell.assign(own=list(best_fit(cell["size"].tolist(), [], capacity)))[["key", "size", "cell", "own"]]

    packed = materialize(groups.withColumn("cell", F.pmod(F.xxhash64("key"), F.lit(cells)))
                         .groupBy("cell").applyInPandas(pack_cell, "key binary, size long, cell long, own int"))
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (packed.groupBy("cell").agg((F.max("own") + 1).alias("shards"))
               .select("cell", F.coalesce(F.sum("shards").over(before), F.lit(0)).alias("offset")))
    return packed.join(offsets, "cell").select("key", "size", (F.col("offset") + F.col("own")).cast("int").alias("shard"))


def text_key(text: Column) -> Column:
    """Equal for equal texts; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Each document's shard and its ``slot`` in it; documents of equal text share a shard.

    Returns ``doc_id``, ``size`` (bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (0, 1, ... without gaps).  A null text is an empty
    one.  Shards differ in total size by about the smallest groups in them,
    unless one group alone exceeds a shard's share.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = materialize(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                    F.crc32(text.cast("binary")).alias("text_crc32"), text_key(text).alias("key")))
    groups = materialize(sized.groupBy("key").agg(F.sum("size").alias("size")))
    placed = sized.join(pack_into(groups, shards).select("key", "shard"), "key").drop("key")
    return numbered_within(materialize(placed), "shard", "doc_id", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into eight shards of near equal bytes."""
    packed = shard_documents(spark.read.parquet(table_path(tables_dir, "documents")), 8)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
