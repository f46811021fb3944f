"""Near duplicates by SimHash fingerprint.

A fingerprint has 64 bits; documents whose fingerprints differ in few bits
are near copies.  Counting the bits of each two-bit segment maps a fingerprint
to a point with 32 coordinates of 0 to 2.  The Manhattan distance of two
points never exceeds the number of differing bits, so near fingerprints are
near points.  Split into groups of coordinates, near points are at most 1
apart in one group: a range join on a grid over each group finds them, and the
bits decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.components import components
from trafficlens.operators.materialize import materialize
from trafficlens.tables import table_path


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text's shingles of ``shingle`` words, lower-cased from A to Z.

    A bit is set if it is set in more than half of the shingles' hashes.  Fewer
    words make one shingle; a text without words (or null) has fingerprint 0.
    """
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        from xxhash import xxh64_intdigest

        def of(text: str) -> int:
            words = text.encode().lower().split()
            if not words:
                return 0
            hashes = np.fromiter((xxh64_intdigest(b" ".join(words[i:i + shingle]), 42)
                                  for i in range(max(1, len(words) - shingle + 1))), ">u8")
            # Whole blocks of hashes are counted at a time, so a long text needs little more memory than its words.
            counts = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
                         for i in range(0, len(hashes), 65536))
            return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])

        return pa.array([of(text.as_py()) for text in texts], pa.int64())

    return fingerprints(F.coalesce(text, F.lit("")))


def near_pairs(fingerprints: DataFrame, most_bits: int = 3) -> DataFrame:
    """Pairs a, b of distinct ``fingerprint`` values that differ in at most ``most_bits`` (up to 7) bits.

    A fingerprint has few possible neighbours at this distance, so the pairs
    per fingerprint are bounded whatever the number of documents.
    """
    groups = 2 if most_bits <= 3 else 4
    width = 64 // groups
    odd_bits = F.lit(0x5555555555555555 >> (64 - width))

    def cell(part: int) -> Column:
        """Bit counts of the two-bit segments of one part of a fingerprint, two bits each."""
        bits = F.shiftrightunsigned("fingerprint", part * width)
        return bits.bitwiseAND(odd_bits) + F.shiftrightunsigned(bits, 1).bitwiseAND(odd_bits)

    def one_up(counts: Column) -> Column:
        """The cells one step up in one coordinate: of two points 1 apart, exactly one reaches the other so."""
        raised = [F.when(F.shiftrightunsigned(counts, at).bitwiseAND(F.lit(3)) < 2, counts + (1 << at))
                  for at in range(0, width, 2)]
        return F.filter(F.array(*raised), lambda c: c.isNotNull())

    points = fingerprints.select("fingerprint", F.posexplode(F.array(*map(cell, range(groups)))).alias("part", "cell"))
    same = points.select(F.col("fingerprint").alias("a"), "part", "cell", F.lit(True).alias("same_cell"))
    up = points.select(F.col("fingerprint").alias("a"), "part", F.explode(one_up(F.col("cell"))).alias("cell"),
                       F.lit(False).alias("same_cell"))
    near = ((F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)
            & (~F.col("same_cell") | (F.col("a") < F.col("b"))))
    right = points.select(F.col("fingerprint").alias("b"), F.col("part").alias("_part"), F.col("cell").alias("_cell"))
    return (same.union(up).join(right, (F.col("part") == F.col("_part")) & (F.col("cell") == F.col("_cell")) & near)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_copies(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``: the least id among a document's near copies.

    Ids may be of any type that has an order.

    Near copies of near copies belong together.  A document without any is its
    own component; all documents without words form one.
    """
    marked = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    groups = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = components(near_pairs(groups.select("fingerprint"), most_bits))
    rooted = materialize(groups.join(linked, groups["fingerprint"] == linked["node"], "left")
                         .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    least = materialize(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    return marked.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the near copies among all documents."""
    found = near_copies(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
