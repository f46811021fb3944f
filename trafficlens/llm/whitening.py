"""Whitening of embedding vectors along their leading principal components.

Vectors are put on an integer grid, so that their sums and their distances from
the mean are exact.  The covariance matrix is never formed: Spark multiplies it
with a few columns at a time, as a sum over all centred vectors.  On top of
that product, Jacobi-Davidson finds the leading components.  What the Spark
driver holds is a few columns as long as one vector, whatever their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.materialize import materialize
from trafficlens.tables import table_path

#: Entries become whole steps of 1 / STEPS, counted from -OFFSET.
STEPS, OFFSET = 1024, 100_000
#: Bytes of vectors that are packed into one row.
BLOCK_BYTES = 4 << 20
#: Steps of the inner solver for each correction.
INNER_STEPS = 4
#: A search space of so many blocks is cut back to its best two.
MOST_BLOCKS = 12
ROUNDING = float(np.finfo(float).eps)


def full_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``width`` finite entries, and those rows on the grid."""
    full = pc.list_value_length(column).fill_null(-1).to_numpy(zero_copy_only=False) == width
    values = column.filter(pa.array(full)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    finite = np.isfinite(values).all(axis=1)
    full[full] = finite
    return full, np.floor(STEPS * values[finite]) + OFFSET


def pack_vectors(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors as bytes, with their number and the sums of their entries."""
    rows = max(1, BLOCK_BYTES // (8 * width))
    for batch in batches:
        _, grid = full_vectors(batch.column(0), width)
        for begin in range(0, len(grid), rows):
            block = grid[begin:begin + rows].astype(np.int64)
            small = np.abs(block).max() < 1 << 31
            yield pa.RecordBatch.from_pydict({
                "block": [block.astype(np.int32 if small else np.int64).tobytes()],
                "vectors": pa.array([len(block)], pa.int64()), "sums": [block.sum(axis=0)]})


class Centre:
    """The mean of ``count`` vectors, as a whole part and the exact rest of their sums."""

    def __init__(self, sums: np.ndarray, count: int) -> None:
        self.count = count
        self.whole = sums // count
        self.rest = sums - self.whole * count

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return (grid - self.whole) - self.rest / self.count

    def deviations(self, grid: np.ndarray) -> list[int]:
        """The exact squared length of (count * vector - sums), for each vector."""
        off = grid.astype(np.int64) - self.whole
        if np.abs(off).max(initial=0) >= 1 << 24 or self.count >= 1 << 32:
            off = off.astype(object)                     # Python's integers, which have no largest value
        squares, products = (off * off).sum(axis=1), (off * self.rest).sum(axis=1)
        own = sum(int(r) ** 2 for r in self.rest)
        return [self.count ** 2 * int(s) - 2 * self.count * int(p) + own for s, p in zip(squares, products, strict=True)]


def multiply(batches: Iterable[pa.RecordBatch], centre: Centre, columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's share of the sum over vectors v of v (v . columns); last, of the squared lengths of v."""
    total, squares = np.zeros(columns.shape), 0.0
    for batch in batches:
        for block, vectors in zip(batch["block"], batch["vectors"], strict=True):
            data, size = block.as_buffer(), vectors.as_py() * len(columns)
            centred = centre.centred(np.frombuffer(data, f"i{data.size // size}").reshape(-1, len(columns)))
            total += centred.T @ (centred @ columns)
            squares += float(np.einsum("ij,ij->", centred, centred))
    yield pa.RecordBatch.from_pydict({"place": pa.array(range(total.size + 1), pa.int32()),
                                      "share": np.append(total.ravel(), squares)})


def orthonormal(columns: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal base of what the columns add to the spaces of the other, orthonormal ones."""
    for _ in range(2):                                   # once more removes what rounding left
        for other in others:
            columns = columns - other @ (other.T @ columns)
        columns, triangle = np.linalg.qr(columns)
        sizes = np.abs(np.diag(triangle))
        columns = columns[:, sizes > 1e-10 * max(sizes.max(initial=0), 1e-300)]
    return columns


def corrections(product: Callable[[np.ndarray], np.ndarray], found: np.ndarray, values: np.ndarray,
                residuals: np.ndarray) -> np.ndarray:
    """Solve the correction equation of each approximate pair by a few steps of MINRES, all pairs in step.

    In the space orthogonal to ``found``, (covariance - value) x = -residual.
    The Krylov vectors of a pair are orthonormal, so the least residual follows
    from a small least-squares problem.
    """
    def projected(columns: np.ndarray) -> np.ndarray:
        return columns - found @ (found.T @ columns)

    right = -projected(residuals)
    sizes = np.linalg.norm(right, axis=0)
    krylov = [right / np.maximum(sizes, 1e-300)]
    small = np.zeros((len(values), INNER_STEPS + 1, INNER_STEPS))
    for step in range(INNER_STEPS):
        image = projected(product(krylov[-1]) - krylov[-1] * values)
        for at, earlier in enumerate(krylov):
            small[:, at, step] = np.einsum("ij,ij->j", earlier, image)
            image = image - earlier * small[:, at, step]
        small[:, step + 1, step] = np.linalg.norm(image, axis=0)
        krylov.append(image / np.maximum(small[:, step + 1, step], 1e-300))
    weights = [np.linalg.lstsq(matrix, np.eye(INNER_STEPS + 1)[0] * size, rcond=None)[0]
               for matrix, size in zip(small, sizes, strict=True)]
    return sum(column * weight for column, weight in zip(krylov, np.transpose(weights), strict=False))


def leading_pairs(product: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit eigenvectors, by Jacobi-Davidson.

    ``product`` multiplies the matrix with columns.  Twice ``count`` pairs are
    improved at a time.  A pair is locked once its residual is down to rounding,
    or below 1e-12 and no longer falling; the others stay orthogonal to it.
    """
    block = min(width, 2 * count)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    space = orthonormal(np.random.default_rng(0).standard_normal((width, block)))
    image = product(space)
    before = np.inf
    while True:
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, space, image = ritz[::-1], space @ turn[:, ::-1], image @ turn[:, ::-1]
        residuals = image - space * ritz
        residuals -= locked @ (locked.T @ residuals)
        errors = np.linalg.norm(residuals, axis=0) / max(np.append(values, ritz).max(), 1e-300)
        settled = (errors <= width * ROUNDING) | ((errors < 1e-12) & (errors[0] > before / 2))
        done = min(count - len(values), int(np.argmin(np.append(settled, False))))
        before = errors[0] if not done else np.inf
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        if len(values) == count:
            return values, locked
        space, image, ritz, residuals = space[:, done:], image[:, done:], ritz[done:], residuals[:, done:]
        if space.shape[1] > MOST_BLOCKS * block:
            space, image = space[:, :2 * block], image[:, :2 * block]
        open_ = min(block, space.shape[1])
        more = corrections(product, np.hstack([locked, space[:, :open_]]), ritz[:open_], residuals[:, :open_])
        more = orthonormal(more, locked, space)
        if not more.shape[1] and space.shape[1] + locked.shape[1] < width:
            more = orthonormal(np.random.default_rng(len(values)).standard_normal((width, 1)), locked, space)
        if more.shape[1]:
            space, image = np.hstack([space, more]), np.hstack([image, product(more)])


def project(batches: Iterable[pa.RecordBatch], centre: Centre, scaled: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each full vector's id, exact deviation and coordinates along the scaled components."""
    for batch in batches:
        full, grid = full_vectors(batch.column(1), len(scaled))
        exact = [d if d < 10 ** 38 else None for d in centre.deviations(grid)]
        along = centre.centred(grid) @ scaled
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).filter(pa.array(full)), pa.array(exact, pa.decimal128(38, 0)),
             pa.FixedSizeListArray.from_arrays(along.ravel(), scaled.shape[1]).cast(pa.list_(pa.float64()))],
            ["vec_id", "deviation", "along"])


def whiten(vectors: DataFrame, components: int = 8, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component: coordinates with variance 1 that do not correlate.

    Columns: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (the
    number of vectors), ``deviation`` (decimal, exact: the squared distance from
    the mean times n squared), ``whitened``, ``explained`` (the component's share
    of all variance) and ``identity_error`` (how far the covariance of the
    whitened coordinates is from the identity).

    Rows whose vector is null, holds null or non-finite entries, or is shorter
    than the longest one are left out.  Every other row counts, repeated ones
    and those without id too.  Vectors of fewer entries than ``components`` have
    as many components as entries.  A component along which the vectors do not
    differ explains 0 and has null coordinates.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    packed = materialize(rows.select("vector").mapInArrow(
        partial(pack_vectors, width=width), "block binary, vectors long, sums array<long>")) if width > 0 else None
    totals = (packed.select("vectors", F.posexplode("sums")).groupBy("pos").agg(F.sum("col"), F.sum("vectors"))
              .sort("pos").collect()) if packed else []
    if not totals:
        return rows.select("vec_id", F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"),
                           F.lit(0).cast("decimal(38,0)").alias("deviation"),
                           *(F.lit(0.0).alias(c) for c in ("whitened", "explained", "identity_error"))).filter("false")
    count = totals[0][2]
    centre = Centre(np.array([row[1] for row in totals]), count)

    def summed(columns: np.ndarray) -> np.ndarray:
        shares = packed.select("block", "vectors").mapInArrow(
            partial(multiply, centre=centre, columns=columns), "place int, share double")
        return np.array([row[1] for row in shares.groupBy("place").agg(F.sum("share")).sort("place").collect()]) / count

    def product(columns: np.ndarray) -> np.ndarray:
        return summed(columns)[:-1].reshape(columns.shape)

    variance = summed(np.zeros((width, 1)))[-1]
    found = min(components, width)
    values, axes = leading_pairs(product, width, found) if variance else (np.zeros(found), np.eye(width, found))
    varied = values > width * ROUNDING * values[0]
    scaled = np.where(varied, axes / np.sqrt(np.where(varied, values, 1)), 0)
    off = (scaled.T @ product(scaled) - np.eye(found))[varied][:, varied]
    explained = np.where(varied, values / (variance or 1), 0)

    def of_component(constants: np.ndarray) -> F.Column:
        return F.array(*(F.lit(c.item()) for c in constants))[F.col("component") - 1]

    schema = rows.select("vec_id", F.lit(None).cast("decimal(38,0)").alias("deviation"),
                         F.array(F.lit(0.0)).alias("along")).schema
    return (rows.mapInArrow(partial(project, centre=centre, scaled=scaled), schema)
            .select("vec_id", "deviation", F.posexplode("along").alias("_at", "_along"))
            .withColumn("component", F.col("_at") + 1)
            .select("vec_id", "component", F.lit(count).cast("long").alias("n"), "deviation",
                    F.when(of_component(varied), F.col("_along")).alias("whitened"),
                    of_component(explained).alias("explained"),
                    F.lit(float(np.abs(off).max(initial=0))).alias("identity_error")))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings along their eight leading components.

    ``deviation`` is null where it needs more than 64 bits, which takes some
    millions of vectors; ``deviation_exact`` has it in any case.
    """
    found = whiten(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.select("vec_id", "component", "n", F.expr("try_cast(deviation as long)").alias("deviation"),
                        "whitened", "explained", "identity_error", F.col("deviation").alias("deviation_exact"))
