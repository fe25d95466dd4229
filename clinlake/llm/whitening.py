"""Whitening of embeddings with distributed block matrices.

Whitened vectors have uncorrelated components of variance 1, so distances no longer favour
the directions in which all vectors vary together. The centred rows are cut into blocks
that form an MLlib ``BlockMatrix``. Its transpose times itself is the scatter matrix,
whose eigenvectors are found on one machine, as its size depends on the dimension alone.
A second product with the whitening matrix projects the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.sources.sinks import saved

BLOCK_ROWS, STEPS, LARGEST = 1024, 1024, 2 ** 31
#: Components with less than this share of the largest variance hold rounding errors only.
NO_VARIANCE = 1e-12
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers (of less than 2**31 steps)."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < LARGEST / STEPS)), F.lit(False))


def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (vec_id, embedding): blocks of rows on the grid, with their column sums."""
    for batch in batches:
        for part in (batch.slice(a, BLOCK_ROWS) for a in range(0, len(batch), BLOCK_ROWS)):
            flat = part["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            grid = np.floor(STEPS * flat).astype(np.int64).reshape(len(part), -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64())), pa.array([grid.tobytes()], pa.binary()),
                 pa.array([grid.sum(0)], pa.list_(pa.int64()))], ["ids", "grid", "sums"])


def centre(grid: bytes, n: int, sums: np.ndarray) -> np.ndarray:
    """The rows of a block less the mean, times ``n`` so that they stay whole numbers."""
    return n * np.frombuffer(grid, np.int64).reshape(-1, len(sums)) - sums


def deviations(n: int, sums: np.ndarray):
    """From (at, ids, grid): the squared length of each centred row, times n squared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for grid in batch["grid"].to_pylist():
                rows = centre(grid, n, sums)
                fits = (rows.astype(np.float64) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
                found.append([int(d) if ok else None for d, ok in zip((rows * rows).sum(1), fits)])
            yield pa.RecordBatch.from_arrays(
                [batch["at"], batch["ids"], pa.array(found, pa.list_(pa.int64()))], ["at", "ids", "deviations"])
    return run


def block_matrix(blocks: RDD, place: Callable[[int], tuple[int, int]], shape: tuple[int, int], width: int) -> BlockMatrix:
    """Put numbered blocks at their ``place`` in a matrix of ``shape`` blocks; all other
    blocks are empty. Blocks that are not full get rows of zeros, which add nothing."""
    def padded(block) -> tuple[tuple[int, int], DenseMatrix]:
        rows = np.zeros((BLOCK_ROWS, width))
        rows[:len(block[1])] = block[1]
        return place(block[0]), DenseMatrix(BLOCK_ROWS, width, rows.ravel("F"))

    return BlockMatrix(blocks.map(padded), BLOCK_ROWS, width, shape[0] * BLOCK_ROWS, shape[1] * width)


def scatter(blocks: RDD, count: int, width: int) -> np.ndarray:
    """The transposed matrix of all rows times itself.

    The product of a tall matrix with itself has one block, which one task would sum up.
    So the two factors place the row blocks in different columns, and the partial products
    fill a square that is spread over all tasks; the scatter matrix is their sum."""
    side = ceil(sqrt(blocks.getNumPartitions()))
    left = block_matrix(blocks, lambda at: (at, at // side % side), (count, side), width)
    right = block_matrix(blocks, lambda at: (at, at % side), (count, side), width)
    return left.transpose().multiply(right).blocks.map(lambda part: part[1].toArray()).treeReduce(np.add)


def project(blocks: RDD, count: int, matrix: np.ndarray) -> RDD:
    """Number and rows of each block times ``matrix``.

    The row blocks are laid out as a square, not as a tall column, since MLlib deals out
    squares of blocks; the matrix stands once in each of its columns."""
    side, (width, components) = isqrt(count - 1) + 1, matrix.shape
    once = DenseMatrix(width, components, matrix.ravel("F"))
    diagonal = BlockMatrix(blocks.context.parallelize([((k, k), once) for k in range(side)]),
                           width, components, side * width, side * components)
    square = block_matrix(blocks, lambda at: (at // side, at % side), (side, side), width)
    return square.multiply(diagonal).blocks.map(lambda part: (part[0][0] * side + part[0][1], part[1].toArray().tolist()))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project each vector on the main components of all vectors, scaled to variance 1.

    Reads vec_id and ``embedding`` (array of numbers); other columns are ignored. Entries
    are rounded down to steps of 1/1024, so that sums are exact whatever their order.
    Vectors that are null, empty or hold null or non-finite entries take no part, nor do
    those whose length isn't the commonest one. Repeated rows count as often as they occur.

    Returns for each vector and component, numbered from 1 by falling variance: n (the
    vectors), deviation (squared distance from the mean in steps, times n squared; null
    beyond the range of a long), whitened, explained (the component's share of the whole
    variance) and identity_error (by how much the covariance of ``whitened`` misses the
    identity at most). Components without variance are left out; none left, no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    common = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], RESULT)
    n, width = common["count"], common["width"]
    blocks = saved(vectors.where(F.size("embedding") == width).mapInArrow(cut_blocks, "ids array<long>, grid binary, sums array<long>"))
    sums = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    sums = np.array([r.s for r in sums], np.int64)

    # A block's number follows from its partition and its place there, which a checkpoint fixes.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    most = blocks.select(place.alias("k")).agg(F.max("k")).first()[0] + 1
    count = blocks.rdd.getNumPartitions() * most
    blocks = blocks.select((F.spark_partition_id() * most + place).alias("at"), "ids", "grid")
    centred = blocks.select("at", "grid").rdd.map(lambda b: (b["at"], centre(b["grid"], n, sums) / n))

    covariance = scatter(centred, count, width) / n
    variance, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variance)[:components]
    order = order[variance[order] > NO_VARIANCE * max(variance.max(), 0)]
    if not len(order):
        return spark.createDataFrame([], RESULT)
    projected = project(centred, count, axes[:, order] / np.sqrt(variance[order]))
    rows = spark.createDataFrame(projected, "at long, rows array<array<double>>").join(
        blocks.mapInArrow(deviations(n, sums), "at long, ids array<long>, deviations array<long>"), "at")
    found = saved(rows.select(F.inline(F.transform("ids", lambda id, i: F.struct(
        id.alias("vec_id"), F.get("deviations", i).alias("deviation"), F.get("rows", i).alias("whitened"))))))

    pairs = list(combinations_with_replacement(range(len(order)), 2))
    spread = found.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for (i, j), c in zip(pairs, spread))
    explained = F.array(*[F.lit(float(variance[k] / np.trace(covariance))) for k in order])
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("k")).alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitening_report(spark: SparkSession, location: str) -> DataFrame:
    """The eight main whitened components of every embedding, to compare or search them by."""
    return whiten(spark.read.parquet(f"{location}/embeddings.parquet"))
