"""Whiten vectors: project them on the principal axes of their distribution, each with variance 1.

The axes are fitted on every different vector once. Tasks reduce their centred
rows to triangular factors (QR), which are merged in the same way until one is
left; its singular values and vectors are those of all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.llm.gather import gathered
from lodgelake.llm.singular_values import principal_axes
from lodgelake.llm.vectors import matrix, of_one_length, usable_vectors
from lodgelake.session import new_run_folder

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
CHUNK_ROWS = 4096


def triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, "r")


def deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The vectors minus their mean, and n squared times the squared length of each difference, exactly."""
    apart = vectors * n - sums
    if float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] < 2**62:
        return apart / n, (apart**2).sum(1).tolist()
    return apart / n, (apart.astype(object) ** 2).sum(1).tolist()


def whiten_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Components are scaled by SCALE, rounded down and moved by OFFSET, so that all sums are
    exact. The mean and the covariance are those of the n different vectors.
    `component` counts the principal axes from 1 by falling variance,
    `whitened` is the vector's place on that axis in standard deviations,
    `explained` the axis's share of the whole variance. `deviation` is
    n squared times the vector's squared distance from the mean, and
    `identity_error` how far the covariance of the whitened vectors is from the
    identity at most.

    Left out are rows without an id or a vector, and vectors that are empty or
    hold NULL or non-finite components. Repeated rows keep a row each; shorter
    vectors count as filled up with zeros. Axes without variance are left out,
    so equal vectors alone give no rows. A task's memory grows with the square
    of the vectors' length. Other columns are not read.
    """
    spark = rows.sparkSession
    vectors, width = of_one_length(usable_vectors(rows, id_col, vector_col))
    scaled = vectors.select("vec_id", F.transform("vector", lambda x: F.floor(x * SCALE) + OFFSET).alias("vector"))
    folder = new_run_folder(spark, "whitening")
    scaled.select("vector").distinct().write.parquet(folder)
    fit = spark.read.parquet(folder)

    def blocks(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                yield matrix(batch.slice(at, CHUNK_ROWS).column("vector"), width)

    def total(batches):
        found = [(len(block), block.sum(0)) for block in blocks(batches)]
        return (sum(f[0] for f in found), sum(f[1] for f in found)) if found else None

    n, sums = gathered(fit, total, lambda a, b: (a[0] + b[0], a[1] + b[1])) or (0, np.zeros(width, np.int64))

    def reduce(batches):
        found = None
        for block in blocks(batches):
            centred = deviations(block, n, sums)[0]
            found = triangle(centred if found is None else np.concatenate([found, centred]))
        return found

    factor = gathered(fit, reduce, lambda a, b: triangle(np.concatenate([a, b])))
    square = np.zeros((width, width))
    if factor is not None:
        square[:len(factor)] = factor
    squares, axes, whole = principal_axes(square, components)
    axes = axes * np.sqrt(n / squares)

    def spread(batches):
        found = [(w := deviations(block, n, sums)[0] @ axes).T @ w for block in blocks(batches)]
        return sum(found) if found else None

    covariance = gathered(fit, spread, np.add)
    error = float(np.abs(covariance / n - np.eye(len(squares))).max(initial=0)) if n else 0.0

    def whiten(batches):
        k = len(squares)
        for batch in batches:
            for at in range(0, batch.num_rows if k else 0, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                centred, squared = deviations(matrix(part.column("vector"), width), n, sums)
                each = np.repeat(np.arange(part.num_rows), k)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), part.num_rows)),
                     pa.array(squared, pa.decimal128(38, 0)).take(pa.array(each)), pa.array((centred @ axes).ravel()),
                     pa.array(np.tile(squares / whole, part.num_rows))], ["vec_id", "component", "deviation", "whitened", "explained"])

    found = scaled.mapInArrow(whiten, "vec_id long, component int, deviation decimal(38,0), whitened double, explained double")
    return found.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 principal axes; a deviation beyond 64 bits is NULL."""
    found = whiten_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
