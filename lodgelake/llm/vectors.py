"""Vectors in matrix blocks, and each block of queries beside each block of candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_ROWS = 2048
CANDIDATE_ROWS = 8192
FOUND = "q_block int, q_row int, query_id long, vec_id long, score double"


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, *more: Column) -> DataFrame:
    """`vec_id`, `vector` and `more` of the rows with an id and only finite components."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), *more)
            .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~odd))


def of_one_length(vectors: DataFrame, multiple: int = 1) -> tuple[DataFrame, int]:
    """The vectors filled up with zeros to the length of the longest, rounded up to a multiple, and that length."""
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // multiple) * multiple
    return vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))), width


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column whose entries all have `width` numbers."""
    return np.asarray(column.flatten()).reshape(-1, width)


def matrix_blocks(vectors: DataFrame, name: str, block_rows: int) -> DataFrame:
    """One row per block of about `block_rows` vectors: its number, ids and matrix, columns named after `name`.

    A vector shorter than others of its block is filled up with zeros.
    """
    n_blocks = max(1, -(-vectors.count() // block_rows))

    def build(batches):
        ids, rows = [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            rows += [v.values.to_numpy() for v in batch.column(1)]
        if ids:
            matrix = np.zeros((len(ids), max(map(len, rows))))
            for at, row in enumerate(rows):
                matrix[at, :len(row)] = row
            yield pa.RecordBatch.from_pydict({
                f"{name}_block": pa.array([TaskContext.get().partitionId()], pa.int32()),
                f"{name}_ids": [np.array(ids, np.int64).tobytes()], f"{name}_matrix": [matrix.tobytes()]})

    return vectors.select("vec_id", "vector").repartition(n_blocks).mapInArrow(
        build, f"{name}_block int, {name}_ids binary, {name}_matrix binary")


@dataclass
class Pair:
    """A block of queries and a block of candidates, with as many columns each."""

    q_block: int
    query_ids: np.ndarray
    queries: np.ndarray
    ids: np.ndarray
    candidates: np.ndarray
    row: dict

    def found(self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(rows), self.q_block, np.int32)), pa.array(rows.astype(np.int32)),
             pa.array(self.query_ids[rows]), pa.array(self.ids[columns]), pa.array(scores.astype(np.float64))],
            ["q_block", "q_row", "query_id", "vec_id", "score"])


def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Pair]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            query_ids, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["c_ids"], np.int64)
            queries = np.frombuffer(row.pop("q_matrix")).reshape(len(query_ids), -1)
            candidates = np.frombuffer(row.pop("c_matrix")).reshape(len(ids), -1)
            width = min(queries.shape[1], candidates.shape[1])  # what one side lacks counts as zero
            yield Pair(row["q_block"], query_ids, queries[:, :width], ids, candidates[:, :width], row)


def beside_each_other(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every block of queries with every block of candidates, spread over tasks by candidate block."""
    n_blocks = candidates.select("c_block").count()
    spread = queries.withColumn("c_block", F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks, 1) - 1))))
    return candidates.join(spread, "c_block")


def nearest(found: DataFrame, k: int, score: Callable = lambda c: c) -> DataFrame:
    """The k best of each query's entries, higher scores first, ties to the smaller id."""
    best = Window.partitionBy("q_block", "q_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", score(F.col("score")).alias("score")))


def best_of_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of each row's k highest finite scores, ties to the smaller id."""
    rows, columns = [], []
    for at, row in enumerate(scores):
        own = np.flatnonzero(row > -np.inf)
        if len(own) > k:
            own = own[row[own] >= np.partition(row[own], len(own) - k)[len(own) - k]]
        own = own[np.lexsort((ids[own], -row[own]))][:k]
        rows.append(np.full(len(own), at))
        columns.append(own)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *rows]), np.concatenate([none, *columns])
