"""Exact top-k by inner product in three phases with one threshold for all score lists.

Every block of candidates holds a score list for each query. First, each list
gives a few of its best scores; the k-th best of them is a cutoff that no
result can lie below. Second, every list gives the entries that may reach the
cutoff. Third, those entries' scores are resolved exactly, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.llm.vectors import (
    CANDIDATE_ROWS,
    FOUND,
    QUERY_ROWS,
    Pair,
    beside_each_other,
    matrix_blocks,
    nearest,
    pairs,
    usable_vectors,
)
from lodgelake.session import shared_folder


def _estimates(pair: Pair) -> tuple[np.ndarray, np.ndarray]:
    """Scores in floating point, own rows left out, and how far each query's may be off."""
    scores = pair.queries @ pair.candidates.T
    scores[pair.query_ids[:, None] == pair.ids[None, :]] = -np.inf
    reach = np.linalg.norm(pair.queries, axis=1) * np.linalg.norm(pair.candidates, axis=1).max(initial=0.0)
    return scores, reach * (pair.queries.shape[1] + 2) * 2.0**-52


def exact_top_k(rows: DataFrame, is_query: Column, k: int, scale: float = 64.0, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """Each query's k best other rows by the inner product of vectors scaled and rounded down to integers.

    Result: query_id, rank from 1, vec_id, score (long); ties go to the smaller
    id, and a query has fewer rows if there are fewer candidates. Rows without
    an id or with a NULL, empty or non-finite vector take no part. A row that
    repeats is a candidate each time, and a query each time, but never for its
    own id. Scores are exact while they fit a long.
    """
    shared_folder(rows.sparkSession)
    whole = usable_vectors(rows, id_col, vector_col).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    candidates = matrix_blocks(whole, "c", CANDIDATE_ROWS).checkpoint()
    queries = matrix_blocks(whole.where(is_query), "q", QUERY_ROWS).checkpoint()
    both, n_lists = beside_each_other(queries, candidates), max(candidates.count(), 1)
    gathered = min(k, -(-2 * k // n_lists))

    def first_scores(batches):
        for pair in pairs(batches):
            scores, off = _estimates(pair)
            top = -np.sort(-scores, axis=1)[:, :gathered] - off[:, None]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(top), pair.q_block, np.int32)), pa.array(np.arange(len(top), dtype=np.int32)),
                 pa.array(top.tolist(), pa.list_(pa.float64()))], ["q_block", "q_row", "scores"])

    kth = F.get(F.sort_array(F.flatten(F.collect_list("scores")), asc=False), F.lit(k - 1))
    cutoffs = (both.mapInArrow(first_scores, "q_block int, q_row int, scores array<double>")
               .groupBy("q_block", "q_row").agg(F.coalesce(kth, F.lit(float("-inf"))).alias("cutoff"))
               .groupBy("q_block").agg(F.sort_array(F.collect_list(F.struct("q_row", "cutoff"))).alias("cutoffs"))
               .select("q_block", F.col("cutoffs.cutoff").alias("cutoffs")).checkpoint())

    def resolve(batches):
        for pair in pairs(batches):
            scores, off = _estimates(pair)
            scores[scores + off[:, None] < np.array(pair.row["cutoffs"])[:, None]] = -np.inf
            left, right = np.nonzero(scores > -np.inf)
            exact = np.full(scores.shape, np.iinfo(np.int64).min)
            q, c = pair.queries.astype(np.int64), pair.candidates.astype(np.int64)
            for at in range(0, len(left), 100_000):
                i, j = left[at:at + 100_000], right[at:at + 100_000]
                exact[i, j] = (q[i] * c[j]).sum(1)
            yield from _entries(pair, exact, k)

    found = beside_each_other(queries.join(cutoffs, "q_block"), candidates).mapInArrow(
        resolve, FOUND.replace("score double", "score long"))
    return nearest(found, k)


def _entries(pair: Pair, exact: np.ndarray, k: int):
    """A list's k best exact scores for each query."""
    for at, row in enumerate(exact):
        own = np.flatnonzero(row > np.iinfo(np.int64).min)
        own = own[np.lexsort((pair.ids[own], -row[own]))][:k]
        batch = pair.found(np.full(len(own), at), own, row[own])
        yield batch.set_column(4, "score", pa.array(row[own]))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return exact_top_k(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)
