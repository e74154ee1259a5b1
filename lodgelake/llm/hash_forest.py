"""Approximate nearest neighbours by cosine with a forest of long hash strings.

Each tree writes a vector as a string of bits, one for the side of a random
plane it lies on, and keeps the strings sorted. A query descends every tree to
the entries that share its longest prefix, then climbs in all trees at once,
one bit at a time, until it has met enough candidates; their cosines are exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.llm.vectors import (
    CANDIDATE_ROWS,
    FOUND,
    QUERY_ROWS,
    beside_each_other,
    best_of_rows,
    matrix_blocks,
    nearest,
    pairs,
    usable_vectors,
)
from lodgelake.session import shared_folder

BITS = 32
# Both found by measuring recall on vectors that hardly cluster, the hard case; clustered ones need far less.
TREES = 32
MET_SHARE = 0.45


class HashForest:
    """Sorted hash strings of some vectors, one array a tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 0):
        random = np.random.default_rng(seed)
        self.planes = random.standard_normal((trees, vectors.shape[1], BITS))
        hashes = self.hashes(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """A hash string for each tree and vector, its first bit the highest."""
        places = 2.0 ** np.arange(BITS - 1, -1, -1)
        return np.array([((vectors @ p > 0) @ places).astype(np.int64) for p in self.planes]).reshape(len(self.planes), -1)

    def met(self, queries: np.ndarray, enough: int):
        """For each query, the rows met when climbing until there are `enough`, ties of a prefix included."""
        hashes = self.hashes(queries)
        prefixes = [(hashes >> bits) << bits for bits in range(BITS + 1)]
        ranges = np.array([[(np.searchsorted(s, p, "left"), np.searchsorted(s, p + (1 << bits), "left"))
                            for s, p in zip(self.sorted, prefix, strict=True)] for bits, prefix in enumerate(prefixes)])
        sizes = (ranges[:, :, 1] - ranges[:, :, 0]).sum(1)  # bits given up, query
        for query in range(len(queries)):
            for bits in range(int(np.argmax(sizes[:, query] >= enough)), BITS + 1):
                seen = np.zeros(self.sorted.shape[1], bool)
                for order, (low, high) in zip(self.order, ranges[bits, :, :, query], strict=True):
                    seen[order[low:high]] = True
                rows = np.flatnonzero(seen)
                if len(rows) >= enough:
                    break
            yield rows


def forest_neighbours(rows: DataFrame, is_query: Column, k: int, trees: int = TREES, met_share: float = MET_SHARE,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's k nearest rows found, by cosine: query_id, rank from 1, vec_id, score.

    Every block of candidates has a forest of its own, and a query meets at
    least `met_share` of its rows there (and more than k). Ties go to the
    smaller id; fewer than k candidates are all returned. Rows without an id or
    with a NULL, empty, zero or non-finite vector take no part. Repeated rows
    count each time, but a query never finds its own id.
    """
    shared_folder(rows.sparkSession)
    usable = usable_vectors(rows, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    candidates = matrix_blocks(usable, "c", CANDIDATE_ROWS).checkpoint()
    queries = matrix_blocks(usable.where(is_query), "q", QUERY_ROWS).checkpoint()

    def search(batches):
        for pair in pairs(batches):
            lengths, q_lengths = (np.linalg.norm(m, axis=1) for m in (pair.candidates, pair.queries))
            forest = HashForest(pair.candidates, trees)
            # A query's own rows may be among those met, so they come on top.
            own = np.array([np.count_nonzero(pair.ids == i) for i in pair.query_ids])
            enough = min(len(pair.ids), max(int(met_share * len(pair.ids)), k + int(own.max(initial=0))))
            for at, rows_met in enumerate(forest.met(pair.queries, enough)):
                rows_met = rows_met[pair.ids[rows_met] != pair.query_ids[at]]
                cosines = pair.candidates[rows_met] @ pair.queries[at] / (lengths[rows_met] * q_lengths[at])
                _, best = best_of_rows(cosines[None, :], pair.ids[rows_met], k)
                yield pair.found(np.full(len(best), at), rows_met[best], cosines[best])

    return nearest(beside_each_other(queries, candidates).mapInArrow(search, FOUND), k)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest found of every fiftieth embedding among all others."""
    return forest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)
