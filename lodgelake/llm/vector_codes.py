"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

All arithmetic on the parts is exact, in integers. The distances from each part
to a few fixed pivots are computed once and stored. In every round, the
distances from the pivots to the codebook's entries then bound how near an entry
can be (the triangle inequality), so that entries are tried in the order of
their bounds and most of them never are.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.llm.gather import gathered
from lodgelake.llm.vectors import matrix, of_one_length, usable_vectors
from lodgelake.operators.relational import bounded_broadcast_join
from lodgelake.session import new_run_folder

SCALE = 256
N_PARTS = 16
N_ENTRIES = 64
N_PIVOTS = 4
ROUNDS = 2
# Scaled components beyond this would let sums of squares leave 64 bits.
LARGEST = 2**26
CHUNK_ROWS = 4096


def distances(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The distance from every part to every point."""
    return np.sqrt(((parts[:, None] - points[None]) ** 2).sum(2))


def choose_pivots(entries: np.ndarray, n_pivots: int) -> np.ndarray:
    """Entries that lie far from each other: each is the one farthest from those before it."""
    chosen = entries[:1]
    while len(chosen) < min(n_pivots, len(entries)):
        chosen = np.concatenate([chosen, entries[[distances(entries, chosen).min(1).argmax()]]])
    return chosen


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every part, its nearest entry (ties to the smaller number) and the squared distance to it."""
    bounds = np.abs(to_pivots[:, :, None] - distances(entries, pivots).T.astype(np.float32)).max(1)
    bounds -= np.float32(1e-6) * (bounds.max(initial=0) + to_pivots.max(initial=0))  # more than rounding can add to them
    order = np.argsort(bounds, axis=1)
    bounds = np.maximum(bounds, 0)
    nearest, least = np.full(len(parts), len(entries)), np.full(len(parts), np.iinfo(np.int64).max)
    rows = np.arange(len(parts))
    for place in range(len(entries)):
        entry = order[rows, place]
        open_ = bounds[rows, entry].astype(np.float64) ** 2 <= least[rows]
        rows, entry = rows[open_], entry[open_]
        if not len(rows):
            break
        squared = ((parts[rows] - entries[entry]) ** 2).sum(1)
        better = (squared < least[rows]) | (squared == least[rows]) & (entry < nearest[rows])
        nearest[rows[better]], least[rows[better]] = entry[better], squared[better]
    return nearest, least


@dataclass
class Codebooks:
    """`entries` and `pivots` of each part position, both as position x number x components."""

    entries: np.ndarray
    pivots: np.ndarray

    def measure(self, vectors: np.ndarray) -> np.ndarray:
        """Distances from each part of each vector to the pivots of its position."""
        parts = vectors.reshape(len(vectors), len(self.pivots), -1)
        return np.stack([distances(parts[:, at], pivots) for at, pivots in enumerate(self.pivots)], 1).astype(np.float32)

    def assign(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parts, nearest entries and squared distances of stored vectors."""
        n_parts, _, size = self.entries.shape
        parts = matrix(batch.column("vector"), n_parts * size).astype(np.int64).reshape(-1, n_parts, size)
        to_pivots = matrix(batch.column("to_pivots"), n_parts * self.pivots.shape[1]).reshape(len(parts), n_parts, -1)
        found = [nearest_entries(parts[:, at], to_pivots[:, at], self.entries[at], self.pivots[at]) for at in range(n_parts)]
        return parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def improved(self, totals: np.ndarray | None) -> Codebooks:
        """Every used entry replaced by the mean of its parts, rounded down; `totals` ends with their count."""
        if totals is None:
            return self
        counts = totals[..., -1:]
        return Codebooks(np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), self.entries), self.pivots)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def chunks(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK_ROWS):
            yield batch.slice(at, CHUNK_ROWS)


def compress_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     n_parts: int = N_PARTS, n_entries: int = N_ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """`vec_id`, `label`, `codes` (an entry number for each part) and `error` of every usable vector, and the codebooks.

    Components are scaled by SCALE and rounded down. Each codebook begins with
    the parts of the vectors with the smallest ids and moves towards the means
    of what is assigned to it in each round. `error` is the squared distance
    between the scaled vector and what its codes stand for.

    Left out are rows without an id or a vector, and vectors that are empty or
    hold NULL or non-finite components. Repeated rows are coded like any other;
    shorter vectors count as filled up with zeros. With fewer vectors than
    entries the codebooks are as small. A component beyond LARGEST / SCALE is
    an error. Other columns are not read.
    """
    spark = rows.sparkSession
    vectors, width = of_one_length(usable_vectors(rows, id_col, vector_col, F.col(label_col).alias("label")), n_parts)
    scaled = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("int")))
    first = scaled.orderBy("vec_id", "vector").limit(n_entries).select("vector").collect()
    entries = np.array([r.vector for r in first], np.int64).reshape(len(first), n_parts, width // n_parts).swapaxes(0, 1)
    books = Codebooks(entries, np.stack([choose_pivots(e, N_PIVOTS) for e in entries]))

    def measure(batches):
        for batch in chunks(batches):
            ints = matrix(batch.column("vector"), width).astype(np.int64)
            if np.abs(ints).max(initial=0) > LARGEST:
                raise ValueError(f"a component is larger than {LARGEST // SCALE}")
            far = books.measure(ints).ravel()
            lists = pa.ListArray.from_arrays(np.arange(0, len(far) + 1, max(1, len(far) // len(ints)), dtype=np.int32), far)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "to_pivots"])

    folder = new_run_folder(spark, "vector-parts")
    label_type = scaled.schema["label"].dataType.simpleString()
    scaled.mapInArrow(measure, f"vec_id long, vector array<int>, label {label_type}, to_pivots array<float>").write.parquet(folder)
    stored = spark.read.parquet(folder)

    for _ in range(rounds):
        def total(batches, books=books):
            sums = None
            for batch in chunks(batches):
                parts, nearest, _ = books.assign(batch)
                sums = np.zeros((*books.entries.shape[:2], parts.shape[2] + 1), np.int64) if sums is None else sums
                counted = np.concatenate([parts, np.ones((*parts.shape[:2], 1), np.int64)], 2)
                np.add.at(sums, (np.arange(parts.shape[1]), nearest), counted)
            return sums

        books = books.improved(gathered(stored, total, np.add))

    def encode(batches):
        for batch in chunks(batches):
            parts, nearest, squared = books.assign(batch)
            cuts = np.arange(0, nearest.size + 1, parts.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.ListArray.from_arrays(cuts, nearest.astype(np.int32).ravel()),
                 pa.array(squared.sum(1))], ["vec_id", "label", "codes", "error"])

    return stored.mapInArrow(encode, f"vec_id long, label {label_type}, codes array<int>, error long"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings with its label."""
    coded, books = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    coded = coded.select("vec_id", code.alias("code"), "error", F.struct("label").alias("of_label")).checkpoint()
    by_label = coded.groupBy("of_label").agg(F.sum("error").alias("label_error"))
    return bounded_broadcast_join(coded, by_label, "of_label").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
