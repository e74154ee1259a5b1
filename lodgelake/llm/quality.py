"""Text quality by logistic regression on hashed word n-grams, trained online with FTRL-proximal.

Words and single punctuation marks, alone and in neighbouring pairs, hash into
a fixed number of weights. A text's score is the sparse dot product of those
weights with its n-gram shares, squashed to 0..1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.llm.text import BYTE_VALUES, SPACE, Block, RollingHash, blocks, lower_ascii, mix

WEIGHT_BITS = 18
# At most so many labelled texts train a model; above it they are drawn by a hash of their id.
MAX_TRAINING_ROWS = 20_000
# Shares are small numbers; this scale lets one pass over the texts move the weights far enough.
SHARE_SCALE = 16.0
AGAIN = np.uint64(0x5851F42D4C957F2D)

WORDLIKE = np.zeros(256, bool)
WORDLIKE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def ngrams(block: Block) -> Iterator[np.ndarray]:
    """For each document, the weight numbers of its words, marks and neighbouring pairs of them.

    A word that repeats the one before it hashes as 'again', so that runs of
    any repeated word look alike.
    """
    data = lower_ascii(block.data)
    word, mark = WORDLIKE[data], ~WORDLIKE[data] & ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[block.starts] = True
    starts = word & (np.r_[True, ~word[:-1]] | first[:-1]) | mark if len(data) else word
    starts = np.flatnonzero(starts)
    edges = np.flatnonzero(np.r_[~word, True] | first)
    ends = edges[np.searchsorted(edges, starts, "right")] if len(starts) else starts
    ends = np.where(mark[starts], starts + 1, ends) if len(starts) else starts
    hashes = mix(RollingHash(BYTE_VALUES[data]).ranges(starts, ends))
    shift = np.uint64(64 - WEIGHT_BITS)
    for a, b in zip(np.searchsorted(starts, block.starts), np.searchsorted(starts, block.ends), strict=True):
        own = hashes[a:b].copy()
        own[1:][own[1:] == hashes[a:b][:-1]] = AGAIN
        pairs = mix(own[:-1] * np.uint64(3) + own[1:])
        yield (np.concatenate([own, pairs]) >> shift).astype(np.int64)


class FtrlProximal:
    """Logistic regression by follow-the-regularised-leader, one example at a time."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((1 << WEIGHT_BITS) + 1)  # the last one is the intercept
        self.n = np.zeros_like(self.z)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, features: np.ndarray, label: float) -> None:
        at, counts = np.unique(features, return_counts=True)
        at = np.append(at, len(self.z) - 1)
        share = np.append(counts * (SHARE_SCALE / max(len(features), 1)), 1.0)
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ share, -35, 35))) - label) * share
        sigma = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += gradient - sigma * w
        self.n[at] += gradient**2


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """The weights learnt from labelled texts, the intercept last.

    `labels` has one id and a 0/1 label a row; NULLs are left out. At most
    `max_rows` of them are used, those with the smallest hash of their id, so
    one task learns from them in that order. Without labelled texts every
    weight is 0, and so every score 0.5.
    """
    order = F.xxhash64("label_id")
    chosen = (labels.select(F.col(id_col).cast("long").alias("label_id"), F.col(label_col).cast("double").alias("label"))
              .dropna().orderBy(order, "label_id").limit(max_rows))
    texts = docs.select(F.col(id_col).cast("long").alias("label_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sample = (texts.join(F.broadcast(chosen), "label_id").repartition(1)
              .sortWithinPartitions(order, "label_id", F.xxhash64("text")))

    def learn(batches):
        model = FtrlProximal()
        for block in blocks(batches):
            for features, label in zip(ngrams(block), block.rows.column("label").to_pylist(), strict=True):
                model.learn(features, label)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights().astype(np.float32).tobytes()]})

    found = sample.mapInArrow(learn, "weights binary").collect()
    total = np.zeros((1 << WEIGHT_BITS) + 1, np.float32)
    for row in found:
        total += np.frombuffer(row.weights, np.float32)
    return total


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All columns of `docs` and a score from 0 to 1 of the whole text, higher for better.

    NULL and empty texts get the score of the intercept alone. An existing
    column named `score_col` is replaced; every row stays, repeated ones too.
    """
    @F.pandas_udf("double")
    def score(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(texts.fillna(""), pa.string())], ["text"])
        sums = [SHARE_SCALE * weights[f].mean(dtype=np.float64) if len(f) else 0.0
                for block in blocks(iter([batch])) for f in ngrams(block)]
        return texts.__class__(1 / (1 + np.exp(-np.clip(np.array(sums) + float(weights[-1]), -35, 35))))

    return docs.withColumn(score_col, score(F.col(text_col)))


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, chosen by a checksum of the id; a missing id is not among them."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def trained_weights(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights from the labelled documents that are not held out."""
    return train_quality(docs, labels.where(~is_held_out()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to measure it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    weights = trained_weights(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return (score_quality(docs.select("doc_id", "text"), weights)
            .select("doc_id", is_held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
