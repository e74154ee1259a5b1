"""Pack tokenized documents into fixed-length sequences whose mix of sources stays on target.

Each source is a queue of documents. Deficit round-robin serves the queues
window by window: a window owes every queue its target share of tokens, and
what a queue is still owed when the window closes (less than a token) is
carried into the next one. The deficit before window k follows from k alone,
so every task continues the round where it stands, whatever other tasks do.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from lodgelake.llm.text import blocks
from lodgelake.operators.relational import bounded_broadcast_join, top_k
from lodgelake.session import new_run_folder

SEQUENCE_TOKENS = 1024
WINDOW_TOKENS = 64 * SEQUENCE_TOKENS
TOKEN_BYTES = 4
MAX_QUEUES = 1000
PIECES = "array<struct<start:long,length:long,sequence_id:long,offset:long>>"


class Mixture:
    """How many tokens of each queue the first k windows take.

    While a queue lasts it is served at a rate of its weight; when it runs dry
    the others share its place in proportion. So every token is served once.
    """

    def __init__(self, totals: np.ndarray, weights: np.ndarray, window: int):
        self.totals, self.weights, self.window = totals, weights, window
        self.dry = totals / weights  # when each queue has run dry, in rounds
        rounds = np.unique(np.r_[0.0, self.dry])
        self.rounds = rounds
        self.output = np.array([np.minimum(weights * r, totals).sum() for r in rounds])
        self.n_windows = max(1, -(-int(totals.sum()) // window))
        self._served: dict[int, np.ndarray] = {}

    def served(self, k: int) -> np.ndarray:
        """Tokens that each queue has put into the first k windows."""
        if k not in self._served:
            if len(self._served) > 10_000:
                self._served.clear()
            r = np.inf if k >= self.n_windows else np.interp(k * self.window, self.output, self.rounds)
            due = self.totals if r == np.inf else np.where(self.dry <= r, self.totals, self.weights * r)
            self._served[k] = np.minimum(np.floor(due).astype(np.int64), self.totals)
        return self._served[k]

    def window_of(self, queue: int, place: int) -> int:
        """The window that takes the token at `place` of a queue."""
        output = np.interp(place / self.weights[queue], self.rounds, self.output)
        k = min(int(output // self.window), self.n_windows - 1)
        while self.served(k)[queue] > place:
            k -= 1
        while self.served(k + 1)[queue] <= place:
            k += 1
        return k


def sequence_of(place: int, total: int, length: int) -> tuple[int, int, int]:
    """Sequence, offset in it and its size for a place in the packed stream.

    The last tokens that fill no sequence form shorter ones with a power of two
    of tokens each, so nothing is padded.
    """
    full = total // length
    if place < full * length:
        return place // length, place % length, length
    start, rest, number = full * length, total % length, full
    while True:
        size = 1 << (rest.bit_length() - 1)
        if place < start + size:
            return number, place - start, size
        start, rest, number = start + size, rest - size, number + 1


def cut(mixture: Mixture, queue: int, first: int, n_tokens: int, length: int) -> list[tuple[int, int, int, int]]:
    """(start, length, sequence, offset) of the pieces of a document that starts at `first` in its queue."""
    pieces, place, end, total = [], first, first + n_tokens, int(mixture.totals.sum())
    while place < end:
        k = mixture.window_of(queue, place)
        before, after = mixture.served(k), mixture.served(k + 1)
        at = int(before.sum() + (after - before)[:queue].sum()) + place - int(before[queue])
        stop = min(end, int(after[queue]))
        while place < stop:
            sequence, offset, size = sequence_of(at, total, length)
            n = min(stop - place, size - offset)
            pieces.append((place - first, n, sequence, offset))
            place, at = place + n, at + n
    return pieces


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """One row per document: its ids as little-endian 32-bit numbers, and its place in this task's queue."""
    def encode(batches):
        ids_of, part, queued = fast_encoder(tokenizer_path), TaskContext.get().partitionId(), {}
        for block in blocks(batches):
            queues, rows = block.rows.column("queue").to_pylist(), []
            for queue, text in zip(queues, block.rows.column("text").to_pylist(), strict=True):
                ids = np.array([*ids_of(text), end_id], "<u4").tobytes()
                n = len(ids) // TOKEN_BYTES
                rows.append((part, queued.get(queue, 0), n, ids))
                queued[queue] = queued.get(queue, 0) + n
            part_, before, n_tokens, ids = (list(c) for c in zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [*(block.rows.column(c) for c in ("doc_id", "source", "queue")), pa.array(part_, pa.int32()),
                 pa.array(before, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "source", "queue", "part", "before", "doc_tokens", "ids"])

    return docs.mapInArrow(encode, "doc_id long, source string, queue string, part int, before long, doc_tokens long, ids binary")


def with_queues(docs: DataFrame, weighted: Sequence[str], id_col: str, text_col: str, source_col: str) -> DataFrame:
    """doc_id, source, text and `queue`: the source, or '' for all sources but the weighted and the largest ones."""
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[source_col].cast("string"), F.lit("")).alias("source"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))
    order = [F.col("source").isin(list(weighted)).desc(), F.col("count").desc(), F.col("source")]
    queues = top_k(rows.groupBy("source").count(), order, MAX_QUEUES).select("source", F.col("source").alias("queue"))
    return rows.join(F.broadcast(queues), "source", "left").select("doc_id", "source", F.coalesce("queue", F.lit("")).alias("queue"), "text")


# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def fast_encoder(tokenizer_path: str) -> Callable[[str], list[int]]:
    """The ids of a text by a byte-level BPE tokenizer file, from a faster library that gives the same ids.

    That library refuses texts with about a million white-space characters in
    a row; the tokenizer itself encodes those.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    # The file writes every byte as a printable character: itself, or one of those from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in tokenizer.get_vocab().items() if piece not in special}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids_of(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            return tokenizer.encode(text, add_special_tokens=False).ids

    return ids_of


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 0, weights: Mapping[str, float] | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS, window_tokens: int = WINDOW_TOKENS, id_col: str = "doc_id",
         text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Cut all documents into pieces and place each piece in a sequence.

    `weights` gives the target share of each source; by default every window
    mirrors the whole corpus. A source without a weight counts as the smallest
    one given. Each token, an `end_id` after every document included, lies in
    one piece; `ids` has the piece's tokens as little-endian 32-bit numbers.

    NULL and empty texts have the end token alone. Documents without a source
    share one queue. Repeated rows are packed each for itself and NULL ids stay
    NULL; other columns are not read. The 1000 largest sources have a queue each,
    sources with a weight before all others; the rest share one queue.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "tokens")
    queued = with_queues(docs, list(weights or ()), id_col, text_col, source_col)
    tokenize(queued, tokenizer_path, end_id).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    parts = tokens.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("part_tokens"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("queued", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0))).drop("part_tokens")
    totals = {r.queue: r.total for r in tokens.groupBy("queue").agg(F.sum("doc_tokens").alias("total"))
              .orderBy("queue").collect()}
    numbers = {queue: i for i, queue in enumerate(totals)}
    counts = np.array(list(totals.values()), np.int64)
    least = min(weights.values()) if weights else None
    shares = np.array([weights.get(q, least) for q in totals] if weights else counts, np.float64)

    @F.pandas_udf(PIECES)
    def place(queue: pd.Series, first: pd.Series, n_tokens: pd.Series) -> pd.Series:
        mixture = Mixture(counts, shares, window_tokens)
        names = ("start", "length", "sequence_id", "offset")
        return pd.Series([[dict(zip(names, p, strict=True)) for p in cut(mixture, numbers[q], f, n, sequence_tokens)]
                          for q, f, n in zip(queue, first.tolist(), n_tokens.tolist(), strict=True)], dtype=object)

    placed = bounded_broadcast_join(tokens, parts, ["queue", "part"])
    pieces = placed.select("doc_id", "source", "doc_tokens", "ids",
                           F.explode(place("queue", F.col("queued") + F.col("before"), "doc_tokens")).alias("piece"))
    size = F.lit(TOKEN_BYTES)
    return pieces.select("doc_id", "source", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset",
                         F.substring("ids", (F.col("piece.start") * size + 1).cast("int"),
                                     (F.col("piece.length") * size).cast("int")).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 1024 byte-level tokens."""
    return pack(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
