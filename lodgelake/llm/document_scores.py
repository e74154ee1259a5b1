"""How likely every document is under a recurrent language model that is learnt from the corpus itself.

All training texts take part. They are counted first. Then each task trains its
own copy of the model on its texts by truncated backpropagation, and the copies
are averaged; this is done for one share of the texts after the other. A text
is scored as a whole, the model's state being carried from its start to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.llm.gather import gathered
from lodgelake.llm.recurrent_model import Layout, Learner, Weights, first_weights, lay_out, log_probabilities
from lodgelake.llm.text import Block, blocks, lower_ascii, words
from lodgelake.session import new_run_folder

# At most so many of the most frequent words are known to every task; the counts of all others are joined.
COMMON_WORDS = 1 << 18
MODEL_WORDS = 1024
WORD_CLASSES = 10
# All words outside the model are classed by these bits of their last byte, which differ between languages and styles.
CLASS_BITS = 31
ROUNDS = 3
# Training reads longer texts in pieces of so many words. Scoring doesn't cut them.
PIECE_WORDS = 1024
CHUNK_WORDS = 1 << 22
END = 0  # the key of a text's end, which counts as a word
SMOOTHING = 0.1


def word_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of a block and each text's end: its hash, with the class in the lowest bits. And how many each text has."""
    data = lower_ascii(block.data)
    found = words(block, data)
    mask = np.uint64(CLASS_BITS)
    keys = (found.hashes & ~mask) | (data[found.ends - 1].astype(np.uint64) & mask)
    return np.insert(keys, found.doc_ends, END).view(np.int64), found.doc_ends - found.doc_starts + 1


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Keys, texts' sizes and ids of whole texts, about CHUNK_WORDS words at a time."""
    held, size = [], 0
    for block in blocks(batches):
        held.append((*word_keys(block), block.rows.column("doc_id")))
        size += len(held[-1][0])
        if size >= CHUNK_WORDS:
            yield _joined(held)
            held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    keys, sizes, ids = zip(*held, strict=True)
    return np.concatenate(keys), np.concatenate(sizes), pa.concat_arrays(ids)


def count_words(texts: DataFrame) -> DataFrame:
    """`key` and `n` of every different word, stored."""
    def count(batches):
        for keys, _, _ in chunks(batches):
            found, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["key", "n"])

    folder = new_run_folder(texts.sparkSession, "word-counts")
    texts.mapInArrow(count, "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n")).write.parquet(folder)
    return texts.sparkSession.read.parquet(folder)


@dataclass
class Vocabulary:
    """The common words by key, and what is known of all words together."""

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray  # the model's number for each: its own, or that of its class
    n_own: int
    n_words: int
    n_different: int
    class_log: np.ndarray  # per class, the log10 of what the smoothed counts of its words add up to

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and count of each word; the count is -1 where the word isn't common."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        common = self.keys[at] == keys
        symbols = np.where(common, self.symbols[at], self.n_own + (keys & CLASS_BITS))
        return symbols.astype(np.int16), np.where(common, self.counts[at], -1)


def _level() -> Column:
    """Counts in steps of a few percent, of which there are never more than a few hundred."""
    return F.floor(F.log2("n") * 16)


def build_vocabulary(counts: DataFrame) -> tuple[Vocabulary, Layout, np.ndarray, Column]:
    """The vocabulary, the model's classes, how often each symbol occurs, and which rows of `counts` are common words."""
    levels = counts.groupBy(_level().alias("level")).agg(F.count("*").alias("different"), F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    least, taken = 1 << 20, 0
    for row in levels:
        taken += row.different
        if taken > COMMON_WORDS:
            break
        least = row.level
    is_common = (_level() >= least) | (F.col("key") == END)
    table = counts.where(is_common).toArrow()
    keys, n = (np.asarray(table.column(c).combine_chunks(), dtype=np.int64) for c in ("key", "n"))
    if END not in keys:
        keys, n = np.r_[keys, END], np.r_[n, 0]
    order = np.lexsort((keys, -n, keys != END))[:MODEL_WORDS]  # the end always has a symbol of its own
    order = order[np.lexsort((keys[order], -n[order]))]
    symbols = len(order) + (keys & CLASS_BITS)
    symbols[order] = np.arange(len(order))

    weight = np.cumsum(np.sqrt(n[order] + 1.0))
    starts = np.searchsorted(weight, weight[-1] * np.arange(1, WORD_CLASSES) / WORD_CLASSES)
    layout = Layout(np.unique(np.r_[0, starts, len(order)]), len(order) + CLASS_BITS + 1)

    by_class = np.zeros((2, CLASS_BITS + 1), np.int64)
    for row in counts.groupBy(F.col("key").bitwiseAND(CLASS_BITS).alias("of")).agg(F.sum("n").alias("n"), F.count("*").alias("different")).collect():
        by_class[:, row.of] = row.n, row.different
    np.subtract.at(by_class[0], keys[order] & CLASS_BITS, n[order])
    np.subtract.at(by_class[1], keys[order] & CLASS_BITS, (n[order] > 0).astype(np.int64))
    sort = np.argsort(keys)
    vocabulary = Vocabulary(keys[sort], n[sort], symbols[sort], len(order), sum(r.n for r in levels), sum(r.different for r in levels),
                            np.log10(by_class[0] + SMOOTHING * (by_class[1] + 1)))
    return vocabulary, layout, np.r_[n[order], by_class[0]], is_common


def _before(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What precedes each word; before a text's first one stands an end."""
    starts = np.cumsum(sizes) - sizes
    before = np.r_[symbols[-1:], symbols[:-1]]
    before[starts] = symbols[-1]
    return before


def train(texts: DataFrame, vocabulary, layout: Layout, symbol_counts: np.ndarray, rounds: int = ROUNDS) -> Weights:
    """A model that has read every text once; `vocabulary` is a broadcast."""
    weights = first_weights(layout, symbol_counts)
    for turn in range(rounds):
        def learn(batches, weights=weights):
            learner, n = Learner(weights, layout), 0
            for keys, sizes, _ in chunks(batches):
                symbols = vocabulary.value.look_up(keys)[0]
                pieces = -(-sizes // PIECE_WORDS)
                cut = np.full(pieces.sum(), PIECE_WORDS)
                cut[np.cumsum(pieces) - 1] = sizes - (pieces - 1) * PIECE_WORDS
                learner.learn(lay_out(symbols, _before(symbols, sizes), cut))
                n += len(symbols)
            return (n, learner.weights.each()) if n else None

        def average(a, b):
            n = a[0] + b[0]
            return n, Weights(*a[1]).combined(Weights(*b[1]), a[0] / n).each()

        share = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == turn)
        found = gathered(share, learn, average)
        weights = Weights(*found[1]) if found else weights
    return weights


def score_documents(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Words are what white space separates, compared with A to Z in lower case by
    a 59-bit hash and their last byte; the end of each text counts as one more.
    `is_training` chooses the rows of `docs` to learn from. `score` is the
    log10 of the whole text's probability under the recurrent model,
    `base_score` that under smoothed word counts alone, n_known the words seen
    in training, and train_tokens all words there.

    NULL and empty texts consist of their end. Repeated rows and NULL ids keep a
    row each. Without training rows every word counts as unknown. A text is
    read by one task from start to end. Other columns are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text)
    learnt = docs.where(is_training).select(F.col(id_col).cast("long").alias("doc_id"), text)
    counts = count_words(learnt)
    vocabulary, layout, symbol_counts, is_common = build_vocabulary(counts)
    sent = spark.sparkContext.broadcast(vocabulary)
    weights = train(learnt, sent, layout, symbol_counts)

    def score(batches):
        known = sent.value
        for keys, sizes, ids in chunks(batches):
            symbols, n = known.look_up(keys)
            found = log_probabilities(weights, layout, lay_out(symbols, _before(symbols, sizes), sizes)) / np.log(10)
            common, alone = n >= 0, symbols >= known.n_own
            smoothed = np.where(common, np.log10(np.maximum(n, 0) + SMOOTHING), 0.0)
            found = found + np.where(alone, smoothed - known.class_log[keys & CLASS_BITS], 0.0)
            starts = np.cumsum(sizes) - sizes
            rare = np.r_[0, np.cumsum(np.add.reduceat(~common, starts, dtype=np.int64))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes.astype(np.int64)), pa.array(np.add.reduceat(n > 0, starts, dtype=np.int64)),
                 pa.array(np.add.reduceat(smoothed, starts)), pa.array(np.add.reduceat(found, starts)),
                 pa.ListArray.from_arrays(rare, keys[~common])], ["doc_id", "n_tokens", "n_known", "base", "model", "rare"])

    folder = new_run_folder(spark, "document-scores")
    scored = texts.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base double, model double, rare array<long>")
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    scored = spark.read.parquet(folder)
    # What the tasks could not know: the counts of the words that are not common.
    found = scored.select("row", F.explode("rare").alias("key")).join(counts.where(~is_common), "key", "left")
    found = found.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"), F.count("n").alias("more_known"))
    more, whole = F.coalesce("more", F.lit(0.0)), float(np.log10(vocabulary.n_words + SMOOTHING * (vocabulary.n_different + 1)))
    return scored.drop("rare").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_words).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * whole).alias("base_score"), (F.col("model") + more).alias("score"))


def is_held_out(id_col: str = "doc_id") -> Column:
    """A tenth of all documents, chosen by a checksum of the id; a missing id is not among them."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document, learnt from nine tenths of them."""
    scored = score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), ~is_held_out())
    return scored.select("doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
