"""Remove passages of 50 words or more that an earlier document has too.

Every window of 50 words that may repeat gets a Rabin-Karp hash. Spark groups
the hashes to find the first document of each; in all later ones the window's
words go, and overlapping windows merge into maximal removal intervals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgelake.llm.repeats import (
    Units,
    removal_spans,
    row_ids,
    rows_with_spans,
    settled_here,
    with_candidates,
    with_spans,
)
from lodgelake.llm.text import Block, RollingHash, blocks, keyed_texts, mix, original_id, string_array, words

WINDOW_WORDS = 50
GRAM_WORDS = 12


def word_units(block: Block) -> Units:
    found = words(block)
    return Units(found.hashes, found.doc_starts, found.doc_ends)


def repeated_windows(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """Runs of window starts to remove: row_id, text_key, start, end, counted in words."""
    texts, candidates = with_candidates(texts, word_units, width, gram)

    def hash_windows(batches):
        for block in blocks(batches):
            units = word_units(block)
            runs = candidates(block, units)
            starts, run = runs.windows()
            if not len(starts):
                continue
            ids, doc = row_ids(block), runs.doc[run]
            hashes = mix(RollingHash(units.values).ranges(starts, starts + width))
            # What an earlier document of this block has is settled here; only the rest is compared further.
            known = settled_here(hashes, ids[doc])
            hashes = np.where(known, mix((ids[doc] * 31 + doc).astype(np.uint64)), hashes)
            new = np.r_[True, (starts[1:] != starts[:-1] + 1) | (hashes[1:] != hashes[:-1]) | (known[1:] != known[:-1])]
            first, last = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(starts)] - 1
            doc, known, offset = doc[first], known[first], units.starts[doc[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[first].view(np.int64)), pa.array(ids[doc]), block.rows.column("text_key").take(pa.array(doc)),
                 pa.array((starts[first] - offset).astype(np.int32)), pa.array((starts[last] + 1 - offset).astype(np.int32)),
                 pa.array(known)], ["hash", "row_id", "text_key", "start", "end", "known"])

    hashed = texts.mapInArrow(hash_windows, "hash long, row_id long, text_key long, start int, end int, known boolean")
    # Copies within a block are settled by now, so a passage found everywhere has about one row a block here.
    first_id = F.min("row_id").over(Window.partitionBy("hash"))
    return hashed.withColumn("first_id", first_id).where("known OR row_id > first_id").select("row_id", "text_key", "start", "end")


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS, gram: int = GRAM_WORDS, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the words `kept`, joined by single spaces.

    A word goes if it lies in a window of `width` words that also occurs in a
    document with a smaller id. Windows are judged on the texts as given, and
    compared by a 64-bit hash. Words are what white space separates. NULL and
    empty texts have no words. Documents without an id come after all others;
    rows that share an id take nothing from each other. Other columns are not
    read.
    """
    texts = keyed_texts(docs, id_col, text_col)
    spans = removal_spans(repeated_windows(texts, width, gram), width)

    def remove(batches):
        for block, spans in rows_with_spans(batches):
            found, data = words(block), block.data.tobytes()
            sizes, kept, removed = found.doc_ends - found.doc_starts, [], []
            for start, end, own in zip(found.doc_starts.tolist(), found.doc_ends.tolist(), spans, strict=True):
                stays = np.ones(end - start, bool)
                for a, b in own:
                    stays[a:b] = False
                at = np.flatnonzero(stays) + start
                kept.append(b" ".join([data[a:b] for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist(), strict=True)]))
                removed.append(end - start - len(at))
            yield pa.RecordBatch.from_arrays([block.rows.column("row_id"), pa.array(sizes.astype(np.int64)),
                                              pa.array(removed, pa.int64()), string_array(kept)],
                                             ["row_id", "n_words", "n_removed", "kept"])

    done = with_spans(texts, spans).mapInArrow(remove, "row_id long, n_words long, n_removed long, kept string")
    return done.select(original_id().alias("doc_id"), "n_words", "n_removed", "kept")


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are gone."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
