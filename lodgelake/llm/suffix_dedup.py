"""Remove strings of 50 bytes or more that an earlier document has too, by sorting suffixes.

The suffixes that may repeat are range-partitioned by their leading bytes, at
sampled splitters. Each bucket sorts its suffixes by multikey
quicksort; equal neighbours show which strings an earlier document has. The
leading bytes are those of the string's smallest gram, so equal strings always
meet in one bucket and no pair straddles a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lodgelake.llm.repeats import (
    RUNS,
    Units,
    removal_spans,
    row_ids,
    settled_here,
    smallest_in_group,
    window_runs,
    with_candidates,
    with_spans,
)
from lodgelake.llm.text import (
    BYTE_VALUES,
    Block,
    RollingHash,
    blocks,
    keyed_texts,
    mix,
)

MATCH_BYTES = 50
GRAM_BYTES = 22
KEY_BYTES = 8
SORTED_AT_ONCE = 400_000
MAX_RUN = 64
# At least so many buckets, and several for each shuffle partition.
BUCKETS = 4096
BUCKETS_PER_PARTITION = 4
# One text in so many is looked at to place the splitters, which only balance the buckets.
SAMPLED_ONE_IN = 100
TOP_BIT = np.uint64(1 << 63)  # flipped, unsigned numbers sort as signed ones
SUFFIXES = "bucket int, leading long, row_id long, text_key long, start int, settled int, bytes binary"


def byte_units(block: Block) -> Units:
    return Units(BYTE_VALUES[block.data], block.starts, block.ends)


def multikey_groups(keys: np.ndarray) -> np.ndarray:
    """A number for each row of `keys` (suffixes as 8-byte keys), equal for equal rows and rising in their order.

    Multikey quicksort: sort by the first key, then only rows that are still
    tied by the next one, and so on.
    """
    group = np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    for number, key in enumerate(keys.T):
        if not len(tied):
            break
        order = np.lexsort((key[tied], group[tied])) if len(tied) < len(keys) else np.argsort(key, kind="stable")
        rows = tied[order]
        old, value = group[rows], key[rows]
        new_group = np.r_[True, old[1:] != old[:-1]]
        new = new_group | np.r_[True, value[1:] != value[:-1]]
        first = np.flatnonzero(new)
        # A row's number is its old one plus how many tied rows of that group sort before its key.
        base = np.maximum.accumulate(np.where(new_group, np.arange(len(rows)), 0))
        begin = np.repeat(first, np.diff(np.r_[first, len(rows)]))
        group[rows] = old + begin - base
        # Groups whose rows are equal to their end are done, like single rows; most ties are such.
        equal = (keys[rows, number + 1:] == keys[rows[begin], number + 1:]).all(1)
        tied = rows[~np.repeat(np.logical_and.reduceat(equal, first), np.diff(np.r_[first, len(rows)]))]
    return group


def suffix_keys(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The first `width` bytes from each start as big-endian 8-byte keys, filled up with zeros."""
    n_keys = -(-width // KEY_BYTES)
    padded = np.r_[data, np.zeros(n_keys * KEY_BYTES, np.uint8)].astype(np.uint64)
    every = np.zeros(len(padded) - KEY_BYTES + 1, np.uint64)
    for place in range(KEY_BYTES):
        every |= padded[place:place + len(every)] << np.uint64(56 - 8 * place)
    keys = every[starts[:, None] + np.arange(0, width, KEY_BYTES)]
    unused = n_keys * KEY_BYTES - width
    keys[:, -1] &= np.uint64(2**64 - (1 << 8 * unused))
    return keys


def _suffixes(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """Runs of neighbouring suffixes that may repeat, with their bytes and the leading bytes they meet by.

    A run without bytes is settled: an earlier document of the same block has
    it. Only such a run gives its number of suffixes; the others' follow from their bytes.
    """
    splitters = _splitters(texts, width, gram)
    texts, candidates = with_candidates(texts, byte_units, width, gram)

    def find(batches):
        for block in blocks(batches):
            units = byte_units(block)
            runs = candidates(block, units)
            starts, run = runs.windows()
            if not len(starts):
                continue
            ids, rolling = row_ids(block), RollingHash(units.values)
            own = ids[runs.doc[run]]
            known = settled_here(mix(rolling.ranges(starts, starts + width)), own)
            apart = (starts[1:] != starts[:-1] + 1) | (known[1:] != known[:-1]) | (~known[1:] & (run[1:] != run[:-1]))
            apart |= ~known[1:] & ((starts[1:] - runs.first[run[1:]]) % MAX_RUN == 0)
            first = np.flatnonzero(np.r_[True, apart])
            last = np.r_[first[1:], len(starts)] - 1
            a, b, settled, run = starts[first], starts[last] + 1, known[first], run[first]
            leading = _leading(block.data, mix(rolling.windows(gram)), runs.gram[run], a, width - gram + 1)
            data, doc = block.data.tobytes(), runs.doc[run]
            strings = [None if s else data[x:y] for x, y, s in zip(a.tolist(), (b + width - 1).tolist(), settled.tolist(), strict=True)]
            offset, leading = block.starts[doc], (leading ^ TOP_BIT).view(np.int64)
            # Settled runs have nothing to meet, so they are dealt out evenly.
            leading[settled] = 0
            # Leading bytes frequent enough to be several borders share the buckets between them, dealt by the whole gram.
            low, high = (np.searchsorted(splitters, leading, side) for side in ("left", "right"))
            dealt = low + (runs.gram[run] % (high - low + 1).astype(np.uint64)).astype(np.int64)
            bucket = np.where(settled, a % (len(splitters) + 1), dealt).astype(np.int32)
            length = np.where(settled, b - a, 0).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket), pa.array(leading), pa.array(ids[doc]),
                 block.rows.column("text_key").take(pa.array(doc)), pa.array((a - offset).astype(np.int32)),
                 pa.array(length), pa.array(strings, pa.binary())],
                ["bucket", "leading", "row_id", "text_key", "start", "settled", "bytes"])

    return texts.mapInArrow(find, SUFFIXES)


def _splitters(texts: DataFrame, width: int, gram: int) -> np.ndarray:
    """Borders of about equally full ranges of leading bytes, from the grams of a few texts.

    Very frequent leading bytes are several borders in a row.
    """
    buckets = max(BUCKETS, BUCKETS_PER_PARTITION * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    few = texts.where(F.abs(F.xxhash64("row_id", "text_key")) % SAMPLED_ONE_IN == 0)

    def sample(batches):
        for block in blocks(batches):
            runs = window_runs(byte_units(block), width, gram)
            if len(runs.gram):
                grams = mix(RollingHash(byte_units(block).values).windows(gram))
                leading = _leading(block.data, grams, runs.gram, runs.first, width - gram + 1)[::16]
                yield pa.RecordBatch.from_arrays([pa.array((leading ^ TOP_BIT).view(np.int64))], ["leading"])

    borders = np.arange(1, buckets) / buckets
    found = few.mapInArrow(sample, "leading long").select(F.percentile_approx("leading", borders.tolist(), 5 * buckets)).first()[0]
    return np.array(found or [], np.int64)


def _leading(data: np.ndarray, grams: np.ndarray, wanted: np.ndarray, starts: np.ndarray, reach: int) -> np.ndarray:
    """The first 8 bytes of the wanted gram, which lies within `reach` places of each start."""
    place, left = starts.copy(), np.arange(len(starts))
    for step in range(reach):
        at = starts[left] + step
        place[left] = at
        left = left[grams[at] != wanted[left]]
    return suffix_keys(data, place, KEY_BYTES)[:, 0]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """Rows sorted by their leading bytes in bounded chunks, and whether the next chunk goes on with the last ones."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n * MAX_RUN // 4 < SORTED_AT_ONCE:
            continue
        table = pa.Table.from_batches(held)
        leading = np.asarray(table.column("leading"))
        cut = int(np.searchsorted(leading, leading[-1]))
        yield table.slice(0, cut or n), not cut
        held = table.slice(cut).to_batches() if cut else []
        n = n - cut if cut else 0
    if held:
        yield pa.Table.from_batches(held), False


def repeated_strings(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """Runs of window starts to remove: row_id, text_key, start, end, counted in bytes."""
    def compare(batches):
        seen_keys, seen_ids = np.zeros((0, -(-width // KEY_BYTES)), np.uint64), np.zeros(0, np.int64)
        for table, goes_on in _chunks(batches):
            table = table.combine_chunks()
            strings = table.column("bytes").combine_chunks()
            settled = np.asarray(strings.is_null())
            ids, start, sizes = (np.asarray(table.column(c)) for c in ("row_id", "start", "settled"))
            end = start + np.where(settled, sizes, np.asarray(pc.binary_length(strings).fill_null(0)) - width + 1)
            # A whole run that an earlier document has needs no closer look.
            same = np.asarray(strings.dictionary_encode().indices.fill_null(-1))
            settled |= ~settled & (ids > smallest_in_group(same, ids))
            data = np.frombuffer(b"".join(strings.filter(pa.array(~settled)).to_pylist()), np.uint8)
            sizes = np.where(settled, 0, end - start)
            lengths = np.where(settled, 0, sizes + width - 1)
            begins = np.cumsum(lengths) - lengths
            row = np.repeat(np.arange(len(ids)), sizes)
            step = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
            keys = np.concatenate([suffix_keys(data, begins[row] + step, width), seen_keys])
            all_ids = np.concatenate([ids[row], seen_ids])
            gone = np.zeros(len(row), bool)
            if len(keys):
                group = multikey_groups(keys)
                least = smallest_in_group(group, all_ids)
                gone = (all_ids > least)[:len(row)]
                if goes_on:
                    _, one = np.unique(group, return_index=True)
                    seen_keys, seen_ids = keys[one], least[one]
            if not goes_on:
                seen_keys, seen_ids = seen_keys[:0], seen_ids[:0]
            row, step = row[gone], step[gone]
            new = np.r_[True, (row[1:] != row[:-1]) | (step[1:] != step[:-1] + 1)] if len(row) else np.zeros(0, bool)
            first = np.flatnonzero(new)
            last = np.r_[first[1:], len(row)] - 1 if len(row) else first
            rows = np.r_[np.flatnonzero(settled), row[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array(np.asarray(table.column("text_key"))[rows]),
                 pa.array(np.r_[start[settled], start[row[first]] + step[first]].astype(np.int32)),
                 pa.array(np.r_[end[settled], start[row[first]] + step[last] + 1].astype(np.int32))],
                ["row_id", "text_key", "start", "end"])

    # Within a bucket the smaller ids come first, so what a chunk hands on holds for all later rows.
    suffixes = _suffixes(texts, width, gram)
    buckets = suffixes.repartition("bucket").sortWithinPartitions("leading", "row_id")
    return buckets.mapInArrow(compare, "row_id long, text_key long, start int, end int")


def _cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])


def remove_repeated_strings(docs: DataFrame, width: int = MATCH_BYTES, gram: int = GRAM_BYTES, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """All columns of `docs`, with n_bytes, n_removed, n_spans and the bytes `kept` of each text (binary).

    A byte goes if it lies in a string of `width` bytes that also starts in a
    document with a smaller id; strings are judged on the texts as given.
    `n_spans` counts the maximal removed runs. NULL texts are empty. Documents
    without an id come after all others; rows that share an id take nothing
    from each other. Columns of `docs` with the names of new ones are replaced.
    """
    texts = keyed_texts(docs, id_col, text_col)
    spans = removal_spans(repeated_strings(texts, width, gram), width)

    @F.pandas_udf("binary")
    def cut(text, spans):
        return text.__class__([_cut(t.encode(), [(s["start"], s["end"]) for s in own])
                               for t, own in zip(text, spans, strict=True)], dtype=object)

    rows = keyed_texts(docs.drop("n_bytes", "n_removed", "n_spans", "kept"), id_col, text_col, whole_rows=True)
    spans_of = F.coalesce("spans", F.array().cast(RUNS)).alias("spans")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return with_spans(rows, spans).select("row", "text", spans_of).select(
        "row.*", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), cut("text", "spans").alias("kept"))


@F.pandas_udf(StringType())
def whole_characters(kept: pd.Series) -> pd.Series:
    """Kept bytes as text, without characters of which only a part was kept."""
    return kept.map(lambda b: b.decode("utf-8", "ignore"))


def documents_without_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated strings are gone."""
    kept = remove_repeated_strings(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
