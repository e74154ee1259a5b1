"""Texts as NumPy arrays: Arrow batches cut into byte blocks, words and rolling hashes.

Everything here works on one bounded block of documents inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids sort as integers; a missing id ranks after every real one.
NO_ID = 2**63 - 1
BLOCK_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def keyed_texts(docs: DataFrame, id_col: str, text_col: str, whole_rows: bool = False) -> DataFrame:
    """`row_id` (never NULL), `text_key` (64-bit hash of the text) and `text` (never NULL); if asked, the whole `row` too.

    The two keys name a row's result: rows that share id and text share it too,
    so repeated rows need no row numbers.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if whole_rows else []
    return docs.select(*row, F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("row_id"),
                       F.xxhash64(text).alias("text_key"), text.alias("text"))


def original_id(column: str = "row_id") -> Column:
    """The id as it was: NULL where `keyed_texts` had put a stand-in."""
    return F.when(F.col(column) != NO_ID, F.col(column))


@dataclass
class Block:
    """Some whole documents: their bytes on end, and where each starts and ends."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: pa.RecordBatch


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks of about `block_bytes`; a longer document is a block alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
        totals = np.cumsum(lengths)
        row = 0
        while row < batch.num_rows:
            before = totals[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(totals, before + block_bytes, "right")))
            part = batch.slice(row, stop - row)
            ends = totals[row:stop] - before
            yield Block(_data(part.column(column), int(ends[-1])), ends - lengths[row:stop], ends, part)
            row = stop


def _data(column: pa.Array, size: int) -> np.ndarray:
    if not size:
        return np.zeros(0, np.uint8)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_string(column.type) else np.int32)
    first = int(offsets[column.offset])
    return np.frombuffer(column.buffers()[2], np.uint8)[first:first + size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the next block."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        steps = np.full(1 << max(size - 1, 1).bit_length(), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:size]


class RollingHash:
    """Rabin-Karp hashes of any ranges of a sequence, modulo 2**64, from one prefix sum."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(BASE, len(values)), out=self.sums[1:])
        self.back = _power(pow(BASE, -1, 2**64), len(values) + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]

    def windows(self, width: int) -> np.ndarray:
        """The hash of every run of `width` values."""
        if len(self.sums) <= width:
            return np.zeros(0, np.uint64)
        return (self.sums[width:] - self.sums[:-width]) * self.back[:len(self.sums) - width]


@dataclass
class Words:
    """The words of a block: byte ranges, a hash each, and where each document's words start and end."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    doc_starts: np.ndarray
    doc_ends: np.ndarray


def words(block: Block, data: np.ndarray | None = None) -> Words:
    """Runs of bytes other than white space (space, tab to carriage return), never across documents."""
    data = block.data if data is None else data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    inner = block.starts[(block.starts > 0) & (block.starts < len(data))]
    cut = inner[inside[inner] & inside[inner + 1]]  # one document's last word touches the next one's first
    starts[cut] = ends[cut] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    hashes = mix(RollingHash(BYTE_VALUES[data]).ranges(starts, ends) + (ends - starts).astype(np.uint64))
    return Words(starts, ends, hashes, np.searchsorted(starts, block.starts), np.searchsorted(starts, block.ends))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbouring values."""
    if len(values) < width:
        return values[:0]
    least, span = values, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case, every other byte as it is."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def string_array(pieces: list[bytes]) -> pa.Array:
    return pa.array(pieces, pa.binary()).cast(pa.string())
