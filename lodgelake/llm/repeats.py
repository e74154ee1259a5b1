"""What the two removers of repeated passages share: candidate windows, and removal by spans.

A window is a fixed number of neighbouring units (words or bytes) of one text.
Of the short grams inside a window the one with the smallest hash stands for
it; equal windows have equal ones, and neighbouring windows mostly share it. So
a window can only repeat in another text if its smallest gram does, which
leaves few windows to compare in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelake.llm.text import Block, RollingHash, blocks, mix, sliding_min
from lodgelake.operators.relational import bounded_broadcast_join
from lodgelake.session import shared_folder

# So many repeated grams, 8 bytes each, are sent to every task; more of them are joined to the texts instead.
MAX_BROADCAST_GRAMS = 12_000_000
# Grams are counted by the upper 48 bits of their hashes, which shuffle smaller; the few that meet by chance only add candidates.
COUNTED_BITS = -(1 << 16)
RUNS = "array<struct<start:int,end:int>>"


@dataclass
class Units:
    """A hash for each unit of a block, and where each document's units start and end."""

    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass
class WindowRuns:
    """Neighbouring windows with the same smallest gram: their starts are first .. last - 1."""

    gram: np.ndarray
    first: np.ndarray
    last: np.ndarray
    doc: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> WindowRuns:
        return WindowRuns(self.gram[chosen], self.first[chosen], self.last[chosen], self.doc[chosen])

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The start of every window, and the number of its run."""
        sizes = self.last - self.first
        run = np.repeat(np.arange(len(sizes)), sizes)
        return np.arange(len(run)) - (np.cumsum(sizes) - sizes)[run] + self.first[run], run


def window_runs(units: Units, width: int, gram: int) -> WindowRuns:
    least = sliding_min(mix(RollingHash(units.values).windows(gram)), width - gram + 1)
    whole = units.ends - units.starts >= width
    inside = np.zeros(len(least) + 2, np.int8)  # windows that lie within one document, with an edge on both sides
    inside[units.starts[whole] + 1] = 1
    inside[units.ends[whole] - width + 2] -= 1
    inside = np.cumsum(inside, dtype=np.int8).astype(bool)
    new = np.r_[True, least[1:] != least[:-1], True] if len(least) else np.ones(1, bool)
    first = np.flatnonzero(inside[1:-1] & (new[:-1] | ~inside[:-2]))
    last = np.flatnonzero(inside[1:-1] & (new[1:] | ~inside[2:])) + 1
    return WindowRuns(least[first], first, last, np.searchsorted(units.starts, first, "right") - 1)


def counted(grams: np.ndarray) -> np.ndarray:
    return grams & np.int64(COUNTED_BITS).view(np.uint64)


def smallest_in_group(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For every entry, the smallest value among the entries with its key."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    out = np.empty_like(values)
    out[order] = np.repeat(np.minimum.reduceat(values[order], starts), sizes)
    return out


def settled_here(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows a smaller id of the same block has too.

    Each hash looks up one place of a table, which holds a window with the
    smallest id seen there; where two hashes share a place, one stays open.
    """
    bits = max(1, (8 * len(hashes)).bit_length())
    place = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    falling = np.arange(len(ids), dtype=np.int32)[::-1]
    if (ids[1:] < ids[:-1]).any():
        falling = np.argsort(-ids, kind="stable").astype(np.int32)
    table = np.zeros(1 << bits, np.int32)
    table[place[falling]] = falling  # the last one written, with the smallest id, stays
    first = table[place]
    return (hashes[first] == hashes) & (ids[first] < ids)


def row_ids(block: Block) -> np.ndarray:
    return np.asarray(block.rows.column("row_id"))


def repeated_grams(texts: DataFrame, units: Callable[[Block], Units], width: int, gram: int) -> DataFrame:
    """Smallest grams of windows that occur in rows of different ids."""
    def grams(batches):
        for block in blocks(batches):
            runs = window_runs(units(block), width, gram)
            if not len(runs.gram):
                continue
            order = np.argsort(runs.gram)
            found, ids = counted(runs.gram[order]), row_ids(block)[runs.doc[order]]
            starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
            several = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
            yield pa.RecordBatch.from_arrays([pa.array(found[starts].view(np.int64)), pa.array(several)], ["gram", "several"])

    # Nearly all grams are new, so they are dealt out as they are, without adding up in each task first.
    return (texts.select("row_id", "text").mapInArrow(grams, "gram long, several boolean").repartition("gram")
            .groupBy("gram").agg(F.count("*").alias("n"), F.max("several").alias("several"))
            .where("several OR n > 1").select("gram"))


def with_candidates(texts: DataFrame, units: Callable[[Block], Units], width: int, gram: int,
                    max_broadcast: int = MAX_BROADCAST_GRAMS) -> tuple[DataFrame, Callable[[Block, Units], WindowRuns]]:
    """The texts, and how a task finds the windows of a block that may repeat in another text.

    The repeated grams go to every task while they are few enough; beyond
    `max_broadcast` they are joined to the grams of the texts, and the texts
    get the windows found as one more column.
    """
    shared_folder(texts.sparkSession)
    repeated = repeated_grams(texts, units, width, gram).checkpoint()
    if repeated.count() <= max_broadcast:
        grams = np.sort(repeated.toArrow().column(0).to_numpy().view(np.uint64))
        sent = texts.sparkSession.sparkContext.broadcast(grams)

        def look_up(block: Block, found: Units) -> WindowRuns:
            runs, known = window_runs(found, width, gram), sent.value
            wanted = counted(runs.gram)
            at = np.searchsorted(known, wanted)
            return runs[known[np.minimum(at, len(known) - 1)] == wanted] if len(known) else runs[:0]

        return texts, look_up

    def place(batches):
        for block in blocks(batches):
            found = units(block)
            runs = window_runs(found, width, gram)
            offset = found.starts[runs.doc]
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.gram.view(np.int64)), block.rows.column("row_id").take(pa.array(runs.doc)),
                 block.rows.column("text_key").take(pa.array(runs.doc)), pa.array((runs.first - offset).astype(np.int32)),
                 pa.array((runs.last - offset).astype(np.int32))], ["gram", "row_id", "text_key", "start", "end"])

    placed = texts.mapInArrow(place, "gram long, row_id long, text_key long, start int, end int").join(
        repeated.withColumnRenamed("gram", "repeated"), F.col("gram").bitwiseAND(COUNTED_BITS) == F.col("repeated"))
    runs = placed.groupBy("row_id", "text_key").agg(F.collect_set(F.struct("start", "end", "gram")).alias("runs"))

    def read(block: Block, found: Units) -> WindowRuns:
        column = block.rows.column("runs")
        entries, doc = column.flatten(), np.repeat(np.arange(len(column)), np.asarray(column.value_lengths().fill_null(0)))
        start, end, grams = (np.asarray(entries.field(k)) for k in range(3))
        order = np.lexsort((start, doc))
        return WindowRuns(grams.view(np.uint64), start + found.starts[doc], end + found.starts[doc], doc)[order]

    return texts.join(runs, ["row_id", "text_key"], "left"), read


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans as maximal ones."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > reach[:-1]]
    return starts[new], reach[np.r_[new[1:], True]]


def removal_spans(found: DataFrame, width: int) -> DataFrame:
    """`row_id`, `text_key` and the maximal spans of units to remove, from the starts of removable windows.

    `found` has a row per run of windows: row_id, text_key, start, end.
    """
    runs = found.groupBy("row_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def merge(batches):
        for batch in batches:
            merged = []
            for runs in batch.column(2):
                starts, ends = merge_spans(*(np.asarray(runs.values.field(k)) for k in range(2)))
                # Windows cover `width` units each, so spans that were apart may touch now.
                starts, ends = merge_spans(starts, ends + width - 1)
                merged.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
            spans = pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), spans], ["row_id", "text_key", "spans"])

    return runs.mapInArrow(merge, f"row_id long, text_key long, spans {RUNS}")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """`docs`, which has row_id and text_key, with the spans to remove from each text."""
    return bounded_broadcast_join(docs, spans, ["row_id", "text_key"], "left")


def rows_with_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, list[list[tuple[int, int]]]]]:
    for block in blocks(batches):
        yield block, [[(s["start"], s["end"]) for s in found or []] for found in block.rows.column("spans").to_pylist()]
