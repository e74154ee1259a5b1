"""Bring what every task has summed up together, a few tasks at a time."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lodgelake.session import shared_folder

# So many summaries meet in one task; more of them meet in several steps.
FAN_IN = 32


def gathered(rows: DataFrame, summarise: Callable[[Iterator[pa.RecordBatch]], object | None],
             merge: Callable[[object, object], object]) -> object | None:
    """One value for all rows: each task summarises its own, and pairs of summaries are merged until one is left.

    A summary must not grow with the rows. No task merges more than about
    FAN_IN of them, and the driver gets the last one only. None: no rows.
    """
    def packed(value: object | None) -> Iterator[pa.RecordBatch]:
        if value is not None:
            yield pa.RecordBatch.from_pydict({"summary": pa.array([pickle.dumps(value)], pa.binary())})

    def merge_all(batches):
        found = None
        for batch in batches:
            for entry in batch.column(0):
                value = pickle.loads(entry.as_py())
                found = value if found is None else merge(found, value)
        yield from packed(found)

    shared_folder(rows.sparkSession)
    parts = rows.mapInArrow(lambda batches: packed(summarise(batches)), "summary binary").checkpoint()
    left = parts.count()
    while left > 1:
        left = -(-left // FAN_IN)
        parts = parts.repartition(left).mapInArrow(merge_all, "summary binary")
    found = parts.collect()
    return pickle.loads(found[0].summary) if found else None
