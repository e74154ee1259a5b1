"""Small relational helpers: null-safe joins, ranked ordering and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelake.session import shared_folder

# Small sides up to this many rows are broadcast by bounded_broadcast_join.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def null_safe_inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on `keys` where NULL matches NULL; each key appears once.

    The right side's key columns are renamed first, so no ambiguous references
    are left. Spark plans `<=>` as an equi-join (hash or sort-merge, or a
    broadcast when adaptive execution sees a small side).
    """
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def score_order(score: str, ties: Sequence[str]) -> list[Column]:
    """Ascending score with NULL scores last, then ascending ties, NULL first."""
    return [F.col(score).asc_nulls_last()] + [F.col(t).asc_nulls_first() for t in ties]


def key_order(keys: Sequence[str]) -> list[Column]:
    """Ascending keys with NULL first (binary string order)."""
    return [F.col(k).asc_nulls_first() for k in keys]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First k rows in `order`; planned as a per-task top-k and a k-row merge."""
    return df.orderBy(*order).limit(k)


def bounded_broadcast_join(large: DataFrame, small: DataFrame, on, how: str = "inner",
                           max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join `small` into `large`, broadcasting it only when it is proven small.

    `small` is materialised once in the session's shared checkpoint folder and
    counted; at most `max_rows` rows are broadcast, so `large` is joined where
    it is read. A bigger side is joined with an ordinary (shuffle) join.
    """
    shared_folder(small.sparkSession)
    small = small.checkpoint(eager=True)
    side = F.broadcast(small) if small.count() <= max_rows else small
    return large.join(side, on, how)
