"""Room type cleaning and the repeatable imputation draw."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgelake.functions.parsing import _col, strip_edges

# The four room type labels a clean listing carries, keyed by their
# normalized (outer whitespace removed, lower-cased) spelling.
ROOM_TYPE_LABELS = {
    "entire home/apt": "Entire home/apt",
    "private room": "Private room",
    "shared room": "Shared room",
    "hotel room": "Hotel room",
}

# Imputation buckets: a draw below each bound takes that label; the last
# label takes the rest. Each label gets a quarter of the draws.
DRAW_BUCKETS = (
    (0.25, "Entire home/apt"),
    (0.50, "Private room"),
    (0.75, "Shared room"),
)
DRAW_FALLBACK = "Hotel room"
DEFAULT_SEED = 42


def normalize_text(c: Column | str) -> Column:
    """Strip outer Unicode whitespace and lower-case; inner spacing stays."""
    return F.lower(strip_edges(c))


def map_category(c: Column | str, mapping: dict[str, str] = ROOM_TYPE_LABELS) -> Column:
    """Exact lookup of a normalized text in `mapping`; no match gives NULL."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def clean_room_type(c: Column | str) -> Column:
    """Recognised room type label, or NULL for unknown, missing or misspelt text."""
    return map_category(normalize_text(c))


def seeded_uniform(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Repeatable draw in [0, 1) from a key: first 32 bits of md5('<seed>:<key>').

    It depends only on the key, so it is the same however the data is split,
    on every rerun and on every engine that implements md5.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    top32 = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return top32 / F.lit(4294967296.0)


def bucket_choice(u: Column, buckets=DRAW_BUCKETS, fallback: str = DRAW_FALLBACK) -> Column:
    """First bucket whose upper bound exceeds `u` wins; otherwise `fallback`."""
    out = None
    for bound, label in buckets:
        out = F.when(u < bound, F.lit(label)) if out is None else out.when(u < bound, F.lit(label))
    return out.otherwise(F.lit(fallback))


def fill_missing(recognised: Column, drawn: Column) -> Column:
    """Keep a recognised label, otherwise take the drawn one."""
    return F.coalesce(recognised, drawn)


def impute_room_type(room_type: Column | str, key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Recognised room type label, else a label drawn from `key`; never NULL."""
    return fill_missing(clean_room_type(room_type), bucket_choice(seeded_uniform(key, seed)))


def smoothed_ratio(num: Column | str, den: Column | str, k: float = 1.0) -> Column:
    """num / (den + k); NULL when the shifted denominator is zero."""
    return F.try_divide(_col(num), _col(den) + F.lit(float(k)))
