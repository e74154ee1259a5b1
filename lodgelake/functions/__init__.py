"""Column -> Column building blocks: tolerant parsing and room type rules."""

from lodgelake.functions.parsing import (
    DATE,
    EDGE_SPACE,
    INTEGER,
    NULL_TOKENS,
    NUMBER,
    null_tokens_to_null,
    safe_date,
    safe_double,
    safe_long,
    strip_edges,
)
from lodgelake.functions.room_types import (
    ROOM_TYPE_LABELS,
    bucket_choice,
    clean_room_type,
    fill_missing,
    impute_room_type,
    map_category,
    normalize_text,
    seeded_uniform,
    smoothed_ratio,
)

__all__ = [
    "DATE", "EDGE_SPACE", "INTEGER", "NULL_TOKENS", "NUMBER", "ROOM_TYPE_LABELS",
    "bucket_choice", "clean_room_type", "fill_missing", "impute_room_type",
    "map_category", "normalize_text", "null_tokens_to_null", "safe_date",
    "safe_double", "safe_long", "seeded_uniform", "smoothed_ratio", "strip_edges",
]
