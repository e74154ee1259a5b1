"""Generic DataFrame operators, parameterised by column names."""

from lodgelake.operators.columns import (
    MissingColumnsError,
    column_presence,
    conform,
    missing_columns,
    require_columns,
    select_columns,
)
from lodgelake.operators.numbering import sequential_ids
from lodgelake.operators.percentiles import exact_percentiles, histogram_stats, value_histogram
from lodgelake.operators.profiling import null_profile, parse_failures
from lodgelake.operators.relational import key_order, null_safe_inner_join, score_order, top_k

__all__ = [
    "MissingColumnsError", "column_presence", "conform", "exact_percentiles",
    "histogram_stats", "key_order", "missing_columns", "null_profile",
    "null_safe_inner_join", "parse_failures", "require_columns", "score_order",
    "select_columns", "sequential_ids", "top_k", "value_histogram",
]
