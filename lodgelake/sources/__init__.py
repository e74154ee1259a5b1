"""Sources and sinks: raw exports (Parquet table or CSV files), stored layers, JDBC."""

from lodgelake.sources.layers import layer_exists, read_layer, write_keyed_layer, write_layer
from lodgelake.sources.raw import (
    SourceUnavailableError,
    clean_null_tokens,
    read_parquet,
    scan_export_csv,
    scan_export_csv_strict,
    scan_listings_table,
    scan_with_fallback,
)

__all__ = [
    "SourceUnavailableError", "clean_null_tokens", "layer_exists", "read_layer",
    "read_parquet", "scan_export_csv", "scan_export_csv_strict", "scan_listings_table",
    "scan_with_fallback", "write_keyed_layer", "write_layer",
]
