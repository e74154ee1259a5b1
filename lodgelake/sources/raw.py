"""Reading raw listing exports.

Two forms of the same data are supported:

* an export table already loaded to Parquet, whose `src_file` and `src_line`
  columns say where each record came from (`scan_listings_table`);
* the export CSV files themselves (`scan_export_csv`), read with a real CSV
  dialect - quoted line breaks, doubled quotes - where the record position
  is captured at the scan.

Either way every listing field stays text and the null tokens become NULL.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelake.functions.parsing import null_tokens_to_null
from lodgelake.operators.relational import bounded_broadcast_join
from lodgelake.plans.schema import POSITION_COLUMNS

CORRUPT_COLUMN = "_corrupt_record"
log = logging.getLogger(__name__)


class SourceUnavailableError(FileNotFoundError):
    """The export named by a path cannot be read."""


def clean_null_tokens(df: DataFrame, keep: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """Replace null tokens by NULL in every text column except `keep`."""
    cols = []
    for f in df.schema.fields:
        if f.name not in keep and isinstance(f.dataType, T.StringType):
            cols.append(null_tokens_to_null(df[f.name]).alias(f.name))
        else:
            cols.append(df[f.name])
    return df.select(*cols)


def read_parquet(spark: SparkSession, path: str, **options: bool) -> DataFrame:
    """Read a Parquet dataset, failing with an error that names the path."""
    try:
        return spark.read.options(**options).parquet(path)
    except (PySparkException, Py4JJavaError) as e:
        if _unreadable(e):
            raise SourceUnavailableError(f"cannot read {path}: {e}") from e
        raise


def scan_listings_table(spark: SparkSession, path: str) -> DataFrame:
    """A raw export table stored as Parquet, with null tokens as NULL."""
    return clean_null_tokens(read_parquet(spark, path))


def _root_uri(root: str) -> str:
    """The root as Spark spells file paths: 'file:/abs/path' for local files."""
    if urlparse(root).scheme:
        uri = root.rstrip("/")
        return "file:/" + uri[len("file:///"):] if uri.startswith("file:///") else uri
    return "file:" + os.path.abspath(root)


def _relative_path(path: str, root: str) -> Column:
    """A file path, as Spark gives it, relative to `root`."""
    prefix = _root_uri(root) + "/"
    # Spark gives paths percent-encoded, where a plus sign stands for itself.
    decoded = F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))
    fp = F.regexp_replace(decoded, "^file:///", "file:/")
    return F.when(fp.startswith(prefix), F.substring(fp, len(prefix) + 1, 1 << 20)).otherwise(fp)


def with_positions(df: DataFrame, root: str, path: str = "_metadata.file_path") -> DataFrame:
    """Add src_file (path relative to `root`) and src_line (1-based record
    position within its file). `path` names the column holding each record's
    file path.

    Multi-line CSV files are never split, so a file's records follow each other
    in one task, which counts them as they are read: one pass, no shuffle.
    """
    fields = [c for c in df.columns if c not in ("_metadata", path)]
    tagged = df.select(*fields, _relative_path(path, root).alias("src_file"))

    def count_records(batches):
        file, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            files = batch.column(batch.num_columns - 1)
            codes = np.asarray(files.dictionary_encode().indices)
            starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
            sizes = np.diff(np.r_[starts, len(codes)])
            lines = np.arange(1, len(codes) + 1) - np.repeat(starts, sizes)
            if files[0].as_py() == file:
                lines[:sizes[0]] += seen
            file, seen = files[-1].as_py(), int(lines[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lines, pa.int64())], [*batch.schema.names, "src_line"])

    schema = T.StructType([*tagged.schema.fields, T.StructField("src_line", T.LongType())])
    return tagged.mapInArrow(count_records, schema)


def with_positions_in_splits(df: DataFrame, root: str) -> DataFrame:
    """The same for files that several tasks read, each a split of the file.

    A first pass counts the records of every split, without parsing their
    fields. Running sums of the counts tell how many records lie before a split,
    so each task numbers its own where it reads them: no shuffle of records.
    Both passes must cut the files alike, which they do under unchanged
    settings; where they didn't, the scan fails.
    """
    split = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start")]
    seen = F.monotonically_increasing_id().alias("_seen")  # rises by 1 within a split
    counts = df.select(*split, seen).groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_rows"), F.min("_seen").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    fields = [c for c in df.columns if c != "_metadata"]
    placed = bounded_broadcast_join(df.select(*fields, *split, seen), counts, ["_file", "_start"], "left")
    place = F.col("_seen") - F.col("_first")
    line = F.when((place >= 0) & (place < F.col("_rows")), F.col("_before") + place + 1).otherwise(
        F.raise_error(F.lit("the export's files were cut differently while they were read; read them again")).cast("long"))
    return placed.select(*fields, _relative_path("_file", root).alias("src_file"), line.alias("src_line"))


def _csv_reader(spark: SparkSession, mode: str):
    return (spark.read
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("inferSchema", False)
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv")
            .option("mode", mode))


def export_header(spark: SparkSession, root: str) -> T.StructType:
    """Header of the export files under `root`: every field as text."""
    try:
        sch = _csv_reader(spark, "PERMISSIVE").csv(root).schema
    except AnalysisException as e:
        raise SourceUnavailableError(f"cannot read {root}: {e}") from e
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in sch.fields])


def scan_export_csv(spark: SparkSession, root: str, mode: str = "PERMISSIVE", one_line_records: bool = False) -> DataFrame:
    """Export CSV files under `root` as text columns plus src_file, src_line.

    PERMISSIVE pads short records with NULL and drops extra fields; FAILFAST
    stops at the first malformed record. All files need the same header: one
    whose columns are named or ordered otherwise fails the scan, because its
    values would land in the wrong columns.

    A record may span lines, so a file is read by one task. Where each record
    is known to fill one line, `one_line_records` lets several tasks share a
    file; a line break inside a value would then cut its record in two.
    """
    header = export_header(spark, root)
    df = _csv_reader(spark, mode).option("enforceSchema", False).option("multiLine", not one_line_records).schema(header).csv(root)
    df = df.select(*[c for c in header.fieldNames() if c not in POSITION_COLUMNS], "_metadata")
    return clean_null_tokens(with_positions_in_splits(df, root) if one_line_records else with_positions(df, root))


def scan_export_csv_strict(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Strict read: (accepted, rejected).

    A record with too few or too many fields is neither padded nor truncated:
    it goes to `rejected` as (src_file, src_line, record, fields...) with its
    raw text and whatever fields could be read, and every other record to
    `accepted`.
    """
    header = export_header(spark, root)
    schema = T.StructType(header.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
    df = (_csv_reader(spark, "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
          .option("enforceSchema", False)
          .schema(schema).csv(root))
    cols = [c for c in header.fieldNames() if c not in POSITION_COLUMNS]
    positioned = with_positions(df.select(*cols, CORRUPT_COLUMN, "_metadata"), root)
    accepted = clean_null_tokens(
        positioned.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN))
    rejected = positioned.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
        "src_file", "src_line", F.col(CORRUPT_COLUMN).alias("record"), *cols)
    return accepted, rejected


def _unreadable(error: Exception) -> bool:
    return isinstance(error, AnalysisException) or "FAILED_READ_FILE" in str(error)


def scan_with_fallback(spark: SparkSession, primary: str, fallback: str, scan=scan_listings_table
                       ) -> tuple[DataFrame, str]:
    """Scan `primary`, or `fallback` when any file of the primary cannot be read.

    Returns the scan and the path it came from. Rows never mix: the primary is
    read once in full, without keeping anything, before it is chosen.
    """
    try:
        df = scan(spark, primary)
        df.write.format("noop").mode("overwrite").save()
        return df, primary
    except (SourceUnavailableError, PySparkException, Py4JJavaError) as missing:
        if not isinstance(missing, SourceUnavailableError) and not _unreadable(missing):
            raise
        log.warning("primary export unavailable (%s); reading the sample extract %s", missing, fallback)
        return scan(spark, fallback), fallback
