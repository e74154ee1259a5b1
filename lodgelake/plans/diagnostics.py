"""Reports on the raw export: dirt that silver keeps, counts or hides.

Every report aggregates before it looks at groups, so the work after the
first shuffle is proportional to distinct values (room type spellings,
neighbourhood texts, source ids), not to records.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelake.functions.parsing import WHITE_SPACE, null_tokens_to_null
from lodgelake.functions.room_types import DEFAULT_SEED, clean_room_type
from lodgelake.operators.numbering import sequential_ids
from lodgelake.operators.profiling import parse_failures
from lodgelake.operators.relational import bounded_broadcast_join
from lodgelake.plans.schema import GROUP_KEYS, LISTING_COLUMNS, PARSED_COLUMNS
from lodgelake.plans.silver import imputed_listings, parsed_column
from lodgelake.session import shared_folder
from lodgelake.sources.raw import clean_null_tokens

_EDGES = re.compile(f"^[{re.escape(WHITE_SPACE)}]+|[{re.escape(WHITE_SPACE)}]+$")


def fold_text(text: str | None) -> str | None:
    """NFC form, outer Unicode whitespace removed, Unicode default lower case."""
    if text is None:
        return None
    return _EDGES.sub("", unicodedata.normalize("NFC", text)).lower()


def _fold_udf():
    """A pandas UDF applying fold_text, self-contained so Python workers need
    nothing but pandas and the standard library."""
    edges = _EDGES

    def fold(texts: pd.Series) -> pd.Series:
        import unicodedata as ud
        return texts.map(lambda t: edges.sub("", ud.normalize("NFC", t)).lower(), na_action="ignore")

    return F.pandas_udf(fold, T.StringType())


def room_type_normalization(scan: DataFrame) -> DataFrame:
    """One row per distinct raw room type text: its clean label and record count."""
    counts = scan.groupBy("room_type").agg(F.count(F.lit(1)).alias("records"))
    return counts.select("room_type", clean_room_type("room_type").alias("room_type_clean"), "records")


def neighbourhood_spelling_variants(scan: DataFrame) -> DataFrame:
    """Neighbourhood texts sharing a folded form with at least one other text.

    Folding (Unicode NFC, which Spark has no built-in for) runs in a pandas
    UDF over the distinct texts only, after the records were counted.
    """
    texts = (scan.where(F.col("neighbourhood").isNotNull())
                 .groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("records"))
                 .withColumn("folded", _fold_udf()("neighbourhood")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (texts.withColumn("spellings", spellings)
                 .where(F.col("spellings") >= 2)
                 .select("neighbourhood", "folded", "records", "spellings"))


def with_one_spelling(rows: DataFrame) -> DataFrame:
    """`rows` with every neighbourhood under its commonest spelling, ties to the first in code point order.

    Spellings that differ only by case, outer spaces or Unicode form are one
    neighbourhood. NULL stays NULL.
    """
    shared_folder(rows.sparkSession)
    texts = (rows.where(F.col("neighbourhood").isNotNull())
                 .groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("_n"))
                 .withColumn("_folded", _fold_udf()("neighbourhood")).checkpoint())
    names = texts.groupBy("_folded").agg(F.min(F.struct(-F.col("_n"), "neighbourhood"))["neighbourhood"].alias("_name"))
    spellings = texts.join(names, "_folded").select("neighbourhood", "_name")
    named = bounded_broadcast_join(rows, spellings, "neighbourhood", "left")
    return named.select(*[F.col("_name").alias(c) if c == "neighbourhood" else F.col(c) for c in rows.columns])


def silver_audit_trail(raw: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every raw value that silver lost or replaced: one row per record and column.

    `raw` is the export as it stands, null tokens included. `reason` is
    'null_token' for a text that stands for no value, 'unparseable' for other
    text without a silver value, and 'imputed' for a drawn room type. One pass:
    each record carries its raw texts past the parsing and is compared there.
    """
    columns = ["neighbourhood", "room_type", *PARSED_COLUMNS]
    texts = F.struct(*[F.col(c) for c in columns], F.col("src_file"), F.col("src_line")).alias("_raw")
    rows = imputed_listings(clean_null_tokens(raw.select("*", texts)), seed, more=[F.col("_raw")])

    def entry(column: str) -> Column:
        text, drawn = F.col(f"_raw.{column}"), F.lit(None).cast("string")
        if column == "room_type":
            reason, drawn = F.when(F.col("imputed"), "imputed"), F.col("room_type_simulated")
        else:
            is_token = text.isNotNull() & null_tokens_to_null(text).isNull()
            reason = F.when(is_token, "null_token").when(text.isNotNull() & F.col(column).isNull(), "unparseable")
        return F.struct(F.lit(column).alias("column_name"), text.alias("raw_value"), drawn.alias("silver_value"), reason.alias("reason"))

    found = rows.select("id", "_raw.src_file", "_raw.src_line", F.explode(F.filter(
        F.array(*[entry(c) for c in columns]), lambda e: e["reason"].isNotNull())).alias("_e"))
    return found.select("id", "_e.column_name", "src_file", "src_line", "_e.raw_value", "_e.silver_value", "_e.reason")


def _with_position(scan: DataFrame) -> DataFrame:
    """The scan with `_pos`, each record's rank in file order (map-only)."""
    return sequential_ids(scan, line="src_line", file="src_file", id_col="_pos")


def _position_of(ranked: DataFrame, found: DataFrame) -> DataFrame:
    """Turn `_first` ranks in `found` back into (first_file, first_line)."""
    positions = ranked.select(F.col("_pos").alias("_first"), F.col("src_file").alias("first_file"),
                              F.col("src_line").alias("first_line"))
    return bounded_broadcast_join(positions, found, "_first")


def _candidates_only(rows: DataFrame, key: Column) -> DataFrame:
    """Rows whose `key` value occurs at least twice, NULL being a value like any other.

    Keys are counted in a narrow, map-side combined pass. While the repeated
    ones are few they go to every task, so other rows are never shuffled.
    """
    keyed = rows.withColumn("_key", key)
    repeated = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select(F.col("_key").alias("_repeated"))
    return bounded_broadcast_join(keyed, repeated, F.col("_key").eqNullSafe(F.col("_repeated")), "left_semi").drop("_key")


def repeated_source_ids(scan: DataFrame) -> DataFrame:
    """Source ids found in two or more records, with how many distinct versions.

    Only records whose id repeats are grouped by their full content (NULL
    equal to NULL), then per id; the first record is the smallest file-order
    rank, a number, so both levels are hash aggregations; only the reported
    ids are joined back to positions.
    """
    ranked = _with_position(scan)
    candidates = _candidates_only(ranked, F.col("id"))
    versions = candidates.groupBy(*LISTING_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    per_id = versions.groupBy("id").agg(
        F.sum("_n").alias("records"), F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("_first"))
    found = per_id.where(F.col("records") >= 2)
    return _position_of(ranked, found).select("id", "records", "versions", "first_file", "first_line")


def exact_duplicate_records(scan: DataFrame) -> DataFrame:
    """Sets of records equal in every listing column, with their first position.

    Records are first narrowed to those whose content hash repeats; the copies
    are then found by grouping on the full columns, so a hash collision can
    add candidates but never change the result.
    """
    ranked = _with_position(scan)
    candidates = _candidates_only(ranked, F.xxhash64(*[F.col(c) for c in LISTING_COLUMNS]))
    sets = candidates.groupBy(*LISTING_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("_pos").alias("_first"))
    found = sets.where(F.col("copies") >= 2).select("_first", "id", "copies")
    return _position_of(ranked, found).select("first_file", "first_line", "id", "copies")


def unparseable_values_report(scan: DataFrame) -> DataFrame:
    """Per typed column: records with a value, and those whose value did not parse."""
    return parse_failures(scan, {c: parsed_column(c) for c in PARSED_COLUMNS})


def imputed_share_by_group(imputed: DataFrame) -> DataFrame:
    """Per group: listings, how many carry a drawn room type, and the share."""
    out = imputed.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("imputed")).alias("imputed"))
    return out.withColumn("imputed_share", F.col("imputed") / F.col("listings"))
