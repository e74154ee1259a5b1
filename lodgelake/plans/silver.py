"""Silver listings: typed, renumbered, with a room type for every row.

One row per bronze row; nothing is filtered or deduplicated. The source id
is replaced by a gap-free number in file order, eight text fields are parsed
tolerantly and the room type is cleaned or, when missing or unknown, drawn
repeatably from the new id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelake.functions.parsing import (
    DATE,
    DATE_PART,
    INTEGER,
    NUMBER,
    date_laid_out,
    safe_date,
    safe_double,
    safe_long,
    strip_edges,
    whole_to_long,
)
from lodgelake.functions.room_types import (
    DEFAULT_SEED,
    bucket_choice,
    clean_room_type,
    fill_missing,
    seeded_uniform,
)
from lodgelake.operators.columns import require_columns
from lodgelake.operators.numbering import sequential_ids
from lodgelake.plans.schema import (
    DATE_COLUMNS,
    DOUBLE_COLUMNS,
    LONG_COLUMNS,
    PARSED_COLUMNS,
    REQUIRED_COLUMNS,
    SILVER_SCHEMA,
)


def parsed_column(name: str):
    """The parsing rule of a typed listing column, as one Column expression."""
    if name in DOUBLE_COLUMNS:
        return safe_double(name)
    if name in LONG_COLUMNS:
        return safe_long(name)
    if name in DATE_COLUMNS:
        return safe_date(name)
    raise KeyError(f"{name} is not a typed listing column")


def parse_listing_fields(df: DataFrame, keep: Sequence, date_layouts: Sequence[str] = ()) -> DataFrame:
    """`keep` (names or named expressions) plus the eight typed listing
    columns, parsed from text. Dates may also have one of `date_layouts`.

    Same rules as `parsed_column`, laid out as three projections so each
    field is trimmed once and each guard is evaluated once per value: Spark
    keeps projections apart when merging them would repeat a non-trivial
    expression.
    """
    trimmed = df.select(*keep, *[strip_edges(c).alias(c) for c in PARSED_COLUMNS])
    keep = trimmed.columns[:len(keep)]
    staged = [*keep]
    for c in PARSED_COLUMNS:
        t = F.col(c)
        if c in DATE_COLUMNS:
            iso = F.when(t.rlike(DATE) & ~t.startswith("0000"), F.regexp_extract(t, DATE_PART, 1).try_cast("date"))
            staged.append(F.coalesce(iso, *[date_laid_out(t, layout) for layout in date_layouts]).alias(c))
            continue
        # Digits alone are read as integers only: as a double, one out of range could seem to fit.
        number = t.rlike(NUMBER) & ~t.rlike(INTEGER) if c in LONG_COLUMNS else t.rlike(NUMBER)
        staged.append(F.when(number, t.try_cast("double")).alias(f"_d_{c}"))
        if c in LONG_COLUMNS:
            staged.append(F.when(t.rlike(INTEGER), t.try_cast("bigint")).alias(f"_i_{c}"))
    candidates = trimmed.select(*staged)
    final = [*keep]
    for c in PARSED_COLUMNS:
        if c in DATE_COLUMNS:
            final.append(F.col(c))
        elif c in DOUBLE_COLUMNS:
            final.append(F.col(f"_d_{c}").alias(c))
        else:
            final.append(F.coalesce(F.col(f"_i_{c}"), whole_to_long(F.col(f"_d_{c}"))).alias(c))
    return candidates.select(*final)


def parse_typed_columns(raw: DataFrame, keep: tuple[str, ...] = ("src_file", "src_line")) -> DataFrame:
    """`keep` columns plus the eight parsed listing columns; bad text is NULL."""
    return parse_listing_fields(raw, keep)


def number_records(raw: DataFrame, line: str = "src_line", file: str | None = "src_file") -> DataFrame:
    """Raw rows with `source_id` (the raw id text) and `id` = 1..N in file order."""
    return sequential_ids(raw.withColumnRenamed("id", "source_id"), line=line, file=file, id_col="id")


def imputed_listings(
    raw: DataFrame,
    seed: int = DEFAULT_SEED,
    line: str = "src_line",
    file: str | None = "src_file",
    date_layouts: Sequence[str] = (),
    more: Sequence[Column] = (),
) -> DataFrame:
    """Silver columns plus the room type trail: raw `room_type`,
    `room_type_clean`, `draw` and `imputed` (the label was drawn).

    `more` are named expressions over the raw record that its row carries too.

    Fields are parsed and room types cleaned in the scan tasks, before
    numbering, so any rows numbering has to shuffle carry typed values; only
    the draw, which needs the id, comes after.
    """
    require_columns(raw, REQUIRED_COLUMNS, "raw export")
    keep = [c for c in (file, line) if c is not None]
    carried = raw.select(*more).columns
    parsed = parse_listing_fields(
        raw.select(*REQUIRED_COLUMNS, *keep, *more),
        [*keep, "neighbourhood", "room_type", clean_room_type("room_type").alias("room_type_clean"), *carried], date_layouts)
    numbered = sequential_ids(parsed, line=line, file=file, id_col="id")
    draw = seeded_uniform("id", seed)
    clean = F.col("room_type_clean")
    return numbered.select(
        "id", "neighbourhood", *PARSED_COLUMNS, "room_type", "room_type_clean",
        draw.alias("draw"),
        fill_missing(clean, bucket_choice(draw)).alias("room_type_simulated"),
        clean.isNull().alias("imputed"),
        *carried,
    )


def silver_listings(
    raw: DataFrame,
    seed: int = DEFAULT_SEED,
    line: str = "src_line",
    file: str | None = "src_file",
    date_layouts: Sequence[str] = (),
) -> DataFrame:
    """The eleven silver columns, in order, with the silver schema.

    Dates are read as ISO dates, or else as one of `date_layouts` such as 'DD/MM/YYYY'.
    """
    out = imputed_listings(raw, seed, line, file, date_layouts)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SILVER_SCHEMA.fields])
