"""Data quality: NULL profiles, the promotion gate and plausibility bounds.

Rules come from a `column_rules` table with one row per typed column:
column_name, target_type, max_null_rate, min_value, max_value (NULL meaning
no limit). That table has one row per silver column at most, so reading its
bounds onto the driver to build column expressions is bounded by the schema,
not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelake.operators.percentiles import histogram_stats
from lodgelake.operators.profiling import _long_form, null_profile
from lodgelake.plans.schema import LISTING_COLUMNS, SILVER_SCHEMA
from lodgelake.session import shared_folder

# Silver columns whose values have plausibility bounds.
BOUNDED_COLUMNS = (
    "latitude", "longitude", "price", "minimum_nights", "number_of_reviews",
    "reviews_per_month", "availability_365",
)


def silver_null_profile(silver: DataFrame) -> DataFrame:
    return null_profile(silver, SILVER_SCHEMA.fieldNames())


def raw_null_profile(scan: DataFrame) -> DataFrame:
    return null_profile(scan, LISTING_COLUMNS)


def quality_gate(profile: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: the column's NULL rate, its limit and whether it passed.

    A NULL limit always passes; a column missing from the profile fails.
    """
    joined = rules.select("column_name", "max_null_rate").join(
        profile.select("column_name", "null_rate"), "column_name", "left")
    passed = F.col("max_null_rate").isNull() | F.coalesce(
        F.col("null_rate") <= F.col("max_null_rate"), F.lit(False))
    return joined.select("column_name", "null_rate", "max_null_rate", passed.alias("passed"))


def gate_verdict(gate: DataFrame) -> tuple[bool, list[str]]:
    """(promoted, failing column names sorted) - reads the per-rule gate rows."""
    failed = sorted(r["column_name"] for r in gate.where(~F.col("passed")).select("column_name").collect())
    return (not failed), failed


def _bounds(rules: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    rows = (rules.where(F.col("column_name").isin(*BOUNDED_COLUMNS))
                 .select("column_name", "min_value", "max_value").collect())
    return {r["column_name"]: (r["min_value"], r["max_value"]) for r in rows}


def _outside(col: str, lo, hi):
    """(below, above) conditions for bounds where None means no limit."""
    c = F.col(col)
    below = (c < F.lit(lo)) if lo is not None else F.lit(False)
    above = (c > F.lit(hi)) if hi is not None else F.lit(False)
    return below, above


def nullify_outliers(silver: DataFrame, rules: DataFrame) -> DataFrame:
    """Silver with values outside inclusive [min_value, max_value] set to NULL."""
    bounds = _bounds(rules)
    cols = []
    for f in silver.schema.fields:
        if f.name in bounds:
            below, above = _outside(f.name, *bounds[f.name])
            cols.append(F.when(~(below | above), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return silver.select(*cols)


def outlier_counts(silver: DataFrame, rules: DataFrame) -> DataFrame:
    """Per bounded column of `silver` with a rule: non-NULL values, and those
    below or above the bounds."""
    bounds = _bounds(rules)
    names = [c for c in BOUNDED_COLUMNS if c in bounds and c in silver.columns]
    aggs = []
    for i, name in enumerate(names):
        below, above = _outside(name, *bounds[name])
        aggs += [F.count(F.col(name)).alias(f"checked__{i}"),
                 F.count_if(below).alias(f"below__{i}"),
                 F.count_if(above).alias(f"above__{i}")]
    if not names:
        return silver.sparkSession.createDataFrame(
            [], "column_name string, checked bigint, below bigint, above bigint")
    return _long_form(silver.agg(*aggs), names, ["checked", "below", "above"])


def value_profile(silver: DataFrame, columns: Sequence[str] = BOUNDED_COLUMNS) -> DataFrame:
    """Per numeric column, over its non-NULL values: how many, how many different, extremes, mean and exact percentiles.

    All columns are stacked into one histogram, combined map-side. A column
    without values has a row of NULLs.
    """
    shared_folder(silver.sparkSession)
    stacked = silver.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_v")) for c in columns])).alias("_s")).select("_s.*")
    hist = stacked.where(F.col("_v").isNotNull()).groupBy("column_name", "_v").agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    spread = hist.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.min("_v").alias("min_value"), F.max("_v").alias("max_value"))
    names = ["p01", "p50", "p99"]
    ranks = histogram_stats(hist, ["column_name"], [0.01, 0.5, 0.99], names, count_name="present", mean_name="mean_value")
    every = silver.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    none = F.lit(0).cast("long")
    return every.join(spread, "column_name", "left").join(ranks, "column_name", "left").select(
        "column_name", F.coalesce("present", none).alias("present"), F.coalesce("distinct_values", none).alias("distinct_values"),
        "min_value", "max_value", "mean_value", *names)


def bounds_from_profile(profile: DataFrame, low: str = "p01", high: str = "p99") -> DataFrame:
    """Plausibility bounds taken from the data, for `nullify_outliers` and `outlier_counts`."""
    return profile.select("column_name", F.col(low).alias("min_value"), F.col(high).alias("max_value"))
