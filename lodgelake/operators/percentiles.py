"""Exact, linearly interpolated percentiles per group, built to scale.

Spark's exact ``percentile`` aggregate keeps a map of every value of a group
and merges those maps for a group in one task, outside whole-stage codegen.
Here the work is reorganised so that no task ever holds more than a bounded
slice of a group, however large the group is:

1. ``groupBy(keys, value).count()`` - a histogram, combined map-side and
   shuffled by (keys, value), so a group holding a third of all rows is
   spread over every reducer;
2. the histogram is checkpointed to the shared folder and counted. Up to a
   bound it is ranked per group directly; beyond it, it is range-partitioned
   by (keys, value): the sampler splits a large group over many partitions,
   each a contiguous run of its values, and partition ids are frozen with a
   checkpoint, so every later step sees the same split, also after a lost
   executor;
3. per (group, partition): value count and sum - one row per partition a
   group touches - whose running sums place each partition's run within its
   group;
4. running counts within each (partition, group) run give every distinct
   value its range of zero-based ranks; the values at floor(p*(n-1)) and
   ceil(p*(n-1)) are picked and interpolated:
   v[lo] + (v[hi] - v[lo]) * (p*(n-1) - lo).

The same pass yields the row count and the mean, so one scan of the data
gives count, mean and any number of percentiles. Group keys may be NULL; a
NULL key is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelake.functions.aggregates import exact_value
from lodgelake.session import shared_folder

# Histograms up to this many (group, value) rows are ranked per group directly.
DEFAULT_MAX_SMALL_ROWS = 1_000_000


def value_histogram(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """(keys..., _v, _c): how many rows of each group carry each non-NULL value."""
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(*keys, v.cast("double").alias("_v"))
              .where(F.col("_v").isNotNull())
              .groupBy(*keys, "_v")
              .agg(F.count(F.lit(1)).alias("_c")))


def histogram_stats(
    hist: DataFrame,
    keys: Sequence[str],
    fractions: Sequence[float],
    names: Sequence[str],
    count_name: str = "n",
    mean_name: str | None = "mean",
    partitions: int | None = None,
    max_small_rows: int = DEFAULT_MAX_SMALL_ROWS,
) -> DataFrame:
    """Count, mean and interpolated percentiles per group from a value histogram.

    `names[i]` is the output column of `fractions[i]`. Groups without any
    value do not appear. A histogram of at most `max_small_rows` rows is
    ranked per group directly (no task can hold more than that); a larger one
    is cut into `partitions` ranges (default: spark.sql.shuffle.partitions).
    """
    keys = list(keys)
    spark = hist.sparkSession
    shared_folder(spark)
    hist = hist.checkpoint(eager=True)
    if hist.count() <= max_small_rows:
        ranged = hist.withColumn("_pid", F.lit(0))
    else:
        parts_n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("_v").asc()]
        ranged = (hist.repartitionByRange(parts_n, *order)
                      .withColumn("_pid", F.spark_partition_id())
                      .checkpoint(eager=True))

    # Per-partition value sums, exact where values fit the decimal type, so
    # the mean does not depend on how the histogram was split.
    exact = exact_value(F.col("_v"))
    per_part = ranged.groupBy(*keys, "_pid").agg(
        F.sum("_c").alias("_pc"),
        F.sum(exact * F.col("_c").cast("decimal(13,0)")).alias("_pe"),
        F.count_if(exact.isNull()).alias("_pbad"),
        F.sum(F.col("_v") * F.col("_c")).alias("_pd"))
    across = Window.partitionBy(*keys).orderBy("_pid")
    whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    group_sum = F.when(F.sum("_pbad").over(whole) == 0, F.sum("_pe").over(whole).cast("double")) \
                 .otherwise(F.sum("_pd").over(whole))
    per_part = per_part.select(
        *[F.col(k).alias(f"_g_{k}") for k in keys], "_pid",
        F.coalesce(F.sum("_pc").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.sum("_pc").over(whole).alias("_n"),
        group_sum.alias("_sum"))

    run = Window.partitionBy("_pid", *keys).orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_upto", F.sum("_c").over(run))
    cond = [local[k].eqNullSafe(per_part[f"_g_{k}"]) for k in keys] + [local["_pid"] == per_part["_pid"]]
    placed = local.join(per_part, cond, "inner").select(
        *[local[k] for k in keys], local["_v"], local["_c"], "_n", "_sum",
        (F.col("_before") + F.col("_upto") - F.col("_c")).alias("_first"),
        (F.col("_before") + F.col("_upto") - F.lit(1)).alias("_last"))

    picks, keep = [], []
    for i, p in enumerate(fractions):
        pos = F.lit(float(p)) * (F.col("_n") - F.lit(1))
        for tag, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_first") <= rank) & (rank <= F.col("_last"))
            keep.append(hit)
            picks.append(F.max(F.when(hit, F.col("_v"))).alias(f"_{tag}{i}"))
        picks.append(F.max(pos - F.floor(pos)).alias(f"_fr{i}"))
    hit_any = keep[0]
    for h in keep[1:]:
        hit_any = hit_any | h
    # Only the few rows holding a target rank (or one row per group) travel on.
    first_of_group = F.col("_first") == F.lit(0)
    chosen = placed.where(hit_any | first_of_group).groupBy(*keys).agg(
        F.first("_n").alias(count_name), F.first("_sum").alias("_sum"), *picks)

    out = [*keys, count_name]
    if mean_name is not None:
        out.append((F.col("_sum") / F.col(count_name)).alias(mean_name))
    for i, name in enumerate(names):
        lo, hi, fr = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_fr{i}")
        out.append((lo + (hi - lo) * fr).alias(name))
    return chosen.select(*out)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    fractions: Sequence[float],
    names: Sequence[str],
    count_name: str = "n",
    mean_name: str | None = "mean",
    partitions: int | None = None,
    max_small_rows: int = DEFAULT_MAX_SMALL_ROWS,
) -> DataFrame:
    """Per group of `keys`: row count, mean and exact interpolated percentiles
    of the non-NULL values of `value`."""
    return histogram_stats(value_histogram(df, keys, value), keys, fractions, names,
                           count_name, mean_name, partitions, max_small_rows)
