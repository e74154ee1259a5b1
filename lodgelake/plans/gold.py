"""Gold tables per neighbourhood and room type, from silver listings.

Price and availability statistics come from value histograms (see
lodgelake.operators.percentiles): one map-side combined shuffle yields
counts, means and exact interpolated percentiles. The cost-benefit ranking
needs both price and availability per group; computed from silver it is a
single pass - the two measures are stacked into one histogram - and a group
qualifies when it has at least one priced and one available row, which is
exactly the inner join of the two gold tables with NULL matching NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelake.functions.aggregates import order_free_mean
from lodgelake.functions.room_types import smoothed_ratio
from lodgelake.operators.percentiles import exact_percentiles, histogram_stats
from lodgelake.operators.relational import null_safe_inner_join, score_order
from lodgelake.plans.schema import (
    GOLD_AVAILABILITY,
    GOLD_COST_BENEFIT,
    GOLD_PRICE,
    GOLD_REVIEWS,
    GOLD_SCHEMAS,
    GROUP_KEYS,
)

K = list(GROUP_KEYS)
SKETCH_ACCURACY = 10000


def _shape(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in GOLD_SCHEMAS[table].fields])


def gold_price(silver: DataFrame) -> DataFrame:
    """Per group, over priced rows: listings_count, avg, p50 and p90 price."""
    out = exact_percentiles(silver, K, "price", [0.5, 0.9], ["p50_price", "p90_price"],
                            count_name="listings_count", mean_name="avg_price")
    return _shape(out, GOLD_PRICE)


def gold_availability(silver: DataFrame) -> DataFrame:
    """Per group, over rows with an availability: listings_count, avg and p50."""
    out = exact_percentiles(silver, K, "availability_365", [0.5], ["p50_availability_365"],
                            count_name="listings_count", mean_name="avg_availability_365")
    return _shape(out, GOLD_AVAILABILITY)


def gold_reviews(silver: DataFrame) -> DataFrame:
    """Per neighbourhood, over all rows: listings_count and mean review figures."""
    out = silver.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("listings_count"),
        F.avg(F.col("number_of_reviews").cast("double")).alias("avg_number_of_reviews"),
        order_free_mean(F.col("reviews_per_month")).alias("avg_reviews_per_month"))
    return _shape(out, GOLD_REVIEWS)


def gold_price_trend(silver: DataFrame) -> DataFrame:
    """Per neighbourhood and month of the last review, over priced rows: listings_count, avg and p50 price.

    Listings without a review date form a group of their own, with a NULL month.
    """
    months = silver.withColumn("review_month", F.trunc("last_review", "month"))
    return exact_percentiles(months, ["neighbourhood", "review_month"], "price", [0.5], ["p50_price"],
                             count_name="listings_count", mean_name="avg_price")


def price_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """What differs between two gold price tables, per group found in either.

    `change` is 'added', 'removed' or 'kept'. NULL neighbourhoods match. The
    ratio is NULL where a median is missing or the previous one is 0.
    """
    sides = previous.withColumn("_now", F.lit(False)).unionByName(current.withColumn("_now", F.lit(True)))

    def pick(now: bool, column: str):
        return F.max(F.when(F.col("_now") == now, F.col(column)))

    both = sides.groupBy(*K).agg(
        pick(False, "listings_count").alias("previous_count"), pick(True, "listings_count").alias("current_count"),
        pick(False, "p50_price").alias("previous_p50_price"), pick(True, "p50_price").alias("current_p50_price"))
    change = (F.when(F.col("previous_count").isNull(), "added")
               .when(F.col("current_count").isNull(), "removed").otherwise("kept"))
    ratio = F.when(F.col("previous_p50_price") != 0, F.col("current_p50_price") / F.col("previous_p50_price"))
    return both.select(*K, change.alias("change"), "previous_count", "current_count",
                       "previous_p50_price", "current_p50_price", ratio.alias("p50_ratio"))


def listings_by_group(silver: DataFrame) -> DataFrame:
    """All silver rows counted per group, priced or not."""
    return silver.groupBy(*K).agg(F.count(F.lit(1)).alias("listings_count"))


def cost_benefit_order():
    """Lowest score first, NULL scores last, ties by the group key."""
    return score_order("cost_benefit_score", K)


def _with_score(df: DataFrame) -> DataFrame:
    scored = df.withColumn("cost_benefit_score",
                           smoothed_ratio("p50_price", "p50_availability_365"))
    return _shape(scored, GOLD_COST_BENEFIT).orderBy(*cost_benefit_order())


def listing_measures(silver: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Per group of `keys`, in one histogram pass: price count, mean, p50 and p90 and
    availability count, mean and p50 (NULL where the group has no value).

    Price and availability are stacked into one (group, measure, value)
    histogram, so both come from a single scan and a single shuffle.
    """
    stacked = silver.select(*keys, F.explode(F.array(
        F.struct(F.lit("price").alias("_m"), F.col("price").cast("double").alias("_x")),
        F.struct(F.lit("availability").alias("_m"),
                 F.col("availability_365").cast("double").alias("_x")))).alias("_s")
    ).select(*keys, "_s._m", "_s._x").where(F.col("_x").isNotNull())
    hist = stacked.groupBy(*keys, "_m", F.col("_x").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    stats = histogram_stats(hist, [*keys, "_m"], [0.5, 0.9], ["_p50", "_p90"])

    def pick(measure: str, col: str):
        return F.max(F.when(F.col("_m") == measure, F.col(col)))

    return stats.groupBy(*keys).agg(
        pick("price", "n").alias("listings_count"),
        pick("price", "mean").alias("avg_price"),
        pick("price", "_p50").alias("p50_price"),
        pick("price", "_p90").alias("p90_price"),
        pick("availability", "n").alias("availability_count"),
        pick("availability", "mean").alias("avg_availability_365"),
        pick("availability", "_p50").alias("p50_availability_365"))


def price_from_measures(measures: DataFrame) -> DataFrame:
    """The gold price table: groups with at least one priced row."""
    return _shape(measures.where(F.col("listings_count").isNotNull()), GOLD_PRICE)


def availability_from_measures(measures: DataFrame) -> DataFrame:
    """The gold availability table: groups with at least one availability."""
    out = measures.where(F.col("availability_count").isNotNull()).withColumn(
        "listings_count", F.col("availability_count"))
    return _shape(out, GOLD_AVAILABILITY)


def gold_cost_benefit(silver: DataFrame) -> DataFrame:
    """The cost-benefit ranking straight from silver, in one histogram pass.

    A group qualifies when it has a priced and an available row, which equals
    the inner join of the price and availability tables with NULL matching
    NULL, without the join.
    """
    both = listing_measures(silver).where(
        F.col("listings_count").isNotNull() & F.col("availability_count").isNotNull())
    return _with_score(both)


def gold_cost_benefit_from_tables(price: DataFrame, availability: DataFrame) -> DataFrame:
    """The ranking from stored price and availability tables (NULL keys match)."""
    med = availability.select(*K, "p50_availability_365")
    return _with_score(null_safe_inner_join(price, med, K))


def neighbourhood_profile(silver: DataFrame) -> DataFrame:
    """One row per neighbourhood: listings, medians, review rate and the room type with the lowest cost-benefit score.

    Pass rows from `diagnostics.with_one_spelling` to have spellings merged. A
    neighbourhood without prices, availabilities or scores has NULLs there.
    """
    area = "neighbourhood"
    measures = listing_measures(silver, [area]).select(area, "p50_price", "p50_availability_365")
    best = gold_cost_benefit(silver).where(F.col("cost_benefit_score").isNotNull()).groupBy(area).agg(
        F.min(F.struct("cost_benefit_score", "room_type_simulated")).alias("_best"))
    best = best.select(area, F.col("_best.room_type_simulated").alias("best_room_type"), F.col("_best.cost_benefit_score").alias("best_score"))
    columns = ["listings_count", "p50_price", "p50_availability_365", "avg_reviews_per_month", "best_room_type", "best_score"]
    # Each part has one row per neighbourhood at most; grouping them lets NULL meet NULL.
    parts = gold_reviews(silver).drop("avg_number_of_reviews")
    for part in (measures, best):
        parts = parts.unionByName(part, allowMissingColumns=True)
    return parts.groupBy(area).agg(*[F.max(c).alias(c) for c in columns])


def gold_price_approx(silver: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """As gold_price, with sketch percentiles that return observed prices."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    out = (silver.where(F.col("price").isNotNull()).groupBy(*K)
                 .agg(F.count(F.lit(1)).alias("listings_count"),
                      order_free_mean(F.col("price")).alias("avg_price"), q.alias("_q"))
                 .withColumn("p50_price", F.col("_q")[0]).withColumn("p90_price", F.col("_q")[1]))
    return _shape(out, GOLD_PRICE)


def gold_availability_approx(silver: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """As gold_availability, with a sketch median that returns an observed value."""
    a = F.col("availability_365").cast("double")
    out = (silver.where(a.isNotNull()).groupBy(*K)
                 .agg(F.count(F.lit(1)).alias("listings_count"),
                      order_free_mean(a).alias("avg_availability_365"),
                      F.percentile_approx(a, 0.5, accuracy).alias("p50_availability_365")))
    return _shape(out, GOLD_AVAILABILITY)


def gold_cost_benefit_approx(silver: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """The ranking joined from the two sketch-percentile tables."""
    return gold_cost_benefit_from_tables(gold_price_approx(silver, accuracy),
                                         gold_availability_approx(silver, accuracy))
