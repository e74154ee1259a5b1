"""Aggregate expressions whose result does not depend on the order of rows.

A double sum depends on the order values are added in, so a mean computed
over differently split data (another partitioning, streaming batches) can
differ in its last bits. Here values are summed as DECIMAL, which is exact,
and divided once at the end. If any value would lose digits as a
decimal, the ordinary double sum is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact sum type: 15 integer and 9 fractional digits per value; sums keep
# room for 10^14 such values.
EXACT_DECIMAL = "decimal(24,9)"


def exact_value(values: Column) -> Column:
    """`values` as EXACT_DECIMAL, NULL where that would change them."""
    exact = values.try_cast(EXACT_DECIMAL)
    return F.when(exact.cast("double") == values.cast("double"), exact)


def order_free_sum(values: Column) -> Column:
    """Sum of the non-NULL `values` as DOUBLE, identical for any row order
    when every value fits EXACT_DECIMAL."""
    exact = exact_value(values)
    return F.when(F.count(exact) == F.count(values), F.sum(exact).cast("double")) \
            .otherwise(F.sum(values.cast("double")))


def order_free_mean(values: Column) -> Column:
    """Mean of the non-NULL `values`; NULL when there are none."""
    return order_free_sum(values) / F.count(values).cast("double")
