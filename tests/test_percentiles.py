import random

import numpy as np
import pytest

from lodgelake.operators.percentiles import exact_percentiles


def _interpolated(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


@pytest.mark.parametrize("seed,small", [(0, 10**6), (1, 0), (2, 10**6), (3, 0)])
def test_matches_sorted_interpolation(spark, seed, small):
    rnd = random.Random(seed)
    rows = []
    for g in ["a", "b", None, "solo"]:
        n = 1 if g == "solo" else rnd.randint(2, 400)
        for _ in range(n):
            # Few distinct values so ties are common; some NULL values.
            value = None if rnd.random() < 0.1 else float(rnd.choice(range(0, 50)) * 2.5)
            rows.append((g, value))
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", [0.5, 0.9, 0.0, 1.0],
                                             ["p50", "p90", "p0", "p100"],
                                             max_small_rows=small).collect()}
    for g in {r[0] for r in rows}:
        values = [v for k, v in rows if k == g and v is not None]
        if not values:
            assert g not in got
            continue
        row = got[g]
        assert row.n == len(values)
        assert row.mean == pytest.approx(sum(values) / len(values))
        for name, p in [("p50", 0.5), ("p90", 0.9), ("p0", 0.0), ("p100", 1.0)]:
            assert getattr(row, name) == pytest.approx(_interpolated(values, p)), (g, name)


def test_worked_example(spark):
    df = spark.createDataFrame([("x", v) for v in (400.0, 100.0, 300.0, 200.0)], "g string, v double")
    r = exact_percentiles(df, ["g"], "v", [0.5, 0.9], ["p50", "p90"]).first()
    assert (r.n, r.mean, r.p50) == (4, 250.0, 250.0)
    assert r.p90 == pytest.approx(370.0)


def test_integer_values_and_two_keys(spark):
    df = spark.createDataFrame([("a", "x", 0), ("a", "x", 39), ("a", "y", 5)], "k1 string, k2 string, v long")
    got = {(r.k1, r.k2): r.p50 for r in exact_percentiles(df, ["k1", "k2"], "v", [0.5], ["p50"]).collect()}
    assert got == {("a", "x"): 19.5, ("a", "y"): 5.0}


def test_one_group_spread_over_many_ranges(spark):
    # One group holds almost every row and thousands of distinct values.
    rows = [("hot", float(i % 3001) / 7.0) for i in range(20000)] + [("cold", 1.0), (None, 2.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", [0.5, 0.9], ["p50", "p90"],
                                             partitions=16, max_small_rows=0).collect()}
    hot = [v for g, v in rows if g == "hot"]
    assert got["hot"].n == 20000
    assert got["hot"].p50 == pytest.approx(_interpolated(hot, 0.5))
    assert got["hot"].p90 == pytest.approx(_interpolated(hot, 0.9))
    assert got["hot"].mean == pytest.approx(sum(hot) / len(hot))
    assert (got["cold"].p50, got[None].p50, got[None].n) == (1.0, 3.0, 2)


def test_means_do_not_depend_on_row_order(spark):
    from lodgelake.functions.aggregates import order_free_mean
    from pyspark.sql import functions as F
    # Decimal texts whose double sum changes with the order of addition.
    values = [0.1, 0.2, 0.3, 1e15 / 7, 0.7, 1.15, 2.05] * 300
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    means = set()
    for parts in (1, 3, 7, 16):
        shuffled = df.repartition(parts, F.rand(parts))
        means.add(shuffled.groupBy("g").agg(order_free_mean(F.col("v")).alias("m")).first().m)
        means.add(exact_percentiles(shuffled, ["g"], "v", [0.5], ["p50"], partitions=parts,
                                    max_small_rows=0).first().mean)
    assert len(means) == 1
