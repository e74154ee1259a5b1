import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgelake.functions import (
    NULL_TOKENS,
    bucket_choice,
    clean_room_type,
    null_tokens_to_null,
    safe_date,
    safe_double,
    safe_long,
    seeded_uniform,
    smoothed_ratio,
)

LONG_CASES = [(" 3 ", 3), ("3.0", 3), ("3.5", None), ("1e2", 100), ("0x10", None),
              ("3000000000", 3000000000), ("9007199254740993", 9007199254740993),
              ("-1", -1), ("abc", None), ("99999999999999999999", None), (None, None)]
DOUBLE_CASES = [("1d", None), ("1_000", None), ("$1,200", None), ("NaN", None), ("inf", None),
                ("1e6", 1e6), (".5", 0.5), ("+2.", 2.0), ("-23,03", None), ("R$ 300", None),
                (" 450.0\t", 450.0), ("free", None), (None, None)]
DATE_CASES = [("2025-1-2", dt.date(2025, 1, 2)), ("2025-01-02 10:00:00", dt.date(2025, 1, 2)),
              ("2025-01-02T10:00", dt.date(2025, 1, 2)), ("2025", None), ("2025-01-02 junk", None),
              ("2025-02-30", None), ("2024-13-01", None), ("26/09/2025", None), (None, None)]


def _eval(spark, cases, fn):
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


@pytest.mark.parametrize("cases,fn", [(LONG_CASES, safe_long), (DOUBLE_CASES, safe_double),
                                      (DATE_CASES, safe_date)])
def test_tolerant_parsing(spark, cases, fn):
    assert _eval(spark, cases, fn) == [expected for _, expected in cases]


def test_null_tokens_are_exact_and_case_sensitive(spark):
    texts = list(NULL_TOKENS) + [" NA", "na", "Null ", "n/a ", "x"]
    got = _eval(spark, [(t, None) for t in texts], null_tokens_to_null)
    assert got == [None] * len(NULL_TOKENS) + [" NA", "na", "Null ", "n/a ", "x"]


def test_room_type_cleaning(spark):
    cases = [("Entire home/apt", "Entire home/apt"), ("  PRIVATE ROOM ", "Private room"),
             ("Private room\t", "Private room"), ("shared room", "Shared room"),
             ("HOTEL ROOM", "Hotel room"), (" Hotel room ", "Hotel room"),
             ("Entire  home/apt", None), ("Tent", None), ("apt", None), ("0", None), (None, None)]
    assert _eval(spark, cases, clean_room_type) == [e for _, e in cases]


def test_seeded_draws_are_repeatable(spark):
    df = spark.createDataFrame([(3,), (7,), (10,), (12,)], "id long")
    draws = [round(r[0], 6) for r in df.select(seeded_uniform("id")).collect()]
    assert draws == [0.247181, 0.328162, 0.981355, 0.693347]
    labels = [r[0] for r in df.select(bucket_choice(seeded_uniform("id"))).collect()]
    assert labels == ["Entire home/apt", "Private room", "Hotel room", "Shared room"]
    # A different split of the same ids gives the same draws.
    again = df.repartition(3).select("id", seeded_uniform("id").alias("u")).orderBy("id")
    assert [round(r.u, 6) for r in again.collect()] == draws


def test_draws_spread_evenly(spark):
    counts = (spark.range(1, 40001).select(bucket_choice(seeded_uniform("id")).alias("label"))
                   .groupBy("label").count().collect())
    for row in counts:
        assert 9400 < row["count"] < 10600


def test_smoothed_ratio(spark):
    df = spark.createDataFrame([(100.0, 3.0), (90.0, -1.0), (50.0, None)], "n double, d double")
    assert [r[0] for r in df.select(smoothed_ratio("n", "d")).collect()] == [25.0, None, None]


def test_whole_number_check_uses_the_parsed_value(spark):
    df = spark.createDataFrame([("2.5",), ("-0.0",), ("7e0",)], "s string")
    assert [r[0] for r in df.select(safe_long(F.col("s"))).collect()] == [None, 0, 7]


def test_small_means_keep_their_digits_and_integers_their_range(spark):
    from lodgelake.functions.aggregates import order_free_mean
    from lodgelake.functions.parsing import safe_long
    tiny = spark.createDataFrame([(4e-10,), (2e-10,)], "v double")
    assert abs(tiny.select(order_free_mean(tiny.v)).first()[0] - 3e-10) < 1e-20
    texts = spark.createDataFrame([("-9223372036854775809",), ("-9223372036854775808",), ("9223372036854775808",), ("3.0",)], "t string")
    assert [r[0] for r in texts.select(safe_long("t")).collect()] == [None, -2**63, None, 3]


def test_dates_in_other_layouts(spark):
    import datetime as dt

    import pytest
    from lodgelake.functions.parsing import date_laid_out
    texts = ["03/04/2025", " 3/4/2025 ", "26/09/2025 10:30", "04/13/2025", "31/02/2025", "01/01/0000", "2025-04-03", "2025", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    day = dt.date(2025, 4, 3)
    assert [r[0] for r in df.select(date_laid_out("t", "DD/MM/YYYY")).collect()] == [day, day, dt.date(2025, 9, 26), *[None] * 7]
    dots = spark.createDataFrame([("04.03.2025",), ("04x03x2025",)], "t string")
    assert [r[0] for r in dots.select(date_laid_out("t", "MM.DD.YYYY")).collect()] == [day, None]
    with pytest.raises(ValueError, match="layout"):
        date_laid_out("t", "DD/MM")
