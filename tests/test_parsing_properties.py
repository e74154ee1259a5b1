"""Spark parsing against a plain-Python statement of the same rules."""

import datetime as dt
import math
import random
import re

from lodgelake.functions import safe_date, safe_double, safe_long
from lodgelake.functions.parsing import DATE, INTEGER, NUMBER, WHITE_SPACE

_EDGES = re.compile(f"^[{re.escape(WHITE_SPACE)}]+|[{re.escape(WHITE_SPACE)}]+$")


def py_double(text):
    if text is None:
        return None
    t = _EDGES.sub("", text)
    return float(t) if re.match(NUMBER, t) else None


def py_long(text):
    if text is None:
        return None
    t = _EDGES.sub("", text)
    if re.match(INTEGER, t):
        v = int(t)
        return v if -2**63 <= v < 2**63 else None
    if re.match(NUMBER, t):
        d = float(t)
        if math.isfinite(d) and d == math.floor(d) and -2**63 <= d < 2**63:
            return int(d)
    return None


def py_date(text):
    if text is None:
        return None
    t = _EDGES.sub("", text)
    if not re.match(DATE, t):
        return None
    y, m, d = (int(x) for x in re.match(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t).groups())
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _texts(seed, n=3000):
    rnd = random.Random(seed)
    alphabet = list("0123456789+-.eE ") + ["\t", "\xa0", "x", "d", "$", ",", "inf", "NaN", ":", "T", "/"]
    out = [None, "", " ", "1e400", "-0", "9223372036854775807", "9223372036854775808", "2024-02-29",
           "2023-02-29", "0001-01-01", "2025-9-7 10:00", "2025-09-07T", "1e2", "3.0", ".5", "5."]
    for _ in range(n):
        out.append("".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 8))))
    for _ in range(n // 3):
        out.append(f"{rnd.randint(0, 2999):04d}-{rnd.randint(0, 14)}-{rnd.randint(0, 33)}"
                   + rnd.choice(["", " 10:00", "T1", " x", "\t"]))
    return out


def test_parsers_agree_with_python(spark):
    texts = _texts(11)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", safe_double("s").alias("d"), safe_long("s").alias("l"),
                    safe_date("s").alias("t")).collect()
    for row in got:
        expected_d = py_double(row.s)
        if expected_d is not None and math.isinf(expected_d):
            assert row.d is None or math.isinf(row.d), row.s
        else:
            assert row.d == expected_d, row.s
        assert row.l == py_long(row.s), row.s
        assert row.t == py_date(row.s), row.s


def test_staged_silver_parsing_agrees_with_column_rules(spark):
    from lodgelake.plans.silver import parse_listing_fields, parsed_column
    from lodgelake.plans.schema import PARSED_COLUMNS
    texts = _texts(12, n=1500)
    rows = [tuple(texts[(i + k * 7) % len(texts)] for k in range(len(PARSED_COLUMNS))) + (i,)
            for i in range(len(texts))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PARSED_COLUMNS) + ", k long")
    staged = parse_listing_fields(df, ["k"])
    direct = df.select("k", *[parsed_column(c).alias(c) for c in PARSED_COLUMNS])
    assert staged.exceptAll(direct).count() == 0 and direct.exceptAll(staged).count() == 0
