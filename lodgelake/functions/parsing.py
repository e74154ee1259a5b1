"""Tolerant text-to-value parsing for raw listing fields.

Every function maps a string Column to a typed Column and never raises:
text that does not parse becomes NULL while the row stays. The guards are
regular expressions evaluated by Spark's JVM, so parsing stays inside
whole-stage code generation and never calls Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a raw export uses for "no value"; a field exactly equal to
# one of them (case-sensitive, untrimmed) is read as NULL. The empty string is
# the first entry.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A decimal number with optional sign and exponent: no currency signs,
# thousands separators, hexadecimal, 'inf' or 'NaN'.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed digit string, cast directly so large ids keep every digit.
INTEGER = r"^[+-]?[0-9]+$"
# An ISO calendar date, optionally followed by a time of day that is dropped.
DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9:.]+)?$"
DATE_PART = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"
# Leading or trailing whitespace of any Unicode kind (tabs, no-break spaces...).
# (?U) makes Java's \s match the Unicode White_Space property.
EDGE_SPACE = r"(?U)^\s+|\s+$"
# The characters with the Unicode White_Space property, in code point order:
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad .. hair space (U+2000-U+200A),
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str) -> Column:
    """NULL when the text is exactly one of NULL_TOKENS, else the text unchanged."""
    c = _col(c)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of every Unicode kind.

    Same result as removing EDGE_SPACE matches, without a regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def safe_double(c: Column | str) -> Column:
    """Text to DOUBLE; anything but a plain decimal number becomes NULL."""
    t = strip_edges(c)
    return F.when(t.rlike(NUMBER), t.try_cast("double"))


def safe_long(c: Column | str) -> Column:
    """Text to BIGINT: digit strings exactly, whole decimals ('3.0', '1e2') too.

    '2.5', 'abc' and '0x10' become NULL, as does a value outside the 64-bit range.
    """
    t = strip_edges(c)
    as_double = F.when(t.rlike(NUMBER), t.try_cast("double"))
    return F.when(t.rlike(INTEGER), t.try_cast("bigint")).otherwise(whole_to_long(as_double))


def whole_to_long(d: Column) -> Column:
    """A whole double inside the 64-bit range as BIGINT, else NULL.

    The range check is explicit because a double cast to BIGINT saturates:
    2^63 would otherwise become the largest BIGINT.
    """
    in_range = (d >= F.lit(-(2.0 ** 63))) & (d < F.lit(2.0 ** 63))
    return F.when((d == F.floor(d)) & in_range, d.try_cast("bigint"))


def safe_date(c: Column | str) -> Column:
    """Text to DATE for ISO dates naming a real calendar day; time of day dropped.

    '2025-02-30', '26/09/2025', a bare year, year 0000 (the calendar has no
    year zero) or trailing words become NULL.
    """
    t = strip_edges(c)
    return F.when(t.rlike(DATE) & ~t.startswith("0000"),
                  F.regexp_extract(t, DATE_PART, 1).try_cast("date"))


def date_laid_out(c: Column | str, layout: str) -> Column:
    """Text to DATE for texts such as `layout` says, for example 'DD/MM/YYYY'.

    DD and MM stand for one or two digits, YYYY for four, and all else for
    itself. A time of day is dropped. Days and months are never swapped to make
    a date valid; whatever names no calendar day becomes NULL.
    """
    digits = {"DD": "([0-9]{1,2})", "MM": "([0-9]{1,2})", "YYYY": "([0-9]{4})"}
    pieces = re.split("(DD|MM|YYYY)", layout)
    order = [p for p in pieces if p in digits]
    if sorted(order) != sorted(digits):
        raise ValueError(f"a date layout has DD, MM and YYYY once each, not {layout!r}")
    pattern = "^" + "".join(digits.get(p, re.escape(p)) for p in pieces) + "([ T][0-9:.]+)?$"
    t = strip_edges(c)
    iso = F.concat_ws("-", *[F.regexp_extract(t, pattern, order.index(p) + 1) for p in ("YYYY", "MM", "DD")])
    return F.when(t.rlike(pattern) & ~iso.startswith("0000"), iso.try_cast("date"))
