"""Tolerant parsing of text that arrives where numbers, dates and lists belong.

ANSI mode is on in Spark 4, so a plain cast of ``''`` raises; every reader here uses
``try_cast`` so that unreadable text becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c) -> Column:
    """Text to DOUBLE; '' or unreadable text gives NULL, NaN gives NULL."""
    parsed = F.trim(_col(c).cast("string")).try_cast("double")
    return F.when(F.isnan(parsed), F.lit(None).cast("double")).otherwise(parsed)


def to_int_trunc(c) -> Column:
    """Text such as '2005.0' to INT by reading a number and truncating toward zero."""
    return F.when(F.abs(to_double(c)) < 2147483648.0, to_double(c).cast("int"))


def to_bigint_trunc(c) -> Column:
    """Text such as '1234.0' to BIGINT by reading a number and truncating toward zero."""
    return F.when(F.abs(to_double(c)) < 9.2e18, to_double(c).cast("bigint"))


def nan_to_null(c) -> Column:
    """Floating NaN becomes NULL so that averages skip it instead of turning NaN."""
    v = _col(c)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def blank_to_null(c, tokens=("",)) -> Column:
    """Listed placeholder strings (exact match) become NULL."""
    v = _col(c)
    return F.when(v.isin(list(tokens)), F.lit(None).cast("string")).otherwise(v)


def present_text(c) -> Column:
    """True when text is neither NULL nor empty after trimming."""
    v = _col(c)
    return v.isNotNull() & (F.trim(v) != "")


def strict_iso_date(c) -> Column:
    """Text of the exact form yyyy-MM-dd naming a real calendar date; anything else NULL."""
    v = _col(c)
    return F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(v, F.lit("yyyy-MM-dd")).cast("date"))


def list_literal(c) -> Column:
    """A list literal such as "['drama', 'comedy']" or "[]" to ARRAY<STRING>, order kept.

    Brackets are removed, the text is split on commas, and each element is trimmed and
    stripped of one pair of surrounding quotes. Empty elements are dropped.
    """
    v = _col(c)
    inner = F.regexp_replace(F.trim(v), r"^\[|\]$", "")
    parts = F.split(inner, ",")
    cleaned = F.transform(parts, lambda x: F.regexp_replace(F.trim(x), r"^['\"]|['\"]$", ""))
    return F.filter(cleaned, lambda x: x != "")


def decade_label(year) -> Column:
    """Year rounded down to a multiple of ten, written like '1980s'."""
    y = _col(year)
    return F.concat((F.floor(y / 10) * 10).cast("bigint").cast("string"), F.lit("s"))


def grouped_number(c) -> Column:
    """Text with dots as thousands separators ('1.234' is 1234) to DOUBLE; unreadable gives NULL."""
    return F.regexp_replace(F.trim(_col(c).cast("string")), r"\.", "").try_cast("double")


def array_match(c, values, mode: str = "any") -> Column:
    """Array filter: 'any' holds one of ``values``, 'all' holds every one, 'exact' equals the list."""
    arr = _col(c)
    lits = [F.lit(v) for v in values]
    if mode == "exact":
        return arr == F.array(*lits)
    tests = [F.array_contains(arr, v) for v in lits]
    out = tests[0]
    for t in tests[1:]:
        out = (out | t) if mode == "any" else (out & t)
    return out


def map_value(c, key) -> Column:
    """One entry of a map column; a missing key is NULL."""
    return F.try_element_at(_col(c), F.lit(key))
