"""Scalar column helpers.

All of them build Catalyst expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_whole(col: Column | str) -> Column:
    """Round to a whole unit, halves away from zero (Spark's HALF_UP on doubles)."""
    return F.round(F.col(col) if isinstance(col, str) else col, 0)


def finite_or_null(col: Column | str) -> Column:
    """NULL for NaN and infinite values, the value otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def month_index(col: Column | str) -> Column:
    """Months since year 0 of a date, so month gaps are integer subtraction."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c)


def months_between_whole(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (first-of-month dates)."""
    return month_index(later) - month_index(earlier)


def safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num / den; a zero or NULL denominator gives ``zero`` (NULL if None).

    A NULL numerator over a non-zero denominator stays NULL.
    """
    fallback = F.lit(zero).cast("double") if zero is not None else F.lit(None).cast("double")
    return F.when(den.isNull() | (den == 0), fallback).otherwise(F.try_divide(num, den))


def not_excluded(col: Column | str, values: Iterable[str]) -> Column:
    """True unless the value is one of ``values``; NULL counts as not excluded."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(~c.isin(list(values)), F.lit(True))


def one_of(col: str, values: list) -> Column:
    """True where the value is one of ``values``, which may include None for NULL."""
    known = F.col(col).isin([v for v in values if v is not None])
    return known | F.col(col).isNull() if None in values else known


_NON_WORD = re.compile(r"[^0-9a-zA-Z]+")


def snake_case(name: str) -> str:
    """Lower snake case of a source column name ('ARR_vs_LM' -> 'arr_vs_lm', 'M&A' -> 'm_a')."""
    return _NON_WORD.sub("_", name).strip("_").lower()


def level_suffix(value: str) -> str:
    """Column-name suffix of a one-hot level: lower case, non-alphanumeric runs to '_'."""
    return _NON_WORD.sub("_", value.lower()).strip("_")
