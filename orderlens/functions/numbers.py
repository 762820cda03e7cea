"""Exact rounding and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs, exact (no floating point)."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_percent_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """``num * 100 / den`` rounded half up to ``places`` decimals, as double.

    Both inputs are non-negative integers, so the rounding is done in exact
    integer arithmetic: floor((2·x + y) / (2·y)) with x = num·100·10^places.
    NULL when ``den`` is 0 or either side is NULL.
    """
    scale = 10**places
    a = num.cast("long") * F.lit(200 * scale) + den.cast("long")
    b = den.cast("long") * 2
    return F.when(den > 0, _int_div(a, b).cast("double") / F.lit(float(scale)))


def ratio_percent_half_even(num: Column, den: Column, places: int = 1) -> Column:
    """``num * 100 / den`` rounded to ``places`` decimals with ties to even, as double.

    Exact on integers: a tie is when the remainder is exactly half the divisor.
    NULL when ``den`` is 0 or either side is NULL.
    """
    scale = 10**places
    x = num.cast("long") * F.lit(100 * scale)
    y = den.cast("long")
    q = _int_div(x, y)
    r = F.pmod(x, y)
    up = (r * 2 > y) | ((r * 2 == y) & (q % 2 == 1))
    return F.when(den > 0, (q + F.when(up, 1).otherwise(0)).cast("double") / F.lit(float(scale)))


def parse_number(text: Column) -> Column:
    """Trimmed text that reads as a decimal number, as double; anything else NULL.

    ``'4.0'`` and ``' 4 '`` give 4.0; ``'x'``, ``''``, ``'4d'``, ``'NaN'`` and ``'Infinity'`` give NULL.
    """
    value = F.trim(text)
    return F.when(value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), value.try_cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
