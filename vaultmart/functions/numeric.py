"""Exact decimal rounding helpers.

Percentages are rounded half up from the exact quotient.  Dividing two
decimals in Spark first rounds the quotient to a fixed scale, and rounding
that again to two places can differ from rounding the exact value, so the
helpers below work in integer units with integral division instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unscaled(c: Column, scale: int) -> Column:
    """The decimal value times 10**scale as an exact integral decimal."""
    return (c.cast("decimal(38,10)") * F.lit(10**scale)).cast("decimal(38,0)")


def round_half_up_ratio(num: Column, den: Column, factor: int, places: int, scale: int = 2) -> Column:
    """factor * num / den rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` are decimals (or integers) with at most ``scale``
    fractional digits.  NULL when either is NULL or ``den`` is 0.
    """
    a = _unscaled(num, scale)
    b = _unscaled(den, scale)
    abs_a, abs_b = F.abs(a), F.abs(b)
    mult = factor * 10**places
    # |x| in units of 10**-places, rounded half up: floor((2*mult*|a| + |b|) / (2*|b|))
    top = (abs_a * F.lit(2 * mult) + abs_b).cast("decimal(38,0)")
    bottom = (abs_b * F.lit(2)).cast("decimal(38,0)")
    units = F.call_function("div", top, F.when(bottom == 0, F.lit(None)).otherwise(bottom))
    sign = F.signum(a) * F.signum(b)
    value = (units.cast("double") * sign) / F.lit(float(10**places))
    return F.when(a.isNull() | b.isNull() | (b == 0), F.lit(None).cast("double")).otherwise(value)


def exact_ratio_pct(num: Column, den: Column, places: int = 2, scale: int = 2) -> Column:
    """100 * num / den rounded half up to ``places`` decimals; NULL when den is NULL or 0."""
    return round_half_up_ratio(num, den, 100, places, scale)
