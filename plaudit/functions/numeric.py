"""Exact rounding helpers for report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative integers, exact for any long."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("long")


def half_up_mean(total: Column, count: Column) -> Column:
    """Mean of integers rounded half away from zero to two decimals, exactly.

    ``total`` is the integer sum and ``count`` the number of values.  Integer
    arithmetic avoids rounding twice: 352,496 over 100,000 gives 3.52, where
    a mean first rounded to a few places and then to two could give 3.53.
    Null when ``count`` is zero.
    """
    t = total.cast("long")
    n = count.cast("long")
    hundredths = int_div(F.abs(t) * 200 + n, n * 2)
    signed = F.when(t < 0, -hundredths).otherwise(hundredths)
    return F.when(n > 0, (signed.cast("decimal(38,0)") / F.lit(100)).cast("decimal(10,2)"))


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; null when whole is 0."""
    return F.when(whole != 0, part.cast("double") * 100.0 / whole.cast("double"))


def round_double(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals as Python's ``round`` does.

    The result is the correctly rounded value of the double's exact binary
    value, ties to even: 1.9 / 8 is stored as 0.23749999... and rounds to
    0.237.  ``format_number`` rounds that way (Java's DecimalFormat); plain
    ``round`` would give 0.238.  For |x| < 1000, so no grouping commas.
    """
    return F.format_number(x, digits).cast("double")
