"""Exact money arithmetic.

Line values are ``decimal(18,2)``, so sums are exact whatever the partitioning.
Averages and shares are computed in whole units of the last kept place and
rounded half away from zero, which avoids both double-precision drift and the
double rounding of Spark's 6-place decimal averages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def to_cents(col: Column) -> Column:
    """A 2-place decimal amount as a whole number of cents (``decimal(38,0)``)."""
    return (col * 100).cast("decimal(38,0)")


def money(col: Column) -> Column:
    """An exact 2-place decimal amount as a double for output."""
    return col.cast("double")


def half_up_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number; null when ``den`` is 0 or null.

    Both arguments are whole numbers; they are widened to ``decimal(38,0)`` so
    the doubled numerator cannot overflow, and ``div`` divides them exactly
    (a decimal ``/`` could round the quotient before the floor).
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -magnitude).otherwise(magnitude).cast("long"))


def average_money(sum_amount: Column, count: Column) -> Column:
    """Mean of 2-place amounts, exact, rounded half up to cents, as a double."""
    return half_up_div(to_cents(sum_amount), count) / F.lit(100.0)


def average_units(sum_units: Column, count: Column) -> Column:
    """Mean of whole numbers, rounded half up to 2 places, as a double."""
    return half_up_div(sum_units.cast("decimal(38,0)") * 100, count) / F.lit(100.0)


def share_pct(part_amount: Column, whole_amount: Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 places, as a double."""
    return half_up_div(to_cents(part_amount) * 10000, to_cents(whole_amount)) / F.lit(100.0)


def average_price(sum_micros: Column, count: Column) -> Column:
    """Mean of prices summed as ``decimal(.., 6)``, rounded half up to cents, as a double."""
    micros = (sum_micros * 1000000).cast("decimal(38,0)")
    return half_up_div(micros, count.cast("decimal(38,0)") * 10000) / F.lit(100.0)


def round_half_even_cents(value: Column) -> Column:
    """Round a double to cents, ties to even, the way NumPy's ``round(x, 2)`` does."""
    return (F.rint(value * 100) / 100).cast(MONEY)
