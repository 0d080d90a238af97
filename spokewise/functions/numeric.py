"""Exact decimal rounding and ratios.

Money stays decimal from the line up to the finished figure, so sums are exact
and rounding a half always goes away from zero (Spark's decimal ``round`` uses
HALF_UP, which is away from zero for negative values too). Ratios are rounded
from the exact quotient rather than from an intermediate decimal with a fixed
scale, so a quotient such as 2.0049999999 never rounds twice into 2.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions.columns import as_column

MONEY = "decimal(38,4)"


def round_half_away(value: Column | str, places: int) -> Column:
    """Round a decimal to ``places`` digits, halves away from zero."""
    return F.round(as_column(value), places)


def to_double(value: Column | str) -> Column:
    return as_column(value).cast("double")


def exact_ratio(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` digits.

    Both operands are decimal or integral. The result is a decimal with
    ``places`` digits, NULL when the denominator is 0 or NULL. A quotient whose
    digits do not fit in a long raises an error; means and percentages fit.
    """
    den_raw = as_column(denominator).cast(MONEY)
    den = F.when(den_raw != 0, den_raw)
    power = F.lit(10**places).cast("decimal(20,0)")
    scaled = as_column(numerator).cast(MONEY) * power
    too_large = F.abs(to_double(scaled)) >= F.abs(to_double(den)) * 9.2e18
    quotient = F.when(too_large, F.raise_error("ratio too large").cast("long")).otherwise(F.call_function("div", scaled, den))
    remainder = scaled - quotient.cast("decimal(20,0)") * den
    bump = F.when(F.abs(remainder) * 2 >= F.abs(den), F.signum(scaled) * F.signum(den)).otherwise(0)
    units = (quotient + bump.cast("long")).cast("decimal(38,0)")
    return (units / power).cast(f"decimal(38,{places})")


def exact_percent(part: Column | str, whole: Column | str, places: int) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL for a zero whole."""
    return exact_ratio(as_column(part).cast(MONEY) * F.lit(100).cast("decimal(3,0)"), whole, places)


def ratio_double(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded ``numerator / denominator`` as a double; NULL for a zero denominator."""
    return F.try_divide(to_double(numerator), to_double(denominator))
