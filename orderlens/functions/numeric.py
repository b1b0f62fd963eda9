"""Exact sums, means and half-even rounding.

Money arrives as binary floating point with a few decimals.  Summing doubles
gives results that depend on the order in which partitions are combined, so
every sum here is taken as a DECIMAL and only the final value is turned back
into a double.  Rounding is half to even on the scaled value, the rule used
by every metric in the reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale at which money, discounts and ratings are summed exactly.
EXACT_SCALE = 4
EXACT_TYPE = f"decimal(18,{EXACT_SCALE})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals; -0.0 becomes 0.0."""
    factor = float(10**places)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor) + F.lit(0.0)


def r2(c: str | Column) -> Column:
    return round_half_even(c, 2)


def r1(c: str | Column) -> Column:
    return round_half_even(c, 1)


def r4(c: str | Column) -> Column:
    return round_half_even(c, 4)


def exact_value(c: str | Column) -> Column:
    """A double as an exact decimal, for sums that must not depend on order."""
    return _col(c).cast(EXACT_TYPE)


def exact_sum(c: str | Column) -> Column:
    """Exact decimal sum of a double column (null over no rows)."""
    return F.sum(exact_value(c))


def sum_r2(c: str | Column) -> Column:
    """Exact sum rounded half-even to 2 places, as a double."""
    return F.bround(exact_sum(c), 2).cast("double")


def rounded_ratio(total: Column, n: Column, places: int) -> Column:
    """``total / n`` rounded half to even at ``places`` decimals; null where ``n`` is 0.

    ``total`` is a decimal or an integer and ``n`` an integer.  Both the whole part and the
    remainder of the division are exact, so a mean of exactly 4.025 is 4.02 and one just above it 4.03.
    """
    n = F.when(n != 0, n)
    scaled = F.abs(total) * F.lit(10**places)
    whole, twice = F.call_function("div", scaled, n), F.lit(2) * (scaled % n)
    up = twice + whole % 2 > n  # a half goes up only from an odd number
    value = (whole + up.cast("int")) / F.lit(float(10**places))
    return F.when(total < 0, -value).otherwise(value)


def rounded_mean(c: str | Column, places: int, integral: bool = False) -> Column:
    """Null-skipping mean rounded half to even from its exact sum; null when there is no value."""
    return rounded_ratio(F.sum(_col(c)) if integral else exact_sum(c), F.count(_col(c)), places)


def mean_r2(c: str | Column, integral: bool = False) -> Column:
    return rounded_mean(c, 2, integral)


def rounded_mean_sql(c: str, places: int = 2) -> str:
    """The same mean in DuckDB's SQL."""
    total = f"sum(CAST(CAST({c} AS DECIMAL(18,4)) * 10000 AS BIGINT))"
    n = f"({10 ** (4 - places)} * count({c}))"
    return (f"(sign({total}) * (abs({total}) // {n} + CASE WHEN 2 * (abs({total}) % {n}) + abs({total}) // {n} % 2 > {n} "
            f"THEN 1 ELSE 0 END) / {10.0 ** places})")


def pct(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as a double; null on a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)
