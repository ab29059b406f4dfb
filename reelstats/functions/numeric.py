"""Numeric column functions: validity checks, bins and exact means.

Means of ratings are published with two decimals. Averaging doubles and
rounding the result depends on summation order, so a tie at the third
decimal can round either way on different partitionings. Instead every
value is taken as an exact decimal with six places, the decimals are summed
(exact, and mergeable across partial aggregates), and the quotient is
rounded half-to-even with integer arithmetic. The result does not depend on
row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-value precision of the exact mean: six decimal places.
EXACT_TYPE = "decimal(28,6)"
EXACT_SCALE = 10 ** 6
EXACT_LIMIT = 1e22


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_finite(col: Column | str) -> Column:
    """Not NULL, not NaN and not infinite."""
    c = _c(col)
    return (c.isNotNull() & ~F.isnan(c) & (c != float("inf"))
            & (c != float("-inf")))


def in_rating_range(col: Column | str, lo: float = 0.0, hi: float = 10.0) -> Column:
    """Finite and ``lo <= value <= hi`` (a rating of 0.0 is a real value)."""
    c = _c(col)
    return is_finite(c) & (c >= lo) & (c <= hi)


def rating_bin(col: Column | str, width: float = 0.5) -> Column:
    """Lower edge of the value's bin: ``floor(value / width) * width``."""
    return (F.floor(_c(col) / F.lit(width)) * F.lit(width)).cast("double")


def exact_value(col: Column | str) -> Column:
    """The value as an exact decimal with six places (half-up), for summing.

    NULL for NaN and infinities; a finite value too large for the type is an error.
    """
    c = _c(col)
    too_large = is_finite(c) & (F.abs(c) >= F.lit(EXACT_LIMIT))
    return (F.when(too_large, F.raise_error(F.lit("value too large for an exact mean")).cast(EXACT_TYPE))
            .otherwise(c.try_cast(EXACT_TYPE)))


def exact_sum(col: Column | str) -> Column:
    """Aggregate: exact decimal sum of the values."""
    return F.sum(exact_value(col))


def round_ratio_half_even(numer: Column, denom: Column, digits: int = 2) -> Column:
    """``numer / denom`` rounded half-to-even to ``digits`` decimals, exactly.

    ``numer`` and ``denom`` are integral (long or decimal with scale 0);
    ``denom`` must be positive, else the result is NULL. With
    ``a = |numer| * 10**digits``, the result in units of ``10**-digits`` is
    ``a // denom`` plus one when the remainder is above half of ``denom``, or
    exactly half and the quotient is odd. The sign is applied afterwards,
    since half-to-even is symmetric.
    """
    n = numer.cast("decimal(38,0)")
    d = denom.cast("decimal(38,0)")
    a = (F.abs(n) * F.lit(10 ** digits)).cast("decimal(38,0)")
    q0 = F.floor(a / d).cast("decimal(38,0)")
    r0 = a - q0 * d
    # The decimal quotient is rounded at its result scale, so its floor can
    # be one too high or too low; the exact remainder corrects it.
    q = F.when(r0 < 0, q0 - 1).when(r0 >= d, q0 + 1).otherwise(q0)
    r = a - q * d
    up = F.when((r * 2 > d) | ((r * 2 == d) & (q % 2 == 1)), 1).otherwise(0)
    rounded = (q + up).cast("double") / F.lit(float(10 ** digits))
    return F.when(d > 0, F.signum(n) * rounded)


def mean_half_even(sum_col: Column | str, count_col: Column | str,
                   digits: int = 2) -> Column:
    """Mean of exact decimals, rounded half-to-even to ``digits`` decimals.

    ``sum_col`` is an exact decimal sum with six places (see ``exact_sum``)
    and ``count_col`` the number of summed values; NULL when the count is 0.
    """
    millionths = (_c(sum_col) * F.lit(EXACT_SCALE)).cast("decimal(38,0)")
    return round_ratio_half_even(
        millionths, _c(count_col).cast("decimal(20,0)") * F.lit(EXACT_SCALE), digits)


def exact_mean_aggs(col: Column | str, prefix: str = "_") -> list[Column]:
    """Aggregates feeding ``mean_half_even``: exact sum and count of values."""
    v = exact_value(col)
    return [F.sum(v).alias(prefix + "sum"), F.count(v).alias(prefix + "n")]
