"""Fragments for the DuckDB statements that state what each query returns.

Several operator modules carry a DuckDB statement over the same tables as
an independent, single-machine statement of the result; the tests run both
and compare. These helpers keep the shared pieces (Unicode trim, exact
half-even means) spelled the same way everywhere.
"""

from __future__ import annotations

from reelstats.functions.text import TRIM_PATTERN


def trim_sql(expr: str) -> str:
    """DuckDB: strip leading and trailing Unicode white space."""
    return f"regexp_replace({expr}, '{TRIM_PATTERN}', '', 'g')"


def trimmed_or_null_sql(expr: str) -> str:
    """DuckDB: the trimmed value, NULL when empty after trimming."""
    return f"nullif({trim_sql(expr)}, '')"


def finite_sql(expr: str) -> str:
    return f"({expr} IS NOT NULL AND isfinite({expr}))"


def in_range_sql(expr: str) -> str:
    return f"({finite_sql(expr)} AND {expr} >= 0 AND {expr} <= 10)"


def exact_sum_sql(expr: str) -> str:
    """DuckDB: the exact sum in millionths, as a HUGEINT."""
    return f"CAST(sum(CAST({expr} AS DECIMAL(28,6))) * 1000000 AS HUGEINT)"


def ratio_half_even_sql(numer: str, denom: str, digits: int = 2) -> str:
    """DuckDB: integral ``numer / denom`` rounded half-to-even, as a double."""
    a = f"(abs({numer}) * {10 ** digits})"
    q = f"({a} // ({denom}))"
    r = f"({a} % ({denom}))"
    up = f"(CASE WHEN 2 * {r} > ({denom}) OR (2 * {r} = ({denom}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (f"(CASE WHEN ({denom}) > 0 THEN sign({numer}) * CAST({q} + {up} AS DOUBLE)"
            f" / {float(10 ** digits)} END)")


def mean2_sql(millionths: str, count: str) -> str:
    """DuckDB: exact mean of a sum in millionths, half-to-even to 2 places."""
    return ratio_half_even_sql(millionths, f"(CAST({count} AS HUGEINT) * 1000000)")
