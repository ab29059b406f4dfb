"""Text column functions: Unicode trimming, field splitting, number syntax.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property: tab..carriage return, space, NEL, NBSP,
# Ogham space mark, en quad..hair space, line and paragraph separators,
# narrow NBSP, medium mathematical space and the ideographic space U+3000.
WHITE_SPACE_RANGES = [
    (0x0009, 0x000D), (0x0020, 0x0020), (0x0085, 0x0085), (0x00A0, 0x00A0),
    (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F),
    (0x205F, 0x205F), (0x3000, 0x3000),
]


def _char_class(ranges) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


WHITE_SPACE = "".join(chr(c) for lo, hi in WHITE_SPACE_RANGES for c in range(lo, hi + 1))
# A character class usable by both Java regexes and RE2.
WHITE_SPACE_CLASS = _char_class(WHITE_SPACE_RANGES)
TRIM_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. Rejects nan, inf, '8.1.2', text.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer literal with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An ISO calendar date.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def utrim(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tab and U+3000 too).

    Time grows with the text's length only, whatever white space it holds.
    """
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def trimmed_or_null(col: Column | str) -> Column:
    """The trimmed value, or NULL when it is NULL or empty after trimming."""
    t = utrim(col)
    return F.when(t != "", t)


def split_fields(col: Column | str) -> Column:
    """Split on every comma, keeping empty fields (no quoting)."""
    return F.split(_c(col), ",", -1)


def is_decimal_text(col: Column | str) -> Column:
    """True when the text is a finite decimal number in plain syntax."""
    return _c(col).rlike(DECIMAL_PATTERN)


def parse_decimal_text(col: Column | str) -> Column:
    """The double value of decimal-number text, else NULL.

    Text that is syntactically a number but overflows a double (1e999) is
    not finite and also gives NULL.
    """
    value = F.when(is_decimal_text(col), _c(col).try_cast("double"))
    return F.when(value.isNotNull() & (F.abs(value) != float("inf")), value)


def parse_integer_text(col: Column | str, type_name: str = "int") -> Column:
    """The integer value of integer text, else NULL (overflow gives NULL)."""
    return F.when(_c(col).rlike(INTEGER_PATTERN), _c(col).try_cast(type_name))


def parse_iso_date(col: Column | str) -> Column:
    """The date of ``yyyy-mm-dd`` text, else NULL (invalid days give NULL)."""
    return F.when(_c(col).rlike(ISO_DATE_PATTERN),
                  F.try_to_date(_c(col), "yyyy-MM-dd"))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
