"""Column functions shared by the operators."""

from reelstats.functions.numeric import (exact_mean_aggs, exact_sum, exact_value,
                                         in_rating_range, is_finite, mean_half_even,
                                         rating_bin, round_ratio_half_even)
from reelstats.functions.text import (is_decimal_text, parse_decimal_text,
                                      parse_integer_text, parse_iso_date,
                                      split_fields, trimmed_or_null, utrim)

__all__ = [
    "exact_mean_aggs", "exact_sum", "exact_value", "in_rating_range", "is_finite",
    "mean_half_even", "rating_bin", "round_ratio_half_even",
    "is_decimal_text", "parse_decimal_text", "parse_integer_text", "parse_iso_date",
    "split_fields", "trimmed_or_null", "utrim",
]
