"""Column expressions shared by the operators: cell parsing and null-safe row math."""

from flockrank.functions.numeric import (
    clamp,
    null_if_negative,
    parse_double,
    parse_int,
    row_mean,
    weighted_sum,
)
from flockrank.functions.text import (
    blank_to_null,
    first_upper_rest_lower,
    is_missing_token,
    parse_date,
    strip_ws,
)
from flockrank.functions.hashing import row_hash

__all__ = [
    "blank_to_null",
    "clamp",
    "first_upper_rest_lower",
    "is_missing_token",
    "null_if_negative",
    "parse_date",
    "parse_double",
    "parse_int",
    "row_hash",
    "row_mean",
    "strip_ws",
    "weighted_sum",
]
