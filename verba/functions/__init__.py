"""Column expressions: field parsers, money rounding and hash buckets."""

from verba.functions.hashing import hashed_side, md5_bucket
from verba.functions.parse import (
    field,
    is_blank,
    is_digits,
    parse_amount,
    parse_day_first_date,
    parse_long,
    parse_number,
    split_plain,
    split_quoted,
    strip_trailing_cr,
    unquote,
    whole_units,
)

__all__ = [
    "field",
    "hashed_side",
    "is_blank",
    "is_digits",
    "md5_bucket",
    "parse_amount",
    "parse_day_first_date",
    "parse_long",
    "parse_number",
    "split_plain",
    "split_quoted",
    "strip_trailing_cr",
    "unquote",
    "whole_units",
]
