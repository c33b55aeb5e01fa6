"""Column expressions shared by the operators (all built-in Spark functions)."""

from attriflow.functions.columns import (
    NUMBER_PATTERN,
    band,
    band_order,
    flag_equals,
    parse_int,
    parse_number,
    safe_ratio,
    trim_spaces,
)

__all__ = [
    "NUMBER_PATTERN",
    "band",
    "band_order",
    "flag_equals",
    "parse_int",
    "parse_number",
    "safe_ratio",
    "trim_spaces",
]
