"""Column expressions: text parsing, address splits, codes and arithmetic."""

from tessera.functions.numeric import clamp, discount, is_positive, percent, snap_to_grid, wrap_degrees
from tessera.functions.parsing import (
    blank_to_null, decimal_number, integer_number, to_sale_date, us_date, whole_number,
)
from tessera.functions.text import (
    compose_key, matches_pattern, part_from_right, recode_yes_no, split_first_comma, year_prefix,
)

__all__ = [
    "blank_to_null", "clamp", "compose_key", "decimal_number", "discount", "integer_number",
    "is_positive", "matches_pattern", "part_from_right", "percent", "recode_yes_no", "snap_to_grid",
    "split_first_comma", "to_sale_date", "us_date", "whole_number", "wrap_degrees", "year_prefix",
]
