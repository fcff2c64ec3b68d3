"""Column expressions shared by the operators: text cleaning, rounding, percentages and dates."""

from branchwise.functions.dates import month_start, parse_feed_date, week_start
from branchwise.functions.numbers import pct, pct_text, round_tenths, signed_int_text
from branchwise.functions.text import (
    WHITE_SPACE_CLASS,
    clean_label,
    collapse_spaces,
    is_null_like,
    normalize_header,
    normalize_task,
    ustrip,
)

__all__ = [
    "WHITE_SPACE_CLASS", "clean_label", "collapse_spaces", "is_null_like", "month_start", "normalize_header",
    "normalize_task", "parse_feed_date", "pct", "pct_text", "round_tenths", "signed_int_text", "ustrip",
    "week_start",
]
