"""Column expressions shared by the operators."""

from reviewlens.functions.columns import (
    PYTHON_WHITESPACE,
    category_tokens,
    first_non_null,
    min_max,
    month_start,
    nan_to_null,
    quadrant,
    round_half_even,
    strip_whitespace,
    QUADRANT_LABELS,
    OPPORTUNITY,
)

__all__ = [
    "PYTHON_WHITESPACE",
    "QUADRANT_LABELS",
    "OPPORTUNITY",
    "category_tokens",
    "first_non_null",
    "min_max",
    "month_start",
    "nan_to_null",
    "quadrant",
    "round_half_even",
    "strip_whitespace",
]
