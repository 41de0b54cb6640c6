"""Column expressions built only from Spark's built-in functions, so they stay
inside whole-stage code generation."""

from txrisk.functions.numbers import (
    DECIMAL_SUM_TYPE,
    MEAN_PARTS,
    flag,
    is_decimal_text,
    mean_from_parts,
    mean_parts,
    number_from_text,
)
from txrisk.functions.time import epoch_seconds_from_text, format_epoch_seconds

__all__ = [
    "DECIMAL_SUM_TYPE",
    "MEAN_PARTS",
    "epoch_seconds_from_text",
    "flag",
    "format_epoch_seconds",
    "is_decimal_text",
    "mean_from_parts",
    "mean_parts",
    "number_from_text",
]
