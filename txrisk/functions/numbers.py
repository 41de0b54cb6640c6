"""Numeric helpers: exact means, integer flags and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of doubles are taken in this decimal type so that they are exact and do
# not depend on the order in which rows arrive (and so on partitioning).
DECIMAL_SUM_TYPE = "decimal(38,18)"
# Values from here on are summed as doubles: a decimal has no room for them.
LARGE_VALUE = 1e12

# Summed parts of a mean and their types, in the order `mean_from_parts` takes them.
MEAN_PARTS = {"n": "long", "s": DECIMAL_SUM_TYPE, "large": "double", "nan": "long", "pinf": "long", "ninf": "long"}

# A whole text that is a decimal number: sign, digits, fraction, exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def flag(condition: Column) -> Column:
    """0/1 integer flag; an unknown (NULL) condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def is_decimal_text(text: Column) -> Column:
    return text.rlike(_DECIMAL_TEXT)


def number_from_text(text: Column) -> Column:
    """Double from text that is wholly a decimal number, else NULL."""
    return F.when(is_decimal_text(text), text.try_cast("double"))


def mean_parts(value: Column) -> dict[str, Column]:
    """Per-row increments whose sums give an exact, order-independent mean.

    Finite values below `LARGE_VALUE` are summed as decimals and larger ones as
    doubles; NaN and infinities are counted so the mean can follow IEEE rules."""
    value = value.cast("double")
    size = F.abs(value)
    infinite = F.lit(float("inf"))
    parts = {
        "n": F.when(value.isNotNull(), F.lit(1)),
        "s": F.when(size < F.lit(LARGE_VALUE), value),
        "large": F.when((size >= F.lit(LARGE_VALUE)) & (size < infinite), value),
        "nan": F.when(F.isnan(value), F.lit(1)),
        "pinf": F.when(value == infinite, F.lit(1)),
        "ninf": F.when(value == -infinite, F.lit(1)),
    }
    return {k: F.coalesce(parts[k].cast(kind), F.lit(0).cast(kind)) for k, kind in MEAN_PARTS.items()}


def mean_from_parts(n: Column, s: Column, large: Column, nan: Column, pinf: Column, ninf: Column) -> Column:
    """Mean from summed parts; NULL when no value was present."""
    return (
        F.when(n <= F.lit(0), F.lit(None).cast("double"))
        .when((nan > 0) | ((pinf > 0) & (ninf > 0)), F.lit(float("nan")))
        .when(pinf > 0, F.lit(float("inf")))
        .when(ninf > 0, F.lit(float("-inf")))
        .otherwise((s.cast("double") + large) / n.cast("double"))
    )


def exact_mean(value: Column) -> Column:
    """Aggregate: the mean of non-NULL values, exact and order-independent."""
    parts = mean_parts(value)
    return mean_from_parts(*(F.sum(parts[k]) for k in MEAN_PARTS))
