"""Synthetic fraud labels drawn from planted rules, for existing rows.

Each rule draws its own seeded uniform number from a hash of (seed, rule,
row key), so labels are repeatable for a seed and independent of
partitioning. Text matches are exact and case-sensitive; a NULL amount meets
no condition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.random import uniform_draw


def _keys(key: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in key]


def rule_cascade_label(df: DataFrame, seed: int = 42, key: Sequence[str] = ("transaction_id",), out: str = "rule_label") -> DataFrame:
    """1 if any rule holds:
    (a) risky user, amount > 2000 and a draw > 0.4;
    (b) risky merchant, amount > 1500 and a draw > 0.5;
    (c) country `OTHER`, device `mobile` and amount > 2500;
    (d) amount > 3000 and a draw > 0.8.
    """
    k = _keys(key)
    amount = F.col("amount")
    a = (F.col("is_risky_user") == 1) & (amount > 2000) & (uniform_draw(seed, "rule_a", *k) > 0.4)
    b = (F.col("is_risky_merchant") == 1) & (amount > 1500) & (uniform_draw(seed, "rule_b", *k) > 0.5)
    c = (F.col("country") == "OTHER") & (F.col("device_type") == "mobile") & (amount > 2500)
    d = (amount > 3000) & (uniform_draw(seed, "rule_d", *k) > 0.8)
    hit = F.coalesce(a, F.lit(False)) | F.coalesce(b, F.lit(False)) | F.coalesce(c, F.lit(False)) | F.coalesce(d, F.lit(False))
    return df.withColumn(out, F.when(hit, F.lit(1)).otherwise(F.lit(0)))


def probability_label(df: DataFrame, seed: int = 42, key: Sequence[str] = ("file_id", "line_no"), out: str = "drawn_label") -> DataFrame:
    """1 when a draw is below p = 0.01, plus 0.10 if amount > 3000, plus 0.05
    if the merchant code ends in `99`."""
    p = (
        F.lit(0.01)
        + F.when(F.col("amount") > 3000, F.lit(0.10)).otherwise(F.lit(0.0))
        + F.when(F.col("merchant_id").endswith("99"), F.lit(0.05)).otherwise(F.lit(0.0))
    )
    u = uniform_draw(seed, "probability_label", *_keys(key))
    return df.withColumn(out, F.when(u < p, F.lit(1)).otherwise(F.lit(0)))
