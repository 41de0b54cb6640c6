"""Per-row behavioural features: plain column expressions over one row.

Thresholds are strict, text matches are exact and case-sensitive, and every
flag is a 0/1 integer that is never NULL (an unknown condition gives 0)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.functions.numbers import flag
from txrisk.schema import DEFAULT_CONFIG, FeatureConfig


def amount_log(amount: Column) -> Column:
    """ln(amount + 1); NULL when amount is NULL or at most -1."""
    return F.when(amount > F.lit(-1.0), F.ln(amount + F.lit(1.0)))


def ratio_to_mean_plus_one(amount: Column, mean: Column) -> Column:
    """amount / (mean + 1); NULL for a NULL input or a zero denominator."""
    return F.try_divide(amount, mean + F.lit(1.0))


def is_high_amount(amount: Column, cfg: FeatureConfig = DEFAULT_CONFIG) -> Column:
    return flag(amount > F.lit(cfg.high_amount))


def high_amount_mobile(amount: Column, device: Column, cfg: FeatureConfig = DEFAULT_CONFIG) -> Column:
    return flag((amount > F.lit(cfg.high_amount)) & (device == F.lit(cfg.mobile_device)))


def foreign_high_amount(amount: Column, country: Column, cfg: FeatureConfig = DEFAULT_CONFIG) -> Column:
    return flag((country == F.lit(cfg.foreign_country)) & (amount > F.lit(cfg.foreign_amount)))


def merchant_velocity_spike(count_1h: Column, cfg: FeatureConfig = DEFAULT_CONFIG) -> Column:
    return flag(count_1h > F.lit(cfg.merchant_spike_count))


def repeat_user_fast(count_1h: Column, cfg: FeatureConfig = DEFAULT_CONFIG) -> Column:
    return flag(count_1h > F.lit(cfg.user_repeat_count))


def merchant_risky_high_amount(rate: Column, amount: Column, cfg: FeatureConfig = DEFAULT_CONFIG) -> Column:
    return flag((rate > F.lit(cfg.risky_merchant_rate)) & (amount > F.lit(cfg.high_amount)))
