"""Merchant profile: all-time statistics per merchant, and the left join that
attaches them to transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import exact_mean


def merchant_profile(payments: DataFrame, key: str = "merchant_id") -> DataFrame:
    """One row per distinct merchant (a NULL merchant is one row of its own).

    tx_count_merchant counts every row, repeated and unlabelled rows included;
    merchant_fraud_rate is the mean of the non-NULL labels; merchant_avg_amount
    the mean of the non-NULL amounts, refunds included. The rate includes every
    label, so features built from it see the row's own label (label leakage by
    design; see `build_features(..., profile=...)` for a held-out profile).

    A hash aggregate with map-side partial aggregation: a merchant holding a
    large share of rows costs one partial row per task, not a hot reducer."""
    return payments.groupBy(key).agg(
        F.count(F.lit(1)).alias("tx_count_merchant"),
        F.avg(F.col("is_fraud").cast("double")).alias("merchant_fraud_rate"),
        exact_mean(F.col("amount")).alias("merchant_avg_amount"),
    )


def attach_merchant_profile(df: DataFrame, profile: DataFrame, key: str = "merchant_id") -> DataFrame:
    """Left equi-join of rows to their merchant's profile, many-to-one.

    Keeps every input row exactly once; the key becomes the first column. A
    NULL key matches nothing, so such rows get NULL statistics. The join
    strategy is left to the optimizer: with adaptive execution a profile that
    is measured small at run time is broadcast, otherwise both sides are
    shuffled and a hot merchant partition is split by skew-join handling."""
    stats = profile.select(key, "tx_count_merchant", "merchant_fraud_rate", "merchant_avg_amount")
    return df.join(stats, on=key, how="left")
