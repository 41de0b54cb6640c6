"""Column definitions shared by every job: table schemas, the model feature order
and the thresholds of the behavioural features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 13 model inputs, in the order every vector, scaler export and model uses.
FEATURES: tuple[str, ...] = (
    "tx_count_user_1h",
    "amount_vs_user_avg_24h",
    "avg_amount_user_24h",
    "amount_vs_merchant_avg",
    "tx_count_merchant_1h",
    "merchant_velocity_spike",
    "merchant_fraud_rate",
    "amount_log",
    "is_high_amount",
    "foreign_high_amount",
    "high_amount_mobile",
    "repeat_user_fast",
    "merchant_risky_high_amount",
)

# Columns the feature job appends to the raw transaction columns, in output order.
DERIVED_COLUMNS: tuple[str, ...] = (
    "event_time",
    "tx_count_user_1h",
    "avg_amount_user_24h",
    "tx_count_merchant",
    "merchant_fraud_rate",
    "merchant_avg_amount",
    "amount_log",
    "is_high_amount",
    "amount_vs_user_avg_24h",
    "amount_vs_merchant_avg",
    "tx_count_merchant_1h",
    "merchant_velocity_spike",
    "high_amount_mobile",
    "foreign_high_amount",
    "repeat_user_fast",
    "merchant_risky_high_amount",
)

PROFILE_COLUMNS: tuple[str, ...] = ("tx_count_merchant", "merchant_fraud_rate", "merchant_avg_amount")

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("is_risky_user", T.IntegerType()),
        T.StructField("is_risky_merchant", T.IntegerType()),
        T.StructField("is_fraud", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Fields of one CSV export line, in header order.
CSV_HEADER: tuple[str, ...] = (
    "transaction_id",
    "user_id",
    "merchant_id",
    "amount",
    "country",
    "device_type",
    "timestamp",
    "is_fraud",
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("is_fraud", T.IntegerType()),
    ]
)

FEATURE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


@dataclass(frozen=True)
class FeatureConfig:
    """Window lengths (seconds) and thresholds of the behavioural features.

    All comparisons against thresholds are strict."""

    user_count_seconds: int = 3600
    user_mean_seconds: int = 86400
    merchant_count_seconds: int = 3600
    high_amount: float = 3000.0
    foreign_amount: float = 2500.0
    foreign_country: str = "OTHER"
    mobile_device: str = "mobile"
    merchant_spike_count: int = 20
    user_repeat_count: int = 3
    risky_merchant_rate: float = 0.04


DEFAULT_CONFIG = FeatureConfig()
