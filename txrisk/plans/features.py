"""The feature job and its parts.

`build_features` turns raw payments into the feature table: every input row
once, merchant_id first, then the other input columns, then the 16 derived
columns of `txrisk.schema.DERIVED_COLUMNS`. It is one lazy plan: two
skew-safe trailing-window scans (by user, by merchant), one merchant profile
aggregate with its join, and per-row expressions.

The `*_table` functions run one feature over the payments table found in a
folder of Parquet tables and return `transaction_id` with that feature.
"""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.time import epoch_seconds_from_text
from txrisk.operators import flags
from txrisk.operators.profile import attach_merchant_profile, merchant_profile
from txrisk.operators.trailing import TrailingCount, TrailingMean, trailing_window
from txrisk.schema import DEFAULT_CONFIG, DERIVED_COLUMNS, FeatureConfig
from txrisk.sources.tables import read_table, scratch_path, write_parquet

# Default split point of the held-out profile job: 2025-09-24 00:00:00 UTC.
HOLDOUT_CUTOFF = calendar.timegm((2025, 9, 24, 0, 0, 0))


def with_event_time(df: DataFrame, text_col: str = "timestamp", out: str = "event_time") -> DataFrame:
    return df.withColumn(out, epoch_seconds_from_text(F.col(text_col)))


def user_stats(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[TrailingCount | TrailingMean]:
    return [
        TrailingCount("tx_count_user_1h", cfg.user_count_seconds),
        TrailingMean("avg_amount_user_24h", cfg.user_mean_seconds, "amount"),
    ]


def merchant_stats(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[TrailingCount | TrailingMean]:
    return [TrailingCount("tx_count_merchant_1h", cfg.merchant_count_seconds)]


def row_features(df: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    amount = F.col("amount")
    return df.withColumns(
        {
            "amount_log": flags.amount_log(amount),
            "is_high_amount": flags.is_high_amount(amount, cfg),
            "amount_vs_user_avg_24h": flags.ratio_to_mean_plus_one(amount, F.col("avg_amount_user_24h")),
            "amount_vs_merchant_avg": flags.ratio_to_mean_plus_one(amount, F.col("merchant_avg_amount")),
            "merchant_velocity_spike": flags.merchant_velocity_spike(F.col("tx_count_merchant_1h"), cfg),
            "high_amount_mobile": flags.high_amount_mobile(amount, F.col("device_type"), cfg),
            "foreign_high_amount": flags.foreign_high_amount(amount, F.col("country"), cfg),
            "repeat_user_fast": flags.repeat_user_fast(F.col("tx_count_user_1h"), cfg),
            "merchant_risky_high_amount": flags.merchant_risky_high_amount(
                F.col("merchant_fraud_rate"), amount, cfg
            ),
        }
    )


def add_windows(payments: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payments with event_time and the trailing-window features."""
    rows = with_event_time(payments)
    rows = trailing_window(rows, "user_id", "event_time", user_stats(cfg))
    return trailing_window(rows, "merchant_id", "event_time", merchant_stats(cfg))


def add_profile_features(rows: DataFrame, profile: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows of `add_windows` with merchant statistics and the row features."""
    return row_features(attach_merchant_profile(rows, profile), cfg)


def build_features(
    payments: DataFrame,
    cfg: FeatureConfig = DEFAULT_CONFIG,
    profile: DataFrame | None = None,
) -> DataFrame:
    """The feature table: one row per input row, repeated rows included.

    `profile` defaults to the merchant profile of `payments` itself (every
    label, so it leaks the row's own label). Pass a profile built from
    training rows only to score unlabelled or held-out rows without leakage.
    The result does not depend on input order or partitioning.

    Payments are read twice: for the profile and for the rows, which are shuffled
    once by user and once by merchant."""
    base_cols = [c for c in payments.columns if c != "merchant_id"]
    profile = profile if profile is not None else merchant_profile(payments)
    return add_profile_features(add_windows(payments, cfg), profile, cfg).select("merchant_id", *base_cols, *DERIVED_COLUMNS)


def holdout_profile(payments: DataFrame, cutoff: int = HOLDOUT_CUTOFF) -> DataFrame:
    """Merchant profile of the rows with a known event time before `cutoff`."""
    rows = with_event_time(payments).where(F.col("event_time") < F.lit(cutoff))
    return merchant_profile(rows.drop("event_time"))


# ---------------------------------------------------------------- jobs by path


def run_feature_job(spark: SparkSession, payments_path: str, output_path: str, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Read payments Parquet, build features, write them (replacing earlier
    output) and return the written table."""
    features = build_features(spark.read.parquet(payments_path), cfg)
    write_parquet(features, output_path)
    return spark.read.parquet(output_path)


def feature_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The feature job over `<tables_dir>/payments.parquet`."""
    output = output or scratch_path(spark, "features")
    features = build_features(read_table(spark, tables_dir, "payments"))
    write_parquet(features, output)
    return spark.read.parquet(output)


def holdout_feature_table(
    spark: SparkSession,
    tables_dir: str,
    cutoff: int = HOLDOUT_CUTOFF,
    output: str | None = None,
    profile_output: str | None = None,
) -> DataFrame:
    """Feature job whose merchant statistics come from rows before `cutoff`.

    Window features still use every payment; merchants without profile rows
    get NULL statistics. The profile used is written next to the features."""
    output = output or scratch_path(spark, "holdout-features")
    profile_output = profile_output or scratch_path(spark, "holdout-profile")
    payments = read_table(spark, tables_dir, "payments")
    write_parquet(holdout_profile(payments, cutoff), profile_output)
    profile = spark.read.parquet(profile_output)
    write_parquet(build_features(payments, profile=profile), output)
    return spark.read.parquet(output)


def feature_report(features: DataFrame, n: int = 5) -> DataFrame:
    """Eight columns of the `n` rows with the smallest transaction ids."""
    cols = [
        "user_id",
        "merchant_id",
        "amount",
        "tx_count_user_1h",
        "avg_amount_user_24h",
        "merchant_fraud_rate",
        "is_high_amount",
        "is_fraud",
    ]
    return features.orderBy("transaction_id").limit(n).select(*cols)


def feature_report_table(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The report over the payments table. The `n` rows are chosen first, and
    only payments of their users are read for the windows."""
    payments = _payments(spark, tables_dir)
    chosen = with_event_time(payments).orderBy("transaction_id").limit(n)
    users = F.broadcast(chosen.select(F.col("user_id").alias("chosen")).distinct())
    history = with_event_time(payments).join(users, F.col("user_id").eqNullSafe(F.col("chosen")), "left_semi")
    rows = trailing_window(history, "user_id", "event_time", user_stats())
    merchants = F.broadcast(chosen.select("merchant_id").distinct())
    profile = merchant_profile(payments.join(merchants, "merchant_id", "left_semi"))
    rows = attach_merchant_profile(rows, profile).withColumn("is_high_amount", flags.is_high_amount(F.col("amount")))
    return feature_report(rows, n)


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")


def event_time_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _payments(spark, tables_dir)
    return p.select("transaction_id", epoch_seconds_from_text(F.col("timestamp")).alias("event_time"))


def user_velocity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_event_time(_payments(spark, tables_dir).select("transaction_id", "user_id", "timestamp"))
    return trailing_window(df, "user_id", "event_time", user_stats()[:1]).select("transaction_id", "tx_count_user_1h")


def user_avg_amount_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_event_time(_payments(spark, tables_dir).select("transaction_id", "user_id", "amount", "timestamp"))
    return trailing_window(df, "user_id", "event_time", user_stats()[1:]).select("transaction_id", "avg_amount_user_24h")


def merchant_velocity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_event_time(_payments(spark, tables_dir).select("transaction_id", "merchant_id", "timestamp"))
    return trailing_window(df, "merchant_id", "event_time", merchant_stats()).select("transaction_id", "tx_count_merchant_1h")


def merchant_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_profile(_payments(spark, tables_dir))


def attached_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _payments(spark, tables_dir)
    out = attach_merchant_profile(p.select("transaction_id", "merchant_id"), merchant_profile(p))
    return out.select("transaction_id", "merchant_id", "tx_count_merchant", "merchant_fraud_rate", "merchant_avg_amount")


def amount_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _payments(spark, tables_dir)
    return p.select("transaction_id", flags.amount_log(F.col("amount")).alias("amount_log"))


def is_high_amount_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _payments(spark, tables_dir)
    return p.select("transaction_id", flags.is_high_amount(F.col("amount")).alias("is_high_amount"))


def high_amount_mobile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _payments(spark, tables_dir)
    return p.select(
        "transaction_id", flags.high_amount_mobile(F.col("amount"), F.col("device_type")).alias("high_amount_mobile")
    )


def foreign_high_amount_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _payments(spark, tables_dir)
    return p.select(
        "transaction_id", flags.foreign_high_amount(F.col("amount"), F.col("country")).alias("foreign_high_amount")
    )


def amount_vs_user_avg_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_event_time(_payments(spark, tables_dir).select("transaction_id", "user_id", "amount", "timestamp"))
    df = trailing_window(df, "user_id", "event_time", user_stats()[1:])
    return df.select(
        "transaction_id",
        flags.ratio_to_mean_plus_one(F.col("amount"), F.col("avg_amount_user_24h")).alias("amount_vs_user_avg_24h"),
    )


def amount_vs_merchant_avg_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _payments(spark, tables_dir)
    df = attach_merchant_profile(p.select("transaction_id", "merchant_id", "amount"), merchant_profile(p))
    return df.select(
        "transaction_id",
        flags.ratio_to_mean_plus_one(F.col("amount"), F.col("merchant_avg_amount")).alias("amount_vs_merchant_avg"),
    )


def merchant_velocity_spike_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_velocity_table(spark, tables_dir).select(
        "transaction_id", flags.merchant_velocity_spike(F.col("tx_count_merchant_1h")).alias("merchant_velocity_spike")
    )


def repeat_user_fast_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_velocity_table(spark, tables_dir).select(
        "transaction_id", flags.repeat_user_fast(F.col("tx_count_user_1h")).alias("repeat_user_fast")
    )


def merchant_risky_high_amount_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _payments(spark, tables_dir)
    df = attach_merchant_profile(p.select("transaction_id", "merchant_id", "amount"), merchant_profile(p))
    return df.select(
        "transaction_id",
        flags.merchant_risky_high_amount(F.col("merchant_fraud_rate"), F.col("amount")).alias(
            "merchant_risky_high_amount"
        ),
    )


# ------------------------------------------------- reference SQL (DuckDB dialect)
# Each statement computes the same result as the function of the same name
# over a `payments` view; tests compare the two.

_EVENT_TIME_EXPR = (
    "CASE WHEN regexp_full_match(timestamp, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "THEN CAST(epoch(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END"
)

_PAYMENTS_WITH_TIME = f"SELECT *, {_EVENT_TIME_EXPR} AS event_time FROM payments"

_PROFILE_SQL = (
    "SELECT merchant_id, CAST(count(*) AS BIGINT) AS tx_count_merchant, "
    "avg(CAST(is_fraud AS DOUBLE)) AS merchant_fraud_rate, avg(amount) AS merchant_avg_amount "
    "FROM payments GROUP BY merchant_id"
)

_WINDOWS = """
  CAST(count(*) OVER (PARTITION BY user_id ORDER BY event_time ASC NULLS FIRST
       RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) AS BIGINT) AS tx_count_user_1h,
  avg(amount) OVER (PARTITION BY user_id ORDER BY event_time ASC NULLS FIRST
       RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW) AS avg_amount_user_24h,
  CAST(count(*) OVER (PARTITION BY merchant_id ORDER BY event_time ASC NULLS FIRST
       RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) AS BIGINT) AS tx_count_merchant_1h
"""

EVENT_TIME_SQL = f"SELECT transaction_id, {_EVENT_TIME_EXPR} AS event_time FROM payments"

USER_VELOCITY_SQL = f"""
WITH p AS ({_PAYMENTS_WITH_TIME})
SELECT transaction_id, CAST(count(*) OVER (PARTITION BY user_id ORDER BY event_time ASC NULLS FIRST
       RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) AS BIGINT) AS tx_count_user_1h FROM p
"""

USER_AVG_AMOUNT_SQL = f"""
WITH p AS ({_PAYMENTS_WITH_TIME})
SELECT transaction_id, avg(amount) OVER (PARTITION BY user_id ORDER BY event_time ASC NULLS FIRST
       RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW) AS avg_amount_user_24h FROM p
"""

MERCHANT_VELOCITY_SQL = f"""
WITH p AS ({_PAYMENTS_WITH_TIME})
SELECT transaction_id, CAST(count(*) OVER (PARTITION BY merchant_id ORDER BY event_time ASC NULLS FIRST
       RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) AS BIGINT) AS tx_count_merchant_1h FROM p
"""

MERCHANT_PROFILE_SQL = _PROFILE_SQL

ATTACHED_PROFILE_SQL = f"""
WITH prof AS ({_PROFILE_SQL})
SELECT p.transaction_id, p.merchant_id, prof.tx_count_merchant, prof.merchant_fraud_rate, prof.merchant_avg_amount
FROM payments p LEFT JOIN prof ON p.merchant_id = prof.merchant_id
"""

AMOUNT_LOG_SQL = "SELECT transaction_id, CASE WHEN amount > -1 THEN ln(amount + 1) END AS amount_log FROM payments"

IS_HIGH_AMOUNT_SQL = (
    "SELECT transaction_id, CAST(CASE WHEN amount > 3000 THEN 1 ELSE 0 END AS INTEGER) AS is_high_amount FROM payments"
)

HIGH_AMOUNT_MOBILE_SQL = (
    "SELECT transaction_id, CAST(CASE WHEN amount > 3000 AND device_type = 'mobile' THEN 1 ELSE 0 END AS INTEGER) "
    "AS high_amount_mobile FROM payments"
)

FOREIGN_HIGH_AMOUNT_SQL = (
    "SELECT transaction_id, CAST(CASE WHEN country = 'OTHER' AND amount > 2500 THEN 1 ELSE 0 END AS INTEGER) "
    "AS foreign_high_amount FROM payments"
)

AMOUNT_VS_USER_AVG_SQL = f"""
WITH p AS ({_PAYMENTS_WITH_TIME}),
w AS (SELECT transaction_id, amount, avg(amount) OVER (PARTITION BY user_id ORDER BY event_time ASC NULLS FIRST
       RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW) AS m FROM p)
SELECT transaction_id, CASE WHEN m + 1 <> 0 THEN amount / (m + 1) END AS amount_vs_user_avg_24h FROM w
"""

AMOUNT_VS_MERCHANT_AVG_SQL = f"""
WITH prof AS ({_PROFILE_SQL})
SELECT p.transaction_id,
       CASE WHEN prof.merchant_avg_amount + 1 <> 0 THEN p.amount / (prof.merchant_avg_amount + 1) END
         AS amount_vs_merchant_avg
FROM payments p LEFT JOIN prof ON p.merchant_id = prof.merchant_id
"""

MERCHANT_VELOCITY_SPIKE_SQL = f"""
WITH c AS ({MERCHANT_VELOCITY_SQL})
SELECT transaction_id, CAST(CASE WHEN tx_count_merchant_1h > 20 THEN 1 ELSE 0 END AS INTEGER) AS merchant_velocity_spike
FROM c
"""

REPEAT_USER_FAST_SQL = f"""
WITH c AS ({USER_VELOCITY_SQL})
SELECT transaction_id, CAST(CASE WHEN tx_count_user_1h > 3 THEN 1 ELSE 0 END AS INTEGER) AS repeat_user_fast FROM c
"""

MERCHANT_RISKY_HIGH_AMOUNT_SQL = f"""
WITH prof AS ({_PROFILE_SQL})
SELECT p.transaction_id,
       CAST(CASE WHEN prof.merchant_fraud_rate > 0.04 AND p.amount > 3000 THEN 1 ELSE 0 END AS INTEGER)
         AS merchant_risky_high_amount
FROM payments p LEFT JOIN prof ON p.merchant_id = prof.merchant_id
"""

FEATURE_TABLE_SQL = f"""
WITH p AS ({_PAYMENTS_WITH_TIME}),
prof AS ({_PROFILE_SQL}),
w AS (SELECT p.*, {_WINDOWS} FROM p)
SELECT w.merchant_id, w.transaction_id, w.user_id, w.amount, w.country, w.device_type,
       w.is_risky_user, w.is_risky_merchant, w.is_fraud, w.timestamp, w.ingested_at,
       w.event_time, w.tx_count_user_1h, w.avg_amount_user_24h,
       prof.tx_count_merchant, prof.merchant_fraud_rate, prof.merchant_avg_amount,
       CASE WHEN w.amount > -1 THEN ln(w.amount + 1) END AS amount_log,
       CAST(CASE WHEN w.amount > 3000 THEN 1 ELSE 0 END AS INTEGER) AS is_high_amount,
       CASE WHEN w.avg_amount_user_24h + 1 <> 0 THEN w.amount / (w.avg_amount_user_24h + 1) END
         AS amount_vs_user_avg_24h,
       CASE WHEN prof.merchant_avg_amount + 1 <> 0 THEN w.amount / (prof.merchant_avg_amount + 1) END
         AS amount_vs_merchant_avg,
       w.tx_count_merchant_1h,
       CAST(CASE WHEN w.tx_count_merchant_1h > 20 THEN 1 ELSE 0 END AS INTEGER) AS merchant_velocity_spike,
       CAST(CASE WHEN w.amount > 3000 AND w.device_type = 'mobile' THEN 1 ELSE 0 END AS INTEGER) AS high_amount_mobile,
       CAST(CASE WHEN w.country = 'OTHER' AND w.amount > 2500 THEN 1 ELSE 0 END AS INTEGER) AS foreign_high_amount,
       CAST(CASE WHEN w.tx_count_user_1h > 3 THEN 1 ELSE 0 END AS INTEGER) AS repeat_user_fast,
       CAST(CASE WHEN prof.merchant_fraud_rate > 0.04 AND w.amount > 3000 THEN 1 ELSE 0 END AS INTEGER)
         AS merchant_risky_high_amount
FROM w LEFT JOIN prof ON w.merchant_id = prof.merchant_id
"""

FEATURE_REPORT_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL})
SELECT user_id, merchant_id, amount, tx_count_user_1h, avg_amount_user_24h, merchant_fraud_rate,
       is_high_amount, is_fraud
FROM f ORDER BY transaction_id LIMIT 5
"""

HOLDOUT_FEATURE_TABLE_SQL = FEATURE_TABLE_SQL.replace(
    f"prof AS ({_PROFILE_SQL})",
    "prof AS (SELECT merchant_id, CAST(count(*) AS BIGINT) AS tx_count_merchant, "
    "avg(CAST(is_fraud AS DOUBLE)) AS merchant_fraud_rate, avg(amount) AS merchant_avg_amount "
    f"FROM ({_PAYMENTS_WITH_TIME}) WHERE event_time < {HOLDOUT_CUTOFF} GROUP BY merchant_id)",
)
