"""Preparation and scaling jobs over the payments table: filled features,
class balance and weights, label filter, preview, split, sample, vectors,
scaler fit and application, and scaler-statistics documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import prepare, scaling
from txrisk.plans.features import FEATURE_TABLE_SQL as _FEATURES_SQL
from txrisk.plans.features import build_features
from txrisk.schema import FEATURES
from txrisk.sources.tables import read_table, scratch_path, write_parquet


def materialize(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write `df` to a table in the shared folder and read it back.

    Used where a job makes several passes over an expensive result: the
    passes read the written table instead of recomputing it, and a lost
    executor costs a re-read, not a recomputation."""
    path = path or scratch_path(spark, name)
    write_parquet(df, path)
    return spark.read.parquet(path)


def filled_features(payments: DataFrame) -> DataFrame:
    """The feature table with the 13 model features filled (NULL/NaN -> 0)."""
    return prepare.fill_features(build_features(payments))


def fill_features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled = filled_features(read_table(spark, tables_dir, "payments"))
    return filled.select("transaction_id", *FEATURES)


def class_balance_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.class_balance(read_table(spark, tables_dir, "payments"))


def class_weights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    weighted = prepare.class_weights(read_table(spark, tables_dir, "payments"))
    return weighted.select("transaction_id", "label", "classWeight")


def fraud_rows_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.fraud_rows(read_table(spark, tables_dir, "payments"))


def preview_payments_table(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return prepare.preview(read_table(spark, tables_dir, "payments"), n)


def train_test_split_table(spark: SparkSession, tables_dir: str, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """The part of every payment. Feature rows keep the transaction id that the
    draw depends on, so no feature needs to be computed."""
    return prepare.assign_split(read_table(spark, tables_dir, "payments").select("transaction_id"), weights, seed)


def training_sample_table(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    features = build_features(read_table(spark, tables_dir, "payments"))
    return prepare.sample(features, fraction, seed)


def assemble_features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled = filled_features(read_table(spark, tables_dir, "payments"))
    return scaling.assemble(filled).select("transaction_id", "features")


def fit_scaler_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaling.fit_stats(filled_features(read_table(spark, tables_dir, "payments")))


def standardize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit statistics on all filled rows, then standardise those rows.

    The filled table is written once so the fit and the application read it
    rather than recomputing the feature job."""
    filled = materialize(spark, filled_features(read_table(spark, tables_dir, "payments")), "filled-features")
    stats = scaling.collect_stats(scaling.fit_stats(filled))
    return scaling.standardize(filled, stats)


def read_scaler_export_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaling.read_exports(read_table(spark, tables_dir, "scaler_exports"))


def export_statistics(spark: SparkSession, tables_dir: str, export_id: int) -> dict[str, tuple[float, float]]:
    """Statistics of one exported document, by feature name."""
    rows = scaling.read_exports(read_table(spark, tables_dir, "scaler_exports")).where(
        F.col("export_id") == F.lit(export_id)
    )
    stats = scaling.collect_stats(rows)
    if not stats:
        raise ValueError(f"no scaler export with id {export_id}")
    return stats


def standardize_from_export_table(
    spark: SparkSession, tables_dir: str, export_id: int = 3, zero_std: str = "zero"
) -> DataFrame:
    stats = export_statistics(spark, tables_dir, export_id)
    filled = filled_features(read_table(spark, tables_dir, "payments"))
    return scaling.standardize(filled, stats, zero_std=zero_std)


def export_scaler_stats_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fit statistics on the filled feature table, write them as one JSON
    document (replacing an earlier export at `path`) and read it back."""
    path = path or scratch_path(spark, "scaler-export")
    stats = scaling.fit_stats(filled_features(read_table(spark, tables_dir, "payments")))
    scaling.export_stats(stats, path)
    return scaling.read_exported_stats(spark, path)


# ------------------------------------------------- reference SQL (DuckDB dialect)

_INTEGER_FEATURES = {"tx_count_user_1h", "tx_count_merchant_1h"}
_FLAG_FEATURES = {
    "merchant_velocity_spike", "is_high_amount", "foreign_high_amount",
    "high_amount_mobile", "repeat_user_fast", "merchant_risky_high_amount",
}


def _filled(f: str) -> str:
    if f in _INTEGER_FEATURES or f in _FLAG_FEATURES:
        return f"coalesce({f}, 0) AS {f}"
    return f"CASE WHEN {f} IS NULL OR isnan({f}) THEN 0.0 ELSE {f} END AS {f}"


FILL_FEATURES_SQL = (
    f"WITH f AS ({_FEATURES_SQL}) SELECT transaction_id, "
    + ", ".join(_filled(f) for f in FEATURES)
    + " FROM f"
)

CLASS_BALANCE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS positives,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) / count(*) END AS fraud_ratio
FROM payments
"""

CLASS_WEIGHTS_SQL = """
WITH b AS (SELECT CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) / count(*) AS r FROM payments)
SELECT transaction_id, is_fraud AS label, CASE WHEN is_fraud = 1 THEN 1.0 / b.r ELSE 1.0 END AS classWeight
FROM payments CROSS JOIN b
"""

FRAUD_ROWS_SQL = "SELECT * FROM payments WHERE is_fraud = 1"

PREVIEW_PAYMENTS_SQL = "SELECT * FROM payments ORDER BY transaction_id LIMIT 5"

FIT_SCALER_SQL = (
    f"WITH f AS ({FILL_FEATURES_SQL}) "
    + " UNION ALL ".join(
        f"SELECT CAST({i} AS INTEGER) AS position, '{f}' AS feature, avg(CAST({f} AS DOUBLE)) AS mean, "
        f"stddev_samp(CAST({f} AS DOUBLE)) AS std FROM f"
        for i, f in enumerate(FEATURES)
    )
)

READ_SCALER_EXPORT_SQL = """
WITH p AS (
  SELECT export_id, doc, unnest(range(CAST(json_array_length(doc, '$.feature_order') AS BIGINT))) AS pos
  FROM scaler_exports)
SELECT export_id, CAST(pos AS INTEGER) AS position,
       json_extract_string(doc, '$.feature_order[' || pos || ']') AS feature,
       CAST(json_extract(doc, '$.mean[' || pos || ']') AS DOUBLE) AS mean,
       CAST(json_extract(doc, '$.std[' || pos || ']') AS DOUBLE) AS std
FROM p
"""


def _standardized(f: str, export_id: int) -> str:
    stat = f"(SELECT {{c}} FROM ({READ_SCALER_EXPORT_SQL}) WHERE export_id = {export_id} AND feature = '{f}')"
    mean, std = stat.format(c="mean"), stat.format(c="std")
    return f"CASE WHEN {std} = 0 THEN 0.0 ELSE (CAST({f} AS DOUBLE) - {mean}) / {std} END AS {f}"


def standardize_from_export_sql(export_id: int = 3) -> str:
    """Filled features standardised with export `export_id`, zero std -> 0."""
    cols = ", ".join(_standardized(f, export_id) for f in FEATURES)
    return f"WITH f AS ({FILL_FEATURES_SQL}) SELECT transaction_id, {cols} FROM f"


STANDARDIZE_FROM_EXPORT_SQL = standardize_from_export_sql(3)
