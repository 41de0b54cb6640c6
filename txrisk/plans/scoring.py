"""Scoring jobs: stored models applied to payments and to scoring requests,
AUC reports and the comparison of stored model versions.

Models are read from the model tables (scaler_exports, logistic_models,
tree_nodes) and compiled into expressions; the scored data never leaves the
executors and no scoring step shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import metrics, models, prepare, scaling
from txrisk.plans.features import HOLDOUT_CUTOFF, build_features, holdout_profile
from txrisk.plans.preparation import export_statistics, filled_features, materialize
from txrisk.plans.preparation import standardize_from_export_sql as _z_sql
from txrisk.schema import FEATURES as _FEATURES
from txrisk.sources import requests
from txrisk.sources.tables import read_table, scratch_path, write_parquet


def trees_of(spark: SparkSession, tables_dir: str, version: int) -> models.TreeEnsemble:
    return models.load_trees(read_table(spark, tables_dir, "tree_nodes"), version)


def logistic_of(spark: SparkSession, tables_dir: str, version: int) -> models.LogisticModel:
    return models.load_logistic(read_table(spark, tables_dir, "logistic_models"), version)


def score_standardized(df: DataFrame, probability, threshold: float = 0.5, keep=("transaction_id",)) -> DataFrame:
    return df.select(
        *keep,
        probability.alias("fraud_probability"),
    ).withColumn("is_fraud", models.decide(F.col("fraud_probability"), threshold))


def payment_tree_scores(
    spark: SparkSession, tables_dir: str, version: int = 3, features: DataFrame | None = None
) -> DataFrame:
    """transaction_id, label (the input is_fraud), fraud_probability, is_fraud
    (the decision): features filled, standardised with export `version`
    (zero std -> 0) and scored by the boosted trees of `version`."""
    filled = features if features is not None else filled_features(read_table(spark, tables_dir, "payments"))
    return tree_scores(filled, export_statistics(spark, tables_dir, version), trees_of(spark, tables_dir, version))


def tree_scores(filled: DataFrame, stats: dict[str, tuple[float, float]], trees: models.TreeEnsemble) -> DataFrame:
    """The columns of `payment_tree_scores` for filled feature rows."""
    z = filled.select(
        "transaction_id", F.col("is_fraud").alias("label"), *scaling.standardize_columns(stats, zero_std="zero")
    )
    p = models.tree_probability(trees, models.feature_inputs())
    return z.select("transaction_id", "label", p.alias("fraud_probability")).withColumn(
        "is_fraud", models.decide(F.col("fraud_probability"))
    )


def score_payments_table(spark: SparkSession, tables_dir: str, version: int = 3, output: str | None = None) -> DataFrame:
    """Score raw payments end to end and write the scored table."""
    output = output or scratch_path(spark, "scored-payments")
    scored = payment_tree_scores(spark, tables_dir, version).select("transaction_id", "fraud_probability", "is_fraud")
    with models.small_methods(spark):
        write_parquet(scored, output)
    return spark.read.parquet(output)


def score_payments_holdout_table(
    spark: SparkSession, tables_dir: str, version: int = 3, cutoff: int = HOLDOUT_CUTOFF,
    output: str | None = None, profile_output: str | None = None,
) -> DataFrame:
    """Score raw payments with merchant statistics of the payments before
    `cutoff` only, so that no score depends on a later label. The profile used
    is written next to the scores."""
    payments = read_table(spark, tables_dir, "payments")
    profile = materialize(spark, holdout_profile(payments, cutoff), "scoring-profile", profile_output)
    features = prepare.fill_features(build_features(payments, profile=profile))
    scored = payment_tree_scores(spark, tables_dir, version, features)
    with models.small_methods(spark):
        return materialize(spark, scored.select("transaction_id", "fraud_probability", "is_fraud"), "scored-payments", output)


def predict_logistic_table(spark: SparkSession, tables_dir: str, version: int = 3) -> DataFrame:
    stats = export_statistics(spark, tables_dir, version)
    model = logistic_of(spark, tables_dir, version)
    filled = filled_features(read_table(spark, tables_dir, "payments"))
    z = filled.select("transaction_id", *scaling.standardize_columns(stats, zero_std="zero"))
    p = models.logistic_probability(model, models.feature_inputs())
    return score_standardized(z, p, model.threshold)


def _labelled_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments").select("amount", "is_fraud")


def roc_auc_by_amount_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    auc = metrics.exact_auc(_labelled_amounts(spark, tables_dir), "amount", "is_fraud")
    return auc.select("roc_auc", "positives", "negatives")


def pr_auc_by_amount_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    auc = metrics.exact_auc(_labelled_amounts(spark, tables_dir), "amount", "is_fraud")
    return auc.select("pr_auc", "positives", "negatives")


def _labelled_scores(spark: SparkSession, tables_dir: str, version: int) -> DataFrame:
    """Scores of the labelled payments, written once for the passes over them."""
    scores = payment_tree_scores(spark, tables_dir, version).where(F.col("label").isNotNull())
    with models.small_methods(spark):
        return materialize(spark, scores.select("fraud_probability", "label"), "labelled-scores")


def roc_auc_binned_table(spark: SparkSession, tables_dir: str, version: int = 3) -> DataFrame:
    scores = _labelled_scores(spark, tables_dir, version)
    return metrics.binned_auc(spark, scores, "fraud_probability", "label", "roc_auc")


def pr_auc_binned_table(spark: SparkSession, tables_dir: str, version: int = 3) -> DataFrame:
    scores = _labelled_scores(spark, tables_dir, version)
    return metrics.binned_auc(spark, scores, "fraud_probability", "label", "pr_auc")


def compare_model_versions_table(spark: SparkSession, tables_dir: str, scores_path: str | None = None) -> DataFrame:
    """Exact ROC and PR areas of every stored version of both model kinds on
    the labelled payments.

    Features are built and written once. Each (kind, version) is then scored
    by its own narrow scan-and-project job appended to one scores table (so
    each compiled model stays a small generated method), and a single grouped
    AUC job computes all areas."""
    payments = read_table(spark, tables_dir, "payments")
    filled = materialize(
        spark, filled_features(payments).where(F.col("is_fraud").isNotNull()), "labelled-filled-features"
    )
    scores_path = scores_path or scratch_path(spark, "version-scores")
    versions = sorted(
        int(r["version"]) for r in read_table(spark, tables_dir, "logistic_models").select("version").collect()
    )
    mode = "overwrite"
    for v in versions:
        stats = export_statistics(spark, tables_dir, v)
        z = filled.select(F.col("is_fraud").alias("label"), *scaling.standardize_columns(stats, zero_std="zero"))
        kinds = (
            ("logistic_regression", models.logistic_probability(logistic_of(spark, tables_dir, v), models.feature_inputs())),
            ("gradient_boosted_trees", models.tree_probability(trees_of(spark, tables_dir, v), models.feature_inputs())),
        )
        for kind, score in kinds:
            out = z.select(F.lit(kind).alias("kind"), F.lit(v).cast("long").alias("version"), "label", score.alias("score"))
            with models.small_methods(spark):
                out.write.mode(mode).parquet(scores_path)
            mode = "append"
    return metrics.exact_auc(spark.read.parquet(scores_path), "score", "label", group=("kind", "version"))


# ---------------------------------------------------------------- requests


def parse_feature_records_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.parse_records(read_table(spark, tables_dir, "feature_requests"))


def stage_validated(spark: SparkSession, requests_df: DataFrame, strict: bool, path: str,
                    keep=("request_id", "received_at")) -> DataFrame:
    """Validate requests once and write the result, then read it back.

    Splitting valid rows from rejects by filtering the lazy validation would
    let the optimizer push the filter below the projections and re-parse each
    body for every check; filtering the written table reads a stored flag."""
    write_parquet(requests.validate(requests_df, strict=strict, keep=keep), path)
    return spark.read.parquet(path)


def _validated_job(spark: SparkSession, tables_dir: str, strict: bool, valid_path: str | None, rejects_path: str | None) -> DataFrame:
    name = "strict" if strict else "lenient"
    valid_path = valid_path or scratch_path(spark, f"{name}-valid")
    rejects_path = rejects_path or scratch_path(spark, f"{name}-rejects")
    staged = stage_validated(
        spark, read_table(spark, tables_dir, "feature_requests"), strict, scratch_path(spark, f"{name}-validated"),
        keep=("request_id",),
    )
    write_parquet(staged.where(F.col("valid")), valid_path)
    write_parquet(staged.where(~F.col("valid")), rejects_path)
    return spark.read.parquet(valid_path).unionByName(spark.read.parquet(rejects_path))


def validate_lenient_table(spark: SparkSession, tables_dir: str, valid_path: str | None = None, rejects_path: str | None = None) -> DataFrame:
    """Lenient validation; valid records and rejects (with reasons) are written
    to separate tables, and the union of both is returned."""
    return _validated_job(spark, tables_dir, False, valid_path, rejects_path)


def validate_strict_table(spark: SparkSession, tables_dir: str, valid_path: str | None = None, rejects_path: str | None = None) -> DataFrame:
    return _validated_job(spark, tables_dir, True, valid_path, rejects_path)


def score_validated(
    validated: DataFrame,
    stats: dict[str, tuple[float, float]],
    trees: models.TreeEnsemble,
    strict: bool = False,
    threshold: float = 0.5,
) -> tuple[DataFrame, DataFrame]:
    """(scores, rejects) from validated requests (request_id, received_at,
    valid, reason, features), best read from a written validation table.

    Lenient mode standardises with a 1e-8 floor for zero std (the deployed
    path); strict mode maps zero-std features to 0. Stateless per row, so it
    serves batch tables and stream micro-batches alike."""
    zero_std = "zero" if strict else "epsilon"
    valid = validated.where(F.col("valid"))
    z = valid.select("request_id", "received_at", *scaling.standardize_columns(stats, zero_std=zero_std))
    p = models.tree_probability(trees, models.feature_inputs())
    scores = z.select("request_id", "received_at", p.alias("fraud_probability")).withColumn(
        "is_fraud", models.decide(F.col("fraud_probability"), threshold)
    )
    rejects = validated.where(~F.col("valid")).select("request_id", "received_at", "reason")
    return scores, rejects


def _score_requests_job(spark, tables_dir, strict, version, output, rejects_path):
    name = "strict" if strict else "lenient"
    output = output or scratch_path(spark, f"request-scores-{name}")
    rejects_path = rejects_path or scratch_path(spark, f"request-rejects-{name}")
    stats = export_statistics(spark, tables_dir, version)
    trees = trees_of(spark, tables_dir, version)
    staged = stage_validated(
        spark, read_table(spark, tables_dir, "feature_requests"), strict, scratch_path(spark, f"{name}-validated")
    )
    scores, rejects = score_validated(staged, stats, trees, strict)
    write_parquet(rejects, rejects_path)
    with models.small_methods(spark):
        write_parquet(scores, output)
    return spark.read.parquet(output)


def score_requests_table(spark: SparkSession, tables_dir: str, version: int = 3, output: str | None = None, rejects_path: str | None = None) -> DataFrame:
    """The deployed scoring job: lenient validation with a rejects table,
    exported statistics with a 1e-8 floor, stored boosted trees, decision."""
    return _score_requests_job(spark, tables_dir, False, version, output, rejects_path)


def score_requests_strict_table(spark: SparkSession, tables_dir: str, version: int = 3, output: str | None = None, rejects_path: str | None = None) -> DataFrame:
    """The older scoring path: strict validation, zero-std features to 0."""
    return _score_requests_job(spark, tables_dir, True, version, output, rejects_path)



# ------------------------------------------------- reference SQL (DuckDB dialect)


def predict_logistic_sql(version: int = 3) -> str:
    margin = " + ".join(f"m.coefficients[{i + 1}] * z.{f}" for i, f in enumerate(_FEATURES))
    return f"""
WITH z AS ({_z_sql(version)}),
m AS (SELECT * FROM logistic_models WHERE version = {version}),
p AS (SELECT z.transaction_id, 1.0 / (1.0 + exp(-(m.intercept + {margin}))) AS fraud_probability, m.threshold
      FROM z CROSS JOIN m)
SELECT transaction_id, fraud_probability, CAST(CASE WHEN fraud_probability > threshold THEN 1 ELSE 0 END AS INTEGER) AS is_fraud
FROM p
"""


PREDICT_LOGISTIC_SQL = predict_logistic_sql(3)

_AUC_BY_AMOUNT = """
WITH g AS (
  SELECT amount AS s, count(*) FILTER (WHERE is_fraud = 1) AS p, count(*) FILTER (WHERE is_fraud <> 1) AS n
  FROM payments WHERE amount IS NOT NULL AND is_fraud IS NOT NULL GROUP BY amount),
c AS (
  SELECT s, p, n,
         sum(p) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(n) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(p) OVER () AS tot_p, sum(n) OVER () AS tot_n
  FROM g),
t AS (
  SELECT p, n, tp, fp, tot_p, tot_n,
         tp / (tp + fp) AS prec,
         CASE WHEN tp - p + fp - n = 0 THEN tp / (tp + fp) ELSE (tp - p) / (tp - p + fp - n) END AS prev
  FROM c)
"""

ROC_AUC_BY_AMOUNT_SQL = _AUC_BY_AMOUNT + """
SELECT CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(n * (tp - p / 2.0)) / (sum(p) * sum(n)) END AS roc_auc,
       CAST(coalesce(sum(p), 0) AS BIGINT) AS positives, CAST(coalesce(sum(n), 0) AS BIGINT) AS negatives
FROM t
"""

PR_AUC_BY_AMOUNT_SQL = _AUC_BY_AMOUNT + """
SELECT CASE WHEN sum(p) > 0 THEN sum(p * (prec + prev) / 2.0) / sum(p) END AS pr_auc,
       CAST(coalesce(sum(p), 0) AS BIGINT) AS positives, CAST(coalesce(sum(n), 0) AS BIGINT) AS negatives
FROM t
"""
