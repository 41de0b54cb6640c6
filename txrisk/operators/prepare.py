"""Training-set preparation: missing-value fill, class balance and weights,
label filter, repeatable preview, seeded split and sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.random import uniform_draw
from txrisk.schema import FEATURES


def fill_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace NULL (and, for floating columns, NaN) in the model features by 0.

    Column types are kept; other columns are unchanged."""
    fills: dict[str, Column] = {}
    for f in features:
        c = F.col(f)
        dtype = df.schema[f].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            fills[f] = F.when(c.isNull() | F.isnan(c), F.lit(0.0).cast(dtype)).otherwise(c)
        else:
            fills[f] = F.coalesce(c, F.lit(0).cast(dtype))
    return df.withColumns(fills)


def class_balance(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """One row: all rows n (NULL labels included), positives and their ratio."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == F.lit(1)).alias("positives"),
    ).withColumn("fraud_ratio", F.try_divide(F.col("positives").cast("double"), F.col("n").cast("double")))


def fraud_ratio(df: DataFrame, label: str = "is_fraud") -> float:
    """The fraud ratio as a number; fails clearly when it cannot weight classes."""
    row = class_balance(df, label).first()
    if row is None or row["n"] == 0:
        raise ValueError("class weights need at least one row; the input is empty")
    if row["positives"] == 0:
        raise ValueError("class weights need at least one row labelled 1; none is")
    return float(row["fraud_ratio"])


def with_class_weight(df: DataFrame, ratio: float, label: str = "is_fraud") -> DataFrame:
    """`label` (int, NULL kept) and `classWeight`: 1/ratio for label 1, else 1.0.

    This up-weights positives by the inverse fraud ratio; it is deliberately
    not the usual balanced formula."""
    return df.withColumn("label", F.col(label).cast("int")).withColumn(
        "classWeight",
        F.when(F.col("label") == F.lit(1), F.lit(1.0 / ratio)).otherwise(F.lit(1.0)),
    )


def class_weights(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    return with_class_weight(df, fraud_ratio(df, label), label)


def fraud_rows(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Rows labelled 1, all columns unchanged, repeated rows kept."""
    return df.where(F.col(label) == F.lit(1))


def preview(df: DataFrame, n: int = 5, order_by: str | Sequence[str] = "transaction_id") -> DataFrame:
    """The first `n` rows in `order_by` order: a distributed top-k, repeatable."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*keys).limit(n)


def _draw_keys(df: DataFrame, key: str | Sequence[str] | None) -> list[Column]:
    if key is None:
        return [F.col(c) for c in df.columns]
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(k) for k in keys]


def assign_split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 42,
    key: str | Sequence[str] | None = "transaction_id",
    names: Sequence[str] = ("train", "test"),
    out: str = "split",
) -> DataFrame:
    """Label each row with a split name drawn at random with the given weights.

    The draw hashes (seed, key), so the same seed and input give the same split
    whatever the partitioning; it does not look at labels or time. Copies of a
    row (same key) land in the same split."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    u = uniform_draw(seed, "split", *_draw_keys(df, key))
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for b, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(b), F.lit(name)).otherwise(expr)
    return df.withColumn(out, expr)


def split(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42, key: str | Sequence[str] | None = "transaction_id"
) -> tuple[DataFrame, DataFrame]:
    """(train, test) by `assign_split`; every row lands in exactly one."""
    labelled = assign_split(df, weights, seed, key, out="__split")
    train = labelled.where(F.col("__split") == "train").drop("__split")
    test = labelled.where(F.col("__split") == "test").drop("__split")
    return train, test


def sample(df: DataFrame, fraction: float, seed: int = 42, key: str | Sequence[str] | None = "transaction_id") -> DataFrame:
    """Keep each row with probability `fraction`, repeatably for a seed."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(uniform_draw(seed, "sample", *_draw_keys(df, key)) < F.lit(fraction))
