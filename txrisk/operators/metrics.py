"""Areas under the ROC and precision-recall curves.

`exact_auc` computes both areas over distinct scores (ties grouped, no
down-sampling), per group of rows, as a distributed job:

1. group rows by (group, score) into positives `p` and negatives `n`;
2. running sums over ranges of scores give the true-positive and false-positive
   counts `tp`, `fp` in descending score order.

The ranges are taken from the scores themselves, so no task gets them all even
if they are crowded near zero. ROC area is the trapezoid sum `sum(n * (tp - p/2)) / (P * N)`, taken
in exact decimals; PR area is `sum(p/P * (precision + previous)/2)`, where
the curve starts at recall 0 with the first point's precision.

`binned_auc` is the evaluator default: Spark ML's binary evaluator with its
curve down-sampled to about `num_bins` points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.ranges import running_sums


def exact_auc(
    df: DataFrame,
    score: str,
    label: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Per group: roc_auc, pr_auc, positives, negatives.

    Rows with a NULL score or label are ignored; label 1 is positive and any
    other label negative. roc_auc is NULL when a class is absent; pr_auc is
    NULL without positives."""
    g = list(group)
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    by_score = rows.groupBy(*g, F.col(score).alias("__s")).agg(
        F.count_if(F.col(label) == 1).alias("p"),
        F.count_if(F.col(label) != 1).alias("n"),
    )
    cum = running_sums(by_score, g, "__s", ["p", "n"], descending=True)
    cum = cum.withColumnsRenamed({"p_upto": "tp", "n_upto": "fp"})
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    tp_prev = F.col("tp") - F.col("p")
    fp_prev = F.col("fp") - F.col("n")
    previous = F.when(tp_prev + fp_prev == 0, precision).otherwise(tp_prev / (tp_prev + fp_prev))
    dec = "decimal(38,0)"
    terms = cum.select(
        *g,
        "p",
        "n",
        (F.col("n").cast(dec) * (F.lit(2) * F.col("tp") - F.col("p")).cast(dec)).alias("roc2"),
        (F.col("p") * (precision + previous) / F.lit(2.0)).alias("prp"),
    )
    out = terms.groupBy(*g).agg(
        F.sum("p").alias("positives"),
        F.sum("n").alias("negatives"),
        F.sum("roc2").alias("roc2"),
        F.sum("prp").alias("prp"),
    )
    roc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("roc2").cast("double")
        / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    pr = F.when(F.col("positives") > 0, F.col("prp") / F.col("positives").cast("double"))
    return out.select(
        *g,
        roc.alias("roc_auc"),
        pr.alias("pr_auc"),
        F.coalesce(F.col("positives").cast("long"), F.lit(0).cast("long")).alias("positives"),
        F.coalesce(F.col("negatives").cast("long"), F.lit(0).cast("long")).alias("negatives"),
    )


def binned_auc(
    spark: SparkSession,
    df: DataFrame,
    score: str,
    label: str,
    metric: str,
    num_bins: int = 1000,
) -> DataFrame:
    """One row: the evaluator's area (`roc_auc` or `pr_auc`) with the curve
    down-sampled to about `num_bins` points, plus exact class counts. The
    area is NULL when a class it needs is absent."""
    if metric not in ("roc_auc", "pr_auc"):
        raise ValueError("metric must be roc_auc or pr_auc")
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("rawPrediction"),
        F.when(F.col(label) == 1, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
    )
    counts = rows.agg(
        F.count_if(F.col("label") == 1.0).alias("positives"),
        F.count_if(F.col("label") == 0.0).alias("negatives"),
    )
    c = counts.first()
    defined = c["positives"] > 0 and (metric == "pr_auc" or c["negatives"] > 0)
    area = None
    if defined:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="rawPrediction",
            labelCol="label",
            metricName="areaUnderROC" if metric == "roc_auc" else "areaUnderPR",
            numBins=num_bins,
        )
        area = float(evaluator.evaluate(rows))
    spark_counts = spark.createDataFrame([(c["positives"], c["negatives"])], "positives bigint, negatives bigint")
    return spark_counts.select(F.lit(area).cast("double").alias(metric), "positives", "negatives")
