"""Feature drift against brute force, and models that know nothing of later or
held-out payments."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from txrisk.functions.time import epoch_seconds_from_text
from txrisk.plans import scoring
from txrisk.plans.features import HOLDOUT_CUTOFF, build_features

NAMES = ("x", "y")


@pytest.fixture(scope="module")
def payments(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/payments.parquet")


def test_holdout_scores_ignore_later_labels(spark, payments, scratch):
    tables = data_dir("sf0.01")
    want = {tuple(r) for r in scoring.score_payments_holdout_table(spark, tables).collect()}
    late = F.coalesce(epoch_seconds_from_text(F.col("timestamp")) >= HOLDOUT_CUTOFF, F.lit(True))
    folder = f"{scratch}/changed-labels"
    payments.withColumn("is_fraud", F.when(late, F.lit(1)).otherwise(F.col("is_fraud"))).write.parquet(f"{folder}/payments.parquet")
    for name in ("scaler_exports", "tree_nodes"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    assert {tuple(r) for r in scoring.score_payments_holdout_table(spark, folder).collect()} == want
