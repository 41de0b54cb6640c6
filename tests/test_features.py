"""Feature queries against DuckDB reference SQL, on the clean and the odd data."""

import pytest

from tests.support import assert_rows_match, data_dir, duckdb_rows, spark_rows
from txrisk.plans import features as fx

CASES = [
    (fx.event_time_table, fx.EVENT_TIME_SQL),
    (fx.user_velocity_table, fx.USER_VELOCITY_SQL),
    (fx.user_avg_amount_table, fx.USER_AVG_AMOUNT_SQL),
    (fx.merchant_velocity_table, fx.MERCHANT_VELOCITY_SQL),
    (fx.merchant_profile_table, fx.MERCHANT_PROFILE_SQL),
    (fx.attached_profile_table, fx.ATTACHED_PROFILE_SQL),
    (fx.amount_log_table, fx.AMOUNT_LOG_SQL),
    (fx.is_high_amount_table, fx.IS_HIGH_AMOUNT_SQL),
    (fx.high_amount_mobile_table, fx.HIGH_AMOUNT_MOBILE_SQL),
    (fx.foreign_high_amount_table, fx.FOREIGN_HIGH_AMOUNT_SQL),
    (fx.amount_vs_user_avg_table, fx.AMOUNT_VS_USER_AVG_SQL),
    (fx.amount_vs_merchant_avg_table, fx.AMOUNT_VS_MERCHANT_AVG_SQL),
    (fx.merchant_velocity_spike_table, fx.MERCHANT_VELOCITY_SPIKE_SQL),
    (fx.repeat_user_fast_table, fx.REPEAT_USER_FAST_SQL),
    (fx.merchant_risky_high_amount_table, fx.MERCHANT_RISKY_HIGH_AMOUNT_SQL),
    (fx.feature_report_table, fx.FEATURE_REPORT_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_query_matches_sql(spark, dataset, query, sql):
    tables = data_dir(dataset)
    got = spark_rows(query(spark, tables))
    _, want = duckdb_rows(sql, tables)
    assert_rows_match(got, want)


@pytest.mark.parametrize("dataset", ["odd"])
def test_feature_table_matches_sql(spark, dataset):
    tables = data_dir(dataset)
    df = fx.feature_table(spark, tables)
    cols, want = duckdb_rows(fx.FEATURE_TABLE_SQL, tables)
    assert df.columns == cols
    assert_rows_match(spark_rows(df), want)


def test_feature_table_ignores_input_order_and_partitioning(spark):
    from pyspark.sql import functions as F

    tables = data_dir("odd")
    payments = spark.read.parquet(f"{tables}/payments.parquet")
    a = fx.build_features(payments)
    b = fx.build_features(payments.repartition(7, F.rand(3)).orderBy(F.rand(4)))
    assert a.count() == payments.count()
    assert sorted(spark_rows(a), key=str) == sorted(spark_rows(b), key=str)


def test_feature_plan_runs_in_the_jvm_without_single_partition_exchanges(spark):
    plan = fx.build_features(spark.read.parquet(f"{data_dir('sf0.001')}/payments.parquet"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_feature_table_from_repartitioned_and_deduplicated_rows(spark):
    payments = spark.read.parquet(f"{data_dir('sf0.001')}/payments.parquet")
    want = sorted(spark_rows(fx.build_features(payments)), key=str)
    assert sorted(spark_rows(fx.build_features(payments.repartition(8))), key=str) == want
    once = payments.dropDuplicates(["transaction_id"])
    stored = spark.createDataFrame(once.collect(), payments.schema)
    assert sorted(spark_rows(fx.build_features(once)), key=str) == sorted(spark_rows(fx.build_features(stored)), key=str)


def test_huge_amounts_leave_ordinary_means_exact(spark):
    rows = [(1, 1, 0.1), (2, 1, 0.2), (3, 2, 1e21), (4, 2, 3.0)]
    df = spark.createDataFrame(rows, "transaction_id long, merchant_id long, amount double")
    from pyspark.sql import functions as F

    profile = fx.merchant_profile(df.withColumn("is_fraud", F.lit(0)))
    means = {r["merchant_id"]: r["merchant_avg_amount"] for r in profile.collect()}
    assert means == {1: 0.3 / 2, 2: 5e20}


def test_holdout_profile_with_late_cutoff_equals_the_feature_table(spark, scratch):
    from pyspark.sql import functions as F

    from txrisk.functions.time import epoch_seconds_from_text

    tables = data_dir("sf0.001")
    payments = spark.read.parquet(f"{tables}/payments.parquet")
    timed = payments.where(epoch_seconds_from_text(F.col("timestamp")).isNotNull())
    profile = fx.holdout_profile(timed, cutoff=4_102_444_800)  # 2100-01-01
    got = fx.build_features(timed, profile=profile)
    assert sorted(spark_rows(got), key=str) == sorted(spark_rows(fx.build_features(timed)), key=str)
