"""Trailing windows: edge rows, brute force over several window widths, and
amounts of any size."""

import random

import pytest
from pyspark.sql import functions as F

from txrisk.functions.time import format_epoch_seconds
from txrisk.operators.trailing import TrailingCount, TrailingMean, trailing_window
from txrisk.plans.features import build_features

BASE = 1756684800  # 2025-09-01 00:00:00 UTC

# Edge rows: (id, user, merchant, amount, country, device, t, is_fraud)
EDGE_ROWS = [
    (1, 1, 1, 100.0, "US", "web", 0, 0),
    (2, 1, 1, 3000.0, "OTHER", "mobile", 3600, 0),
    (3, 1, 2, 3000.25, "OTHER", "mobile", 3600, 1),
    (4, 1, 2, 2500.0, "OTHER", "web", 3600, 0),
    (5, 1, 1, 400.0, "IN", "pos", 3601, 0),
    (6, 1, 1, 0.0, "UK", "web", 86401, 0),
    (7, 2, 2, None, None, None, 7200, 0),
    (8, 2, None, 4000.0, "US", "mobile", 7200, 1),
    (9, 3, 3, -1.0, "US", "web", 0, 0),
    (10, 4, 1, 50.0, "US", "web", None, 0),
    (11, 4, 1, 150.0, "US", "web", None, 0),
]

# Expected: id -> (W1, W2, W3, profile count, rate, mean, log, vs user, vs merchant, P3, P7, P8, P9, P10)
EXPECTED = {
    1: (1, 100.0, 1, 6, 0.0, 616.666667, 4.615121, 0.990099, 0.1619, 0, 0, 0, 0, 0),
    2: (4, 2150.0625, 2, 6, 0.0, 616.666667, 8.006701, 1.39466, 4.856989, 0, 0, 1, 1, 0),
    3: (4, 2150.0625, 2, 3, 0.333333, 2750.125, 8.006784, 1.394776, 1.090554, 1, 1, 1, 1, 1),
    4: (4, 2150.0625, 2, 3, 0.333333, 2750.125, 7.824446, 1.162216, 0.908719, 0, 0, 0, 1, 0),
    5: (4, 1800.05, 2, 6, 0.0, 616.666667, 5.993961, 0.222093, 0.647598, 0, 0, 0, 1, 0),
    6: (1, 1780.05, 1, 6, 0.0, 616.666667, 0.0, 0.0, 0.0, 0, 0, 0, 0, 0),
    7: (2, 4000.0, 3, 3, 0.333333, 2750.125, None, None, None, 0, 0, 0, 0, 0),
    8: (2, 4000.0, 1, None, None, None, 8.2943, 0.99975, None, 1, 1, 0, 0, 0),
    9: (1, -1.0, 1, 1, 0.0, -1.0, None, None, None, 0, 0, 0, 0, 0),
    10: (2, 100.0, 2, 6, 0.0, 616.666667, 3.931826, 0.49505, 0.08095, 0, 0, 0, 0, 0),
    11: (2, 100.0, 2, 6, 0.0, 616.666667, 5.01728, 1.485149, 0.242849, 0, 0, 0, 0, 0),
}

SCHEMA = (
    "transaction_id long, user_id long, merchant_id long, amount double, country string, device_type string, "
    "t long, is_fraud int"
)


def _payments(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.select(
        "transaction_id", "user_id", "merchant_id", "amount", "country", "device_type",
        F.lit(0).alias("is_risky_user"), F.lit(0).alias("is_risky_merchant"), "is_fraud",
        F.when(F.col("t").isNotNull(), format_epoch_seconds(F.col("t") + F.lit(BASE))).alias("timestamp"),
    )


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(b)))


def test_edge_rows_give_the_expected_features(spark):
    out = build_features(_payments(spark, EDGE_ROWS)).collect()
    cols = [
        "tx_count_user_1h", "avg_amount_user_24h", "tx_count_merchant_1h", "tx_count_merchant",
        "merchant_fraud_rate", "merchant_avg_amount", "amount_log", "amount_vs_user_avg_24h",
        "amount_vs_merchant_avg", "is_high_amount", "high_amount_mobile", "foreign_high_amount",
        "repeat_user_fast", "merchant_risky_high_amount",
    ]
    assert len(out) == len(EDGE_ROWS)
    for r in out:
        got = tuple(r[c] for c in cols)
        want = EXPECTED[r["transaction_id"]]
        assert all(_close(g, w) for g, w in zip(got, want)), (r["transaction_id"], got, want)


def _brute(rows, width):
    out = {}
    for i, (k, t, v) in enumerate(rows):
        if t is None:
            frame = [r for r in rows if r[0] == k and r[1] is None]
        else:
            frame = [r for r in rows if r[0] == k and r[1] is not None and t - width <= r[1] <= t]
        vals = [r[2] for r in frame if r[2] is not None]
        out[i] = (len(frame), sum(vals) / len(vals) if vals else None)
    return out


@pytest.mark.parametrize("count_width,mean_width", [(3600, 7200), (1, 7), (600, 600), (10**9, 0)])
def test_windows_match_brute_force_for_any_width(spark, count_width, mean_width):
    rng = random.Random(count_width)
    keys = [None, 1, 2, 3] + [100] * 20  # key 100 is hot
    rows = []
    for _ in range(400):
        k = rng.choice(keys)
        t = None if rng.random() < 0.05 else rng.randrange(0, 20000)
        v = None if rng.random() < 0.1 else round(rng.uniform(-50, 500), 2)
        rows.append((k, t, v))
    rows += rows[:30]  # repeated rows
    df = spark.createDataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(rows)], "id long, k long, t long, v double")
    out = trailing_window(df, "k", "t", [TrailingCount("c", count_width), TrailingMean("m", mean_width, "v")])
    got = {r["id"]: (r["c"], r["m"]) for r in out.collect()}
    want_c = _brute(rows, count_width)
    want_m = _brute(rows, mean_width)
    assert len(got) == len(rows)
    for i in range(len(rows)):
        assert got[i][0] == want_c[i][0], (i, rows[i])
        assert _close(got[i][1], want_m[i][1]), (i, rows[i], got[i][1], want_m[i][1])


def test_a_huge_amount_leaves_no_trace_in_later_windows(spark):
    day = 86400
    amounts = [(0, 1e30), (day // 2, 3e20), (day, 7e13), (4 * day, 10.0), (4 * day + 5, 20.0), (9 * day, 0.25)]
    df = spark.createDataFrame([(1, t, v) for t, v in amounts], "k long, t long, v double")
    got = {r["t"]: r["m"] for r in trailing_window(df, "k", "t", [TrailingMean("m", day, "v")]).collect()}
    assert (got[4 * day], got[4 * day + 5], got[9 * day]) == (10.0, 15.0, 0.25)
    assert got[day] == pytest.approx((1e30 + 3e20 + 7e13) / 3, rel=1e-12)


def test_feature_job_reads_payments_four_times_at_most(spark, scratch):
    path = f"{scratch}/few-payments"
    _payments(spark, EDGE_ROWS).write.mode("overwrite").parquet(path)
    plan = build_features(spark.read.parquet(path))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 4


def test_scan_plan_has_no_python_and_no_single_partition_exchange(spark):
    df = spark.createDataFrame([(1, 1, 10, 1.0)], "id long, k long, t long, v double")
    out = trailing_window(df, "k", "t", [TrailingCount("c", 3600)])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_all_null_event_times_make_each_frame_the_whole_history(spark):
    rows = [(i, 1 + i % 3, 7, float(i), "US", "web", None, 0) for i in range(12)]
    out = build_features(_payments(spark, rows)).collect()
    per_user = {u: sum(1 for r in rows if r[1] == u) for u in {r[1] for r in rows}}
    assert all(r["tx_count_user_1h"] == per_user[r["user_id"]] for r in out)
    assert all(r["tx_count_merchant_1h"] == len(rows) for r in out)
    assert all(r["event_time"] is None for r in out)


def test_windows_shuffle_the_rows_once_and_join_nothing(spark):
    df = spark.createDataFrame([(1, 1, 10, 1.0)], "id long, k long, t long, v double")
    out = trailing_window(df, "k", "t", [TrailingCount("c", 3600), TrailingMean("m", 86400, "v")])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan


def test_a_mean_keeps_few_running_sums(spark):
    rows = spark.createDataFrame([(1, 10, 2.0)], "k long, t long, v double")
    plan = trailing_window(rows, "k", "t", [TrailingMean("m", 60, "v")])._jdf.queryExecution().optimizedPlan().toString()
    # Two for the number of values, two for their exact sum, two for huge and non-finite ones.
    assert plan.count("windowspecdefinition(") == 6
