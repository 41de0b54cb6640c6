"""Exact and binned areas under the ROC and PR curves."""

import random

import pytest

from txrisk.operators import ranges
from txrisk.operators.metrics import binned_auc, exact_auc
from txrisk.sources.tables import scratch_path


def _auc(spark, rows, group=()):
    schema = "g string, s double, y int" if group else "s double, y int"
    df = spark.createDataFrame(rows, schema)
    return exact_auc(df, "s", "y", group=group)


def test_tied_scores_give_the_trapezoid_areas(spark):
    r = _auc(spark, [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.1, 0)]).first()
    assert r["roc_auc"] == pytest.approx(0.722222, abs=1e-6)
    assert r["pr_auc"] == pytest.approx(0.794444, abs=1e-6)
    assert (r["positives"], r["negatives"]) == (3, 3)


def test_precision_recall_curve_starts_at_the_first_precision(spark):
    r = _auc(spark, [(0.9, 0), (0.9, 1), (0.1, 0)]).first()
    assert r["pr_auc"] == pytest.approx(0.5, abs=1e-12)


def test_one_class_gives_null_roc(spark):
    r = _auc(spark, [(0.9, 1), (0.2, 1)]).first()
    assert r["roc_auc"] is None and r["pr_auc"] == pytest.approx(1.0)


def _brute(rows):
    scores = sorted({s for s, _ in rows}, reverse=True)
    P = sum(1 for _, y in rows if y == 1)
    N = len(rows) - P
    tp = fp = 0
    roc = pr = 0.0
    prev = None
    for s in scores:
        p = sum(1 for x, y in rows if x == s and y == 1)
        n = sum(1 for x, y in rows if x == s and y != 1)
        tp += p
        fp += n
        prec = tp / (tp + fp)
        roc += n / N * (tp - p / 2) / P
        pr += p / P * (prec + (prec if prev is None else prev)) / 2
        prev = prec
    return roc, pr


def test_grouped_areas_match_brute_force_across_many_buckets(spark):
    rng = random.Random(7)
    data = {}
    rows = []
    for g in ("a", "b"):
        pts = []
        for _ in range(500):
            s = rng.choice([round(rng.uniform(-1e4, 1e6), 1), round(rng.random(), 3), 0.0, -3.5])
            y = 1 if rng.random() < 0.3 + (0.2 if s > 100 else 0) else 0
            pts.append((s, y))
            rows.append((g, s, y))
        data[g] = pts
    out = {r["g"]: r for r in _auc(spark, rows, group=("g",)).collect()}
    for g, pts in data.items():
        roc, pr = _brute(pts)
        assert out[g]["roc_auc"] == pytest.approx(roc, rel=1e-12)
        assert out[g]["pr_auc"] == pytest.approx(pr, rel=1e-9)


def test_crowded_scores_are_spread_over_several_tasks(spark, monkeypatch):
    rng = random.Random(11)
    rows = [(rng.random() * 1e-3, int(rng.random() < 0.3)) for _ in range(1500)]
    tables = []
    monkeypatch.setattr(ranges, "scratch_path", lambda s, name: tables.append(scratch_path(s, name)) or tables[-1])
    r = _auc(spark, rows).first()
    roc, pr = _brute(rows)
    assert r["roc_auc"] == pytest.approx(roc, rel=1e-12) and r["pr_auc"] == pytest.approx(pr, rel=1e-9)
    assert len(tables) == 1


def test_running_sums_over_many_ranges(spark):
    df = spark.range(0, 5000, 1, 8).selectExpr("id % 2 AS g", "CAST(id AS double) * 1e-9 AS v", "id AS w")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = ranges.running_sums(df, ["g"], "v", ["w"])
        assert out.join(df.select("v"), "v").count() == 5000
        assert all(r["w_upto"] == sum(range(r["w"] % 2, r["w"] + 1, 2)) for r in out.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_binned_area_is_close_to_exact(spark):
    rng = random.Random(3)
    rows = [(rng.random(), 1 if rng.random() < 0.2 else 0) for _ in range(3000)]
    rows = [(s, 1 if (y or s > 0.9) else 0) for s, y in rows]
    df = spark.createDataFrame(rows, "s double, y int")
    exact = exact_auc(df, "s", "y").first()
    binned = binned_auc(spark, df, "s", "y", "roc_auc", num_bins=100).first()
    assert binned["roc_auc"] == pytest.approx(exact["roc_auc"], rel=0.02)
    assert binned["positives"] == exact["positives"]


def test_binned_area_is_null_without_positives(spark):
    df = spark.createDataFrame([(0.3, 0), (0.2, 0)], "s double, y int")
    r = binned_auc(spark, df, "s", "y", "pr_auc").first()
    assert r["pr_auc"] is None and (r["positives"], r["negatives"]) == (0, 2)
