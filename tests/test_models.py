"""Stored models as expressions: trees against Spark's own model, and scoring
jobs against a plain-Python traversal of the stored tables."""

import json
import math
import random

import pytest

from tests.support import data_dir
from txrisk.plans import preparation, scoring
from txrisk.schema import FEATURES


def _python_trees(nodes_rows, version):
    trees = {}
    for r in nodes_rows:
        if r["version"] == version:
            trees.setdefault(r["tree_id"], {})[r["node_id"]] = r
    return trees


def _python_score(trees, z):
    """Walk each tree; NULL thresholds go right; a tree ending at a missing node
    or NULL leaf adds nothing; no value from any tree gives None."""
    m, found = 0.0, False
    for nodes in trees.values():
        n = nodes.get(0)
        while n is not None and n["feature_index"] is not None:
            go_left = n["threshold"] is not None and z[n["feature_index"]] <= n["threshold"]
            child = n["left_child"] if go_left else n["right_child"]
            n = nodes.get(child) if child is not None else None
        if n is None or n["leaf_value"] is None:
            continue
        m += n["tree_weight"] * n["leaf_value"]
        found = True
    return 1.0 / (1.0 + math.exp(-2.0 * m)) if found else None


def _export(spark, tables, version):
    doc = json.loads([r for r in spark.read.parquet(f"{tables}/scaler_exports.parquet").collect()
                      if r["export_id"] == version][0]["doc"])
    return {f: (m, s) for f, m, s in zip(doc["feature_order"], doc["mean"], doc["std"])}


def test_score_requests_matches_python_traversal(spark):
    tables = data_dir("odd")
    version = 3
    stats = _export(spark, tables, version)
    trees = _python_trees(spark.read.parquet(f"{tables}/tree_nodes.parquet").collect(), version)
    valid = {r["request_id"]: r for r in scoring.validate_lenient_table(spark, tables).collect() if r["valid"]}
    got = scoring.score_requests_table(spark, tables, version).collect()
    assert len(got) == sum(1 for _ in spark.read.parquet(f"{tables}/feature_requests.parquet").collect()
                           if _ is not None and _["request_id"] in valid)
    for r in got:
        v = valid[r["request_id"]]
        z = [(v[f] - stats[f][0]) / (stats[f][1] if stats[f][1] != 0 else 1e-8) for f in FEATURES]
        p = _python_score(trees, z)
        if p is None:
            assert r["fraud_probability"] is None and r["is_fraud"] == 0
            continue
        assert r["fraud_probability"] == pytest.approx(p, rel=1e-9)
        assert r["is_fraud"] == (1 if p > 0.5 else 0)


def test_score_payments_matches_python_traversal(spark):
    tables = data_dir("sf0.001")
    version = 2
    stats = _export(spark, tables, version)
    trees = _python_trees(spark.read.parquet(f"{tables}/tree_nodes.parquet").collect(), version)
    filled = {r["transaction_id"]: r for r in preparation.fill_features_table(spark, tables).collect()}
    got = scoring.score_payments_table(spark, tables, version).collect()
    assert len(got) == spark.read.parquet(f"{tables}/payments.parquet").count()
    for r in got:
        v = filled[r["transaction_id"]]
        z = [0.0 if stats[f][1] == 0 else (v[f] - stats[f][0]) / stats[f][1] for f in FEATURES]
        p = _python_score(trees, z)
        assert r["fraud_probability"] == pytest.approx(p, rel=1e-9)


def test_compare_versions_covers_every_version_and_kind(spark):
    out = scoring.compare_model_versions_table(spark, data_dir("sf0.001")).collect()
    assert sorted((r["kind"], r["version"]) for r in out) == sorted(
        (k, v) for k in ("logistic_regression", "gradient_boosted_trees") for v in (1, 2, 3))
    labelled = spark.read.parquet(f"{data_dir('sf0.001')}/payments.parquet").where("is_fraud is not null").count()
    assert all(r["positives"] + r["negatives"] == labelled for r in out)
    assert all(0.0 <= r["roc_auc"] <= 1.0 and 0.0 <= r["pr_auc"] <= 1.0 for r in out)


def test_tree_scoring_jobs_keep_methods_small_enough_to_be_compiled(spark, monkeypatch):
    name = "spark.sql.codegen.hugeMethodLimit"
    before, write, limits = spark.conf.get(name), scoring.write_parquet, []

    def recording(rows, path):
        limits.append(int(spark.conf.get(name)))
        write(rows, path)

    monkeypatch.setattr(scoring, "write_parquet", recording)
    assert scoring.score_payments_table(spark, data_dir("sf0.001")).count() > 0
    assert limits == [8000]
    assert spark.conf.get(name) == before
