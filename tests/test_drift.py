"""Drift reports against brute force, and per-symbol metrics against the pooled ones."""

from __future__ import annotations

import numpy as np
import pytest

from barcast import config
from barcast.operators import drift
from barcast.plans import catalog, jobs


def test_feature_distance_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    train = np.column_stack([rng.normal(0, 1, 3000), np.zeros(3000), rng.integers(0, 3, 3000)])
    test = np.column_stack([rng.normal(0.5, 1, 1500), np.full(1500, -0.0), rng.integers(1, 4, 1500)])
    rows = [(s, x.tolist()) for s, part in (("train", train), ("test", test), ("valid", test)) for x in part]
    df = spark.createDataFrame(rows, "split string, features array<double>")
    found = {r["feature"]: r for r in drift.feature_drift(df, ("a", "b", "c")).collect()}
    for i, name in enumerate("abc"):
        at = np.union1d(train[:, i], test[:, i])
        shares = [np.searchsorted(np.sort(x[:, i]), at, side="right") / len(x) for x in (train, test)]
        assert found[name]["distance"] == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=0.01)
        assert (found[name]["train_rows"], found[name]["test_rows"]) == (3000, 1500)
    only_train = drift.feature_drift(df.where("split = 'train'"), ("a", "b", "c")).collect()
    assert [(r["test_rows"], r["distance"]) for r in only_train] == [(0, None)] * 3


def test_all_features_are_reported(spark, sf0001):
    found = jobs.feature_drift(spark, sf0001).collect()
    assert sorted(r["feature"] for r in found) == sorted(config.FEATURE_COLS)
    assert all(0 <= r["distance"] <= 1 for r in found)


def test_fast_statistics_stay_within_their_bound(spark, sf0001):
    found = catalog.rolling_stats_drift(spark, sf0001).collect()
    assert {r["symbol"] for r in found} == {r[0] for r in catalog.filter_years(spark, sf0001).select("symbol").distinct().collect()}
    assert all(r["within_bound"] and r["mismatches"] == 0 for r in found)


def test_pooled_metrics_are_those_of_the_metrics_table(spark, sf0001):
    table = {(r["horizon"], r["metric"]): r["value"] for r in jobs.metrics_table(spark, sf0001).where("split = 'test'").collect()}
    found = jobs.forest_per_symbol_metrics(spark, sf0001).collect()
    assert {(r["horizon"], r["metric"]): r["pooled"] for r in found} == pytest.approx(table)
    for r in found:
        lower = "per_symbol" if r["per_symbol"] < r["pooled"] else "pooled"
        assert r["better"] == (lower if r["per_symbol"] != r["pooled"] else None)
