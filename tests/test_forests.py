"""Pooled forests on the small sample: metrics equal a brute-force recomputation from
the forecasts, predictions keep the forest law, refits repeat, importances are a
distribution, sweeps resume without refitting, newest-row forecasts use newest rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barcast import config
from barcast.operators import forest
from barcast.plans import jobs
from barcast.plans import study as st
from barcast.plans.study import Study


@pytest.fixture(scope="module")
def study(spark, sf0001):
    return Study(spark, sf0001)


@pytest.fixture(scope="module")
def forecasts(study):
    return study.forecasts().select(*jobs.FORECAST_COLS, "Log_Adj_Close").toPandas()


def test_rmse_equals_brute_force(study, forecasts):
    got = st.forest_rmse(study.forecasts()).toPandas().set_index(["horizon", "split"])["rmse"]
    sq = forecasts.assign(sq=(forecasts.label - forecasts.prediction) ** 2)
    want = sq.groupby(["horizon", "split"])["sq"].mean().map(math.sqrt)
    assert set(got.index) == set(want.index)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_smape_on_returns_equals_brute_force(study, forecasts):
    got = st.forest_smape_returns(study.forecasts()).toPandas().set_index("horizon")["smape"]
    test = forecasts[forecasts.split == "test"]
    for h, g in test.groupby("horizon"):
        p, a = np.exp(g.prediction), np.exp(g.label)
        want = 100.0 * (np.abs(p - a) / ((np.abs(p) + np.abs(a)) / 2)).sum() / len(g)
        assert got[h] == pytest.approx(want, rel=1e-9)


def test_metrics_table_shape_and_ranges(study):
    m = st.forest_metrics(study.forecasts()).toPandas()
    assert len(m) == 20
    assert len(m.drop_duplicates(["horizon", "metric", "split"])) == 20
    assert (m.value >= 0).all()
    assert (m[m.metric.str.contains("smape", case=False)].value <= 200).all()


def test_predictions_lie_within_train_labels(study, forecasts):
    train = study.learning_sets().where("split = 'train'").groupBy("horizon").agg(
        F.min("label").alias("lo"), F.max("label").alias("hi")
    )
    bounds = train.toPandas().set_index("horizon")
    for h, g in forecasts.groupby("horizon"):
        assert g.prediction.min() >= bounds.lo[h] - 1e-12
        assert g.prediction.max() <= bounds.hi[h] + 1e-12


def test_refit_repeats_the_stored_model(study):
    rows = study.learning_sets()
    h = "quarterly"
    refit = forest.fit_horizons(rows, {h: config.FOREST_PRESETS[h]})
    stored = study.models()
    a = forest.predict(refit, rows, ("test",)).select("symbol", "bar_date", "prediction").toPandas()
    b = forest.predict({h: stored[h]}, rows, ("test",)).select("symbol", "bar_date", "prediction").toPandas()
    merged = a.merge(b, on=["symbol", "bar_date"])
    assert len(merged) == len(a) == len(b)
    assert np.allclose(merged.prediction_x, merged.prediction_y, rtol=0, atol=1e-12)


def test_importances_are_a_ranked_distribution(spark, study):
    imp = forest.importances(spark, study.models()).toPandas()
    for h, g in imp.groupby("horizon"):
        assert len(g) == len(config.FEATURE_COLS) == 88
        assert g.importance.sum() == pytest.approx(1.0, abs=1e-9)
        assert sorted(g["rank"]) == list(range(1, 89))
        top = g.sort_values("rank").head(10)
        assert top.importance.min() >= g[g["rank"] > 10].importance.max()
    top = forest.top_importances(forest.importances(spark, study.models())).toPandas()
    assert len(top) == 10 * len(config.FOREST_PRESETS)


def test_sweep_resumes_without_refitting(spark, study):
    points = lambda h: [(2, 3), (3, 2)]
    first = study.sweep("test_points", points, horizons=("quarterly",)).toPandas()
    commits = study.store.committed("sweeps/test_points")
    again = study.sweep("test_points", points, horizons=("quarterly",)).toPandas()
    assert study.store.committed("sweeps/test_points") == commits
    cols = ["horizon", "max_depth", "num_trees"]
    pd.testing.assert_frame_equal(first.sort_values(cols).reset_index(drop=True), again.sort_values(cols).reset_index(drop=True))
    assert len(first) == 2 and (first.train_rmse >= 0).all() and (first.valid_rmse >= 0).all()


def test_best_params_pick_the_lowest_validation_error(spark):
    # Made-up sweep rows with a tie on the tree sweep of one horizon.
    depth = spark.createDataFrame(
        [("daily", 3, 5, 1.0, 0.5), ("daily", 4, 5, 1.0, 0.4), ("daily", 5, 5, 1.0, 0.45)], forest.SWEEP_SCHEMA
    )
    trees = spark.createDataFrame(
        [("daily", 11, 2, 1.0, 0.3), ("daily", 11, 4, 1.0, 0.2), ("daily", 11, 6, 1.0, 0.2)], forest.SWEEP_SCHEMA
    )
    row = forest.best_params(depth, trees).collect()[0]
    assert (row.horizon, row.max_depth, row.num_trees, row.valid_rmse) == ("daily", 4, 4, 0.2)


def test_latest_forecasts_use_each_symbols_newest_row(study):
    table = study.modeling_table()
    newest = table.groupBy("symbol").agg(F.max("bar_date").alias("bar_date")).toPandas()
    out = st.forecast_latest(study.models(), table).toPandas()
    assert len(out) == len(newest) * len(config.FOREST_PRESETS)
    merged = out.merge(newest, on="symbol", suffixes=("", "_newest"))
    assert (merged.bar_date == merged.bar_date_newest).all()
    assert np.allclose(merged.pred_price, np.exp(merged.pred_log_price))
