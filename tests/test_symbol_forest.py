"""Per-symbol forests: the small numpy forest on hand-made rows, and the panel job's
law (a prediction lies within the train labels of its symbol and horizon)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.operators import symbol_forest as sf


def test_tree_fits_a_step_exactly():
    # One feature, so the third of the features tried at each node is that feature.
    x = np.array([[0.0], [1.0], [2.0], [3.0]])
    y = np.array([1.0, 1.0, 3.0, 3.0])
    tree = sf.fit_tree(x, y, np.ones(4), depth=3, rng=np.random.default_rng(0))
    assert sf.predict_tree(tree, x).tolist() == [1.0, 1.0, 3.0, 3.0]
    assert sf.predict_tree(tree, np.array([[0.4], [2.9]])).tolist() == [1.0, 3.0]


def test_constant_feature_and_label_give_a_leaf():
    x = np.ones((5, 3))
    tree = sf.fit_tree(x, np.arange(5.0), np.ones(5), depth=4, rng=np.random.default_rng(0))
    assert tree[0].tolist() == [-1]
    assert sf.predict_tree(tree, x).tolist() == [2.0] * 5


def test_depth_zero_is_the_weighted_mean():
    x = np.arange(4.0).reshape(4, 1)
    tree = sf.fit_tree(x, np.array([1.0, 2.0, 3.0, 10.0]), np.array([1.0, 0.0, 1.0, 2.0]), depth=0, rng=np.random.default_rng(0))
    assert sf.predict_tree(tree, x).tolist() == [6.0] * 4


def test_forest_predictions_stay_within_labels_and_repeat():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 7))
    y = x[:, 0] * 2 + rng.normal(scale=0.1, size=60)
    a = sf.predict_forest(sf.fit_forest(x, y, 5, 4, seed=11), x)
    b = sf.predict_forest(sf.fit_forest(x, y, 5, 4, seed=11), x)
    assert np.array_equal(a, b)
    assert a.min() >= y.min() and a.max() <= y.max()
    assert np.corrcoef(a, y)[0, 1] > 0.9


def test_panel_job_on_made_up_rows(spark):
    # Made-up learning rows: two symbols, one with a test row but no train rows.
    d = dt.date(2010, 1, 1)
    rows = []
    for i in range(12):
        rows.append(("AA", d + dt.timedelta(days=i), "daily", "train", [float(i), 1.0], float(i % 3)))
    rows.append(("AA", d + dt.timedelta(days=20), "daily", "test", [100.0, 1.0], 9.0))
    rows.append(("AA", d + dt.timedelta(days=21), "daily", "valid", [5.0, 1.0], 9.0))
    rows.append(("BB", d, "daily", "test", [1.0, 1.0], 2.0))
    df = spark.createDataFrame(rows, "symbol string, bar_date date, horizon string, split string, features array<double>, label double")
    out = sf.per_symbol_forecasts(df, {"daily": (3, 4)}).collect()
    assert [(r.symbol, r.bar_date, r.label) for r in out] == [("AA", d + dt.timedelta(days=20), 9.0)]
    assert 0.0 <= out[0].prediction <= 2.0


@pytest.fixture(scope="module")
def panel(spark, sf0001):
    from barcast.plans import jobs

    return jobs.forest_per_symbol(spark, sf0001).cache()


def test_panel_law_and_coverage(spark, sf0001, panel):
    from barcast.plans.study import Study

    rows = Study(spark, sf0001).learning_sets()
    train = rows.where("split = 'train'").groupBy("symbol", "horizon").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
    test = rows.where("split = 'test'").join(train.select("symbol", "horizon"), ["symbol", "horizon"])
    assert panel.count() == test.count()
    assert panel.select("symbol", "bar_date", "horizon").distinct().count() == panel.count()
    outside = panel.join(train, ["symbol", "horizon"]).where("prediction < lo - 1e-12 OR prediction > hi + 1e-12")
    assert outside.count() == 0


def test_panel_matches_fits_done_one_group_at_a_time(spark, sf0001, panel):
    from barcast import config
    from barcast.plans.study import Study

    rows = Study(spark, sf0001).learning_sets().where("horizon = 'weekly' AND split IN ('train', 'test')").toPandas()
    got = panel.where("horizon = 'weekly'").toPandas().set_index(["symbol", "bar_date"])["prediction"]
    depth, trees = config.FOREST_PRESETS["weekly"]
    for symbol, g in rows.groupby("symbol"):
        g = g.sort_values("bar_date")
        tr, te = g[g.split == "train"], g[g.split == "test"]
        if tr.empty or te.empty:
            continue
        model = sf.fit_forest(np.vstack(tr.features), tr.label.to_numpy(), depth, trees, sf.group_seed(symbol, "weekly", config.FOREST_SEED))
        want = sf.predict_forest(model, np.vstack(te.features))
        have = got.loc[[(symbol, b) for b in te.bar_date]].to_numpy()
        assert np.allclose(have, want, rtol=0, atol=1e-12), symbol
