"""Ranges, explanations and significance of forecasts, and the expected volatility."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from barcast import config
from barcast.operators import explain, risk
from barcast.plans import catalog, jobs


def answer(tree, x, known, at=0):
    """A tree's answer with some features known, followed node by node."""
    node = tree[at]
    if node["leftChild"] < 0:
        return node["prediction"]
    feature, (limit,) = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
    sides = node["leftChild"], node["rightChild"]
    if feature in known:
        return answer(tree, x, known, sides[int(x[feature] > limit)])
    return sum(answer(tree, x, known, s) * tree[s]["rawCount"] for s in sides) / node["rawCount"]


def test_shapley_values_equal_all_orders(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 3))
    labels = rows[:, 0] * rows[:, 1] + (rows[:, 2] > 0)
    data = spark.createDataFrame([(r.tolist(), float(y)) for r, y in zip(rows, labels, strict=True)], "x array<double>, label double")
    data = data.withColumn("fv", array_to_vector("x"))
    model = RandomForestRegressor(featuresCol="fv", maxDepth=5, numTrees=3, seed=2).fit(data)
    model.write().save(f"{tmp_path}/model")
    nodes = spark.read.parquet(f"{tmp_path}/model/data")
    trees = {}
    for tree, node in nodes.select("treeID", "nodeData").collect():
        trees.setdefault(tree, {})[node["id"]] = node
    paths = explain.forest_paths(nodes)
    found = explain.shapley_values(paths, rows[:20])
    for x, values in zip(rows[:20], found, strict=True):
        want = np.zeros(3)
        for order in itertools.permutations(range(3)):
            for k, feature in enumerate(order):
                sets = [set(order[:k]), set(order[: k + 1])]
                before, after = (np.mean([answer(t, x, s) for t in trees.values()]) for s in sets)
                want[feature] += (after - before) / 6
        assert np.allclose(values, want)
        assert math.isclose(explain.base_value(paths) + values.sum(), model.predict(spark_vector(x)))


def spark_vector(x):
    from pyspark.ml.linalg import Vectors

    return Vectors.dense(x)


def test_explanations_add_up_to_the_forecasts(spark, sf0001):
    parts = jobs.explain_forecasts(spark, sf0001)
    sums = parts.groupBy("symbol", "horizon").agg((F.first("base") + F.sum("contribution")).alias("total"), F.count("*").alias("n"))
    rows = sums.join(jobs.forecast_latest(spark, sf0001), ["symbol", "horizon"], "full").collect()
    assert rows and all(r["n"] == len(config.FEATURE_COLS) for r in rows)
    assert all(math.isclose(r["total"], r["pred_change"], abs_tol=1e-9) for r in rows)


def test_ranges_hold_the_wanted_share_of_valid_rows(spark, sf0001):
    rows = jobs.forecast_intervals(spark, sf0001)
    per_horizon = rows.where("split = 'valid'").groupBy("horizon").agg(
        F.count("*").alias("n"), F.avg(F.expr("int(label BETWEEN lower AND upper)")).alias("share")
    )
    for row in per_horizon.collect():
        assert row["share"] >= 0.8 and (row["n"] < 1000 or row["share"] <= 0.82)
    assert rows.where("lower > upper OR split = 'train'").count() == 0
    assert rows.select((F.col("upper") - F.col("lower")).alias("width")).distinct().count() > 10
    views = catalog.label_views(spark, sf0001).where("split != 'train'")
    assert rows.count() == rows.select("symbol", "bar_date", "horizon").distinct().count() == views.count()


def explicit_gains(days, run, resamples, rng):
    """Gains of resamples that are put together day by day."""
    found = []
    for _ in range(resamples):
        drawn = []
        while len(drawn) < len(days):
            start = rng.integers(len(days))
            drawn += [(start + k) % len(days) for k in range(run)]
        part = days.iloc[drawn[: len(days)]].sum()
        found.append(math.sqrt(part["other"] / part["n"]) - math.sqrt(part["own"] / part["n"]))
    return np.quantile(found, [0.025, 0.975])


def test_significance_report(spark, sf0001):
    rows = jobs.forecast_significance(spark, sf0001).collect()
    skill = {r["horizon"]: r for r in jobs.forecast_skill(spark, sf0001).collect()}
    assert {r["horizon"] for r in rows} == set(skill)
    for r in rows:
        assert r["test_rows"] == skill[r["horizon"]]["n"] and r["significant"] == (r["lower"] > 0)


@pytest.mark.parametrize("folder", ("sf0001", "odd_dir"))
def test_volatility_equals_a_loop(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    bars = catalog.study(spark, data_dir).select("symbol", "bar_date", "adj_close").toPandas().sort_values("bar_date")
    want = {}
    for symbol, group in bars.groupby("symbol"):
        changes, v = np.diff(np.log(group["adj_close"].to_numpy())), None
        for day, r, after in zip(group["bar_date"][1:], changes, [*changes[1:], None], strict=True):
            v = r * r if v is None else 0.94 * v + 0.06 * r * r
            want[symbol, day] = math.sqrt(v), after
    got = catalog.volatility_forecast(spark, data_dir).collect()
    assert len(got) == len(want)
    for symbol, day, volatility, change in got:
        assert math.isclose(volatility, want[symbol, day][0], rel_tol=1e-9, abs_tol=1e-15)
        assert (change is None) == (want[symbol, day][1] is None)


def test_levels_are_carried_forward(spark):
    bars = spark.createDataFrame(
        [("X", "2018-12-20", 5.0), ("X", "2018-12-24", None), ("X", "2018-12-27", 7.0)], "index_code string, d string, adj_close double"
    ).withColumn("bar_date", F.to_date("d"))
    rows = risk.levels_by_day(bars).orderBy("bar_date").collect()
    assert [r["level"] for r in rows] == [5.0] * 7 + [7.0] * 5 and str(rows[-1]["bar_date"]) == "2018-12-31"
