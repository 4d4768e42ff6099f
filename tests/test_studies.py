"""Whole studies and the jobs over their forecasts, against each other and by hand."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from oracle import compare, duck_frame

from barcast import config
from barcast.operators import evaluate
from barcast.plans import catalog, jobs
from barcast.plans.study import Study
from barcast.streaming import jobs as streams


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def rmse(own):
    return math.sqrt(((own["label"] - own["prediction"]) ** 2).mean())


def test_split_borders_are_quantiles_of_all_dates(spark, sf0001):
    borders = catalog.approx_split_borders(spark, sf0001).first()
    days = np.sort(pd.to_datetime(catalog.labelled_rows(spark, sf0001).select("bar_date").toPandas()["bar_date"]))
    for found, later in zip(borders, np.sort(list(borders))[1:], strict=False):
        assert found < later
    ranks = [np.searchsorted(days, np.datetime64(b), side="right") / len(days) for b in borders]
    assert np.allclose(ranks, [config.TRAIN_END_RANK, config.VALID_END_RANK], atol=0.01)


def test_errors_by_symbol_follow_from_the_forecasts(spark, sf0001):
    forecasts = jobs.forest_forecasts(spark, sf0001).toPandas()
    found = jobs.forest_rmse_by_symbol(spark, sf0001).collect()
    own = dict(list(forecasts.groupby(["symbol", "horizon", "split"])))
    assert len(found) == len(own)
    for r in found:
        assert math.isclose(r["rmse"], rmse(own[r["symbol"], r["horizon"], r["split"]]), rel_tol=1e-9)


def test_safe_forecasts_cover_the_same_rows(spark, sf0001):
    key = ["symbol", "bar_date", "horizon", "split", "label"]
    safe, plain = jobs.forest_forecasts_no_leak(spark, sf0001), jobs.forest_forecasts(spark, sf0001)
    assert rows(safe.select(key)) == rows(plain.select(key))
    assert rows(safe.select("prediction")) != rows(plain.select("prediction"))


def test_study_returns_the_metrics_table(spark, sf0001):
    study, table = jobs.forecast_study(spark, sf0001), jobs.metrics_table(spark, sf0001)
    assert rows(study) == rows(table.select(study.columns))


def test_study_of_one_symbol_reads_no_other(spark, sf0001):
    symbol = catalog.labelled_rows(spark, sf0001).groupBy("symbol").count().orderBy("count", ascending=False).first()[0]
    metrics = jobs.single_symbol_study(spark, sf0001, symbol)
    assert metrics.columns == ["horizon", "metric", "split", "value"] and metrics.count() == 20
    learned = Study(spark, sf0001, symbols=(symbol,)).learning_sets().select("symbol").distinct()
    assert [r[0] for r in learned.collect()] == [symbol]


def test_persistence_study_matches_sql(spark, sf0001):
    want = duck_frame(sf0001, evaluate.FORECAST_STUDY_PERSISTENCE_SQL)
    assert not compare(jobs.forecast_study_persistence(spark, sf0001), want, ("horizon", "metric", "split"))


def test_features_as_of_match_sql(spark, odd_dir):
    assert not compare(jobs.features_as_of(spark, odd_dir), duck_frame(odd_dir, jobs.FEATURES_AS_OF_SQL), ("symbol", "bar_date"))


def test_streamed_forecasts_equal_those_of_the_batch_job(spark, sf0001):
    batch, stream = jobs.forecast_latest(spark, sf0001), streams.stream_forest_forecasts(spark, sf0001)
    assert rows(stream.select(batch.columns)) == rows(batch)
