"""Feature and split rules on made-up series whose answers can be worked out by hand."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from barcast import config
from barcast.operators import evaluate, features, modeling

START = date(2010, 1, 4)


def series(spark, closes, volume=100.0, symbol="AAA"):
    out = [(symbol, START + timedelta(i), c, c, c, c, c, volume) for i, c in enumerate(closes)]
    kinds = "symbol string, bar_date date, open double, high double, low double, close double, adj_close double, volume double"
    return spark.createDataFrame(out, kinds)


def test_forward_differences_of_a_ramp_are_the_horizon(spark):
    bars = series(spark, [math.exp(i) for i in range(12)])
    out = features.asset_features(bars, lag_mode="safe", rolling="exact", fill=False).orderBy("bar_date").collect()
    for h, n in config.HORIZONS.items():
        got = [r[config.label_col(h)] for r in out]
        assert got[: max(0, 12 - n)] == pytest.approx([float(n)] * max(0, 12 - n))
        assert all(x is None for x in got[max(0, 12 - n) :])


def test_zero_volume_has_no_log(spark):
    out = features.add_logs(series(spark, [1.0, 2.0], volume=0.0)).collect()
    assert [r["log_volume"] for r in out] == [None, None]


@pytest.mark.parametrize("method", ("exact", "grouped"))
def test_frames_hold_the_row_and_those_before_it(spark, method):
    values = [1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0, None]
    rows = [("AAA", START + timedelta(i), v, 7.25) for i, v in enumerate(values)]
    rows += [("BBB", START, 5.0, None)]
    df = spark.createDataFrame(rows, "symbol string, bar_date date, log_return double, log_volume double")
    out = features.add_rolling(df, method=method).orderBy("symbol", "bar_date").collect()
    assert out[5]["weekly_mean"] == pytest.approx(63 / 6)
    assert out[6]["weekly_mean"] == pytest.approx(126 / 6)
    assert out[7]["weekly_mean"] == pytest.approx(124 / 5)
    assert out[0]["weekly_std"] is None and out[1]["weekly_std"] == pytest.approx(math.sqrt(0.5))
    assert [r["weekly_volume_std"] for r in out[1:8]] == [0.0] * 7
    assert out[8]["weekly_mean"] == 5.0 and out[8]["weekly_volume_mean"] is None


def test_grouped_statistics_are_exact_on_flat_windows_after_an_outlier(spark):
    values = [1e6] + [3.0 + 1e-7 * (i % 2) for i in range(600)]
    rows = [("AAA", START + timedelta(i), v, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "symbol string, bar_date date, log_return double, log_volume double")
    exact, fast = (features.add_rolling(df, method=m).orderBy("bar_date").collect() for m in ("exact", "grouped"))
    for a, b in zip(exact, fast, strict=True):
        for c in config.RETURN_STAT_COLS + config.VOLUME_STAT_COLS:
            assert (a[c] is None) == (b[c] is None)
            if a[c] is not None:
                assert abs(a[c] - b[c]) <= max(1e-9, 1e-6 * abs(a[c])), c


def test_split_of_101_rows(spark):
    rows = [("AAA", START + timedelta(i)) for i in range(101)]
    split = modeling.chronological_split(spark.createDataFrame(rows, "symbol string, bar_date date"))
    assert dict(split.groupBy("split").count().collect()) == {"train": 56, "valid": 14, "test": 31}


@pytest.mark.parametrize("mode,n", (("all", 4), ("nonnull", 3)))
def test_smape_divides_by_all_rows_or_by_known_levels(spark, mode, n):
    prices = [(1, 3), (2, 2), (3, 1), (None, 1)]  # the middle pair is right, its neighbours are off by 100 %
    rows = [("daily", p and math.log(p), math.log(a)) for p, a in prices]
    found = evaluate.smape(spark.createDataFrame(rows, "horizon string, p double, a double"), "p", "a", mode).first()
    assert (found["n"], found["smape"]) == (n, pytest.approx(200 / n))
