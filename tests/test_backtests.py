"""Backtests over time, the comparison of model kinds, version differences and the nightly job."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest
from conftest import data_root
from pyspark.sql import functions as F

from barcast import config
from barcast.functions import normalise_symbol
from barcast.operators import bars, market, modeling, table_diff
from barcast.operators.bars import utc_instant
from barcast.plans.incremental import CleanBarTable, FeatureTable, modeling_rows
from barcast.plans.nightly import NightlyJob
from barcast.plans.storage import TableStore
from barcast.plans.study import Study
from barcast.sources import read_bar_snapshots, read_index_bars


def by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


@pytest.fixture(scope="module")
def study(spark, sf0001):
    return Study(spark, sf0001)


def test_view_changes_by_hand(spark):
    day = date(2010, 1, 4)

    def view(*rows):
        names = ("symbol", "bar_date", "features", *config.LABEL_COLS, *config.LEAD_COLS)
        types = ("string", "date", "array<double>") + ("double",) * 12
        data = []
        for symbol, changed in rows:
            values = [changed.get(c, 1.0) for c in table_diff.VALUE_COLS]
            data.append((symbol, day, values[:88], *values[88:]))
        return spark.createDataFrame(data, ", ".join(f"{n} {t}" for n, t in zip(names, types, strict=True)))

    inf = float("inf")
    old = view(("gone", {}), ("same", {"log_open": 1e6}), ("moved", {"log_open": inf, "dif_daily": 2.0, "log_high": inf}))
    new = view(("new", {}), ("same", {"log_open": 1e6 + 1e-4}), ("moved", {"pred_annually": 0.0, "log_high": inf}))
    found = by_key(table_diff.view_changes(old, new), "symbol")
    assert {k[0]: (r["change"], r["changed_columns"]) for k, r in found.items()} == {
        "gone": ("removed", []),
        "new": ("added", []),
        "moved": ("changed", ["log_open", "dif_daily", "pred_annually"]),
    }
    swapped = by_key(table_diff.view_changes(new, old), "symbol")
    assert swapped["gone",]["change"] == "added" and swapped["moved",] == found["moved",]
    assert table_diff.view_changes(old, old).isEmpty()


def test_refresh_recomputes_only_rows_that_a_delivery_can_change(spark, tmp_path):
    folder = f"{data_root()}/sf0.01"
    lines, index = read_bar_snapshots(spark, folder), market.clean_index_bars(read_index_bars(spark, folder))
    symbol = normalise_symbol("symbol")
    lines = lines.where(symbol.isin("KWRX", "AGIAC", "AFKOY")).withColumn("late", F.col("as_of") >= utc_instant("2018-04-01 00:00:00"))
    store = TableStore(spark, str(tmp_path))
    table = FeatureTable(store, CleanBarTable(store))
    first = table.refresh(lines.where("not late"), index, "first")
    years = table._years()
    # New days of long series leave the years before the last two as they are.
    table.refresh(lines.where(F.col("late") & (symbol != "KWRX")), index, "new days")
    assert table._years()[2012] == years[2012] and table._years()[2018] != years[2018]
    found = table.refresh(lines.where(F.col("late") & (symbol == "KWRX")), index, "corrections")
    want = modeling.modeling_view(modeling_rows(bars.clean_bars(lines), index))
    assert table_diff.view_changes(found, want).isEmpty() and found.count() == want.count()
    assert table_diff.view_changes(table.read("first"), first).isEmpty() and not table_diff.view_changes(first, found).isEmpty()


def test_nightly_runs_keep_forecasts_and_fill_in_outcomes(spark, tmp_path, monkeypatch):
    folder = f"{data_root()}/sf0.001"
    lines, index = read_bar_snapshots(spark, folder), market.clean_index_bars(read_index_bars(spark, folder))
    cut = utc_instant(config.DELIVERY_CUT_DEFAULT)
    job = NightlyJob(TableStore(spark, str(tmp_path)))
    key = ("run", "symbol", "horizon")
    first = by_key(job.run(1, lines.where(lines.as_of < cut), index), *key)

    write = TableStore.write

    def stopping(self, df, name, *args, **kwargs):
        if name.endswith("/forecasts"):
            raise RuntimeError("stopped for the test")
        return write(self, df, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", stopping)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        job.run(2, lines.where(lines.as_of >= cut), index)
    monkeypatch.setattr(TableStore, "write", write)
    both = by_key(job.run(2, lines.where(lines.as_of >= cut), index), *key)
    assert by_key(job.run(2, lines.where(lines.as_of >= cut), index), *key) == both

    assert {k[0] for k in both} == {1, 2} and {k for k in both if k[0] == 1} == set(first)
    series = {}
    for r in bars.filter_years(bars.clean_bars(lines)).orderBy("symbol", "bar_date").collect():
        series.setdefault(r["symbol"], {})[r["bar_date"]] = math.log(r["adj_close"])
    for k, r in both.items():
        days = list(series[r["symbol"]])
        at = days.index(r["bar_date"]) + config.HORIZONS[r["horizon"]]
        want = series[r["symbol"]][days[at]] if at < len(days) else None
        assert r["actual_log_price"] == (None if want is None else pytest.approx(want))
        if k in first:
            assert tuple(r)[:-1] == tuple(first[k])[:-1]
    assert any(r["actual_log_price"] is not None for r in both.values())
