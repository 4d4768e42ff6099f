"""Wide rows are stored compactly, and few tasks and shuffles touch them."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from barcast import config
from barcast.operators import forest, modeling, symbol_forest
from barcast.plans.nightly import NightlyJob
from barcast.plans.storage import TableStore
from barcast.plans.study import Study

DAY = date(2015, 1, 1)


@pytest.fixture(scope="module")
def labelled(spark):
    """Rows of three symbols, one of which has no name, with 1, 10 and 57 days."""
    days = {"ONE": 1, None: 10, "MANY": 57}
    keys = [(s, DAY + timedelta(days=i)) for s, n in days.items() for i in range(n)]
    rows = spark.createDataFrame(keys, "symbol string, bar_date date")
    return rows.withColumn("features", F.array(*[F.rand(i) for i in range(len(config.FEATURE_COLS))]))


def test_split_of_wide_rows_moves_only_their_keys(labelled):
    split = modeling.with_split(labelled)
    want = modeling.chronological_split(labelled).drop("rank")
    assert split.count() == want.count() == 68
    assert split.exceptAll(want).isEmpty()
    plan = split._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Window" in line or "Sort" in line]
    assert moved and not any("features" in line for line in moved)


def test_packed_table_reads_back_whole(labelled):
    packed = modeling.packed(labelled)
    assert packed.select(F.max(F.size("features"))).first()[0] == len(config.ASSET_FEATURE_COLS)
    assert modeling.unpacked(packed).select(labelled.columns).exceptAll(labelled).isEmpty()


def test_labels_are_stored_only_where_log_prices_do_not_tell_them(labelled):
    prices = {"Log_Adj_Close": F.rand(100), "pred_daily": F.rand(101), "pred_weekly": F.lit(0.0)}
    rows = labelled.withColumns(prices).withColumns({"dif_daily": F.expr("pred_daily - Log_Adj_Close"), "dif_weekly": F.lit(0.0)})
    packed = modeling.packed(rows)
    assert packed.select(F.count("dif_daily"), F.count("dif_weekly")).first() == (0, 68)
    assert modeling.unpacked(packed).select(rows.columns).exceptAll(rows).isEmpty()


def test_fits_use_few_partitions(spark, labelled):
    assert forest.layout(labelled, 200).rdd.getNumPartitions() == forest.MAX_PARTITIONS
    assert forest.layout(labelled, 8).rdd.getNumPartitions() == 8


@pytest.fixture(scope="module")
def study(spark, sf0001, tmp_path_factory):
    return Study(spark, sf0001, store=TableStore(spark, str(tmp_path_factory.mktemp("wide"))))


def plan_of(rows) -> list[str]:
    return rows._jdf.queryExecution().executedPlan().toString().splitlines()


def test_forests_need_no_copy_of_the_modelling_table(study):
    viewed = study.split_rows()
    assert not study.store.committed("learning_rows")
    stored = study.stored_split_rows().select(viewed.columns)
    assert viewed.count() == stored.count() > 0
    assert viewed.exceptAll(stored).isEmpty()


def test_symbol_forests_move_each_row_once(study):
    plan = plan_of(symbol_forest.panel_forecasts(study.split_rows()))
    assert not any("Union" in line for line in plan)
    assert sum("Exchange hashpartitioning" in line for line in plan) == 1


def test_nightly_forests_split_without_moving_wide_rows(study):
    plan = plan_of(NightlyJob._train_rows(study.modeling_table()))
    assert not any("Generate" in line or ("Window" in line and "features" in line) for line in plan)
