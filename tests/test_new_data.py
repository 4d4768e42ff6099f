"""Stored results follow the data: a new delivery reaches every stage, a stopped stream
completes its outputs, and empty tables can be read back."""

from __future__ import annotations

import os

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from barcast.operators import bars, features
from barcast.plans.storage import TableStore
from barcast.plans.study import Study
from barcast.streaming import bar_feed
from barcast.streaming.bar_feed import BACKWARD, LAST_CLOSE, PERSISTENCE, BarFeed


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def growing(spark, tmp_path):
    """A data folder whose bar lines can be delivered in parts, split by snap_id."""
    source = os.path.join(data_root(), "sf0.001")
    lines = spark.read.parquet(f"{source}/bar_snapshots.parquet")
    spark.read.parquet(f"{source}/index_bars.parquet").write.parquet(f"{tmp_path}/index_bars.parquet")

    def deliver(part, parts=2):
        chosen = lines.where(F.pmod(F.xxhash64("snap_id"), F.lit(parts)) == part)
        chosen.coalesce(1).write.mode("append").parquet(f"{tmp_path}/bar_snapshots.parquet")

    return str(tmp_path), deliver, lines


def test_a_new_delivery_reaches_every_stage(spark, growing):
    folder, deliver, lines = growing
    deliver(0)
    first = Study(spark, folder)
    before = first.stored_clean_bars().count(), first.learning_sets().count()
    assert Study(spark, folder).key == first.key  # unchanged files: stages are used again
    deliver(1)
    second = Study(spark, folder)
    assert second.key != first.key
    assert rows(second.stored_clean_bars()) == rows(bars.clean_bars(lines))
    after = second.stored_clean_bars().count(), second.learning_sets().count()
    assert after[0] > before[0] and after[1] > before[1]


@pytest.mark.parametrize("writes_before_stop", range(4))
def test_a_stopped_stream_completes_its_outputs(spark, growing, tmp_path, monkeypatch, writes_before_stop):
    folder, deliver, lines = growing
    for part in (2, 0, 1):
        deliver(part, 3)
    path = f"{folder}/bar_snapshots.parquet"
    store = TableStore(spark, f"{tmp_path}/state")
    feed = BarFeed(spark, path, store, derived=(LAST_CLOSE, PERSISTENCE), max_files_per_trigger=1)
    write, left = TableStore.write, [writes_before_stop]

    def stopping(self, *args, **kwargs):
        if not left[0]:
            raise RuntimeError("stopped for the test")
        left[0] -= 1
        return write(self, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        feed.run_available()
    monkeypatch.setattr(TableStore, "write", write)
    feed.run_available()
    clean = bars.clean_bars(lines)
    assert rows(feed.clean_view().select(clean.columns)) == rows(clean)
    for name, _, build in (LAST_CLOSE, PERSISTENCE):
        want = build(clean)
        assert rows(feed.derived_view(name).select(want.columns)) == rows(want)


def test_an_empty_partitioned_stage_reads_back(spark, sf0001):
    study = Study(spark, sf0001, as_of="1990-01-01 00:00:00")
    assert study.modeling_table().count() == 0
    assert Study(spark, sf0001, as_of="1990-01-01 00:00:00").modeling_table().count() == 0


def test_newest_version_wins_with_ties_and_extreme_ids(spark):
    # Made-up lines of one bar: the same instant with ids at both ends of the range.
    low, high = -(2**63), 2**63 - 1
    lines = [("A", 1, 10.0, low), ("A", 1, 11.0, high), ("A", 0, 12.0, high), ("B", 5, None, 3), ("B", 4, 1.0, 4)]
    df = spark.createDataFrame(lines, "symbol string, second long, adj_close double, snap_id long")
    df = df.select("*", F.timestamp_seconds("second").alias("as_of"), F.current_date().alias("bar_date"))
    df = df.withColumns({c: F.lit(0.0) for c in bars.BAR_COLS if c != "adj_close"})
    newest = bars.latest_versions(df)
    assert rows(newest.select("symbol", "adj_close", "snap_id")) == [("A", 11.0, high), ("B", None, 3)]
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_backward_features_follow_deliveries_and_touch_few_rows(spark, growing, tmp_path, monkeypatch):
    folder, _, lines = growing
    monkeypatch.setattr(bar_feed, "COMPACT_EVERY", 2)
    path = f"{folder}/bar_snapshots.parquet"
    feed = BarFeed(spark, path, TableStore(spark, f"{tmp_path}/state"), derived=(BACKWARD,))
    valid = bars.valid_lines(lines).select("snap_id", "symbol", "bar_date")
    newest = bars.filter_years(valid).groupBy("symbol").agg(F.max("bar_date").alias("bar_date"))
    last_day = valid.join(newest, ["symbol", "bar_date"]).select("snap_id").distinct().persist()
    # First lines in any order, then the rest, then each symbol's newest day.
    mixed = F.pmod(F.xxhash64("snap_id"), F.lit(5)) == 0
    earlier = lines.join(last_day, "snap_id", "left_anti")
    for part in (earlier.where(~mixed), earlier.where(mixed), lines.join(last_day, "snap_id", "left_semi")):
        part.coalesce(1).select(lines.columns).write.mode("append").parquet(path)
        feed.run_available()
    want = features.backward_features(bars.filter_years(bars.clean_bars(lines)))
    assert rows(feed.derived_view("backward_features").select(want.columns)) == rows(want)
    changes = feed._changes("backward_features_changes").groupBy("batch_id").count().collect()
    assert {r["batch_id"]: r["count"] for r in changes}[2] == newest.count() < want.count() / 10
    assert list(feed.store.committed(feed._table("clean_compacted"))) == ["batch-000000000001"]


def test_loading_keeps_no_bars_between_writes(spark, sf0001, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda rows, *level: kept.append(rows) or rows)
    study = Study(spark, sf0001, store=TableStore(spark, str(tmp_path)))
    assert study.stored_clean_bars().count() == study.clean_bars().count() > 0
    assert study.stored_quarantine().count() == bars.quarantine(study.lines()).count() > 0
    assert not kept
