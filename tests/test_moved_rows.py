"""Wide or many rows stay where they are, and what is computed from them stays the same."""

from __future__ import annotations

from datetime import date, timedelta

from barcast import config
from barcast.operators import bars, chains, table_diff
from barcast.plans.storage import TableStore
from barcast.sources import BAR_SNAPSHOT_SCHEMA
from barcast.streaming import bar_feed

DAYS = [date(2015, 1, 1) + timedelta(days=i) for i in range(6)]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bars_are_chained_without_moving_them(spark):
    rows = [("OLD", DAYS[0], 5.0, 5.0), ("OLD", DAYS[1], 6.0, 6.0), ("NEW", DAYS[2], 0.0, 1.0), ("NEW", DAYS[3], 8.0, 4.0)]
    clean = spark.createDataFrame(rows, "symbol string, bar_date date, close double, adj_close double")
    mergers = [("OLD", "merger", "NEW", 2.0)]
    delistings = spark.createDataFrame(mergers, "symbol string, reason string, successor string, share_ratio double")
    found = chains.chained_series(clean, delistings)
    assert "SortMergeJoin" not in plan(found)
    assert "SortAggregate" not in plan(chains.merger_links(clean, delistings))
    # The successor's first day has no usable close, so its second one gives the factor 4 / (8 * 2).
    assert sorted((r["series"], r["bar_date"], r["series_close"]) for r in found.collect()) == [
        ("NEW", DAYS[0], 1.25), ("NEW", DAYS[1], 1.5), ("NEW", DAYS[2], 1.0), ("NEW", DAYS[3], 4.0)
    ]


def test_changed_values_between_equal_days_are_found(spark):
    def version(changes: dict) -> list:
        width = len(config.FEATURE_COLS)
        return [
            (s, d, [changes.get((s, i), 1.0)] + [0.5] * (width - 1), *[0.0] * (2 * len(config.HORIZONS)))
            for s in ("A", "B", "C")
            for i, d in enumerate(DAYS)
            if changes.get((s, i), 1.0) is not None
        ]

    schema = f"symbol string, bar_date date, features array<double>, {', '.join(f'{c} double' for c in config.LABEL_COLS + config.LEAD_COLS)}"
    old = spark.createDataFrame(version({("C", 0): None}), schema)
    new = spark.createDataFrame(version({("A", 1): 2.0, ("A", 2): 1.0 + 1e-12, ("A", 4): float("inf"), ("B", 5): None}), schema)
    changes = table_diff.view_changes(old, new)
    assert "xxhash64" in plan(changes)
    first = config.FEATURE_COLS[0]
    assert sorted(tuple(r) for r in changes.collect()) == [
        ("A", DAYS[1], "changed", [first]), ("A", DAYS[4], "changed", [first]), ("B", DAYS[5], "removed", []), ("C", DAYS[0], "added", [])
    ]


def test_a_long_batch_gets_more_tasks(spark, tmp_path, monkeypatch):
    setting = "spark.sql.shuffle.partitions"
    before, seen = spark.conf.get(setting), []
    real = bars.latest_versions

    def watched(valid):
        seen.append(int(valid.sparkSession.conf.get(setting)))
        return real(valid)

    monkeypatch.setattr(bars, "LINES_PER_TASK", 2)
    monkeypatch.setattr(bars, "latest_versions", watched)
    rows = [(i, "A", "2015-01-02", *[1.0] * 6, "eod", None, "f") for i in range(40)]
    feed = bar_feed.BarFeed(spark, "unused", TableStore(spark, str(tmp_path)))
    feed.process_batch(spark.createDataFrame(rows, BAR_SNAPSHOT_SCHEMA), 0)
    assert seen[0] == 21 and spark.conf.get(setting) == before


def test_only_existing_dates_are_read(spark):
    texts = {"2012-02-29": date(2012, 2, 29), " 2012-03-01\t": date(2012, 3, 1), "2011-02-29": None, "2012-1-1": None, "01/02/2012": None}
    lines = spark.createDataFrame([(t,) for t in texts], "trade_date string")
    assert [r[0] for r in lines.select(bars.parse_iso_date("trade_date")).collect()] == list(texts.values())
