"""Streaming jobs over a data folder: ``(spark, data_dir) -> DataFrame``.

Each job runs a bar feed over every line available now (resuming from its checkpoint, so
a second run processes only new lines) and returns the table the stream maintains. Clean
bars and quarantine share one feed; each derived table has its own and pays for no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.plans.storage import store_for
from barcast.sources import table_glob
from barcast.streaming.bar_feed import BACKWARD, LAST_CLOSE, PERSISTENCE, BarFeed, Derived, forest_latest


def _current_feed(spark: SparkSession, data_dir: str, name: str = "bar_feed", derived: tuple[Derived, ...] = ()) -> BarFeed:
    """A feed that has handled every line available now."""
    feed = BarFeed(spark, table_glob(data_dir, "bar_snapshots"), store_for(spark, data_dir), name=name, derived=derived)
    feed.run_available()
    return feed


def _derived(spark: SparkSession, data_dir: str, table: Derived) -> DataFrame:
    return _current_feed(spark, data_dir, f"bar_feed_{table[0]}", (table,)).derived_view(table[0])


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current_feed(spark, data_dir).clean_view()


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current_feed(spark, data_dir).quarantine_view()


def stream_last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir, LAST_CLOSE)


def stream_persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir, PERSISTENCE)


def stream_backward_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir, BACKWARD)


def stream_forest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-row forest forecasts kept current by the feed, with fixed stored models."""
    from barcast.plans.study import Study

    study = Study(spark, data_dir)
    models = study.models()
    latest = forest_latest(models, study.stored_clean_index())
    return _derived(spark, data_dir, ("forest_forecasts", ("symbol", "horizon"), latest))


def _sql() -> dict[str, str]:
    from barcast import config
    from barcast.operators.bars import BAR_LINES_SQL, STUDY_BARS_SQL
    from barcast.operators.features import asset_features_sql

    last_close = (
        "WITH "
        + BAR_LINES_SQL
        + """
SELECT symbol, max(bar_date) AS bar_date, arg_max(adj_close, bar_date) AS adj_close, arg_max(as_of, bar_date) AS as_of
FROM clean_bars GROUP BY symbol"""
    )
    backward = (
        "WITH "
        + STUDY_BARS_SQL
        + ",\n"
        + asset_features_sql()
        + f"\nSELECT symbol, bar_date, {', '.join(config.BACKWARD_COLS)} FROM asset_features"
    )
    return {"last_close": last_close, "backward": backward}


# Reference SQL (DuckDB) of the final tables the streams maintain.
STREAM_LAST_CLOSE_SQL = _sql()["last_close"]
STREAM_BACKWARD_FEATURES_SQL = _sql()["backward"]
