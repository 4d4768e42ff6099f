"""Named jobs over a folder of raw tables: each function takes ``(spark, data_dir)`` and
returns a DataFrame.

``data_dir`` holds ``bar_snapshots.parquet``, ``index_bars.parquet`` and
``listings.parquet``. The functions compose the operators of ``barcast.operators``
into the standard pipeline (clean bars -> study bars -> features -> market join ->
modelling table -> split -> learning sets) and return lazy DataFrames; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast import config
from barcast.operators import bars, drift, evaluate, features, market, modeling, quality, regimes, resemblance, risk
from barcast.sources import read_bar_snapshots, read_index_bars, read_listings

# ---------------------------------------------------------------------------------------
# Pipeline stages shared by the jobs.


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bar_snapshots(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.clean_bars(raw_lines(spark, data_dir))


def study(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.filter_years(clean(spark, data_dir))


def index_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.clean_index_bars(read_index_bars(spark, data_dir))


def model_table(spark: SparkSession, data_dir: str, rolling: str = "grouped") -> DataFrame:
    joined = modeling.market_features(study(spark, data_dir), index_clean(spark, data_dir), rolling=rolling)
    return modeling.modeling_table(joined)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.chronological_split(modeling.labelled_rows(model_table(spark, data_dir)))


def learning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning sets with the extra columns the scorers need (pred_daily, log price)."""
    return modeling.label_views(split_rows(spark, data_dir), extra=("pred_daily", "Log_Adj_Close"))


def persistence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.persistence_forecast(learning_rows(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Risk.


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility of each symbol expected for its next trading day."""
    return risk.volatility_forecast(study(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods between lasting changes of each symbol's volatility."""
    return regimes.volatility_regimes(study(spark, data_dir))


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly growth, volatility, drawdown and beta of each symbol."""
    return risk.risk_report(study(spark, data_dir), read_listings(spark, data_dir), index_clean(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten symbols that move most closely with each symbol."""
    return resemblance.correlated_peers(study(spark, data_dir))


def similar_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten past months of any symbol most like each symbol's last one, and what followed."""
    return resemblance.similar_periods(study(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Ingestion and feed monitoring.


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars: one validated bar per symbol and trading day, newest version."""
    return clean(spark, data_dir)


def quarantine_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected bar lines with the first failing reason."""
    return bars.quarantine(raw_lines(spark, data_dir))


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.reject_counts(bars.quarantine(raw_lines(spark, data_dir)))


def filter_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return study(spark, data_dir)


def bars_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars as known at the default point in time."""
    return bars.bars_as_of(raw_lines(spark, data_dir), config.AS_OF_DEFAULT)


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.bar_revisions(raw_lines(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.late_arrivals(raw_lines(spark, data_dir))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.delivery_summary(raw_lines(spark, data_dir))


def load_index_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_clean(spark, data_dir)


def index_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.index_duplicates(read_index_bars(spark, data_dir))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.symbol_coverage(clean(spark, data_dir), read_listings(spark, data_dir))


def orphan_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_symbols(clean(spark, data_dir), read_listings(spark, data_dir))


def outside_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.outside_listing(clean(spark, data_dir), read_listings(spark, data_dir))


def ohlc_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ohlc_violations(clean(spark, data_dir))


def index_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.index_join_coverage(study(spark, data_dir), index_clean(spark, data_dir))


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_sessions(clean(spark, data_dir), index_clean(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Features.


def _asset(spark: SparkSession, data_dir: str, cols: tuple[str, ...], lag_mode: str = "previous_label", rolling: str = "exact") -> DataFrame:
    df = features.asset_features(study(spark, data_dir), lag_mode=lag_mode, rolling=rolling, fill=False)
    return df.select("symbol", "bar_date", *cols)


def log_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _asset(spark, data_dir, config.LOG_COLS)


def lead_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _asset(spark, data_dir, ("Log_Adj_Close",) + config.LEAD_COLS)


def forward_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _asset(spark, data_dir, config.LABEL_COLS)


def lagged_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _asset(spark, data_dir, config.LAG_LABEL_COLS)


def lagged_diffs_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _asset(spark, data_dir, config.LAG_LABEL_COLS, lag_mode="safe")


def scaled_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _asset(spark, data_dir, config.RETURN_COLS)


def volume_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _asset(spark, data_dir, config.VOLUME_DIFF_COLS)


def rolling_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _asset(spark, data_dir, config.RETURN_STAT_COLS)


def rolling_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _asset(spark, data_dir, config.VOLUME_STAT_COLS)


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = features.add_logs(study(spark, data_dir))
    return logs.withColumns(features.scaled_return_columns()).select("symbol", "bar_date", "log_return", "log_volume")


def rolling_stats_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 rolling statistics, computed one series at a time as arrays."""
    wanted = config.RETURN_STAT_COLS + config.VOLUME_STAT_COLS
    return features.add_rolling(_returns(spark, data_dir), method="grouped").select("symbol", "bar_date", *wanted)


def rolling_stats_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest gap between the fast and the exact rolling statistics of each symbol."""
    return drift.rolling_drift(_returns(spark, data_dir))


def index_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.index_features(index_clean(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.assemble_features(model_table(spark, data_dir))


def modeling_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.modeling_view(model_table(spark, data_dir))


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.preview(modeling.modeling_view(model_table(spark, data_dir)))


def stream_ready_backward_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-looking features of the study bars (batch form of the streaming job)."""
    return features.backward_features(study(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Splits and learning sets.

_LABELLED = ("symbol", "bar_date") + config.LABEL_COLS[:5]


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.labelled_rows(model_table(spark, data_dir)).select(*_LABELLED)


def labelled_rows_notnull(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.labelled_rows(model_table(spark, data_dir), mode="notnull").select(*_LABELLED)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("symbol", "bar_date", "rank", "split")


def embargo_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.embargo_split(split_rows(spark, data_dir)).select("symbol", "bar_date", "rank", "split")


def label_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning_rows(spark, data_dir).select("symbol", "bar_date", "horizon", "split", "features", "label")


def approx_split_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.approx_split_borders(modeling.labelled_rows(model_table(spark, data_dir)))


# ---------------------------------------------------------------------------------------
# Persistence forecast and its scores.


def persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return persistence_rows(spark, data_dir).select(*evaluate.FORECAST_COLS)


def rmse_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.rmse(persistence_rows(spark, data_dir)).select("horizon", "split", "n", "rmse")


def rmse_by_symbol_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.rmse(persistence_rows(spark, data_dir), by=("symbol", "horizon", "split")).select(
        "symbol", "horizon", "split", "n", "rmse"
    )


def _persistence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return persistence_rows(spark, data_dir).where(F.col("split") == "test")


def rebuild_levels_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.rebuild_levels(_persistence_test(spark, data_dir))


def rebuild_levels_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.rebuild_levels_direct(_persistence_test(spark, data_dir))


def smape_returns_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.smape(_persistence_test(spark, data_dir), "prediction", "label")


def smape_levels_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    levels = evaluate.rebuild_levels(_persistence_test(spark, data_dir))
    return evaluate.smape(levels, "pred_added", "label_added", count_mode="all")


def smape_levels_nonnull(spark: SparkSession, data_dir: str) -> DataFrame:
    levels = evaluate.rebuild_levels(_persistence_test(spark, data_dir))
    return evaluate.smape(levels, "pred_added", "label_added", count_mode="nonnull")


def persistence_metrics(rows: DataFrame) -> DataFrame:
    """The 25-row metric table of the persistence forecast from its learning rows."""
    test = rows.where(F.col("split") == "test")
    return evaluate.metrics_long(
        evaluate.rmse(rows),
        evaluate.smape(test, "prediction", "label"),
        evaluate.smape(evaluate.rebuild_levels(test), "pred_added", "label_added"),
        rmse_splits=("train", "valid", "test"),
    )
