"""Queries that have an independent DuckDB statement: (name, job, SQL, key)."""

from __future__ import annotations

from barcast.operators import adjustment, bars, chains, evaluate, features, market, modeling, quality, resemblance, risk
from barcast.plans import catalog, jobs

SQL_CASES = [
    ("correlated_peers", catalog.correlated_peers, resemblance.CORRELATED_PEERS_SQL, ("symbol", "rank")),
    ("similar_periods", catalog.similar_periods, resemblance.SIMILAR_PERIODS_SQL, ("symbol", "rank")),
    ("chained_series", jobs.chained_series, chains.CHAINED_SERIES_SQL, ("series", "bar_date")),
    ("adjusted_history", jobs.adjusted_history, adjustment.ADJUSTED_HISTORY_SQL, ("symbol", "bar_date")),
    ("risk_report", catalog.risk_report, risk.RISK_REPORT_SQL, ("symbol", "year")),
    ("load_bars", catalog.load_bars, bars.CLEAN_BARS_QUERY_SQL, ("symbol", "bar_date")),
    ("quarantine_bars", catalog.quarantine_bars, bars.QUARANTINE_SQL, ("snap_id",)),
    ("reject_counts", catalog.reject_counts, bars.REJECT_COUNTS_SQL, ("reason",)),
    ("filter_years", catalog.filter_years, bars.FILTER_YEARS_SQL, ("symbol", "bar_date")),
    ("bars_as_of", catalog.bars_as_of, bars.BARS_AS_OF_SQL, ("symbol", "bar_date")),
    ("bar_revisions", catalog.bar_revisions, bars.BAR_REVISIONS_SQL, ("symbol", "bar_date")),
    ("late_arrivals", catalog.late_arrivals, bars.LATE_ARRIVALS_SQL, ("symbol",)),
    ("delivery_summary", catalog.delivery_summary, bars.DELIVERY_SUMMARY_SQL, ("source_file",)),
    ("load_index_bars", catalog.load_index_bars, market.LOAD_INDEX_BARS_SQL, ("index_code", "bar_date")),
    ("index_duplicate_report", catalog.index_duplicate_report, market.INDEX_DUPLICATE_REPORT_SQL, ("index_code", "bar_date")),
    ("index_join_coverage", catalog.index_join_coverage, market.INDEX_JOIN_COVERAGE_SQL, ("symbol",)),
    ("symbol_coverage", catalog.symbol_coverage, quality.SYMBOL_COVERAGE_SQL, ("symbol",)),
    ("orphan_symbols", catalog.orphan_symbols, quality.ORPHAN_SYMBOLS_SQL, ("symbol",)),
    ("outside_listing", catalog.outside_listing, quality.OUTSIDE_LISTING_SQL, ("symbol", "bar_date")),
    ("ohlc_violations", catalog.ohlc_violations, quality.OHLC_VIOLATIONS_SQL, ("symbol", "bar_date")),
    ("missing_sessions", catalog.missing_sessions, quality.MISSING_SESSIONS_SQL, ("symbol",)),
    ("log_prices", catalog.log_prices, features.LOG_PRICES_SQL, ("symbol", "bar_date")),
    ("lead_targets", catalog.lead_targets, features.LEAD_TARGETS_SQL, ("symbol", "bar_date")),
    ("forward_diffs", catalog.forward_diffs, features.FORWARD_DIFFS_SQL, ("symbol", "bar_date")),
    ("lagged_diffs", catalog.lagged_diffs, features.LAGGED_DIFFS_SQL, ("symbol", "bar_date")),
    ("lagged_diffs_safe", catalog.lagged_diffs_safe, features.LAGGED_DIFFS_SAFE_SQL, ("symbol", "bar_date")),
    ("scaled_returns", catalog.scaled_returns, features.SCALED_RETURNS_SQL, ("symbol", "bar_date")),
    ("volume_diffs", catalog.volume_diffs, features.VOLUME_DIFFS_SQL, ("symbol", "bar_date")),
    ("rolling_return_stats", catalog.rolling_return_stats, features.ROLLING_RETURN_STATS_SQL, ("symbol", "bar_date")),
    ("rolling_volume_stats", catalog.rolling_volume_stats, features.ROLLING_VOLUME_STATS_SQL, ("symbol", "bar_date")),
    ("rolling_stats_fast", catalog.rolling_stats_fast, features.ROLLING_STATS_SQL, ("symbol", "bar_date")),
    ("index_features", catalog.index_features, market.INDEX_FEATURES_SQL, ("index_code", "bar_date")),
    ("assemble_features", catalog.assemble_features, modeling.ASSEMBLE_FEATURES_SQL, ("symbol", "bar_date")),
    ("modeling_view", catalog.modeling_view, modeling.MODELING_VIEW_SQL, ("symbol", "bar_date")),
    ("feature_preview", catalog.feature_preview, modeling.FEATURE_PREVIEW_SQL, ("symbol", "bar_date")),
    ("labelled_rows", catalog.labelled_rows, modeling.LABELLED_ROWS_SQL, ("symbol", "bar_date")),
    ("labelled_rows_notnull", catalog.labelled_rows_notnull, modeling.LABELLED_ROWS_NOTNULL_SQL, ("symbol", "bar_date")),
    ("chronological_split", catalog.chronological_split, modeling.CHRONOLOGICAL_SPLIT_SQL, ("symbol", "bar_date")),
    ("embargo_split", catalog.embargo_split, modeling.EMBARGO_SPLIT_SQL, ("symbol", "bar_date")),
    ("label_views", catalog.label_views, modeling.LABEL_VIEWS_SQL, ("symbol", "bar_date", "horizon")),
    ("persistence_forecast", catalog.persistence_forecast, evaluate.PERSISTENCE_FORECAST_SQL, ("symbol", "bar_date", "horizon")),
    ("rmse_persistence", catalog.rmse_persistence, evaluate.RMSE_PERSISTENCE_SQL, ("horizon", "split")),
    ("rmse_by_symbol_persistence", catalog.rmse_by_symbol_persistence, evaluate.RMSE_BY_SYMBOL_PERSISTENCE_SQL, ("symbol", "horizon", "split")),
    ("rebuild_levels_persistence", catalog.rebuild_levels_persistence, evaluate.REBUILD_LEVELS_PERSISTENCE_SQL, ("symbol", "bar_date", "horizon")),
    ("rebuild_levels_direct", catalog.rebuild_levels_direct, evaluate.REBUILD_LEVELS_DIRECT_SQL, ("symbol", "bar_date", "horizon")),
    ("smape_returns_persistence", catalog.smape_returns_persistence, evaluate.SMAPE_RETURNS_PERSISTENCE_SQL, ("horizon",)),
    ("smape_levels_persistence", catalog.smape_levels_persistence, evaluate.SMAPE_LEVELS_PERSISTENCE_SQL, ("horizon",)),
    ("smape_levels_nonnull", catalog.smape_levels_nonnull, evaluate.SMAPE_LEVELS_NONNULL_SQL, ("horizon",)),
]
