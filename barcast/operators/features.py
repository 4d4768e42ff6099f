"""Per-series window features of daily bars: logs, leads, labels, returns, volume and
rolling statistics.

A series is one symbol's (or one index's) bars ordered by ``bar_date``; every offset
counts rows of that series and never crosses into another series. All windows share
one partitioning (the series key) and one ordering, so Spark plans a single hash
exchange and a single sort for the whole feature table; columns are added level by
level with ``withColumns`` (a level only reads columns of earlier levels), which keeps
the analysed plan small and lets Catalyst merge the window expressions of a level.

A series is a few thousand trading days at most (one bar per session), so a window
partition stays small at any data volume: growth in symbols adds partitions, not
rows per partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barcast import config
from barcast.functions import positive_log


def series_window(key: str = "symbol") -> WindowSpec:
    return Window.partitionBy(key).orderBy("bar_date")


def _frame(key: str, k: int) -> WindowSpec:
    return series_window(key).rowsBetween(-k, Window.currentRow)


def log_columns(x_source: str = "adj_close") -> dict[str, Column]:
    """Logs of adjusted close, open, high, low and volume (null unless above 0)."""
    return {
        "Log_Adj_Close": positive_log(x_source),
        "log_open": positive_log("open"),
        "log_high": positive_log("high"),
        "log_low": positive_log("low"),
        "log_volume": positive_log("volume"),
    }


def lead_columns(key: str = "symbol") -> dict[str, Column]:
    """Future log adjusted close h rows later for every horizon."""
    w = series_window(key)
    return {config.lead_col(h): F.lead("Log_Adj_Close", n).over(w) for h, n in config.HORIZONS.items()}


def forward_diff_columns() -> dict[str, Column]:
    """Labels: change of the log adjusted close to h rows later (needs lead columns)."""
    return {config.label_col(h): F.col(config.lead_col(h)) - F.col("Log_Adj_Close") for h in config.HORIZONS}


def lagged_diff_columns(key: str = "symbol", mode: str = "previous_label") -> dict[str, Column]:
    """Lagged label features.

    ``previous_label``: the label of the previous row, ``x[t-1+h] - x[t-1]``; for h > 1 it
    reads prices after the current row (look-ahead), kept for comparability.
    ``safe``: the change ending at the current row, ``x[t] - x[t-h]``.
    """
    w = series_window(key)
    x = F.col("Log_Adj_Close")
    if mode == "previous_label":
        return {config.lag_label_col(h): F.lead(x, n - 1).over(w) - F.lag(x, 1).over(w) for h, n in config.HORIZONS.items()}
    if mode == "safe":
        return {config.lag_label_col(h): x - F.lag(x, n).over(w) for h, n in config.HORIZONS.items()}
    raise ValueError(f"unknown lagged-diff mode {mode!r}")


def scaled_return_columns(key: str = "symbol", suffix: str = "") -> dict[str, Column]:
    """The six scaled returns ``-(x - x[t-a]) / x[t-b]``; null on a zero denominator."""
    w = series_window(key)
    x = F.col("Log_Adj_Close" + suffix)
    return {
        name + suffix: F.try_divide(-(x - F.lag(x, a).over(w)), F.lag(x, b).over(w))
        for name, a, b in config.RETURN_SPECS
    }


def volume_diff_columns(key: str = "symbol", suffix: str = "") -> dict[str, Column]:
    w = series_window(key)
    v = F.col("log_volume" + suffix)
    return {name + suffix: v - F.lag(v, k).over(w) for name, k in config.VOLUME_DIFF_SPECS}


def rolling_columns(key: str = "symbol", suffix: str = "") -> dict[str, Column]:
    """Exact trailing means and sample deviations over frames of k+1 rows."""
    r = F.col("log_return" + suffix)
    v = F.col("log_volume" + suffix)
    cols: dict[str, Column] = {}
    for p, k in config.FRAMES:
        w = _frame(key, k)
        cols[f"{p}_mean{suffix}"] = F.avg(r).over(w)
        cols[f"{p}_std{suffix}"] = F.stddev_samp(r).over(w)
        cols[f"{p}_volume_mean{suffix}"] = F.avg(v).over(w)
        cols[f"{p}_volume_std{suffix}"] = F.stddev_samp(v).over(w)
    cols[f"daily_mean{suffix}"] = F.avg(r).over(_frame(key, config.DAILY_MEAN_FRAME))
    return cols


def _frame_stats(values: np.ndarray, known: np.ndarray, k: int) -> tuple[np.ma.MaskedArray, np.ma.MaskedArray]:
    """Mean and sample deviation over each value and the ``k`` before it; masked where too few are known."""
    with np.errstate(invalid="ignore", divide="ignore"):
        frames = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.zeros(k), np.where(known, values, 0.0)]), k + 1)
        inside = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.zeros(k), known.astype(float)]), k + 1)
        n = inside.sum(axis=1)
        mean = frames.sum(axis=1) / n
        gaps = frames - mean[:, None]
        gaps[inside == 0] = 0.0
        deviation = np.sqrt(np.einsum("ij,ij->i", gaps, gaps) / (n - 1))
    return np.ma.array(mean, mask=n < 1), np.ma.array(deviation, mask=n < 2)


def add_rolling(df: DataFrame, key: str = "symbol", suffix: str = "", method: str = "exact") -> DataFrame:
    """Add the 25 rolling statistics.

    ``method`` is ``exact`` (window frames) or ``grouped``, which computes the frames of one
    series at a time as arrays: a series has at most one row per trading day. Both subtract
    the mean of the frame itself, so neither loses precision where a series is nearly flat.
    """
    if method == "exact":
        return df.withColumns(rolling_columns(key, suffix))
    if method != "grouped":
        raise ValueError(f"unknown rolling method {method!r}")
    names = list(rolling_columns(key, suffix))

    def one_series(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("bar_date")
        out = {}
        for c, infix in (("log_return", ""), ("log_volume", "_volume")):
            known = rows[c + suffix].is_valid().to_numpy()
            values = rows[c + suffix].to_numpy()
            for p, k in config.FRAMES:
                out[f"{p}{infix}_mean{suffix}"], out[f"{p}{infix}_std{suffix}"] = _frame_stats(values, known, k)
            if not infix:
                out[f"daily_mean{suffix}"] = _frame_stats(values, known, config.DAILY_MEAN_FRAME)[0]
        for name in names:
            rows = rows.append_column(name, pa.array(out[name].filled(0.0), mask=np.ma.getmaskarray(out[name])))
        return rows

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema] + [f"`{c}` double" for c in names]
    return df.groupBy(key).applyInArrow(one_series, ", ".join(fields))


def add_logs(bars: DataFrame) -> DataFrame:
    return bars.withColumns(log_columns())


def add_backward(df: DataFrame, key: str = "symbol", rolling: str = "exact") -> DataFrame:
    """Returns, volume diffs and rolling statistics of a frame that has the logs."""
    df = df.withColumns({**scaled_return_columns(key), **volume_diff_columns(key)})
    return add_rolling(df, key, method=rolling)


def asset_features(
    study_bars: DataFrame, lag_mode: str = "previous_label", rolling: str = "exact", fill: bool = True
) -> DataFrame:
    """Full per-symbol feature table: logs, leads, labels, lagged labels, returns,
    volume diffs and rolling statistics; nulls and NaN filled with 0 when ``fill``."""
    df = add_logs(study_bars.select("symbol", "bar_date", "open", "high", "low", "adj_close", "volume"))
    df = df.withColumns({**lead_columns(), **lagged_diff_columns(mode=lag_mode)})
    df = df.withColumns(forward_diff_columns())
    df = add_backward(df, rolling=rolling)
    cols = (
        ["symbol", "bar_date", "Log_Adj_Close"]
        + list(config.LEAD_COLS)
        + list(config.LABEL_COLS)
        + list(config.LAG_LABEL_COLS)
        + ["log_open", "log_high", "log_low", "log_volume"]
        + list(config.RETURN_COLS)
        + list(config.VOLUME_DIFF_COLS)
        + list(config.ROLLING_FEATURE_COLS)
        + ["daily_mean"]
    )
    df = df.select(*cols)
    return df.na.fill(0.0) if fill else df


def backward_features(study_bars: DataFrame, rolling: str = "grouped") -> DataFrame:
    """Features that read only the current and earlier rows, filled with 0."""
    df = add_logs(study_bars.select("symbol", "bar_date", "open", "high", "low", "adj_close", "volume"))
    df = add_backward(df, rolling=rolling)
    return df.select("symbol", "bar_date", *config.BACKWARD_COLS).na.fill(0.0)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB). The CTE chain starts from ``study_bars`` (see operators.bars).


def _ln(c: str) -> str:
    return f"CASE WHEN {c} > 0 AND NOT isnan({c}) THEN ln({c}) END"


def _fill(expr: str) -> str:
    return f"coalesce(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END, 0)"


def _series_sql(source: str, key: str, suffix: str, name: str, with_labels: bool, lag_mode: str = "previous_label") -> str:
    """CTEs ``{name}_l0`` … ``{name}`` computing one series table in DuckDB."""
    s = suffix
    w = f"(PARTITION BY {key} ORDER BY bar_date)"

    def frame(k: int) -> str:
        return f"(PARTITION BY {key} ORDER BY bar_date ROWS BETWEEN {k} PRECEDING AND CURRENT ROW)"

    x = f"Log_Adj_Close{s}"
    l0 = (
        f"{name}_l0 AS (SELECT {key}, bar_date, {_ln('adj_close')} AS {x}, {_ln('open')} AS log_open{s}, "
        f"{_ln('high')} AS log_high{s}, {_ln('low')} AS log_low{s}, {_ln('volume')} AS log_volume{s} FROM {source})"
    )
    l1 = []
    if with_labels:
        l1 += [f"lead({x}, {n}) OVER {w} AS {config.lead_col(h)}" for h, n in config.HORIZONS.items()]
        if lag_mode == "previous_label":
            l1 += [
                f"lead({x}, {n - 1}) OVER {w} - lag({x}, 1) OVER {w} AS {config.lag_label_col(h)}"
                for h, n in config.HORIZONS.items()
            ]
        else:
            l1 += [f"{x} - lag({x}, {n}) OVER {w} AS {config.lag_label_col(h)}" for h, n in config.HORIZONS.items()]
    l1 += [
        f"-({x} - lag({x}, {a}) OVER {w}) / nullif(lag({x}, {b}) OVER {w}, 0) AS {nm}{s}"
        for nm, a, b in config.RETURN_SPECS
    ]
    l1 += [f"log_volume{s} - lag(log_volume{s}, {k}) OVER {w} AS {nm}{s}" for nm, k in config.VOLUME_DIFF_SPECS]
    l1_sql = f"{name}_l1 AS (SELECT *, {', '.join(l1)} FROM {name}_l0)"
    l2 = []
    if with_labels:
        l2 += [f"{config.lead_col(h)} - {x} AS {config.label_col(h)}" for h in config.HORIZONS]
    for p, k in config.FRAMES:
        l2 += [
            f"avg(log_return{s}) OVER {frame(k)} AS {p}_mean{s}",
            f"stddev_samp(log_return{s}) OVER {frame(k)} AS {p}_std{s}",
            f"avg(log_volume{s}) OVER {frame(k)} AS {p}_volume_mean{s}",
            f"stddev_samp(log_volume{s}) OVER {frame(k)} AS {p}_volume_std{s}",
        ]
    l2 += [f"avg(log_return{s}) OVER {frame(config.DAILY_MEAN_FRAME)} AS daily_mean{s}"]
    l2_sql = f"{name}_l2 AS (SELECT *, {', '.join(l2)} FROM {name}_l1)"
    return ",\n".join([l0, l1_sql, l2_sql])


def _asset_cols() -> list[str]:
    return (
        ["Log_Adj_Close"]
        + list(config.LEAD_COLS)
        + list(config.LABEL_COLS)
        + list(config.LAG_LABEL_COLS)
        + ["log_open", "log_high", "log_low", "log_volume"]
        + list(config.RETURN_COLS)
        + list(config.VOLUME_DIFF_COLS)
        + list(config.ROLLING_FEATURE_COLS)
        + ["daily_mean"]
    )


def asset_features_sql(source: str = "study_bars", name: str = "asset", lag_mode: str = "previous_label") -> str:
    """CTE text defining ``{name}_raw`` (unfilled) and ``{name}_features`` (filled)."""
    chain = _series_sql(source, "symbol", "", name, with_labels=True, lag_mode=lag_mode)
    raw = f"{name}_raw AS (SELECT symbol, bar_date, {', '.join(_asset_cols())} FROM {name}_l2)"
    filled = f"{name}_features AS (SELECT symbol, bar_date, {', '.join(_fill(c) + ' AS ' + c for c in _asset_cols())} FROM {name}_raw)"
    return ",\n".join([chain, raw, filled])


def index_features_sql(source: str = "study_index", name: str = "idx") -> str:
    """CTE text defining ``{name}_features`` for the index table (suffix ``_sp``)."""
    chain = _series_sql(source, "index_code", config.INDEX_SUFFIX, name, with_labels=False)
    cols = config.INDEX_TABLE_COLS
    filled = f"{name}_features AS (SELECT index_code, bar_date, {', '.join(_fill(c) + ' AS ' + c for c in cols)} FROM {name}_l2)"
    return ",\n".join([chain, filled])


def _select_sql(cols: tuple[str, ...] | list[str], source: str = "asset_raw") -> str:
    return f"SELECT symbol, bar_date, {', '.join(cols)} FROM {source}"


def _feature_query(cols, lag_mode: str = "previous_label") -> str:
    from barcast.operators.bars import STUDY_BARS_SQL

    return "WITH " + STUDY_BARS_SQL + ",\n" + asset_features_sql(lag_mode=lag_mode) + "\n" + _select_sql(cols)


LOG_PRICES_SQL = _feature_query(config.LOG_COLS)
LEAD_TARGETS_SQL = _feature_query(("Log_Adj_Close",) + config.LEAD_COLS)
FORWARD_DIFFS_SQL = _feature_query(config.LABEL_COLS)
LAGGED_DIFFS_SQL = _feature_query(config.LAG_LABEL_COLS)
LAGGED_DIFFS_SAFE_SQL = _feature_query(config.LAG_LABEL_COLS, lag_mode="safe")
SCALED_RETURNS_SQL = _feature_query(config.RETURN_COLS)
VOLUME_DIFFS_SQL = _feature_query(config.VOLUME_DIFF_COLS)
ROLLING_RETURN_STATS_SQL = _feature_query(config.RETURN_STAT_COLS)
ROLLING_VOLUME_STATS_SQL = _feature_query(config.VOLUME_STAT_COLS)
ROLLING_STATS_SQL = _feature_query(config.RETURN_STAT_COLS + config.VOLUME_STAT_COLS)
