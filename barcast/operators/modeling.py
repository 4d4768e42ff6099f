"""From joined features to the modelling view, time splits and per-horizon learning sets.

The internal *modelling table* carries, besides the published modelling view, the
look-ahead-free lagged labels (for the persistence forecast and leak-free models) and
a flag telling whether the quarterly lead existed before filling. Carrying them along
the one window pipeline avoids re-joining per-symbol tables later: every step below
is a projection, a per-symbol window or an explode, none of which shuffles again
once the data is partitioned by symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast import config
from barcast.functions.joins import sized_broadcast
from barcast.operators import features as feat
from barcast.operators import market

SAFE_PREFIX = "safe_"
# The day on which each modelled label was known.
OUTCOME_COLS = tuple(config.outcome_col(h) for h in config.MODEL_HORIZONS)
VIEW_COLS = ("symbol", "bar_date", "features") + config.LABEL_COLS + config.LEAD_COLS


def asset_features_ext(study_bars: DataFrame, rolling: str = "grouped") -> DataFrame:
    """Asset features (lagged labels taken from the previous row) plus safe lagged labels, the
    quarterly-label flag, filled with 0, and the dates of the outcomes."""
    df = feat.add_logs(study_bars).select("symbol", "bar_date", *config.LOG_COLS)
    safe = {SAFE_PREFIX + k: v for k, v in feat.lagged_diff_columns(mode="safe").items()}
    series = feat.series_window()
    dates = {config.outcome_col(h): F.lead("bar_date", config.HORIZONS[h]).over(series) for h in config.MODEL_HORIZONS}
    df = df.withColumns({**feat.lead_columns(), **feat.lagged_diff_columns(mode="previous_label"), **safe, **dates})
    df = df.withColumns(feat.forward_diff_columns())
    df = df.withColumn("has_quarterly", F.col(config.lead_col("quarterly")).isNotNull())
    return feat.add_backward(df, rolling=rolling).na.fill(0.0)


def market_features(
    study_bars: DataFrame, clean_index: DataFrame, rolling: str = "grouped", code: str = config.BROAD_INDEX
) -> DataFrame:
    """Symbol features joined with the broad index's features on the trading day."""
    asset = asset_features_ext(study_bars, rolling=rolling)
    idx = market.index_features(market.broad_index(clean_index, code), rolling=rolling)
    return market.join_market(asset, idx, code)


def _features_array():
    return F.array(*[F.col(c) for c in config.FEATURE_COLS])


def modeling_table(joined: DataFrame) -> DataFrame:
    """Modelling view plus the log price, the safe lags, ``has_quarterly`` and the dates of the outcomes."""
    safe_cols = [SAFE_PREFIX + c for c in config.LAG_LABEL_COLS]
    return joined.select(
        "symbol",
        "bar_date",
        _features_array().alias("features"),
        *config.LABEL_COLS,
        *config.LEAD_COLS,
        "Log_Adj_Close",
        *safe_cols,
        "has_quarterly",
        *OUTCOME_COLS,
    )


def safe_features(table: DataFrame) -> Column:
    """The feature array with the six lagged labels replaced by their look-ahead-free
    values (the change ending at the row), built from a modelling table."""
    first = config.FEATURE_COLS.index(config.LAG_LABEL_COLS[0]) + 1
    n = len(config.LAG_LABEL_COLS)
    safe = F.array(*[F.col(SAFE_PREFIX + c) for c in config.LAG_LABEL_COLS])
    return F.concat(
        F.slice("features", 1, first - 1), safe, F.slice("features", first + n, len(config.FEATURE_COLS) - first - n + 1)
    )


def _changes(table: DataFrame) -> dict[str, Column]:
    """The labels of ``table`` whose later log price it has too, as computed from that."""
    pairs = {config.label_col(h): config.lead_col(h) for h in config.HORIZONS}
    known = {label: lead for label, lead in pairs.items() if {label, lead, "Log_Adj_Close"} <= set(table.columns)}
    return {label: F.col(lead) - F.col("Log_Adj_Close") for label, lead in known.items()}


def packed(table: DataFrame) -> DataFrame:
    """``table`` as it is stored: feature arrays without the market's values, which have a column of their own.

    All symbols share the market's values of a day, so that a file of one year holds few
    different ones and keeps each once. Labels, which are never null, are left out where they
    follow from the log prices beside them.
    """
    own = len(config.ASSET_FEATURE_COLS)
    market_part = F.slice("features", own + 1, len(config.INDEX_FEATURE_COLS))
    labels = {label: F.when(F.col(label) != change, F.col(label)) for label, change in _changes(table).items()}
    return table.withColumns({"market": market_part, "features": F.slice("features", 1, own), **labels})


def unpacked(stored: DataFrame) -> DataFrame:
    """The table that :func:`packed` was given."""
    labels = {label: F.coalesce(label, change) for label, change in _changes(stored).items()}
    return stored.withColumns({"features": F.concat("features", "market"), **labels}).drop("market")


def modeling_view(table: DataFrame) -> DataFrame:
    return table.select(*VIEW_COLS)


def assemble_features(table: DataFrame) -> DataFrame:
    return table.select("symbol", "bar_date", "features")


def preview(view: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest (symbol, bar_date): a bounded top-k, not a scan cap."""
    return view.orderBy("symbol", "bar_date").limit(n)


def labelled_rows(table: DataFrame, mode: str = "nonzero") -> DataFrame:
    """Rows with a quarterly label: ``nonzero`` drops zero differences (after filling),
    ``notnull`` keeps every row whose quarterly lead existed."""
    if mode == "nonzero":
        return table.where(F.col(config.label_col("quarterly")) != 0)
    if mode == "notnull":
        return table.where(F.col("has_quarterly"))
    raise ValueError(f"unknown label mode {mode!r}")


def chronological_split(labelled: DataFrame) -> DataFrame:
    """Add ``rank`` (per-symbol percent rank by date) and ``split`` (train/valid/test)."""
    rank = F.percent_rank().over(Window.partitionBy("symbol").orderBy("bar_date"))
    split = (
        F.when(F.col("rank") < config.TRAIN_END_RANK, "train")
        .when(F.col("rank") < config.VALID_END_RANK, "valid")
        .otherwise("test")
    )
    return labelled.withColumn("rank", rank.cast("double")).withColumn("split", split)


def split_borders(labelled: DataFrame) -> DataFrame:
    """Each symbol's first days after its train and after its valid rows, null where none follow."""
    ranked = chronological_split(labelled.select("symbol", "bar_date"))
    return ranked.groupBy("symbol").agg(
        F.min(F.when(F.col("split") != "train", F.col("bar_date"))).alias("train_end"),
        F.min(F.when(F.col("split") == "test", F.col("bar_date"))).alias("valid_end"),
    )


def with_split(labelled: DataFrame, borders: DataFrame | None = None) -> DataFrame:
    """Add the ``split`` of :func:`chronological_split` without moving the wide rows.

    Only their keys are ranked. The :func:`split_borders` of each symbol, which may have been
    stored, tell the split of all its rows.
    """
    borders = split_borders(labelled) if borders is None else borders
    borders = borders.toDF("__symbol", "__train_end", "__valid_end")
    split = (
        F.when(F.col("__train_end").isNull() | (F.col("bar_date") < F.col("__train_end")), "train")
        .when(F.col("__valid_end").isNull() | (F.col("bar_date") < F.col("__valid_end")), "valid")
        .otherwise("test")
    )
    rows = labelled.join(sized_broadcast(borders), F.col("symbol").eqNullSafe(F.col("__symbol")))
    return rows.withColumn("split", split).drop("__symbol", "__train_end", "__valid_end")


def embargo_split(split: DataFrame, rows: int = config.EMBARGO_ROWS) -> DataFrame:
    """Drop the last ``rows`` train rows and the last ``rows`` valid rows per symbol."""
    back = F.row_number().over(Window.partitionBy("symbol", "split").orderBy(F.desc("bar_date")))
    return (
        split.withColumn("__back", back)
        .where((F.col("split") == "test") | (F.col("__back") > rows))
        .drop("__back")
    )


def label_views(split: DataFrame, horizons: tuple[str, ...] = config.MODEL_HORIZONS, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per split row and horizon with ``label = dif_<horizon>``.

    ``extra`` names columns of the modelling table to carry along; the per-horizon
    safe lag is exposed as ``persist_change`` (the persistence forecast).
    """
    entries = [
        F.struct(
            F.lit(h).alias("horizon"),
            F.col(config.label_col(h)).alias("label"),
            F.col(SAFE_PREFIX + config.lag_label_col(h)).alias("persist_change"),
        )
        for h in horizons
    ]
    return split.select(
        "symbol", "bar_date", "split", "features", *extra, F.explode(F.array(*entries)).alias("e")
    ).select(
        "symbol",
        "bar_date",
        F.col("e.horizon").alias("horizon"),
        "split",
        "features",
        F.col("e.label").alias("label"),
        F.col("e.persist_change").alias("persist_change"),
        *extra,
    )


def label_view(split: DataFrame, horizon: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The rows of one horizon of :func:`label_views`, without copying them for the others.

    Of a union of these views, a filter on ``horizon`` leaves only the scans that it needs.
    """
    return split.select(
        "symbol",
        "bar_date",
        F.lit(horizon).alias("horizon"),
        "split",
        "features",
        F.col(config.label_col(horizon)).alias("label"),
        F.col(SAFE_PREFIX + config.lag_label_col(horizon)).alias("persist_change"),
        *extra,
    )


def approx_split_borders(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Panel-wide border dates as approximate date quantiles (rank error <= 1/accuracy)."""
    q = F.percentile_approx(F.unix_date("bar_date"), [config.TRAIN_END_RANK, config.VALID_END_RANK], accuracy)
    return labelled.agg(q.alias("q")).select(
        F.date_from_unix_date(F.col("q")[0]).alias("train_end"),
        F.date_from_unix_date(F.col("q")[1]).alias("valid_end"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the modelling view, the split and the learning sets.


def _modeling_ctes() -> str:
    from barcast.operators.bars import STUDY_BARS_SQL

    feats = ", ".join(config.FEATURE_COLS)
    return (
        "WITH "
        + STUDY_BARS_SQL
        + ",\n"
        + market.INDEX_BARS_SQL
        + ",\n"
        + feat.asset_features_sql()
        + ",\n"
        + feat.asset_features_sql(lag_mode="safe", name="safe")
        + ",\n"
        + feat.index_features_sql()
        + f""",
joined AS (
  SELECT a.*, i.* EXCLUDE (index_code, bar_date), s.dif_daily_lag AS safe_daily, s.dif_weekly_lag AS safe_weekly,
         s.dif_biweekly_lag AS safe_biweekly, s.dif_monthly_lag AS safe_monthly, s.dif_quarterly_lag AS safe_quarterly,
         r.pred_quarterly IS NOT NULL AS has_quarterly
  FROM asset_features a
  JOIN idx_features i ON i.bar_date = a.bar_date AND i.index_code = '^QCMP'
  JOIN safe_features s ON s.symbol = a.symbol AND s.bar_date = a.bar_date
  JOIN asset_raw r ON r.symbol = a.symbol AND r.bar_date = a.bar_date
),
modeling_view AS (
  SELECT symbol, bar_date, [{feats}] AS features,
         {', '.join(config.LABEL_COLS)}, {', '.join(config.LEAD_COLS)},
         Log_Adj_Close, safe_daily, safe_weekly, safe_biweekly, safe_monthly, safe_quarterly, has_quarterly
  FROM joined
),
labelled AS (SELECT * FROM modeling_view WHERE dif_quarterly <> 0),
labelled_notnull AS (SELECT * FROM modeling_view WHERE has_quarterly),
ranked AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY symbol) = 1 THEN 0.0
                 ELSE percent_rank() OVER (PARTITION BY symbol ORDER BY bar_date) END AS rank
  FROM labelled
),
split_rows AS (
  SELECT *, CASE WHEN rank < 0.56 THEN 'train' WHEN rank < 0.7 THEN 'valid' ELSE 'test' END AS split FROM ranked
),
label_rows AS (
  {' UNION ALL '.join(f"SELECT symbol, bar_date, '{h}' AS horizon, split, features, dif_{h} AS label, safe_{h} AS persist_change, pred_daily, Log_Adj_Close FROM split_rows" for h in config.MODEL_HORIZONS)}
)"""
    )


MODELING_CTES_SQL = _modeling_ctes()

_VIEW_SELECT = f"SELECT symbol, bar_date, features, {', '.join(config.LABEL_COLS)}, {', '.join(config.LEAD_COLS)} FROM modeling_view"

MODELING_VIEW_SQL = MODELING_CTES_SQL + "\n" + _VIEW_SELECT
ASSEMBLE_FEATURES_SQL = MODELING_CTES_SQL + "\nSELECT symbol, bar_date, features FROM modeling_view"
FEATURE_PREVIEW_SQL = MODELING_CTES_SQL + "\n" + _VIEW_SELECT + "\nORDER BY symbol, bar_date LIMIT 20"
_LABELLED_COLS = "symbol, bar_date, dif_daily, dif_weekly, dif_biweekly, dif_monthly, dif_quarterly"
LABELLED_ROWS_SQL = MODELING_CTES_SQL + f"\nSELECT {_LABELLED_COLS} FROM labelled"
LABELLED_ROWS_NOTNULL_SQL = MODELING_CTES_SQL + f"\nSELECT {_LABELLED_COLS} FROM labelled_notnull"
CHRONOLOGICAL_SPLIT_SQL = MODELING_CTES_SQL + "\nSELECT symbol, bar_date, rank, split FROM split_rows"
EMBARGO_SPLIT_SQL = (
    MODELING_CTES_SQL
    + """
SELECT symbol, bar_date, rank, split FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, split ORDER BY bar_date DESC) AS back FROM split_rows)
WHERE split = 'test' OR back > 84"""
)
LABEL_VIEWS_SQL = MODELING_CTES_SQL + "\nSELECT symbol, bar_date, horizon, split, features, label FROM label_rows"
