"""Market index bars: cleaning, duplicate report, index features and the market join.

The index table is small and does not grow with the number of symbols: it holds at
most one row per index and trading day. After selecting the broad index and the study
years, the joined side has at most one row per calendar day of an eleven-year span
(fewer than 4,100 rows), which is the size bound that makes the broadcast join safe at
any volume of symbol bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast import config
from barcast.functions.joins import sized_broadcast
from barcast.operators import features as feat

INDEX_BAR_COLS = ("index_code", "bar_date", "open", "high", "low", "close", "adj_close", "volume")


def clean_index_bars(raw: DataFrame) -> DataFrame:
    """One row per (index_code, trade_date); re-sent copies count once."""
    return raw.dropDuplicates(["index_code", "trade_date"]).select(
        "index_code", F.col("trade_date").alias("bar_date"), *INDEX_BAR_COLS[2:]
    )


def index_duplicates(raw: DataFrame) -> DataFrame:
    """Index trading days delivered more than once, with the number of copies."""
    return (
        raw.groupBy("index_code", "trade_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("index_code", F.col("trade_date").alias("bar_date"), "copies")
    )


def index_features(
    index_bars: DataFrame,
    first_year: int = config.STUDY_FIRST_YEAR,
    last_year: int = config.STUDY_LAST_YEAR,
    rolling: str = "exact",
) -> DataFrame:
    """Backward features of every index over the study years, suffixed ``_sp``, filled."""
    lo, hi = config.study_bounds(first_year, last_year)
    rows = index_bars.where((F.col("bar_date") >= F.lit(lo)) & (F.col("bar_date") < F.lit(hi)))
    df = feat.add_logs(rows.select("index_code", "bar_date", "open", "high", "low", "adj_close", "volume"))
    df = feat.add_backward(df, key="index_code", rolling=rolling)
    base = ("Log_Adj_Close", "log_open", "log_high", "log_low", "log_volume") + tuple(
        c for c in config.BACKWARD_COLS if c not in config.LOG_COLS
    )
    renamed = [F.col(c).alias(c + config.INDEX_SUFFIX) for c in base]
    out = df.select("index_code", "bar_date", *renamed)
    return out.select("index_code", "bar_date", *config.INDEX_TABLE_COLS).na.fill(0.0)


def broad_index(index_bars: DataFrame, code: str = config.BROAD_INDEX) -> DataFrame:
    return index_bars.where(F.col("index_code") == code)


def join_market(asset: DataFrame, index_feats: DataFrame, code: str = config.BROAD_INDEX) -> DataFrame:
    """Inner join of symbol features with the broad index's features on the trading day.

    Days on which the index has no bar disappear, as do index-only days. The index side
    is bounded by one row per day of the study span, so it is broadcast once its size
    is checked.
    """
    market = index_feats.where(F.col("index_code") == code).drop("index_code")
    return asset.join(sized_broadcast(market), "bar_date", "inner")


def index_join_coverage(study_bars: DataFrame, index_bars: DataFrame, code: str = config.BROAD_INDEX) -> DataFrame:
    """Per symbol: study bars, and how many of them have no broad-index bar that day."""
    days = broad_index(index_bars, code).select("bar_date").distinct().withColumn("matched", F.lit(1))
    joined = study_bars.select("symbol", "bar_date").join(sized_broadcast(days), "bar_date", "left")
    return joined.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum(F.when(F.col("matched").isNull(), 1).otherwise(0)).cast("bigint").alias("unmatched"),
    )


# Reference SQL (DuckDB) over ``index_bars``.
INDEX_BARS_SQL = """
clean_index AS (
  SELECT DISTINCT index_code, trade_date AS bar_date, open, high, low, close, adj_close, volume FROM index_bars
),
study_index AS (
  SELECT * FROM clean_index WHERE bar_date >= DATE '2008-01-01' AND bar_date < DATE '2019-01-01'
)"""

LOAD_INDEX_BARS_SQL = "WITH " + INDEX_BARS_SQL + "\nSELECT * FROM clean_index"

INDEX_DUPLICATE_REPORT_SQL = """
SELECT index_code, trade_date AS bar_date, CAST(count(*) AS BIGINT) AS copies
FROM index_bars GROUP BY index_code, trade_date HAVING count(*) > 1"""

INDEX_FEATURES_SQL = (
    "WITH "
    + INDEX_BARS_SQL
    + ",\n"
    + feat.index_features_sql()
    + f"\nSELECT index_code, bar_date, {', '.join(config.INDEX_TABLE_COLS)} FROM idx_features"
)


def _coverage_sql() -> str:
    from barcast.operators.bars import STUDY_BARS_SQL

    return (
        "WITH "
        + STUDY_BARS_SQL
        + ",\n"
        + INDEX_BARS_SQL
        + """
SELECT s.symbol, CAST(count(*) AS BIGINT) AS bars,
       CAST(count(*) FILTER (WHERE q.bar_date IS NULL) AS BIGINT) AS unmatched
FROM study_bars s
LEFT JOIN (SELECT DISTINCT bar_date FROM clean_index WHERE index_code = '^QCMP') q ON q.bar_date = s.bar_date
GROUP BY s.symbol"""
    )


INDEX_JOIN_COVERAGE_SQL = _coverage_sql()
