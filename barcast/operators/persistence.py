"""Persistence forecasts from each symbol's newest clean bars.

The forecast of the log price h rows after the newest bar d is
``x[d] + (x[d] - x[d-h])``; it needs only the newest ``max(h) + 1`` bars of a symbol.
That makes the per-symbol state small and mergeable: the newest bars of a union of
deliveries are the newest bars of the per-delivery newest bars, which lets a stream
keep a bounded state per symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast import config

NEEDED_BARS = max(config.HORIZONS[h] for h in config.MODEL_HORIZONS) + 1


def newest_bars(bars: DataFrame, keep: int = NEEDED_BARS) -> DataFrame:
    """The ``keep`` newest bars of every symbol (per-symbol top-k by date)."""
    rn = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("bar_date")))
    return bars.withColumn("__rn", rn).where(F.col("__rn") <= keep).drop("__rn")


def latest_persistence(bars: DataFrame) -> DataFrame:
    """Per symbol and modelled horizon: newest bar date, its log price and the
    persistence forecast of the log price h rows later (null with h or fewer bars)."""
    w = Window.partitionBy("symbol").orderBy(F.desc("bar_date"))
    top = newest_bars(bars.select("symbol", "bar_date", "adj_close")).withColumn(
        "x", F.log("adj_close")
    ).withColumn("pos", F.row_number().over(w) - 1)
    per_symbol = top.groupBy("symbol").agg(
        F.max("bar_date").alias("bar_date"),
        F.max(F.when(F.col("pos") == 0, F.col("x"))).alias("x_d"),
        *[F.max(F.when(F.col("pos") == n, F.col("x"))).alias(f"x_{h}") for h, n in config.HORIZONS.items() if h in config.MODEL_HORIZONS],
    )
    entries = [
        F.struct(
            F.lit(h).alias("horizon"),
            (F.col("x_d") + (F.col("x_d") - F.col(f"x_{h}"))).alias("forecast_log_price"),
        )
        for h in config.MODEL_HORIZONS
    ]
    return per_symbol.select("symbol", "bar_date", "x_d", F.explode(F.array(*entries)).alias("e")).select(
        "symbol",
        "bar_date",
        F.col("e.horizon").alias("horizon"),
        F.col("x_d").alias("log_adj_close"),
        F.col("e.forecast_log_price").alias("forecast_log_price"),
    )


def _sql() -> str:
    from barcast.operators.bars import BAR_LINES_SQL

    parts = " UNION ALL ".join(
        f"SELECT symbol, bar_date, '{h}' AS horizon, x AS log_adj_close, x + (x - x_{h}) AS forecast_log_price FROM lagged WHERE pos = 0"
        for h in config.MODEL_HORIZONS
    )
    lags = ", ".join(f"lead(x, {config.HORIZONS[h]}) OVER w AS x_{h}" for h in config.MODEL_HORIZONS)
    return (
        "WITH "
        + BAR_LINES_SQL
        + f""",
lagged AS (
  SELECT symbol, bar_date, ln(adj_close) AS x, row_number() OVER w - 1 AS pos, {lags}
  FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date DESC)
)
{parts}"""
    )


STREAM_PERSISTENCE_FORECAST_SQL = _sql()
