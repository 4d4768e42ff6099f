"""Risk figures of study bars: expected volatility, drawdowns and the tie to a market index.

All windows share the partitioning by symbol. Index levels are carried forward over the
days without an index bar, which turns "the newest level up to that day" into a join on
equal dates with one small calendar per index.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast import config
from barcast.functions import finite_positive, normalise_symbol
from barcast.functions.joins import sized_broadcast
from barcast.operators.bars import STUDY_BARS_SQL
from barcast.operators.market import INDEX_BARS_SQL

DECAY = 0.94
# Powers of the decay stay within double precision for twice as many bars, some 90 years of them.
MIDDLE_BAR = 11_000


def _in_order() -> Window:
    return Window.partitionBy("symbol").orderBy("bar_date")


def with_changes(study_bars: DataFrame, column: str = "adj_close", into: str = "r") -> DataFrame:
    """``into``: the change of the log of ``column`` since the symbol's previous bar; null without one."""
    log = F.log(column)
    return study_bars.withColumn(into, log - F.lag(log).over(_in_order()))


def volatility_forecast(study_bars: DataFrame, decay: float = DECAY) -> DataFrame:
    """Volatility expected for the next bar, from all changes so far; recent ones weigh most.

    The variance starts as the first squared change and moves by ``1 - decay`` towards each new
    one. As a sum over earlier bars, with weights that are powers of ``decay``, it needs one
    running total per symbol instead of a loop.
    """
    steps = with_changes(study_bars).withColumn("n", F.row_number().over(_in_order()) - 2 - MIDDLE_BAR)
    first = F.col("n") == -MIDDLE_BAR
    share = F.when(first, 1.0).otherwise(1 - decay)
    so_far = _in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weighted = F.sum(share * F.col("r") * F.col("r") * F.pow(F.lit(decay), -F.col("n"))).over(so_far)
    return steps.select(
        "symbol",
        "bar_date",
        F.sqrt(weighted * F.pow(F.lit(decay), F.col("n"))).alias("volatility"),
        F.lead("r").over(_in_order()).alias("next_change"),
        "r",
    ).where("r IS NOT NULL").drop("r")


def levels_by_day(index_bars: DataFrame) -> DataFrame:
    """Level of each index on every day up to the end of the study: that of its newest usable bar."""
    _, end = config.study_bounds(config.STUDY_FIRST_YEAR, config.STUDY_LAST_YEAR)
    last_day = F.lit(end - timedelta(days=1))
    usable = index_bars.where(finite_positive("adj_close") & (F.col("adj_close") < math.inf) & (F.col("bar_date") <= last_day))
    following = F.lead("bar_date").over(Window.partitionBy("index_code").orderBy("bar_date"))
    spans = usable.withColumn("until", F.coalesce(F.date_sub(following, 1), last_day))
    days = F.explode(F.sequence("bar_date", "until")).alias("bar_date")
    return spans.select("index_code", days, F.col("adj_close").alias("level"))


def risk_report(study_bars: DataFrame, listings: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Growth, volatility, worst drawdown and beta of each symbol and year.

    The index is the one that the symbol is listed under. Changes run on from one year to the next.
    """
    listed = listings.groupBy(normalise_symbol("symbol").alias("symbol")).agg(
        F.min_by("index_code", F.struct("listed_on", "delisted_on")).alias("index_code")
    )
    rows = study_bars.select("symbol", "bar_date", "adj_close").join(listed, "symbol", "left")
    rows = rows.join(sized_broadcast(levels_by_day(index_bars)), ["index_code", "bar_date"], "left")
    rows = with_changes(with_changes(rows), "level", "m").withColumn("year", F.year("bar_date"))
    highest = F.max("adj_close").over(Window.partitionBy("symbol", "year").orderBy("bar_date"))
    rows = rows.withColumn("drawdown", 1 - F.col("adj_close") / highest)
    paired = F.when(F.col("m").isNotNull(), F.col("r"))
    return rows.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("bars"),
        F.exp(F.sum("r")).alias("growth"),
        F.exp(F.sum("m")).alias("index_growth"),
        F.stddev_samp("r").alias("volatility"),
        F.when(F.min("m") < F.max("m"), F.covar_pop(paired, "m") / F.var_pop("m")).alias("beta"),
        F.max("drawdown").alias("max_drawdown"),
    )


# Reference SQL (DuckDB).
RISK_REPORT_SQL = f"""WITH {STUDY_BARS_SQL}, {INDEX_BARS_SQL},
levels AS (SELECT index_code, bar_date, adj_close AS level FROM clean_index WHERE adj_close > 0 AND isfinite(adj_close)),
listed AS (SELECT s.symbol, s.bar_date, s.adj_close, l.index_code FROM study_bars s LEFT JOIN listings l ON l.symbol = s.symbol),
paired AS (
  SELECT a.*, i.level FROM listed a ASOF LEFT JOIN levels i ON a.index_code = i.index_code AND a.bar_date >= i.bar_date
),
changes AS (
  SELECT *, year(bar_date) AS year,
         ln(adj_close) - lag(ln(adj_close)) OVER (PARTITION BY symbol ORDER BY bar_date) AS r,
         ln(level) - lag(ln(level)) OVER (PARTITION BY symbol ORDER BY bar_date) AS m,
         1 - adj_close / max(adj_close) OVER (PARTITION BY symbol, year(bar_date) ORDER BY bar_date) AS drawdown
  FROM paired
)
SELECT symbol, CAST(year AS INTEGER) AS year, count(*) AS bars, exp(sum(r)) AS growth, exp(sum(m)) AS index_growth,
       stddev_samp(r) AS volatility,
       CASE WHEN count(DISTINCT m) > 1 THEN covar_pop(r, m) / var_pop(m) FILTER (WHERE r IS NOT NULL) END AS beta,
       max(drawdown) AS max_drawdown
FROM changes GROUP BY symbol, year"""
