"""Adjusted closes rebuilt from raw closes, splits and dividends.

Bars and actions of a symbol are laid on one time line. One pass forward gives each
dividend the last close before it, one pass back multiplies the factors of all later
actions. Both share a single shuffle by symbol, and no bar is joined to its actions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions import finite_positive, normalise_symbol
from barcast.operators.bars import BAR_LINES_SQL


def _usable(column: str) -> Column:
    return finite_positive(column) & (F.col(column) < math.inf)


def timeline(clean_bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Bars and actions by symbol and ``day``, each action with its ``factor`` or the ``reason`` why it has none.

    An action that is delivered several times counts once.
    """
    days = clean_bars.select("symbol", F.col("bar_date").alias("day"), F.lit(True).alias("is_bar"), "close", "adj_close")
    once = actions.dropDuplicates(["action_id"]).withColumn("symbol", normalise_symbol("symbol"))
    events = once.withColumnRenamed("ex_date", "day").withColumn("is_bar", F.lit(False))
    both = days.unionByName(events, allowMissingColumns=True)
    # Of equal days the action comes first, so that it sees earlier closes only.
    earlier = Window.partitionBy("symbol").orderBy("day", "is_bar").rowsBetween(Window.unboundedPreceding, -1)
    last_close = F.last(F.when(_usable("close"), F.col("close")), ignorenulls=True).over(earlier)
    both = both.withColumn("last_close", last_close)
    factor = F.when((F.col("kind") == "split") & _usable("ratio"), 1 / F.col("ratio")).when(
        (F.col("kind") == "dividend") & _usable("amount") & _usable("last_close"), 1 - F.col("amount") / F.col("last_close")
    )
    both = both.withColumn("factor", factor)
    reason = (
        F.when(~F.col("kind").isin("split", "dividend"), "unknown_kind")
        .when((F.col("kind") == "split") & ~_usable("ratio"), "bad_ratio")
        .when((F.col("kind") == "dividend") & ~_usable("amount"), "bad_amount")
        .when((F.col("kind") == "dividend") & F.col("last_close").isNull(), "no_earlier_close")
        .when(~_usable("factor"), "dividend_above_price")
    )
    return both.withColumn("reason", F.when(~F.col("is_bar"), reason))


def set_aside(line: DataFrame) -> DataFrame:
    """Actions of a :func:`timeline` that change no price, with the reason."""
    return line.where("reason IS NOT NULL").select(
        "action_id", "symbol", "kind", F.col("day").alias("ex_date"), "ratio", "amount", "reason"
    )


def adjusted_history(line: DataFrame) -> DataFrame:
    """Every bar of a :func:`timeline` with its rebuilt and its delivered adjusted close."""
    usable = F.when(~F.col("is_bar") & F.col("reason").isNull(), F.log("factor"))
    # Backwards, bars come before the actions of their own day, which leave them unchanged.
    later = (
        Window.partitionBy("symbol").orderBy(F.desc("day"), F.desc("is_bar")).rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = line.withColumn("factor", F.exp(F.coalesce(F.sum(usable).over(later), F.lit(0.0)))).where("is_bar")
    rows = rows.withColumn("adjusted_close", F.when(_usable("close"), F.col("close") * F.col("factor")))
    return rows.select(
        "symbol",
        F.col("day").alias("bar_date"),
        "close",
        "factor",
        "adjusted_close",
        "adj_close",
        (F.col("adj_close") / F.col("adjusted_close")).alias("delivered_ratio"),
    )


# Reference SQL (DuckDB).
ADJUSTED_HISTORY_SQL = f"""WITH {BAR_LINES_SQL},
actions AS (
  SELECT DISTINCT ON (action_id) action_id, kind, ex_date, ratio, amount,
         upper(regexp_replace(symbol, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) AS symbol
  FROM corporate_actions
),
factors AS (
  SELECT a.symbol, a.ex_date,
         CASE WHEN kind = 'split' AND ratio > 0 AND isfinite(ratio) THEN 1 / ratio
              WHEN kind = 'dividend' AND amount > 0 AND isfinite(amount) THEN 1 - amount / (
                SELECT arg_max(close, bar_date) FROM clean_bars b
                WHERE b.symbol = a.symbol AND b.bar_date < a.ex_date AND close > 0 AND isfinite(close))
         END AS factor
  FROM actions a
),
later AS (
  SELECT b.symbol, b.bar_date, product(f.factor) AS factor
  FROM clean_bars b JOIN factors f ON f.symbol = b.symbol AND f.ex_date > b.bar_date AND f.factor > 0
  GROUP BY b.symbol, b.bar_date
),
rebuilt AS (
  SELECT b.symbol, b.bar_date, b.close, coalesce(l.factor, 1) AS factor, b.adj_close,
         CASE WHEN b.close > 0 AND isfinite(b.close) THEN b.close * coalesce(l.factor, 1) END AS adjusted_close
  FROM clean_bars b LEFT JOIN later l ON l.symbol = b.symbol AND l.bar_date = b.bar_date
)
SELECT symbol, bar_date, close, factor, adjusted_close, adj_close, adj_close / adjusted_close AS delivered_ratio
FROM rebuilt"""
