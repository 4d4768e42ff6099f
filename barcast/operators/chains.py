"""Price series that go on after a merger, with the bars of the successor.

Each merger links a symbol to its successor with a factor between their prices. Symbols of
a chain find its end by doubling: in every round a link is joined to the one that follows
it, so a chain of a thousand mergers takes ten rounds. Only links take part in this, at
most one per delisted symbol; the bars are joined once, at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions import finite_positive
from barcast.functions.joins import sized_broadcast
from barcast.operators.bars import BAR_LINES_SQL


def _usable(column: str) -> Column:
    return finite_positive(column) & (F.col(column) < math.inf)


def merger_links(clean_bars: DataFrame, delistings: DataFrame) -> DataFrame:
    """``symbol``, ``successor`` and the ``factor`` that turns the symbol's prices into the successor's.

    Linked are symbols whose bars all lie before those of the successor; of several with the
    same successor, the one with the latest bar.
    """
    priced = F.when(_usable("close") & _usable("adj_close"), F.col("bar_date"))
    # Single values, unlike a struct, can be updated in place, so that the bars aren't sorted first.
    spans = clean_bars.groupBy("symbol").agg(
        F.min("bar_date").alias("first"),
        F.max("bar_date").alias("last"),
        F.min_by("close", priced).alias("close"),
        F.min_by("adj_close", priced).alias("adj_close"),
    )
    mergers = delistings.where(_usable("share_ratio")).select("symbol", "successor", "share_ratio")
    before = spans.select("symbol", "last")
    after = spans.select(F.col("symbol").alias("successor"), "first", "close", "adj_close")
    found = mergers.join(before, "symbol").join(after, "successor").where("last < first AND close IS NOT NULL")
    place = F.row_number().over(Window.partitionBy("successor").orderBy(F.desc("last"), "symbol"))
    factor = F.col("adj_close") / (F.col("close") * F.col("share_ratio"))
    return found.withColumn("place", place).where("place = 1").select("symbol", "successor", factor.alias("factor"))


def chain_ends(links: DataFrame) -> DataFrame:
    """The last symbol of each linked symbol's chain as ``successor``, and the product of the factors up to it.

    Links lead forward in time, so there is no circle.
    """
    links = links.checkpoint()
    while True:
        further = links.select(F.col("symbol").alias("successor"), F.col("successor").alias("next"), F.col("factor").alias("more"))
        joined = links.join(further, "successor", "left").select(
            "symbol",
            F.coalesce("next", "successor").alias("successor"),
            (F.col("factor") * F.coalesce("more", F.lit(1.0))).alias("factor"),
            F.col("next").isNotNull().alias("moved"),
        )
        joined = joined.checkpoint()
        links = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return links


def chained_series(clean_bars: DataFrame, delistings: DataFrame) -> DataFrame:
    """Every clean bar with the series that it belongs to and its price on the scale of that series.

    There are few linked symbols, so the bars stay where they are.
    """
    ends = chain_ends(merger_links(clean_bars, delistings))
    return clean_bars.join(sized_broadcast(ends), "symbol", "left").select(
        F.coalesce("successor", "symbol").alias("series"),
        "bar_date",
        "symbol",
        "adj_close",
        (F.col("adj_close") * F.coalesce("factor", F.lit(1.0))).alias("series_close"),
    )


# Reference SQL (DuckDB).
CHAINED_SERIES_SQL = f"""WITH RECURSIVE {BAR_LINES_SQL},
spans AS (
  SELECT symbol, min(bar_date) AS first_date, max(bar_date) AS last_date,
         arg_min(adj_close / close, bar_date) FILTER (WHERE close > 0 AND isfinite(close) AND isfinite(adj_close)) AS scale
  FROM clean_bars GROUP BY symbol
),
links AS (
  SELECT d.symbol, d.successor, s.scale / d.share_ratio AS factor
  FROM delistings d JOIN spans b ON b.symbol = d.symbol JOIN spans s ON s.symbol = d.successor
  WHERE d.share_ratio > 0 AND isfinite(d.share_ratio) AND b.last_date < s.first_date AND s.scale IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.successor ORDER BY b.last_date DESC, d.symbol) = 1
),
walk AS (
  SELECT symbol, symbol AS series, CAST(1 AS DOUBLE) AS factor, 0 AS steps FROM spans
  UNION ALL
  SELECT w.symbol, l.successor, w.factor * l.factor, w.steps + 1 FROM walk w JOIN links l ON l.symbol = w.series
),
ends AS (SELECT symbol, arg_max(series, steps) AS series, arg_max(factor, steps) AS factor FROM walk GROUP BY symbol)
SELECT e.series, b.bar_date, b.symbol, b.adj_close, b.adj_close * e.factor AS series_close
FROM clean_bars b JOIN ends e ON e.symbol = b.symbol"""
