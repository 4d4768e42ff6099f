"""Data-quality reports on clean bars: coverage, listing consistency, bar rules and gaps.

Per-symbol summaries aggregate map-side before their exchange; joins with listings
are left to the planner (listings grow with the number of symbols, so their size is
only known at run time and adaptive execution picks broadcast or shuffle). The
session calendar is a single index's trading days: it has at most one row per day of
its span, which bounds the broadcasts below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions import finite_positive
from barcast.functions.joins import sized_broadcast
from barcast.operators import market

LISTING_PAD = " \t\r\n\f"


def matched_listings(listings: DataFrame) -> DataFrame:
    """One listing per normalised symbol: the one with the smallest ``listed_on``."""
    sym = F.upper(F.btrim(F.col("symbol"), F.lit(LISTING_PAD)))
    best = F.min_by(F.struct("listed_on", "delisted_on"), F.struct("listed_on", "delisted_on"))
    return (
        listings.withColumn("symbol", sym)
        .groupBy("symbol")
        .agg(best.alias("l"))
        .select("symbol", F.col("l.listed_on").alias("listed_on"), F.col("l.delisted_on").alias("delisted_on"))
    )


def _history(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol").agg(
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
    )


def symbol_coverage(bars: DataFrame, listings: DataFrame) -> DataFrame:
    listed = matched_listings(listings).select("symbol", F.lit(True).alias("listed"))
    return (
        _history(bars)
        .join(listed, "symbol", "left")
        .select("symbol", "first_date", "last_date", "bars", F.coalesce("listed", F.lit(False)).alias("listed"))
    )


def orphan_symbols(bars: DataFrame, listings: DataFrame) -> DataFrame:
    listed = matched_listings(listings).select("symbol")
    return _history(bars).join(listed, "symbol", "left_anti").select("symbol", "bars", "first_date", "last_date")


def outside_listing(bars: DataFrame, listings: DataFrame) -> DataFrame:
    lst = matched_listings(listings)
    before = F.col("bar_date") < F.col("listed_on")
    after = F.col("delisted_on").isNotNull() & (F.col("bar_date") > F.col("delisted_on"))
    return (
        bars.select("symbol", "bar_date")
        .join(lst, "symbol", "inner")
        .where(before | after)
        .select("symbol", "bar_date", "listed_on", "delisted_on")
    )


def _lt(a: str, b: str) -> Column:
    """a < b, false when either side is null or NaN."""
    x, y = F.col(a), F.col(b)
    return F.coalesce(~F.isnan(x) & ~F.isnan(y) & (x < y), F.lit(False))


def ohlc_violations(bars: DataFrame) -> DataFrame:
    """Bars breaking basic rules; every flag is a non-null boolean."""
    v = F.col("volume")
    flags = {
        "bad_price": ~(finite_positive("open") & finite_positive("high") & finite_positive("low") & finite_positive("close")),
        "bad_range": _lt("high", "low"),
        "open_outside": _lt("open", "low") | _lt("high", "open"),
        "close_outside": _lt("close", "low") | _lt("high", "close"),
        "bad_volume": F.coalesce(v.isNull() | F.isnan(v) | (v < 0), F.lit(True)),
    }
    out = bars.select("symbol", "bar_date", *[e.alias(k) for k, e in flags.items()])
    any_flag = F.col("bad_price") | F.col("bad_range") | F.col("open_outside") | F.col("close_outside") | F.col("bad_volume")
    return out.where(any_flag)


def missing_sessions(bars: DataFrame, clean_index: DataFrame, code: str = "^QCMP") -> DataFrame:
    """Per symbol, calendar sessions inside its history without a clean bar.

    Counted as (sessions between first and last bar) minus (bars on sessions). The
    first term comes from a day-by-day running count of sessions over the calendar's
    span, looked up at the symbol's two end dates, so no per-symbol day range is
    materialised. The lookup has one row per day of the calendar's span (a few
    thousand rows for decades of sessions), which bounds its broadcast and its
    single-partition running count.
    """
    cal = market.broad_index(clean_index, code).select("bar_date").distinct()
    span = cal.agg(F.min("bar_date").alias("lo"), F.max("bar_date").alias("hi")).first()
    if span is None or span["lo"] is None:
        return _history(bars).select("symbol", F.lit(0).cast("bigint").alias("missing"))
    lo, hi = F.lit(span["lo"]), F.lit(span["hi"])
    days = cal.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    marked = days.join(sized_broadcast(cal.withColumnRenamed("bar_date", "day").withColumn("is_session", F.lit(1))), "day", "left")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = marked.select(
        "day",
        F.sum(F.coalesce("is_session", F.lit(0))).over(running).alias("upto"),
        F.coalesce("is_session", F.lit(0)).alias("is_session"),
    )
    # Clamp the end dates into the calendar span; outside it no session exists.
    hist = _history(bars).select(
        "symbol",
        F.greatest("first_date", lo).alias("a"),
        F.least("last_date", hi).alias("b"),
        ((F.col("first_date") <= hi) & (F.col("last_date") >= lo)).alias("overlap"),
    )
    ua = upto.select(F.col("day").alias("a"), F.col("upto").alias("upto_a"), F.col("is_session").alias("sess_a"))
    ub = upto.select(F.col("day").alias("b"), F.col("upto").alias("upto_b"))
    in_span = (
        hist.join(sized_broadcast(ua), "a", "left")
        .join(sized_broadcast(ub), "b", "left")
        .select(
            "symbol",
            F.when(F.col("overlap"), F.col("upto_b") - F.col("upto_a") + F.col("sess_a")).otherwise(0).alias("sessions"),
        )
    )
    on_sessions = (
        bars.select("symbol", "bar_date")
        .join(sized_broadcast(cal), "bar_date", "left_semi")
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("covered"))
    )
    return in_span.join(on_sessions, "symbol", "left").select(
        "symbol", (F.col("sessions") - F.coalesce("covered", F.lit(0))).cast("bigint").alias("missing")
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _sql() -> dict[str, str]:
    from barcast.operators.bars import BAR_LINES_SQL

    listing = r""",
matched AS (
  SELECT sym AS symbol, arg_min(listed_on, (listed_on, delisted_on)) AS listed_on,
         arg_min(delisted_on, (listed_on, delisted_on)) AS delisted_on
  FROM (SELECT upper(regexp_replace(symbol, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g')) AS sym, listed_on, delisted_on FROM listings)
  GROUP BY sym
),
hist AS (SELECT symbol, min(bar_date) AS first_date, max(bar_date) AS last_date, CAST(count(*) AS BIGINT) AS bars FROM clean_bars GROUP BY symbol)"""
    base = "WITH " + BAR_LINES_SQL + listing

    def lt(a: str, b: str) -> str:
        return f"coalesce(NOT isnan({a}) AND NOT isnan({b}) AND {a} < {b}, false)"

    def pos(c: str) -> str:
        return f"coalesce({c} > 0 AND NOT isnan({c}), false)"

    return {
        "symbol_coverage": base
        + "\nSELECT h.symbol, first_date, last_date, bars, m.symbol IS NOT NULL AS listed FROM hist h LEFT JOIN matched m ON m.symbol = h.symbol",
        "orphan_symbols": base
        + "\nSELECT symbol, bars, first_date, last_date FROM hist WHERE symbol NOT IN (SELECT symbol FROM matched)",
        "outside_listing": base
        + """
SELECT b.symbol, b.bar_date, m.listed_on, m.delisted_on FROM clean_bars b JOIN matched m ON m.symbol = b.symbol
WHERE b.bar_date < m.listed_on OR (m.delisted_on IS NOT NULL AND b.bar_date > m.delisted_on)""",
        "ohlc_violations": "WITH "
        + BAR_LINES_SQL
        + f""",
flags AS (
  SELECT symbol, bar_date,
         NOT ({pos('open')} AND {pos('high')} AND {pos('low')} AND {pos('close')}) AS bad_price,
         {lt('high', 'low')} AS bad_range,
         {lt('open', 'low')} OR {lt('high', 'open')} AS open_outside,
         {lt('close', 'low')} OR {lt('high', 'close')} AS close_outside,
         coalesce(volume IS NULL OR isnan(volume) OR volume < 0, true) AS bad_volume
  FROM clean_bars
)
SELECT * FROM flags WHERE bad_price OR bad_range OR open_outside OR close_outside OR bad_volume""",
        "missing_sessions": "WITH "
        + BAR_LINES_SQL
        + """,
cal AS (SELECT DISTINCT trade_date AS bar_date FROM index_bars WHERE index_code = '^QCMP'),
hist AS (SELECT symbol, min(bar_date) AS first_date, max(bar_date) AS last_date FROM clean_bars GROUP BY symbol)
SELECT h.symbol, CAST(count(c.bar_date) FILTER (WHERE b.bar_date IS NULL) AS BIGINT) AS missing
FROM hist h
LEFT JOIN cal c ON c.bar_date BETWEEN h.first_date AND h.last_date
LEFT JOIN clean_bars b ON b.symbol = h.symbol AND b.bar_date = c.bar_date
GROUP BY h.symbol""",
    }


QUALITY_SQL = _sql()
SYMBOL_COVERAGE_SQL = QUALITY_SQL["symbol_coverage"]
ORPHAN_SYMBOLS_SQL = QUALITY_SQL["orphan_symbols"]
OUTSIDE_LISTING_SQL = QUALITY_SQL["outside_listing"]
OHLC_VIOLATIONS_SQL = QUALITY_SQL["ohlc_violations"]
MISSING_SESSIONS_SQL = QUALITY_SQL["missing_sessions"]
