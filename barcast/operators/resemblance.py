"""Symbols that move together, and past periods that resemble the present.

Both compare all series with each other. A series is one short row: at most one log price
per trading day of the study. Series are dealt into blocks, and a task compares two blocks by
matrix products and keeps only the best few matches of each series. So the number of tasks
grows with the number of symbols, not their size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.bars import STUDY_BARS_SQL

PEERS = 10
SHORTEST = 252
PATTERN = 21
# Every series is sent once for each block, so blocks are large, and a task takes them in portions.
SERIES_PER_BLOCK = 2048
SERIES_AT_ONCE = 256
SEARCHED_PER_BLOCK = 512
NEWEST_PER_SERIES = 16
PATTERNS_AT_ONCE = 512
PERIODS_AT_ONCE = 1024  # products of so many periods and patterns stay in a core's cache
SLACK = 1e-5  # rounding errors of single precision are smaller
DIGITS = 12  # correlations that are equal to so many digits are ties


def log_series(study_bars: DataFrame) -> DataFrame:
    """One row per symbol: ``days`` since 1970, in order, and the log of the adjusted close on each."""
    bars = F.array_sort(F.collect_list(F.struct(F.unix_date("bar_date").alias("day"), F.log("adj_close").alias("log"))))
    series = study_bars.groupBy("symbol").agg(bars.alias("bars"))
    return series.select("symbol", F.col("bars.day").alias("days"), F.col("bars.log").alias("logs"))


def _blocks(study_bars: DataFrame, size: int) -> int:
    return study_bars.select("symbol").distinct().count() // size + 1


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")


def correlations(a: np.ndarray, b: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of each row of ``a`` with each of ``b``; NaN where there is none.

    Missing values are NaN. A pair has no correlation on fewer than ``shortest`` common days
    or if one side is constant on them.
    """
    has_a, has_b = (~np.isnan(x) for x in (a, b))
    in_a, in_b = has_a.astype(float), has_b.astype(float)
    # Values around 0 keep the differences of sums below exact.
    x, y = (np.nan_to_num(v - np.nanmean(v, axis=1, keepdims=True)) for v in (a, b))
    n = in_a @ in_b.T
    sum_x, sum_y, square_x, square_y = x @ in_b.T, in_a @ y.T, x**2 @ in_b.T, in_a @ (y**2).T
    spread_x, spread_y = n * square_x - sum_x**2, n * square_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    found[n < shortest] = np.nan
    # Where hardly anything is left of a difference, the pair is computed by itself.
    unsure = (spread_x <= 1e-6 * n * square_x) | (spread_y <= 1e-6 * n * square_y)
    for i, j in np.argwhere(unsure & (n >= shortest)):
        both = has_a[i] & has_b[j]
        u, v = a[i, both], b[j, both]
        found[i, j] = np.nan if min(np.ptp(u), np.ptp(v)) < 1e-12 else np.corrcoef(u, v)[0, 1]
    return n.astype(int), np.clip(found, -1, 1)


def _best(names: np.ndarray, others: np.ndarray, n: np.ndarray, found: np.ndarray, peers: int) -> pd.DataFrame:
    """The ``peers`` best of ``others``, which are in order of name, for each of ``names``."""
    order = np.argsort(-np.round(found, DIGITS), axis=1, kind="stable")[:, :peers]  # NaN comes last
    row = np.repeat(np.arange(len(names)), order.shape[1])
    at = order.ravel()
    rows = pd.DataFrame({"symbol": names[row], "peer": others[at], "days": n[row, at], "correlation": found[row, at]})
    return rows.dropna()


def correlated_peers(
    study_bars: DataFrame,
    peers: int = PEERS,
    shortest: int = SHORTEST,
    block_size: int = SERIES_PER_BLOCK,
    at_once: int = SERIES_AT_ONCE,
) -> DataFrame:
    """For each symbol the ``peers`` others whose daily log returns correlate most with its own.

    Two symbols are compared over the days on which both have a return. There must be
    ``shortest`` of them, and neither side may be constant. Ties go to the first peer by name.
    """
    blocks = _blocks(study_bars, block_size)
    own, other = F.col("block"), F.col("other")
    pairs = log_series(study_bars).where(F.size("days") > shortest).withColumn("block", _block(blocks))
    pairs = pairs.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = pairs.withColumns({"low": F.least(own, other), "high": F.greatest(own, other)}).drop("other")

    def compare(key: tuple[int, int], series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("symbol")
        days = np.unique(np.concatenate(series["days"].tolist()))
        returns = np.full((len(series), len(days)), np.nan)
        for row, own_days, logs in zip(returns, series["days"], series["logs"], strict=True):
            row[np.searchsorted(days, own_days[1:])] = np.diff(logs)
        moving = np.nanmax(returns, axis=1) - np.nanmin(returns, axis=1) >= 1e-12
        returns, names, block = returns[moving], series["symbol"].to_numpy()[moving], series["block"].to_numpy()[moving]
        a, b = (np.split(at, range(at_once, len(at), at_once)) for at in (np.flatnonzero(block == k) for k in key))
        best = []
        for i, own in enumerate(a):
            for other in b[i:] if key[0] == key[1] else b:
                n, found = correlations(returns[own], returns[other], shortest)
                if own[:1].tolist() == other[:1].tolist():
                    above = np.triu(found, 1)  # both sides of a pair get the same number
                    found = above + above.T
                    np.fill_diagonal(found, np.nan)
                else:
                    best.append(_best(names[other], names[own], n.T, found.T, peers))
                best.append(_best(names[own], names[other], n, found, peers))
        rows = pd.concat(best)
        order = np.lexsort((rows["peer"], -np.round(rows["correlation"], DIGITS)))
        return rows.iloc[order].groupby("symbol").head(peers)

    found = pairs.groupBy("low", "high").applyInPandas(compare, "symbol string, peer string, days bigint, correlation double")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.round("correlation", DIGITS).desc(), "peer"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= peers)
    return ranked.select("symbol", "rank", "peer", "days", "correlation")


def _chunks(lengths: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the chunks of sorted ``lengths``, and how far each is from the range ``low`` to ``high``, nearest first."""
    starts = np.arange(0, len(lengths), PERIODS_AT_ONCE)
    ends = np.minimum(starts + PERIODS_AT_ONCE, len(lengths)) - 1
    gaps = np.maximum(np.maximum(lengths[starts] - high, low - lengths[ends]), 0)
    order = np.lexsort((np.abs(lengths[starts] + lengths[ends] - low - high), gaps))
    return starts[order], gaps[order]


def nearest_periods(
    changes: np.ndarray, starts: np.ndarray, known: np.ndarray, patterns: np.ndarray, until: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` periods nearest to each of ``patterns``: numbers of pattern and period, and distances.

    A period is as many ``changes`` as a pattern has, from one of ``starts`` on. It must be
    ``known`` on the pattern's day ``until``. Of equal distances the first periods are taken.

    Products in single precision leave out the periods that are surely farther than ``count``
    others, with some slack for rounding; the rest are measured exactly. A distance is at least
    the difference of both lengths, so periods of very different length aren't compared at all.
    """
    size = patterns.shape[1]
    views = np.lib.stride_tricks.sliding_window_view(changes, size)
    lengths = np.concatenate([np.linalg.norm(views[at], axis=1) for at in np.array_split(starts, len(starts) // 10_000 + 1)])
    order = np.argsort(lengths, kind="stable")
    lengths = lengths[order]
    periods = np.empty((len(order), size + 2), dtype="float32")
    for first in range(0, len(order), PERIODS_AT_ONCE):
        part = slice(first, first + PERIODS_AT_ONCE)
        periods[part, :size] = views[starts[order[part]]]
    periods[:, size], periods[:, size + 1] = lengths**2 * (1 - SLACK), 1

    found = []
    pattern_lengths = np.linalg.norm(patterns, axis=1)
    usable = np.flatnonzero(until >= known.min())
    by_length = usable[np.argsort(pattern_lengths[usable], kind="stable")]
    for first in range(0, len(by_length), PATTERNS_AT_ONCE):
        own = by_length[first : first + PATTERNS_AT_ONCE]
        squares = pattern_lengths[own] ** 2 * (1 - SLACK)
        factors = np.vstack([-2 * patterns[own].T, np.ones(len(own)), squares]).astype("float32")
        chunks, gaps = _chunks(lengths, pattern_lengths[own[0]], pattern_lengths[own[-1]])

        # The periods of the first chunk give a first limit of each squared distance.
        part = order[chunks[0] : chunks[0] + PERIODS_AT_ONCE]
        near = periods[chunks[0] : chunks[0] + PERIODS_AT_ONCE] @ factors
        near[known[part][:, None] > until[own]] = np.inf
        limit = np.full(len(own), np.inf)
        if len(part) >= count:
            scale = lengths[min(chunks[0] + PERIODS_AT_ONCE, len(lengths)) - 1] ** 2 + pattern_lengths[own] ** 2
            limit = np.partition(near, count - 1, axis=0)[count - 1] + 2 * SLACK * scale
        best = np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0)
        waiting, size_waiting = [], 0
        for place, (chunk, gap) in enumerate(zip(chunks, gaps, strict=True)):
            if gap**2 > limit.max() * (1 + SLACK):
                break
            factors[-1] = squares - limit * (1 + SLACK)
            close = periods[chunk : chunk + PERIODS_AT_ONCE] @ factors <= 0
            rows = np.flatnonzero(close.any(axis=1))  # few, so that only these are searched for places
            at, pattern = np.nonzero(close[rows])
            at = order[chunk + rows[at]]
            kept = known[at] <= until[own[pattern]]
            waiting.append((pattern[kept], at[kept]))
            size_waiting += len(waiting[-1][0])
            if size_waiting > 4 * len(own) or place == 0:
                best = _nearest(views, starts, patterns[own], best, waiting, count)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(own)) == count)
                last = np.searchsorted(best[0], full, side="right") - 1
                limit[full] = np.minimum(limit[full], best[2][last] ** 2)
                waiting, size_waiting = [], 0
        pattern, at, distance = _nearest(views, starts, patterns[own], best, waiting, count)
        found.append((own[pattern], at, distance))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True)) if found else (usable, usable, usable * 1.0)


def _nearest(views: np.ndarray, starts: np.ndarray, patterns: np.ndarray, best: tuple, more: list, count: int) -> tuple:
    """The ``count`` nearest periods of each pattern, in order, among the ``best`` so far and ``more``."""
    pattern, at = (np.concatenate([m[i] for m in more] or [best[i][:0]]) for i in (0, 1))
    distance = np.sqrt(((views[starts[at]] - patterns[pattern]) ** 2).sum(axis=1))
    pattern, at, distance = (np.concatenate(both) for both in zip(best, (pattern, at, distance), strict=True))
    order = np.lexsort((at, distance, pattern))
    pattern = pattern[order]
    kept = np.arange(len(pattern)) - np.searchsorted(pattern, pattern) < count
    return pattern[kept], at[order][kept], distance[order][kept]


def similar_periods(
    study_bars: DataFrame, count: int = PEERS, pattern: int = PATTERN, block_size: int = SEARCHED_PER_BLOCK
) -> DataFrame:
    """The ``count`` past periods of any symbol that are most like each symbol's newest one.

    A period is a bar with its last ``pattern`` changes of the log price. ``later_change`` tells
    what followed: the change over as many rows after it, which had to be known on the symbol's
    newest day. All periods are searched. Symbols with too few bars have no rows.
    """
    blocks = _blocks(study_bars, block_size)
    # Newest periods are much shorter than series, so that more of them fit into a task.
    parts = blocks // NEWEST_PER_SERIES + 1
    series = log_series(study_bars).where(F.size("days") > pattern)
    # Each series meets all parts of the newest periods, and each newest period all blocks of series.
    past = series.where(F.size("days") > 2 * pattern)
    past = past.withColumns({"block": _block(blocks), "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))})
    newest = series.select("symbol", F.element_at("days", -1).alias("day"), F.slice("logs", -pattern - 1, pattern + 1).alias("logs"))
    newest = newest.withColumns({"part": _block(parts), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})

    def search(past: pd.DataFrame, newest: pd.DataFrame) -> pd.DataFrame:
        if past.empty or newest.empty:
            return pd.DataFrame({c: [] for c in ("symbol", "day", "peer", "peer_day", "distance", "later_change")})
        past = past.sort_values("symbol")
        sizes = past["logs"].map(len).to_numpy()
        days, logs = np.concatenate(past["days"].tolist()), np.concatenate(past["logs"].tolist())
        ends = np.cumsum(sizes)
        # A period starts at a bar that has twice as many later ones in its series as the period has changes.
        starts = np.concatenate([np.arange(end - n, end - 2 * pattern) for n, end in zip(sizes, ends, strict=True)])
        patterns = np.diff(np.array(newest["logs"].tolist()).reshape(-1, pattern + 1))
        query, at, distance = nearest_periods(
            np.diff(logs), starts, days[starts + 2 * pattern], patterns, newest["day"].to_numpy(), count
        )
        bar, own = starts[at] + pattern, newest.iloc[query]
        peer = past["symbol"].to_numpy()[np.searchsorted(ends, bar, side="right")]
        found = {"peer": peer, "peer_day": days[bar], "distance": distance, "later_change": logs[bar + pattern] - logs[bar]}
        return pd.DataFrame({"symbol": own["symbol"].to_numpy(), "day": own["day"].to_numpy(), **found})

    found = past.groupBy("block", "part").cogroup(newest.groupBy("block", "part")).applyInPandas(
        search, "symbol string, day int, peer string, peer_day int, distance double, later_change double"
    )
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy("distance", "peer", "peer_day"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select(
        "symbol",
        "rank",
        F.date_from_unix_date("day").alias("bar_date"),
        "peer",
        F.date_from_unix_date("peer_day").alias("peer_date"),
        "distance",
        "later_change",
    )


# Reference SQL (DuckDB): every pair of symbols, and every pair of periods, is compared.

CORRELATED_PEERS_SQL = f"""WITH {STUDY_BARS_SQL},
changes AS (
  SELECT symbol, bar_date, ln(adj_close) - lag(ln(adj_close)) OVER (PARTITION BY symbol ORDER BY bar_date) AS r FROM study_bars
),
pairs AS (
  SELECT a.symbol, b.symbol AS peer, count(*) AS days, corr(a.r, b.r) AS correlation
  FROM changes a JOIN changes b ON a.bar_date = b.bar_date AND a.symbol <> b.symbol
  WHERE a.r IS NOT NULL AND b.r IS NOT NULL
  GROUP BY ALL
  HAVING count(*) >= {SHORTEST} AND max(a.r) - min(a.r) >= 1e-12 AND max(b.r) - min(b.r) >= 1e-12
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, {DIGITS}) DESC, peer) AS INTEGER) AS rank,
       peer, days, correlation
FROM pairs QUALIFY rank <= {PEERS}"""

SIMILAR_PERIODS_SQL = f"""WITH {STUDY_BARS_SQL},
changes AS (
  SELECT symbol, bar_date, ln(adj_close) AS log,
         ln(adj_close) - lag(ln(adj_close)) OVER (PARTITION BY symbol ORDER BY bar_date) AS r FROM study_bars
),
periods AS (
  SELECT symbol, bar_date, list(r) OVER (w ROWS BETWEEN {PATTERN - 1} PRECEDING AND CURRENT ROW) AS pattern,
         row_number() OVER w AS n, bar_date = max(bar_date) OVER (PARTITION BY symbol) AS newest,
         lead(bar_date, {PATTERN}) OVER w AS known, lead(log, {PATTERN}) OVER w - log AS later_change
  FROM changes WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
),
whole AS (SELECT * FROM periods WHERE n > {PATTERN}),
compared AS (
  SELECT a.symbol, a.bar_date, b.symbol AS peer, b.bar_date AS peer_date,
         list_distance(a.pattern, b.pattern) AS distance, b.later_change
  FROM whole a JOIN whole b ON b.known <= a.bar_date WHERE a.newest
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY distance, peer, peer_date) AS INTEGER) AS rank,
       bar_date, peer, peer_date, distance, later_change
FROM compared QUALIFY rank <= {PEERS}"""
