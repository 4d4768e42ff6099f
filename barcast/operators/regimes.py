"""Periods of equal price behaviour: where the volatility of a symbol changed for good.

The changes of a symbol are cut so that the total cost is least. A period costs less the
better one variance describes it, and every period has a price of its own. Dynamic
programming finds it exactly: the best cut up to each change extends the best cut up to one
of the earlier ones.

A task works on one symbol at a time, which has at most one bar per trading day of the study.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barcast.operators.risk import with_changes

SHORTEST = 21
SMALLEST_VARIANCE = 1e-12


def best_periods(changes: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """First and last place (exclusive) of each period of the cheapest cut."""
    n = len(changes)
    if n < 2 * shortest:
        return [(0, n)]
    centred = changes - changes.mean()
    first, second = (np.append(0, np.cumsum(x)) for x in (centred, centred**2))
    price = 3 * np.log(n)
    best, came = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0
    starts = np.array([0])
    for end in range(shortest, n + 1):
        size = end - starts
        variance = (second[end] - second[starts]) / size - ((first[end] - first[starts]) / size) ** 2
        fit = best[starts] + size * np.log(np.maximum(variance, SMALLEST_VARIANCE))
        at = int(fit.argmin())
        best[end], came[end] = fit[at] + price, starts[at]
        starts = np.append(starts, end - shortest + 1) if end - shortest + 1 >= shortest else starts
    edges = [n]
    while edges[-1]:
        edges.append(int(came[edges[-1]]))
    edges = edges[::-1]
    return list(zip(edges, edges[1:], strict=False))


def volatility_regimes(study_bars: DataFrame) -> DataFrame:
    """One row per period of each symbol; a symbol without two bars has none."""

    def cut(key: tuple[str], bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("bar_date")
        days, changes = bars["bar_date"].to_numpy(), bars["r"].to_numpy()
        rows = [
            (key[0], k, days[a], days[b - 1], b - a, float(changes[a:b].std()))
            for k, (a, b) in enumerate(best_periods(changes), 1)
        ]
        return pd.DataFrame(rows)

    changes = with_changes(study_bars).where("r IS NOT NULL").select("symbol", "bar_date", "r")
    return changes.groupBy("symbol").applyInPandas(
        cut, "symbol string, period int, first_date date, last_date date, changes bigint, volatility double"
    )
