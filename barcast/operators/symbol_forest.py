"""One random forest per (symbol, horizon), fitted on that symbol's own train rows.

Spark ML fits one model per job, so thousands of small per-symbol models would mean
a driver-side loop of jobs. Here Spark shuffles the learning rows by symbol, once for
all horizons, and the forests of each group are fitted and scored inside one task
(``applyInPandas``) with a small numpy regression forest: bootstrap samples, a third
of the features tried per node, variance-reduction splits and mean leaves.

A group is bounded by the calendar, not by the data volume: learning rows are unique
per ``(symbol, bar_date)`` within the study years, so one group holds at most one row
per trading session of those years (under 3,000), whatever the size of the panel or
the share of deliveries that one symbol has.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast import config

PER_SYMBOL_SCHEMA = "symbol string, bar_date date, horizon string, label double, prediction double"


def _best_split(x: np.ndarray, y: np.ndarray, w: np.ndarray):
    """Best (feature column, threshold, gain) over the columns of ``x`` for weighted
    rows, or None when no split separates two distinct values."""
    order = np.argsort(x, axis=0, kind="stable")
    xs = np.take_along_axis(x, order, axis=0)
    ws = w[order]
    wy = (w * y)[order]
    wyy = (w * y * y)[order]
    cw, cy, cyy = np.cumsum(ws, axis=0), np.cumsum(wy, axis=0), np.cumsum(wyy, axis=0)
    tw, ty, tyy = cw[-1], cy[-1], cyy[-1]
    lw, ly, lyy = cw[:-1], cy[:-1], cyy[:-1]
    rw, ry, ryy = tw - lw, ty - ly, tyy - lyy
    valid = (xs[1:] > xs[:-1]) & (lw > 0) & (rw > 0)
    if not valid.any():
        return None
    with np.errstate(divide="ignore", invalid="ignore"):
        sse = (lyy - ly * ly / lw) + (ryy - ry * ry / rw)
    sse = np.where(valid, sse, np.inf)
    pos = np.unravel_index(np.argmin(sse), sse.shape)
    parent = tyy[pos[1]] - ty[pos[1]] ** 2 / tw[pos[1]]
    gain = parent - sse[pos]
    if not gain > 0:
        return None
    low, high = xs[pos[0], pos[1]], xs[pos[0] + 1, pos[1]]
    threshold = (low + high) / 2.0
    if threshold >= high:  # no number lies between neighbours
        threshold = low
    return pos[1], threshold, gain


def fit_tree(x: np.ndarray, y: np.ndarray, w: np.ndarray, depth: int, rng: np.random.Generator) -> tuple:
    """A regression tree as arrays (feature, threshold, left, right, value); a leaf has
    feature -1. Rows with weight 0 (out of the bootstrap sample) take no part."""
    n_features = x.shape[1]
    per_node = max(1, int(np.ceil(n_features / 3)))
    feature, threshold, left, right, value = [], [], [], [], []

    def grow(rows: np.ndarray, level: int) -> int:
        node = len(feature)
        wr, yr = w[rows], y[rows]
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        value.append(float(np.dot(wr, yr) / wr.sum()))
        if level >= depth or len(rows) < 2:
            return node
        cols = rng.choice(n_features, size=per_node, replace=False)
        found = _best_split(x[np.ix_(rows, cols)], yr, wr)
        if found is None:
            return node
        j, t, _ = found
        go_left = x[rows, cols[j]] <= t
        feature[node], threshold[node] = int(cols[j]), float(t)
        left[node] = grow(rows[go_left], level + 1)
        right[node] = grow(rows[~go_left], level + 1)
        return node

    grow(np.flatnonzero(w > 0), 0)
    return (np.array(feature), np.array(threshold), np.array(left), np.array(right), np.array(value))


def predict_tree(tree: tuple, x: np.ndarray) -> np.ndarray:
    feature, threshold, left, right, value = tree
    node = np.zeros(len(x), dtype=np.int64)
    while True:
        f = feature[node]
        inner = f >= 0
        if not inner.any():
            return value[node]
        cur = node[inner]
        goes_left = x[np.flatnonzero(inner), f[inner]] <= threshold[cur]
        node[inner] = np.where(goes_left, left[cur], right[cur])


def fit_forest(x: np.ndarray, y: np.ndarray, depth: int, trees: int, seed: int) -> list[tuple]:
    """``trees`` trees, each on a bootstrap sample (row weights drawn as sample counts)."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(trees):
        w = np.bincount(rng.integers(0, len(y), size=len(y)), minlength=len(y)).astype(np.float64)
        out.append(fit_tree(x, y, w, depth, rng))
    return out


def predict_forest(forest: list[tuple], x: np.ndarray) -> np.ndarray:
    return np.mean([predict_tree(t, x) for t in forest], axis=0)


def group_seed(symbol: str, horizon: str, seed: int) -> int:
    """Seed of one group's forest: fixed per (symbol, horizon, seed)."""
    return zlib.crc32(f"{symbol}\x1f{horizon}\x1f{seed}".encode())


def _fit_group(presets: dict[str, tuple[int, int]], seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bar_date", kind="stable")
        symbol, horizon = pdf["symbol"].iloc[0], pdf["horizon"].iloc[0]
        train, test = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
        if train.empty or test.empty:
            return pd.DataFrame(columns=["symbol", "bar_date", "horizon", "label", "prediction"])
        depth, trees = presets[horizon]
        x = np.vstack(train["features"].to_numpy()).astype(np.float64)
        model = fit_forest(x, train["label"].to_numpy(np.float64), depth, trees, group_seed(symbol, horizon, seed))
        pred = predict_forest(model, np.vstack(test["features"].to_numpy()).astype(np.float64))
        return pd.DataFrame(
            {
                "symbol": test["symbol"].to_numpy(),
                "bar_date": test["bar_date"].to_numpy(),
                "horizon": test["horizon"].to_numpy(),
                "label": test["label"].to_numpy(np.float64),
                "prediction": pred,
            }
        )

    return run


def per_symbol_forecasts(
    rows: DataFrame, presets: dict[str, tuple[int, int]] = config.FOREST_PRESETS, seed: int = config.FOREST_SEED
) -> DataFrame:
    """Test-row predictions of per-(symbol, horizon) forests fitted on train rows.

    ``rows`` are learning sets (symbol, bar_date, horizon, split, features, label) with
    non-null features and labels. Only train and test rows are shipped to the groups.
    """
    used = rows.where(F.col("split").isin("train", "test") & F.col("horizon").isin(list(presets)))
    used = used.select("symbol", "bar_date", "horizon", "split", "features", "label")
    return used.groupBy("symbol", "horizon").applyInPandas(_fit_group(dict(presets), seed), PER_SYMBOL_SCHEMA)


def panel_forecasts(
    split_rows: DataFrame, presets: dict[str, tuple[int, int]] = config.FOREST_PRESETS, seed: int = config.FOREST_SEED
) -> DataFrame:
    """The forecasts of :func:`per_symbol_forecasts` from rows that have the labels of all horizons.

    A row is moved once, not once per horizon.
    """
    labels = {h: config.label_col(h) for h in presets}
    used = split_rows.where(F.col("split").isin("train", "test"))
    used = used.select("symbol", "bar_date", "split", "features", *labels.values())
    fit = _fit_group(dict(presets), seed)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([fit(rows.assign(horizon=h, label=rows[label])) for h, label in labels.items()])

    return used.groupBy("symbol").applyInPandas(run, PER_SYMBOL_SCHEMA)
