"""What each feature adds to a forest's forecast, as Shapley values.

With some features known, a tree answers with the mean of its leaves: splits on known
features are followed, at the others both branches count by their share of the training
rows. A feature's value is its average effect on that answer over all orders in which the
features can become known.

A leaf takes part in this sum through the few features on its path only. So the values are
exact sums over leaves, and never need to go through sets of all features. The paths of a
forest are small and go to all tasks; the rows stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barcast import config

CHUNK = 4_000_000  # numbers worked on at once


@dataclass
class Paths:
    """All leaves whose paths have the same number of features.

    A row follows step ``i`` of leaf ``k`` if its ``feature[k, i]`` is above ``low[k, i]`` and at most
    ``high[k, i]``; of the rows for which it is unknown, ``share[k, i]`` do.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray


def forest_paths(nodes: DataFrame) -> list[Paths]:
    """Leaves of a stored forest (``treeID``, ``nodeData``), grouped by the length of their path."""
    trees: dict[int, dict] = {}
    for tree, node in nodes.select("treeID", "nodeData").collect():  # bounded by depth and number of trees
        trees.setdefault(tree, {})[node["id"]] = node
    leaves: dict[int, list] = {}
    for tree in trees.values():
        stack = [(0, {})]
        while stack:
            at, steps = stack.pop()
            node = tree[at]
            if node["leftChild"] < 0:
                leaves.setdefault(len(steps), []).append((steps, node["prediction"] / len(trees)))
                continue
            feature, (limit,) = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
            low, high, share = steps.get(feature, (-np.inf, np.inf, 1.0))
            for child, bounds in ((node["leftChild"], (low, min(high, limit))), (node["rightChild"], (max(low, limit), high))):
                part = share * tree[child]["rawCount"] / node["rawCount"]
                stack.append((child, steps | {feature: (*bounds, part)}))
    found = []
    for size, group in leaves.items():
        steps = np.array([list(s.values()) for s, _ in group], float).reshape(len(group), size, 3)
        feature = np.array([list(s) for s, _ in group], int).reshape(len(group), size)
        found.append(Paths(feature, *np.moveaxis(steps, 2, 0), np.array([v for _, v in group])))
    return found


def base_value(paths: list[Paths]) -> float:
    """The forest's answer with no feature known."""
    return float(sum((p.value * p.share.prod(axis=1)).sum() for p in paths))


def shapley_values(paths: list[Paths], rows: np.ndarray) -> np.ndarray:
    """Value of each feature for each of ``rows``."""
    out = np.zeros(rows.shape)
    for p in paths:
        leaves, size = p.feature.shape
        if not size:
            continue
        weights = np.array([factorial(k) * factorial(size - 1 - k) / factorial(size) for k in range(size)])
        step = max(1, CHUNK // (leaves * size))
        for start in range(0, len(rows), step):
            x = rows[start : start + step][:, p.feature]
            follows = ((x > p.low) & (x <= p.high)).astype(float)
            for i in range(size):
                # Coefficient k: weight of all sets of k other features that lead to the leaf.
                sets = np.zeros((*x.shape[:2], size))
                sets[:, :, 0] = 1
                for j in (j for j in range(size) if j != i):
                    grown = sets * p.share[:, j, None]
                    grown[:, :, 1:] += sets[:, :, :-1] * follows[:, :, j, None]
                    sets = grown
                effect = p.value * (follows[:, :, i] - p.share[:, i]) * (sets @ weights)
                order = np.argsort(p.feature[:, i], kind="stable")
                names, first = np.unique(p.feature[order, i], return_index=True)
                out[start : start + step, names] += np.add.reduceat(effect[:, order], first, axis=1)
    return out


def contributions(
    rows: DataFrame, forests: dict[str, list[Paths]], names: tuple[str, ...] = config.FEATURE_COLS
) -> DataFrame:
    """One row per row of ``rows`` (``symbol``, ``features``), horizon and feature.

    ``base`` and all contributions of a row and horizon add up to the forest's forecast.
    """
    bases = {h: base_value(paths) for h, paths in forests.items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            values = np.stack(batch["features"].to_numpy())
            for h, paths in forests.items():
                yield pd.DataFrame(
                    {
                        "symbol": np.repeat(batch["symbol"].to_numpy(), len(names)),
                        "horizon": h,
                        "feature": np.tile(np.array(names, object), len(batch)),
                        "value": values.ravel(),
                        "base": bases[h],
                        "contribution": shapley_values(paths, values).ravel(),
                    }
                )

    schema = "symbol string, horizon string, feature string, value double, base double, contribution double"
    return rows.select("symbol", "features").mapInPandas(run, schema)
