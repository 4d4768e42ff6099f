"""Ranges around forest forecasts, from the labels in the leaves of the forest.

Every leaf keeps the 10 and 90 percent quantiles of the labels of its train rows. The range
of a new row is the mean range of its leaves, one per tree. Valid rows, which the forest
was not fitted on, then tell by how much all ranges of a horizon have to be stretched to
hold the wanted share of outcomes.

Only quantiles per leaf are joined to the rows, and a forest bounds their number.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.joins import sized_broadcast
from barcast.operators import forest

COVERAGE = 0.8
# Aimed at slightly more, so that the error of the approximate quantile can't cost the coverage.
AIM = COVERAGE + 0.005
NARROWEST = 1e-9


def _in_leaves(model: RandomForestRegressionModel, rows: DataFrame, horizon: str, splits: list[str], features_col: str) -> DataFrame:
    """Each row once per tree, with the number of its leaf there."""
    scored = model.setLeafCol("leaves").transform(forest.vectors(forest.horizon_rows(rows, horizon, splits), features_col))
    kept = ("symbol", "bar_date", "horizon", "split", "label", "prediction")
    return scored.select(*kept, F.posexplode(vector_to_array("leaves")).alias("tree", "leaf"))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def leaf_ranges(models: dict[str, RandomForestRegressionModel], rows: DataFrame, features_col: str = "features") -> DataFrame:
    """``low`` and ``high`` of the train labels in each leaf: ``horizon``, ``tree``, ``leaf``."""
    low, high = (1 - COVERAGE) / 2, (1 + COVERAGE) / 2
    train = _union([_in_leaves(m, rows, h, ["train"], features_col) for h, m in models.items()])
    found = train.groupBy("horizon", "tree", "leaf").agg(F.percentile_approx("label", [low, high], 10_000).alias("q"))
    return found.select("horizon", "tree", "leaf", F.col("q")[0].alias("low"), F.col("q")[1].alias("high"))


def raw_ranges(
    models: dict[str, RandomForestRegressionModel],
    rows: DataFrame,
    leaves: DataFrame,
    splits: list[str],
    features_col: str = "features",
) -> DataFrame:
    """Forecast rows with ``middle`` and ``half``, half the width, of their range before calibration."""
    scored = _union([_in_leaves(m, rows, h, splits, features_col) for h, m in models.items()])
    joined = scored.join(sized_broadcast(leaves), ["horizon", "tree", "leaf"])
    return joined.groupBy("symbol", "bar_date", "horizon", "split", "label", "prediction").agg(
        (F.avg(F.col("low") + F.col("high")) / 2).alias("middle"),
        F.greatest(F.avg(F.col("high") - F.col("low")) / 2, F.lit(NARROWEST)).alias("half"),
    )


def stretch(ranges: DataFrame) -> DataFrame:
    """Per horizon, the factor by which ranges of valid rows have to be stretched: ``horizon``, ``factor``."""
    needed = F.abs(F.col("label") - F.col("middle")) / F.col("half")
    valid = ranges.where("split = 'valid'")
    # Widened past rounding, so that the row that sets the factor lies inside its range.
    factor = F.percentile_approx(needed, AIM, 100_000) * (1 + 1e-9)
    return valid.groupBy("horizon").agg(factor.alias("factor"))


def calibrated(ranges: DataFrame, factors: DataFrame) -> DataFrame:
    """Forecasts with ``lower`` and ``upper``; a horizon without valid rows keeps its width."""
    half = F.col("half") * F.coalesce("factor", F.lit(1.0))
    return ranges.join(sized_broadcast(factors), "horizon", "left").select(
        "symbol",
        "bar_date",
        "horizon",
        "split",
        "label",
        "prediction",
        (F.col("middle") - half).alias("lower"),
        (F.col("middle") + half).alias("upper"),
    )
