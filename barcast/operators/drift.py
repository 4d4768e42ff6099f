"""Watching inputs and numbers that models rely on: feature drift, and fast statistics against exact ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast import config
from barcast.operators.features import add_rolling

QUANTILES = 1000  # borders per feature: a bin between two holds about a thousandth of all rows


def feature_drift(split_rows: DataFrame, names: tuple[str, ...] = config.FEATURE_COLS) -> DataFrame:
    """Largest difference between the distributions of each feature in train and test rows.

    ``split_rows`` has ``split`` and the array ``features``. Both distributions are compared
    at common quantile borders, so the distance is exact but for the rows between two borders.
    """
    rows = split_rows.where(F.col("split").isin("train", "test")).select("split", "features")
    probabilities = [k / QUANTILES for k in range(QUANTILES + 1)]
    found = rows.agg(
        *[F.percentile_approx(F.get("features", F.lit(i)), probabilities, 10 * QUANTILES) for i in range(len(names))]
    ).first()
    borders = [np.unique(np.array(b or [0.0], float)) for b in found]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number of rows of a batch in each bin of each feature."""
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            is_test = batch.column("split").to_numpy(zero_copy_only=False) == "test"
            for i, own in enumerate(borders):
                at = np.searchsorted(own, values[:, i])  # bin k ends at border k and holds it
                counts = [np.bincount(at[chosen], minlength=len(own) + 1) for chosen in (~is_test, is_test)]
                bins = np.flatnonzero(counts[0] + counts[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(bins), i, np.int32)), pa.array(bins), *[pa.array(c[bins]) for c in counts]],
                    ["number", "bin", "train", "test"],
                )

    bins = rows.mapInArrow(count, "number int, bin bigint, train bigint, test bigint")
    bins = bins.groupBy("number", "bin").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    # At most QUANTILES + 2 bins for each feature, whatever the number of rows.
    per_feature = bins.groupBy("number").agg(
        F.array_sort(F.collect_list(F.struct("bin", "train", "test"))).alias("bins"),
        F.sum("train").alias("train_rows"),
        F.sum("test").alias("test_rows"),
    )
    start = F.struct(*[F.lit(0).cast(t).alias(c) for c, t in (("a", "bigint"), ("b", "bigint"), ("gap", "double"))])

    def add(total: Column, one: Column) -> Column:
        a, b = total["a"] + one["train"], total["b"] + one["test"]
        gap = F.abs(a / F.col("train_rows") - b / F.col("test_rows"))
        return F.struct(a.alias("a"), b.alias("b"), F.greatest(total["gap"], gap).alias("gap"))

    both = (F.col("train_rows") > 0) & (F.col("test_rows") > 0)
    distance = F.when(both, F.aggregate("bins", start, add, lambda total: total["gap"]))
    all_names = split_rows.sparkSession.createDataFrame(list(enumerate(names)), "number int, feature string")
    zero = F.lit(0).cast("bigint")
    return all_names.join(per_feature, "number", "left").select(
        "feature", *[F.coalesce(c, zero).alias(c) for c in ("train_rows", "test_rows")], distance.alias("distance")
    )


def rolling_drift(returns: DataFrame) -> DataFrame:
    """Per symbol, the largest gap between the grouped and the exact rolling statistics.

    ``returns`` has ``symbol``, ``bar_date``, ``log_return`` and ``log_volume``. The allowed gap is
    1e-9, or a millionth of the exact value if that is more.
    """
    names = config.RETURN_STAT_COLS + config.VOLUME_STAT_COLS
    exact = add_rolling(returns).withColumnsRenamed({c: f"exact_{c}" for c in names})

    def finite(x: Column) -> Column:
        return F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))

    pairs = F.array(*[F.struct(F.col(c).alias("fast"), F.col(f"exact_{c}").alias("exact")) for c in names])
    of_row = add_rolling(exact, method="grouped").select("symbol", pairs.alias("pairs"))
    known = F.filter("pairs", lambda p: finite(p["fast"]) & finite(p["exact"]))
    gap = F.array_max(F.transform(known, lambda p: F.abs(p["fast"] - p["exact"])))
    used = F.array_max(
        F.transform(known, lambda p: F.abs(p["fast"] - p["exact"]) / F.greatest(F.lit(1e-9), 1e-6 * F.abs(p["exact"])))
    )
    found = of_row.groupBy("symbol").agg(
        F.sum(F.size(F.filter("pairs", lambda p: finite(p["exact"])))).alias("compared"),
        F.sum(F.size(F.filter("pairs", lambda p: finite(p["fast"]) != finite(p["exact"])))).alias("mismatches"),
        F.max(gap).alias("max_gap"),
        F.max(used).alias("bound_used"),
    )
    within = (F.col("mismatches") == 0) & (F.coalesce("bound_used", F.lit(0.0)) <= 1)
    return found.withColumn("within_bound", within)
