"""Random-forest regressors per forecast horizon with Spark ML.

Fits are distributed Spark ML jobs (level-wise tree growth with executor-side
statistics), so a pooled panel of any size trains in place. Learning rows are put
into a fixed layout before fitting (hash partitioning on the row key, sorted within
partitions) because a forest's bootstrap samples depend on the partition layout:
with the same seed and layout, refits give the same trees.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast import config
from barcast.functions import squared_error


# For each level of a tree, every partition sends the statistics of all its nodes (up to hundreds
# of MB), however few rows it has.
MAX_PARTITIONS = 12
# Horizons are independent, and a fit is many small jobs: two at once keep the cluster busy. Each
# keeps its own copy of the train rows meanwhile, which more of them would push out of memory.
FITS_AT_ONCE = 2


def layout(df: DataFrame, partitions: int) -> DataFrame:
    """Deterministic layout of learning rows: hash on the key, sorted within partitions."""
    return df.repartition(min(partitions, MAX_PARTITIONS), "symbol", "bar_date").sortWithinPartitions("symbol", "bar_date")


def vectors(rows: DataFrame, features_col: str = "features") -> DataFrame:
    return rows.withColumn("fv", array_to_vector(F.col(features_col)))


def horizon_rows(rows: DataFrame, horizon: str, splits: Iterable[str]) -> DataFrame:
    return rows.where((F.col("horizon") == horizon) & F.col("split").isin(list(splits)))


def new_forest(depth: int, trees: int, seed: int = config.FOREST_SEED) -> RandomForestRegressor:
    """A regression forest (variance impurity) with the given depth and tree count."""
    return RandomForestRegressor(
        featuresCol="fv", labelCol="label", predictionCol="prediction", maxDepth=depth, numTrees=trees, seed=seed
    )


def fit_forest(train: DataFrame, depth: int, trees: int, seed: int = config.FOREST_SEED) -> RandomForestRegressionModel:
    return new_forest(depth, trees, seed).fit(train)


def fit_horizons(
    rows: DataFrame,
    presets: dict[str, tuple[int, int]] = config.FOREST_PRESETS,
    features_col: str = "features",
    seed: int = config.FOREST_SEED,
) -> dict[str, RandomForestRegressionModel]:
    """One forest per horizon on the pooled train rows of ``rows`` (learning sets)."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    models = {}
    for h, (depth, trees) in presets.items():
        train = layout(vectors(horizon_rows(rows, h, ["train"]), features_col), partitions)
        models[h] = fit_forest(train.select("fv", "label"), depth, trees, seed)
    return models


def fitting_rows(train_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``train_rows`` in their layout, with the labels of all horizons and the columns ``keep``.

    Once persisted, they serve the fits of all horizons: :func:`fit_label` gives the forests of
    :func:`fit_horizons`.
    """
    partitions = int(train_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    used = ("fv", *[config.label_col(h) for h in config.MODEL_HORIZONS], *keep)
    return layout(vectors(train_rows).select("symbol", "bar_date", *used), partitions).select(*used)


def fit_label(train: DataFrame, horizon: str, depth: int, trees: int, seed: int = config.FOREST_SEED) -> RandomForestRegressionModel:
    """The forest of one horizon on rows of :func:`fitting_rows`."""
    return fit_forest(train.select("fv", F.col(config.label_col(horizon)).alias("label")), depth, trees, seed)


def predict(
    models: dict[str, RandomForestRegressionModel],
    rows: DataFrame,
    splits: Iterable[str] = ("train", "test"),
    features_col: str = "features",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Predictions of each horizon's forest on its rows of the given splits (a projection
    with the model broadcast; no shuffle)."""
    out = None
    for h, model in models.items():
        scored = model.transform(vectors(horizon_rows(rows, h, splits), features_col))
        scored = scored.select("symbol", "bar_date", "horizon", "split", "label", "prediction", *keep)
        out = scored if out is None else out.unionByName(scored)
    return out


def importances(
    spark, models: dict[str, RandomForestRegressionModel], names: tuple[str, ...] = config.FEATURE_COLS
) -> DataFrame:
    """All feature importances per horizon with their rank (1 = most important, ties by
    name). The values are model metadata (one number per feature), not data rows."""
    rows = []
    for h, model in models.items():
        values = model.featureImportances.toArray().tolist()
        rows += [(h, n, float(v)) for n, v in zip(names, values)]
    df = spark.createDataFrame(rows, "horizon string, feature string, importance double")
    rank = F.row_number().over(Window.partitionBy("horizon").orderBy(F.desc("importance"), F.asc("feature")))
    return df.withColumn("rank", rank.cast("int")).select("horizon", "feature", "rank", "importance")


def top_importances(all_importances: DataFrame, k: int = 10) -> DataFrame:
    return all_importances.where(F.col("rank") <= k).select("horizon", "rank", "feature", "importance")


def split_rmse(model: RandomForestRegressionModel, rows: DataFrame) -> dict[str, float]:
    """RMSE of ``model`` per split of ``rows`` in one aggregation job."""
    scored = model.transform(rows)
    agg = scored.groupBy("split").agg(F.sqrt(F.avg(squared_error("label", "prediction"))).alias("rmse"))
    return {r["split"]: r["rmse"] for r in agg.collect()}


def sweep(
    rows: DataFrame,
    horizon: str,
    points: Iterable[tuple[int, int]],
    features_col: str = "features",
    seed: int = config.FOREST_SEED,
    eval_split: str = "valid",
    on_point=None,
    parallelism: int = 4,
) -> list[tuple[str, int, int, float | None, float | None]]:
    """Fit a fresh forest per (depth, trees) point on the horizon's train rows and score
    train and ``eval_split`` rows.

    The laid-out train set is materialised once and shared by all points; up to
    ``parallelism`` fits run as concurrent Spark jobs (each fit is many small jobs, so
    concurrency keeps the cluster busy). ``on_point`` is called with each finished
    row, e.g. to store progress.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base = vectors(horizon_rows(rows, horizon, ["train", eval_split]), features_col)
    base = base.select("symbol", "bar_date", "split", "fv", "label").persist()
    train = layout(base.where(F.col("split") == "train"), partitions).select("fv", "label").persist()
    train.count()

    def run(point: tuple[int, int]):
        depth, trees = point
        model = fit_forest(train, depth, trees, seed)
        scores = split_rmse(model, base)
        row = (horizon, int(depth), int(trees), scores.get("train"), scores.get(eval_split))
        if on_point is not None:
            on_point(row)
        return row

    points = list(points)
    try:
        if parallelism <= 1 or len(points) <= 1:
            return [run(p) for p in points]
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            return list(pool.map(run, points))
    finally:
        train.unpersist()
        base.unpersist()


SWEEP_SCHEMA = "horizon string, max_depth int, num_trees int, train_rmse double, valid_rmse double"


def depth_sweep_points(h: str) -> list[tuple[int, int]]:
    return [(d, config.DEPTH_SWEEP_TREES[h]) for d in config.DEPTH_GRIDS[h]]


def tree_sweep_points(h: str) -> list[tuple[int, int]]:
    return [(config.TREE_SWEEP_DEPTH[h], t) for t in config.TREE_GRIDS[h]]


def grid_points(h: str) -> list[tuple[int, int]]:
    return [(d, t) for d in config.DEPTH_GRIDS[h] for t in config.TREE_GRIDS[h]]


def best_params(depth_rows: DataFrame, tree_rows: DataFrame) -> DataFrame:
    """Per horizon the depth and the tree count with the lowest validation RMSE
    (ties to the smaller value); ``valid_rmse`` is the chosen tree-sweep row's."""
    d = depth_rows.groupBy("horizon").agg(F.min_by("max_depth", F.struct("valid_rmse", "max_depth")).alias("max_depth"))
    t = tree_rows.groupBy("horizon").agg(
        F.min_by(F.struct("num_trees", "valid_rmse"), F.struct("valid_rmse", "num_trees")).alias("b")
    )
    return d.join(t, "horizon").select(
        "horizon", "max_depth", F.col("b.num_trees").alias("num_trees"), F.col("b.valid_rmse").alias("valid_rmse")
    )
