"""End-to-end jobs: feature table, learning sets, forests, metrics and whole studies.

Each stage writes its output as a committed table (see ``plans.storage``) and the next
stage reads the written table, which cuts the lineage at stage borders: a lost
executor recomputes at most one stage, and the many passes of forest training read
compact Parquet instead of re-running the window pipeline. Stage outputs are keyed
by a fingerprint of inputs, parameters and code, so a restarted job reuses every
stage (and every horizon or sweep point) that already finished.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast import config
from barcast.operators import adjustment, bars, evaluate, forest, intervals, market, modeling
from barcast.plans import catalog
from barcast.functions import normalise_symbol
from barcast.plans.storage import TableStore, files_version, fingerprint, store_for
from barcast.sources import read_bar_snapshots, read_corporate_actions, read_index_bars, table_path

LEARNING_EXTRA = ("pred_daily", "Log_Adj_Close")
SPLIT_COLS = ("symbol", "bar_date", "split", "features") + config.LABEL_COLS + LEARNING_EXTRA
SPLIT_COLS += tuple(modeling.SAFE_PREFIX + c for c in config.LAG_LABEL_COLS)
LEARNING_COLS = ("symbol", "bar_date", "horizon", "split", "features", "label", "persist_change") + LEARNING_EXTRA


class Study:
    """One forecasting study over the raw tables of ``data_dir``.

    ``symbols`` restricts the study to the given normalised symbols (all when None);
    ``as_of`` builds it from the bars as known at that UTC moment.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        symbols: tuple[str, ...] | None = None,
        as_of: str | None = None,
        rolling: str = "grouped",
        store: TableStore | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.symbols = tuple(sorted(symbols)) if symbols else None
        self.as_of = as_of
        self.rolling = rolling
        self.store = store or store_for(spark, data_dir)
        raw = [files_version(spark, table_path(data_dir, name)) for name in ("bar_snapshots", "index_bars")]
        self.key = fingerprint(*raw, self.symbols, as_of, rolling)

    # -- raw stages --------------------------------------------------------------------

    def lines(self) -> DataFrame:
        lines = read_bar_snapshots(self.spark, self.data_dir)
        if self.as_of is not None:
            lines = bars.known_at(lines, self.as_of)
        if self.symbols:
            lines = lines.where(normalise_symbol("symbol").isin(list(self.symbols)))
        return lines

    def clean_bars(self) -> DataFrame:
        return bars.clean_bars(self.lines())

    def clean_index(self) -> DataFrame:
        return market.clean_index_bars(read_index_bars(self.spark, self.data_dir))

    # -- written stages ----------------------------------------------------------------

    def _ensure(self, name: str, build, partition_by: tuple[str, ...] = (), rebuild: bool = False) -> DataFrame:
        fp = fingerprint(self.key, name)
        if not rebuild:
            stored = self.store.read(name, fp)
            if stored is not None:
                return stored
        rows = build()
        return self.store.overwrite(rows, name, fp, partition_by)

    def _load(self, rebuild: bool) -> tuple[DataFrame, DataFrame]:
        """Clean bars, written by year, and the quarantine.

        Each reads the raw lines: keeping the bars between two writes takes more room than the lines do.
        """
        # Without the hint, each of many small tasks would write a file into every year.
        by_year = self.clean_bars().withColumn("year", F.year("bar_date")).hint("rebalance", "year")
        clean = self._ensure("clean_bars", lambda: by_year, ("year",), rebuild=rebuild).drop("year")
        return clean, self._ensure("quarantine", lambda: bars.quarantine(self.lines()), rebuild=rebuild)

    def stored_quarantine(self, rebuild: bool = False) -> DataFrame:
        """Rejected lines with their reason, written as a table of their own."""
        return self._load(rebuild)[1]

    def stored_clean_bars(self, rebuild: bool = False) -> DataFrame:
        """Clean bars, written by year; the lines that they leave out go to the quarantine."""
        return self._load(rebuild)[0]

    def stored_clean_index(self, rebuild: bool = False) -> DataFrame:
        """Clean index bars, written with a report of the days that were delivered twice."""
        raw = read_index_bars(self.spark, self.data_dir)
        self._ensure("index_duplicates", lambda: market.index_duplicates(raw), rebuild=rebuild)
        return self._ensure("clean_index", self.clean_index, rebuild=rebuild)

    def adjusted_history(self) -> DataFrame:
        """Rebuilt adjusted closes, written next to the corporate actions that had to be set aside."""
        version = fingerprint(files_version(self.spark, table_path(self.data_dir, "corporate_actions")))
        line = adjustment.timeline(self.stored_clean_bars(), read_corporate_actions(self.spark, self.data_dir)).persist()
        try:
            self._ensure(f"adjustment/{version}/set_aside", lambda: adjustment.set_aside(line))
            return self._ensure(f"adjustment/{version}/history", lambda: adjustment.adjusted_history(line))
        finally:
            line.unpersist()

    def modeling_table(self, rebuild: bool = False) -> DataFrame:
        """The written modelling table (partitioned by year of ``bar_date``).

        Its rows are ten times as wide as the bars, so they are written where they are computed.
        """

        def build() -> DataFrame:
            study = bars.filter_years(self.stored_clean_bars(rebuild))
            joined = modeling.market_features(study, self.stored_clean_index(rebuild), rolling=self.rolling)
            return modeling.packed(modeling.modeling_table(joined)).withColumn("year", F.year("bar_date"))

        # A point-in-time table carries its moment in its name.
        name = "modeling_table" if self.as_of is None else f"modeling_table/as_of={self.as_of}".replace(" ", "T").replace(":", "")
        return modeling.unpacked(self._ensure(name, build, ("year",), rebuild=rebuild).drop("year"))

    def split_rows(self, features_col: str = "features") -> DataFrame:
        """Labelled rows with their split and the labels of all horizons, as a view of the modelling table.

        Only the borders between the splits are stored: a copy of the wide rows would take as
        much room as the table itself.
        """
        labelled = modeling.labelled_rows(self.modeling_table())
        borders = self._ensure("split_borders", lambda: modeling.split_borders(labelled))
        split = modeling.with_split(labelled, borders).select(*SPLIT_COLS)
        return split.withColumn("features", modeling.safe_features(split)) if features_col == "features_safe" else split

    def stored_split_rows(self, rebuild: bool = False) -> DataFrame:
        """The rows of :meth:`split_rows` as a table of their own, written by split."""

        def build() -> DataFrame:
            rows = modeling.with_split(modeling.labelled_rows(self.modeling_table(rebuild=rebuild)))
            return modeling.packed(rows.select(*SPLIT_COLS))

        return modeling.unpacked(self._ensure("learning_rows", build, ("split",), rebuild=rebuild))

    def stored_learning_sets(self, rebuild: bool = False) -> DataFrame:
        """The learning sets of all horizons, as views of :meth:`stored_split_rows`."""
        return self._views(self.stored_split_rows(rebuild))

    def learning_sets(self, features_col: str = "features") -> DataFrame:
        """The learning sets of all horizons, as views of :meth:`split_rows`.

        ``features_col="features_safe"`` gives the sets whose feature arrays hold the
        look-ahead-free lagged labels.
        """
        return self._views(self.split_rows(features_col), features_col)

    @staticmethod
    def _views(split: DataFrame, features_col: str = "features") -> DataFrame:
        views = [modeling.label_view(split, h, LEARNING_EXTRA) for h in config.MODEL_HORIZONS]
        rows = reduce(DataFrame.unionByName, views).select(*LEARNING_COLS)
        return rows if features_col == "features" else rows.withColumnRenamed("features", features_col)

    # -- models ------------------------------------------------------------------------

    def models(
        self,
        presets: dict[str, tuple[int, int]] = config.FOREST_PRESETS,
        features_col: str = "features",
        seed: int = config.FOREST_SEED,
    ) -> dict[str, RandomForestRegressionModel]:
        """Fitted forests per horizon, loaded from the store when already fitted."""
        paths = self.model_paths(presets, features_col, seed)
        return {h: RandomForestRegressionModel.load(path) for h, path in paths.items()}

    def model_paths(
        self,
        presets: dict[str, tuple[int, int]] = config.FOREST_PRESETS,
        features_col: str = "features",
        seed: int = config.FOREST_SEED,
    ) -> dict[str, str]:
        """Folders of the forests of all horizons; those that aren't stored yet are fitted."""
        names = {h: f"models/{features_col}/{h}" for h in presets}
        versions = {h: fingerprint(self.key, names[h], *presets[h], seed) for h in presets}
        paths = {h: self.store.latest(names[h], versions[h]) for h in presets}
        missing = [h for h, path in paths.items() if path is None]
        if not missing:
            return paths
        train = forest.fitting_rows(self.split_rows(features_col).where("split = 'train'")).persist()

        def fitted(h: str) -> str:
            model = forest.fit_label(train, h, *presets[h], seed)
            version, path = self.store.new_version(names[h])
            model.write().save(path)
            self.store.commit(names[h], version, versions[h])
            return path

        try:
            train.count()  # moves the rows once, before the first fits start together
            with ThreadPoolExecutor(max_workers=forest.FITS_AT_ONCE) as pool:
                return paths | dict(zip(missing, pool.map(fitted, missing), strict=True))
        finally:
            train.unpersist()

    def forecasts(self, features_col: str = "features", presets=config.FOREST_PRESETS) -> DataFrame:
        """Train and test predictions of the per-horizon forests, written once for all metrics."""

        def build() -> DataFrame:
            models = self.models(presets, features_col)
            rows = self.learning_sets(features_col=features_col)
            keep = ("pred_daily", "Log_Adj_Close", "persist_change")
            return forest.predict(models, rows, ("train", "test"), features_col, keep=keep)

        return self._ensure(f"forecasts/{features_col}/{fingerprint(sorted(presets.items()))}", build)

    def forecast_ranges(self, features_col: str = "features_safe") -> DataFrame:
        """Forecasts of valid and test rows with their ranges.

        The ranges of leaves and their stretch are written like the forests, to serve new rows too.
        """
        models, rows = self.models(features_col=features_col), self.learning_sets(features_col=features_col)
        leaves = self._ensure(
            f"intervals/{features_col}/leaves", lambda: intervals.leaf_ranges(models, rows, features_col)
        )
        ranges = self._ensure(
            f"intervals/{features_col}/ranges",
            lambda: intervals.raw_ranges(models, rows, leaves, ["valid", "test"], features_col),
        )
        factors = self._ensure(f"intervals/{features_col}/stretch", lambda: intervals.stretch(ranges))
        return intervals.calibrated(ranges, factors)

    # -- points ------------------------------------------------------------------------

    def points(self, name: str, keys: list[tuple], build, schema: str, parallelism: int = 5) -> DataFrame:
        """The rows ``build(*key)`` of all ``keys``. Each is written when it is done, and a
        rerun builds only the missing ones."""
        wanted = {fingerprint(self.key, name, key): key for key in keys}
        done = self.store.committed(name)
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            todo = [(fp, key) for fp, key in wanted.items() if fp not in done]
            list(pool.map(lambda item: self.store.write(build(*item[1]), name, item[0]), todo))
        done = self.store.committed(name) if todo else done
        paths = [self.store.version_path(name, done[fp]) for fp in wanted]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # -- sweeps ------------------------------------------------------------------------

    def sweep(self, name: str, points_of, horizons=config.MODEL_HORIZONS) -> DataFrame:
        """Sweep rows for every horizon; each finished point is stored at once and a
        rerun fits only the points that are not stored yet."""
        stored = f"sweeps/{name}"
        wanted = {
            fingerprint(self.key, stored, h, d, t, config.FOREST_SEED): (h, d, t)
            for h in horizons
            for d, t in points_of(h)
        }
        done = self.store.committed(stored)
        todo = [pt for fp, pt in wanted.items() if fp not in done]
        if todo:
            rows = self.learning_sets()

            def store_point(row):
                fp = fingerprint(self.key, stored, row[0], row[1], row[2], config.FOREST_SEED)
                self.store.write(self.spark.createDataFrame([row], forest.SWEEP_SCHEMA).coalesce(1), stored, fp)

            def sweep_horizon(h):
                points = [(d, t) for hh, d, t in todo if hh == h]
                if points:
                    forest.sweep(rows, h, points, on_point=store_point)

            # Horizons are independent: their sweeps run as concurrent groups of jobs.
            with ThreadPoolExecutor(max_workers=len(horizons)) as pool:
                list(pool.map(sweep_horizon, horizons))
            done = self.store.committed(stored)
        paths = [self.store.version_path(stored, done[fp]) for fp in wanted]
        return self.spark.read.schema(forest.SWEEP_SCHEMA).parquet(*paths)


# ---------------------------------------------------------------------------------------
# Metric tables over forecasts.


def forest_rmse(forecasts: DataFrame) -> DataFrame:
    return evaluate.rmse(forecasts).select("horizon", "split", "n", "rmse")


def forest_levels(forecasts: DataFrame) -> DataFrame:
    return evaluate.rebuild_levels(forecasts.where(F.col("split") == "test"))


def forest_smape_returns(forecasts: DataFrame) -> DataFrame:
    return evaluate.smape(forecasts.where(F.col("split") == "test"), "prediction", "label")


def forest_smape_levels(forecasts: DataFrame) -> DataFrame:
    return evaluate.smape(forest_levels(forecasts), "pred_added", "label_added")


def forest_metrics(forecasts: DataFrame) -> DataFrame:
    """The 20-row metric table: RMSE train/test, SMAPE on returns and on levels."""
    return evaluate.metrics_long(
        forest_rmse(forecasts), forest_smape_returns(forecasts), forest_smape_levels(forecasts), ("train", "test")
    )


def forecast_skill(forest_rmse_rows: DataFrame, persistence_rmse_rows: DataFrame) -> DataFrame:
    f = forest_rmse_rows.where(F.col("split") == "test").select("horizon", "n", F.col("rmse").alias("forest_rmse"))
    p = persistence_rmse_rows.where(F.col("split") == "test").select("horizon", F.col("rmse").alias("persistence_rmse"))
    skill = F.when(F.col("persistence_rmse") != 0, F.lit(1.0) - F.col("forest_rmse") / F.col("persistence_rmse"))
    return f.join(p, "horizon").select("horizon", "n", "forest_rmse", "persistence_rmse", skill.alias("skill"))


def latest_rows(table: DataFrame) -> DataFrame:
    """Each symbol's modelling row with the largest ``bar_date``.

    The newest dates are found without the wide feature arrays, which only the chosen rows need.
    """
    newest = table.groupBy("symbol").agg(F.max("bar_date").alias("bar_date"))
    return table.join(newest, ["symbol", "bar_date"], "left_semi").select("symbol", "bar_date", "features", "Log_Adj_Close")


def latest_forecasts(models: dict[str, RandomForestRegressionModel], table: DataFrame) -> DataFrame:
    """Log prices of every symbol's newest modelling row and its forecasts by the given models."""
    scored = forest.vectors(latest_rows(table))
    for h, model in models.items():  # all models over the same rows, which are computed once
        scored = model.transform(scored, {model.predictionCol: f"change_{h}"})
    changes = [F.struct(F.lit(h).alias("horizon"), F.col(f"change_{h}").alias("pred_change")) for h in models]
    by_horizon = F.array(*changes).cast("array<struct<horizon: string, pred_change: double>>")  # also without models
    out = scored.select("symbol", "bar_date", "Log_Adj_Close", F.inline(by_horizon))
    return out.withColumn("pred_log_price", F.col("Log_Adj_Close") + F.col("pred_change"))


def forecast_latest(models: dict[str, RandomForestRegressionModel], table: DataFrame) -> DataFrame:
    """Forecasts of every symbol's newest modelling row at the modelled horizons."""
    return latest_forecasts(models, table).drop("Log_Adj_Close").withColumn("pred_price", F.exp("pred_log_price"))


# ---------------------------------------------------------------------------------------
# Whole studies.


def run_forecast_study(study: Study) -> DataFrame:
    """Features, learning sets, forests, test predictions, top-10 importances and the
    metrics table, all written; returns the written metrics."""
    study.stored_split_rows()
    forecasts = study.forecasts()
    study._ensure("study/test_predictions", lambda: forest_levels(forecasts), ("horizon",))
    study._ensure("study/importances", lambda: forest.top_importances(forest.importances(study.spark, study.models())))
    return study._ensure("study/metrics", lambda: forest_metrics(forecasts)).select("horizon", "metric", "split", "value")


def run_tuned_study(study: Study) -> DataFrame:
    study.stored_split_rows()
    depth_rows = study.sweep("max_depth", forest.depth_sweep_points)
    tree_rows = study.sweep("num_trees", forest.tree_sweep_points)
    chosen = study._ensure("tuned/best_params", lambda: forest.best_params(depth_rows, tree_rows))
    presets = {r["horizon"]: (int(r["max_depth"]), int(r["num_trees"])) for r in chosen.collect()}
    presets = {h: presets[h] for h in config.MODEL_HORIZONS if h in presets}
    forecasts = study.forecasts(presets=presets)
    study._ensure("tuned/test_predictions", lambda: forest_levels(forecasts))
    study._ensure("tuned/importances", lambda: forest.top_importances(forest.importances(study.spark, study.models(presets))))
    metrics = study._ensure("tuned/metrics", lambda: forest_metrics(forecasts))
    return metrics.join(chosen.select("horizon", "max_depth", "num_trees"), "horizon").select(
        "horizon", "metric", "split", "value", "max_depth", "num_trees"
    )


def run_persistence_study(study: Study) -> DataFrame:
    rows = evaluate.persistence_forecast(study.stored_learning_sets())
    return study._ensure("persistence/metrics", lambda: catalog.persistence_metrics(rows)).select(
        "horizon", "metric", "split", "value"
    )
