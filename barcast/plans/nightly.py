"""The operating job for every new delivery of bar lines.

A run merges the delivery into the stored bars, updates the features, forecasts from the
newest row of each symbol and adds these forecasts to a history, in which outcomes are
filled in as they arrive. The forests are fitted by the first run and kept. Each step is
committed under the number of its run, so a run that was stopped goes on where it ended,
and repeating a finished one changes nothing.
"""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast import config
from barcast.operators import bars, features, forest, modeling
from barcast.plans.incremental import CleanBarTable, FeatureTable
from barcast.plans.storage import TableStore
from barcast.plans.study import latest_forecasts

FORECAST_SCHEMA = "run int, symbol string, horizon string, bar_date date, log_price double, pred_log_price double"


class NightlyJob:
    """Bars, features, forests and forecasts of one panel, kept current run by run."""

    def __init__(self, store: TableStore, name: str = "nightly"):
        self.store = store
        self.name = name
        self.bars = CleanBarTable(store, f"{name}/bars")
        self.features = FeatureTable(store, self.bars, f"{name}/features")

    def run(self, number: int, delivery: DataFrame, clean_index: DataFrame) -> DataFrame:
        """Handle a delivery of raw lines; returns the history of forecasts with outcomes."""
        tag, forecasts, history = f"run-{number}", f"{self.name}/forecasts", f"{self.name}/history"
        if tag not in self.store.committed(forecasts):
            self.features.refresh(delivery, clean_index, tag)
            table = self.features.read_whole()
            table = table.withColumn("features", modeling.safe_features(table))
            made = latest_forecasts(self._forests(table), table).select(
                F.lit(number).alias("run"), "symbol", "horizon", "bar_date", F.col("Log_Adj_Close").alias("log_price"), "pred_log_price"
            )
            self.store.write(made, forecasts, tag)
        if tag not in self.store.committed(history):
            self.store.write(self._with_outcomes(), history, tag)
        return self.store.read(history)

    def _forests(self, table: DataFrame) -> dict[str, RandomForestRegressionModel]:
        """The kept forests; those that are missing are fitted on the train rows of ``table``."""
        train, models = None, {}
        for h, preset in config.FOREST_PRESETS.items():
            name = f"{self.name}/forests/{h}"
            path = self.store.latest(name)
            if path is None:
                # The rows are split and moved once for all horizons.
                train = train or self._train_rows(table).persist()
                if train.isEmpty():
                    continue  # nothing to learn from yet: a later run fits it
                version, path = self.store.new_version(name)
                forest.fit_label(train, h, *preset).write().save(path)
                self.store.commit(name, version)
            models[h] = RandomForestRegressionModel.load(path)
        if train is not None:
            train.unpersist()
        return models

    @staticmethod
    def _train_rows(table: DataFrame) -> DataFrame:
        return forest.fitting_rows(modeling.with_split(modeling.labelled_rows(table)).where("split = 'train'"))

    def _with_outcomes(self) -> DataFrame:
        """All forecasts with the log price that the symbol had ``h`` bars later, if it is known."""
        spark, name = self.store.spark, f"{self.name}/forecasts"
        paths = [self.store.version_path(name, v) for v in self.store.committed(name).values()]
        made = spark.read.schema(FORECAST_SCHEMA).parquet(*paths)
        prices = features.add_logs(bars.filter_years(self.bars.read()))
        series = Window.partitionBy("symbol").orderBy("bar_date")
        later = [
            F.struct(F.lit(h).alias("horizon"), F.lead("Log_Adj_Close", config.HORIZONS[h]).over(series).alias("actual_log_price"))
            for h in config.MODEL_HORIZONS
        ]
        # Only bars that a forecast started from are of use, before they are repeated per horizon.
        outcomes = prices.select("symbol", "bar_date", F.array(*later).alias("later"))
        outcomes = outcomes.join(made.select("symbol", "bar_date").distinct(), ["symbol", "bar_date"], "left_semi")
        outcomes = outcomes.select("symbol", "bar_date", F.inline("later"))
        return made.join(outcomes, ["symbol", "bar_date", "horizon"], "left").select(
            "run", "symbol", "horizon", "bar_date", "log_price", "pred_log_price", "actual_log_price"
        )
