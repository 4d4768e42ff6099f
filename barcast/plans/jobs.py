"""Named model and study jobs over a data folder: ``(spark, data_dir) -> DataFrame``.

They run through :class:`barcast.plans.study.Study`, so every stage is written once
per input and code version and reused by the jobs that follow (the feature table, the
learning sets and each fitted forest are shared by all of them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast import config
from barcast.operators import chains, drift, evaluate, explain, forest, modeling, significance, symbol_forest
from barcast.plans import study as st
from barcast.plans.storage import use_checkpoints
from barcast.plans.study import Study
from barcast.sources import read_delistings

FORECAST_COLS = ("symbol", "bar_date", "horizon", "split", "label", "prediction")


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars, written by year, with the rejected lines in a quarantine."""
    return Study(spark, data_dir).stored_clean_bars()


def quarantine_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected bar lines with the first reason, written as a table."""
    return Study(spark, data_dir).stored_quarantine()


def load_index_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean index bars, written with a report of repeated days."""
    return Study(spark, data_dir).stored_clean_index()


def adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted closes rebuilt from splits and dividends, beside those that the vendor delivered."""
    return Study(spark, data_dir).adjusted_history()


def chained_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of merged companies and their successors as one price series each."""
    use_checkpoints(spark)
    return chains.chained_series(Study(spark, data_dir).stored_clean_bars(), read_delistings(spark, data_dir))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole feature job: validate, feature, join with the market and write the
    modelling table (rebuilt and atomically replaced on every run)."""
    return modeling.modeling_view(Study(spark, data_dir).modeling_table(rebuild=True))


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training-set job: labelled, time-split learning sets for five horizons."""
    rows = Study(spark, data_dir).stored_learning_sets(rebuild=True)
    return rows.select("symbol", "bar_date", "horizon", "split", "features", "label")


def features_as_of(spark: SparkSession, data_dir: str, moment: str = config.AS_OF_DEFAULT) -> DataFrame:
    """Point-in-time modelling table from the bars as known at ``moment`` (UTC)."""
    return modeling.modeling_view(Study(spark, data_dir, as_of=moment).modeling_table())


def forest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).forecasts().select(*FORECAST_COLS)


def forest_forecasts_no_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forests on feature arrays whose lagged labels end at the row's own date."""
    return Study(spark, data_dir).forecasts(features_col="features_safe").select(*FORECAST_COLS)


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.forest_levels(Study(spark, data_dir).forecasts())


def forest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row forecasts of one forest per symbol and horizon, each fitted on that
    symbol's own train rows (the single-series study run over the whole panel)."""
    return symbol_forest.panel_forecasts(Study(spark, data_dir).split_rows())


def forest_per_symbol_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of per-symbol and pooled forests on the same test rows, and which are lower."""
    study = Study(spark, data_dir)
    pooled = study.forecasts().where("split = 'test'")
    own = symbol_forest.panel_forecasts(study.split_rows())
    own = own.select("symbol", "bar_date", "horizon", F.col("prediction").alias("own"))
    alone = pooled.join(own, ["symbol", "bar_date", "horizon"]).withColumn("prediction", F.col("own")).drop("own")

    def test_metrics(forecasts: DataFrame, name: str) -> DataFrame:
        return st.forest_metrics(forecasts).where("split = 'test'").select("horizon", "metric", F.col("value").alias(name))

    rows = pooled.groupBy("horizon").agg(F.count("*").alias("n"))
    both = test_metrics(alone, "per_symbol").join(test_metrics(pooled, "pooled"), ["horizon", "metric"]).join(rows, "horizon")
    better = F.when(F.col("per_symbol") < F.col("pooled"), "per_symbol").when(F.col("per_symbol") > F.col("pooled"), "pooled")
    return both.select("horizon", "metric", "n", "per_symbol", "pooled", better.alias("better"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input moved between the train and the test period."""
    return drift.feature_drift(Study(spark, data_dir).split_rows())


def forest_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.forest_rmse(Study(spark, data_dir).forecasts())


def forest_rmse_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.rmse(Study(spark, data_dir).forecasts(), by=("symbol", "horizon", "split")).select(
        "symbol", "horizon", "split", "n", "rmse"
    )


def forest_smape_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.forest_smape_returns(Study(spark, data_dir).forecasts())


def forest_smape_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.forest_smape_levels(Study(spark, data_dir).forecasts())


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.forest_metrics(Study(spark, data_dir).forecasts())


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    persistence = evaluate.rmse(evaluate.persistence_forecast(study.learning_sets()))
    return st.forecast_skill(st.forest_rmse(study.forecasts()), persistence)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest.top_importances(forest.importances(spark, Study(spark, data_dir).models()))


def feature_importances_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest.importances(spark, Study(spark, data_dir).models())


def forecast_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-row forecasts per symbol and horizon with the stored forests, written."""
    study = Study(spark, data_dir)
    models = study.models()
    return study._ensure("forecast_latest", lambda: st.forecast_latest(models, study.modeling_table()))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts with a range that holds about 80 % of the outcomes."""
    return Study(spark, data_dir).forecast_ranges()


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature adds to the forecast of every symbol's newest row."""
    study = Study(spark, data_dir)
    forests = {h: explain.forest_paths(spark.read.parquet(f"{path}/data")) for h, path in study.model_paths().items()}
    return explain.contributions(st.latest_rows(study.modeling_table()), forests)


def forecast_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the leak-free forests beat persistence on test rows by more than luck."""
    rows = Study(spark, data_dir).forecasts(features_col="features_safe").where("split = 'test'")
    return significance.forecast_gain(rows, "prediction", "persist_change")


def sweep_max_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).sweep("max_depth", forest.depth_sweep_points)


def sweep_num_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).sweep("num_trees", forest.tree_sweep_points)


def sweep_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint depth x trees grid per horizon (500 points), resumable point by point."""
    return Study(spark, data_dir).sweep("grid", forest.grid_points)


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return forest.best_params(
        study.sweep("max_depth", forest.depth_sweep_points), study.sweep("num_trees", forest.tree_sweep_points)
    )


def forecast_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.run_forecast_study(Study(spark, data_dir))


def forecast_study_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.run_tuned_study(Study(spark, data_dir))


def forecast_study_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.run_persistence_study(Study(spark, data_dir))


def single_symbol_study(spark: SparkSession, data_dir: str, symbol: str = "KWRX") -> DataFrame:
    """The study of one series against the broad index, as a single-asset notebook would."""
    return st.run_forecast_study(Study(spark, data_dir, symbols=(symbol,)))


def persistence_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and horizon, the persistence forecast of the log price h rows after the
    newest clean bar (batch form of the streaming job)."""
    from barcast.operators.persistence import latest_persistence
    from barcast.plans import catalog

    return latest_persistence(catalog.clean(spark, data_dir))



def _as_of_sql() -> str:
    from barcast.operators.modeling import MODELING_VIEW_SQL

    return MODELING_VIEW_SQL.replace(
        "FROM bar_snapshots", "FROM bar_snapshots WHERE as_of <= TIMESTAMPTZ '2012-06-30 00:00:00+00'", 1
    )


# Reference SQL (DuckDB): the modelling view over the lines known at the default moment.
FEATURES_AS_OF_SQL = _as_of_sql()
