"""Forecasts scored: persistence baseline, RMSE, SMAPE and rebuilt log price levels.

Metrics are grouped aggregations (``sum``/``count`` combine map-side), so one job
scores all horizons and splits at once; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast import config
from barcast.functions import smape_term, squared_error

FORECAST_COLS = ("symbol", "bar_date", "horizon", "split", "label", "prediction")
LEVEL_COLS = ("symbol", "bar_date", "horizon", "prediction", "label", "pred_added", "label_added")


def persistence_forecast(labels: DataFrame) -> DataFrame:
    """Persistence rule: the change over the next h rows equals the change over the last
    h rows (0 when the series has fewer than h earlier rows)."""
    return labels.withColumn("prediction", F.col("persist_change"))


def rmse(forecasts: DataFrame, by: tuple[str, ...] = ("horizon", "split")) -> DataFrame:
    """Root mean squared error and row count per group."""
    return forecasts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(squared_error("label", "prediction"))).alias("rmse"),
    )


def smape(rows: DataFrame, prediction: str, label: str, count_mode: str = "all") -> DataFrame:
    """SMAPE in percent per horizon on log values exponentiated.

    ``all`` divides by every row of the horizon (a null term adds nothing but counts),
    ``nonnull`` only by rows where both values exist (null when there are none).
    """
    term = smape_term(prediction, label)
    both = F.col(prediction).isNotNull() & F.col(label).isNotNull()
    if count_mode == "all":
        n = F.count(F.lit(1))
    elif count_mode == "nonnull":
        n = F.count(F.when(both, 1))
    else:
        raise ValueError(f"unknown count mode {count_mode!r}")
    agg = rows.groupBy("horizon").agg(n.alias("n"), F.sum(term).alias("s"))
    return agg.select(
        "horizon",
        "n",
        F.when(F.col("n") > 0, F.lit(100.0) * F.coalesce(F.col("s"), F.lit(0.0)) / F.col("n")).alias("smape"),
    )


def rebuild_levels(test_rows: DataFrame) -> DataFrame:
    """Predicted and actual future log levels, based on the previous test row's
    ``pred_daily`` (the log price of the current row); null on a symbol's first test row."""
    w = Window.partitionBy("symbol", "horizon").orderBy("bar_date")
    base = F.lag("pred_daily", 1).over(w)
    return test_rows.select(
        "symbol",
        "bar_date",
        "horizon",
        "prediction",
        "label",
        (F.col("prediction") + base).alias("pred_added"),
        (F.col("label") + base).alias("label_added"),
    )


def rebuild_levels_direct(test_rows: DataFrame) -> DataFrame:
    """Future log levels from each row's own log price: never null."""
    return test_rows.select(
        "symbol",
        "bar_date",
        "horizon",
        "prediction",
        "label",
        (F.col("prediction") + F.col("Log_Adj_Close")).alias("pred_added"),
        (F.col("label") + F.col("Log_Adj_Close")).alias("label_added"),
    )


def metric_grid(spark, splits_by_metric: dict[str, tuple[str, ...]], horizons=config.MODEL_HORIZONS) -> DataFrame:
    rows = [(h, m, s) for h in horizons for m, splits in splits_by_metric.items() for s in splits]
    return spark.createDataFrame(rows, "horizon string, metric string, split string")


def metrics_long(rmse_rows: DataFrame, smape_returns: DataFrame, smape_levels: DataFrame, rmse_splits: tuple[str, ...]) -> DataFrame:
    """One long table (horizon, metric, split, value) over the full grid of metrics;
    a metric without rows has value null."""
    spark = rmse_rows.sparkSession
    grid = metric_grid(spark, {"rmse": rmse_splits, "smape_returns": ("test",), "smape_levels": ("test",)})
    values = (
        rmse_rows.select("horizon", F.lit("rmse").alias("metric"), "split", F.col("rmse").alias("value"))
        .unionByName(smape_returns.select("horizon", F.lit("smape_returns").alias("metric"), F.lit("test").alias("split"), F.col("smape").alias("value")))
        .unionByName(smape_levels.select("horizon", F.lit("smape_levels").alias("metric"), F.lit("test").alias("split"), F.col("smape").alias("value")))
    )
    return grid.join(values, ["horizon", "metric", "split"], "left").select("horizon", "metric", "split", "value")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB), on top of the modelling CTEs.


def _sql():
    from barcast.operators.modeling import MODELING_CTES_SQL

    base = MODELING_CTES_SQL + """,
persistence AS (SELECT symbol, bar_date, horizon, split, label, persist_change AS prediction, pred_daily, Log_Adj_Close FROM label_rows),
persist_levels AS (
  SELECT symbol, bar_date, horizon, prediction, label,
         prediction + lag(pred_daily) OVER (PARTITION BY symbol, horizon ORDER BY bar_date) AS pred_added,
         label + lag(pred_daily) OVER (PARTITION BY symbol, horizon ORDER BY bar_date) AS label_added
  FROM persistence WHERE split = 'test'
)"""

    def smape_expr(p: str, l: str) -> str:
        return f"abs(exp({p}) - exp({l})) / ((abs(exp({p})) + abs(exp({l}))) / 2)"

    out = {
        "persistence_forecast": base + "\nSELECT symbol, bar_date, horizon, split, label, prediction FROM persistence",
        "rmse_persistence": base
        + "\nSELECT horizon, split, CAST(count(*) AS BIGINT) AS n, sqrt(avg(power(label - prediction, 2))) AS rmse FROM persistence GROUP BY horizon, split",
        "rmse_by_symbol_persistence": base
        + "\nSELECT symbol, horizon, split, CAST(count(*) AS BIGINT) AS n, sqrt(avg(power(label - prediction, 2))) AS rmse FROM persistence GROUP BY symbol, horizon, split",
        "rebuild_levels_persistence": base + "\nSELECT * FROM persist_levels",
        "smape_returns_persistence": base
        + f"\nSELECT horizon, CAST(count(*) AS BIGINT) AS n, 100 * sum({smape_expr('prediction', 'label')}) / count(*) AS smape FROM persistence WHERE split = 'test' GROUP BY horizon",
        "smape_levels_persistence": base
        + f"\nSELECT horizon, CAST(count(*) AS BIGINT) AS n, 100 * coalesce(sum({smape_expr('pred_added', 'label_added')}), 0) / count(*) AS smape FROM persist_levels GROUP BY horizon",
        "smape_levels_nonnull": base
        + f"""
SELECT horizon, CAST(count(*) FILTER (WHERE pred_added IS NOT NULL AND label_added IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN count(*) FILTER (WHERE pred_added IS NOT NULL AND label_added IS NOT NULL) > 0
            THEN 100 * coalesce(sum({smape_expr('pred_added', 'label_added')}), 0)
                 / count(*) FILTER (WHERE pred_added IS NOT NULL AND label_added IS NOT NULL) END AS smape
FROM persist_levels GROUP BY horizon""",
        "rebuild_levels_direct": base
        + "\nSELECT symbol, bar_date, horizon, prediction, label, prediction + Log_Adj_Close AS pred_added, label + Log_Adj_Close AS label_added FROM persistence WHERE split = 'test'",
    }
    out["forecast_study_persistence"] = base + f""",
grid AS (
  SELECT h.horizon, m.metric, m.split FROM (VALUES ('daily'), ('weekly'), ('biweekly'), ('monthly'), ('quarterly')) h(horizon)
  CROSS JOIN (VALUES ('rmse', 'train'), ('rmse', 'valid'), ('rmse', 'test'), ('smape_returns', 'test'), ('smape_levels', 'test')) m(metric, split)
),
vals AS (
  SELECT horizon, 'rmse' AS metric, split, sqrt(avg(power(label - prediction, 2))) AS value FROM persistence GROUP BY horizon, split
  UNION ALL
  SELECT horizon, 'smape_returns', 'test', 100 * sum({smape_expr('prediction', 'label')}) / count(*) FROM persistence WHERE split = 'test' GROUP BY horizon
  UNION ALL
  SELECT horizon, 'smape_levels', 'test', 100 * coalesce(sum({smape_expr('pred_added', 'label_added')}), 0) / count(*) FROM persist_levels GROUP BY horizon
)
SELECT g.horizon, g.metric, g.split, v.value FROM grid g LEFT JOIN vals v USING (horizon, metric, split)"""
    return out


PERSISTENCE_SQL: dict[str, str] = _sql()
PERSISTENCE_FORECAST_SQL = PERSISTENCE_SQL["persistence_forecast"]
RMSE_PERSISTENCE_SQL = PERSISTENCE_SQL["rmse_persistence"]
RMSE_BY_SYMBOL_PERSISTENCE_SQL = PERSISTENCE_SQL["rmse_by_symbol_persistence"]
REBUILD_LEVELS_PERSISTENCE_SQL = PERSISTENCE_SQL["rebuild_levels_persistence"]
SMAPE_RETURNS_PERSISTENCE_SQL = PERSISTENCE_SQL["smape_returns_persistence"]
SMAPE_LEVELS_PERSISTENCE_SQL = PERSISTENCE_SQL["smape_levels_persistence"]
SMAPE_LEVELS_NONNULL_SQL = PERSISTENCE_SQL["smape_levels_nonnull"]
REBUILD_LEVELS_DIRECT_SQL = PERSISTENCE_SQL["rebuild_levels_direct"]
FORECAST_STUDY_PERSISTENCE_SQL = PERSISTENCE_SQL["forecast_study_persistence"]
