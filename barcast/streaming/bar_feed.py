"""The bar feed as a Structured Streaming job.

Raw bar lines are read as a stream with an explicit schema. Every micro-batch is
handled in ``foreachBatch``:

* invalid lines go to the quarantine changes of the batch;
* valid lines are reduced to the newest version per (symbol, bar_date) within the
  batch and written as the batch's clean-bar changes;
* derived per-symbol tables (last close, persistence forecast, backward features,
  forest forecasts) are recomputed for the symbols the batch touched; of the backward
  features, only the rows that the batch can change.

Each output of a batch is a committed table version fingerprinted by the batch id. A
batch that is replayed after a stop writes just the outputs that were not committed, and
the stream's checkpoint makes a restart continue with the next unprocessed lines.
Because "newest version wins" is associative, the current clean table is the same
newest-version reduction over all committed changes, whatever the order and size
of the batches; late corrections simply win by ``as_of``. Every ``COMPACT_EVERY`` batches the
changes so far are reduced to one table, so that no batch reads all earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast import config
from barcast.operators import bars, features
from barcast.operators.persistence import NEEDED_BARS, latest_persistence, newest_bars
from barcast.plans.incremental import LOOK_BACK
from barcast.plans.storage import TableStore
from barcast.sources import BAR_SNAPSHOT_SCHEMA, stream_bar_snapshots

COMPACT_EVERY = 16

# A derived table: name, key columns, function (clean view of touched symbols) -> rows. The view
# also has ``first_change`` and ``last_change``, the first and last day that the batch has bars of.
Derived = tuple[str, tuple[str, ...], Callable[[DataFrame], DataFrame]]


@contextmanager
def _enough_tasks(lines: DataFrame) -> Iterator[None]:
    """Within it, a shuffle of ``lines`` gives no task more than about ``bars.LINES_PER_TASK`` of them.

    A batch can be the whole history of a feed, and a task remembers each bar that it has seen.
    """
    conf, setting = lines.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(setting)
    conf.set(setting, max(int(before), lines.count() // bars.LINES_PER_TASK + 1))
    try:
        yield
    finally:
        conf.set(setting, before)


class BarFeed:
    """Keeps clean bars, quarantine and derived tables current from a stream of lines."""

    def __init__(
        self,
        spark: SparkSession,
        source_path: str,
        store: TableStore,
        name: str = "bar_feed",
        derived: tuple[Derived, ...] = (),
        max_files_per_trigger: int | None = None,
    ):
        self.spark = spark
        self.source_path = source_path
        self.store = store
        self.name = name
        self.derived = derived
        self.max_files_per_trigger = max_files_per_trigger

    # -- names -------------------------------------------------------------------------

    def _table(self, part: str) -> str:
        return f"streams/{self.name}/{part}"

    @property
    def checkpoint(self) -> str:
        return f"{self.store.root}/streams/{self.name}/checkpoint"

    # -- running -----------------------------------------------------------------------

    def stream(self) -> DataFrame:
        return stream_bar_snapshots(self.spark, self.source_path, self.max_files_per_trigger)

    def run_available(self) -> None:
        """Process every line available now, then stop (resumes from the checkpoint)."""
        query = (
            self.stream()
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id:012d}"

        def written(part: str, build: Callable[[], DataFrame]) -> DataFrame:
            """The batch's rows of one output, written unless an earlier try has done so."""
            stored = self.store.read(self._table(part), tag)
            if stored is not None:
                return stored
            return self.store.overwrite(build().withColumn("batch_id", F.lit(batch_id)), self._table(part), tag)

        lines = lines.persist()
        with _enough_tasks(lines):
            written("quarantine_changes", lambda: bars.quarantine(lines))
            versions = written("clean_changes", lambda: bars.latest_versions(bars.valid_lines(lines)))
        lines.unpersist()
        if self.derived:
            days = F.min("bar_date").alias("first_change"), F.max("bar_date").alias("last_change")
            view = self.clean_view().join(versions.groupBy("symbol").agg(*days), "symbol").persist()
            for name, _, build in self.derived:
                written(f"{name}_changes", lambda: build(view))
            view.unpersist()
        if (batch_id + 1) % COMPACT_EVERY == 0:
            written("clean_compacted", self.clean_view)

    # -- views -------------------------------------------------------------------------

    def _changes(self, part: str, compacted: str | None = None) -> DataFrame | None:
        """All committed changes; those up to the newest table in ``compacted`` are read from it."""
        reduced = self.store.committed(self._table(compacted)) if compacted else {}
        upto = max(reduced, default="")
        paths = [self.store.version_path(self._table(compacted), reduced[upto])] if upto else []
        done = self.store.committed(self._table(part))
        paths += [self.store.version_path(self._table(part), v) for tag, v in done.items() if tag > upto]
        return self.spark.read.parquet(*paths) if paths else None

    def clean_view(self) -> DataFrame:
        """Current clean bars: newest version per bar over all committed changes."""
        changes = self._changes("clean_changes", "clean_compacted")
        if changes is None:
            return bars.clean_bars(self.spark.createDataFrame([], BAR_SNAPSHOT_SCHEMA))
        return bars.latest_versions(changes.drop("batch_id"))

    def quarantine_view(self) -> DataFrame:
        changes = self._changes("quarantine_changes")
        cols = ("snap_id", "symbol", "trade_date", "reason", "as_of", "source_file")
        if changes is None:
            return bars.quarantine(self.spark.createDataFrame([], BAR_SNAPSHOT_SCHEMA))
        return changes.select(*cols).dropDuplicates(["snap_id"])

    def derived_view(self, name: str) -> DataFrame:
        """Current rows of a derived table: per key, the row of the newest batch."""
        key = next(k for n, k, _ in self.derived if n == name)
        changes = self._changes(f"{name}_changes")
        if changes is None:
            raise RuntimeError(f"no batch of {self.name} has produced {name} yet")
        cols = [c for c in changes.columns if c != "batch_id"]
        newest = F.max_by(F.struct(*cols), "batch_id")
        return changes.groupBy(*key).agg(newest.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------------------------------
# Derived per-symbol tables; each takes the current clean bars of the touched symbols.


def last_close(view: DataFrame) -> DataFrame:
    """Newest trading day per symbol with its adjusted close and publication time."""
    best = F.max_by(F.struct("bar_date", "adj_close", "as_of"), "bar_date")
    return view.groupBy("symbol").agg(best.alias("r")).select(
        "symbol", F.col("r.bar_date").alias("bar_date"), F.col("r.adj_close").alias("adj_close"), F.col("r.as_of").alias("as_of")
    )


def persistence_latest(view: DataFrame) -> DataFrame:
    return latest_persistence(newest_bars(view, NEEDED_BARS))


def backward_features(view: DataFrame) -> DataFrame:
    """Rows from each symbol's first changed bar to ``LOOK_BACK`` bars after its last one.

    No other row reads a changed bar, and these read no more than ``LOOK_BACK`` bars before them.
    """
    series = Window.partitionBy("symbol")
    place = F.row_number().over(series.orderBy("bar_date"))
    since_first = place - F.count_if(F.col("bar_date") < F.col("first_change")).over(series)
    since_last = place - F.count_if(F.col("bar_date") <= F.col("last_change")).over(series)
    rows = bars.filter_years(view).withColumns({"since_first": since_first, "since_last": since_last})
    rows = rows.where((F.col("since_first") > -LOOK_BACK) & (F.col("since_last") <= LOOK_BACK))
    rows = features.add_logs(rows).select("symbol", "bar_date", "since_first", *config.LOG_COLS)
    rows = features.add_backward(rows, rolling="grouped").where("since_first > 0")  # as in whole tables
    return rows.select("symbol", "bar_date", *config.BACKWARD_COLS).na.fill(0.0)


def forest_latest(models, clean_index: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Forecasts of the newest modelling row per touched symbol with fixed stored models."""
    from barcast.operators import modeling
    from barcast.plans.study import forecast_latest

    def build(view: DataFrame) -> DataFrame:
        joined = modeling.market_features(bars.filter_years(view), clean_index)
        return forecast_latest(models, modeling.modeling_table(joined))

    return build


LAST_CLOSE: Derived = ("last_close", ("symbol",), last_close)
PERSISTENCE: Derived = ("persistence_forecast", ("symbol", "horizon"), persistence_latest)
BACKWARD: Derived = ("backward_features", ("symbol", "bar_date"), backward_features)

STREAM_HORIZONS = config.MODEL_HORIZONS
