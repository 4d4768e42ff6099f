"""Incremental maintenance: merge bar deliveries into the clean table, refresh features.

The clean bar table is stored by year of ``bar_date``; each year partition is a
versioned folder and a small manifest (one row per year) names the current version
of every partition. A delivery rewrites only the years it touches: the new version of
a year is the newest-version reduction of its stored rows and the delivery's valid
lines of that year. The manifest of the merged table is committed under the
delivery's id, so a restarted merge of the same delivery is recognised and skipped,
and merging the same lines again changes nothing (newest version wins either way).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast import config
from barcast.functions.joins import sized_broadcast
from barcast.operators import bars, market, modeling
from barcast.plans.storage import TableStore

MANIFEST_SCHEMA = "year int, path string"
# Bars after a row that its labels read, and before it that its features read (the longest
# trailing frame over returns, which themselves reach back a few bars).
LOOK_AHEAD = max(config.HORIZONS.values())
LOOK_BACK = max(k for _, k in config.FRAMES) + max(config.RETURN_SPECS[0][1:])


class CleanBarTable:
    """Clean bars by year with versioned partitions and a committed manifest."""

    def __init__(self, store: TableStore, name: str = "clean_bar_table"):
        self.store = store
        self.spark = store.spark
        self.name = name

    @property
    def _manifest(self) -> str:
        return f"{self.name}/manifest"

    def manifest(self) -> dict[int, str]:
        df = self.store.read(self._manifest)
        if df is None:
            return {}
        return {r["year"]: r["path"] for r in df.collect()}

    def merged_deliveries(self) -> set[str]:
        return self.store.fingerprints(self._manifest)

    def read(self) -> DataFrame:
        parts = self.manifest()
        if not parts:
            return bars.clean_bars(self.spark.createDataFrame([], read_schema()))
        return self.spark.read.parquet(*parts.values()).select(*bars.CLEAN_BAR_COLS)

    def merge(self, delivery: DataFrame, delivery_id: str) -> DataFrame:
        """Merge a delivery of raw lines (quarantining its invalid lines); idempotent."""
        if delivery_id in self.merged_deliveries():
            return self.read()
        self.store.write(bars.quarantine(delivery), f"{self.name}/quarantine", delivery_id)
        versions = bars.latest_versions(bars.valid_lines(delivery)).withColumn("year", F.year("bar_date")).persist()
        years = [r["year"] for r in versions.select("year").distinct().collect()]
        parts = self.manifest()
        for y in sorted(years):
            incoming = versions.where(F.col("year") == y).drop("year")
            if y in parts:
                incoming = incoming.unionByName(self.spark.read.parquet(parts[y]).select(*bars.CLEAN_BAR_COLS))
            _, path = self.store.new_version(f"{self.name}/year={y}")
            bars.latest_versions(incoming).write.mode("errorifexists").parquet(path)
            parts[y] = path
        manifest = self.spark.createDataFrame(sorted(parts.items()), MANIFEST_SCHEMA).coalesce(1)
        self.store.write(manifest, self._manifest, delivery_id)
        versions.unpersist()
        return self.read()


def read_schema():
    from barcast.sources import BAR_SNAPSHOT_SCHEMA

    return BAR_SNAPSHOT_SCHEMA


def modeling_rows(clean: DataFrame, clean_index: DataFrame) -> DataFrame:
    """Modelling table rows from clean bars and clean index bars."""
    table = modeling.modeling_table(modeling.market_features(bars.filter_years(clean), clean_index))
    return table.drop(*modeling.OUTCOME_COLS)  # a stored table keeps its columns


def affected_bars(study_bars: DataFrame, changed: DataFrame) -> DataFrame:
    """The bars that rows changed by a delivery are computed from.

    ``changed`` has the ``first_change`` of each symbol of the delivery. Rows from
    ``LOOK_AHEAD`` bars before it on may change, which ``affected`` marks; the ``LOOK_BACK``
    bars before those only feed them.
    """
    series = Window.partitionBy("symbol")
    rows = study_bars.join(changed, "symbol")
    rows = rows.withColumn("place", F.row_number().over(series.orderBy("bar_date")))
    rows = rows.withColumn("same", F.count(F.when(F.col("bar_date") < F.col("first_change"), 1)).over(series))
    rows = rows.withColumn("affected", F.col("place") > F.col("same") - LOOK_AHEAD)
    return rows.where(F.col("place") > F.col("same") - LOOK_AHEAD - LOOK_BACK).drop("place", "same", "first_change")


class FeatureTable:
    """The stored modelling table, of which a delivery replaces just what it can change.

    Like the clean bars, the table is kept by year, and a small manifest names the folder of
    each year. All manifests stay readable, so that versions can be compared.
    """

    def __init__(self, store: TableStore, bars_table: CleanBarTable, name: str = "feature_table"):
        self.store = store
        self.spark = store.spark
        self.bars_table = bars_table
        self.name = name

    @property
    def _manifest(self) -> str:
        return f"{self.name}/manifest"

    def _years(self, version_id: str | None = None) -> dict[int, str]:
        manifest = self.store.read(self._manifest, version_id)
        return {} if manifest is None else {r["year"]: r["path"] for r in manifest.collect()}

    def read_whole(self, version_id: str | None = None) -> DataFrame | None:
        """The modelling table, which also has log prices and the labels known at each row:
        the newest, or that of a given build or delivery. None before the first."""
        written = self.store.read(self.name)
        if written is None:
            return None
        paths, schema = self._years(version_id).values(), written.drop("year").schema
        stored = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return modeling.unpacked(stored)

    def read(self, version_id: str | None = None) -> DataFrame:
        """The modelling view of :meth:`read_whole`."""
        return modeling.modeling_view(self.read_whole(version_id))

    def _replace_years(self, rows: DataFrame, first_year: int, version_id: str) -> None:
        """Commit a version whose years from ``first_year`` on are ``rows``."""
        by_year = modeling.packed(rows).withColumn("year", F.year("bar_date"))
        path = self.store.write(by_year, self.name, version_id, ("year",))
        years = {y: p for y, p in self._years().items() if y < first_year}
        written = self.spark.read.schema(by_year.schema).parquet(path).select("year").distinct().collect()
        years |= {r["year"]: f"{path}/year={r['year']}" for r in written}
        self._commit(years, version_id)

    def _commit(self, years: dict[int, str], version_id: str) -> None:
        manifest = self.spark.createDataFrame(sorted(years.items()), MANIFEST_SCHEMA).coalesce(1)
        self.store.write(manifest, self._manifest, version_id)

    def build(self, clean_index: DataFrame, build_id: str) -> DataFrame:
        """Full build from the current clean table, unless ``build_id`` is committed."""
        if build_id not in self.store.fingerprints(self._manifest):
            self._replace_years(modeling_rows(self.bars_table.read(), clean_index), config.STUDY_FIRST_YEAR, build_id)
        return self.read()

    def refresh(self, delivery: DataFrame, clean_index: DataFrame, delivery_id: str) -> DataFrame:
        """Merge ``delivery`` into the clean bars and recompute the rows it can change: those
        of its symbols from ``LOOK_AHEAD`` bars before their first changed bar on. Years before
        all of these are not read. Equal to a full rebuild over all lines."""
        if delivery_id in self.store.fingerprints(self._manifest):
            return self.read()
        changed = bars.valid_lines(delivery).groupBy("symbol").agg(F.min("bar_date").alias("first_change"))
        clean = self.bars_table.merge(delivery, delivery_id)
        needed = affected_bars(bars.filter_years(clean), changed)
        starts = needed.where("affected").groupBy("symbol").agg(F.min("bar_date").alias("start")).persist()
        first_year = starts.agg(F.min(F.year("start"))).first()[0]
        stored = self.read_whole()
        if first_year is None and stored is not None:  # no bar of the study years has changed
            self._commit(self._years(), delivery_id)
            return self.read()
        first_year = first_year or config.STUDY_FIRST_YEAR
        by_symbol = sized_broadcast(starts)  # so that the wide rows stay where they are
        rows = modeling_rows(needed, clean_index).join(by_symbol, "symbol").where("bar_date >= start").drop("start")
        if stored is not None:
            later = stored.where(F.col("bar_date") >= date(first_year, 1, 1)).join(by_symbol, "symbol", "left")
            rows = rows.unionByName(later.where("start is null or bar_date < start").drop("start"))
        self._replace_years(rows, first_year, delivery_id)
        starts.unpersist()
        return self.read()


def clean_index_of(index_raw: DataFrame) -> DataFrame:
    return market.clean_index_bars(index_raw)
