"""Versioned table storage under the cluster's shared checkpoint folder.

Every written table lives in ``<root>/<name>/_v/<version>`` and becomes visible only
when a commit record is appended to ``<root>/<name>/_commits``. Writers never touch an
existing version, so a stop mid-write leaves at most an uncommitted folder that no
reader sees, and an overwrite is atomic for readers: they resolve the newest commit.
Commit records carry the table's schema, so that an empty table can be read back, and a
fingerprint. For stages that can be recomputed it covers the version of the input files,
the parameters and the code, so a rerun reuses committed work (finished horizons, sweep
points) but never output of other data or older code. State that can't be recomputed
(streams, merged deliveries) is named by batch or delivery and outlives code changes.

The root is read from ``spark.checkpoint.dir`` (a shared folder on a cluster); nothing
is written to machine-local temporary folders.
"""

from __future__ import annotations

import hashlib
import json
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _code_fingerprint() -> str:
    """Hash of the code that stored stages depend on; the corpus operators are no part of it."""
    h = hashlib.sha1()
    pkg = Path(__file__).resolve().parents[1]
    for p in sorted(p for p in pkg.rglob("*.py") if "llm" not in p.relative_to(pkg).parts):
        h.update(p.relative_to(pkg).as_posix().encode())
        h.update(p.read_bytes())
    return h.hexdigest()[:12]


CODE_FINGERPRINT = _code_fingerprint()


def fingerprint(*parts: object) -> str:
    """Stable short hash of the given parts and of the library code."""
    h = hashlib.sha1(CODE_FINGERPRINT.encode())
    for p in parts:
        h.update(b"\x00")
        h.update(repr(p).encode())
    return h.hexdigest()[:16]


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    return root.rstrip("/")


def use_checkpoints(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write to the shared folder, if no folder was chosen."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for everything derived from the raw tables in ``data_dir``."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/barcast/{tag}"


def files_version(spark: SparkSession, path: str) -> str:
    """Changes when a file of the table at ``path`` is added, removed or rewritten.

    Files are listed, not read: their contents are no column of the query.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    files = listed.select("path", "length", "modificationTime")
    n, mixed = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return f"{n}:{mixed}"


_COMMIT_SCHEMA = "version string, fingerprint string, committed_at timestamp, schema string"
# Appends to one commit log from concurrent jobs of this application are serialised.
_COMMIT_LOCK = threading.Lock()


# Partitions that a task writes at once, and how much of each file it holds in memory meanwhile.
OPEN_FILES = 16
OPEN_FILE_BYTES = 16 * 2**20


@contextmanager
def _many_open_files(spark: SparkSession) -> Iterator[None]:
    """Within it, tasks write their rows as they come instead of sorting them by partition first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class TableStore:
    """Versioned tables with an append-only commit log, all written through Spark."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits_path(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/_v/{version}"

    def new_version(self, name: str) -> tuple[str, str]:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return version, self.version_path(name, version)

    def commit(self, name: str, version: str, fp: str = "", schema: str | None = None) -> None:
        record = self.spark.createDataFrame(
            [(version, fp, schema)], "version string, fingerprint string, schema string"
        ).withColumn("committed_at", F.current_timestamp())
        with _COMMIT_LOCK:
            record.coalesce(1).write.mode("append").parquet(self._commits_path(name))

    def write(self, df: DataFrame, name: str, fp: str = "", partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as a new version of ``name`` and commit it; returns its path."""
        version, path = self.new_version(name)
        # Most columns are numbers with many digits, which the default codec hardly shortens.
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("parquet.block.size", OPEN_FILE_BYTES)
        with _many_open_files(self.spark):
            writer.parquet(path)
        self.commit(name, version, fp, df.schema.json())
        return path

    def _newest(self, name: str, fp: str | None) -> Row | None:
        """Version and schema of the newest commit (with fingerprint ``fp`` if given)."""
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commits_path(name))
        except AnalysisException:
            return None
        if fp is not None:
            commits = commits.where(F.col("fingerprint") == fp)
        row = commits.agg(F.max("version").alias("version"), F.max_by("schema", "version").alias("schema")).first()
        return row if row["version"] is not None else None

    def latest(self, name: str, fp: str | None = None) -> str | None:
        """Path of the newest committed version (with fingerprint ``fp`` if given)."""
        row = self._newest(name, fp)
        return None if row is None else self.version_path(name, row["version"])

    def read(self, name: str, fp: str | None = None) -> DataFrame | None:
        row = self._newest(name, fp)
        if row is None:
            return None
        schema = T.StructType.fromJson(json.loads(row["schema"]))
        return self.spark.read.schema(schema).parquet(self.version_path(name, row["version"]))

    def fingerprints(self, name: str) -> set[str]:
        """Fingerprints of all committed versions of ``name`` (a small commit log)."""
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commits_path(name))
        except AnalysisException:
            return set()
        return {r["fingerprint"] for r in commits.select("fingerprint").distinct().collect()}

    def committed(self, name: str) -> dict[str, str]:
        """Newest committed version per fingerprint of ``name`` (the commit log is small)."""
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commits_path(name))
        except AnalysisException:
            return {}
        rows = commits.groupBy("fingerprint").agg(F.max("version").alias("v")).collect()
        return {r["fingerprint"]: r["v"] for r in rows}

    def overwrite(self, df: DataFrame, name: str, fp: str = "", partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Atomically replace ``name`` by ``df`` and return the stored table."""
        return self.spark.read.schema(df.schema).parquet(self.write(df, name, fp, partition_by))


def store_for(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, dataset_root(spark, data_dir))
