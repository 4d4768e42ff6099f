"""Explicit-schema readers for the bar feed, the index bars and the listings.

Every reader takes the folder that holds the tables (one Parquet dataset per table,
named ``<table>.parquet``) so that the same code runs against a local folder, HDFS
or an object store. Schemas are fixed here rather than inferred: a vendor file with
a drifting type fails loudly at the scan instead of silently changing a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BAR_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snap_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("kind", T.StringType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

INDEX_BAR_SCHEMA = T.StructType(
    [
        T.StructField("index_code", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("index_code", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
        T.StructField("sector", T.StringType()),
    ]
)

CORPORATE_ACTION_SCHEMA = T.StructType(
    [
        T.StructField("action_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("ex_date", T.DateType()),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

DELISTING_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("successor", T.StringType()),
        T.StructField("share_ratio", T.DoubleType()),
    ]
)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def table_glob(data_dir: str, table: str) -> str:
    """A path pattern naming one table, for the streaming file source.

    A pattern (rather than a plain path) lets the stream read a table stored either
    as one Parquet file or as a folder of delivered files.
    """
    return f"{data_dir.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


def read_bar_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered bar lines, one row per delivered line (repeats included)."""
    return spark.read.schema(BAR_SNAPSHOT_SCHEMA).parquet(table_path(data_dir, "bar_snapshots"))


def read_index_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw market index bars (re-sent rows included)."""
    return spark.read.schema(INDEX_BAR_SCHEMA).parquet(table_path(data_dir, "index_bars"))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing master data, one row per listed symbol."""
    return spark.read.schema(LISTING_SCHEMA).parquet(table_path(data_dir, "listings"))


def stream_bar_snapshots(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bar feed as a stream of delivered lines from the Parquet files ``path`` names
    (a folder, or a pattern such as :func:`table_glob`)."""
    reader = spark.readStream.schema(BAR_SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits and dividends; rows equal in ``action_id`` are copies."""
    return spark.read.schema(CORPORATE_ACTION_SCHEMA).parquet(table_path(data_dir, "corporate_actions"))


def read_delistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols that left the market, with the successor after a merger."""
    return spark.read.schema(DELISTING_SCHEMA).parquet(table_path(data_dir, "delistings"))
