"""Readers of the raw vendor tables, always with explicit schemas."""

from barcast.sources.readers import (
    BAR_SNAPSHOT_SCHEMA,
    INDEX_BAR_SCHEMA,
    LISTING_SCHEMA,
    read_bar_snapshots,
    read_corporate_actions,
    read_delistings,
    read_index_bars,
    read_listings,
    stream_bar_snapshots,
    table_glob,
    table_path,
)

__all__ = [
    "BAR_SNAPSHOT_SCHEMA",
    "INDEX_BAR_SCHEMA",
    "LISTING_SCHEMA",
    "read_bar_snapshots",
    "read_corporate_actions",
    "read_delistings",
    "read_index_bars",
    "read_listings",
    "stream_bar_snapshots",
    "table_glob",
    "table_path",
]
