"""Joins against lookups whose size must be checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every executor. A lookup over this many rows is
# joined with a shuffle instead (adaptive execution then splits skewed keys).
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; each partition is counted where it is."""
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is proven small, otherwise ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def materialized_lookup(df: DataFrame, path: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Write a lookup to ``path`` and read it back, broadcast when its exact size allows.

    Writing computes the lookup once and cuts its lineage (the copy lives on
    shared storage, so a lost executor never forces a recomputation); the
    row count of the stored copy is then exact and cheap, which makes the
    broadcast decision a proven one.
    """
    df.write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
