"""Materialised summaries: a result stored as a snapshot table that readers read
instead of the sources.  Each refresh writes a whole new version; the previous
version stays readable until the new one is committed, so readers never see a
half-written snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.sources.store import read_latest, write_version


def refresh(df: DataFrame, table_root: str) -> DataFrame:
    """Replace the snapshot at ``table_root`` with ``df``; return the stored copy."""
    path = write_version(df, table_root)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_snapshot(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The latest committed snapshot, or None if it was never refreshed."""
    return read_latest(spark, table_root)
