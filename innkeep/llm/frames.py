"""Small helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.sources.store import ensure_checkpoint_dir

#: A lookup table is broadcast only when counted to have at most this many (narrow) rows.
BROADCAST_ROWS = 100_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps neither
    repeat the work nor depend on the executors that did it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_or_joined(df: DataFrame) -> DataFrame:
    """A stored lookup table of narrow rows, marked for broadcast if it proves small and
    left to a shuffle join otherwise."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it if ``df`` has such a column already."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name
