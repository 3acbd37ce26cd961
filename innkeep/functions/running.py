"""Running sums within a key whose rows may fill many tasks.

A window over a key puts all its rows into one task, in order.  Here a key's rows are cut into
blocks that follow each other, such as days.  Rows are summed within their block, and each block
starts from the sum of the key's earlier blocks, so a task holds one block of a key, and the order
of blocks costs one row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, key: str, block: str, order: list[str | Column], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the same ``key`` up to and including
    this one.  Rows are ordered by ``block``, which must not be null, then by ``order``."""
    earlier = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(key, block).agg(F.sum(value).alias("_sum")).select(
        key, block, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.join(starts, [key, block]) \
        .withColumn(name, (F.col("_before") + F.sum(value).over(within)).cast("decimal(38,0)")).drop("_before")
