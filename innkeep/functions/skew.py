"""Joining detail rows to a dimension when a few keys carry a large share of rows.

One guest may hold a third of all payments.  A shuffle join would send all of that
guest's rows to one task, and adaptive skew splitting only applies when both join
inputs come straight from a shuffle.  So heavy hitters are found first: keys with at
least ``min_rows`` detail rows, at most ``max_hot`` of them (the largest), collected
as a short list.  Detail rows of those keys join a broadcast of the dimension rows
of the same keys, which holds at most ``max_hot`` keys' rows; every other key takes
the ordinary shuffle join.  A hot key left off the list only loses balance, never
correctness, because the ordinary join handles any key, and it holds less than one part
in ``max_hot`` of all rows.  Rows without a key match nothing and stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS = 200_000
MAX_HOT_KEYS = 1_000
HOT_KEY_ROWS_CONF = "spark.innkeep.hotKeyRows"


def hot_key_rows(spark: SparkSession) -> int:
    """From how many rows on a key counts as hot in this session."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(HOT_KEY_ROWS)))


def hot_keys(big: DataFrame, key: str, min_rows: int | None = None,
             max_hot: int = MAX_HOT_KEYS) -> list:
    """The (at most ``max_hot``) key values with at least ``min_rows`` rows, None among them
    if so many rows have no key; the threshold defaults to the session setting
    ``spark.innkeep.hotKeyRows``."""
    if min_rows is None:
        min_rows = hot_key_rows(big.sparkSession)
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    rows = counts.where(F.col("_n") >= min_rows).orderBy(F.desc("_n")).limit(max_hot).collect()
    return [r[key] for r in rows]


def skew_safe_join(big: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   hot: list | None = None) -> DataFrame:
    """``big.join(dim, key, how)`` with heavy-hitter keys joined through a broadcast
    of their dimension rows.  ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    ``hot`` is the list of heavy hitters; when omitted it is counted from ``big``.
    Counting the raw delivered rows of the key column instead is cheaper and just as
    good: the list only decides balance."""
    if hot is None:
        hot = hot_keys(big, key)
    if not hot:
        return big.join(dim, key, how)
    is_hot = F.col(key).isin([k for k in hot if k is not None])
    hot_part = big.where(is_hot | F.col(key).isNull()).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_part = big.where(~is_hot & F.col(key).isNotNull()).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
