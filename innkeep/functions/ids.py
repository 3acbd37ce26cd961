"""Dense, gap-free ids in the order of a key, without moving all rows to one task.

``row_number`` over an unpartitioned window would sort everything in a single task,
and ``monotonically_increasing_id`` depends on how the data is split.  Instead the
key range is cut into buckets at approximate quantiles, rows are numbered within
their bucket, and each bucket is offset by the number of rows in the buckets before
it.  Bucket boundaries only decide how the work is split, never the ids, so the
result is exact whatever the quantile error.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _splits(df: DataFrame, order_col: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    qs = df.approxQuantile(order_col, probs, 0.001) if probs else []
    inner = sorted(set(float(q) for q in qs))
    return [float("-inf")] + inner + [float("inf")]


def dense_ids(df: DataFrame, order_col: str, start: Column | int = 0,
              id_col: str = "new_id", buckets: int | None = None, then: list[str] | None = None) -> DataFrame:
    """Adds ``id_col`` = start + rank of ``order_col`` (1-based, ascending).

    ``order_col`` must be numeric and non-null, and unique unless the columns ``then`` put
    equal values in order; ``start`` may be a literal or a one-row scalar column expression
    such as a broadcast maximum.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = df.withColumn("_k", F.col(order_col).cast("double"))
    splits = _splits(keyed, "_k", buckets)
    if len(splits) < 3:
        bucketed = keyed.withColumn("_b", F.lit(0.0))
    else:
        bucketed = Bucketizer(splits=splits, inputCol="_k", outputCol="_b").transform(keyed)
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: the running total over all buckets is a tiny window.
    offsets = sizes.select(
        "_b", (F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    offsets = F.broadcast(offsets.fillna(0, ["_off"]))
    within = F.row_number().over(Window.partitionBy("_b").orderBy(order_col, *(then or [])))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return bucketed.join(offsets, "_b").withColumn(
        id_col, (start_col + F.col("_off") + within).cast("long")).drop("_k", "_b", "_off")
