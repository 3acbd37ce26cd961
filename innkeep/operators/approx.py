"""Approximate aggregates: one pass, fixed memory per group, bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.sources.tables import HotelTables

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_payers_by_month(t: HotelTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying customers per month; a relative
    standard deviation of 1% keeps estimates well inside 5% of the exact count."""
    pays = t.raw("payments").where(F.col("pay_time").isNotNull() & F.col("customer_id").isNotNull())
    return pays.groupBy(F.trunc(F.col("pay_time").cast("date"), "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_payers"))


def approx_stay_total_quantiles(t: HotelTables, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of distinct stored stay totals (whole
    units); rank error at most 1/accuracy of the row count."""
    totals = t.rows("reservations").where(F.col("total").isNotNull())
    qs = totals.agg(F.percentile_approx("total", list(QUANTILES), accuracy).alias("v"))
    return qs.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"), F.col("v").alias("value")))) \
        .select(F.col("quantile").cast("double"), F.col("value").cast("decimal(18,0)"))
