"""Keeping a stored summary current from the changes alone.

The service-order summary counts (stay, service order) pairs, per guest stays times orders.  A new
stay adds the guest's orders to the count, and a deleted guest takes all of its pairs away, so only
the guests named by the changes are looked up; all others stay counted as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.skew import skew_safe_join
from innkeep.operators import reports
from innkeep.plans.bookings import run_bookings
from innkeep.plans.deletes import guests_without_citizenship
from innkeep.sources.store import committed, write_once
from innkeep.sources.tables import HotelTables

GROUP = ["customer_name", "customer_status"]


def pair_changes(t: HotelTables, added: DataFrame, gone: DataFrame) -> DataFrame:
    """How many pairs each group of the summary of ``t`` gains or loses (``change``) when the stays
    ``added`` (customer_id) come and then the guests ``gone`` (customer_id) leave with all theirs.
    New stays of those guests were never counted, so they don't matter."""
    gone = gone.select("customer_id").distinct()
    leaving = skew_safe_join(t.keyed("reservations", "customer_id"), gone, "customer_id", "left_semi",
                             hot=t.hot("reservations", "customer_id"))
    stays = leaving.groupBy("customer_id").agg((-F.count("*")).alias("stays")).unionByName(
        added.groupBy("customer_id").agg(F.count("*").alias("stays")).join(gone, "customer_id", "left_anti"))
    orders = t.distinct("service_orders").join(stays.select("customer_id"), "customer_id", "left_semi") \
        .groupBy("customer_id").agg(F.count("service_id").alias("orders"))
    people = t.keyed("guests", "customer_id", "status").join(
        t.keyed("persons", "person_id", "name").withColumnRenamed("person_id", "customer_id"), "customer_id")
    return people.join(stays.join(orders, "customer_id"), "customer_id") \
        .groupBy(F.col("name").alias("customer_name"), F.col("status").alias("customer_status")) \
        .agg(F.sum(F.col("stays") * F.col("orders")).alias("change"))


def updated_summary(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored summary after the changes, with each group's count before them; groups without a
    pair are gone."""
    both = stored.select(*GROUP, F.col("service_orders_count").alias("previous_count")).unionByName(changes, allowMissingColumns=True)
    sums = both.groupBy(*GROUP).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("previous_count", "change")])
    return sums.select(*GROUP, (F.col("previous_count") + F.col("change")).alias("service_orders_count"), "previous_count") \
        .where("service_orders_count > 0")


def update_orders_summary(t: HotelTables, out_dir: str) -> DataFrame:
    """Stores the summary, books all requests, deletes the guests without citizenship, and stores
    the summary brought up to date.  A set of changes that was applied is not applied again."""
    path = f"{out_dir}/summary/version=2-changed"
    if committed(t.spark, path) is None:
        stored = write_once(reports.service_orders_summary(t), f"{out_dir}/summary/version=1-stored")
        booked = run_bookings(t, f"{out_dir}/bookings")
        requests = t.distinct("booking_requests", "request_id", "customer_id")
        added = booked.where("reservation_id is not null").join(requests, "request_id")
        return write_once(updated_summary(stored, pair_changes(t, added, guests_without_citizenship(t))), path)
    return t.spark.read.parquet(committed(t.spark, path))
