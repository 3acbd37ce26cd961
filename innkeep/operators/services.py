"""The service-eligibility rule, applied to whole tables of orders.

A guest may hold a service only when the guest's status equals the service's
required status, compared exactly (case and spaces matter; '' counts as missing).
A missing status on either side lets the order through, and rank is not
considered: a VIP guest may not hold a Basic service.

Guests are reduced to one row per id before the join (number of non-null statuses
plus the smallest and largest of them), which is enough to decide whether any of
a guest's rows differs from a required status, and keeps the join one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.columns import empty_as_null
from innkeep.sources.tables import HotelTables

ACCEPTED = "accepted"
INELIGIBLE = "ineligible"
NOT_FOUND = "not_found"


def guest_status_summary(guests: DataFrame) -> DataFrame:
    """customer_id, lo_status, hi_status: one row per guest id."""
    return guests.select("customer_id", empty_as_null("status").alias("status")) \
        .where(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.min("status").alias("lo_status"),
                                    F.max("status").alias("hi_status"))


def service_requirements(services: DataFrame) -> DataFrame:
    """service_id, lo_req, hi_req: one row per service id."""
    return services.select("service_id", empty_as_null("required_status").alias("req")) \
        .groupBy("service_id").agg(F.min("req").alias("lo_req"), F.max("req").alias("hi_req"))


def _differs(a: Column, b: Column) -> Column:
    return F.coalesce(a != b, F.lit(False))


def judge_orders(orders: DataFrame, guest_summary: DataFrame, requirements: DataFrame) -> DataFrame:
    """Adds ``outcome`` to each order row (service_id, customer_id, ...).

    Works for batch and streaming ``orders`` alike: both lookups are static.
    """
    g = guest_summary.withColumn("_guest", F.lit(True))
    s = requirements.withColumn("_service", F.lit(True))
    joined = orders.join(g, "customer_id", "left").join(s, "service_id", "left")
    statuses = [F.col("lo_status"), F.col("hi_status")]
    reqs = [F.col("lo_req"), F.col("hi_req")]
    ineligible = None
    for st in statuses:
        for rq in reqs:
            d = _differs(st, rq)
            ineligible = d if ineligible is None else ineligible | d
    outcome = F.when(F.col("customer_id").isNull() | F.col("_guest").isNull()
                     | F.col("_service").isNull(), F.lit(NOT_FOUND)) \
        .when(ineligible, F.lit(INELIGIBLE)).otherwise(F.lit(ACCEPTED))
    return joined.withColumn("outcome", outcome).drop(
        "_guest", "_service", "lo_status", "hi_status", "lo_req", "hi_req")


def service_order_eligibility(t: HotelTables) -> DataFrame:
    """Outcome of the status rule for every distinct (service_id, customer_id)."""
    orders = t.distinct("service_orders")
    reqs = t.small("services", service_requirements(t.distinct("services")))
    return judge_orders(orders, guest_status_summary(t.distinct("guests")), reqs) \
        .select("service_id", "customer_id", "outcome")


def accepted_orders(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("outcome") == ACCEPTED).select("service_id", "customer_id")


def service_popularity(t: HotelTables) -> DataFrame:
    """Per service: guests holding it, and how many of them meet its requirement."""
    pairs = service_order_eligibility(t).where(F.col("customer_id").isNotNull())
    counts = pairs.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("holders"),
        F.count(F.when(F.col("outcome") == ACCEPTED, 1)).alias("eligible_holders"))
    svc = t.small("services", t.distinct("services", "service_id", "name"))
    return svc.join(counts, "service_id", "left").select(
        "service_id", F.col("name").alias("service_name"),
        F.coalesce("holders", F.lit(0)).cast("long").alias("holders"),
        F.coalesce("eligible_holders", F.lit(0)).cast("long").alias("eligible_holders"))
