"""Merging guests that were entered twice.

Guests with the same passport number are one human; the account with the smallest id survives.  Its
payments, stays and service orders are those of all its accounts.  A service order that changes
hands is judged again, as the surviving account may have another status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.skew import skew_safe_join
from innkeep.operators import services
from innkeep.sources.store import ensure_checkpoint_dir, write_once
from innkeep.sources.tables import HotelTables


def merged_accounts(t: HotelTables) -> DataFrame:
    """customer_id, survivor_id for every guest merged away."""
    guests = t.distinct("guests", "customer_id", "pas_number").where("customer_id is not null and pas_number is not null")
    survivors = guests.groupBy("pas_number").agg(F.min("customer_id").alias("survivor_id"))
    return skew_safe_join(guests, survivors, "pas_number", hot=t.hot("guests", "pas_number")) \
        .where("customer_id != survivor_id").select("customer_id", "survivor_id")


def merge_duplicate_guests(t: HotelTables, out_dir: str) -> DataFrame:
    """Writes ``guests``, ``payments``, ``reservations`` and ``service_orders`` after the merge and
    ``service_orders_refused`` with the outcomes; returns what each merged account brought along."""
    ensure_checkpoint_dir(t.spark)
    merged = write_once(merged_accounts(t), f"{out_dir}/merged")
    guests = write_once(t.distinct("guests").join(merged, "customer_id", "left_anti").select(*t.raw("guests").columns),
                        f"{out_dir}/guests")

    def placed(name: str) -> DataFrame:
        return skew_safe_join(t.distinct(name), merged, "customer_id", "left", hot=t.hot(name, "customer_id"))

    report = merged
    for name, count in (("payments", "payments"), ("reservations", "stays")):
        rows = placed(name)
        write_once(rows.withColumn("customer_id", F.coalesce("survivor_id", "customer_id")).select(*t.raw(name).columns),
                   f"{out_dir}/{name}")
        report = report.join(rows.where("survivor_id is not null").groupBy("customer_id").agg(F.count("*").alias(count)),
                             "customer_id", "left")
    orders = placed("service_orders")
    moved = orders.where("survivor_id is not null").select(
        "service_id", F.col("survivor_id").alias("customer_id"), F.col("customer_id").alias("merged_id"))
    judged = services.judge_orders(moved, services.guest_status_summary(guests), t.small(
        "services", services.service_requirements(t.distinct("services")))).checkpoint()
    write_once(judged.where(F.col("outcome") != services.ACCEPTED), f"{out_dir}/service_orders_refused")
    own = orders.where("survivor_id is null").select("service_id", "customer_id")
    write_once(own.unionByName(services.accepted_orders(judged)).distinct(), f"{out_dir}/service_orders")
    held = judged.groupBy(F.col("merged_id").alias("customer_id")).agg(
        F.count("*").alias("services"), F.count(F.when(F.col("outcome") != services.ACCEPTED, 1)).alias("services_refused"))
    return report.join(held, "customer_id", "left").fillna(0).select(
        "customer_id", "survivor_id", "payments", "stays", "services", "services_refused")
