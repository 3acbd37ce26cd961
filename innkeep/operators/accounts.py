"""Guests' accounts over time: how each balance came about, and which stays are still unpaid.

Payments name a guest, not a stay.  Both reports follow a guest's rows in order of time and keep a
running sum; one house account may hold a large share of all rows, so sums run day by day
(``innkeep.functions.running``) and lookups of that guest's facts don't gather its rows.  The other
guests' facts, one row for each, are looked up by hash, so that a task need not hold its stays and
payments to sort them first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.columns import zero_if_null
from innkeep.functions.running import running_sums
from innkeep.functions.skew import skew_safe_join
from innkeep.operators.billing import D38, customer_paid, service_totals
from innkeep.sources.tables import HotelTables

#: Rows without a time come last.
NO_DAY = dt.date(9999, 12, 31)


def _day(c: str) -> Column:
    return F.coalesce(F.col(c).cast("date"), F.lit(NO_DAY)).alias("_day")


def settle_stays(t: HotelTables) -> DataFrame:
    """What each guest's money has paid of each of its stays, the oldest stay first and in full
    before the next.  Services are not settled."""
    credit = customer_paid(t).select("customer_id", F.greatest("paid", F.lit(0)).alias("_credit"))
    stays = t.rows("reservations", "reservation_id", "customer_id", "total", "arrival").select(
        "reservation_id", "customer_id", _day("arrival"),
        F.greatest(zero_if_null(F.col("total"), "decimal(18,0)"), F.lit(0)).cast("decimal(18,0)").alias("total"))
    owing = skew_safe_join(stays, credit.hint("shuffle_hash"), "customer_id", hot=t.hot("reservations", "customer_id"))
    summed = running_sums(owing, "customer_id", "_day", ["reservation_id"], "total", "_so_far")
    left = F.col("_credit") - (F.col("_so_far") - F.col("total"))
    settled = F.greatest(F.least("total", left), F.lit(0)).cast(D38)
    return summed.select("reservation_id", "customer_id", "total", settled.alias("settled"),
                         (F.col("total") - settled).cast(D38).alias("unpaid"))


def guest_account_history(t: HotelTables) -> DataFrame:
    """Every charge and payment of each guest with the balance after it.  A stay is charged once
    for each service the guest holds, and every service once for each stay, as the balance
    procedure counts them, so the last balance is the one that procedure gives."""
    guests = t.ids("guests", "customer_id")
    held = guests.join(service_totals(t), "customer_id", "left").select(
        "customer_id", F.greatest("n_orders", F.lit(1)).cast("decimal(10,0)").alias("times"),
        zero_if_null(F.col("order_total")).alias("services"))
    stays = t.rows("reservations", "reservation_id", "customer_id", "total", "arrival")
    charges = skew_safe_join(stays, held.hint("shuffle_hash"), "customer_id", hot=t.hot("reservations", "customer_id")).select(
        "customer_id", F.lit("stay").alias("event"), F.col("reservation_id").alias("event_id"),
        F.col("arrival").cast("timestamp_ntz").alias("happened_at"),
        (zero_if_null(F.col("total") * F.col("times")) + F.col("services")).cast(D38).alias("change"))
    payments = skew_safe_join(t.rows("payments", "payment_id", "customer_id", "amount", "pay_time"), guests.hint("shuffle_hash"),
                              "customer_id", "left_semi", hot=t.hot("payments", "customer_id")).select(
        "customer_id", F.lit("payment").alias("event"), F.col("payment_id").alias("event_id"),
        F.col("pay_time").alias("happened_at"), (-zero_if_null(F.col("amount"))).cast(D38).alias("change"))
    events = charges.unionByName(payments).withColumn("_day", _day("happened_at"))
    return running_sums(events, "customer_id", "_day", ["happened_at", F.desc("event"), "event_id"], "change", "balance") \
        .select("customer_id", "event", "event_id", "happened_at", "change", "balance")
