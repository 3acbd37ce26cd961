"""Settling stays and account histories, worked out by hand and for one guest with most rows.
All rows are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from innkeep.functions.skew import HOT_KEY_ROWS_CONF
from innkeep.operators import accounts, billing
from innkeep.sources.schema import SPECS

from .builders import D, tables


def example(spark):
    return tables(
        spark, guests=[(1, 1, "VIP", "CZ"), (2, 2, "VIP", "CZ")],
        services=[(1, "Breakfast", 10, "VIP"), (2, "Wi-Fi", "5.50", "VIP")], service_orders=[(1, 1), (2, 1), (1, 1)],
        reservations=[(5, 1, D(2024, 1, 1), D(2024, 1, 2), 100, 1), (4, 1, D(2024, 1, 1), D(2024, 1, 2), "49.50", 1),
                      (3, 1, None, None, 30, 1), (2, 1, D(2024, 1, 5), None, None, 1), (1, 1, D(2024, 1, 9), None, -7, 1),
                      (6, 2, D(2024, 1, 1), None, 10, 1), (7, 9, D(2024, 1, 1), None, 10, 1)],
        payments=[(1, 60, dt.datetime(2024, 1, 1), "card", "Failed", "usd", 1), (1, 60, dt.datetime(2024, 1, 1), "card", "Failed", "usd", 1),
                  (2, 20, None, "card", "Completed", "eur", 1), (3, -5, dt.datetime(2024, 1, 3), "card", "Completed", "eur", 2)])


def test_stays_are_settled_oldest_first(spark):
    got = {r.reservation_id: (r.total, r.settled, r.unpaid) for r in accounts.settle_stays(example(spark)).collect()}
    assert got == {4: (50, 50, 0), 5: (100, 30, 70), 2: (0, 0, 0), 1: (0, 0, 0), 3: (30, 0, 30), 6: (10, 0, 10)}


def test_history_runs_in_order_of_time(spark):
    history = accounts.guest_account_history(example(spark)).where("customer_id = 1").collect()
    got = {(r.event, r.event_id): (int(r.change), int(r.balance)) for r in history}
    # Two services worth 16: each stay counts twice, and the services once more.
    assert got == {("stay", 4): (116, 116), ("stay", 5): (216, 332), ("payment", 1): (-60, 272), ("stay", 2): (16, 288),
                   ("stay", 1): (2, 290), ("stay", 3): (76, 366), ("payment", 2): (-20, 346)}


def test_one_guest_with_most_rows(spark):
    n = 30_000
    day = F.expr("date'2023-01-01' + cast(id % 700 as int)")
    guest = F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id") % 40).cast("long").alias("customer_id")
    stays = spark.range(n).select(F.col("id").alias("reservation_id"), guest, day.alias("arrival"), day.alias("departure"),
                                  (F.col("id") % 90).cast("decimal(12,2)").alias("total"), F.lit(1).alias("people_amount"))
    pays = spark.range(n).select(F.col("id").alias("payment_id"), (F.col("id") % 50).cast("decimal(12,2)").alias("amount"),
                                 day.cast("timestamp_ntz").alias("pay_time"), F.lit("card").alias("method"),
                                 F.lit("Completed").alias("status"), F.lit("usd").alias("currency"), guest)
    t = tables(spark, guests=[(i, i, "VIP", "CZ") for i in range(40)]) \
        .with_table("reservations", stays.select(*SPECS["reservations"].names)).with_table("payments", pays)
    spark.conf.set(HOT_KEY_ROWS_CONF, "1000")
    try:
        settled = accounts.settle_stays(t).groupBy("customer_id").agg(
            F.sum("settled"), F.sum("total"), F.count(F.when((F.col("settled") > 0) & (F.col("unpaid") > 0), 1)), F.count("*")).collect()
        last = accounts.guest_account_history(t).groupBy("customer_id").agg(
            F.max_by("balance", F.struct("happened_at", F.col("event") == "payment", "event_id"))).collect()
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    paid = {r.customer_id: r.paid for r in billing.customer_paid(t).collect()}
    due = {r.customer_id: r.due for r in billing.customer_charges(t).collect()}
    assert sum(r[4] for r in settled) == n
    assert all(r[1] == min(r[2], paid[r[0]]) and r[3] <= 1 for r in settled)
    assert dict(map(tuple, last)) == {g: due[g] - paid[g] for g in due}
