"""Merging duplicate guests and payment versions, worked out by hand.  All rows are made up."""

import datetime as dt
import random

from innkeep.plans import merging, upserts
from innkeep.sources.schema import PAYMENT_DELIVERIES
from innkeep.sources.store import new_run_folder

from .builders import D, money, tables


def test_accounts_of_one_passport_become_one(spark):
    at, day = dt.datetime(2024, 1, 1), D(2024, 1, 1)
    t = tables(
        spark, guests=[(1, 77, "VIP", "CZ"), (2, 77, "Basic", "CZ"), (2, 77, "Basic", "CZ"), (3, 77, None, "CZ"),
                       (4, None, "VIP", "CZ"), (5, None, "VIP", "CZ"), (6, 66, "VIP", "CZ")],
        services=[(1, "Breakfast", 10, "VIP"), (2, "Wi-Fi", 5, "Basic"), (3, "Spa Access", 5, None)],
        service_orders=[(1, 1), (2, 1), (1, 2), (2, 2), (2, 2), (3, 3), (9, 3), (2, 4)],
        payments=[(i, 10, at, "card", "Completed", "usd", guest) for i, guest in enumerate([1, 2, 2, 3, 4, 6, None])] * 2,
        reservations=[(1, 2, day, day, 5, 1), (2, 3, day, day, 5, 1), (3, 6, day, day, 5, 1)])
    out = new_run_folder(spark, "merging-test")
    report = sorted(map(tuple, merging.merge_duplicate_guests(t, out).collect()))
    assert report == [(2, 1, 2, 1, 2, 1), (3, 1, 1, 1, 2, 1)]
    read = lambda name: spark.read.parquet(f"{out}/{name}").collect()
    assert sorted(r.customer_id for r in read("guests")) == [1, 4, 5, 6]
    assert sorted((r.payment_id, r.customer_id or 0) for r in read("payments")) == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 4), (5, 6), (6, 0)]
    assert sorted((r.reservation_id, r.customer_id) for r in read("reservations")) == [(1, 1), (2, 1), (3, 6)]
    # The survivor keeps its own order of service 2, which its status would not allow.
    assert sorted(map(tuple, read("service_orders"))) == [(1, 1), (2, 1), (2, 4), (3, 1)]
    assert sorted((r.service_id, r.merged_id, r.outcome) for r in read("service_orders_refused")) == [(2, 2, "ineligible"), (9, 3, "not_found")]


def test_feeds_in_any_batches_give_the_same_payments(spark):
    rng = random.Random(4)
    t = tables(spark, guests=[(1, 1, "VIP", "CZ")])
    stored = spark.createDataFrame([(p, money(1).to_integral_value(), None, "cash", "Pending", "usd", 1) for p in range(5)],
                                   "payment_id long, amount decimal(18,0), pay_time timestamp_ntz, method string, status string, "
                                   "currency string, customer_id long")
    feed = [(d, dt.datetime(2024, 1, 1), rng.randrange(12), money(f"{d}.50"), None, rng.choice(["card", "wire", "card"]), "Completed",
             "usd", rng.choice([1, 1, 9])) for d in range(60)]
    newest = {p: (1, None) for p in range(5)} | {p: (d + 1, d) for d, _, p, _, _, method, _, _, guest in feed if method == "card" and guest == 1}
    for cuts in ([60], [10, 25, 60]):
        merged, parts = stored, [feed[a:b] for a, b in zip([0, *cuts], cuts)]
        for part in [*reversed(parts), parts[0]]:
            out = new_run_folder(spark, "upsert-test")
            merged = upserts.upsert_payments(merged, spark.createDataFrame(part, PAYMENT_DELIVERIES.raw_schema), t.raw("guests"),
                                             f"{out}/payments", f"{out}/refused")
            refused = spark.read.parquet(f"{out}/refused").collect()
            assert {r.delivery_id for r in refused} == {r[0] for r in part if r[5] != "card" or r[8] != 1}
        assert {r.payment_id: (int(r.amount), r.delivery_id) for r in merged.collect()} == newest
