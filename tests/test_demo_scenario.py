"""The reception's demonstration scenario, replayed with the guarded insert, the
room-flag rule and the booking, balance and report operators."""

from decimal import Decimal

from pyspark.sql import functions as F

from innkeep.operators import billing, booking, reports, rooms
from innkeep.plans.inserts import insert_rows, set_null_on_delete, update_rows
from innkeep.sources.schema import SPECS

from .builders import D, seed, tables


def frame(spark, table, rows, cols=None):
    spec = SPECS[table]
    schema = ", ".join(f"{c} {t.simpleString()}" for c, t in spec.columns if cols is None or c in cols)
    return spark.createDataFrame(rows, schema)


def test_demo_scenario(spark):
    t = seed(spark)
    # 1: a Basic guest may not order a VIP service
    ok, bad = insert_rows(t, "service_orders", frame(spark, "service_orders", [(1, 2)]))
    assert ok.count() == 0 and bad.first().broken_rules == ["status_rule"]
    # 2-3: a new room starts unflagged and is flagged once a stay links it
    room = frame(spark, "rooms", [(404, 4, Decimal("300.00"), 0, "Fourth floor suite", 3)])
    ok, bad = insert_rows(t, "rooms", room)
    assert bad.count() == 0
    t = t.with_table("rooms", t.raw("rooms").unionByName(
        ok.withColumn("cost", F.col("cost").cast("decimal(12,2)"))))
    link = frame(spark, "reservation_rooms", [(4, 404)])
    flags = {r.room_number: r.is_reserved
             for r in rooms.flag_reserved_rooms(t.distinct("rooms"), link).collect()}
    assert flags == {101: 1, 202: 1, 303: 1, 404: 1}
    # 4: guest 1 books room 101 for 19 nights
    t = t.with_table("booking_requests", frame(spark, "booking_requests",
                                               [(1, 1, D(2023, 10, 6), D(2023, 10, 25), 1, 101)]))
    got = booking.book_reservations(t).first()
    assert (got.outcome, got.reservation_id, got.total) == ("booked", 8, Decimal(1900))
    # 5: a new person is numbered after the largest id; the phone and passport repeat
    person = frame(spark, "persons", [(None, "Sana", "Muden", "+420456789012", 24, "male",
                                       D(2000, 4, 3))])
    ok, bad = insert_rows(t, "persons", person, order_by="age")
    assert bad.count() == 0 and ok.first().person_id == 7


def test_insert_fills_defaults_and_refuses_bad_rows(spark):
    t = seed(spark)
    batch = frame(spark, "payments", [(None, Decimal("10.50"), "cash", "Pending", "usd", 1),
                                      (None, Decimal("5.00"), "cash", "Pending", "usd", 99),
                                      (None, Decimal("7.00"), "Card", "Pending", "usd", 2)],
                  cols={"payment_id", "amount", "method", "status", "currency", "customer_id"})
    ok, bad = insert_rows(t, "payments", batch, order_by="amount", now=D(2024, 1, 1))
    accepted = ok.collect()
    assert [(r.payment_id, r.amount) for r in accepted] == [(8, Decimal(11))]
    assert accepted[0].pay_time is not None
    reasons = sorted(r.broken_rules for r in bad.collect())
    assert reasons == [["domain:method"], ["orphan:customer_id"]]


def test_update_and_set_null(spark):
    t = tables(spark, rooms=[(101, 1, 100, 0, "a", 1), (202, 2, 150, 0, "b", 2)])
    changed = update_rows(t.raw("rooms"), spark.createDataFrame([(202, 1)], "room_number long, is_reserved int"),
                          ["room_number"])
    assert {r.room_number: r.is_reserved for r in changed.collect()} == {101: 0, 202: 1}
    cleared = set_null_on_delete(t.raw("rooms"), "room_type_id",
                                 spark.createDataFrame([(2,)], "type_id long"), "type_id")
    assert {r.room_number: r.room_type_id for r in cleared.collect()} == {101: 1, 202: None}


def test_reports_on_seed(spark):
    t = seed(spark)
    assert sorted(tuple(r) for r in reports.room_type_of_rooms(t).collect()) == \
        [(101, "Single"), (202, "Double"), (303, "Suite")]
    assert sorted(tuple(r)[:3] for r in reports.payments_per_person(t).collect()) == \
        [("Andrii", "Bohdan", Decimal(450)), ("Dmitrii", "Volkov", Decimal(500)),
         ("Ondrej", "Novak", Decimal(1000))]
    assert sorted(r.payment_id for r in reports.completed_card_payers_all_payments(t).collect()) == [1, 2]
    paid = {r.customer_id: r.paid for r in billing.customer_paid(t, completed_only=True).collect()}
    assert paid == {1: Decimal(1000), 2: Decimal(0), 3: Decimal(0)}
