"""Inserting whole batches, and reports on guests, staff, lead times and room rates, each
with expected rows worked out by hand.  All rows beyond the seed data are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from innkeep.operators import quality, reports, rooms
from innkeep.plans.inserts import change_rows, insert_hotel_rows
from innkeep.sources.schema import TIMED_REQUESTS
from innkeep.sources.store import new_run_folder

from .builders import D, seed


def test_batches_go_in_once_with_defaults_and_rules(spark):
    t = seed(spark, service_orders=[(1, 2), (1, 1), (9, 1)],  # wrong status, repeat, no service
             rooms=[(404, 4, 300, 2, "never linked", 3), (505, 5, 10, 1, "no type", 9)],
             reservation_rooms=[(4, 505), (99, 101)])
    batches = t.with_table("rooms", t.raw("rooms").drop("is_reserved"))
    out = new_run_folder(spark, "insert-test")
    for _ in range(2):  # the second run finds everything stored
        got = {r.table_name: tuple(r)[1:] for r in insert_hotel_rows(batches, out).collect()}
        assert got["service_orders"] == (3, 2, 0)
        assert got["rooms"] == (4, 1, 3)
        assert got["reservation_rooms"] == (3, 2, 0)
        assert got["persons"] == (6, 0, 0)
    flags = {r.room_number: r.is_reserved for r in spark.read.parquet(f"{out}/tables/rooms").collect()}
    assert flags == {101: 1, 202: 1, 303: 1, 404: 0}
    refused = {tuple(r)[:2]: r.broken_rules for r in spark.read.parquet(f"{out}/refused/service_orders").collect()}
    assert refused == {(1, 2): ["status_rule"], (9, 1): ["orphan:service_id"]}


def test_changed_orders_pass_the_rules_of_new_ones(spark):
    t = seed(spark, guests=[(4, 345678901, "VIP", "CZ"), (5, 345678902, "VIP", "CZ")],
             service_orders=[(3, 4), (3, 1), (2, 5), (3, 5)])
    changes = spark.createDataFrame(
        [(2, 2, 1), (3, 4, 1), (3, 1, 1), (3, 3, 9), (2, 5, 1), (3, 5, 1), (7, 7, 1)],
        "service_id long, customer_id long, new_service_id long")
    after, judged = change_rows(t, "service_orders", changes)
    assert {tuple(r)[:2]: r.broken_rules for r in judged.collect()} == {
        (2, 2): ["status_rule"], (3, 4): [], (3, 1): ["exists:service_id|customer_id"],
        (3, 3): ["orphan:service_id"], (2, 5): ["duplicate_key:service_id|customer_id"],
        (3, 5): ["duplicate_key:service_id|customer_id"]}
    assert sorted(map(tuple, after.raw("service_orders").collect())) == [
        (1, 1), (1, 4), (2, 2), (2, 5), (3, 1), (3, 3), (3, 5)]
    with pytest.raises(ValueError):
        change_rows(t, "service_orders", changes.union(changes))


def test_changed_room_link_flags_the_room(spark):
    t = seed(spark, rooms=[(404, 4, 300, 0, "not linked yet", 3), (405, 4, 300, 0, "never linked", 3)])
    changes = spark.createDataFrame([(1, 101, 404)], "reservation_id long, room_id long, new_room_id long")
    after, _ = change_rows(t, "reservation_rooms", changes)
    assert sorted(map(tuple, after.raw("reservation_rooms").collect())) == [(1, 404), (2, 202), (3, 303)]
    flags = {r.room_number: r.is_reserved for r in after.raw("rooms").collect()}
    assert flags == {101: 1, 202: 1, 303: 1, 404: 1, 405: 0}


def test_changed_values_keep_their_row(spark):
    t = seed(spark)
    changes = spark.createDataFrame([(1, "SK"), (2, None)], "customer_id long, new_citizenship string")
    after, judged = change_rows(t, "guests", changes)
    assert {r.customer_id: r.broken_rules for r in judged.collect()} == {1: [], 2: ["not_null:citizenship"]}
    assert {r.customer_id: r.citizenship for r in after.raw("guests").collect()} == {1: "SK", 2: "UA", 3: "RU"}


def test_duplicate_keys_tell_rows_apart_by_where_nulls_are(spark):
    t = seed(spark, staff=[(4, "Receptionist", "LOW"), (7, "LOW", None), (7, None, "LOW"), (None, "Cook", "LOW")])
    got = sorted(map(tuple, quality.duplicate_keys(t, ["staff"]).collect()))
    assert got == [("staff", "4", 2, 1), ("staff", "7", 2, 2)]


def test_guest_stay_frequency(spark):
    # guest 3 keeps two stays, guest 2 gets a third without a total; customer 8 is no guest
    t = seed(spark, reservations=[(8, 2, D(2024, 1, 1), D(2024, 1, 2), None, 1),
                                  (9, 8, D(2024, 1, 1), D(2024, 1, 2), 50, 1)])
    got = sorted(tuple(r) for r in reports.guest_stay_frequency(t).collect())
    assert got == [(2, 1, Decimal(2600), 1.0), (3, 2, Decimal(2202 + 1700), 1.0)]


def test_staff_service_coverage(spark):
    t = seed(spark, staff_services=[(1, 5), (1, 5), (1, 77)], services=[(4, "Spa Access", 5, None)],
             service_orders=[(1, 3), (1, None)])
    got = sorted(map(tuple, reports.staff_service_coverage(t).collect()), key=str)
    assert got == [(1, "Room Cleaning", "Cook", 1, 2, 2, 1.0),
                   (1, "Room Cleaning", "Receptionist", 1, 2, 2, 1.0),
                   (2, "Breakfast", "Cook", 1, 1, 1, 1.0), (3, "Wi-Fi", "Bellboy", 1, 1, 1, 1.0),
                   (4, "Spa Access", None, 0, 0, 0, None)]


def test_booking_lead_times(spark):
    at, late = dt.datetime(2024, 5, 1, 23, 59), dt.datetime(2024, 5, 9)
    rows = [(1, at, 1, D(2024, 5, 2), None, 1, 101), (2, at, 1, D(2024, 5, 2), None, 1, 101),
            (3, at, 1, D(2024, 5, 1), None, 1, 101), (4, late, 1, D(2024, 5, 8), None, 1, 101),
            (5, at, 1, D(2024, 6, 1), None, 1, 101), (6, None, 1, D(2024, 6, 1), None, 1, 101),
            (7, at, 1, None, None, 1, 101)]
    got = reports.booking_lead_time_by_month(spark.createDataFrame(rows, TIMED_REQUESTS.raw_schema))
    assert sorted(map(tuple, got.collect())) == [
        (D(2024, 5, 1), -1, 1, 0.25, 0.25), (D(2024, 5, 1), 0, 1, 0.25, 0.5),
        (D(2024, 5, 1), 1, 2, 0.5, 1.0), (D(2024, 6, 1), 31, 1, 1.0, 1.0)]


def test_room_rate_and_yield(spark):
    # four nights from 30 June in two rooms: one in June, three in July; 99 is no room
    t = seed(spark, reservations_only=[(1, 1, D(2024, 6, 30), D(2024, 7, 4), 400, 1),
                                       (2, 1, D(2024, 7, 4), D(2024, 7, 4), 90, 1),
                                       (3, 1, D(2024, 7, 5), D(2024, 7, 6), 70, 1)],
             reservation_rooms_only=[(1, 101), (1, 202), (1, 99), (2, 101), (3, 99)])
    got = sorted(map(tuple, rooms.room_rate_and_yield_by_month(t).collect()))
    assert got == [(D(2024, 6, 1), 2, 100.0, 50.0, 100 / 90), (D(2024, 7, 1), 6, 300.0, 50.0, 300 / 93)]
