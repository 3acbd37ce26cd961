"""Sequential booking against a plain, one-request-at-a-time model of the procedure."""

import os
import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from innkeep.functions.skew import HOT_KEY_ROWS_CONF, hot_keys
from innkeep.operators import booking
from innkeep.plans.bookings import run_bookings
from innkeep.sources.schema import SPECS
from innkeep.sources.store import new_run_folder
from innkeep.sources.tables import HotelTables

from .builders import D, seed


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def sequential_model(folder):
    """Replays every request in request_id order exactly as the procedure would."""
    rooms = {}
    for r in {tuple(x.items()) for x in _table(folder, "rooms")}:
        r = dict(r)
        rooms.setdefault(r["room_number"], []).append(r)
    types = {t["type_id"]: t for t in _table(folder, "room_types")}
    guests = {g["customer_id"] for g in _table(folder, "guests")}
    stays = {r["reservation_id"]: r for r in _table(folder, "reservations")}
    by_room = {}
    for link in _table(folder, "reservation_rooms"):
        s = stays.get(link["reservation_id"])
        if s and s["arrival"] and s["departure"]:
            by_room.setdefault(link["room_id"], set()).add((s["arrival"], s["departure"]))
    stored_keys = {(s["customer_id"], s["arrival"], s["departure"]) for s in stays.values()}
    next_id = max(stays) if stays else 0
    out = {}
    for q in sorted(_table(folder, "booking_requests"), key=lambda x: x["request_id"]):
        rows = rooms.get(q["room_number"], [])
        room = rows[0] if len(rows) == 1 else None
        rtype = types.get(room["room_type_id"]) if room else None
        a, d, n = q["arrival"], q["departure"], q["people_amount"]
        total = None
        if rtype is None:
            outcome = "room_not_found"
        elif n is not None and n > rtype["capacity"]:
            outcome = "over_capacity"
        elif room["is_reserved"] != 1:
            outcome = "skipped_unflagged"
        elif any((a is not None and s <= a <= e) or (d is not None and s <= d <= e)
                 for s, e in by_room.get(q["room_number"], ())):
            outcome = "date_conflict"
        elif (None in (q["customer_id"], a, d, n) or a > d or q["customer_id"] not in guests):
            outcome = "invalid_request"
        elif (q["customer_id"], a, d) in stored_keys:
            outcome = "duplicate_stay"
        else:
            outcome = "booked"
            cost = room["cost"]
            total = None if cost is None else \
                (d - a).days * cost.quantize(Decimal(1), rounding=ROUND_HALF_UP)
            next_id += 1
            by_room.setdefault(q["room_number"], set()).add((a, d))
        out[q["request_id"]] = (outcome, next_id if outcome == "booked" else None, total)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_book_reservations_matches_sequential_model(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r.request_id: (r.outcome, r.reservation_id, r.total)
           for r in booking.book_reservations(HotelTables(spark, folder)).collect()}
    assert got == sequential_model(folder)


def test_decide_is_book_without_batch_conflicts(spark, sf0001):
    t = HotelTables(spark, sf0001)
    alone = {r.request_id: r.outcome for r in booking.decide_reservations(t).collect()}
    seq = {r.request_id: r.outcome for r in booking.book_reservations(t).collect()}
    changed = {k for k in alone if alone[k] != seq[k]}
    assert all(alone[k] == "booked" or seq[k] == "date_conflict" for k in changed)


def test_endpoint_rule_edges(spark):
    # room 101 holds 05-01..05-05; requests probe each edge of the endpoint rule
    reqs = [(1, 2, D(2023, 5, 5), D(2023, 5, 9), 1, 101),    # arrives on a departure day
            (2, 2, D(2023, 4, 20), D(2023, 5, 20), 1, 101),  # strictly encloses the stay
            (3, 2, D(2023, 6, 1), D(2023, 6, 3), 1, 101),    # free dates
            (4, 2, D(2023, 6, 2), D(2023, 6, 6), 1, 101),    # clashes with request 3
            (5, 2, D(2023, 7, 1), D(2023, 7, 1), 1, 101),    # same-day stay costs nothing
            (6, 2, D(2023, 8, 5), D(2023, 8, 1), 1, 101),    # departure before arrival
            (7, 2, D(2023, 9, 1), D(2023, 9, 2), 3, 202),    # party too large
            (8, 2, D(2023, 9, 1), D(2023, 9, 2), 1, 404)]    # no such room
    t = seed(spark, booking_requests=reqs)
    got = {r.request_id: (r.outcome, r.total) for r in booking.book_reservations(t).collect()}
    assert got[1][0] == "date_conflict"
    assert got[2] == ("booked", Decimal(3000))
    assert got[3] == ("booked", Decimal(200))
    assert got[4][0] == "date_conflict"
    assert got[5] == ("booked", Decimal(0))
    assert got[6][0] == "invalid_request"
    assert got[7][0] == "over_capacity"
    assert got[8][0] == "room_not_found"
    interval = {r.request_id for r in booking.booking_conflicts_interval(t).collect()}
    assert interval == {2}


def test_booking_run_is_idempotent(spark, sf0001):
    t = HotelTables(spark, sf0001)
    out = new_run_folder(spark, "booking-test")
    first = sorted(tuple(r) for r in run_bookings(t, out).collect())
    again = sorted(tuple(r) for r in run_bookings(t, out).collect())
    assert first == again
    appended = spark.read.parquet(f"{out}/reservations_appended")
    assert appended.count() == sum(1 for r in first if r[1] == "booked")
    flagged = spark.read.parquet(f"{out}/rooms")
    booked_rooms = {r.room_id for r in spark.read.parquet(f"{out}/reservation_rooms_appended").collect()}
    assert all(r.is_reserved == 1 for r in flagged.collect() if r.room_number in booked_rooms)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_busy_rooms_match_sequential_model(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    spark.conf.set(HOT_KEY_ROWS_CONF, "20")
    try:
        t = HotelTables(spark, folder)
        assert hot_keys(t.raw("booking_requests"), "room_number")
        got = {r.request_id: (r.outcome, r.reservation_id, r.total)
               for r in booking.book_reservations(t).collect()}
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    assert got == sequential_model(folder)


def test_one_room_with_very_many_requests_matches_sequential_model(spark, sf0001, tmp_path):
    """Made-up requests: two thirds ask for the same room, in every length, order and kind of fault."""
    for name in ("rooms", "room_types", "guests", "reservations", "reservation_rooms"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), tmp_path / f"{name}.parquet")
    rng = random.Random(17)
    taken = {link["room_id"] for link in _table(sf0001, "reservation_rooms")}
    room, other = [r["room_number"] for r in _table(sf0001, "rooms") if r["is_reserved"] == 1 and r["room_type_id"] in range(1, 9)
                   and r["room_number"] in taken][:2]
    guests = [g["customer_id"] for g in _table(sf0001, "guests")]
    stays = [s for s in _table(sf0001, "reservations") if s["arrival"] and s["departure"]]
    rows = []
    for i in range(20_000):
        arrival = D(2023, 1, 1) + timedelta(rng.randint(0, 1400))
        asked = [i, rng.choice(guests), arrival, arrival + timedelta(int(rng.expovariate(0.2))), 1, room if rng.random() < .67 else other]
        if rng.random() < .1:
            asked[rng.randint(1, 4)] = None
        elif rng.random() < .1:
            asked[1:4] = [(s := rng.choice(stays))["customer_id"], s["arrival"], s["departure"]]
        elif rng.random() < .05:
            asked[2:4] = asked[3], asked[2]
        rows.append(asked)
    pq.write_table(pa.table(dict(zip(SPECS["booking_requests"].names, map(list, zip(*rows))))).cast(pa.schema(
        [(c, {"bigint": pa.int64(), "int": pa.int32(), "date": pa.date32()}[k.simpleString()]) for c, k in SPECS["booking_requests"].columns])),
        tmp_path / "booking_requests.parquet")
    got = {r.request_id: (r.outcome, r.reservation_id, r.total) for r in booking.book_reservations(HotelTables(spark, str(tmp_path))).collect()}
    assert got == sequential_model(str(tmp_path))
    assert {o for o, _, _ in got.values()} >= {"booked", "date_conflict", "invalid_request", "duplicate_stay"}
