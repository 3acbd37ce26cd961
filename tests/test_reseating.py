"""Moving double-booked stays: who keeps the room follows a plain model, and the laws hold for
everybody else.  Made-up hotels are small enough to run out of rooms."""

import os
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from innkeep.operators.reseating import reseat_overlapping_stays
from innkeep.plans.reseating import run_reseating
from innkeep.sources.store import new_run_folder
from innkeep.sources.tables import HotelTables

from .builders import D, tables


def check_laws(t, moves):
    """Compares the moves with a plain model and the nights taken; returns how many have no room."""
    types, nights = defaultdict(set), {}
    for r in t.raw("rooms").collect():
        types[r.room_number] |= {r.room_type_id} - {None}
    for r in t.raw("reservations").collect():
        if r.arrival and r.departure and r.arrival < r.departure:
            nights[r.reservation_id] = {r.arrival + timedelta(i) for i in range((r.departure - r.arrival).days)}
    taken, expected = defaultdict(set), set()
    for stay, room in sorted({tuple(r) for r in t.raw("reservation_rooms").collect()}):
        if room in types and stay in nights:
            if taken[room] & nights[stay]:
                expected.add((stay, room))
            else:
                taken[room] |= nights[stay]
    assert len(moves) == len(expected) and {(m.reservation_id, m.room_id) for m in moves} == expected
    for m in moves:
        if m.new_room_id is not None:
            assert types[m.new_room_id] & types[m.room_id] and not taken[m.new_room_id] & nights[m.reservation_id]
            taken[m.new_room_id] |= nights[m.reservation_id]
    unseated = [m for m in moves if m.new_room_id is None]
    for m in unseated:
        assert all(taken[room] & nights[m.reservation_id] for room in types if types[room] & types[m.room_id])
    return len(unseated)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_moves_keep_the_laws(spark, scale):
    t = HotelTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    moves = reseat_overlapping_stays(t).collect()
    check_laws(t, moves)
    assert moves


def test_a_full_hotel_with_small_pools(spark):
    rng = random.Random(2)
    rooms = [(i, 1, 50, 1, None, i % 3 or None) for i in range(1, 60)] + [(1, 2, 60, 1, None, 2)]
    stays, links = [], []
    for i in range(900):
        arrival = D(2024, 1, 1) + timedelta(rng.randint(0, 60))
        stays.append((i, 1, arrival, arrival + timedelta(rng.choice([0, 1, 2, 5, 9])), 10, 1))
        links += [(i, 1 if rng.random() < .4 else rng.randint(1, 62)) for _ in range(rng.choice([1, 1, 2]))]
    t = tables(spark, rooms=rooms, reservations=stays + stays[:9], reservation_rooms=links + links[:9])
    unseated = check_laws(t, reseat_overlapping_stays(t, pool_rooms=8).collect())
    assert 50 < unseated < 600


def test_stored_tables_agree_with_the_moves(spark):
    night = D(2024, 1, 1), D(2024, 1, 2)
    t = tables(spark, rooms=[(1, 1, 50, 1, None, 1), (2, 1, 50, 0, None, 1), (3, 1, 50, 0, None, 2)],
               reservations=[(i, 1, *night, 10, 1) for i in (1, 2, 3)], reservation_rooms=[(3, 1), (2, 1), (1, 1), (9, 9)])
    out = new_run_folder(spark, "reseating-test")
    for _ in range(2):
        assert sorted(map(tuple, run_reseating(t, out).collect())) == [(2, 1, 2), (3, 1, None)]
    read = lambda name: sorted(map(tuple, spark.read.parquet(f"{out}/{name}").collect()))
    assert read("reservation_rooms") == [(1, 1), (2, 2), (3, 1), (9, 9)] and read("unseated") == [(3, 1)]
    assert [(r[0], r[3]) for r in read("rooms")] == [(1, 1), (2, 1), (3, 0)]
    assert reseat_overlapping_stays(tables(spark)).count() == 0
