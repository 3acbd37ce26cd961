"""Room operators on hand-built stays, including reversed and touching ranges."""

from innkeep.operators import rooms

from .builders import D, seed


def test_overlaps_cover_touching_and_reversed_stays(spark):
    # stay 12 lies inside 11, 13 touches 11's departure day, 14 is entered reversed
    # and lies inside 11, 15 is reversed and inside nothing, 16 is on another room
    t = seed(spark,
             reservations_only=[(11, 1, D(2023, 5, 1), D(2023, 5, 10), 100, 1),
                                (12, 1, D(2023, 5, 4), D(2023, 5, 6), 100, 1),
                                (13, 2, D(2023, 5, 10), D(2023, 5, 12), 100, 1),
                                (14, 3, D(2023, 5, 8), D(2023, 5, 3), 100, 1),
                                (15, 3, D(2023, 6, 8), D(2023, 6, 3), 100, 1),
                                (16, 3, D(2023, 5, 2), D(2023, 5, 3), 100, 1)],
             reservation_rooms_only=[(11, 101), (12, 101), (13, 101), (14, 101), (15, 101),
                                     (16, 202)])
    got = sorted(tuple(r) for r in rooms.overlapping_stored_stays(t).collect())
    assert got == [(101, 11, 12), (101, 11, 13), (101, 11, 14)]


def test_occupancy_counts_nights_not_departure_days(spark):
    t = seed(spark,
             reservations_only=[(11, 1, D(2023, 5, 1), D(2023, 5, 3), 100, 1),
                                (12, 2, D(2023, 5, 2), D(2023, 5, 2), 100, 1),
                                (13, 3, D(2023, 5, 2), D(2023, 5, 4), 100, 1)],
             reservation_rooms_only=[(11, 101), (13, 101), (13, 202)])
    got = sorted(tuple(r) for r in rooms.occupied_room_nights_by_day(t).collect())
    assert got == [(D(2023, 5, 1), 1, 1), (D(2023, 5, 2), 2, 2), (D(2023, 5, 3), 1, 2)]
    free = sorted(r.room_number for r in rooms.available_rooms_on_date(t, D(2023, 5, 3)).collect())
    assert free == [303]


def test_flags_are_only_ever_set(spark):
    t = seed(spark, rooms_only=[(101, 1, 100, 0, None, 1), (202, 2, 150, None, None, 2),
                                (303, 3, 250, 2, None, 3)],
             reservation_rooms_only=[(1, 202), (1, 999)])
    got = {r.room_number: r.is_reserved for r in
           rooms.flag_reserved_rooms(t.distinct("rooms"), t.distinct("reservation_rooms")).collect()}
    assert got == {101: 0, 202: 1, 303: 2}
