"""Other rooms for refused requests, and the occupancy forecast, on made-up stays."""

import datetime as dt

from innkeep.operators import rooms
from innkeep.operators.offers import offer_other_rooms
from innkeep.sources.tables import HotelTables

from .builders import D, seed

ROOMS = [(101, 1, 80, 1, None, 2), (102, 1, 90, 1, None, 2), (103, 1, 90, 1, None, 2), (104, 1, 50, 0, None, 2),
         (105, 1, None, 1, None, 2), (303, 3, 250, 1, None, 3)]


def offers(spark, requests, stays=(), links=()):
    t = seed(spark, rooms_only=ROOMS, reservations_only=list(stays), reservation_rooms_only=list(links), booking_requests=requests)
    return {r.request_id: (r.offered_room, r.total) for r in offer_other_rooms(t).collect()}


def test_cheapest_bookable_room_is_offered(spark):
    a, d = D(2024, 5, 10), D(2024, 5, 13)
    got = offers(spark, [(1, 1, a, d, 2, 999), (2, 1, a, d, 3, 101), (3, 1, a, d, 5, 101), (4, 77, a, d, 2, 999),
                         (5, 1, a, None, 2, 999), (6, 1, a, d, 1, 104), (7, 1, a, d, 2, 101), (8, 1, a, a, 2, 999),
                         (9, 1, a, d, None, 999), (10, 1, d, a, 2, 999)])
    # 101 is the cheapest: 104 is not open for booking and 105 has no price.  Request 7 gets its own room.
    none = (None, None)
    assert got == {1: (101, 240), 2: (303, 750), 3: none, 4: none, 5: none, 6: (101, 240), 8: (101, 0), 9: none, 10: none}


def test_a_stay_without_nights_may_be_enclosed_but_not_touched(spark):
    stays = [(1, 2, D(2024, 5, 12), D(2024, 5, 12), 0, 1), (2, 2, D(2024, 5, 20), D(2024, 5, 22), 0, 1)]
    asked = {1: (10, 13), 2: (12, 14), 3: (10, 12), 4: (13, 19), 5: (13, 20), 6: (22, 25), 7: (23, 25), 8: (19, 23), 9: (11, 11)}
    got = offers(spark, [(i, 1, D(2024, 5, a), D(2024, 5, d), 2, 999) for i, (a, d) in asked.items()],
                 stays, [(1, 101), (2, 101)])
    # Where 101 is taken, 102 and 103 cost the same and the smaller number is offered.
    assert {i: room for i, (room, _) in got.items()} == \
        {1: 101, 2: 102, 3: 102, 4: 101, 5: 102, 6: 102, 7: 101, 8: 102, 9: 101}


def test_no_request_and_no_room_are_fine(spark):
    assert offers(spark, []) == {}
    t = seed(spark, rooms_only=[], booking_requests=[(1, 1, D(2024, 5, 1), D(2024, 5, 2), 1, 101)])
    assert [tuple(r) for r in offer_other_rooms(t).collect()] == [(1, None, None)]


def test_forecast_is_the_mean_of_the_season_and_ignores_later_nights(spark):
    # One room is taken on 4 July 2023, on the next two weekdays of the same name, and in 2024 on none.
    stays = [(i, 1, D(2023, 7, day), D(2023, 7, day + 1), 0, 1) for i, day in ((1, 4), (2, 11), (3, 18))]
    later = [(9, 1, D(2025, 7, 1), D(2025, 7, 3), 0, 1), (10, 1, D(2025, 7, 2), D(2025, 7, 3), 0, 1)]
    links = [(i, 101) for i in (1, 2, 3, 9, 10)]

    def forecast(stored):
        t = seed(spark, reservations_only=stored, reservation_rooms_only=links)
        rows = rooms.forecast_room_nights(t, D(2025, 7, 1), D(2025, 7, 4), weeks=1).collect()
        return {(r.type_id, r.night.day): (r.expected, r.actual) for r in rows}

    # 1 July 2025 looks back on 4 and 11 July 2023 and on 25 June to 9 July 2024; 27 June 2023 was before the first stay.
    got = forecast(stays + later)
    assert got[1, 1] == (2 / 5, 1) and got[1, 2] == (0, 1) and got[1, 3] == (0, 0) and got[2, 1] == (0, 0) and len(got) == 9
    assert {k: e for k, (e, _) in forecast(stays).items()} == {k: e for k, (e, _) in got.items()}


def test_forecast_beats_repeating_last_year(spark, sf001):
    t = HotelTables(spark, sf001)
    rows = rooms.forecast_room_nights(t).collect()
    year = dt.timedelta(days=364)
    before = {(r.type_id, r.night + year): r.actual for r in
              rooms.forecast_room_nights(t, D(2025, 7, 1) - year, D(2026, 1, 1) - year).collect()}
    error = sum(abs(r.expected - r.actual) for r in rows)
    assert error < 0.9 * sum(abs(before[r.type_id, r.night] - r.actual) for r in rows)
