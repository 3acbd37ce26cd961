"""Small hotel tables for unit tests.  The demonstration rows are the reception database's
own published examples; rows that a test adds are made up.  No real person is meant."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from innkeep.sources.schema import SPECS
from innkeep.sources.tables import HotelTables

D = dt.date


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def tables(spark, **rows) -> HotelTables:
    """A bundle with the given rows per table; tables not given are empty."""
    frames = {}
    for name, spec in SPECS.items():
        data = rows.get(name, [])
        fixed = []
        for r in data:
            fixed.append(tuple(money(v) if c in spec.money else v
                               for (c, _), v in zip(spec.columns, r)))
        frames[name] = spark.createDataFrame(fixed, spec.raw_schema)
    return HotelTables.from_frames(spark, frames)


def seed(spark, **extra) -> HotelTables:
    """The reception's seed data: six persons, three guests, three staff, three
    rooms, five payments, three services and seven stays."""
    base = dict(
        persons=[(1, "Ondrej", "Novak", "+420456789012", 24, "male", D(2000, 4, 3)),
                 (2, "Andrii", "Bohdan", "+420668883333", 29, "male", D(1994, 10, 6)),
                 (3, "Dmitrii", "Volkov", "+788002553535", 23, "another", D(2001, 4, 3)),
                 (4, "John", "Gold", "+123456789012", 30, "male", D(1994, 3, 22)),
                 (5, "Emily", "Clark", "+123456789013", 44, "female", D(1980, 1, 1)),
                 (6, "Taylor", "Smith", "+123456789014", 42, "another", D(1982, 2, 2))],
        guests=[(1, 987654321, "VIP", "CZ"), (2, 123456789, "Basic", "UA"),
                (3, 234567890, "Regular", "RU")],
        staff=[(4, "Receptionist", "LOW"), (5, "Cook", "MEDIUM"), (6, "Bellboy", "LOW")],
        room_types=[(1, "Single", 1, 0, 0, "One single bed"),
                    (2, "Double", 2, 1, 0, "One double bed, pet friendly"),
                    (3, "Suite", 4, 1, 1, "Two bedrooms, pet and smoke friendly")],
        rooms=[(101, 1, 100, 1, "First floor single room", 1),
               (202, 2, 150, 1, "Second floor double room", 2),
               (303, 3, 250, 1, "Third floor suite", 3)],
        payments=[(1, 200, dt.datetime(2023, 4, 1), "card", "Completed", "usd", 1),
                  (2, 800, dt.datetime(2023, 4, 3), "card", "Completed", "usd", 1),
                  (3, 150, dt.datetime(2023, 4, 2), "cash", "Pending", "eur", 2),
                  (4, 300, dt.datetime(2023, 4, 8), "cash", "Pending", "eur", 2),
                  (5, 500, dt.datetime(2023, 4, 3), "card", "Failed", "gbp", 3)],
        services=[(1, "Room Cleaning", 25, "VIP"), (2, "Breakfast", 10, "Basic"),
                  (3, "Wi-Fi", 0, "Regular")],
        service_orders=[(1, 1), (2, 2), (3, 3)],
        staff_services=[(1, 4), (2, 5), (3, 6)],
        reservations=[(1, 1, D(2023, 5, 1), D(2023, 5, 5), 450, 1),
                      (2, 1, D(2023, 11, 1), D(2023, 11, 8), 822, 3),
                      (3, 1, D(2023, 12, 24), D(2023, 12, 29), 930, 2),
                      (4, 2, D(2023, 6, 1), D(2023, 6, 5), 750, 2),
                      (5, 2, D(2023, 8, 18), D(2023, 8, 25), 950, 2),
                      (6, 3, D(2023, 7, 1), D(2023, 7, 5), 1200, 4),
                      (7, 3, D(2023, 7, 15), D(2023, 7, 20), 1400, 4)],
        reservation_rooms=[(1, 101), (2, 202), (3, 303)],
    )
    for k, v in extra.items():
        base[k] = base.get(k, []) + v if not k.endswith("_only") else v
    return tables(spark, **{k.removesuffix("_only"): v for k, v in base.items()})
