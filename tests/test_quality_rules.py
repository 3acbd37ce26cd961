"""Data-quality rules on deliberately malformed rows (all made up for the test)."""

import unicodedata

from innkeep.operators import quality

from .builders import D, tables


def found(df):
    return {(r.table_name, r.row_key, r.column_name) for r in df.collect()}


def test_rules_on_malformed_rows(spark):
    nfd = unicodedata.normalize("NFD", "Žofie Šťastná Dvořák")  # 20 letters, more code points
    t = tables(
        spark,
        persons=[(1, nfd, "Novak", "+420123456789\n", 17, "Male", D(2000, 1, 1)),
                 (2, "", "Novak ", "420123456789", None, "", None),
                 (3, "Eva", "Ok", "+420123456789", 30, "female", D(1990, 1, 1))],
        guests=[(1, 12345678, "Basic ", "cz"), (2, -123456789, "", "CZE"),
                (3, 123456789, None, None), (4, 123456789, "VIP", "C1")],
        rooms=[(99, 10, 100, 2, "", 9), (1234, -1, None, 1, None, None)],
        payments=[(1, 10.5, None, "Card", "completed", "usd ", 1),
                  (2, None, None, "cash", "Pending", "us", None)],
        reservations=[(1, 1, D(2023, 5, 5), D(2023, 5, 1), 10, 1)],
        reservation_rooms=[(1, 1234), (1, 777)],
        service_orders=[(1, None)],
    )
    nulls = found(quality.null_violations(t))
    assert ("persons", "2", "name") in nulls and ("persons", "2", "gender") in nulls
    assert ("persons", "2", "surname") not in nulls
    assert ("guests", "3", "citizenship") in nulls and ("guests", "3", "status") not in nulls
    assert ("rooms", "99", "description") not in nulls and ("rooms", "1234", "cost") in nulls
    assert ("payments", "1", "pay_time") not in nulls
    assert ("service_orders", "1|", "customer_id") in nulls
    lengths = found(quality.length_violations(t))
    assert ("persons", "1", "name") in lengths
    assert ("persons", "1", "contact_number") in lengths
    assert ("payments", "1", "currency") in lengths
    assert ("guests", "2", "citizenship") in lengths
    domains = found(quality.domain_violations(t))
    assert {("persons", "1", "gender"), ("guests", "1", "status"), ("rooms", "99", "is_reserved"),
            ("payments", "1", "method"), ("payments", "1", "status")} <= domains
    assert ("persons", "2", "gender") not in domains and ("guests", "2", "status") not in domains
    patterns = found(quality.pattern_violations(t))
    assert {("persons", "1", "contact_number"), ("persons", "2", "contact_number"),
            ("guests", "1", "pas_number"), ("guests", "2", "pas_number"),
            ("guests", "2", "citizenship"), ("guests", "4", "citizenship"),
            ("rooms", "99", "room_number"), ("payments", "2", "currency")} <= patterns
    assert ("rooms", "1234", "room_number") not in patterns
    assert ("payments", "1", "currency") not in patterns
    assert ("guests", "1", "citizenship") not in patterns
    ranges = found(quality.range_violations(t))
    assert ranges == {("persons", "1", "age"), ("rooms", "99", "floor"), ("rooms", "1234", "floor"),
                      ("reservations", "1", "departure")}
    orphans = found(quality.orphan_references(t))
    assert ("reservation_rooms", "1|777", "room_id") in orphans
    assert ("reservation_rooms", "1|1234", "room_id") not in orphans
    assert ("guests", "4", "customer_id") in orphans
    assert ("rooms", "99", "room_type_id") in orphans
    assert not any(r[0] == "payments" and r[1] == "2" for r in orphans)


def test_duplicate_keys_tell_copies_from_conflicts(spark):
    t = tables(spark,
               persons=[(1, "A", "B", None, 20, None, None)] * 3
               + [(2, "A", "B", None, 20, None, None), (2, "C", "B", None, 20, None, None)],
               reservation_rooms=[(1, 101), (1, 101), (None, 101), (None, 101)])
    got = {(r.table_name, r.row_key): (r.rows, r.distinct_rows)
           for r in quality.duplicate_keys(t).collect()}
    assert got == {("persons", "1"): (3, 1), ("persons", "2"): (2, 2),
                   ("reservation_rooms", "1|101"): (2, 1)}
