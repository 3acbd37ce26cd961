"""Joins that many reports share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from innkeep.sources.tables import HotelTables


def guest_people(t: HotelTables) -> DataFrame:
    """Distinct guests rows joined to distinct persons rows on the shared key.

    Columns: customer_id, name, surname, contact_number, status, citizenship,
    pas_number.  A guest with no persons row is left out.
    """
    persons = t.keyed("persons", "person_id", "name", "surname", "contact_number") \
        .withColumnRenamed("person_id", "customer_id")
    guests = t.keyed("guests", "customer_id", "status", "citizenship", "pas_number")
    return guests.join(persons, "customer_id")


def services_small(t: HotelTables) -> DataFrame:
    """Distinct services rows (money in whole units), broadcast once its size is
    confirmed small."""
    return t.small("services", t.rows("services"))


def room_types_small(t: HotelTables) -> DataFrame:
    return t.small("room_types", t.distinct("room_types"))
