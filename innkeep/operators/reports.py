"""Reception reports: rooms, staff, stays, payments and service orders.

Each report reads distinct rows (identical repeats count once) with money in whole
units and text exactly as stored.  Where a report groups many detail rows under a
key that may be hot (guest 1 carries a large share of payments and stays), the
detail is first aggregated per guest and only the per-guest rows are joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.columns import sum38, usd_rate, zero_if_null
from innkeep.functions.skew import skew_safe_join
from innkeep.operators.common import guest_people, room_types_small, services_small
from innkeep.sources.tables import HotelTables


def room_type_of_rooms(t: HotelTables) -> DataFrame:
    """Each room with the name of its type; unknown or null types give no row."""
    rooms = t.distinct("rooms").select("room_number", "room_type_id")
    types = room_types_small(t).select(F.col("type_id").alias("room_type_id"), "name")
    return rooms.join(types, "room_type_id").select("room_number", "name").distinct()


def staff_positions(t: HotelTables) -> DataFrame:
    """Each staff member's name and job title."""
    staff = t.keyed("staff", "personnel_id", "job_title")
    persons = t.keyed("persons", "person_id", "name", "surname") \
        .withColumnRenamed("person_id", "personnel_id")
    return staff.join(persons, "personnel_id") \
        .select("personnel_id", "name", "surname", "job_title").distinct()


def customer_reservations(t: HotelTables) -> DataFrame:
    """Guests with each of their stays."""
    stays = t.rows("reservations")
    return skew_safe_join(stays, guest_people(t), "customer_id",
                          hot=t.hot("reservations", "customer_id")).select(
        "reservation_id", "name", "surname", "status", "citizenship",
        "arrival", "departure", "total", "people_amount")


def payments_per_person(t: HotelTables) -> DataFrame:
    """Raw payment total per full name; namesakes merge, statuses and currencies
    are added unconverted."""
    per_guest = t.rows("payments", "customer_id", "amount").groupBy("customer_id").agg(
        F.sum("amount").alias("s"))
    return guest_people(t).join(per_guest, "customer_id") \
        .groupBy("name", "surname").agg(sum38(F.col("s")).alias("sum_of_pays"))


def reservation_stats(t: HotelTables) -> DataFrame:
    """Average stored total, number of stays and largest party per full name."""
    per_guest = t.rows("reservations", "customer_id", "total", "people_amount") \
        .groupBy("customer_id").agg(
        F.sum("total").alias("sum_total"),
        F.count("total").alias("n_total"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("people_amount").alias("max_people"))
    grouped = guest_people(t).join(per_guest, "customer_id").groupBy("name", "surname").agg(
        F.sum("sum_total").alias("sum_total"),
        F.sum("n_total").alias("n_total"),
        F.sum("n_rows").alias("reservations_amount"),
        F.max("max_people").alias("max_people"))
    return grouped.select(
        "name", "surname",
        F.try_divide(F.col("sum_total").cast("double"), F.col("n_total").cast("double"))
        .alias("average_reservation_cost"),
        F.col("reservations_amount").cast("long"),
        F.col("max_people").cast("int"))


def _with_names(pays: DataFrame, t: HotelTables, payers: DataFrame | None = None) -> DataFrame:
    """Payment rows with the payer's name, if given only of the guests in ``payers``; a
    guest holding a large share of the payments is joined through a broadcast of its own
    name row.  Guests are chosen among the names, so payments are shuffled only once."""
    people = guest_people(t).select("customer_id", "name", "surname")
    if payers is not None:
        people = people.join(payers.select("customer_id").distinct(), "customer_id", "left_semi")
    return skew_safe_join(pays, people, "customer_id", hot=t.hot("payments", "customer_id"))


PAYMENT_COLUMNS = ["payment_id", "name", "surname", "amount", "currency", "pay_time",
                   "method", "status"]


def _is_completed_card() -> F.Column:
    return (F.col("method") == "card") & (F.col("status") == "Completed")


def completed_card_payments(t: HotelTables, scope: str = "payment") -> DataFrame:
    """Payments made by card and completed, with the payer's name.  With
    ``scope='customer'``, all payments of guests having such a payment."""
    if scope == "customer":
        return completed_card_payers_all_payments(t)
    pays = t.rows("payments").where(_is_completed_card())
    return _with_names(pays, t).select(*PAYMENT_COLUMNS)


def completed_card_payers_all_payments(t: HotelTables) -> DataFrame:
    """All payments of guests who have at least one completed card payment."""
    payers = t.raw("payments").where(_is_completed_card())
    return _with_names(t.rows("payments"), t, payers).select(*PAYMENT_COLUMNS)


def payments_of_currency_users(t: HotelTables, currency: str = "usd") -> DataFrame:
    """Every payment, in any currency, of guests who paid at least once in
    ``currency`` (exact code)."""
    users = t.raw("payments").where(F.col("currency") == currency)
    return _with_names(t.rows("payments"), t, users).select(
        "payment_id", "name", "surname", "amount", "pay_time")


def payments_in_usd(t: HotelTables, rates: dict[str, str] | None = None) -> DataFrame:
    """Per paying guest, the payment sum converted to US dollars at fixed rates
    (exact currency code to a decimal rate given as text; other codes count at 1)."""
    per_guest = t.rows("payments", "customer_id", "amount", "currency").groupBy("customer_id").agg(
        F.sum(F.col("amount") * usd_rate("currency", rates)).cast("decimal(38,1)")
        .alias("total_payment_in_usd"))
    persons = t.keyed("persons", "person_id", "name").select(
        F.col("person_id").alias("customer_id"), F.col("name").alias("customer_name"))
    guests = t.keyed("guests", "customer_id", "status").select(
        "customer_id", F.col("status").alias("customer_status"))
    return per_guest.join(guests, "customer_id").join(persons, "customer_id").select(
        "customer_id", "customer_name", "customer_status", "total_payment_in_usd")


def room_status(t: HotelTables) -> DataFrame:
    """The stored reserved flag of every room (not availability)."""
    return t.distinct("rooms", "room_number", "is_reserved")


def reservations_by_dates(t: HotelTables, arrival: dt.date = dt.date(2024, 7, 1),
                          departure: dt.date = dt.date(2024, 7, 4)) -> DataFrame:
    """Stays with exactly the given dates, one row per linked room."""
    stays = t.rows("reservations").where(
        (F.col("arrival") == F.lit(arrival)) & (F.col("departure") == F.lit(departure)))
    links = t.distinct("reservation_rooms")
    return stays.join(links, "reservation_id").select(
        "reservation_id", "room_id", "customer_id", "arrival", "departure", "total",
        "people_amount").distinct()


def customer_room_charges(t: HotelTables, customer_id: int = 1) -> DataFrame:
    """One guest's stays with their rooms; a total repeats for each room."""
    stays = t.rows("reservations").where(F.col("customer_id") == F.lit(customer_id))
    return stays.join(t.distinct("reservation_rooms"), "reservation_id") \
        .select("reservation_id", "room_id", "total").distinct()


def ordered_services(t: HotelTables) -> DataFrame:
    """The price of every service each guest holds, with the guest's name."""
    orders = t.distinct("service_orders")
    svc = services_small(t).select("service_id", "price")
    people = guest_people(t).select("customer_id", "name", "surname")
    return orders.join(svc, "service_id").join(people, "customer_id") \
        .select("customer_id", "service_id", "name", "surname", "price").distinct()


def _stay_service_pairs(t: HotelTables, after: dt.date | None,
                        phone_prefix: str | None) -> DataFrame:
    """Count of (stay, service order) pairs per first name and status.

    The pairs are never built: per guest the count is ``stays x orders``, so each
    side is aggregated per guest first and only one row per guest is joined.
    """
    stays = t.keyed("reservations", "customer_id", "arrival")
    if after is not None:
        stays = stays.where(F.col("arrival") > F.lit(after))
    n_stays = stays.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_stays"))
    n_orders = t.distinct("service_orders").groupBy("customer_id").agg(
        F.count("service_id").alias("n_orders"))
    persons = t.keyed("persons", "person_id", "name", "contact_number")
    if phone_prefix is not None:
        persons = persons.where(F.col("contact_number").startswith(phone_prefix))
    people = t.keyed("guests", "customer_id", "status").join(
        persons.select(F.col("person_id").alias("customer_id"), "name"), "customer_id")
    return people.join(n_stays, "customer_id").join(n_orders, "customer_id") \
        .groupBy(F.col("name").alias("customer_name"), F.col("status").alias("customer_status")) \
        .agg(F.sum(F.col("n_stays") * F.col("n_orders")).cast("long").alias("service_orders_count"))


def service_orders_summary(t: HotelTables) -> DataFrame:
    """Stay-service pairs per first name and status, with no filter."""
    return _stay_service_pairs(t, None, None)


def service_order_counts(t: HotelTables, after: dt.date = dt.date(2023, 7, 1),
                         phone_prefix: str = "+420") -> DataFrame:
    """Stay-service pairs per first name and status for arrivals after ``after`` and
    phones starting with ``phone_prefix``, sorted by name with nulls last."""
    return _stay_service_pairs(t, after, phone_prefix) \
        .where(F.col("service_orders_count") > 0) \
        .orderBy(F.asc_nulls_last("customer_name"))


def staff_service_assignments(t: HotelTables) -> DataFrame:
    """Which staff member delivers which service, with names and job titles."""
    links = t.distinct("staff_services")
    staff = t.keyed("staff", "personnel_id", "job_title")
    persons = t.keyed("persons", "person_id", "name", "surname") \
        .withColumnRenamed("person_id", "personnel_id")
    svc = services_small(t).select("service_id", F.col("name").alias("service_name"))
    return links.join(staff, "personnel_id").join(persons, "personnel_id") \
        .join(svc, "service_id") \
        .select("service_id", "personnel_id", "service_name", "name", "surname", "job_title") \
        .distinct()


def namesake_groups(t: HotelTables) -> DataFrame:
    """Full names held by at least two distinct guests."""
    people = guest_people(t).where(F.col("name").isNotNull() & F.col("surname").isNotNull())
    return people.select("name", "surname", "customer_id").distinct() \
        .groupBy("name", "surname").agg(F.count(F.lit(1)).alias("guests")) \
        .where(F.col("guests") >= 2)


def rooms_never_booked(t: HotelTables) -> DataFrame:
    """Rooms no stay was ever linked to, and whether one of their rows is
    nevertheless flagged reserved."""
    rooms = t.distinct("rooms", "room_number", "is_reserved").groupBy("room_number").agg(
        F.max(F.coalesce(F.col("is_reserved") == 1, F.lit(False))).alias("flagged"))
    linked = t.ids("reservation_rooms", "room_id").withColumnRenamed("room_id", "room_number")
    return rooms.join(linked, "room_number", "left_anti")


def payers_without_stays(t: HotelTables) -> DataFrame:
    """Guests who have payments but no stay."""
    guests = t.ids("guests", "customer_id")
    pays = t.keyed("payments", "customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"))
    stays = t.ids("reservations", "customer_id")
    orders = t.distinct("service_orders").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("services"))
    return guests.join(pays, "customer_id").join(stays, "customer_id", "left_anti") \
        .join(orders, "customer_id", "left") \
        .select("customer_id", "payments",
                F.coalesce("services", F.lit(0)).cast("long").alias("services"))


def room_revenue_by_type(t: HotelTables) -> DataFrame:
    """Stored stay revenue per room type, each stay counted once per room."""
    links = t.distinct("reservation_rooms").join(
        t.rows("reservations", "reservation_id", "total"), "reservation_id")
    per_room = links.groupBy("room_id").agg(F.count(F.lit(1)).alias("stays"),
                                            F.sum("total").alias("revenue"))
    room_types = t.distinct("rooms", "room_number", "room_type_id").join(
        room_types_small(t).select(F.col("type_id").alias("room_type_id"),
                                   F.col("name").alias("type_name")), "room_type_id")
    return per_room.join(room_types, per_room.room_id == room_types.room_number) \
        .groupBy(F.col("room_type_id").alias("type_id"), "type_name") \
        .agg(F.sum("stays").cast("long").alias("stays"), sum38(F.col("revenue")).alias("revenue"))


def monthly_payment_totals(t: HotelTables) -> DataFrame:
    """Payment volume per calendar month and currency as delivered, overall and
    completed only."""
    pays = t.rows("payments", "pay_time", "currency", "amount", "status") \
        .where(F.col("pay_time").isNotNull())
    return pays.groupBy(F.trunc(F.col("pay_time").cast("date"), "month").alias("month"),
                        "currency").agg(
        F.count(F.lit(1)).alias("payments"),
        sum38(F.col("amount")).alias("amount"),
        F.coalesce(sum38(F.when(F.col("status") == "Completed", F.col("amount"))),
                   F.lit(0).cast("decimal(38,0)")).alias("completed_amount"))


def payment_status_mix_by_method(t: HotelTables) -> DataFrame:
    """Payments per month, method and status exactly as delivered (nulls form their
    own groups), with their count and amount in whole units; shows how much of the
    volume the balance procedure counts as paid without being completed."""
    pays = t.rows("payments", "pay_time", "method", "status", "amount") \
        .where(F.col("pay_time").isNotNull())
    return pays.groupBy(F.trunc(F.col("pay_time").cast("date"), "month").alias("month"),
                        "method", "status").agg(
        F.count(F.lit(1)).alias("payments"), sum38(F.col("amount")).alias("amount"))


def guest_stay_frequency(t: HotelTables) -> DataFrame:
    """How many guests stayed once, twice and so on, their revenue, and the share of all
    revenue that comes from guests with two or more stays.  The share is taken over the
    grouped rows, of which there are few: n different numbers of stays need n * n / 2 stays."""
    per_guest = t.rows("reservations", "customer_id", "total").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("total").alias("total")) \
        .join(t.ids("guests", "customer_id"), "customer_id", "left_semi")
    groups = per_guest.groupBy("stays").agg(
        F.count(F.lit(1)).alias("guests"), zero_if_null(sum38(F.col("total"))).alias("revenue"))
    everyone = Window.partitionBy(F.lit(0))
    repeat = F.sum(F.when(F.col("stays") > 1, F.col("revenue")).otherwise(0)).over(everyone)
    return groups.select("stays", "guests", "revenue", F.try_divide(
        repeat.cast("double"), F.sum("revenue").over(everyone).cast("double")).alias("repeat_revenue_share"))


def staff_service_coverage(t: HotelTables) -> DataFrame:
    """Per service and job title, the staff who deliver it; per service, all its staff and
    the guests holding it.  A service without staff keeps one row with no title."""
    staff = t.distinct("staff_services").join(t.keyed("staff", "personnel_id", "job_title"), "personnel_id") \
        .groupBy("service_id", "job_title").agg(F.count(F.lit(1)).alias("staff"))
    holders = t.distinct("service_orders").where(F.col("customer_id").isNotNull()) \
        .groupBy("service_id").agg(F.count(F.lit(1)).alias("holders"))
    rows = services_small(t).select("service_id", F.col("name").alias("service_name")) \
        .join(staff, "service_id", "left").join(holders, "service_id", "left") \
        .fillna(0, ["staff", "holders"]) \
        .withColumn("service_staff", F.sum("staff").over(Window.partitionBy("service_id")))
    return rows.select(
        "service_id", "service_name", "job_title", "staff", "service_staff", "holders",
        F.try_divide(F.col("holders").cast("double"), F.col("service_staff").cast("double"))
        .alias("holders_per_staff"))


def booking_lead_time_by_month(requests: DataFrame) -> DataFrame:
    """Requests per arrival month and number of days between request and arrival, with
    their share of the month and the share made at most so many days ahead.  Days are
    calendar days as stored; a request typed in after the arrival counts negative."""
    lead = F.datediff("arrival", F.col("requested_at").cast("date"))
    counts = requests.where(F.col("requested_at").isNotNull() & F.col("arrival").isNotNull()) \
        .groupBy(F.trunc("arrival", "month").alias("arrival_month"), lead.alias("lead_days")) \
        .agg(F.count(F.lit(1)).alias("requests"))
    month = Window.partitionBy("arrival_month")
    of_month = F.sum("requests").over(month)
    return counts.select(
        "arrival_month", "lead_days", "requests", (F.col("requests") / of_month).alias("share"),
        (F.sum("requests").over(month.orderBy("lead_days")) / of_month).alias("share_within"))
