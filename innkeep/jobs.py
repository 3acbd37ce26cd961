"""Ready-to-run jobs: each takes a SparkSession and the folder holding the raw
hotel tables (one ``<table>.parquet`` per table) and returns its result DataFrame.

Jobs that must also write (stored tables, quarantines, snapshots, layouts) write
under a fresh run folder of the warehouse (see ``innkeep.sources.store``) and
return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators import accounts, approx, billing, booking, discovery, identity, misspelt, offers, quality, reports, rooms, services
from innkeep.plans import bookings, deletes, ingest, inserts, layout, merging, reseating, snapshot, summaries, upserts
from innkeep.sources.conform import conform
from innkeep.sources.schema import PAYMENT_DELIVERIES, PAYMENTS, SPECS, TIMED_REQUESTS
from innkeep.sources.store import ensure_checkpoint_dir, new_run_folder, run_name, warehouse_root, write_once
from innkeep.sources.tables import HotelTables, read_table
from innkeep.streaming import deposits, streams


def _t(spark: SparkSession, tables_dir: str) -> HotelTables:
    return HotelTables(spark, tables_dir)


# Reports -----------------------------------------------------------------------

def room_type_of_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each room with the name of its type."""
    return reports.room_type_of_rooms(_t(spark, tables_dir))


def staff_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staff member's name and job title."""
    return reports.staff_positions(_t(spark, tables_dir))


def customer_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guests with each of their stays: name, status, citizenship, dates, total, party."""
    return reports.customer_reservations(_t(spark, tables_dir))


def payments_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment total per full name, all statuses and currencies, namesakes merged."""
    return reports.payments_per_person(_t(spark, tables_dir))


def reservation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average stored total, number of stays and largest party per full name."""
    return reports.reservation_stats(_t(spark, tables_dir))


def completed_card_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed card payments with the payer's name."""
    return reports.completed_card_payments(_t(spark, tables_dir))


def completed_card_payers_all_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All payments of guests who have a completed card payment."""
    return reports.completed_card_payers_all_payments(_t(spark, tables_dir))


def payments_of_usd_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All payments of guests who paid at least once in 'usd'."""
    return reports.payments_of_currency_users(_t(spark, tables_dir), "usd")


def payments_in_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paying guest, payments converted to US dollars, with first name and status."""
    return reports.payments_in_usd(_t(spark, tables_dir))


def room_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reserved flag of every room."""
    return reports.room_status(_t(spark, tables_dir))


def reservations_by_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays arriving 2024-07-01 and leaving 2024-07-04, one row per linked room."""
    return reports.reservations_by_dates(_t(spark, tables_dir))


def customer_room_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guest 1's stays with their rooms and stored totals."""
    return reports.customer_room_charges(_t(spark, tables_dir), 1)


def ordered_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price of every service each guest holds, with the guest's name."""
    return reports.ordered_services(_t(spark, tables_dir))


def service_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay-service pairs per first name and status for +420 phones and arrivals
    after 2023-07-01, sorted by name."""
    return reports.service_order_counts(_t(spark, tables_dir))


def service_orders_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshes the stored snapshot of stay-service pair counts and returns it."""
    summary = reports.service_orders_summary(_t(spark, tables_dir))
    return snapshot.refresh(summary, f"{warehouse_root(spark)}/service_orders_summary")


def staff_service_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which staff member delivers which service, with names and job titles."""
    return reports.staff_service_assignments(_t(spark, tables_dir))


def namesake_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full names shared by several guests, which name-grouped reports merge."""
    return reports.namesake_groups(_t(spark, tables_dir))


def rooms_never_booked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms no stay was linked to, and whether they are flagged reserved anyway."""
    return reports.rooms_never_booked(_t(spark, tables_dir))


def payers_without_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guests who paid but never stayed, with their payment and service counts."""
    return reports.payers_without_stays(_t(spark, tables_dir))


def room_revenue_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored stay revenue per room type, each stay counted once per room."""
    return reports.room_revenue_by_type(_t(spark, tables_dir))


def monthly_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment volume per month and currency as delivered, overall and completed."""
    return reports.monthly_payment_totals(_t(spark, tables_dir))


def guest_stay_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guests and revenue per number of stays, with the revenue share of repeat guests."""
    return reports.guest_stay_frequency(_t(spark, tables_dir))


def staff_service_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service, its staff by job title and the guests holding it per staff member."""
    return reports.staff_service_coverage(_t(spark, tables_dir))


def booking_lead_time_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of days between request and arrival for each arrival month."""
    return reports.booking_lead_time_by_month(read_table(spark, tables_dir, TIMED_REQUESTS))


def room_rate_and_yield_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per room night sold and per room night available, by month."""
    return rooms.room_rate_and_yield_by_month(_t(spark, tables_dir))


# Billing -----------------------------------------------------------------------

def customer_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount due per guest as the balance procedure computes it (stays x services)."""
    return billing.customer_charges(_t(spark, tables_dir), fan_out=True)


def customer_charges_no_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount due per guest with each stay and each service counted once."""
    return billing.customer_charges(_t(spark, tables_dir), fan_out=False)


def customer_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount paid per guest, every payment added unconverted."""
    return billing.customer_paid(_t(spark, tables_dir))


def customer_paid_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount paid per guest, completed payments only."""
    return billing.customer_paid(_t(spark, tables_dir), completed_only=True)


def customer_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Due, paid and balance for every guest with a persons row."""
    return billing.customer_balances(_t(spark, tables_dir))


def balance_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three printed balance lines of every guest."""
    return billing.balance_statements(billing.customer_balances(_t(spark, tables_dir)))


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide profile row per guest: identity, stays, services, payments, balance."""
    return billing.customer_360(_t(spark, tables_dir))


# Service eligibility -----------------------------------------------------------

def service_order_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-rule outcome of every distinct service order."""
    return services.service_order_eligibility(_t(spark, tables_dir))


def service_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service: holders, and holders meeting its required status."""
    return services.service_popularity(_t(spark, tables_dir))


# Data quality ------------------------------------------------------------------

def null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mandatory values that are null or empty text."""
    return quality.null_violations(_t(spark, tables_dir))


def length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text longer than its declared width."""
    return quality.length_violations(_t(spark, tables_dir))


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the declared value lists."""
    return quality.domain_violations(_t(spark, tables_dir))


def pattern_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones, passports, citizenships, room numbers and currencies in the wrong format."""
    return quality.pattern_violations(_t(spark, tables_dir))


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guests under 18, floors outside 0-9, stays ending before they begin."""
    return quality.range_violations(_t(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values in several rows, telling identical repeats from conflicting rows."""
    return quality.duplicate_keys(_t(spark, tables_dir))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that match no parent row."""
    return quality.orphan_references(_t(spark, tables_dir))


def blocked_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons and room types that other rows still reference."""
    return quality.blocked_deletes(_t(spark, tables_dir))


# Booking -----------------------------------------------------------------------

def quote_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nights, cost and price of every booking request."""
    return booking.quote_stays(_t(spark, tables_dir))


def capacity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking requests whose party exceeds the room type's capacity."""
    return booking.capacity_violations(_t(spark, tables_dir))


def booking_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking requests with a date inside a stored stay of the room, ends included."""
    return booking.booking_conflicts(_t(spark, tables_dir))


def booking_conflicts_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking requests sharing a night with a stored stay of the room."""
    return booking.booking_conflicts_interval(_t(spark, tables_dir))


def decide_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and price of every booking request judged alone."""
    return booking.decide_reservations(_t(spark, tables_dir))


def assign_reservation_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking requests numbered densely after the largest stored reservation id."""
    return booking.assign_reservation_ids(_t(spark, tables_dir))


# Rooms -------------------------------------------------------------------------

def available_rooms_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms free for the night of 2024-08-15."""
    return rooms.available_rooms_on_date(_t(spark, tables_dir))


def occupied_room_nights_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays and rooms covering each night."""
    return rooms.occupied_room_nights_by_day(_t(spark, tables_dir))


def room_nights_by_type_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied room nights per room type and month."""
    return rooms.room_nights_by_type_month(_t(spark, tables_dir))


def overlapping_stored_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of stored stays on one room whose dates overlap."""
    return rooms.overlapping_stored_stays(_t(spark, tables_dir))


def flag_reserved_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the rooms table with reserved flags set as a new version; returns it."""
    t = _t(spark, tables_dir)
    flagged = rooms.flag_reserved_rooms(t.distinct("rooms"), t.distinct("reservation_rooms"))
    return snapshot.refresh(flagged, f"{new_run_folder(spark, 'flag_reserved_rooms')}/rooms")


def book_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books all requests in order and appends the new stays, links and room flags
    under a fresh run folder; returns the persisted decisions."""
    return bookings.run_bookings(_t(spark, tables_dir), new_run_folder(spark, "book_reservations"))


def room_vacancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period from 2023 to 2025 in which a room stands free."""
    return rooms.room_vacancies(_t(spark, tables_dir))


def reseat_overlapping_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves double-booked stays to free rooms of the same type, the earliest reservation keeping
    its room; returns the moves."""
    return reseating.run_reseating(_t(spark, tables_dir), new_run_folder(spark, "reseat_overlapping_stays"))


# Loading, inserts and deletes --------------------------------------------------

def ingest_hotel_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all tables into typed tables and a quarantine; returns the counts."""
    return ingest.ingest(spark, tables_dir, new_run_folder(spark, "ingest_hotel_tables"))


def conform_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payments with money in whole units and empty text as null."""
    return conform(_t(spark, tables_dir).distinct("payments"), PAYMENTS)


def append_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treats the payments file as one batch for an empty stored table; returns the
    appended rows."""
    ensure_checkpoint_dir(spark)
    t = _t(spark, tables_dir)
    run = new_run_folder(spark, "append_payments")
    return inserts.append_payments(t.raw("payments"), t.raw("guests"), f"{run}/payments",
                                   f"{run}/payments_rejected", run_name(spark))


def upsert_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the feed of deliveries into the payments stored by a first batch; returns the newest
    valid version of every payment."""
    t, run = _t(spark, tables_dir), new_run_folder(spark, "upsert_payments")
    stored = inserts.append_payments(t.raw("payments"), t.raw("guests"), f"{run}/first", f"{run}/first_rejected", run_name(spark))
    return upserts.upsert_payments(stored, read_table(spark, tables_dir, PAYMENT_DELIVERIES), t.raw("guests"),
                                   f"{run}/payments", f"{run}/refused")


def merge_duplicate_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges guests with the same passport into one account; returns what each one brought along."""
    return merging.merge_duplicate_guests(_t(spark, tables_dir), new_run_folder(spark, "merge_duplicate_guests"))


def insert_hotel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts every table into an empty database, room flags and access levels taking
    their defaults; returns inserted, refused and flagged rows per table."""
    t = _t(spark, tables_dir)
    batches = t.with_table("rooms", t.raw("rooms").drop("is_reserved")) \
        .with_table("staff", t.raw("staff").drop("access_level"))
    return inserts.insert_hotel_rows(batches, new_run_folder(spark, "insert_hotel_rows"))


def replace_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves the orders of service 2 to service 1 under all rules; returns them with the
    rules that kept them from moving."""
    return inserts.replace_service(_t(spark, tables_dir), 2, by=1)


def accept_service_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the admitted orders as the stored guest-service table; returns it."""
    ensure_checkpoint_dir(spark)
    t = _t(spark, tables_dir)
    run = new_run_folder(spark, "accept_service_orders")
    return inserts.admit_service_orders(t.raw("service_orders"), t.distinct("guests"),
                                        t.distinct("services"), f"{run}/service_orders",
                                        f"{run}/service_orders_refused")


def cascade_delete_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes guests without citizenship and everything cascading from them."""
    t = _t(spark, tables_dir)
    return deletes.cascade_delete_customers(t, deletes.guests_without_citizenship(t),
                                            new_run_folder(spark, "cascade_delete_customers"))


def set_null_room_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms whose mandatory type deleting long-named room types would clear."""
    return deletes.set_null_room_types(_t(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes today's report as a dated table and returns it."""
    report = quality.data_quality_report(_t(spark, tables_dir))
    day = datetime.date.today().isoformat()
    root = f"{warehouse_root(spark)}/data_quality_report/report_date={day}"
    return snapshot.refresh(report, root)


def cluster_reservations_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites stays split by arrival year and sorted by arrival; returns the copy."""
    path = new_run_folder(spark, "cluster_reservations_by_arrival") + "/reservations"
    return layout.cluster_reservations_by_arrival(_t(spark, tables_dir), path)


def cluster_persons_by_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites persons sorted by contact number; returns the copy."""
    path = new_run_folder(spark, "cluster_persons_by_phone") + "/persons"
    return layout.cluster_persons_by_phone(_t(spark, tables_dir), path)


# Accounts ------------------------------------------------------------------------

def settle_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each stay its guest's payments cover, the oldest stay first."""
    return accounts.settle_stays(_t(spark, tables_dir))


def guest_account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges and payments of every guest in order of time, with the balance after each."""
    return accounts.guest_account_history(_t(spark, tables_dir))


def layout_reservations_by_arrival_and_guest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites stays so that a search by arrival and one by guest both read few files; returns what
    each file holds."""
    path = new_run_folder(spark, "layout_reservations_by_arrival_and_guest") + "/reservations"
    return layout.layout_by_arrival_and_guest(_t(spark, tables_dir), path)


def update_orders_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brings the stored summary up to date after new bookings and deleted guests, from those alone."""
    return summaries.update_orders_summary(_t(spark, tables_dir), new_run_folder(spark, "update_orders_summary"))


# Identity and approximate aggregates -------------------------------------------

def person_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person records linked by shared phones or passports, as clusters."""
    return identity.person_identity_clusters(_t(spark, tables_dir))


def discover_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns refer to which tables, judged by their values alone; writes the candidate keys."""
    tables = {n: read_table(spark, tables_dir, s) for n, s in SPECS.items()} | {
        s.name: read_table(spark, tables_dir, s) for s in (TIMED_REQUESTS, PAYMENT_DELIVERIES)}
    keys = write_once(discovery.candidate_keys(tables), f"{new_run_folder(spark, 'discover_references')}/candidate_keys")
    return discovery.discover_references(tables, keys)


def misspelt_guest_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guests born on one day whose names differ by at most two letters."""
    return misspelt.misspelt_guest_pairs(_t(spark, tables_dir))


def approx_distinct_payers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct paying guests per month."""
    return approx.approx_distinct_payers_by_month(_t(spark, tables_dir))


def approx_stay_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stay totals."""
    return approx.approx_stay_total_quantiles(_t(spark, tables_dir))


# Streams -----------------------------------------------------------------------

def stream_service_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges service orders as they arrive; appends outcomes and admitted orders."""
    orders = streams.stream_table(spark, tables_dir, "service_orders")
    return streams.run_service_orders(spark, orders, _t(spark, tables_dir),
                                      new_run_folder(spark, "stream_service_orders"))


def stream_room_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets room flags as links arrive, rewriting the rooms table per batch."""
    links = streams.stream_table(spark, tables_dir, "reservation_rooms")
    return streams.run_room_flags(spark, links, _t(spark, tables_dir).distinct("rooms"),
                                  new_run_folder(spark, "stream_room_flags"))


def stream_payments_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests arriving payments once each; appends valid ones, quarantines the rest."""
    ensure_checkpoint_dir(spark)
    pays = streams.stream_table(spark, tables_dir, "payments")
    return streams.run_payments_ingest(spark, pays, _t(spark, tables_dir).raw("guests"),
                                       new_run_folder(spark, "stream_payments_ingest"))


def stream_customer_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running amount paid per customer over arriving payments."""
    pays = streams.stream_table(spark, tables_dir, "payments")
    return streams.run_customer_paid(spark, pays, new_run_folder(spark, "stream_customer_paid"))


def stream_payment_totals_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily payment totals over arriving payments, closing days after two days."""
    pays = streams.stream_table(spark, tables_dir, "payments")
    return streams.run_payment_totals_windowed(
        spark, pays, new_run_folder(spark, "stream_payment_totals_windowed"))


def stream_booking_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books arriving requests against stored stays and earlier bookings."""
    reqs = streams.stream_table(spark, tables_dir, "booking_requests")
    return streams.run_booking_decisions(spark, reqs, _t(spark, tables_dir),
                                         new_run_folder(spark, "stream_booking_decisions"))


def stream_request_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches arriving requests with the money their guests send within two weeks."""
    return deposits.run_request_deposits(
        spark, streams.stream_table(spark, tables_dir, TIMED_REQUESTS),
        streams.stream_table(spark, tables_dir, PAYMENT_DELIVERIES), new_run_folder(spark, "stream_request_deposits"))


def occupancy_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of room nights sold per month."""
    return rooms.occupancy_rate_by_month(_t(spark, tables_dir))


def forecast_room_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms of each type expected to be taken on every night of the second half of 2025."""
    return rooms.forecast_room_nights(_t(spark, tables_dir))


def offer_other_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest free room for every booking request that its own room cannot take."""
    return offers.offer_other_rooms(_t(spark, tables_dir))


def payment_status_mix_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per month, method and status as delivered."""
    return reports.payment_status_mix_by_method(_t(spark, tables_dir))
