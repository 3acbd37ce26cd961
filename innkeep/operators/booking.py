"""The booking procedure, applied to whole batches of requests.

For one request the procedure looks up the room, refuses a party larger than the
room type's capacity, silently skips a room whose reserved flag is not 1, refuses
dates that fall inside a stay of that room (ends included), inserts the stay priced
at nights x cost, re-reads it by guest and dates, and links it to the room.  The first
step that applies decides the outcome:

    room_not_found, over_capacity, skipped_unflagged, date_conflict,
    invalid_request, duplicate_stay, booked

``decide_reservations`` judges every request alone against stored data, as joins and
one ordered ``when`` chain.  ``book_reservations`` runs the requests in request_id
order, each seeing the stays booked by earlier requests: only that last dependency
leaves the JVM, as a pass over each room's distinct dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.columns import whole_units
from innkeep.functions.ids import dense_ids
from innkeep.functions.skew import skew_safe_join
from innkeep.functions.stays import day_number, endpoint_conflicts, first_come, linked_stays, night_overlaps
from innkeep.sources.store import ensure_checkpoint_dir
from innkeep.sources.tables import HotelTables

ROOM_NOT_FOUND = "room_not_found"
OVER_CAPACITY = "over_capacity"
SKIPPED_UNFLAGGED = "skipped_unflagged"
DATE_CONFLICT = "date_conflict"
INVALID_REQUEST = "invalid_request"
DUPLICATE_STAY = "duplicate_stay"
BOOKED = "booked"


def requests_of(t: HotelTables) -> DataFrame:
    return t.distinct("booking_requests")


def single_rooms(t: HotelTables) -> DataFrame:
    """room_number, cost (whole units), is_reserved, room_type_id for numbers that
    have exactly one distinct rooms row."""
    rooms = t.distinct("rooms").groupBy("room_number").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("cost").alias("cost"),
        F.first("is_reserved").alias("is_reserved"), F.first("room_type_id").alias("room_type_id"))
    return rooms.where(F.col("_rows") == 1).select(
        "room_number", whole_units("cost").alias("cost"), "is_reserved", "room_type_id")


def found_rooms(t: HotelTables) -> DataFrame:
    """Rooms that the procedure can find: a single row whose type exists.
    Columns: room_number, cost, is_reserved, capacity."""
    types = t.small("room_types", t.distinct("room_types").select(
        F.col("type_id").alias("room_type_id"), "capacity"))
    return single_rooms(t).join(types, "room_type_id").drop("room_type_id")


def quote_stays(t: HotelTables) -> DataFrame:
    """nights, cost and total of every request; no rule is checked."""
    req = requests_of(t)
    rooms = single_rooms(t).select("room_number", "cost")
    nights = F.datediff("departure", "arrival")
    return skew_safe_join(req, rooms, "room_number", "left",
                          hot=t.hot("booking_requests", "room_number")).select(
        "request_id", nights.cast("int").alias("nights"), "cost",
        (nights.cast("decimal(10,0)") * F.col("cost")).cast("decimal(28,0)").alias("total"))


def capacity_violations(t: HotelTables) -> DataFrame:
    """Requests whose party exceeds the capacity of the requested room's type."""
    req = requests_of(t)
    return skew_safe_join(req, found_rooms(t), "room_number",
                          hot=t.hot("booking_requests", "room_number")).where(
        F.col("people_amount") > F.col("capacity")).select(
        "request_id", "room_number", "people_amount", "capacity")


def _conflicts(t: HotelTables, rule: str) -> DataFrame:
    req = requests_of(t).select("request_id", F.col("room_number").alias("room"),
                                "arrival", "departure")
    stays = linked_stays(t)
    fn = endpoint_conflicts if rule == "endpoints" else night_overlaps
    counts = fn(req, stays)
    return counts.join(req.select("request_id", F.col("room").alias("room_number")), "request_id") \
        .select("request_id", "room_number", "conflicting_stays")


def booking_conflicts(t: HotelTables) -> DataFrame:
    """Requests with a date inside a stored stay of the requested room, ends included."""
    return _conflicts(t, "endpoints")


def booking_conflicts_interval(t: HotelTables) -> DataFrame:
    """Requests sharing a night with a stored stay of the requested room."""
    return _conflicts(t, "interval")


def judge_alone(t: HotelTables, overlap: str = "endpoints", book_unflagged: bool = False,
            stored_stays: DataFrame | None = None, hot: list | None = None) -> DataFrame:
    """Every request with the facts each step needs and its stand-alone outcome.

    Columns: request_id, customer_id, arrival, departure, people_amount, room_number,
    cost, room_step (the first failing room step or null), stored_conflict, invalid,
    duplicate, outcome, total.  ``stored_stays`` (customer_id, arrival, departure)
    are the stays a duplicate is compared with; by default the stored reservations.
    """
    req = requests_of(t)
    rooms = found_rooms(t)
    conflicts = _conflicts(t, overlap).select("request_id", F.lit(True).alias("stored_conflict"))
    guests = t.ids("guests", "customer_id").withColumn("_guest", F.lit(True))
    if stored_stays is None:
        stored_stays = t.keyed("reservations", "customer_id", "arrival", "departure")
    stored = stored_stays.select("customer_id", "arrival", "departure") \
        .where(F.col("customer_id").isNotNull() & F.col("arrival").isNotNull()
               & F.col("departure").isNotNull()).distinct().withColumn("duplicate", F.lit(True))
    if hot is None:
        hot = t.hot("booking_requests", "room_number")
    req = skew_safe_join(req, guests, "customer_id", "left",
                         hot=t.hot("booking_requests", "customer_id"))
    df = skew_safe_join(req, rooms, "room_number", "left", hot=hot) \
        .join(conflicts, "request_id", "left") \
        .join(stored, ["customer_id", "arrival", "departure"], "left")
    flagged = F.lit(True) if book_unflagged else F.coalesce(F.col("is_reserved") == 1, F.lit(False))
    room_step = F.when(F.col("capacity").isNull(), F.lit(ROOM_NOT_FOUND)) \
        .when(F.coalesce(F.col("people_amount") > F.col("capacity"), F.lit(False)),
              F.lit(OVER_CAPACITY)) \
        .when(~flagged, F.lit(SKIPPED_UNFLAGGED))
    invalid = (F.col("customer_id").isNull() | F.col("arrival").isNull()
               | F.col("departure").isNull() | F.col("people_amount").isNull()
               | (F.col("arrival") > F.col("departure")) | F.col("_guest").isNull())
    df = df.select(
        "request_id", "customer_id", "arrival", "departure", "people_amount", "room_number",
        "cost", room_step.alias("room_step"),
        F.coalesce("stored_conflict", F.lit(False)).alias("stored_conflict"),
        invalid.alias("invalid"), F.coalesce("duplicate", F.lit(False)).alias("duplicate"))
    outcome = F.coalesce(
        F.col("room_step"),
        F.when(F.col("stored_conflict"), F.lit(DATE_CONFLICT))
        .when(F.col("invalid"), F.lit(INVALID_REQUEST))
        .when(F.col("duplicate"), F.lit(DUPLICATE_STAY))
        .otherwise(F.lit(BOOKED)))
    return df.withColumn("outcome", outcome).withColumn("total", _price())


def _price():
    nights = F.datediff("departure", "arrival").cast("decimal(10,0)")
    return F.when(F.col("outcome") == BOOKED,
                  (nights * F.col("cost")).cast("decimal(28,0)")) \
        .otherwise(F.lit(None).cast("decimal(28,0)"))


def decide_reservations(t: HotelTables, overlap: str = "endpoints",
                        book_unflagged: bool = False) -> DataFrame:
    """Outcome and price of every request judged alone against stored data."""
    return judge_alone(t, overlap, book_unflagged).select("request_id", "outcome", "total")


# Sequential booking ---------------------------------------------------------------

def _booked_at_endpoints(requests: DataFrame, booked: DataFrame) -> DataFrame:
    """Adds ``first_a`` and ``first_d``: the smallest id among the ``booked`` stays of the room that
    contain the day of arrival or departure."""
    cover = booked.select("room", "id", F.explode(F.sequence("a", "d")).alias("day")) \
        .groupBy("room", "day").agg(F.min("id").alias("first"))
    for end in ("a", "d"):
        requests = requests.join(cover.select(F.col("room").alias("room_number"), F.col("day").alias(end),
                                              F.col("first").alias(f"first_{end}")), ["room_number", end], "left")
    return requests


def sequential_outcomes(judged: DataFrame) -> DataFrame:
    """request_id, outcome for all requests, each seeing the stays booked before it.

    ``judged`` should be stored, as it is read twice.  The requests that nothing but an earlier
    booking can stop are booked in order (``first_come``); then every request is held against
    those bookings.  One that fails for another reason books nothing, but a conflict still wins
    over its own failure.
    """
    asked = judged.withColumns({"a": day_number("arrival"), "d": day_number("departure")})
    bookable = asked.where("room_step is null and not (stored_conflict or invalid or duplicate)")
    booked = first_come(bookable.select(F.col("request_id").alias("id"), F.col("room_number").alias("room"), "a", "d"),
                        by_nights=False)
    met = _booked_at_endpoints(asked.where("room_step is null"), booked)
    conflict = F.col("stored_conflict") | (F.coalesce(F.least("first_a", "first_d") < F.col("request_id"), F.lit(False)))
    return judged.where("room_step is not null").select("request_id", F.col("room_step").alias("outcome")).unionByName(
        met.select("request_id", F.when(conflict, F.lit(DATE_CONFLICT)).when(F.col("invalid"), F.lit(INVALID_REQUEST))
                   .when(F.col("duplicate"), F.lit(DUPLICATE_STAY)).otherwise(F.lit(BOOKED)).alias("outcome")))


def decide_in_order(t: HotelTables, overlap: str = "endpoints",
                    book_unflagged: bool = False,
                    stored_stays: DataFrame | None = None) -> DataFrame:
    """Every request's outcome with requests taken in request_id order, plus the
    facts needed to store a booking.  No ids are assigned yet."""
    ensure_checkpoint_dir(t.spark)
    hot = t.hot("booking_requests", "room_number")
    judged = judge_alone(t, overlap, book_unflagged, stored_stays, hot).checkpoint()
    outcomes = sequential_outcomes(judged)
    facts = judged.select("request_id", "customer_id", "arrival", "departure",
                          "people_amount", "room_number", "cost")
    return facts.join(outcomes, "request_id").withColumn("total", _price()).drop("cost")


def number_bookings(decided: DataFrame, largest_stored_id: int) -> DataFrame:
    """Adds reservation_id to booked rows: the largest stored id plus the rank among
    booked requests by request_id; null for every other outcome."""
    booked = decided.where(F.col("outcome") == BOOKED).select("request_id")
    ids = dense_ids(booked, "request_id", largest_stored_id, id_col="reservation_id")
    return decided.join(ids, "request_id", "left")


def book_reservations(t: HotelTables, overlap: str = "endpoints",
                      book_unflagged: bool = False) -> DataFrame:
    """request_id, outcome, reservation_id, total (and the booking facts) for every
    request, booked in request_id order.  Jobs that store the result persist the
    outcomes before numbering them, see ``innkeep.plans.bookings``."""
    return number_bookings(decide_in_order(t, overlap, book_unflagged),
                           largest_reservation_id(t))


def new_stays(decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reservations rows and reservation_rooms rows of the booked decisions."""
    booked = decisions.where(F.col("outcome") == BOOKED)
    stays = booked.select("reservation_id", "customer_id", "arrival", "departure",
                          F.col("total").cast("decimal(18,0)").alias("total"), "people_amount")
    links = booked.select("reservation_id", F.col("room_number").alias("room_id"))
    return stays, links


def assign_reservation_ids(t: HotelTables) -> DataFrame:
    """Numbers every booking request densely after the largest stored reservation id."""
    req = requests_of(t).select("request_id")
    return dense_ids(req, "request_id", largest_reservation_id(t)).select("request_id", "new_id")


def largest_reservation_id(t: HotelTables) -> int:
    """The largest stored reservation id, 0 for an empty table (one scalar)."""
    value = t.raw("reservations").agg(F.max("reservation_id")).first()[0]
    return int(value) if value is not None else 0
