"""Room occupancy, availability, overlap audits and the reserved flag.

Nights are produced by exploding each stay into the dates it covers, which costs one
row per room night: the work grows with the occupancy that the reports count, and
every aggregate after it is combined map-side before its shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.stays import free_periods, linked_stays
from innkeep.sources.tables import HotelTables


def stay_nights(stays: DataFrame) -> DataFrame:
    """Adds ``night`` for every night a stay covers (arrival <= night < departure);
    stays with a missing date or no night produce no rows."""
    real = stays.where(F.col("arrival") < F.col("departure"))
    return real.withColumn("night", F.explode(F.sequence(
        "arrival", F.date_sub("departure", 1))))


def flag_reserved_rooms(rooms: DataFrame, links: DataFrame) -> DataFrame:
    """Sets is_reserved = 1 on every room named by a link; other flags stay as
    stored (null, 0 or 2 included).  Nothing ever clears a flag."""
    linked = links.select(F.col("room_id").alias("room_number")).distinct() \
        .withColumn("_linked", F.lit(True))
    return rooms.join(linked, "room_number", "left").select(
        *[F.when(F.col("_linked"), F.lit(1)).otherwise(F.col(c)).alias(c)
          if c == "is_reserved" else F.col(c) for c in rooms.columns])


def available_rooms_on_date(t: HotelTables, day: dt.date = dt.date(2024, 8, 15)) -> DataFrame:
    """Rooms with no linked stay covering the night of ``day``."""
    d = F.lit(day)
    busy = linked_stays(t).where((F.col("arrival") <= d) & (d < F.col("departure"))) \
        .select(F.col("room").alias("room_number"))
    return t.ids("rooms", "room_number").join(busy, "room_number", "left_anti")


def room_vacancies(t: HotelTables, first: dt.date = dt.date(2023, 1, 1), end: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Every longest run of nights for which a room stands free, within the nights from ``first``
    to the one before ``end``."""
    rooms = t.ids("rooms", "room_number").withColumnRenamed("room_number", "room")
    return free_periods(rooms, linked_stays(t), first, end).select(
        F.col("room").alias("room_number"), "free_from", "free_until",
        F.datediff("free_until", "free_from").alias("nights"))


def occupied_room_nights_by_day(t: HotelTables) -> DataFrame:
    """Per night: distinct stays covering it and distinct rooms linked to them."""
    stays = t.keyed("reservations", "reservation_id", "arrival", "departure")
    nights = stay_nights(stays).select("reservation_id", "night").distinct()
    per_night = nights.groupBy("night").agg(F.count(F.lit(1)).alias("stays"))
    links = t.distinct("reservation_rooms")
    rooms = nights.join(links, "reservation_id").select("night", "room_id").distinct() \
        .groupBy("night").agg(F.count(F.lit(1)).alias("rooms_occupied"))
    return per_night.join(rooms, "night", "left").select(
        "night", F.col("stays").cast("long"),
        F.coalesce("rooms_occupied", F.lit(0)).cast("long").alias("rooms_occupied"))


def room_nights_by_type_month(t: HotelTables) -> DataFrame:
    """Distinct occupied (room, night) pairs per room type and month.  Nights are
    counted per room and month first, so only one row per room and month meets
    the type mapping."""
    per_room_month = stay_nights(linked_stays(t)).select("room", "night").distinct() \
        .groupBy("room", F.trunc("night", "month").alias("month")) \
        .agg(F.count(F.lit(1)).alias("n"))
    types = t.small("room_types", t.distinct("room_types").select(
        F.col("type_id").alias("room_type_id")))
    room_type = t.distinct("rooms", "room_number", "room_type_id").join(types, "room_type_id") \
        .select(F.col("room_number").alias("room"), F.col("room_type_id").alias("type_id"))
    return per_room_month.join(room_type, "room").groupBy("type_id", "month").agg(
        F.sum("n").cast("long").alias("room_nights"))


def overlapping_stored_stays(t: HotelTables) -> DataFrame:
    """Pairs of stays on the same room whose closed date ranges overlap
    (arrival_1 <= departure_2 and arrival_2 <= departure_1).

    Two proper ranges overlap exactly when the later arrival falls inside the other
    stay, so each pair is found once by joining every stay's arrival day with the
    stays covering that day: no pair is formed that is not an answer.  A stay whose
    departure precedes its arrival overlaps exactly the proper stays that contain
    its whole reversed span, which are found the same way from its departure day;
    two such stays never overlap each other.
    """
    st = linked_stays(t).select("room", "reservation_id", "arrival", "departure")
    proper = st.where(F.col("arrival") <= F.col("departure"))
    covering = proper.select("room", F.col("reservation_id").alias("c_id"),
                             F.col("arrival").alias("c_arr"), F.col("departure").alias("c_dep"),
                             F.explode(F.sequence("arrival", "departure")).alias("day"))
    arriving = proper.select("room", F.col("reservation_id").alias("a_id"),
                             F.col("arrival").alias("day"))
    later = arriving.join(covering, ["room", "day"]).where(
        (F.col("c_id") != F.col("a_id"))
        & ((F.col("c_arr") < F.col("day"))
           | ((F.col("c_arr") == F.col("day")) & (F.col("c_id") < F.col("a_id")))))
    reversed_ = st.where(F.col("arrival") > F.col("departure")).select(
        "room", F.col("reservation_id").alias("a_id"), F.col("departure").alias("day"),
        F.col("arrival").alias("r_arr"))
    enclosing = reversed_.join(covering, ["room", "day"]).where(
        (F.col("c_dep") >= F.col("r_arr")) & (F.col("c_id") != F.col("a_id")))
    cols = [F.col("room").alias("room_id"), F.least("a_id", "c_id").alias("reservation_id_1"),
            F.greatest("a_id", "c_id").alias("reservation_id_2")]
    return later.select(*cols).unionByName(enclosing.select(*cols)).distinct()


def occupancy_rate_by_month(t: HotelTables) -> DataFrame:
    """Share of room nights sold per calendar month: distinct occupied (room, night)
    pairs of rooms in the rooms table, over the number of distinct rooms times the
    days of the month.  Months with no occupied night give no row."""
    known = t.ids("rooms", "room_number").withColumnRenamed("room_number", "room")
    occupied = stay_nights(linked_stays(t)).select("room", "night").distinct() \
        .join(known, "room", "left_semi") \
        .groupBy(F.trunc("night", "month").alias("month")) \
        .agg(F.count(F.lit(1)).alias("occupied_room_nights"))
    n_rooms = known.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    days = F.dayofmonth(F.last_day("month"))
    return occupied.select(
        "month", F.col("occupied_room_nights").cast("long"),
        (F.lit(n_rooms).cast("long") * days).alias("available_room_nights"),
        F.try_divide(F.col("occupied_room_nights").cast("double"),
                     (F.lit(n_rooms) * days).cast("double")).alias("occupancy_rate"))


def room_rate_and_yield_by_month(t: HotelTables) -> DataFrame:
    """Revenue per room night sold and per room night available, by calendar month.

    A stay's total is spread evenly over its nights; each night sells one room night per
    linked room that exists.  Stays without a night, a total or such a room don't count.
    A stay costs one row per month it touches, not per night.
    """
    known = t.ids("rooms", "room_number")
    n_rooms = known.count()
    linked = t.distinct("reservation_rooms").withColumnRenamed("room_id", "room_number") \
        .join(known, "room_number", "left_semi") \
        .groupBy("reservation_id").agg(F.count(F.lit(1)).alias("rooms"))
    stays = t.rows("reservations", "reservation_id", "arrival", "departure", "total") \
        .where((F.col("arrival") < F.col("departure")) & F.col("total").isNotNull()) \
        .join(linked, "reservation_id")
    months = F.sequence(F.trunc("arrival", "month"), F.trunc(F.date_sub("departure", 1), "month"),
                        F.expr("interval 1 month"))
    nights = F.datediff(F.least("departure", F.add_months("month", 1)), F.greatest("arrival", "month"))
    sold = stays.withColumn("month", F.explode(months)).withColumn("nights", nights) \
        .groupBy("month").agg(
            F.sum(F.col("nights") * F.col("rooms")).cast("long").alias("room_nights"),
            F.sum(F.col("total").cast("double") * F.col("nights") / F.datediff("departure", "arrival"))
            .alias("revenue"))
    return sold.select(
        "month", "room_nights", "revenue", (F.col("revenue") / F.col("room_nights")).alias("average_rate"),
        (F.col("revenue") / (F.lit(n_rooms) * F.dayofmonth(F.last_day("month")))).alias("revenue_per_available"))


def forecast_room_nights(t: HotelTables, first: dt.date = dt.date(2025, 7, 1), end: dt.date = dt.date(2026, 1, 1),
                         weeks: int = 3, years: int = 2) -> DataFrame:
    """type_id, night, expected, actual: rooms of each type taken on each night from ``first`` to the
    one before ``end``, as forecast on ``first`` and as it came.

    The forecast is the mean over the same weekday in the same season: 52 weeks back for each of the
    last ``years`` years, and up to ``weeks`` weeks before and after.  Only nights before ``first``
    enter; nights before the first recorded one are left out of the mean.
    """
    types = t.small("room_types", t.distinct("room_types").select(F.col("type_id").alias("room_type_id")))
    room_type = t.distinct("rooms", "room_number", "room_type_id").join(types, "room_type_id") \
        .select(F.col("room_number").alias("room"), F.col("room_type_id").alias("type_id"))
    taken = stay_nights(linked_stays(t)).where(F.col("night") < F.lit(end)).select("room", "night").distinct() \
        .join(room_type, "room").groupBy("type_id", "night").agg(F.count(F.lit(1)).alias("rooms"))
    back = [F.lit(364 * y + 7 * w) for y in range(1, years + 1) for w in range(-weeks, weeks + 1)]
    learned = taken.where(F.col("night") < F.lit(first))
    since = t.raw("reservations").where("arrival < departure").agg(F.min("arrival")).first()[0] or first
    repeated = learned.withColumn("days", F.explode(F.array(*back))).select(
        "type_id", F.expr("date_add(night, days)").alias("night"), "rooms").groupBy("type_id", "night").agg(F.sum("rooms").alias("total"))
    nights = t.distinct("room_types").select("type_id", F.explode(F.sequence(
        F.lit(first), F.date_sub(F.lit(end), 1))).alias("night"))
    sources = F.size(F.filter(F.array(*back), lambda d: F.date_sub("night", d).between(F.lit(since), F.date_sub(F.lit(first), 1))))
    return nights.join(repeated, ["type_id", "night"], "left").join(taken, ["type_id", "night"], "left").select(
        "type_id", "night", F.coalesce(F.try_divide(F.col("total"), sources), F.lit(0.0)).cast("double").alias("expected"),
        F.coalesce("rooms", F.lit(0)).cast("long").alias("actual"))
