"""Other rooms for requests that their own room cannot take.

Every request could be held against every room, which grows with the product of both.  Instead
each room's free stretches are reduced to the cheapest room for each pair of first and last day,
and the requests to their distinct dates.  Both are bounded by the calendar, however many rooms
and requests there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.skew import skew_safe_join
from innkeep.functions.stays import free_periods, linked_stays
from innkeep.operators import booking
from innkeep.sources.store import ensure_checkpoint_dir
from innkeep.sources.tables import HotelTables

OPEN = (booking.ROOM_NOT_FOUND, booking.OVER_CAPACITY, booking.SKIPPED_UNFLAGGED, booking.DATE_CONFLICT)


def free_stretches(rooms: DataFrame, stays: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """room, runs: for each time from ``first`` to ``last`` in which no stay of at least one night
    touches the room, its runs of days (``start``, ``end``) on which a guest may arrive or leave.

    The runs are parted by the days of stays without a night.  A new stay may enclose such a
    day, but not begin or end on it.
    """
    day = dt.timedelta(days=1)
    free = free_periods(rooms, stays, first - day, last + day).select(
        "room", F.date_add("free_from", 1).alias("start"), F.date_sub("free_until", 1).alias("end")).where("start <= end")
    visits = stays.where("arrival = departure").groupBy("room").agg(F.array_sort(F.collect_set("arrival")).alias("visits"))
    return free.join(visits, "room", "left").select("room", F.expr("""
        filter(zip_with(
            concat(array(start), transform(filter(coalesce(visits, array()), v -> v between start and end), v -> date_add(v, 1))),
            concat(transform(filter(coalesce(visits, array()), v -> v between start and end), v -> date_sub(v, 1)), array(end)),
            (a, b) -> struct(a as start, b as end)), r -> r.start <= r.end)""").alias("runs"))


def cheapest_free(stretches: DataFrame, asked: DataFrame, longest: int) -> DataFrame:
    """level, arrival, departure, offer: the smallest ``offer`` among the rooms free for each asked
    stay; a stay that no room can take has no row.

    ``stretches``: level, offer, runs.  ``asked``: level, arrival, departure, distinct, of at most
    ``longest`` days.
    """
    # Within one run any stay fits, so of the rooms free on the day of arrival those count that
    # stay free until the departure: a running minimum from the last day back.
    runs = stretches.select("level", "offer", F.explode("runs").alias("run")) \
        .groupBy("level", "run").agg(F.min("offer").alias("offer"))
    free = runs.select("level", F.explode(F.sequence("run.start", "run.end")).alias("arrival"),
                       F.col("run.end").alias("departure"), "offer") \
        .groupBy("level", "arrival", "departure").agg(F.min("offer").alias("offer"))
    points = free.withColumn("asked", F.lit(False)).unionByName(
        asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    until = Window.partitionBy("level", "arrival").orderBy(F.desc("departure"))
    within = points.withColumn("offer", F.min("offer").over(until)).where("asked and offer is not null").drop("asked")
    # A stay that begins in one run and ends in a later one encloses days without a night.
    pairs = F.expr(f"""flatten(transform(runs, (a, i) -> transform(
        filter(slice(runs, i + 2, size(runs)), b -> datediff(b.start, a.end) <= {int(longest)}),
        b -> struct(a as here, b as there))))""")
    across = stretches.where(F.size("runs") > 1).select("level", "offer", F.explode(pairs).alias("pair")) \
        .groupBy("level", "pair").agg(F.min("offer").alias("offer")) \
        .select("level", "offer", "pair.there", F.explode(F.sequence("pair.here.start", "pair.here.end")).alias("arrival")) \
        .join(asked, ["level", "arrival"]).where(F.col("departure").between(F.col("there.start"), F.col("there.end")))
    return within.unionByName(across.select(*within.columns)) \
        .groupBy("level", "arrival", "departure").agg(F.min("offer").alias("offer"))


def _level(capacities: list[int], people: str) -> Column:
    """The smallest capacity that holds so many people, null if none does."""
    return F.get(F.filter(F.array(*map(F.lit, capacities)).cast("array<int>"), lambda c: c >= F.col(people)), 0)


def offer_other_rooms(t: HotelTables) -> DataFrame:
    """request_id, offered_room, total for every request whose own room is unknown, too small, not
    open for booking or taken: the cheapest room that could be booked instead and shares no night
    with a stay, the smallest number on a tie; nulls if there is none.

    Requests are judged alone, so several may be offered one room.  A request that no room could
    take, for want of a date or of a known guest, or as the guest already has a stay on the same
    dates, is offered none.
    """
    ensure_checkpoint_dir(t.spark)
    refused = booking.judge_alone(t).where(F.col("outcome").isin(*OPEN)).select(
        "request_id", "arrival", "departure", "people_amount", (~F.col("invalid") & ~F.col("duplicate")).alias("valid"))
    rooms = booking.found_rooms(t).where("is_reserved = 1 and cost is not null and capacity is not null") \
        .select(F.col("room_number").alias("room"), "cost", "capacity")
    # At most one for each room type.
    capacities = sorted(r.capacity for r in rooms.select("capacity").distinct().collect())
    refused = refused.withColumn("level", F.when(F.col("valid"), _level(capacities, "people_amount"))).checkpoint()
    asked = refused.where("level is not null").select("level", "arrival", "departure").distinct()
    span = asked.agg(F.min("arrival"), F.max("departure"), F.max(F.datediff("departure", "arrival"))).first()
    if span[0] is None:
        return refused.select("request_id", F.lit(None).cast("long").alias("offered_room"),
                              F.lit(None).cast("decimal(28,0)").alias("total"))
    levels = F.filter(F.array(*map(F.lit, capacities)).cast("array<int>"), lambda c: c <= F.col("capacity"))
    stretches = free_stretches(rooms, linked_stays(t), span[0], span[1]).join(rooms, "room") \
        .select(F.explode(levels).alias("level"), F.struct("cost", "room").alias("offer"), "runs")
    wish = F.concat_ws("|", "level", "arrival", "departure").alias("wish")
    best = cheapest_free(stretches, asked, span[2]).select(wish, "offer")
    wishes = refused.select("request_id", F.datediff("departure", "arrival").alias("nights"),
                            F.when(F.col("level").isNotNull(), wish).alias("wish"))
    return skew_safe_join(wishes, best, "wish", "left").select(
        "request_id", F.col("offer.room").alias("offered_room"),
        (F.col("nights").cast("decimal(10,0)") * F.col("offer.cost")).cast("decimal(28,0)").alias("total"))
