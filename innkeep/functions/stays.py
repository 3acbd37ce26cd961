"""Counting stays that cover dates, without pairing every request with every stay.

A popular room may carry a large share of all requests and stays, so an equi-join on
the room followed by a date filter would compare every request of that room with
every stay of it.  Stays are first collapsed to per-(room, date) counts, which are
bounded by the calendar rather than by the number of rows: ``cumulative_counts`` keeps
running totals of arrivals and departures per room in date order, which answer "how
many stays meet these days" with two lookups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.shipping import ship_by_value
from innkeep.sources.tables import HotelTables

ship_by_value(__name__)


def linked_stays(t: HotelTables) -> DataFrame:
    """room, reservation_id, arrival, departure for each distinct stay linked to a
    room by reservation_rooms and having both dates."""
    stays = t.keyed("reservations", "reservation_id", "arrival", "departure") \
        .where(F.col("arrival").isNotNull() & F.col("departure").isNotNull())
    links = t.distinct("reservation_rooms").select("reservation_id", F.col("room_id").alias("room"))
    return links.join(stays, "reservation_id")


def cumulative_counts(stays: DataFrame, probes: DataFrame) -> DataFrame:
    """For each distinct (room, day) of ``probes``: arrivals and departures of
    ``stays`` on or before / strictly before that day.

    Columns: room, day, arr_le, arr_lt, dep_le, dep_lt.
    """
    arr = stays.groupBy("room", F.col("arrival").alias("day")).agg(
        F.count(F.lit(1)).alias("a")).withColumn("d", F.lit(0).cast("long"))
    dep = stays.groupBy("room", F.col("departure").alias("day")).agg(
        F.count(F.lit(1)).alias("d")).withColumn("a", F.lit(0).cast("long"))
    pts = probes.select("room", "day").distinct() \
        .withColumn("a", F.lit(0).cast("long")).withColumn("d", F.lit(0).cast("long"))
    ev = arr.unionByName(dep).unionByName(pts).groupBy("room", "day").agg(
        F.sum("a").alias("a"), F.sum("d").alias("d"))
    w = Window.partitionBy("room").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = ev.select("room", "day", "a", "d",
                    F.sum("a").over(w).alias("arr_le"), F.sum("d").over(w).alias("dep_le"))
    cum = cum.select("room", "day", "arr_le", (F.col("arr_le") - F.col("a")).alias("arr_lt"),
                     "dep_le", (F.col("dep_le") - F.col("d")).alias("dep_lt"))
    return cum.join(probes.select("room", "day").distinct(), ["room", "day"], "left_semi")


def endpoint_conflicts(requests: DataFrame, stays: DataFrame) -> DataFrame:
    """request_id, conflicting_stays: distinct stays of the request's room containing
    its arrival or its departure, ends included.  Requests with no conflict are left
    out; a null date never conflicts.

    ``requests``: request_id, room, arrival, departure.
    Stays that contain either date are those that meet the days from the earlier to the later one,
    without those that lie between the two.
    """
    valid = stays.where(F.col("arrival") <= F.col("departure"))
    asked = requests.select("request_id", "room", F.least("arrival", "departure").alias("lo"),
                            F.greatest("arrival", "departure").alias("hi")).where("lo is not null")
    cum = cumulative_counts(valid, asked.select("room", F.col("lo").alias("day")).unionByName(
        asked.select("room", F.col("hi").alias("day"))))
    between = asked.where(F.datediff("hi", "lo") > 1).select("room", "lo", "hi").distinct() \
        .withColumn("arrival", F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1)))) \
        .join(valid.groupBy("room", "arrival", "departure").agg(F.count(F.lit(1)).alias("n")), ["room", "arrival"]) \
        .where("departure < hi").groupBy("room", "lo", "hi").agg(F.sum("n").alias("inside"))
    counted = asked.join(cum.select("room", F.col("day").alias("hi"), "arr_le"), ["room", "hi"]) \
        .join(cum.select("room", F.col("day").alias("lo"), "dep_lt"), ["room", "lo"]) \
        .join(between, ["room", "lo", "hi"], "left")
    return counted.select("request_id", (F.col("arr_le") - F.col("dep_lt") - F.coalesce("inside", F.lit(0)))
                          .cast("long").alias("conflicting_stays")).where("conflicting_stays > 0")


def night_overlaps(requests: DataFrame, stays: DataFrame) -> DataFrame:
    """request_id, conflicting_stays: stays of the request's room sharing a night
    with it (stay arrival < request departure and request arrival < stay
    departure).  Same-day requests or stays never overlap; requests with no
    overlap are left out."""
    real = stays.where(F.col("arrival") < F.col("departure"))
    reqs = requests.where(F.col("arrival") < F.col("departure"))
    probes = reqs.select("room", F.col("arrival").alias("day")).unionByName(
        reqs.select("room", F.col("departure").alias("day")))
    cum = cumulative_counts(real, probes)
    at_dep = cum.select("room", F.col("day").alias("departure"), F.col("arr_lt"))
    at_arr = cum.select("room", F.col("day").alias("arrival"), F.col("dep_le"))
    counted = reqs.join(at_dep, ["room", "departure"]).join(at_arr, ["room", "arrival"])
    return counted.select("request_id", (F.col("arr_lt") - F.col("dep_le")).cast("long")
                          .alias("conflicting_stays")).where(F.col("conflicting_stays") > 0)


def day_number(date: str) -> Column:
    """A date as days since 1970."""
    return F.datediff(date, F.lit(dt.date(1970, 1, 1)))


def _take_in_order(by_nights: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        room, taken = None, set()
        for rows in batches:
            kept = []
            for r in rows.itertuples(index=False):
                if r.room != room:
                    room, taken = r.room, set()
                days = range(r.a, r.d if by_nights else r.d + 1)
                kept.append(taken.isdisjoint(days if by_nights else (r.a, r.d)))
                if kept[-1]:
                    taken.update(days)
            yield rows[kept]
    return run


def first_come(stays: DataFrame, by_nights: bool) -> DataFrame:
    """The stays that get their room when each room's stays are taken by ascending id, and one
    that clashes with an earlier one is turned away.

    ``stays``: id, room, a, d (arrival and departure as day numbers, a <= d).  Two stays clash when
    they share a night, or else, with ``by_nights`` false, when the later one arrives or leaves
    within the other, ends included.  Of several stays of a room with the same dates only the first
    can get it: what turns that one away turns away the others, too.  So each room brings at most
    one row for each pair of dates, however many stays ask for it, and one task can take them in
    order, remembering the days taken.
    """
    firsts = stays.groupBy("room", "a", "d").agg(F.min("id").alias("id"))
    return firsts.repartition("room").sortWithinPartitions("room", "id") \
        .mapInPandas(_take_in_order(by_nights), firsts.schema)


def free_periods(rooms: DataFrame, stays: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """room, free_from, free_until: every longest run of nights from ``first`` to the night before
    ``end`` that no stay (room, arrival, departure) takes; free_until is the day after the last.

    Only the latest departure for each day of arrival matters, so a busy room costs no more rows
    than there are days.
    """
    taken = stays.where((F.col("arrival") < F.col("departure")) & (F.col("departure") > F.lit(first))
                        & (F.col("arrival") < F.lit(end))).groupBy("room", "arrival").agg(F.max("departure").alias("departure"))
    # A last arrival at the end closes each room's last period.
    closed = taken.join(rooms.select("room"), "room", "left_semi").unionByName(
        rooms.select("room", F.lit(end).alias("arrival"), F.lit(end).alias("departure")))
    earlier = Window.partitionBy("room").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    return closed.select("room", F.greatest(F.max("departure").over(earlier), F.lit(first)).alias("free_from"),
                         F.col("arrival").alias("free_until")).where("free_from < free_until")
