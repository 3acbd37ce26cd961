"""Resolving double-booked rooms: who keeps the room, and where the others can go.

In each room stays are taken by ascending id, and one that shares a night with an earlier one has
to move to a free room of the same type.  Rooms are dealt to pools of a few hundred.  A pool is one
task's work: it remembers the nights taken in its rooms and gives each arriving stay the first room
that is free.  A stay first tries any pool.  If that one is full for its nights, it goes to a pool
that has a free room for it, found from the rooms' free periods; when no pool has one, it stays
without.  Each round seats at least one stay in every pool that was asked, so the rounds end, and
nights never become free again, so a stay left without a room could have none.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.shipping import ship_by_value
from innkeep.functions.stays import day_number, first_come, free_periods, linked_stays
from innkeep.sources.store import ensure_checkpoint_dir
from innkeep.sources.tables import HotelTables

ship_by_value(__name__)

POOL_ROOMS = 500
#: Pools are grouped into so many slices, and a stay may choose among the best pool of each.
SLICES = 32

ROOM, TAKEN, ASKING = range(3)
SEATS = "reservation_id long, room long, new_room long"


def seat(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gives asking stays a free room of their pool.  For each pool first come its rooms, then the
    stays that have one, then those that ask.  Nights are bits, counted from the first arrival."""
    pool, taken, rooms = None, {}, {}
    for rows in batches:
        seats = []
        for r in rows.itertuples(index=False):
            if r.pool != pool:
                pool, taken, rooms = r.pool, {}, defaultdict(list)
            if r.kind == ROOM:
                taken[r.room] = 0
                for kind in r.types:
                    rooms[kind].append(r.room)
                continue
            nights = ((1 << int(r.d - r.a)) - 1) << int(r.a)
            if r.kind == TAKEN:
                taken[r.room] |= nights
                continue
            new = next((room for kind in r.types for room in rooms[kind] if not taken[room] & nights), None)
            if new is not None:
                taken[new] |= nights
                seats.append((r.reservation_id, r.room, new))
        yield pd.DataFrame(seats, columns=["reservation_id", "room", "new_room"])


def pools_with_room(asking: DataFrame, rooms: DataFrame, taken: DataFrame, first, end) -> DataFrame:
    """``asking`` with the ``pool`` that each stay should try: one where some room of its types is
    free from arrival to departure.  Stays for which there is none are left out.

    For a type and a day only the room that stays free longest counts, in each slice of pools, so
    this compares stays with days, not with rooms.
    """
    slice_ = (F.col("pool") % SLICES).alias("slice")
    free = free_periods(rooms, taken, first, end).join(rooms, "room") \
        .select(F.explode("types").alias("type"), slice_, F.col("free_from").alias("day"),
                F.struct("free_until", "pool").alias("best"), F.lit(0).alias("asked")) \
        .groupBy("type", "slice", "day", "asked").agg(F.max("best").alias("best"))
    wishes = asking.withColumn("type", F.explode("types"))
    days = wishes.select("type", F.col("arrival").alias("day")).distinct().select(
        "type", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLICES - 1).cast("long"))).alias("slice"), "day", F.lit(1).alias("asked"))
    so_far = Window.partitionBy("type", "slice").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    longest = free.unionByName(days, allowMissingColumns=True).withColumn("best", F.max("best").over(so_far)) \
        .where("asked = 1").select("type", F.col("day").alias("arrival"), "best.free_until", "best.pool")
    return wishes.join(longest, ["type", "arrival"]).where("free_until >= departure") \
        .groupBy("reservation_id", "room").agg(F.min_by("pool", F.hash("reservation_id", "pool")).alias("pool")) \
        .join(asking, ["reservation_id", "room"])


def reseat_overlapping_stays(t: HotelTables, pool_rooms: int = POOL_ROOMS) -> DataFrame:
    """reservation_id, room_id, new_room_id for every room link that has to give way; the new room
    is null if every room of the type is taken on some night of the stay."""
    ensure_checkpoint_dir(t.spark)
    known = t.ids("rooms", "room_number").withColumnRenamed("room_number", "room")
    links = linked_stays(t).where("arrival < departure").join(known, "room", "left_semi") \
        .withColumns({"a": day_number("arrival"), "d": day_number("departure")}).checkpoint()
    kept = first_come(links.select("room", F.col("reservation_id").alias("id"), "a", "d"), by_nights=True) \
        .select("room", F.col("id").alias("reservation_id"))
    taken = links.join(kept, ["room", "reservation_id"]).checkpoint()
    pools = 1 + known.count() // pool_rooms
    rooms = t.distinct("rooms", "room_number", "room_type_id").where("room_type_id is not null") \
        .groupBy(F.col("room_number").alias("room")).agg(F.collect_set("room_type_id").alias("types")) \
        .withColumn("pool", F.pmod(F.xxhash64("room"), F.lit(pools))).checkpoint()
    moved = links.join(kept, ["room", "reservation_id"], "left_anti").join(rooms.drop("pool"), "room", "left").checkpoint()
    first, end, base = links.agg(F.min("arrival"), F.max("departure"), F.min("a")).first()
    seats = t.spark.createDataFrame([], SEATS)
    asking = moved.where("types is not null").withColumn("pool", F.pmod(F.xxhash64("reservation_id", "room"), F.lit(pools)))
    while not asking.isEmpty():
        asked = asking.select("pool").distinct()
        work = rooms.withColumn("kind", F.lit(ROOM)).unionByName(
            taken.join(rooms.select("room", "pool"), "room").select("pool", F.lit(TAKEN).alias("kind"), "room", "a", "d"),
            allowMissingColumns=True).join(asked, "pool", "left_semi").unionByName(
            asking.select("pool", F.lit(ASKING).alias("kind"), "room", "types", "a", "d", "reservation_id"), allowMissingColumns=True)
        new = work.withColumns({"a": F.col("a") - base, "d": F.col("d") - base}).fillna(0).repartition("pool") \
            .sortWithinPartitions("pool", "kind", "a", "reservation_id", "room").mapInPandas(seat, SEATS).checkpoint()
        seats = seats.unionByName(new)
        taken = taken.unionByName(moved.join(new, ["reservation_id", "room"]).select(
            F.col("new_room").alias("room"), *[c for c in taken.columns if c != "room"]))
        waiting = asking.drop("pool").join(new, ["reservation_id", "room"], "left_anti")
        asking = pools_with_room(waiting, rooms, taken, first, end).checkpoint()
    return moved.join(seats, ["reservation_id", "room"], "left").select(
        "reservation_id", F.col("room").alias("room_id"), F.col("new_room").alias("new_room_id"))
