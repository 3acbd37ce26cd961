"""Moving double-booked stays and storing the result.

The moves are written first and everything else is derived from them, so the room links, the room
flags and the list of stays without a room agree, and a rerun after a stop moves nobody again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.operators.reseating import reseat_overlapping_stays
from innkeep.operators.rooms import flag_reserved_rooms
from innkeep.sources.store import write_once
from innkeep.sources.tables import HotelTables


def run_reseating(t: HotelTables, out_dir: str) -> DataFrame:
    """Writes ``moves``, ``reservation_rooms`` with the new rooms, ``rooms`` with those moved into
    flagged as reserved, and ``unseated``, the links left as they were for want of a free room."""
    moves = write_once(reseat_overlapping_stays(t), f"{out_dir}/moves")
    seated = moves.where("new_room_id is not null")
    links = t.distinct("reservation_rooms").join(seated, ["reservation_id", "room_id"], "left").select(
        "reservation_id", F.coalesce("new_room_id", "room_id").alias("room_id"))
    write_once(links, f"{out_dir}/reservation_rooms")
    write_once(flag_reserved_rooms(t.distinct("rooms"), seated.select(F.col("new_room_id").alias("room_id"))), f"{out_dir}/rooms")
    write_once(moves.where("new_room_id is null").drop("new_room_id"), f"{out_dir}/unseated")
    return moves
