"""Booking a batch of requests and storing the result.

The decisions are persisted first and every output is derived from the stored
decisions, so the appended stays, their room links and the room flags always agree,
and a rerun into the same folder after a stop reuses them and books nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from innkeep.operators import booking, rooms
from innkeep.sources.store import write_once
from innkeep.sources.tables import HotelTables


def run_bookings(t: HotelTables, out_dir: str) -> DataFrame:
    """Books ``t``'s requests in request_id order into ``out_dir``.

    Writes ``decisions``, ``reservations_appended``, ``reservation_rooms_appended``
    and ``rooms`` (the stored rooms with booked rooms flagged).  Returns the
    decisions: request_id, outcome, reservation_id, total.
    """
    outcomes = write_once(booking.decide_in_order(t), f"{out_dir}/outcomes")
    numbered = booking.number_bookings(outcomes, booking.largest_reservation_id(t))
    decisions = write_once(numbered, f"{out_dir}/decisions")
    stays, links = booking.new_stays(decisions)
    write_once(stays, f"{out_dir}/reservations_appended")
    stored_links = write_once(links, f"{out_dir}/reservation_rooms_appended")
    write_once(rooms.flag_reserved_rooms(t.distinct("rooms"), stored_links), f"{out_dir}/rooms")
    return decisions.select("request_id", "outcome", "reservation_id", "total")
