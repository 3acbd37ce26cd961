"""Requests matched with payments: the same rows however the two streams are cut (made-up rows)."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from innkeep.sources.schema import PAYMENT_DELIVERIES, TIMED_REQUESTS
from innkeep.sources.store import new_run_folder
from innkeep.streaming import deposits, streams

T0 = dt.datetime(2024, 3, 1, 12)


def after(days: float) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


def request(i, days, guest):
    return {"request_id": i, "requested_at": None if days is None else after(days), "customer_id": guest}


def payment(i, days, number, guest, amount):
    return {"delivery_id": i, "delivered_at": after(days), "payment_id": number, "customer_id": guest,
            "amount": None if amount is None else Decimal(amount)}


REQUESTS = [request(1, 0, 7), request(2, 0, 8), request(3, 1, 7), request(4, 2, None), request(5, None, 7), request(6, 16, 7), request(7, 40, 9)]
PAYMENTS = [payment(1, -1, 100, 7, "5.00"), payment(2, 0, 101, 7, "10.50"), payment(3, 14, 102, 7, None), payment(4, 14.5, 103, 7, "2.00"),
            payment(5, 15.5, 101, 7, "99.00"), payment(6, 30, 100, 7, "5.00"), payment(7, 30.5, 104, 7, "1.00"), payment(8, 45, 105, 9, "3.00")]
# Request 1 sees payments 101 and 102, request 3 sees 102 and 103; 101 and 100 count when first delivered.
EXPECTED = [(1, 7, 2, 11), (2, 8, 0, 0), (3, 7, 2, 2), (6, 7, 0, 0)]
FIELDS = {"requests": (TIMED_REQUESTS, pa.schema([("request_id", pa.int64()), ("requested_at", pa.timestamp("us")), ("customer_id", pa.int64())])),
          "payments": (PAYMENT_DELIVERIES, pa.schema([("delivery_id", pa.int64()), ("delivered_at", pa.timestamp("us")), ("payment_id", pa.int64()),
                                                      ("customer_id", pa.int64()), ("amount", pa.decimal128(12, 2))]))}


def deliver(folder, kind, number, rows):
    """Adds one file, later than those before it."""
    spec, schema = FIELDS[kind]
    place = folder / f"{spec.name}.parquet"
    place.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), place / f"{number}.parquet")
    os.utime(place / f"{number}.parquet", (1_700_000_000 + 10 * number,) * 2)


def run(spark, folder, out):
    read = [streams.stream_table(spark, str(folder), spec, max_files_per_trigger=1) for spec, _ in FIELDS.values()]
    return sorted(tuple(r) for r in deposits.run_request_deposits(spark, *read, out).collect())


@pytest.mark.parametrize("cuts", [([7], [8]), ([2, 3, 7], [8]), ([7], [3, 4, 5, 8]), ([1, 6, 7], [2, 5, 8])])
def test_cuts_change_nothing(spark, tmp_path, cuts):
    for kind, rows, ends in (("requests", REQUESTS, cuts[0]), ("payments", PAYMENTS, cuts[1])):
        for number, (start, end) in enumerate(zip([0, *ends], ends)):
            deliver(tmp_path, kind, number, rows[start:end])
    assert run(spark, tmp_path, new_run_folder(spark, "deposits-cut")) == EXPECTED


def test_goes_on_after_a_stop_and_forgets(spark, tmp_path):
    out = new_run_folder(spark, "deposits-stop")
    deliver(tmp_path, "requests", 0, REQUESTS[:3])
    deliver(tmp_path, "payments", 0, PAYMENTS[:5])
    assert run(spark, tmp_path, out) == []  # no request came after the first ones' two weeks
    deliver(tmp_path, "requests", 1, REQUESTS[3:])
    deliver(tmp_path, "payments", 1, PAYMENTS[5:])
    assert run(spark, tmp_path, out) == EXPECTED
    assert run(spark, tmp_path, out) == EXPECTED
    last = max(p.path for p in os.scandir(out.removeprefix("file:") + "/waiting"))
    assert sorted((r.kind, r.id) for r in spark.read.parquet(last).collect()) == [("payment", 105), ("request", 7)]
