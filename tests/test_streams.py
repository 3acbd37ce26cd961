"""Stream behaviour that needs several micro-batches (made-up payments)."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from innkeep.sources.store import new_run_folder
from innkeep.streaming import streams

SCHEMA = pa.schema([("payment_id", pa.int64()), ("amount", pa.decimal128(12, 2)),
                    ("pay_time", pa.timestamp("us")), ("method", pa.string()),
                    ("status", pa.string()), ("currency", pa.string()),
                    ("customer_id", pa.int64())])


def write(folder, rows):
    folder.mkdir(parents=True)
    cols = list(zip(*rows))
    pq.write_table(pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, SCHEMA)],
                                        schema=SCHEMA), folder / "payments.parquet")


def stream(spark, src):
    return spark.readStream.schema(streams.SPECS["payments"].raw_schema) \
        .option("pathGlobFilter", "payments.parquet").option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(str(src))


def test_daily_totals_drop_rows_later_than_the_allowance(spark, tmp_path):
    day = dt.datetime(2024, 3, 1, 12)
    write(tmp_path / "in" / "a", [(1, Decimal("10.00"), day, "card", "Completed", "usd", 1),
                                  (2, Decimal("5.00"), day + dt.timedelta(days=10), "cash",
                                   "Pending", "usd", 1)])
    # the redelivered payment 2 counts once; March 10 is still open
    write(tmp_path / "in" / "b", [(2, Decimal("5.00"), day + dt.timedelta(days=10), "cash",
                                   "Pending", "usd", 1),
                                  (4, Decimal("1.00"), day + dt.timedelta(days=9), "cash",
                                   "Completed", "usd", 2)])
    # by now March 1 is closed: payment 3 arrives too late and is dropped
    write(tmp_path / "in" / "c", [(3, Decimal("7.00"), day, "card", "Completed", "usd", 2),
                                  (6, Decimal("8.00"), None, "card", "Completed", "usd", 2),
                                  (7, Decimal("9.00"), day + dt.timedelta(days=9999), "card", "Completed", "usd", 2),
                                  (5, Decimal("1.00"), day + dt.timedelta(days=30), "cash",
                                   "Completed", "usd", 2)])
    folder = new_run_folder(spark, "window-test")
    out = streams.run_payment_totals_windowed(spark, stream(spark, tmp_path / "in"), folder)
    assert {r.payment_id for r in spark.read.parquet(f"{folder}/undated").collect()} == {6, 7}
    rows = [(r.day, r.payments, r.amount, r.completed_amount) for r in out.collect()]
    assert sorted(rows) == [(dt.date(2024, 3, 1), 1, Decimal(10), Decimal(10)), (dt.date(2024, 3, 10), 1, Decimal(1), Decimal(1)),
                            (dt.date(2024, 3, 11), 1, Decimal(5), Decimal(0))]


def test_payment_ingest_remembers_ids_across_batches(spark, tmp_path):
    day = dt.datetime(2024, 3, 1, 12)
    write(tmp_path / "in" / "a", [(1, Decimal("10.50"), day, "card", "Completed", "usd", 1)])
    write(tmp_path / "in" / "b", [(1, Decimal("10.50"), day, "card", "Completed", "usd", 1),
                                  (2, Decimal("2.50"), None, "cash", "Failed", "EUR", 1),
                                  (3, Decimal("1.00"), day, "wire", "Failed", "eur", 1)])
    guests = spark.createDataFrame([(1, 123456789, "VIP", "CZ")],
                                   "customer_id long, pas_number long, status string, citizenship string")
    out_dir = new_run_folder(spark, "ingest-test")
    got = streams.run_payments_ingest(spark, stream(spark, tmp_path / "in"), guests, out_dir)
    assert sorted((r.payment_id, r.amount) for r in got.collect()) == \
        [(1, Decimal(11)), (2, Decimal(3))]
    rejected = spark.read.parquet(f"{out_dir}/quarantine").collect()
    assert [(r.payment_id, r.broken_rules) for r in rejected] == [(3, ["domain:method"])]
