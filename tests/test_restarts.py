"""Jobs that go on after a stop, tables in several files, and layouts (made-up rows)."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest

from innkeep import jobs
from innkeep.plans import ingest, inserts, layout
from innkeep.sources.store import RUN_CONF, new_run_folder, write_once
from innkeep.sources.tables import HotelTables
from innkeep.streaming import streams


def rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_a_table_in_several_files(spark, sf0001, tmp_path):
    for name in ("service_orders", "payments", "reservation_rooms", "guests", "services", "rooms"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.stream_service_orders, jobs.stream_customer_paid, jobs.stream_room_flags):
        assert rows(job(spark, str(tmp_path))) == rows(job(spark, sf0001))


def test_a_cut_off_write_is_made_up_for(spark, tmp_path):
    path = str(tmp_path / "part")
    spark.range(5).write.parquet(path)
    os.remove(f"{path}/_SUCCESS")
    assert write_once(spark.range(3), path).count() == 3
    assert write_once(spark.range(9), path).count() == 3


def test_a_named_run_appends_once(spark, sf0001):
    spark.conf.set(RUN_CONF, "named-run-test")
    try:
        first = jobs.append_payments(spark, sf0001)
        folder = os.path.dirname(first.inputFiles()[0]).removeprefix("file:")
        before = sorted(os.listdir(folder))
        assert rows(jobs.append_payments(spark, sf0001)) == rows(first)
        assert sorted(os.listdir(folder)) == before
        assert len(os.listdir(os.path.dirname(folder))) == 1
    finally:
        spark.conf.unset(RUN_CONF)


WRITING = ["ingest_hotel_tables", "append_payments", "upsert_payments", "merge_duplicate_guests", "insert_hotel_rows",
           "accept_service_orders", "cascade_delete_customers", "book_reservations", "reseat_overlapping_stays",
           "flag_reserved_rooms", "service_orders_summary", "cluster_reservations_by_arrival", "cluster_persons_by_phone",
           "stream_service_orders", "stream_payment_totals_windowed"]


@pytest.mark.parametrize("job", WRITING)
def test_a_named_run_can_be_repeated(spark, sf0001, job):
    spark.conf.set(RUN_CONF, "repeated-run-test")
    try:
        assert rows(getattr(jobs, job)(spark, sf0001)) == rows(getattr(jobs, job)(spark, sf0001))
    finally:
        spark.conf.unset(RUN_CONF)


def test_loading_again_replaces_all_tables(spark, sf0001):
    jobs.ingest_hotel_tables(spark, sf0001)
    report = {r.table_name: r.rows_loaded for r in jobs.ingest_hotel_tables(spark, sf0001).collect()}
    newest = ingest.latest_tables(spark, "ingest_hotel_tables")
    assert {name: newest.raw(name).count() for name in report} == report


def test_stays_are_sorted_by_arrival_in_every_file(spark, sf0001):
    path = new_run_folder(spark, "sorted-test") + "/reservations"
    stays = layout.cluster_reservations_by_arrival(HotelTables(spark, sf0001), path)
    files = glob.glob(f"{path}/*/*.parquet".removeprefix("file:"))
    assert files
    for file in files:
        arrivals = [a for a in pq.read_table(file, columns=["arrival"], partitioning=None)["arrival"].to_pylist() if a]
        assert arrivals == sorted(arrivals)
    june = dt.date(2024, 6, 1), dt.date(2024, 6, 30)
    found = layout.stays_arriving(spark, path, *june)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "arrival_year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert rows(found) == rows(stays.where(stays.arrival.between(*june)))


def test_an_update_with_a_repeated_key_is_refused(spark):
    table = spark.createDataFrame([(1, "a")], "k int, v string")
    with pytest.raises(ValueError, match="more than once"):
        inserts.update_rows(table, spark.createDataFrame([(1, "b"), (1, "c")], "k int, v string"), ["k"])
