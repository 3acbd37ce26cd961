"""What the writing jobs leave behind in storage."""

from pyspark.sql import functions as F

from innkeep.plans import deletes, ingest
from innkeep.sources.schema import SPECS
from innkeep.sources.store import new_run_folder
from innkeep.sources.tables import HotelTables
from innkeep.streaming import streams


def test_cascade_leaves_no_reference_to_removed_rows(spark, sf001):
    t = HotelTables(spark, sf001)
    out = new_run_folder(spark, "cascade-test")
    doomed = deletes.guests_without_citizenship(t)
    report = {r.table_name: (r.rows_removed, r.rows_kept)
              for r in deletes.cascade_delete_customers(t, doomed, out).collect()}
    assert report["guests"][0] > 0
    kept = {n: spark.read.parquet(f"{out}/{n}") for n in report}
    for n in ("payments", "service_orders", "reservations"):
        assert kept[n].join(doomed, "customer_id", "left_semi").count() == 0
        assert kept[n].count() == report[n][1]
    removed_stays = t.distinct("reservations").join(doomed, "customer_id", "left_semi") \
        .select("reservation_id")
    assert kept["reservation_rooms"].join(removed_stays, "reservation_id", "left_semi").count() == 0


def test_ingest_writes_typed_tables_and_a_quarantine(spark, sf0001):
    out = new_run_folder(spark, "ingest-test")
    report = {r.table_name: r for r in ingest.ingest(spark, sf0001, out).collect()}
    for name, spec in SPECS.items():
        loaded = spark.read.parquet(f"{out}/tables/{name}")
        assert [(f.name, f.dataType) for f in loaded.schema.fields] == \
            [(f.name, f.dataType) for f in spec.stored_schema.fields]
        r = report[name]
        assert r.rows_loaded + r.rows_rejected == r.distinct_rows <= r.rows_read
    quarantined = spark.read.parquet(f"{out}/quarantine/payments")
    assert quarantined.where(F.size("broken_rules") == 0).count() == 0
    assert quarantined.count() == report["payments"].rows_rejected
    loaded_guests = spark.read.parquet(f"{out}/tables/guests")
    loaded_pays = spark.read.parquet(f"{out}/tables/payments")
    assert loaded_pays.join(loaded_guests, "customer_id", "left_anti").count() == 0


def test_streams_resume_without_rework(spark, sf0001):
    t = HotelTables(spark, sf0001)
    out = new_run_folder(spark, "resume-flags")
    first = sorted(map(tuple, streams.run_room_flags(
        spark, streams.stream_table(spark, sf0001, "reservation_rooms"), t.distinct("rooms"),
        out).collect()), key=str)
    again = sorted(map(tuple, streams.run_room_flags(
        spark, streams.stream_table(spark, sf0001, "reservation_rooms"), t.distinct("rooms"),
        out).collect()), key=str)
    assert first == again
    out = new_run_folder(spark, "resume-orders")
    n1 = streams.run_service_orders(spark, streams.stream_table(spark, sf0001, "service_orders"),
                                    t, out).count()
    n2 = streams.run_service_orders(spark, streams.stream_table(spark, sf0001, "service_orders"),
                                    t, out).count()
    assert n1 == n2 == t.raw("service_orders").count()
