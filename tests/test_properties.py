"""Properties of the operators that have no closed SQL form."""

import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from innkeep import jobs
from innkeep.functions.ids import dense_ids
from innkeep.operators import approx, identity
from innkeep.plans import inserts, layout
from innkeep.sources.store import new_run_folder, run_label
from innkeep.sources.tables import HotelTables
from innkeep.streaming import streams

from .compare import duck


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    persons = pq.read_table(os.path.join(sf001, "persons.parquet")).to_pylist()
    guests = pq.read_table(os.path.join(sf001, "guests.parquet")).to_pylist()
    ids = {p["person_id"] for p in persons}
    parent = {i: i for i in ids}
    by_value = {}
    for p in persons:
        if p["contact_number"]:
            by_value.setdefault(("phone", p["contact_number"]), []).append(p["person_id"])
    for g in guests:
        if g["pas_number"] is not None and g["customer_id"] in ids:
            by_value.setdefault(("passport", g["pas_number"]), []).append(g["customer_id"])
    for members in by_value.values():
        for m in members[1:]:
            a, b = _find(parent, members[0]), _find(parent, m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for i in ids:
        comp.setdefault(_find(parent, i), []).append(i)
    expected = {(i, min(c), len(c)) for c in comp.values() if len(c) > 1 for i in c}
    got = {tuple(r) for r in identity.person_identity_clusters(HotelTables(spark, sf001)).collect()}
    assert got == expected


def test_dense_ids_are_gap_free_and_split_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k"))
    for buckets in (1, 3, 16):
        got = sorted((r.k, r.new_id) for r in dense_ids(df.repartition(5), "k", 100,
                                                        buckets=buckets).collect())
        assert got == [(k, 101 + i) for i, k in enumerate(sorted(7 * i + 3 for i in range(5000)))]


def test_approx_payers_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(
        "SELECT date_trunc('month', pay_time)::DATE, count(DISTINCT customer_id) FROM payments "
        "WHERE pay_time IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.month: r.approx_payers for r in
           approx.approx_distinct_payers_by_month(HotelTables(spark, sf001)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_within_rank_bound(spark, sf001):
    totals = sorted(r[0] for r in duck(sf001).execute(
        "SELECT round(total, 0) FROM (SELECT DISTINCT * FROM reservations) WHERE total IS NOT NULL"
    ).fetchall())
    n = len(totals)
    for r in approx.approx_stay_total_quantiles(HotelTables(spark, sf001)).collect():
        lo = totals.index(r.value) + 1
        hi = n - totals[::-1].index(r.value)
        assert lo - 0.01 * n <= r.quantile * n <= hi + 0.01 * n


def test_clustered_layout_prunes_and_round_trips(spark, sf001):
    t = HotelTables(spark, sf001)
    path = new_run_folder(spark, "layout-test") + "/reservations"
    out = layout.cluster_reservations_by_arrival(t, path)
    expected = t.rows("reservations")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    plan = spark.read.parquet(path).where("arrival_year = 2024 AND arrival > DATE'2024-07-01'") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "arrival_year" in plan
    assert "PushedFilters" in plan and "GreaterThan(arrival" in plan
    ppath = new_run_folder(spark, "layout-test") + "/persons"
    persons = layout.cluster_persons_by_phone(t, ppath)
    assert sorted(map(tuple, persons.collect()), key=str) == \
        sorted(map(tuple, t.distinct("persons").collect()), key=str)
    pplan = spark.read.parquet(ppath).where(F.col("contact_number").startswith("+420")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(contact_number,+420)" in pplan


def test_append_payments_rerun_appends_nothing(spark, sf0001):
    t = HotelTables(spark, sf0001)
    run = new_run_folder(spark, "append-test")
    first = inserts.append_payments(t.raw("payments"), t.raw("guests"), f"{run}/payments",
                                    f"{run}/rejected", run_label())
    assert first.count() > 0
    stored = spark.read.parquet(f"{run}/payments")
    again = inserts.append_payments(t.raw("payments"), t.raw("guests"), f"{run}/payments",
                                    f"{run}/rejected", run_label(), stored=stored)
    assert again.count() == 0
    assert spark.read.parquet(f"{run}/payments").count() == first.count()


def test_streams_equal_batch(spark, sf0001):
    def bag(df):
        return sorted(tuple(r) for r in df.collect())
    assert bag(jobs.stream_room_flags(spark, sf0001)) == bag(jobs.flag_reserved_rooms(spark, sf0001))
    assert bag(jobs.stream_payments_ingest(spark, sf0001)) == bag(jobs.append_payments(spark, sf0001))
    assert bag(jobs.stream_booking_decisions(spark, sf0001)) == bag(jobs.book_reservations(spark, sf0001))


def test_stream_resumes_without_double_counting(spark, sf0001, tmp_path):
    # a second file arriving after a stop holds redelivered payments only
    src = tmp_path / "in"
    src.mkdir()
    table = pq.read_table(os.path.join(sf0001, "payments.parquet"))
    pq.write_table(table, src / "payments.parquet")
    out = new_run_folder(spark, "resume-test")
    first = {r.customer_id: r.paid for r in streams.run_customer_paid(
        spark, streams.stream_table(spark, str(src), "payments"), out).collect()}
    sub = src / "later"
    sub.mkdir()
    pq.write_table(table.slice(0, 500), sub / "payments.parquet")
    again = streams.run_customer_paid(
        spark, spark.readStream.schema(streams.SPECS["payments"].raw_schema)
        .option("pathGlobFilter", "payments.parquet").option("recursiveFileLookup", "true")
        .parquet(str(src)), out)
    assert {r.customer_id: r.paid for r in again.collect()} == first


def test_all_queries_run_on_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    assert con is not None
    for name in ["customer_360", "decide_reservations", "person_identity_clusters",
                 "overlapping_stored_stays", "ingest_hotel_tables", "data_quality_report"]:
        assert getattr(jobs, name)(spark, odd).count() >= 0


def test_booking_stream_over_two_batches_equals_batch(spark, sf0001, tmp_path):
    # requests split by request_id into two files that arrive one per micro-batch
    table = pq.read_table(os.path.join(sf0001, "booking_requests.parquet")).sort_by("request_id")
    half = table.num_rows // 2
    src = tmp_path / "requests"
    for i, part in enumerate((table.slice(0, half), table.slice(half))):
        (src / f"part{i}").mkdir(parents=True)
        pq.write_table(part, src / f"part{i}" / "booking_requests.parquet")
    reqs = spark.readStream.schema(streams.SPECS["booking_requests"].raw_schema) \
        .option("pathGlobFilter", "booking_requests.parquet") \
        .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(str(src))
    got = streams.run_booking_decisions(spark, reqs, HotelTables(spark, sf0001),
                                        new_run_folder(spark, "two-batches"))
    expected = jobs.book_reservations(spark, sf0001)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
