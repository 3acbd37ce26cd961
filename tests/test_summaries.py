"""Summaries kept current from changes, misspelt names and the two-way layout, against plain
versions of the same rules."""

import os
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from innkeep import jobs
from innkeep.operators import misspelt, reports
from innkeep.plans import layout, summaries
from innkeep.sources.store import new_run_folder
from innkeep.sources.tables import HotelTables

from .builders import D, seed, tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_updated_summary_equals_a_full_refresh(spark, scale):
    t = HotelTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    out = new_run_folder(spark, "summary-test")
    got = {(r.customer_name, r.customer_status): r for r in summaries.update_orders_summary(t, out).collect()}
    gone = t.raw("guests").where("citizenship is null or citizenship = ''").select("customer_id")
    after = t.with_table("reservations", t.distinct("reservations").unionByName(
        spark.read.parquet(f"{out}/bookings/reservations_appended").withColumn("total", F.col("total").cast("decimal(12,2)"))))
    for name in ("guests", "reservations", "service_orders"):
        after = after.with_table(name, after.raw(name).join(gone, "customer_id", "left_anti").select(*t.raw(name).columns))
    full = {tuple(r)[:2]: r.service_orders_count for r in reports.service_orders_summary(after).collect()}
    before = {tuple(r)[:2]: r.service_orders_count for r in reports.service_orders_summary(t).collect()}
    assert {k: r.service_orders_count for k, r in got.items()} == full
    assert {k: r.previous_count for k, r in got.items()} == {k: before.get(k, 0) for k in full}
    assert full != before
    assert {tuple(r)[:2]: r.service_orders_count for r in summaries.update_orders_summary(t, out).collect()} == full


def test_changes_of_single_guests(spark):
    t = seed(spark, service_orders=[(2, 1)])
    changes = summaries.pair_changes(t, spark.createDataFrame([(1,), (1,), (2,), (9,)], "customer_id long"),
                                     spark.createDataFrame([(2,), (3,)], "customer_id long"))
    assert {r.customer_name: r.change for r in changes.collect()} == {"Ondrej": 4, "Andrii": -2, "Dmitrii": -2}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_pairs(t):
    plain = lambda s: unicodedata.normalize("NFC", (s or "").strip().lower())
    guests, born = {r.customer_id for r in t.raw("guests").collect()}, defaultdict(dict)
    for p in t.raw("persons").collect():
        if p.person_id in guests and p.date_of_birth and plain(p.name) and plain(p.surname):
            born[p.date_of_birth][p.person_id] = f"{plain(p.name)} {plain(p.surname)}"
    return {(a, b, d) for who in born.values() for a in who for b in who if a < b and (d := distance(who[a], who[b])) <= 2}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_misspelt_names_match_all_pairs(spark, scale):
    t = HotelTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    got = list(map(tuple, misspelt.misspelt_guest_pairs(t).collect()))
    assert len(got) == len(set(got)) and set(got) == plain_pairs(t)


def test_misspelt_names_of_every_kind(spark):
    names = [(" Zoë ", "Li"), ("zoë", "LI"), ("Zoe", "Li"), ("Zo", "Li"), ("o", "i"), ("a", "i"), ("", "x"), (None, "x"), (" ", "x"),
             ("Maria", "Novakova"), ("Marja", "Novkova"), ("aMaria", "xNovakova"), ("Mariaab", "Novakova"), ("aria", "Novakov"), ("Airam", "Novakova"),
             ("Maria", "Novakova"), ("M", "arianovakova"), ("𝒳a", "b"), ("𝒴a", "c")]
    t = tables(spark, persons=[(i, *n, None, 30, "male", D(1990, 1, 1)) for i, n in enumerate(names)] + [(99, "Maria", "Novakova", None, 3, "male", D(1990, 1, 2))],
               guests=[(i, i, "VIP", "CZ") for i in [*range(len(names)), 99]])
    found = set(map(tuple, misspelt.misspelt_guest_pairs(t).collect()))
    assert found == plain_pairs(t) and {(0, 1, 0), (0, 2, 1), (9, 15, 0), (17, 18, 2)} <= found


def test_both_searches_read_few_files(spark, sf001):
    files = jobs.layout_reservations_by_arrival_and_guest(spark, sf001).collect()
    t = HotelTables(spark, sf001)
    stays = t.distinct("reservations").collect()
    assert len(files) >= 64 and sum(f.stays for f in files) == len(stays)
    for column, first, last in (("arrival", "first_arrival", "last_arrival"), ("customer_id", "first_customer", "last_customer")):
        for value in {s[column] for s in stays} - {None}:
            assert sum(f[first] is not None and f[first] <= value <= f[last] for f in files) <= len(files) / 4
    path = new_run_folder(spark, "grid-test") + "/stays"
    stored = layout.write_grid(t.distinct("reservations"), path, "arrival", "customer_id")
    assert sorted(map(str, stored.drop("file_number").collect())) == sorted(map(str, stays))
    assert len(stored.inputFiles()) == stored.select("file_number").distinct().count()
    assert layout.layout_by_arrival_and_guest(tables(spark), path + "-empty").count() == 0
