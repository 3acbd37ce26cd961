"""Results do not depend on how the data is split, and guarded inserts account for
every distinct input row."""

import pytest

from innkeep import jobs
from innkeep.plans import inserts
from innkeep.sources.tables import HotelTables


@pytest.mark.parametrize("name", ["book_reservations", "person_identity_clusters",
                                  "customer_charges", "booking_conflicts",
                                  "overlapping_stored_stays", "assign_reservation_ids"])
def test_same_result_for_any_shuffle_width(spark, sf0001, name):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for width in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results.append(sorted(map(tuple, getattr(jobs, name)(spark, sf0001).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_accepted_plus_refused_is_the_distinct_batch(spark, sf0001):
    t = HotelTables(spark, sf0001)
    judged = inserts.judge_payments(t.raw("payments"), t.raw("guests"), None)
    accepted = judged.where("size(broken_rules) = 0").count()
    refused = judged.where("size(broken_rules) > 0").count()
    assert accepted + refused == t.distinct("payments").count()
