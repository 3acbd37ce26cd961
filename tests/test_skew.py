"""A guest holding a third of all payments: the detail joins route that guest
through a broadcast instead of sending its rows to one task.  The payments here
are made up for the test."""

from pyspark.sql import functions as F

from innkeep.functions.skew import HOT_KEY_ROWS_CONF, hot_keys, skew_safe_join
from innkeep.operators import reports
from innkeep.sources.schema import SPECS
from innkeep.sources.tables import HotelTables

def skewed_tables(spark) -> HotelTables:
    n = 60_000
    pays = spark.range(n).select(
        (F.col("id") + 1).alias("payment_id"),
        (F.col("id") % 500 + F.lit(0.5)).cast("decimal(12,2)").alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("pay_time"),
        F.lit("card").alias("method"), F.lit("Completed").alias("status"),
        F.lit("usd").alias("currency"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 2000 + 2)
        .cast("long").alias("customer_id"))
    ids = spark.range(1, 2002).select(F.col("id").alias("k"))
    persons = ids.select(F.col("k").alias("person_id"), F.concat(F.lit("n"), F.col("k")).alias("name"),
                         F.lit("s").alias("surname"), F.lit(None).cast("string").alias("contact_number"),
                         F.lit(30).alias("age"), F.lit("male").alias("gender"),
                         F.lit(None).cast("date").alias("date_of_birth"))
    guests = ids.select(F.col("k").alias("customer_id"), F.lit(123456789).cast("long").alias("pas_number"),
                        F.lit("VIP").alias("status"), F.lit("CZ").alias("citizenship"))
    frames = {name: spark.createDataFrame([], spec.raw_schema) for name, spec in SPECS.items()}
    frames.update(payments=pays, persons=persons, guests=guests)
    return HotelTables.from_frames(spark, frames)


def test_hot_guest_joins_through_a_broadcast(spark):
    t = skewed_tables(spark)
    plain = reports.completed_card_payments(t)
    expected = sorted(map(tuple, plain.collect()))
    spark.conf.set(HOT_KEY_ROWS_CONF, "1000")
    try:
        assert hot_keys(t.raw("payments"), "customer_id") == [1]
        df = reports.completed_card_payments(t)
        assert sorted(map(tuple, df.collect())) == expected
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Union" in plan
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    assert len(expected) == 60_000


def test_left_join_keeps_null_and_cold_keys(spark):
    big = spark.createDataFrame([(1,)] * 50 + [(2,), (None,), (3,)], "k long")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    got = sorted(map(tuple, skew_safe_join(big, dim, "k", "left",
                                           hot=hot_keys(big, "k", min_rows=10)).collect()),
                 key=str)
    assert got == sorted([(1, "a")] * 50 + [(2, "b"), (None, None), (3, None)], key=str)


def test_semi_and_anti_joins_and_rows_without_key(spark):
    big = spark.createDataFrame([(1,)] * 50 + [(4,)] * 20 + [(None,)] * 20 + [(2,), (3,)], "k long")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    hot = hot_keys(big, "k", min_rows=10)
    assert set(hot) == {1, 4, None}
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(map(tuple, big.join(dim, "k", how).collect()), key=str)
        assert sorted(map(tuple, skew_safe_join(big, dim, "k", how, hot).collect()), key=str) == plain
    only_missing = skew_safe_join(big, dim, "k", "left", [None])
    assert only_missing.count() == big.count()


def test_choosing_payers_of_a_hot_guest_gives_the_same_rows(spark):
    t = skewed_tables(spark)
    plain = sorted(map(tuple, reports.payments_of_currency_users(t).collect()))
    spark.conf.set(HOT_KEY_ROWS_CONF, "1000")
    try:
        assert t.hot("payments", "customer_id") == [1]
        assert sorted(map(tuple, reports.payments_of_currency_users(t).collect())) == plain
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    assert len(plain) == 60_000
