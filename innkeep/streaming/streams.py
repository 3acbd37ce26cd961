"""Structured Streaming versions of the row-at-a-time rules.

Each stream reads a table's files as they arrive in a folder, applies the same
operators as the batch jobs, and writes through ``foreachBatch`` into folders named
by batch id.  A batch is written at most once (``write_once``): when a query
restarts from its checkpoint and replays the last batch, the committed output is
kept and nothing is written twice.  State that must survive restarts (payment ids
already seen, running totals) lives in Spark's state store under the checkpoint.

Every ``run_*`` function starts its query with ``availableNow``, which processes
what is in the folder and stops, and returns the final result read from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators import booking, rooms, services
from innkeep.plans.inserts import RULES, judge_payments
from innkeep.sources.conform import conform
from innkeep.sources.schema import PAYMENTS, SPECS, TableSpec
from innkeep.sources.store import read_batches, read_latest, write_once, write_version
from innkeep.sources.tables import HotelTables


def stream_table(spark: SparkSession, folder: str, name: str | TableSpec,
                 max_files_per_trigger: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """A streaming DataFrame over a table, given by name or declaration and stored as
    ``<folder>/<name>.parquet``: one file, or a folder to which part files are added.  Pass
    ``pattern='*.parquet'`` for a landing folder that holds only that table's files."""
    spec = name if isinstance(name, TableSpec) else SPECS[name]
    reader = spark.readStream.schema(spec.raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    # As a pattern, braces and all, the path may be a file as well as a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{spec.name}}}.parquet")


def _results(spark: SparkSession, root: str, schema: str, within: str = "") -> DataFrame:
    """Everything that a stream's batches have written; no rows before the first."""
    found = read_batches(spark, root, within)
    return spark.createDataFrame([], schema) if found is None else found


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:012d}"


# Service orders ------------------------------------------------------------------

def run_service_orders(spark: SparkSession, orders: DataFrame, t: HotelTables, out_dir: str) -> DataFrame:
    """Judges each arriving order by the status rule against the static guests and
    services; appends every outcome and the accepted orders.  Stateless, so a
    repeated arrival yields a repeated row."""
    guests = services.guest_status_summary(t.distinct("guests"))
    reqs = t.small("services", services.service_requirements(t.distinct("services")))
    judged = services.judge_orders(orders, guests, reqs).select("service_id", "customer_id", "outcome")

    def sink(df: DataFrame, batch_id: int) -> None:
        stored = write_once(df, _batch_path(f"{out_dir}/outcomes", batch_id))
        write_once(services.accepted_orders(stored), _batch_path(f"{out_dir}/service_orders", batch_id))

    _run(judged.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint")
    return _results(spark, f"{out_dir}/outcomes", "service_id long, customer_id long, outcome string") \
        .select("service_id", "customer_id", "outcome")


# Room flags ----------------------------------------------------------------------

def run_room_flags(spark: SparkSession, links: DataFrame, rooms_now: DataFrame, out_dir: str) -> DataFrame:
    """Rewrites the stored rooms table after each batch of arriving links.  Only 1 is
    ever written, so replaying a batch changes nothing."""
    root = f"{out_dir}/rooms"
    if read_latest(spark, root) is None:
        write_version(rooms_now, root, "v-initial")

    def sink(df: DataFrame, batch_id: int) -> None:
        label = f"v{batch_id:012d}"
        current = read_latest(spark, root)
        if current is None or f"version={label}" in current.inputFiles()[0]:
            return
        write_version(rooms.flag_reserved_rooms(current, df), root, label)

    _run(links.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint")
    return read_latest(spark, root)


# Payments ------------------------------------------------------------------------

def first_deliveries(payments: DataFrame) -> DataFrame:
    """Conformed payments with redeliveries dropped: a payment id seen earlier in the
    stream, even before a restart, is dropped (the seen ids are stream state)."""
    return conform(payments, PAYMENTS).dropDuplicates(["payment_id"])


def run_payments_ingest(spark: SparkSession, payments: DataFrame, guests: DataFrame,
                        out_dir: str) -> DataFrame:
    """Appends valid arriving payments to the stored table and quarantines the rest
    with the names of the rules they break."""
    fresh = first_deliveries(payments)

    def sink(df: DataFrame, batch_id: int) -> None:
        judged = judge_payments(df, guests, None)
        write_once(judged.where(F.size(RULES) == 0).drop(RULES),
                   _batch_path(f"{out_dir}/payments", batch_id))
        write_once(judged.where(F.size(RULES) > 0), _batch_path(f"{out_dir}/quarantine", batch_id))

    _run(fresh.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint")
    stored = read_batches(spark, f"{out_dir}/payments")
    return (conform(spark.createDataFrame([], PAYMENTS.raw_schema), PAYMENTS) if stored is None else stored) \
        .select(*PAYMENTS.names)


def run_customer_paid(spark: SparkSession, payments: DataFrame, out_dir: str) -> DataFrame:
    """Running amount paid per customer, each payment id counted once.

    The totals are a streaming aggregation in update mode: each batch appends the
    customers whose total changed, tagged with the batch id, and the current total
    of a customer is its row from the latest batch.
    """
    totals = first_deliveries(payments).where(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.sum("amount").alias("paid"))

    def sink(df: DataFrame, batch_id: int) -> None:
        write_once(df.withColumn("at_batch", F.lit(batch_id)),
                   _batch_path(f"{out_dir}/updates", batch_id))

    _run(totals.writeStream.outputMode("update").foreachBatch(sink), f"{out_dir}/_checkpoint")
    return current_totals(spark, f"{out_dir}/updates")


def current_totals(spark: SparkSession, updates_root: str) -> DataFrame:
    """customer_id, paid as of the latest batch that changed each customer."""
    ups = _results(spark, updates_root, "customer_id long, paid decimal(38,0), at_batch int")
    latest = ups.groupBy("customer_id").agg(F.max_by("paid", "at_batch").alias("paid"))
    return latest.select("customer_id",
                         F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(38,0)").alias("paid"))


def run_payment_totals_windowed(spark: SparkSession, payments: DataFrame, out_dir: str,
                                lateness: str = "2 days", now: dt.datetime | None = None) -> DataFrame:
    """Daily payment totals by pay_time, the day as the payment states it in any session
    time zone.  A day is closed once the watermark passes its end plus ``lateness``; rows arriving
    later than that are dropped, and redelivered payment ids within the watermark count once.
    Spark judges lateness against the watermark of the previous micro-batch, so a row is dropped
    once its day was closed at least one batch before it arrives.

    Payments that belong to no day yet, undated ones and those dated after ``now`` (by default when
    the run starts), are stored under ``undated``: one of them would close all days up to its own."""
    parts = [f(F.col("pay_time")) for f in (F.year, F.month, F.dayofmonth, F.hour, F.minute)]
    event_time = F.make_timestamp_ltz(*parts, F.extract(F.lit("SECOND"), F.col("pay_time")), F.lit("UTC"))
    arrived = conform(payments, PAYMENTS).withColumn("event_time", event_time)
    in_past = F.coalesce(F.col("event_time") <= F.lit(now or dt.datetime.now(dt.timezone.utc)), F.lit(False))
    _run(arrived.where(~in_past).drop("event_time").writeStream.format("parquet").option("path", f"{out_dir}/undated"),
         f"{out_dir}/_checkpoint_undated")
    pays = arrived.where(in_past) \
        .withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["payment_id"])
    daily = pays.groupBy(F.window("event_time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(38,0)").alias("amount"),
        F.coalesce(F.sum(F.when(F.col("status") == "Completed", F.col("amount"))), F.lit(0))
        .cast("decimal(38,0)").alias("completed_amount"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("w.start") / 86400).cast("int"))
    out = daily.select(day.alias("day"), "payments", "amount",
                       "completed_amount")
    _run(out.writeStream.outputMode("append").format("parquet")
         .option("path", f"{out_dir}/daily"), f"{out_dir}/_checkpoint")
    return spark.read.schema(out.schema).parquet(f"{out_dir}/daily")


# Booking requests ----------------------------------------------------------------

def run_booking_decisions(spark: SparkSession, requests: DataFrame, t: HotelTables,
                          out_dir: str) -> DataFrame:
    """Decides arriving booking requests in request_id order.  Each batch's date
    conflicts are judged against the stored stays plus the stays booked by earlier
    batches, which the stream appends to its own stays table; a duplicate stay is
    judged against the stored reservations only, as in the batch procedure.  Ids
    continue after the largest id seen.  Batches that arrive in request_id order
    give exactly the batch result."""
    originally_stored = t.keyed("reservations", "customer_id", "arrival", "departure")

    def sink(df: DataFrame, batch_id: int) -> None:
        path = _batch_path(f"{out_dir}/decisions", batch_id)
        booked_stays = read_batches(spark, f"{out_dir}/stays")
        booked_links = read_batches(spark, f"{out_dir}/links")
        res = t.raw("reservations")
        links = t.raw("reservation_rooms")
        if booked_stays is not None:
            res = res.unionByName(booked_stays.select(
                *[F.col(c).cast(dt) for c, dt in SPECS["reservations"].columns]))
            links = links.unionByName(booked_links)
        view = t.with_table("booking_requests", df).with_table("reservations", res) \
            .with_table("reservation_rooms", links)
        decided = write_once(booking.decide_in_order(view, stored_stays=originally_stored),
                             f"{path}/outcomes")
        numbered = write_once(booking.number_bookings(decided, booking.largest_reservation_id(view)),
                              f"{path}/final")
        stays, new_links = booking.new_stays(numbered)
        write_once(stays, _batch_path(f"{out_dir}/stays", batch_id))
        write_once(new_links, _batch_path(f"{out_dir}/links", batch_id))

    _run(requests.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint")
    return _results(spark, f"{out_dir}/decisions",
                    "request_id long, outcome string, reservation_id long, total decimal(38,0)", "final") \
        .select("request_id", "outcome", "reservation_id", "total")

