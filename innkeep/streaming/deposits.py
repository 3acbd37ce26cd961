"""Booking requests backed by money: two streams matched within a time span.

A request waits for the payments that its guest sends within two weeks.  Requests and payments
arrive as one stream of events, so each micro-batch sees how far both have come.  What may still
match is carried from batch to batch as a table: requests whose wait has not ended, and payments
that such a request or a later one may claim.  Everything else is forgotten, but for the ids of
payments seen, as a payment may be delivered again at any time.

A guest with very many requests and payments costs no pair of both: money is summed along the
guest's time line, and a request takes the difference between the end and the start of its wait.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.columns import whole_units
from innkeep.functions.running import running_sums
from innkeep.sources.store import committed, read_batches, write_once

WAIT = dt.timedelta(days=14)
RESULT = "request_id long, customer_id long, payments long, deposit decimal(38,0)"


def match_deposits(requests: DataFrame, payments: DataFrame, wait: dt.timedelta = WAIT) -> DataFrame:
    """request_id, customer_id, payments, deposit: number and sum of the payments that the guest
    sent from the time of the request to the end of its wait, both included.

    ``requests`` and ``payments``: id, at, customer_id, the latter with amount.  Ids are unique, and
    no time or guest is null.
    """
    nothing = F.lit(0).cast("decimal(18,0)").alias("amount")
    points = payments.select("customer_id", "at", F.lit(1).alias("turn"), F.lit(None).cast("long").alias("id"), F.lit(1).alias("n"),
                             F.coalesce("amount", F.lit(0)).cast("decimal(18,0)").alias("amount"))
    # At equal times a wait begins before the payments and ends after them.
    for turn, at in ((0, F.col("at")), (2, F.col("at") + F.lit(wait))):
        points = points.unionByName(requests.select(
            "customer_id", at.alias("at"), F.lit(turn).alias("turn"), "id", F.lit(0).alias("n"), nothing))
    points = points.withColumn("day", F.to_date("at"))
    for value in ("n", "amount"):
        points = running_sums(points, "customer_id", "day", ["at", "turn"], value, f"{value}_so_far")
    sign = F.when(F.col("turn") == 2, 1).otherwise(-1)
    return points.where("turn != 1").groupBy(F.col("id").alias("request_id"), "customer_id").agg(
        F.sum(sign * F.col("n_so_far")).cast("long").alias("payments"),
        F.sum(sign * F.col("amount_so_far")).cast("decimal(38,0)").alias("deposit"))


def events(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Both streams as kind, id, at, customer_id, amount.  A payment delivered again comes again as
    it was at first."""
    first = deliveries.where("payment_id is not null and delivered_at is not null").groupBy("payment_id").agg(F.min(F.struct(
        "delivered_at", "delivery_id", "customer_id", whole_units("amount").alias("amount"))).alias("p"))
    return requests.where("requested_at is not null").select(
        F.lit("request").alias("kind"), F.col("request_id").alias("id"), F.col("requested_at").alias("at"),
        "customer_id", F.lit(None).cast("decimal(18,0)").alias("amount")).unionByName(first.select(
            F.lit("payment").alias("kind"), F.col("payment_id").alias("id"), F.col("p.delivered_at").alias("at"),
            "p.customer_id", "p.amount"))


def run_request_deposits(spark: SparkSession, requests: DataFrame, deliveries: DataFrame, out_dir: str,
                         wait: dt.timedelta = WAIT) -> DataFrame:
    """Matches arriving requests with arriving payments; returns those whose wait has ended.

    Each stream must arrive in order of time, but one may run ahead of the other.  A wait has ended
    once both streams have passed it.  Requests without a time or a guest are left out.
    """
    def place(name: str, batch_id: int) -> str:
        return f"{out_dir}/{name}/batch_id={batch_id:012d}"

    def with_last(df: DataFrame, name: str, batch_id: int) -> DataFrame:
        last = committed(spark, place(name, batch_id - 1)) if batch_id else None
        return df if last is None else df.unionByName(spark.read.schema(df.schema).parquet(last))

    def sink(df: DataFrame, batch_id: int) -> None:
        arrived = write_once(df, place("arrived", batch_id))
        newest = write_once(with_last(arrived.select("kind", "at"), "newest", batch_id)
                            .groupBy("kind").agg(F.max("at").alias("at")), place("newest", batch_id))
        reached = {r.kind: r["at"] for r in newest.collect()}  # one row for each kind
        known = with_last(arrived.where("customer_id is not null"), "waiting", batch_id).dropDuplicates(["kind", "id"])
        asked, paid = known.where("kind = 'request'"), known.where("kind = 'payment'")
        over = F.col("at") < F.lit(min(reached.values()) - wait) if len(reached) == 2 else F.lit(False)
        write_once(match_deposits(asked.where(over), paid, wait), place("deposits", batch_id))
        waiting = asked.where(~over)
        oldest = min(filter(None, (waiting.agg(F.min("at")).first()[0], reached.get("request"))), default=None)
        claimable = paid if oldest is None else paid.where(F.col("at") >= F.lit(oldest))
        write_once(waiting.unionByName(claimable), place("waiting", batch_id))

    events(requests, deliveries).writeStream.outputMode("update").foreachBatch(sink) \
        .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    found = read_batches(spark, f"{out_dir}/deposits")
    return spark.createDataFrame([], RESULT) if found is None else found.select("request_id", "customer_id", "payments", "deposit")
