"""Merging a feed of new and corrected payments into the stored ones.

Every delivery is a version of its payment, and a later delivery is a newer version.  A version that
breaks a rule is refused as if it had never come.  The merged table keeps, with each payment, the
delivery it comes from, so the newest version wins whatever has been merged before: the feed may
come in any batches, in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.skew import hot_keys
from innkeep.plans.inserts import RULES, payment_faults, reasons_of
from innkeep.sources.conform import conform
from innkeep.sources.schema import PAYMENT_DELIVERIES, PAYMENTS
from innkeep.sources.store import ensure_checkpoint_dir, write_once


def judge_deliveries(feed: DataFrame, guests: DataFrame) -> DataFrame:
    """Conformed deliveries with the rules on values and guests that each one breaks."""
    rows, faults = payment_faults(conform(feed, PAYMENT_DELIVERIES), guests, hot_keys(feed, "customer_id"))
    return rows.select(*PAYMENT_DELIVERIES.names, reasons_of(*faults).alias(RULES))


def newest_versions(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per payment of either table: its newest version.  Payments stored without a
    ``delivery_id`` are older than any delivery."""
    columns = [*PAYMENTS.names, "delivery_id"]
    both = stored.unionByName(accepted.select(*columns), allowMissingColumns=True)
    others = [c for c in columns if c != "payment_id"]
    newest = F.max(F.struct(F.col("delivery_id").isNotNull().alias("fed"), F.col("delivery_id").alias("order"), *others))
    return both.groupBy("payment_id").agg(newest.alias("v")).select("payment_id", *[f"v.{c}" for c in others])


def upsert_payments(stored: DataFrame, feed: DataFrame, guests: DataFrame, merged_path: str, refused_path: str) -> DataFrame:
    """Writes the payments after merging ``feed`` as a new version of the ``stored`` table, and the
    refused deliveries with the rules they break; returns the new version."""
    ensure_checkpoint_dir(feed.sparkSession)
    judged = judge_deliveries(feed, guests).checkpoint()
    write_once(judged.where(F.size(RULES) > 0), refused_path)
    return write_once(newest_versions(stored, judged.where(F.size(RULES) == 0)), merged_path)
