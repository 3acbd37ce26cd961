"""Amount due, amount paid and balances for every guest at once.

The reception's balance procedure sums stay totals and service prices over
a double left join, so each stay is counted once per service the guest holds and
each price once per stay.  With ``nR`` stays summing to ``R`` and ``nS`` orders
summing to ``S`` that is ``R x max(nS, 1) + S x nR``: the formula is applied to
per-guest aggregates, so the product is never materialised and a guest with many
stays and services costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.columns import sum38, usd_rate, zero_if_null
from innkeep.operators.common import services_small
from innkeep.sources.tables import HotelTables

D38 = "decimal(38,0)"


def stay_totals(t: HotelTables) -> DataFrame:
    """customer_id, n_stays, stay_total, nights per guest from distinct stays."""
    return t.rows("reservations", "customer_id", "total", "arrival", "departure") \
        .groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_stays"),
        sum38(F.col("total")).alias("stay_total"),
        F.sum(F.greatest(F.datediff("departure", "arrival"), F.lit(0))).alias("nights"))


def service_totals(t: HotelTables) -> DataFrame:
    """customer_id, n_orders, order_total per guest: distinct orders priced by their
    service; an unknown service adds nothing but still counts as an order."""
    orders = t.distinct("service_orders").join(
        services_small(t).select("service_id", "price"), "service_id", "left")
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        sum38(F.col("price")).alias("order_total"))


def _charges(t: HotelTables, fan_out: bool) -> DataFrame:
    return _charges_for(t, t.ids("guests", "customer_id"), fan_out)


def _paid_for(t: HotelTables, wanted: DataFrame) -> DataFrame:
    per_guest = t.rows("payments", "customer_id", "amount").groupBy("customer_id") \
        .agg(sum38(F.col("amount")).alias("paid"))
    return wanted.join(per_guest, "customer_id", "left") \
        .select("customer_id", zero_if_null(F.col("paid")).alias("paid"))


def _charges_for(t: HotelTables, guests: DataFrame, fan_out: bool) -> DataFrame:
    df = guests.join(stay_totals(t), "customer_id", "left") \
        .join(service_totals(t), "customer_id", "left")
    r = zero_if_null(F.col("stay_total"))
    s = zero_if_null(F.col("order_total"))
    n_r = F.coalesce(F.col("n_stays"), F.lit(0))
    n_s = F.coalesce(F.col("n_orders"), F.lit(0))
    if fan_out:
        due = r * F.greatest(n_s, F.lit(1)).cast(D38) + s * n_r.cast(D38)
    else:
        due = r + s
    return df.select("customer_id", due.cast(D38).alias("due"), *[
        F.col(c) for c in ("n_stays", "nights", "n_orders")])


def customer_charges(t: HotelTables, fan_out: bool = True) -> DataFrame:
    """Amount due per guest.  ``fan_out=True`` reproduces the stays-by-services
    product of the balance procedure; ``False`` counts each stay and service once."""
    return _charges(t, fan_out).select("customer_id", "due")


def customer_paid(t: HotelTables, completed_only: bool = False) -> DataFrame:
    """Amount paid per guest: every payment of any status and currency, added
    unconverted; with ``completed_only`` only status exactly 'Completed'."""
    pays = t.rows("payments", "customer_id", "amount", "status")
    if completed_only:
        pays = pays.where(F.col("status") == "Completed")
    per_guest = pays.groupBy("customer_id").agg(sum38(F.col("amount")).alias("paid"))
    return t.ids("guests", "customer_id").join(per_guest, "customer_id", "left") \
        .select("customer_id", zero_if_null(F.col("paid")).alias("paid"))


def _payment_stats(t: HotelTables) -> DataFrame:
    return t.rows("payments", "customer_id", "amount", "currency").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        sum38(F.col("amount")).alias("paid"),
        F.sum(F.col("amount") * usd_rate("currency")).cast("decimal(38,1)").alias("usd_paid"))


def customer_balances(t: HotelTables, ids: DataFrame | None = None) -> DataFrame:
    """Due, paid and balance for every guest that has a persons row.

    With ``ids`` (a customer_id column) the balance is computed for those ids as
    the balance procedure would be called for each: any id with a persons row gets
    a row (a staff member owes and paid 0), and unknown ids are left out.
    """
    persons = t.keyed("persons", "person_id", "name", "surname") \
        .withColumnRenamed("person_id", "customer_id")
    if ids is None:
        due = customer_charges(t)
        paid = customer_paid(t)
    else:
        wanted = ids.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
        due = _charges_for(t, wanted, True).select("customer_id", "due")
        paid = _paid_for(t, wanted)
    return due.join(paid, "customer_id").join(persons, "customer_id").select(
        "customer_id", "name", "surname", "due", "paid",
        (F.col("due") - F.col("paid")).cast(D38).alias("balance"))


def balance_statements(balances: DataFrame) -> DataFrame:
    """The three printed statement lines of each balance, as rows."""
    who = F.concat(F.lit("Customer "), F.coalesce("name", F.lit("")), F.lit(" "),
                   F.coalesce("surname", F.lit("")))
    lines = F.array(
        F.struct(F.lit(1).alias("line_no"),
                 F.concat(who, F.lit(" have total orders on: $"), F.col("due").cast("string"))
                 .alias("line")),
        F.struct(F.lit(2).alias("line_no"),
                 F.concat(who, F.lit(" paid: $"), F.col("paid").cast("string")).alias("line")),
        F.struct(F.lit(3).alias("line_no"),
                 F.concat(who, F.lit(" have to pay: $"), F.col("balance").cast("string"))
                 .alias("line")))
    return balances.select("customer_id", F.inline(lines))


def customer_360(t: HotelTables) -> DataFrame:
    """One wide profile row per guest with a persons row."""
    people = t.keyed("guests", "customer_id", "status").join(
        t.keyed("persons", "person_id", "name", "surname", "contact_number")
        .withColumnRenamed("person_id", "customer_id"), "customer_id")
    charges = _charges(t, True)
    pays = _payment_stats(t)
    df = people.join(charges, "customer_id", "left").join(pays, "customer_id", "left")
    paid = zero_if_null(F.col("paid"))
    return df.select(
        "customer_id", "name", "surname", "contact_number", "status",
        F.coalesce("n_stays", F.lit(0)).cast("long").alias("stays"),
        F.coalesce("nights", F.lit(0)).cast("long").alias("nights"),
        F.coalesce("n_orders", F.lit(0)).cast("long").alias("services"),
        F.coalesce("n_payments", F.lit(0)).cast("long").alias("payments"),
        F.col("due").cast(D38).alias("due"),
        paid.alias("paid"),
        (F.col("due") - paid).cast(D38).alias("balance"),
        zero_if_null(F.col("usd_paid"), "decimal(38,1)").alias("usd_paid"))
