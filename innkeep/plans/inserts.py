"""Guarded inserts: a batch is conformed, every rule is checked, and the batch is
split into rows to append and rows to quarantine with the names of the rules they
broke.  Nothing aborts the job; a bad row is returned with its reasons instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.ids import dense_ids
from innkeep.functions.skew import hot_keys, skew_safe_join
from innkeep.operators import services
from innkeep.operators.quality import rule_conditions
from innkeep.operators.rooms import flag_reserved_rooms
from innkeep.sources.conform import apply_defaults, conform
from innkeep.sources.schema import PAYMENTS, SERVICE_ORDERS, SPECS, STORED_TABLES
from innkeep.sources.store import ensure_checkpoint_dir, write_once
from innkeep.sources.tables import HotelTables

RULES = "broken_rules"
INSERT_REPORT = "table_name string, rows_inserted long, rows_refused long, rows_flagged long"


def reasons_of(*pairs) -> F.Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]),
                    lambda x: x.isNotNull())


def payment_faults(rows: DataFrame, guests: DataFrame, hot: list) -> tuple[DataFrame, list[tuple[str, F.Column]]]:
    """Conformed payment rows, ready for the rules on values and guests, and those rules.  ``hot``
    lists guests with very many rows."""
    known = guests.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("_guest", F.lit(True))
    return skew_safe_join(rows, known, "customer_id", "left", hot=hot), [
        *[(f"not_null:{c}", F.col(c).isNull())
          for c in ("amount", "method", "status", "currency", "customer_id")],
        ("domain:method", F.col("method").isNotNull()
         & ~F.col("method").isin(*PAYMENTS.domains["method"])),
        ("domain:status", F.col("status").isNotNull()
         & ~F.col("status").isin(*PAYMENTS.domains["status"])),
        ("length:currency", F.coalesce(F.length("currency") > 3, F.lit(False))),
        ("pattern:currency", F.col("currency").isNotNull()
         & ~F.col("currency").rlike(PAYMENTS.patterns["currency"])),
        ("orphan:customer_id", F.col("customer_id").isNotNull() & F.col("_guest").isNull())]


def judge_payments(batch: DataFrame, guests: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Conformed distinct payment rows with the array of rules each one breaks.

    ``stored`` is the payments table already stored (or None when it is empty);
    a payment id already there is refused, so a rerun appends nothing new.
    """
    df, faults = payment_faults(conform(batch.distinct(), PAYMENTS), guests, hot_keys(batch, "customer_id"))
    df = df.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("payment_id")))
    if stored is not None:
        ids = stored.select("payment_id").distinct().withColumn("_stored", F.lit(True))
        df = df.join(ids, "payment_id", "left")
    else:
        df = df.withColumn("_stored", F.lit(None).cast("boolean"))
    reasons = reasons_of(*faults, ("duplicate_key:payment_id", F.col("_versions") > 1),
                       ("exists:payment_id", F.coalesce(F.col("_stored"), F.lit(False))))
    return df.select(*PAYMENTS.names, reasons.alias(RULES))


def append_payments(batch: DataFrame, guests: DataFrame, stored_root: str,
                    quarantine_root: str, batch_label: str,
                    stored: DataFrame | None = None) -> DataFrame:
    """Appends the accepted rows of ``batch`` to the stored payments table at
    ``stored_root`` (one folder per batch) and quarantines the rest; returns the
    rows appended by this batch, read back from storage."""
    ensure_checkpoint_dir(batch.sparkSession)
    judged = judge_payments(batch, guests, stored).checkpoint()
    accepted = judged.where(F.size(RULES) == 0).drop(RULES)
    write_once(judged.where(F.size(RULES) > 0), f"{quarantine_root}/batch={batch_label}")
    return write_once(accepted, f"{stored_root}/batch={batch_label}")


def admit_service_orders(orders: DataFrame, guests: DataFrame, svc: DataFrame,
                         stored_path: str, refused_path: str) -> DataFrame:
    """Writes the distinct orders that pass the status rule as the stored
    guest-service table and the refused ones with their outcome; returns the
    stored table."""
    ensure_checkpoint_dir(orders.sparkSession)
    reqs = services.service_requirements(svc)
    judged = services.judge_orders(orders.distinct(), services.guest_status_summary(guests), reqs) \
        .select(*SERVICE_ORDERS.names, "outcome").checkpoint()
    write_once(judged.where(F.col("outcome") != services.ACCEPTED), refused_path)
    return write_once(services.accepted_orders(judged), stored_path)


# Generic guarded insert and keyed update ----------------------------------------

# Tables whose key the reception database numbers itself when an insert omits it.
IDENTITY_KEYS = {"persons": "person_id", "room_types": "type_id", "payments": "payment_id",
                 "services": "service_id", "reservations": "reservation_id"}


def insert_rows(t: HotelTables, table: str, batch: DataFrame, order_by: str | None = None,
                now=None) -> tuple[DataFrame, DataFrame]:
    """Guarded insert of ``batch`` into ``table`` of ``t``.

    The batch is conformed and omitted columns take their declared defaults; rows that
    are then identical count once.  For a table with an identity key, rows without a key
    are numbered after the largest stored key in the order of the numeric column
    ``order_by``, each as a row of its own.  A row is refused when it breaks a single-row
    rule, shares its key with another batch row or a stored row, references a parent
    row that is not stored, or (service orders) fails the status rule.  Returns
    (accepted rows in the stored types, refused rows with ``broken_rules``); the
    caller appends the accepted rows.
    """
    ensure_checkpoint_dir(t.spark)
    spec = SPECS[table]
    rows = apply_defaults(conform(batch, spec), spec, now)
    ident = IDENTITY_KEYS.get(table)
    if ident is not None and order_by is not None:
        largest = t.raw(table).agg(F.max(ident)).first()[0] or 0
        fresh = dense_ids(rows.where(F.col(ident).isNull()), order_by, int(largest), id_col="_new")
        rows = rows.where(F.col(ident).isNotNull()).distinct().unionByName(
            fresh.withColumn(ident, F.col("_new")).drop("_new"))
    else:
        rows = rows.distinct()
    df, pairs = rows, [(f"{k}:{c}", b) for k, c, b in rule_conditions(spec)]
    for fk in spec.foreign_keys:
        flag = f"_has_{fk.column}"
        parents = t.ids(fk.parent, fk.parent_column).withColumnRenamed(fk.parent_column, fk.column) \
            .withColumn(flag, F.lit(True))
        df = skew_safe_join(df, parents, fk.column, "left", hot=hot_keys(rows, fk.column))
        pairs.append((f"orphan:{fk.column}", F.col(fk.column).isNotNull() & F.col(flag).isNull()))
    df = df.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(*spec.key)))
    pairs.append((f"duplicate_key:{'|'.join(spec.key)}", F.col("_versions") > 1))
    stored_keys = t.raw(table).select(*spec.key).distinct().withColumn("_stored", F.lit(True))
    df = df.join(stored_keys, list(spec.key), "left")
    pairs.append((f"exists:{'|'.join(spec.key)}", F.col("_stored").isNotNull()))
    if table == "service_orders":
        reqs = services.service_requirements(t.distinct("services"))
        df = services.judge_orders(df, services.guest_status_summary(t.distinct("guests")), reqs)
        pairs.append(("status_rule", F.col("outcome") == services.INELIGIBLE))
    judged = df.select(*spec.names, reasons_of(*pairs).alias(RULES)).checkpoint()
    accepted = judged.where(F.size(RULES) == 0).select(
        *[F.col(f.name).cast(f.dataType) for f in spec.stored_schema.fields])
    return accepted, judged.where(F.size(RULES) > 0)


def insert_hotel_rows(batches: HotelTables, out_dir: str) -> DataFrame:
    """Inserts one batch per stored table into an empty database, parents before children.

    Accepted rows go to ``out_dir``/tables and refused ones, with the rules they break, to
    ``out_dir``/refused.  Inserting a room link flags its room as reserved, so rooms are
    stored with their final flags once the links are in (as first accepted they stay under
    ``out_dir``/unflagged).  A rerun into the same folder keeps what is complete and adds
    no row twice.  Returns inserted, refused and flagged rows per table.
    """
    spark = batches.spark
    stored = HotelTables.from_frames(
        spark, {n: spark.createDataFrame([], SPECS[n].stored_schema) for n in STORED_TABLES})
    counts = {}
    for name in STORED_TABLES:
        accepted, refused = insert_rows(stored, name, batches.raw(name))
        n_refused = write_once(refused, f"{out_dir}/refused/{name}").count()
        place = "unflagged" if name == "rooms" else "tables"
        rows = write_once(accepted, f"{out_dir}/{place}/{name}")
        stored = stored.with_table(name, rows)
        counts[name] = (name, rows.count(), n_refused, 0)
    rooms = write_once(flag_reserved_rooms(stored.raw("rooms"), stored.raw("reservation_rooms")),
                       f"{out_dir}/tables/rooms")
    counts["rooms"] = (*counts["rooms"][:3], rooms.where("is_reserved = 1").count())
    return spark.createDataFrame(list(counts.values()), INSERT_REPORT)


def _refuse_repeated(changes: DataFrame, key: list[str]) -> None:
    if changes.groupBy(*key).count().where("count > 1").limit(1).count():
        raise ValueError(f"changes hold a value of {', '.join(key)} more than once")


def update_rows(df: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Keyed update: rows of ``df`` matching a row of ``changes`` on ``key`` take the
    other columns present in ``changes`` (nulls included); all else is unchanged.
    Changes that name a key twice are refused, as either could win."""
    _refuse_repeated(changes, key)
    cols = [c for c in changes.columns if c not in key]
    renamed = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in cols]) \
        .withColumn("_matched", F.lit(True))
    joined = df.join(renamed, key, "left")
    return joined.select(*[F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                           if c in cols else F.col(c) for c in df.columns])


def change_rows(t: HotelTables, table: str, changes: DataFrame) -> tuple[HotelTables, DataFrame]:
    """Guarded update of ``table``: a changed row must pass every rule that a new one must.

    ``changes`` names stored rows by their key and gives values as ``new_<column>``; key
    columns may change as well.  A change is refused, and its row stays as it was, when the
    new row breaks a rule, or when its key is that of another row, stored or changed.
    Changes that name a key twice are an error, as either could win.  Returns the tables
    after the update (changing a room link flags its room as reserved), and the changes with
    ``broken_rules``, empty where the change was made.
    """
    ensure_checkpoint_dir(t.spark)
    spec, key = SPECS[table], list(SPECS[table].key)
    _refuse_repeated(changes, key)
    stored = t.raw(table).distinct()
    types, old_key = dict(stored.dtypes), [f"_old_{k}" for k in key]
    changed = stored.join(changes, key).select(
        *[F.col(k).alias(o) for k, o in zip(key, old_key)],
        *[F.col(f"new_{c}" if f"new_{c}" in changes.columns else c).cast(types[c]).alias(c) for c in spec.names]) \
        .withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*key))).checkpoint()
    in_place = changed.where(" and ".join(f"{k} = {o}" for k, o in zip(key, old_key))).select(*key)
    accepted, refused = insert_rows(t.with_table(table, stored.join(in_place, key, "left_anti")),
                                    table, changed.select(*spec.names))
    passed = accepted.select(*key).withColumn("_passed", F.lit(True))
    reasons = refused.groupBy(*key).agg(F.array_distinct(F.flatten(F.collect_set(RULES))).alias(RULES))
    names = "|".join(key)
    unnamed = F.when(F.col("_copies") > 1, f"duplicate_key:{names}").otherwise(f"not_null:{names}")
    judged = changed.join(passed, key, "left").join(reasons, key, "left").withColumn(
        RULES, F.when(F.col("_passed") & (F.col("_copies") == 1), F.array().cast("array<string>"))
        .otherwise(F.coalesce(RULES, F.array(unnamed)))).checkpoint()
    made = judged.where(F.size(RULES) == 0)
    rows = accepted.join(made.select(*key), key, "left_semi").select(*[F.col(c).cast(types[c]) for c in spec.names])
    replaced = made.select(*[F.col(o).alias(k) for k, o in zip(key, old_key)])
    after = t.with_table(table, stored.join(replaced, key, "left_anti").unionByName(rows))
    if table == "reservation_rooms":
        after = after.with_table("rooms", flag_reserved_rooms(t.raw("rooms"), rows))
    return after, judged.select(*[F.col(o).alias(k) for k, o in zip(key, old_key)],
                                *[F.col(c).alias(f"new_{c}") for c in spec.names if f"new_{c}" in changes.columns], RULES)


def replace_service(t: HotelTables, service_id: int, by: int) -> DataFrame:
    """Moves the orders of a withdrawn service to another one, where the guest exists, doesn't
    hold that one yet and has the status it requires.  Returns every order of the service,
    with the rules that kept it from moving."""
    orders = t.distinct("service_orders").where((F.col("service_id") == service_id) & F.col("customer_id").isNotNull())
    return change_rows(t, "service_orders", orders.select(
        "service_id", "customer_id", F.lit(by).alias("new_service_id")))[1]


def set_null_on_delete(child: DataFrame, fk: str, doomed: DataFrame, parent_key: str) -> DataFrame:
    """Clears ``fk`` in child rows that reference a deleted parent key."""
    gone = doomed.select(F.col(parent_key).alias(fk)).distinct().withColumn("_gone", F.lit(True))
    return child.join(gone, fk, "left").select(
        *[F.when(F.col("_gone"), F.lit(None)).otherwise(F.col(c)).alias(c)
          if c == fk else F.col(c) for c in child.columns])
