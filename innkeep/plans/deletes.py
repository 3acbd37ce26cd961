"""Deletes with the declared referential actions, applied to whole tables.

Deleting guests cascades to their payments, service orders and stays, and from the
stays to their room links.  Doomed keys are found with semi joins, parents first,
and every changed table is written as a new version of itself; no kept row then
references a removed guest or stay.  Deleting a room type would set the rooms' type
to null, which the mandatory column refuses; ``set_null_room_types`` shows the rows
that make the delete fail instead of applying it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.skew import skew_safe_join
from innkeep.sources.schema import SPECS
from innkeep.sources.store import ensure_checkpoint_dir, write_once
from innkeep.sources.tables import HotelTables

REPORT_SCHEMA = "table_name string, rows_removed long, rows_kept long"


def guests_without_citizenship(t: HotelTables) -> DataFrame:
    """Guest ids of rows whose citizenship is null or ''."""
    g = t.raw("guests")
    return g.where(F.col("citizenship").isNull() | (F.col("citizenship") == "")) \
        .select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def cascade(t: HotelTables, table: str, doomed: DataFrame) -> dict[str, DataFrame]:
    """Distinct rows of every table the delete reaches, flagged ``_gone``.

    ``doomed`` holds the key values of ``table`` to delete (one column named as its
    key).  Deletion follows the cascading foreign keys breadth-first, parents before
    children; a child reached along several keys is removed when any of them says
    so.  Keys that refuse or set null are not followed (see ``blocked_deletes`` and
    ``set_null_room_types``).
    """
    ensure_checkpoint_dir(t.spark)
    spec = SPECS[table]
    key = spec.key[0]
    gone_keys: dict[str, DataFrame] = {table: doomed.select(key).where(F.col(key).isNotNull())}
    conditions: dict[str, list] = {table: [(key, table, key)]}
    order, frontier = [table], [table]
    while frontier:
        parent = frontier.pop(0)
        for child, child_spec in SPECS.items():
            for fk in child_spec.foreign_keys:
                if fk.parent == parent and fk.on_delete == "cascade":
                    conditions.setdefault(child, []).append((fk.column, parent, fk.parent_column))
                    if child not in order:
                        order.append(child)
                        frontier.append(child)
    order.sort(key=list(SPECS).index)
    flagged: dict[str, DataFrame] = {}
    for name in order:
        rows = t.distinct(name)
        gone = F.lit(False)
        for i, (col, parent, parent_col) in enumerate(conditions[name]):
            mark = f"_g{i}"
            keys = gone_keys[parent].select(F.col(parent_col).alias(col)).distinct() \
                .withColumn(mark, F.lit(True))
            rows = skew_safe_join(rows, keys, col, "left", hot=t.hot(name, col))
            gone = gone | F.coalesce(F.col(mark), F.lit(False))
        rows = rows.select(*t.raw(name).columns, gone.alias("_gone")).checkpoint()
        flagged[name] = rows
        own_key = SPECS[name].key
        if len(own_key) == 1:
            gone_keys[name] = rows.where("_gone").select(own_key[0]).distinct()
    return flagged


def cascade_delete(t: HotelTables, table: str, doomed: DataFrame, out_dir: str) -> DataFrame:
    """Removes the rows of ``table`` whose keys are in ``doomed`` and everything that
    cascades from them; writes each changed table under ``out_dir`` and returns
    removed and kept distinct row counts per table."""
    spark: SparkSession = t.spark
    ensure_checkpoint_dir(spark)
    report = []
    for name, df in cascade(t, table, doomed).items():
        write_once(df.where(~F.col("_gone")).drop("_gone"), f"{out_dir}/{name}")
        c = df.agg(F.count(F.when(F.col("_gone"), 1)).alias("r"),
                   F.count(F.when(~F.col("_gone"), 1)).alias("k")).first()
        report.append((name, c["r"], c["k"]))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def cascade_delete_customers(t: HotelTables, doomed: DataFrame, out_dir: str) -> DataFrame:
    """Removes the guests in ``doomed`` (customer_id) with their payments, service
    orders, stays and the stays' room links."""
    return cascade_delete(t, "guests", doomed, out_dir)


def set_null_room_types(t: HotelTables, doomed_types: Column | None = None) -> DataFrame:
    """Rooms whose type would be set to null by deleting the chosen room types
    (default: names longer than 20 characters); each one breaks the mandatory
    type, so the delete is refused as a whole."""
    cond = doomed_types if doomed_types is not None else F.length("name") > 20
    types = t.distinct("room_types").where(cond).select(F.col("type_id").alias("room_type_id"))
    rooms = t.distinct("rooms").join(types, "room_type_id", "left_semi")
    return rooms.select("room_number", F.col("room_type_id").alias("old_type_id"),
                        F.lit(None).cast("long").alias("room_type_id"),
                        F.lit(True).alias("violates_not_null"))
