"""Integrity rules of the declared schema as data-quality scans.

The reception database refuses a bad row at the moment it is inserted.  Delivered files
have been checked by nobody, so each rule here scans a whole table and returns the
keys of the rows that break it, named by table, rule and column.  Every rule is
driven by the table specs in ``innkeep.sources.schema``.

A row key is printed as text: the first column's value, or for the three link tables
both key columns joined by '|' with a null part printed as ''.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.functions.columns import key_text
from innkeep.sources.schema import SPECS, STORED_TABLES, TableSpec
from innkeep.sources.tables import HotelTables

NOT_NULL = "not_null"
LENGTH = "length"
DOMAIN = "domain"
PATTERN = "pattern"
RANGE = "range"
ORPHAN = "orphan"
DUPLICATE_KEY = "duplicate_key"

ROW_CHECKS = (NOT_NULL, LENGTH, DOMAIN, PATTERN, RANGE)

# Range rules: (table, column named in reports, condition that breaks the rule).
def _range_rules(table: str) -> list[tuple[str, Column]]:
    rules = {
        "persons": [("age", lambda: F.col("age") < 18)],
        "rooms": [("floor", lambda: (F.col("floor") < 0) | (F.col("floor") > 9))],
        "reservations": [("departure", lambda: F.col("arrival") > F.col("departure"))],
    }
    return [(c, make()) for c, make in rules.get(table, [])]


def row_key(spec: TableSpec) -> Column:
    """Key text of a row: the first column, or both columns of a link table."""
    return key_text(*spec.key) if len(spec.key) > 1 else key_text(spec.names[0])


def _blank(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def rule_conditions(spec: TableSpec, checks: Iterable[str] = ROW_CHECKS) -> list[tuple[str, str, Column]]:
    """(check, column, broken) for every single-row rule of ``spec``.  A rule whose
    operand is missing passes: a CHECK fails only when it is false."""
    checks = set(checks)
    types = dict(spec.columns)
    out: list[tuple[str, str, Column]] = []
    if NOT_NULL in checks and spec.stored:
        for c in spec.mandatory:
            out.append((NOT_NULL, c, _blank(F.col(c), types[c])))
    if LENGTH in checks:
        for c, w in spec.widths.items():
            out.append((LENGTH, c, F.coalesce(F.length(c) > w, F.lit(False))))
    if DOMAIN in checks:
        for c, allowed in spec.domains.items():
            col = F.col(c)
            out.append((DOMAIN, c, ~_blank(col, types[c]) & ~col.isin(*allowed)))
    if PATTERN in checks:
        for c, pattern in spec.patterns.items():
            text = F.col(c).cast("string")
            out.append((PATTERN, c, ~_blank(text, T.StringType()) & ~text.rlike(pattern)))
    if RANGE in checks:
        for c, broken in _range_rules(spec.name):
            out.append((RANGE, c, F.coalesce(broken, F.lit(False))))
    return out


def row_violations(t: HotelTables, checks: Iterable[str] = ROW_CHECKS,
                   tables: Iterable[str] | None = None) -> DataFrame:
    """table_name, row_key, check_name, column_name for every single-row rule broken,
    one row per distinct combination.  One scan per table covers all its rules."""
    checks = tuple(checks)
    parts = []
    for name in tables or STORED_TABLES:
        spec = SPECS[name]
        conds = rule_conditions(spec, checks)
        if not conds:
            continue
        hits = F.filter(F.array(*[F.when(b, F.struct(F.lit(k).alias("check_name"),
                                                      F.lit(c).alias("column_name")))
                                  for k, c, b in conds]), lambda x: x.isNotNull())
        df = t.raw(name).select(row_key(spec).alias("row_key"), F.explode(hits).alias("h"))
        parts.append(df.select(F.lit(name).alias("table_name"), "row_key",
                               "h.check_name", "h.column_name"))
    return _union(parts).distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violations_of(t: HotelTables, check: str) -> DataFrame:
    """table_name, row_key, column_name for one single-row rule family."""
    return row_violations(t, (check,)).select("table_name", "row_key", "column_name")


def null_violations(t: HotelTables) -> DataFrame:
    return violations_of(t, NOT_NULL)


def length_violations(t: HotelTables) -> DataFrame:
    return violations_of(t, LENGTH)


def domain_violations(t: HotelTables) -> DataFrame:
    return violations_of(t, DOMAIN)


def pattern_violations(t: HotelTables) -> DataFrame:
    return violations_of(t, PATTERN)


def range_violations(t: HotelTables) -> DataFrame:
    return violations_of(t, RANGE)


def duplicate_keys(t: HotelTables, tables: Iterable[str] | None = None) -> DataFrame:
    """Key values occurring in more than one row, with the number of rows and of
    distinct rows among them (1 means identical repeats only).

    Rows are told apart by two 64-bit hashes of all their values, so only keys and hashes
    are shuffled.  Identical copies collapse in the first, map-side combined aggregation: a
    key repeated millions of times costs one row per partition.
    """
    parts = []
    for name in tables or STORED_TABLES:
        spec = SPECS[name]
        df = t.raw(name)
        for k in spec.key:
            df = df.where(F.col(k).isNotNull())
        # A null leaves a hash as it was, so where the nulls are is hashed too.
        values = [v for c in spec.names for v in (F.col(c), F.col(c).isNull())]
        per_row = df.groupBy(*spec.key, F.xxhash64(*values).alias("_hash"),
                             F.xxhash64(F.lit(1), *values).alias("_second_hash")) \
            .agg(F.count(F.lit(1)).alias("n"))
        per_key = per_row.groupBy(*spec.key).agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(per_key.where(F.col("rows") > 1).select(
            F.lit(name).alias("table_name"), key_text(*spec.key).alias("row_key"),
            F.col("rows").cast("long"), F.col("distinct_rows").cast("long")))
    return _union(parts)


def orphan_references(t: HotelTables, tables: Iterable[str] | None = None) -> DataFrame:
    """References that match no row of the parent file (valid or not).  Parent ids are
    not made distinct first: both sides then come straight from a shuffle, and adaptive
    execution splits a parent that very many rows refer to."""
    parts = []
    for name in tables or STORED_TABLES:
        spec = SPECS[name]
        for fk in spec.foreign_keys:
            child = t.raw(name).where(F.col(fk.column).isNotNull()) \
                .select(row_key(spec).alias("row_key"), F.col(fk.column).alias("_ref"))
            parent = t.raw(fk.parent).select(F.col(fk.parent_column).alias("_ref"))
            parts.append(child.join(parent, "_ref", "left_anti").select(
                F.lit(name).alias("table_name"), "row_key", F.lit(fk.column).alias("column_name")))
    return _union(parts).distinct()


def data_quality_report(t: HotelTables) -> DataFrame:
    """Distinct offending row keys per table, rule family and column."""
    rows = row_violations(t).groupBy("table_name", "check_name", "column_name").agg(
        F.count(F.lit(1)).alias("violations"))
    orphans = orphan_references(t).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("violations")).select(
        "table_name", F.lit(ORPHAN).alias("check_name"), "column_name", "violations")
    key_names = F.create_map(*[x for n in STORED_TABLES
                               for x in (F.lit(n), F.lit("|".join(SPECS[n].key)))])
    dups = duplicate_keys(t).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("violations")).select(
        "table_name", F.lit(DUPLICATE_KEY).alias("check_name"),
        key_names[F.col("table_name")].alias("column_name"), "violations")
    return _union([rows, orphans, dups]).select(
        "table_name", "check_name", "column_name", F.col("violations").cast("long"))


def blocked_deletes(t: HotelTables) -> DataFrame:
    """Persons and room types that other rows still reference.

    Deleting a person refuses while a guest or staff row shares its key.  Deleting a
    room type would set the rooms' type to null, which the mandatory column refuses.
    """
    persons = t.ids("persons", "person_id")
    parts = []
    for child, col in (("guests", "customer_id"), ("staff", "personnel_id")):
        refs = t.ids(child, col).withColumnRenamed(col, "person_id")
        parts.append(persons.join(refs, "person_id", "left_semi").select(
            F.lit("persons").alias("table_name"), F.col("person_id").cast("string").alias("row_key"),
            F.lit(child).alias("blocked_by")))
    types = t.ids("room_types", "type_id")
    refs = t.ids("rooms", "room_type_id").withColumnRenamed("room_type_id", "type_id")
    parts.append(types.join(refs, "type_id", "left_semi").select(
        F.lit("room_types").alias("table_name"), F.col("type_id").cast("string").alias("row_key"),
        F.lit("rooms").alias("blocked_by")))
    return _union(parts)
