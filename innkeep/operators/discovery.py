"""Finding out from the values alone which columns identify rows and which refer to other tables.

For files delivered without declared keys.  A column, or a pair of columns, is a candidate key if
nearly all of its table's rows have a value of their own.  A column refers to a candidate key of
another table if nearly all of its values occur there.

Whole tables are not sorted once for each set of columns.  Sketches leave the few sets that may be
keys.  Where a column's values hardly repeat, one pass groups the rows by it: a value whose rows are
all copies counts once for every set with that column, and only the rows of other values are spelt out.

For references, each column is reduced to its distinct values with their numbers of rows, so a value
that half of all rows have costs one row.  Then all columns meet at once by value, at most one row of
each column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARE = 0.95
#: Distinct values are sketched first (HyperLogLog); only columns that come near are counted.
SKETCH_ERROR = 0.02
SKETCH_BITS = 12
#: So many values may be sent to all tasks.
FEW_VALUES = 100_000


def _spelt(rows: DataFrame) -> DataFrame:
    """All values as texts that stay different when joined to others; null stays null."""
    texts = [F.col(c).cast("string") for c in rows.columns]
    return rows.select(*[F.concat(F.char_length(t).cast("string"), F.lit(":"), t).alias(c) for c, t in zip(rows.columns, texts)])


def _values(name: str, rows: DataFrame, sets: Iterable[tuple[str, ...]]) -> DataFrame:
    """table_name, columns, value: what each set of columns holds, where all of them are filled; no
    columns stand for the whole row."""
    def entry(columns: Iterable[str], value: Column) -> Column:
        return F.struct(F.array(*map(F.lit, columns)).cast("array<string>").alias("columns"), value.alias("value"))

    return _spelt(rows).select(F.lit(name).alias("table_name"), F.explode(F.array(*[
        entry(c, F.concat(*(c or [F.coalesce(x, F.lit("-")) for x in rows.columns]))) for c in sets])).alias("v")) \
        .select("table_name", "v.*").where("value is not null")


def _filled(rows: DataFrame) -> Column:
    """Which columns have a value, one bit for each."""
    return reduce(Column.__add__, [F.when(F.col(c).isNotNull(), 1 << i).otherwise(0).cast("long") for i, c in enumerate(rows.columns)])


def _sketched(tables: Mapping[str, DataFrame], sets: Mapping[str, list[tuple[str, ...]]]) -> dict[str, dict[tuple[str, ...], int]]:
    """About how many distinct values each set of columns has; under no columns, distinct rows."""
    def about(value: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS)), F.lit(0))

    # One row for each table.
    found = reduce(DataFrame.unionByName, [rows.agg(F.array(about(F.xxhash64(_filled(rows), *rows.columns)), *[
        about(F.when(reduce(Column.__and__, [F.col(x).isNotNull() for x in c]), F.xxhash64(*c))) for c in sets[name]]).alias("n"))
        .select(F.lit(name).alias("table_name"), "n") for name, rows in tables.items()]).collect()
    return {r.table_name: dict(zip([(), *sets[r.table_name]], r.n)) for r in found}


def _by_value(rows: DataFrame, column: str) -> DataFrame:
    """Each value of a column, whether its rows are all copies, and which columns they fill."""
    filled = _filled(rows)
    return rows.where(F.col(column).isNotNull()).select(F.col(column).alias("value"), filled.alias("filled"), F.xxhash64(filled, *rows.columns).alias("row")) \
        .groupBy("value").agg(F.min("row").alias("least"), F.max("row").alias("most"), F.max("filled").alias("filled")) \
        .select("value", F.expr("least = most").alias("copies"), "filled")


def candidate_keys(tables: Mapping[str, DataFrame], share: float = SHARE) -> DataFrame:
    """table_name, columns (one or two), distinct_values and table_rows of every candidate key.  A
    row counts for a pair when both columns have a value; repeated rows count once."""
    sets = {name: [c for n in (1, 2) for c in combinations(rows.columns, n)] for name, rows in tables.items()}
    led: dict[tuple[str, str | None], list[tuple[str, ...]]] = {}
    for name, near in _sketched(tables, sets).items():
        likely = [c for c in sets[name] if near[c] >= (share - 5 * SKETCH_ERROR) * max(near[()], 1)]
        leads = sorted((c[0] for c in likely if len(c) == 1), key=lambda c: -near[c,])
        for c in [(), *likely]:
            led.setdefault((name, next((x for x in leads if not c or x in c), None)), []).append(c)
    groups = [_by_value(tables[name], lead).groupBy("copies", "filled").agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit(name).alias("table_name"), F.lit(lead).alias("lead"), "copies", "filled", "n") for name, lead in led if lead]
    # One row for each pattern of filled columns.
    patterns = reduce(DataFrame.unionByName, groups).collect() if groups else []
    counted, parts = [], []
    for (name, lead), columns in led.items():
        rows, own = tables[name], [p for p in patterns if (p.table_name, p.lead) == (name, lead)]
        for c in columns:
            bits = sum(1 << rows.columns.index(x) for x in c)
            counted.append((name, list(c), sum(p.n for p in own if p.copies and p.filled & bits == bits)))
        if lead:
            mixed = sum(p.n for p in own if not p.copies)
            rest = rows.where(F.col(lead).isNull())
            if mixed:
                values = _by_value(rows, lead).where("not copies").select(F.col("value").alias(lead))
                rest = rest.unionByName(rows.join(F.broadcast(values) if mixed <= FEW_VALUES else values.hint("merge"), lead, "left_semi"))
            rows = rest
        parts.append(_values(name, rows, columns))
    exact = reduce(DataFrame.unionByName, parts).distinct().groupBy("table_name", "columns").agg(F.count("*").alias("n")) \
        .unionByName(next(iter(tables.values())).sparkSession.createDataFrame(counted, "table_name string, columns array<string>, n long")) \
        .groupBy("table_name", "columns").agg(F.sum("n").alias("distinct_values"))
    rows = exact.where(F.size("columns") == 0).select("table_name", F.col("distinct_values").alias("table_rows"))
    return exact.where(F.size("columns") > 0).join(F.broadcast(rows), "table_name") \
        .where((F.col("distinct_values") > 0) & (F.col("distinct_values") >= share * F.col("table_rows"))) \
        .select("table_name", "columns", "distinct_values", "table_rows")


def discover_references(tables: Mapping[str, DataFrame], keys: DataFrame, share: float = SHARE) -> DataFrame:
    """Each bigint column with the candidate key of another table that it most likely refers to: of
    those that hold at least ``share`` of its values, by rows, the one with the fewest values, or
    several if they tie.  Only single bigint columns count as keys here."""
    # One row for each candidate key.
    single = {(k.table_name, k.columns[0]): k for k in keys.where(F.size("columns") == 1).collect()}
    columns = [(name, c) for name, rows in tables.items() for c, kind in rows.dtypes if kind == "bigint"]
    parts = []
    for name in dict.fromkeys(name for name, _ in columns):
        rows, own = tables[name], [c for n, c in columns if n == name]
        # A column with a value of its own in every row tells copies from other rows.
        alone = [c for c in rows.columns if (k := single.get((name, c))) and k.distinct_values == k.table_rows]
        if alone:
            rows = rows.select(*dict.fromkeys([next((c for c in alone if c in own), alone[0]), *own]))
        parts.append(rows.distinct().select(F.explode(F.array(*[
            F.struct(F.lit(columns.index((name, c))).alias("c"), F.col(c).alias("value")) for c in own])).alias("v")).select("v.*"))
    counts = reduce(DataFrame.unionByName, parts).where("value is not null").groupBy("c", "value").agg(F.count(F.lit(1)).alias("n"))
    is_key = F.col("c").isin([i for i, c in enumerate(columns) if c in single])
    met = counts.withColumn("keys", F.sort_array(F.collect_list(F.when(is_key, F.col("c"))).over(Window.partitionBy("value")))) \
        .groupBy("c", "keys").agg(F.sum("n").alias("n"))
    # From here on there is one row for each pair of columns; -1 stands for all values of a column.
    met = met.select("c", "n", F.explode(F.concat(F.array(F.lit(-1)), "keys")).alias("k")).groupBy("c", "k").agg(F.sum("n").alias("found_rows"))
    named = keys.sparkSession.createDataFrame(
        [(i, *c, single[c].distinct_values if c in single else None) for i, c in enumerate(columns)],
        "c int, table_name string, column_name string, distinct_values long")
    parents = named.select(F.col("c").alias("k"), F.col("table_name").alias("parent_table"), F.col("column_name").alias("parent_column"), "distinct_values")
    closest = Window.partitionBy("c").orderBy("distinct_values")
    return met.withColumn("filled_rows", F.max(F.when(F.col("k") == -1, F.col("found_rows"))).over(Window.partitionBy("c"))) \
        .join(F.broadcast(named.drop("distinct_values")), "c").join(F.broadcast(parents), "k") \
        .where((F.col("table_name") != F.col("parent_table")) & (F.col("found_rows") >= share * F.col("filled_rows"))) \
        .withColumn("_nth", F.rank().over(closest)).where("_nth = 1") \
        .select("table_name", "column_name", "parent_table", "parent_column", "filled_rows", "found_rows")
