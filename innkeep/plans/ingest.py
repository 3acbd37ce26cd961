"""Loading the raw hotel tables.

Each file is read with its declared schema, conformed (money in whole units, ''
as null) and reduced to distinct rows.  A row is quarantined, with the names of the
rules it breaks, when it breaks a single-row rule of the schema, when its key
occurs in more than one distinct row, or when a foreign key matches no *loaded*
parent row.  Parents are loaded before children and children are checked against
the written parent tables, so a rejected parent takes its orphans with it and each
table's lineage stops at the parents' files.

Every run writes to its own folder and its report last, so a rerun replaces all outputs at
once: readers take the newest run that has a report (``latest_tables``).  A run that is named and
repeated keeps what it has and adds no row twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.operators.quality import rule_conditions
from innkeep.sources.conform import conform
from innkeep.sources.schema import SPECS
from innkeep.sources.store import committed, latest_run, write_once
from innkeep.sources.tables import HotelTables

RULES = "broken_rules"

REPORT_SCHEMA = ("table_name string, rows_read long, distinct_rows long, "
                 "rows_loaded long, rows_rejected long")


def judge_table(name: str, raw: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """Distinct conformed rows of one table with the rules each row breaks."""
    spec = SPECS[name]
    rows = conform(raw, spec).distinct()
    checks = rule_conditions(spec) if spec.stored else []
    pairs = [(f"{k}:{c}", b) for k, c, b in checks]
    df = rows
    if spec.stored:
        key_null = None
        for k in spec.key:
            key_null = F.col(k).isNull() if key_null is None else key_null | F.col(k).isNull()
        versions = F.count(F.lit(1)).over(Window.partitionBy(*spec.key))
        df = df.withColumn("_versions", F.when(key_null, F.lit(1)).otherwise(versions))
        pairs.append((f"duplicate_key:{'|'.join(spec.key)}", F.col("_versions") > 1))
        for fk in spec.foreign_keys:
            flag = f"_has_{fk.column}"
            # Loaded keys are unique and never null; without a distinct() here adaptive
            # execution can split a parent that very many rows refer to.
            parents = loaded[fk.parent].select(F.col(fk.parent_column).alias(fk.column),
                                               F.lit(True).alias(flag))
            df = df.join(parents, fk.column, "left")
            pairs.append((f"orphan:{fk.column}", F.col(fk.column).isNotNull() & F.col(flag).isNull()))
    reasons = F.filter(F.array(*[F.when(b, F.lit(n)) for n, b in pairs]), lambda x: x.isNotNull()) \
        if pairs else F.array().cast("array<string>")
    return df.select(*spec.names, reasons.alias(RULES))


def load_levels() -> list[list[str]]:
    """Tables grouped so that every table's parents sit in an earlier group."""
    depth: dict[str, int] = {}
    for name, spec in SPECS.items():
        depth[name] = 1 + max((depth[fk.parent] for fk in spec.foreign_keys), default=-1)
    levels: dict[int, list[str]] = {}
    for name, d in depth.items():
        levels.setdefault(d, []).append(name)
    return [levels[d] for d in sorted(levels)]


def ingest(spark: SparkSession, tables_dir: str, out_dir: str, parallel: int = 4) -> DataFrame:
    """Loads every table of ``tables_dir`` into ``out_dir``/tables and
    ``out_dir``/quarantine; returns one row of counts per table.

    Tables whose parents are all loaded are processed concurrently, as separate
    Spark jobs submitted from a small thread pool.  Loaded and rejected rows are
    counted from the persisted judgement, not from the written files.
    """
    t = HotelTables(spark, tables_dir)
    loaded: dict[str, DataFrame] = {}
    counts: dict[str, tuple] = {}

    def load_one(name: str) -> None:
        spec = SPECS[name]
        raw = t.raw(name)
        judged = judge_table(name, raw, loaded).persist(StorageLevel.MEMORY_AND_DISK)
        loaded[name] = write_once(judged.where(F.size(RULES) == 0).select(
            *[F.col(f.name).cast(f.dataType) for f in spec.stored_schema.fields]), f"{out_dir}/tables/{name}")
        write_once(judged.where(F.size(RULES) > 0), f"{out_dir}/quarantine/{name}")
        c = judged.agg(F.count(F.lit(1)).alias("d"),
                       F.count(F.when(F.size(RULES) == 0, 1)).alias("ok")).first()
        judged.unpersist()
        counts[name] = (name, raw.count(), c["d"], c["ok"], c["d"] - c["ok"])

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for level in load_levels():
            list(pool.map(load_one, level))
    return write_once(spark.createDataFrame([counts[n] for n in SPECS], REPORT_SCHEMA), f"{out_dir}/report")


def latest_tables(spark: SparkSession, job: str) -> HotelTables:
    """The tables of the newest complete run of the loading job ``job``."""
    run = latest_run(spark, job, "report")
    if run is None:
        raise LookupError(f"{job} has no complete run")
    return HotelTables.from_frames(spark, {
        n: spark.read.schema(s.stored_schema).parquet(committed(spark, f"{run}/tables/{n}")) for n, s in SPECS.items()})
