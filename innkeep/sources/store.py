"""Where jobs write, and how written tables are versioned.

No table format with transactional overwrite is assumed, and Spark cannot overwrite a
path it is reading.  So a changed table is written to a new ``version=<label>``
folder under the table's root and read back from there; older versions stay until
an operator removes them.  Labels sort in write order, so the latest version is the
largest label.

Roots come from the session: ``spark.innkeep.warehouse`` if set, otherwise the SQL
warehouse directory.  Lineage is cut with ``DataFrame.checkpoint`` into the folder
the cluster names in ``spark.checkpoint.dir``; only when that is unset is a folder
under the warehouse used.

A job that may have to go on after a stop is given a name in ``spark.innkeep.run``.  Runs of
one name share their folders: what was written completely is kept, what was cut off is
written again beside it and never read.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.innkeep.warehouse"
RUN_CONF = "spark.innkeep.run"


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + ("" if spark.conf.get(WAREHOUSE_CONF, None) else "/innkeep")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one under the warehouse only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    folder = warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def run_label() -> str:
    """A label that sorts after every earlier label and never repeats."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


def run_name(spark: SparkSession) -> str:
    """The run's name from the session, or a label of its own."""
    return spark.conf.get(RUN_CONF, None) or run_label()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """The output folder of a job's run: a fresh one unless the session names the run."""
    return f"{warehouse_root(spark)}/{job}/run={run_name(spark)}"


def write_version(df: DataFrame, table_root: str, label: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_root``; return its path."""
    path = f"{table_root.rstrip('/')}/version={label or run_label()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _fs_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return [str(st.getPath().toString()) for st in found] if found is not None else []


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest committed version, or None when the table has none."""
    markers = _fs_glob(spark, f"{table_root.rstrip('/')}/version=*/_SUCCESS")
    if not markers:
        return None
    return max(markers).rsplit("/", 1)[0]


def read_latest(spark: SparkSession, table_root: str, schema=None) -> DataFrame | None:
    path = latest_version(spark, table_root)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def committed(spark: SparkSession, path: str) -> str | None:
    """Where a complete write to ``path`` is: there, or beside it if a first try was cut off."""
    path = path.rstrip("/")
    markers = _fs_glob(spark, f"{path}/_SUCCESS") or _fs_glob(spark, f"{path}~*/_SUCCESS")
    return min(markers).rsplit("/", 1)[0] if markers else None


def once(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Calls ``write`` with a place for ``path`` unless an earlier run already completed it; returns
    where it is.  Files left by a write that was cut off stay; the new ones go beside them."""
    done = committed(spark, path)
    if done is None:
        done = path.rstrip("/") + (f"~{run_label()}" if _fs_glob(spark, path) else "")
        write(done)
    return done


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` unless an earlier run already committed it there;
    either way continue from the stored copy.  Makes a rerun after a stop idempotent."""
    spark = df.sparkSession
    done = once(spark, path, lambda to: df.write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(to))
    return spark.read.schema(df.schema).parquet(done).select(*df.columns)


def latest_run(spark: SparkSession, job: str, last: str) -> str | None:
    """Folder of the newest run of ``job`` that completed its ``last`` output, None before the first."""
    markers = _fs_glob(spark, f"{warehouse_root(spark)}/{job}/run=*/{last}/_SUCCESS")
    return max(markers).removesuffix(f"/{last}/_SUCCESS") if markers else None


def read_batches(spark: SparkSession, root: str, within: str = "") -> DataFrame | None:
    """All complete batches under ``root`` (of each, the folder ``within``), None if there are none."""
    markers = _fs_glob(spark, f"{root.rstrip('/')}/*/{within + '*/' if within else ''}_SUCCESS")
    return spark.read.parquet(*[m.rsplit("/", 1)[0] for m in markers]) if markers else None
