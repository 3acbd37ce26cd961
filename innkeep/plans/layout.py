"""Clustered layouts, the counterpart of indexes on arrival date and phone number.

Parquet keeps min/max statistics per row group, and Spark pushes date and
string-prefix filters into the reader.  Range-partitioning the rows by the filter
column and sorting within each file gives every file and row group a narrow value
range, so a filter skips the groups that cannot match; stays are additionally split
into one folder per arrival year, which a year filter prunes before any file opens.

Sorting serves one filter only.  For two, rows are laid out as a grid: stripes of one column's
values, each cut into cells by the other's.  A value of the first column lies in one stripe, a value
of the second in one cell of every stripe.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.sources.schema import RESERVATIONS
from innkeep.sources.store import write_once
from innkeep.sources.tables import HotelTables, round_money


def write_clustered(df: DataFrame, path: str, by: str, partition_by: str | None = None,
                    files: int | None = None) -> DataFrame:
    """Writes ``df`` range-partitioned and sorted by ``by`` (optionally split into
    folders by ``partition_by``), unless that is done already; returns the stored copy."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartitionByRange(n, F.col(by).asc_nulls_last()).sortWithinPartitions(
        *([partition_by] if partition_by else []), by)  # the writer keeps this order in every folder
    return write_once(laid, path, [partition_by] if partition_by else None)


def cluster_reservations_by_arrival(t: HotelTables, path: str) -> DataFrame:
    """Distinct stays (money in whole units) laid out by arrival year and date."""
    stays = round_money(t.distinct("reservations"), RESERVATIONS) \
        .withColumn("arrival_year", F.year("arrival"))
    return write_clustered(stays, path, "arrival", partition_by="arrival_year").select(*RESERVATIONS.names)


def stays_arriving(spark: SparkSession, path: str, first: date, last: date) -> DataFrame:
    """Stays of the layout at ``path`` that arrive from ``first`` to ``last``; opens only the
    folders of those years."""
    return spark.read.parquet(path).where(
        F.col("arrival_year").between(first.year, last.year) & F.col("arrival").between(first, last)) \
        .select(*RESERVATIONS.names)


def cluster_persons_by_phone(t: HotelTables, path: str) -> DataFrame:
    """Distinct persons laid out by contact number."""
    return write_clustered(t.distinct("persons"), path, "contact_number")


GRID_SIDE = 16
#: More stays make more cells, not larger ones.
CELL_ROWS = 1_000_000


def _cuts(column: str, parts: int) -> Column:
    """Values that cut a column into parts of about equally many rows."""
    return F.array_distinct(F.percentile_approx(column, [i / parts for i in range(1, parts)], 100 * parts))


def _place(column: Column, cuts: Column) -> Column:
    """How many of the cuts lie below a value; 0 for null.  Equal values are never parted."""
    return F.coalesce(F.size(F.filter(cuts, lambda c: c < column)), F.lit(0))


def write_grid(df: DataFrame, path: str, by: str, then: str) -> DataFrame:
    """Writes ``df`` with one file for each cell of a grid over two columns; returns the stored copy
    with its ``file_number``."""
    side = max(GRID_SIDE, round((df.count() / CELL_ROWS) ** 0.5))
    stripes = df.withColumn("_stripe", _place(F.col(by), F.lit(df.agg(_cuts(by, side)).first()[0] or []).cast(f"array<{dict(df.dtypes)[by]}>")))
    # One row for each stripe.
    cuts = F.broadcast(stripes.groupBy("_stripe").agg(_cuts(then, side).alias("_cuts")))
    cells = stripes.join(cuts, "_stripe").withColumn(
        "file_number", (F.col("_stripe") * side + _place(F.col(then), F.coalesce("_cuts", F.array()))).cast("long"))
    return write_once(cells.drop("_stripe", "_cuts").repartition("file_number").sortWithinPartitions("file_number", by, then),
                      path, ["file_number"])


def layout_by_arrival_and_guest(t: HotelTables, path: str) -> DataFrame:
    """Distinct stays laid out by arrival and guest; returns what each file holds, which tells the
    files that a search has to read."""
    stored = write_grid(round_money(t.distinct("reservations"), RESERVATIONS), path, "arrival", "customer_id")
    return stored.groupBy("file_number").agg(
        F.count("*").alias("stays"), F.min("arrival").alias("first_arrival"), F.max("arrival").alias("last_arrival"),
        F.min("customer_id").alias("first_customer"), F.max("customer_id").alias("last_customer"))
