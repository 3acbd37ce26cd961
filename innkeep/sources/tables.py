"""Typed access to the raw hotel tables.

``HotelTables`` is the bundle every operator takes.  It reads each Parquet file with
its declared schema (never inferred), so a file that drifts from the declaration
fails loudly instead of silently changing types.  Tables can also be supplied as
ready DataFrames, which is how tests and incremental jobs use it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.columns import whole_units
from innkeep.functions.skew import hot_key_rows, hot_keys
from innkeep.sources.schema import SMALL_TABLE_ROWS, SPECS, TableSpec


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Typed scan of one declared table stored as ``<folder>/<name>.parquet``."""
    return spark.read.schema(spec.raw_schema).parquet(f"{folder.rstrip('/')}/{spec.name}.parquet")


def round_money(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Money columns in whole units; all other columns untouched."""
    if not spec.money:
        return df
    return df.withColumns({c: whole_units(c) for c in spec.money if c in df.columns})


class HotelTables:
    """The eleven stored hotel tables plus the booking requests, by name."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._small: dict[str, bool] = {}
        self._hot: dict[tuple, list] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> HotelTables:
        return cls(spark, None, frames)

    def with_table(self, name: str, df: DataFrame) -> HotelTables:
        """A bundle that differs from this one in a single table."""
        frames = dict(self._frames)
        frames[name] = df
        return HotelTables(self.spark, self.folder, frames)

    def raw(self, name: str) -> DataFrame:
        """Rows exactly as delivered, typed by the declaration."""
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not supplied")
            self._frames[name] = read_table(self.spark, self.folder, SPECS[name])
        return self._frames[name]

    def distinct(self, name: str, *cols: str) -> DataFrame:
        """Distinct delivered rows (identical repeats count once), optionally only
        over the listed columns; column pruning reaches the scan either way."""
        df = self.raw(name)
        if cols:
            df = df.select(*cols)
        return df.distinct()

    def keyed(self, name: str, *cols: str) -> DataFrame:
        """The listed columns of the distinct delivered rows, one output row per
        distinct row.  When the table's key determines its rows, only the key and
        the listed columns are read and shuffled."""
        spec = SPECS[name]
        if not cols:
            return self.distinct(name)
        if spec.key_determines_row:
            keep = list(dict.fromkeys([*spec.key, *cols]))
            return self.raw(name).select(*keep).distinct().select(*cols)
        return self.distinct(name).select(*cols)

    def rows(self, name: str, *cols: str) -> DataFrame:
        """Distinct delivered rows (or the listed columns of them, one row per
        distinct row) with money in whole units, text as stored."""
        return round_money(self.keyed(name, *cols), SPECS[name])

    def is_small(self, name: str) -> bool:
        """Whether the delivered table has at most ``SMALL_TABLE_ROWS`` rows, counted
        once per bundle and never past that bound."""
        if name not in self._small:
            self._small[name] = self.raw(name).limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS
        return self._small[name]

    def small(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` (derived from table ``name``) marked for broadcast when the table is
        confirmed small; otherwise left to the planner."""
        return F.broadcast(df) if self.is_small(name) else df

    def hot(self, name: str, column: str) -> list:
        """Values of ``column`` that hold very many delivered rows, counted once per bundle."""
        seen = (name, column, hot_key_rows(self.spark))
        if seen not in self._hot:
            self._hot[seen] = hot_keys(self.raw(name), column)
        return self._hot[seen]

    def ids(self, name: str, column: str) -> DataFrame:
        """Distinct non-null values of one column, named as the column."""
        return self.raw(name).select(column).where(F.col(column).isNotNull()).distinct()