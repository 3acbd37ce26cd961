"""Coercing delivered values to the stored types.

Money is stored in whole units (halves away from zero) and empty text is a missing
value in the reception database.  Nothing else is repaired: no trimming, no case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.columns import empty_as_null, whole_units
from innkeep.sources.schema import TableSpec


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Money to whole units and '' to null, column order kept."""
    cols = []
    for c in df.columns:
        if c in spec.money:
            cols.append(whole_units(c).alias(c))
        elif c in spec.text_columns:
            cols.append(empty_as_null(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def apply_defaults(df: DataFrame, spec: TableSpec, now=None) -> DataFrame:
    """Fills columns that are absent from ``df`` with their declared defaults; an
    explicit null stays null.  ``pay_time`` defaults to the current time."""
    out = df
    for c, dtype in spec.columns:
        if c in out.columns:
            continue
        if c in spec.defaults:
            out = out.withColumn(c, F.lit(spec.defaults[c]).cast(dtype))
        elif c == "pay_time":
            stamp = now if now is not None else F.date_trunc("second", F.localtimestamp())
            out = out.withColumn(c, F.lit(stamp).cast(dtype) if not hasattr(stamp, "_jc")
                                 else stamp.cast(dtype))
        else:
            out = out.withColumn(c, F.lit(None).cast(dtype))
    return out.select(*spec.names)
