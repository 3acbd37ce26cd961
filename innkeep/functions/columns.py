"""Column expressions shared by the operators.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from innkeep.sources.schema import USD_RATES


def whole_units(c: Column | str) -> Column:
    """Money in whole units, halves away from zero (10.50 -> 11, -2.50 -> -3)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 0).cast("decimal(18,0)")


def empty_as_null(c: Column | str) -> Column:
    """Empty text is a missing value in the reception database."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def key_text(*cols: str) -> Column:
    """A row key as text: one column's decimal value, or two parts joined by '|'
    with a null part printed as ''."""
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def usd_rate(currency: Column | str, rates: dict[str, str] | None = None) -> Column:
    """Conversion rate to US dollars by exact currency code; anything else is 1.
    Rates are decimal text with at most one decimal place."""
    currency = F.col(currency) if isinstance(currency, str) else currency
    expr = None
    for code, rate in (rates or USD_RATES).items():
        value = F.lit(Decimal(rate)).cast("decimal(2,1)")
        expr = (F.when(currency == code, value) if expr is None
                else expr.when(currency == code, value))
    return expr.otherwise(F.lit(Decimal("1")).cast("decimal(2,1)"))


def sum38(c: Column) -> Column:
    """Exact decimal sum widened to the reporting type."""
    return F.sum(c).cast("decimal(38,0)")


def zero_if_null(c: Column, dtype: str = "decimal(38,0)") -> Column:
    return F.coalesce(c, F.lit(0).cast(dtype))
