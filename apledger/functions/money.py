"""Money helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(c: Column) -> Column:
    """Round half up to 2 decimals (applied after summing)."""
    return F.round(c, 2)


def sum_cents(c: Column, empty_as_zero: bool = False) -> Column:
    """Sum skipping NULLs, rounded half up to 2 decimals after summing.

    With ``empty_as_zero`` a group with nothing to sum gives 0.0 instead of NULL.
    """
    total = F.round(F.sum(c), 2)
    return F.coalesce(total, F.lit(0.0)) if empty_as_zero else total


def sum_cents_where(cond: Column, c: Column) -> Column:
    """Rounded sum of ``c`` over the rows meeting ``cond``; 0.0 when none."""
    return F.coalesce(F.round(F.sum(F.when(cond, c)), 2), F.lit(0.0))
