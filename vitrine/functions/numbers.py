"""Numeric helpers: rounding, percentages, truncation and stable means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round2(x: Column | str) -> Column:
    """Round to 2 decimals: scale by 100, round half away from zero, unscale.

    ``round(1.005, 2)`` would give 1.01 from the decimal text; scaling first
    works on the binary value (100.49999...), giving 1.0.
    """
    return F.round(_c(x).cast("double") * F.lit(100.0), 0) / F.lit(100.0)


def percent(part: Column | str, whole: Column | str) -> Column:
    """True division times 100, in that order (``part / whole * 100``)."""
    return _c(part).cast("double") / _c(whole).cast("double") * F.lit(100.0)


def guarded_percent(part: Column | str, whole: Column | str) -> Column:
    """``percent`` when the whole is positive, else 0 (also for a null whole)."""
    return F.when(_c(whole) > 0, percent(part, whole)).otherwise(F.lit(0.0))


def truncate_to_long(x: Column | str) -> Column:
    """Truncate toward zero to BIGINT; NaN and null give null."""
    x = _c(x)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x).cast("long")


def stable_mean(x: Column | str) -> Column:
    """Mean of the non-null values, summed exactly as DECIMAL.

    A double sum depends on the order rows are added, so repartitioning could
    move a mean across a rounding tie; an exact decimal sum cannot.
    """
    x = _c(x)
    total = F.sum(x.cast("decimal(30,6)")).cast("double")
    return total / F.count(x).cast("double")


def sum_or_zero(x: Column | str) -> Column:
    """Sum as double that is 0 when every value is null."""
    return F.coalesce(F.sum(_c(x).cast("double")), F.lit(0.0))


def horizontal_sum(*cols: Column | str) -> Column:
    """Add columns within a row, treating null as 0."""
    total = None
    for c in cols:
        term = F.coalesce(_c(c), F.lit(0))
        total = term if total is None else total + term
    return total
