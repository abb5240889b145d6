"""Numeric and comparison expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guarded_percent(part: Column | str, total: Column | str, decimals: int = 0) -> Column:
    """``100 * part / total`` rounded half to even, and 0.0 when ``total`` is 0 or NULL."""
    part = F.col(part) if isinstance(part, str) else part
    total = F.col(total) if isinstance(total, str) else total
    pct = F.bround(part.cast("double") * F.lit(100.0) / total.cast("double"), decimals)
    return F.when(total > 0, pct).otherwise(F.lit(0.0))


def value_changed(old: Column | str, new: Column | str) -> Column:
    """Null-safe inequality: NULL against a value is a change, NULL against NULL is not."""
    old = F.col(old) if isinstance(old, str) else old
    new = F.col(new) if isinstance(new, str) else new
    return ~old.eqNullSafe(new)
