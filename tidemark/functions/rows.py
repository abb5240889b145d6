"""Columns that are computed once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns whose expressions are evaluated once per row, however often they are used.

    Plain projections that follow each other are merged, which repeats an expression
    at every use.  The columns of a generator are not.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
