"""Ordered numbering and previous-row lookups that do not pin a hot key to one task.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task; a key holding a third of the data then holds a third of the work.
Both helpers here cut the order column into *buckets* of about equally many
rows and window over ``(key, bucket)`` instead, so no task holds more than one
bucket's share.  What crosses bucket borders (row offsets, the last row of the
previous bucket) is computed on a table with one row per ``(key, bucket)`` and
joined back on the partitioning the big side already has after its window.

Rows with a NULL key form a group of their own: keys are compared as texts that
are never NULL, so that windows and joins can share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts into which the rows are cut; the tables that cross borders hold at most this many rows per key.
BUCKETS = 256


def bucket_bounds(df: DataFrame, order_col: str, buckets: int = BUCKETS) -> list[float]:
    """Values of a numeric column that cut its rows into about equal parts: one pass over that column."""
    shares = [i / buckets for i in range(1, buckets)]
    values = df.select(F.col(order_col).cast("double").alias("value"))
    return sorted(set(values.approxQuantile("value", shares, 0.25 / buckets)))


def _with_bucket(df: DataFrame, keys: Sequence[str], order_col: str, bounds: list[float] | None) -> DataFrame:
    """Add ``_bucket``, which never falls along ``order_col`` (NULL comes first, as in a sort), and the keys as texts."""
    low, high = float("-inf"), float("inf")
    bounds = bucket_bounds(df, order_col) if bounds is None else bounds
    value = F.coalesce(F.col(order_col).cast("double"), F.lit(low))
    parts = Bucketizer(splits=[low, *(bounds or [0.0]), high], inputCol="_order", outputCol="_bucket")
    texts = {name: F.concat(F.col(k).isNotNull().cast("int").cast("string"), F.coalesce(F.col(k).cast("string"), F.lit("")))
             for name, k in zip(_texts(keys), keys)}
    return parts.transform(df.withColumns({**texts, "_order": value})).drop("_order").withColumn("_bucket", F.col("_bucket").cast("int"))


def _texts(keys: Sequence[str]) -> list[str]:
    return [f"_key_{i}" for i in range(len(keys))]


def _join_buckets(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a per-bucket table back on keys and bucket."""
    names = [*_texts(keys), "_bucket"]
    return rows.join(table, names).drop(*names)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], bounds: list[float] | None = None,
                name: str = "row_number", total: str | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... along ``order`` within each group of ``keys``.

    ``keys`` may be empty for one global numbering.  ``total``, if given,
    receives the size of the row's group.  The first column of ``order`` must
    be numeric; ``bounds`` (see :func:`bucket_bounds`) saves finding its
    bucket borders when ``df`` is costly to compute.
    """
    keys = list(keys)
    same = _texts(keys)
    b = _with_bucket(df, keys, order[0], bounds)
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy(*same, "_bucket").orderBy(*order)))
    counts = b.groupBy(*same, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    by_key = Window.partitionBy(*same).orderBy("_bucket")
    offsets = counts.select(
        *same, "_bucket", (F.sum("_cnt").over(by_key) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*same)).alias("_total"))
    out = _join_buckets(local, offsets, keys).withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
    if total:
        out = out.withColumn(total, F.col("_total").cast("long"))
    return out.drop("_local", "_offset", "_total")


def previous_row(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str],
                 bounds: list[float] | None = None, name: str = "prev", drop_repeats: bool = False) -> DataFrame:
    """Add ``name``: a struct of ``cols`` from the previous row of the same key along ``order_col``.

    The first row of a key gets NULL.  The previous row of a bucket's first row
    is the last row of the key's nearest earlier bucket; those last rows come
    out of the same window pass.  With ``drop_repeats``, rows whose previous row
    has the same ``order_col`` value are dropped: they are repeated deliveries
    of that row, which sort next to it.  ``cols`` must then include
    ``order_col``.  ``bounds`` is as in :func:`number_rows`.
    """
    keys = list(keys)
    packed = F.struct(*[F.col(c) for c in cols])
    same = _texts(keys)
    w = Window.partitionBy(*same, "_bucket").orderBy(order_col)
    lagged = (_with_bucket(df, keys, order_col, bounds).withColumn("_prev", F.lag(packed).over(w))
              .withColumn("_is_tail", F.lead(F.lit(1)).over(w).isNull()))
    carry = lagged.where("_is_tail").select(
        *same, "_bucket", F.lag(packed).over(Window.partitionBy(*same).orderBy("_bucket")).alias("_carry"))
    out = (_join_buckets(lagged, carry, keys).withColumn(name, F.coalesce("_prev", "_carry"))
           .drop("_prev", "_carry", "_is_tail"))
    if drop_repeats:
        out = out.where(~F.col(f"{name}.{order_col}").eqNullSafe(F.col(order_col)))
    return out


def running_max(df: DataFrame, keys: Sequence[str], order_col: str, col: str, bounds: list[float] | None = None,
                name: str = "running_max") -> DataFrame:
    """Add ``name``: the greatest ``col`` among the row and those of the same key with a lower ``order_col``.

    NULL until the first value.  Rows equal in ``order_col`` count for each other.
    ``bounds`` is as in :func:`number_rows`.
    """
    keys = list(keys)
    same = _texts(keys)
    b = _with_bucket(df, keys, order_col, bounds)
    local = b.withColumn("_local", F.max(col).over(Window.partitionBy(*same, "_bucket").orderBy(order_col)))
    before = Window.partitionBy(*same).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = b.groupBy(*same, "_bucket").agg(F.max(col).alias("_max")).select(*same, "_bucket", F.max("_max").over(before).alias("_carry"))
    return _join_buckets(local, carry, keys).withColumn(name, F.greatest("_local", "_carry")).drop("_local", "_carry")
