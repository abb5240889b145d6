"""Tables kept in hash buckets of a key, so that a keyed change rewrites only the buckets it touches.

Parquet has no row-level ``UPDATE`` or ``DELETE``.  Where rows are upserted,
deleted or marked by key, a table of ``key_bucket`` folders limits the rewriting to
the folders in which changed keys fall; all others keep their files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.partitions import replace_partitions, settle

BUCKET = "key_bucket"


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``root``, dealt to ``buckets`` folders by a hash of the ``key`` columns.

    With more keys than buckets in a change, every bucket is touched: choose many
    buckets where changes are small next to the table.
    """

    root: str
    key: tuple[str, ...]
    buckets: int = 256

    def _dealt(self, rows: DataFrame) -> DataFrame:
        # Equal values hash alike only when their types are equal.
        widened = [F.col(k).cast("bigint") if rows.schema[k].dataType.typeName() in ("byte", "short", "integer") else F.col(k) for k in self.key]
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(*widened), F.lit(self.buckets)).cast("int"))

    def create(self, rows: DataFrame) -> None:
        """Write the first content of the table.  Bucket -1 holds no rows, but the columns of a table without any."""
        rows.limit(0).coalesce(1).write.parquet(f"{self.root}/{BUCKET}=-1")
        self._dealt(rows).hint("rebalance", BUCKET).write.mode("append").partitionBy(BUCKET).parquet(self.root)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, with the columns of all files."""
        return self._stored(spark).drop(BUCKET)

    def _stored(self, spark: SparkSession) -> DataFrame:
        settle(spark, self.root)
        return spark.read.option("mergeSchema", "true").parquet(self.root)

    def change(self, keys: DataFrame, rewrite: Callable[[DataFrame], DataFrame]) -> int:
        """Replace the buckets in which ``keys`` fall by what ``rewrite`` makes of their rows; returns their number.

        ``keys`` has the key columns, null for a null key.  ``rewrite`` must not move rows to
        keys outside ``keys``.  Both are computed more than once: pin what is costly or may change.
        """
        spark = keys.sparkSession
        touched = [row[0] for row in self._dealt(keys.select(*self.key)).select(BUCKET).distinct().collect()]  # at most ``buckets`` numbers
        if touched:
            rows = self._stored(spark).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
            replace_partitions(spark, self.root, [f"{BUCKET}={b}" for b in touched], BUCKET, self._dealt(rewrite(rows)).hint("rebalance", BUCKET))
        return len(touched)
