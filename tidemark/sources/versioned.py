"""Tables kept as a sequence of immutable Parquet versions.

Parquet has no row-level ``UPDATE`` or ``DELETE``, so a job that changes a
table writes the whole new content to ``<root>/v=<n>`` and the readers take the
highest complete version (the one with Spark's ``_SUCCESS`` marker).  A plan
never overwrites the folder it reads from, and a crash mid-write leaves the
previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import list_dir, path_exists


def _versions(spark: SparkSession, root: str) -> list[int]:
    found = []
    for name in list_dir(spark, root):
        if name.startswith("v=") and name[2:].isdigit():
            if path_exists(spark, f"{root}/{name}/_SUCCESS"):
                found.append(int(name[2:]))
    return sorted(found)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    versions = _versions(spark, root)
    return f"{root}/v={versions[-1]:06d}" if versions else None


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    path = current_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def read_current_or(spark: SparkSession, root: str, initial: DataFrame, schema: str | None = None) -> DataFrame:
    """The current version of the table at ``root``, or ``initial`` when no version was written yet.

    ``initial`` is the table as first given (e.g. the source Parquet files), so
    a job's first change writes one new version instead of copying the source.
    """
    if current_version_path(spark, root) is None:
        return initial
    return read_current(spark, root, schema)


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None,
            sort_within: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its path."""
    spark = df.sparkSession
    versions = _versions(spark, root)
    # Skip over a half-written folder left by an earlier crash.
    taken = {int(n[2:]) for n in list_dir(spark, root) if n.startswith("v=") and n[2:].isdigit()}
    nxt = max(taken | set(versions) | {0}) + 1
    path = f"{root}/v={nxt:06d}"
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def seed(spark: SparkSession, root: str, df: DataFrame) -> str:
    """Make ``df`` the first version of a table if the table has none yet."""
    path = current_version_path(spark, root)
    return path if path is not None else publish(df, root)
