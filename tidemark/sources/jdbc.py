"""Relational tables read over JDBC, scanned in parallel by ranges of a numeric column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Partitioning:
    """How to split a JDBC scan: ``num_partitions`` ranges of ``column`` between the bounds."""

    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int


def read_jdbc_table(spark: SparkSession, url: str, table: str, columns: list[str],
                    partitioning: Partitioning | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Scan the chosen ``columns`` of ``table``; Spark pushes the projection and filters into the query."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partitioning is not None:
        reader = (reader.option("partitionColumn", partitioning.column)
                  .option("lowerBound", str(partitioning.lower_bound))
                  .option("upperBound", str(partitioning.upper_bound))
                  .option("numPartitions", str(partitioning.num_partitions)))
    return reader.load().select(*columns)
