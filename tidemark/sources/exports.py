"""Dated file exports: CSV with a header, and one-line JSON reports.

CSV settings keep every value intact on a round trip: quotes are escaped by
doubling, outer spaces are not trimmed, NULL is written as an unquoted empty
field and ``''`` as a quoted one (``""``), timestamps keep their microseconds,
and readers accept line breaks inside quoted values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import list_dir, remove_own_folder, rename_many, write_small_file

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", emptyValue="", mode="FAILFAST")


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None, single_file: bool = False) -> None:
    """Write ``df`` as CSV under ``path``; rows are in ``order_by`` order when given.

    By default ``path`` is a folder of ordered parts written in parallel.  With
    ``single_file`` the rows go through one writer into one file named
    ``path``, for consumers that need a single file (the rows of one export
    must then fit one task).  An empty DataFrame still gets the header line.
    """
    if order_by:
        df = df.orderBy(*order_by)
    if not single_file:
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        return
    spark = df.sparkSession
    staging = f"{path}.parts-{uuid.uuid4().hex[:8]}"
    df.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(staging)
    parts = [n for n in list_dir(spark, staging) if n.startswith("part-")]
    rename_many(spark, [(f"{staging}/{parts[0]}", path)])
    remove_own_folder(spark, staging)


def write_header_only_csv(spark: SparkSession, path: str, columns: list[str]) -> None:
    """An export with no rows: a folder holding one part with just the header line."""
    write_small_file(spark, f"{path}/part-00000.csv", ",".join(columns) + "\n")
    write_small_file(spark, f"{path}/_SUCCESS", "")


def read_csv(spark: SparkSession, path: str | list[str], schema: str) -> DataFrame:
    """Read exports back unchanged.

    An unquoted empty field comes back NULL by itself; ``nullValue`` is a fresh
    random text, which no value equals, so that a quoted empty field stays ``''``.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS | {"nullValue": uuid.uuid4().hex}).csv(path)


def write_json_report(df: DataFrame, path: str) -> None:
    """Write a small report DataFrame as JSON lines at ``path``, replacing what was there."""
    df.coalesce(1).write.mode("overwrite").json(path)
