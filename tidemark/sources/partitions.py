"""Replacing partition folders of a Parquet table, so that a stop at any moment loses no row.

A change is first written in full to ``<root>-changes/<id>``: the new content of
partitions under ``new``, then a file that names the partitions to replace and to
remove.  From then on it takes effect: folders are swapped by renames, and what
stopped in between is finished by :func:`settle`, which every change runs first.
Partitions that a change does not name keep their files.  Replaced folders stay
under ``old`` until the table's owner clears them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import list_dir, read_small_file, rename, write_small_file

PLAN, DONE = "plan.json", "done"


def settle(spark: SparkSession, root: str) -> None:
    """Finish the changes of the table at ``root`` that were stopped while taking effect."""
    for name in list_dir(spark, f"{root}-changes"):
        change = f"{root}-changes/{name}"
        held = list_dir(spark, change)
        if PLAN in held and DONE not in held:
            _swap(spark, root, change)


def _swap(spark: SparkSession, root: str, change: str) -> None:
    plan = json.loads(read_small_file(spark, f"{change}/{PLAN}"))
    present, new, old = (set(list_dir(spark, folder)) for folder in (root, f"{change}/new", f"{change}/old"))
    for name in plan["replace"]:
        if name in new:  # otherwise it is in place already
            if name in present:
                rename(spark, f"{root}/{name}", f"{change}/old/{name}")
            rename(spark, f"{change}/new/{name}", f"{root}/{name}")
    for name in plan["remove"]:
        if name in present and name not in old:
            rename(spark, f"{root}/{name}", f"{change}/old/{name}")
    write_small_file(spark, f"{change}/{DONE}", "")


def replace_partitions(spark: SparkSession, root: str, names: Iterable[str], column: str, rows: DataFrame | None = None) -> str:
    """Make ``rows`` the content of the partitions ``names`` (``column=value``) of the table at ``root``.

    Named partitions without rows leave the table.  Call :func:`settle` before reading the
    table to compute ``rows``.  Returns the folder that holds the replaced partitions.
    """
    change = f"{root}-changes/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if rows is not None:
        rows.write.partitionBy(column).parquet(f"{change}/new")
    replaced = [name for name in list_dir(spark, f"{change}/new") if name.startswith(f"{column}=")]
    write_small_file(spark, f"{change}/{PLAN}.part", json.dumps({"replace": replaced, "remove": sorted(set(names) - set(replaced))}))
    rename(spark, f"{change}/{PLAN}.part", f"{change}/{PLAN}")
    _swap(spark, root, change)
    return f"{change}/old"

