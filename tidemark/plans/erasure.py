"""Erasing everything that is stored about given users, with a receipt of what was removed.

The receipt is written before any table changes and every table is replaced by a
new version without the users, so a run that stopped is finished by calling it again
with the same receipt folder.  Earlier versions of the tables, and the tables they
were first given as, still hold the users until their owner clears them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc_date
from tidemark.operators import rollup
from tidemark.session import pin
from tidemark.sources import versioned


@dataclass(frozen=True)
class UserTable:
    """A versioned table at ``root`` whose rows belong to the user in ``user_col``.

    ``initial`` is the table as first given, used while ``root`` has no version of its own.
    """

    root: str
    user_col: str = "user_id"
    initial: DataFrame | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return versioned.read_current(spark, self.root) if self.initial is None else versioned.read_current_or(spark, self.root, self.initial)

    def of(self, users: DataFrame, how: str) -> DataFrame:
        """The rows of ``users`` (``left_semi``) or all others (``left_anti``), among them those without a user."""
        rows = self.read(users.sparkSession)
        return rows.join(users, rows[self.user_col] == users["erased_id"], how)


def correct_states(states_root: str, events: UserTable, users: DataFrame) -> None:
    """Make the stored daily states count the events of all but ``users``.

    Users cannot be taken out of a sketch, so the states of the dates on which they were
    active are built again from the other events.  All other dates keep their states.
    """
    spark = users.sparkSession
    dates = pin(events.of(users, "left_semi").select(utc_date("event_time").alias("date")).distinct())
    others = events.of(users, "left_anti").join(dates, utc_date("event_time").eqNullSafe(dates["date"]), "left_semi")
    kept = versioned.read_current(spark, states_root).join(dates, F.col("event_date").eqNullSafe(dates["date"]), "left_anti")
    versioned.publish(kept.unionByName(rollup.rollup_states(others)), states_root)


def erase_users(users: DataFrame, tables: dict[str, UserTable], events: str, states_root: str, receipt_root: str) -> DataFrame:
    """Remove all rows of ``users`` (column ``user_id``) from ``tables``; returns the rows removed per table and user.

    ``events`` names the table from which the daily states at ``states_root`` are made.
    They are corrected before it changes, while the dates to correct can still be told.
    A new request takes a new ``receipt_root``; where nothing is left to erase, its receipt is empty.
    """
    spark = users.sparkSession
    ids = pin(users.select(F.col("user_id").alias("erased_id")).distinct())
    if versioned.current_version_path(spark, receipt_root) is None:
        counts = [table.of(ids, "left_semi").groupBy(F.col(table.user_col).alias("user_id")).agg(F.count(F.lit(1)).alias("rows_erased"))
                  .select(F.lit(name).alias("table_name"), "user_id", "rows_erased") for name, table in tables.items()]
        versioned.publish(reduce(DataFrame.unionAll, counts), receipt_root)
    for name, table in tables.items():
        if table.of(ids, "left_semi").isEmpty():
            continue
        if name == events:
            correct_states(states_root, table, ids)
        versioned.publish(table.of(ids, "left_anti"), table.root)
    return versioned.read_current(spark, receipt_root).orderBy("table_name", "user_id")
