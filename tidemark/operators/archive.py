"""Archival of inactive users' activity documents.

A user is archived on a run at ``as_of`` when, among their documents whose
embedded ``user_info.registration_date`` is at or before ``as_of - 30 days``,
the latest ``event_time`` is at or before ``as_of - 14 days`` (both cutoffs
inclusive, time of day kept).  The registration test runs per document
*before* grouping, while the move takes **all** of a chosen user's documents;
so a recent document without a registration date does not protect its user,
and it moves with them.  Documents with a NULL ``user_id`` form one group.

The archive is upserted by ``_id``: supplied columns are set (a supplied NULL
overwrites) and columns only the archive has are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.nested import fit, merge_types
from tidemark.functions.time import as_date, next_midnight_at_or_after, shift_days, wall_clock

REGISTERED_DAYS = 30
INACTIVE_DAYS = 14


def registered_before(docs: DataFrame, as_of, days: int = REGISTERED_DAYS) -> DataFrame:
    """Documents whose registration date is at or before ``as_of - days``; a missing date fails."""
    cutoff = shift_days(wall_clock(as_of), -days)
    return docs.where(F.col("user_info.registration_date") <= cutoff)


def last_activity(docs: DataFrame) -> DataFrame:
    """Greatest non-NULL ``event_time`` per ``user_id`` (NULL user ids form one group)."""
    return docs.groupBy("user_id").agg(F.max("event_time").alias("last_event"))


def inactive_since(last_seen: DataFrame, as_of, days: int = INACTIVE_DAYS) -> DataFrame:
    """Users whose ``last_event`` is at or before ``as_of - days``; a NULL last event is not inactive."""
    cutoff = shift_days(wall_clock(as_of), -days)
    return last_seen.where(F.col("last_event") <= cutoff)


def find_inactive_users(docs: DataFrame, as_of, registered_days: int = REGISTERED_DAYS,
                        inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """``(user_id, last_event)`` of long-registered users with no recent activity."""
    qualifying = registered_before(docs, as_of, registered_days)
    return inactive_since(last_activity(qualifying), as_of, inactive_days)


def collect_document_ids(docs: DataFrame, as_of, registered_days: int = REGISTERED_DAYS,
                         inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Per inactive user, the sorted ids of their documents that passed the registration test.

    The inactive users are chosen first with a partial-aggregated ``max``, so
    id lists are only built for them: an always-active account with a large
    share of all documents never has its ids gathered.
    """
    qualifying = registered_before(docs, as_of, registered_days)
    users = inactive_since(last_activity(qualifying), as_of, inactive_days)
    mine = documents_of_users(qualifying, users)
    return mine.groupBy("user_id").agg(F.array_sort(F.collect_set("_id")).alias("document_ids"))


def documents_of_users(docs: DataFrame, users: DataFrame) -> DataFrame:
    """All documents of the given users, matched null-safely on ``user_id``."""
    u = users.select(F.col("user_id").alias("_uid")).distinct()
    return docs.join(u, docs["user_id"].eqNullSafe(u["_uid"]), "left_semi")


def documents_not_of_users(docs: DataFrame, users: DataFrame) -> DataFrame:
    """All documents except those of the given users (null-safe on ``user_id``)."""
    u = users.select(F.col("user_id").alias("_uid")).distinct()
    return docs.join(u, docs["user_id"].eqNullSafe(u["_uid"]), "left_anti")


def delete_by_key(target: DataFrame, keys: DataFrame, key: str = "_id") -> DataFrame:
    """``target`` without the rows whose ``key`` appears in ``keys``."""
    return target.join(keys.select(key).distinct(), key, "left_anti")


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str = "_id") -> DataFrame:
    """Insert new keys; for a matched key set the supplied columns and keep the others.

    A supplied NULL overwrites.  Columns only ``target`` has keep their values
    for matched keys and are NULL for new ones.  Nested documents keep the fields
    of both sides.  Keys must be unique on both sides.
    """
    t = target.alias("t")
    u = updates.withColumn("_supplied", F.lit(True)).alias("u")
    joined = t.join(u, F.col(f"t.{key}") == F.col(f"u.{key}"), "full_outer")
    supplied = F.col("u._supplied").isNotNull()
    cols = [F.coalesce(F.col(f"u.{key}"), F.col(f"t.{key}")).alias(key)]
    update_cols = [c for c in updates.columns if c != key]
    for c in target.columns:
        if c == key:
            continue
        if c in update_cols:
            old, new = target.schema[c].dataType, updates.schema[c].dataType
            both = merge_types(old, new)
            cols.append(F.when(supplied, fit(F.col(f"u.{c}"), new, both)).otherwise(fit(F.col(f"t.{c}"), old, both)).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    for c in update_cols:
        if c not in target.columns:
            cols.append(F.col(f"u.{c}").alias(c))
    return joined.select(*cols)


def archive_report(users: DataFrame, as_of) -> DataFrame:
    """One row ``(date, archived_users_count)`` when any user was archived, else no row."""
    return (users.agg(F.count(F.lit(1)).alias("archived_users_count"))
            .where(F.col("archived_users_count") > 0)
            .select(F.lit(as_date(as_of).isoformat()).alias("date"), "archived_users_count"))


def first_archive_dates(docs: DataFrame, start, end, registered_days: int = REGISTERED_DAYS,
                        inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """For daily runs at midnight from ``start`` to ``end``, the run that archives each user.

    Returns ``(user_id, archive_date)`` for users some run archives.  Runs in
    turn only remove whole users, so a user's documents stay unchanged until
    the user is archived, and whether a run archives the user depends on the
    user's own documents alone.  The set of documents that pass the
    registration test grows at the run dates ``ceil(registration + 30 days)``;
    between two such dates the latest event is a constant M, and the user
    qualifies from ``ceil(M + 14 days)``.  So each user's first qualifying run
    is found from the user's few join dates with one window, instead of
    replaying every run in turn.
    """
    start_d, end_d = as_date(start), as_date(end)
    start_lit = F.lit(start_d.isoformat()).cast("date")
    end_lit = F.lit(end_d.isoformat()).cast("date")
    reg = F.col("user_info.registration_date")
    joins = docs.where(reg.isNotNull()).select(
        "user_id",
        F.greatest(next_midnight_at_or_after(shift_days(reg, registered_days)), start_lit).alias("join_date"),
        "event_time")
    steps = joins.groupBy("user_id", "join_date").agg(F.max("event_time").alias("step_max"))
    w = Window.partitionBy("user_id").orderBy("join_date")
    running = steps.select(
        "user_id", "join_date",
        F.max("step_max").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("last_event"),
        F.lead("join_date").over(w).alias("next_join"))
    candidate = F.greatest(F.col("join_date"),
                           next_midnight_at_or_after(shift_days(F.col("last_event"), inactive_days)))
    firsts = (running.where(F.col("last_event").isNotNull())
              .select("user_id", candidate.alias("archive_date"), "next_join")
              .where(F.col("next_join").isNull() | (F.col("archive_date") < F.col("next_join")))
              .where(F.col("archive_date") <= end_lit))
    return firsts.groupBy("user_id").agg(F.min("archive_date").alias("archive_date"))
