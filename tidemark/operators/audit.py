"""Field-level audit of a users table, from its change feed.

The change feed holds one row per stored version: ``id``, ``seq`` (orders the
versions of an id), the fields ``name``, ``email`` and ``role``, and who wrote
the version and when.  An id's lowest ``seq`` is its insert; each later version
is an update of the one before it.  Only updates are audited, one row per field
whose value changed, compared null-safely and byte for byte (case, spaces and
Unicode normalisation forms all count; ``''`` differs from NULL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import value_changed
from tidemark.functions.time import date_literal, shift_days, wall_clock
from tidemark.operators.numbering import number_rows, previous_row

FIELDS = ("name", "email", "role")
AUDIT_COLUMNS = ("id", "user_id", "changed_at", "changed_by", "field_changed", "old_value", "new_value")


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per ``(id, seq)``; repeated deliveries of a version are copies."""
    return versions.dropDuplicates(["id", "seq"])


def pair_versions(versions: DataFrame, fields: Sequence[str] = FIELDS, bounds: list[float] | None = None) -> DataFrame:
    """Each update with the version it replaced, as ``old_*``/``new_*`` columns.

    The previous version is found with :func:`previous_row`, which splits an id
    with very many versions over several tasks.  Repeated deliveries of a
    version (rows equal in ``seq``) are dropped there, next to their copy.
    """
    with_prev = previous_row(versions, ["id"], "seq", ["seq", *fields], bounds, drop_repeats=True)
    pairs = with_prev.where(F.col("prev").isNotNull())
    cols = [F.col("id"), F.col("prev.seq").alias("old_seq"), F.col("seq").alias("new_seq")]
    for f in fields:
        cols += [F.col(f"prev.{f}").alias(f"old_{f}"), F.col(f).alias(f"new_{f}")]
    return pairs.select(*cols, "updated_at", "changed_by")


def field_changes(pairs: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Zero to ``len(fields)`` rows per update pair, one per changed field.

    Generated in one pass: an array of candidate changes, filtered and exploded,
    rather than one scan and union per field.
    """
    candidates = F.array(*[
        F.struct(F.lit(i).alias("field_rank"), F.lit(f).alias("field_changed"),
                 F.col(f"old_{f}").alias("old_value"), F.col(f"new_{f}").alias("new_value"))
        for i, f in enumerate(fields)])
    changed = F.filter(candidates, lambda c: value_changed(c["old_value"], c["new_value"]))
    return (pairs.select("id", "new_seq", "updated_at", "changed_by", F.inline(changed))
            .select(F.col("id").alias("user_id"), F.col("new_seq").alias("seq"), "field_rank",
                    "field_changed", "old_value", "new_value", "updated_at", "changed_by"))


def audit_rows(versions: DataFrame, fields: Sequence[str] = FIELDS, bounds: list[float] | None = None) -> DataFrame:
    """Audit rows without ids: ``user_id, seq, field_rank, changed_at, changed_by, field_changed, old, new``."""
    changes = field_changes(pair_versions(versions, fields, bounds), fields)
    return changes.select("user_id", "seq", "field_rank", F.col("updated_at").alias("changed_at"),
                          "changed_by", "field_changed", "old_value", "new_value")


def assign_ids(rows: DataFrame, start_id: int = 1, bounds: list[float] | None = None) -> DataFrame:
    """Give rows ids ``start_id, start_id + 1, ...`` in ``(seq, field_rank)`` order, without gaps.

    A global ``row_number`` would run in one task; :func:`number_rows` numbers
    within ``seq`` buckets and adds the counts of earlier buckets instead.
    ``bounds`` (those of the change feed the rows came from) saves computing
    the rows once just to find the bucket borders.
    """
    numbered = number_rows(rows, [], ["seq", "field_rank"], bounds, name="_n")
    return numbered.withColumn("id", (F.col("_n") + F.lit(start_id - 1)).cast("long")).drop("_n")


def derived_ids(rows: DataFrame, seq_base: int = 0) -> DataFrame:
    """Add ``id = (seq - seq_base) * 4 + field_rank + 1``: distinct, positive, stable ids.

    Each update has one ``seq`` and at most three changed fields, so the ids
    never collide; they need no shuffle, and auditing a version again gives
    the same ids.  ``seq_base`` must be at most the lowest ``seq`` (0 when
    sequence numbers are non-negative).  :func:`assign_ids` gives dense ids
    in the same order instead.
    """
    return rows.withColumn("id", ((F.col("seq") - F.lit(seq_base)) * 4 + F.col("field_rank") + 1).cast("long"))


def audit_changes(versions: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Audit log rows shaped like the ``users_audit`` table, with ids from :func:`derived_ids`."""
    lowest = versions.agg(F.min("seq")).first()[0] or 0
    return derived_ids(audit_rows(versions, fields), min(0, lowest)).select(*AUDIT_COLUMNS)


def field_history(versions: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Every value that each field of each user held, in order.

    ``step`` 0 is the value of the first version, ``step`` n the value after
    the field's n-th audited change, with the time and account of that change.
    """
    changes = number_rows(audit_rows(versions, fields), ["user_id", "field_changed"], ["seq"], name="step")
    first = versions.groupBy("id").agg(F.min_by(F.struct(*fields), "seq").alias("v"))
    begin = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"v.{f}").alias("value")) for f in fields]))
    return first.select(F.col("id").alias("user_id"), begin).select(
        "user_id", "field", F.lit(0).alias("step"), "value",
        F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("string").alias("changed_by"),
    ).union(changes.select("user_id", "field_changed", F.col("step").cast("int"), "new_value", "changed_at", "changed_by"))


def history_differences(history: DataFrame, current: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Fields whose last value in ``history`` is not the one in the ``current`` users table."""
    last = history.groupBy("user_id", "field").agg(F.max_by(F.struct("value"), "step").alias("last"))
    now = F.inline(F.array(*[F.struct(F.lit(f).alias("_field"), F.col(f).alias("current_value")) for f in fields]))
    users = current.select(F.col("id").alias("_id"), now)
    joined = last.join(users, F.col("user_id").eqNullSafe(F.col("_id")) & (F.col("field") == F.col("_field")), "full_outer")
    return (joined.where(F.col("last").isNull() | F.col("_field").isNull() | ~F.col("last.value").eqNullSafe(F.col("current_value")))
            .select(F.coalesce("user_id", "_id").alias("user_id"), F.coalesce("field", "_field").alias("field"),
                    F.col("last.value").alias("history_value"), "current_value"))


def undo_changes(versions: DataFrame, account: str, fields: Sequence[str] = FIELDS) -> DataFrame:
    """The users table without the changes that ``account`` made; changes by others stay.

    Each field gets the value of its latest change by anyone else, or that of
    the first version.  ``fields_undone`` counts the fields that differ from now.
    """
    others = audit_rows(versions, fields).where(~F.col("changed_by").eqNullSafe(F.lit(account)))
    kept = others.groupBy(F.col("user_id").alias("_user")).agg(*[
        F.max_by(F.struct("new_value"), F.when(F.col("field_changed") == f, F.col("seq"))).alias(f"_{f}") for f in fields])
    values = F.struct(*fields)
    ends = versions.groupBy("id").agg(F.min_by(values, "seq").alias("_first"), F.max_by(values, "seq").alias("_last"))
    joined = ends.join(kept, F.col("id").eqNullSafe(F.col("_user")), "left").withColumns({
        f: F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}.new_value")).otherwise(F.col(f"_first.{f}")) for f in fields})
    undone = sum((~F.col(f).eqNullSafe(F.col(f"_last.{f}"))).cast("int") for f in fields)
    return joined.select("id", *fields, undone.alias("fields_undone"))


def previous_day_rows(df: DataFrame, ts_col: str, as_of) -> DataFrame:
    """Rows with ``ts_col`` in ``[as_of date - 1 day, as_of date)``; NULL times are never included."""
    end = date_literal(as_of).cast("timestamp_ntz")
    start = shift_days(end, -1)
    return df.where((F.col(ts_col) >= start) & (F.col(ts_col) < end))


def current_versions(versions: DataFrame) -> DataFrame:
    """The version with the highest ``seq`` of every id.

    A ``max_by`` aggregation: partial results per map task mean an id with
    very many versions sends one row per task, not all of its versions.
    """
    cols = [c for c in versions.columns if c != "id"]
    latest = F.max_by(F.struct(*cols), F.col("seq"))
    return versions.groupBy("id").agg(latest.alias("v")).select("id", "v.*")


def daily_field_change_counts(audit: DataFrame) -> DataFrame:
    """Audit rows and distinct users per change date and field (NULL dates form their own group)."""
    return (audit.groupBy(F.to_date("changed_at").alias("change_date"), "field_changed")
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("user_id").alias("users")))


def stamp_change(rows: DataFrame, as_of, actor: str | None = None) -> DataFrame:
    """Fill ``changed_at`` and ``changed_by`` for feeds that do not carry them.

    Columns already present are kept as they are (NULLs included); a missing
    ``changed_at`` becomes the run time ``as_of`` and a missing ``changed_by``
    becomes ``actor``, or the session user when no actor is given.
    """
    out = rows
    if "changed_at" not in rows.columns:
        out = out.withColumn("changed_at", wall_clock(as_of))
    if "changed_by" not in rows.columns:
        out = out.withColumn("changed_by", F.lit(actor) if actor is not None else F.current_user())
    return out
