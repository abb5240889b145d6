"""How users' spending and roles develop over time, on calendars without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import date_literal, utc_date
from tidemark.operators.numbering import running_max


def cohort_spending(events: DataFrame) -> DataFrame:
    """Points spent and active users per start week and later week, also for weeks in which nobody was active.

    A user belongs to the week (Monday, UTC) of their first event.  Events are summed
    per user and week before anything else, so a user with very many events is one
    row per week; the tables after that hold one row per pair of weeks.
    """
    week = F.trunc(utc_date("event_time"), "week")
    spent = events.groupBy("user_id", week.alias("week")).agg(F.sum("points_spent").alias("points"))
    started = spent.withColumn("start_week", F.min("week").over(Window.partitionBy("user_id")))
    active = started.groupBy("start_week", "week").agg(F.count(F.lit(1)).alias("active_users"), F.coalesce(F.sum("points"), F.lit(0)).alias("points_spent"))
    cohort = Window.partitionBy("start_week").orderBy("week")
    # One row per pair of weeks is left, so a single window can find the latest week of all.
    known = active.select(
        "*", F.first("active_users").over(cohort).alias("cohort_users"), F.sum("points_spent").over(cohort).alias("so_far"),
        F.lead("week").over(cohort).alias("next_week"), F.max("week").over(Window.partitionBy(F.lit(0))).alias("last_week"))
    until = F.coalesce(F.date_sub("next_week", 7), "last_week")
    rows = known.withColumn("day", F.explode(F.sequence("week", until, F.expr("interval 7 days"))))
    here = F.col("day") == F.col("week")
    return rows.select(
        "start_week", (F.datediff("day", "start_week") / 7).cast("int").alias("weeks_since"), "cohort_users",
        F.when(here, F.col("active_users")).otherwise(0).alias("active_users"),
        F.when(here, F.col("points_spent")).otherwise(0).alias("points_spent"),
        (F.col("so_far") / F.col("cohort_users")).alias("points_per_user")).orderBy("start_week", "weeks_since")


def role_holders(versions: DataFrame, first, last) -> DataFrame:
    """Users who hold, gained or lost each role, at the end of every date from ``first`` to ``last``.

    A version takes effect on the latest ``updated_at`` date so far, in order of ``seq``,
    or on ``first`` while there is none; of several on one date the last counts.
    NULL is a role of its own.  Repeated deliveries of a version change nothing.
    """
    dated = running_max(versions.select("id", "seq", "role", "updated_at"), ["id"], "seq", "updated_at", name="effective")
    day = F.coalesce(F.to_date("effective"), date_literal(first))
    # The role travels in a struct, as max_by of a NULL role would otherwise look like no role.
    ends = dated.groupBy("id", day.alias("day")).agg(F.max_by(F.struct("role"), "seq").alias("held"))
    before = ends.withColumn("before", F.lag("held").over(Window.partitionBy("id").orderBy("day")))
    moves = before.where(~F.col("before").eqNullSafe(F.col("held"))).select("day", F.explode(F.array(
        F.struct(F.col("held").alias("held"), F.lit(1).alias("gained"), F.lit(0).alias("lost")),
        F.struct(F.col("before").alias("held"), F.lit(0).alias("gained"), F.lit(1).alias("lost")))).alias("move"))
    changes = (moves.where("move.held IS NOT NULL").groupBy("day", F.col("move.held.role").alias("role"))
               .agg(F.sum("move.gained").alias("gained"), F.sum("move.lost").alias("lost")))
    role = Window.partitionBy("role").orderBy("day")
    known = changes.select("*", F.sum(F.col("gained") - F.col("lost")).over(role).alias("users"), F.lead("day").over(role).alias("next_day"))
    start = F.greatest("day", date_literal(first))
    until = F.least(F.date_sub("next_day", 1), date_literal(last))
    rows = known.where(start <= until).withColumn("role_date", F.explode(F.sequence(start, until)))
    here = F.col("role_date") == F.col("day")
    return (rows.select("role_date", "role", "users", F.when(here, F.col("gained")).otherwise(0).alias("gained"),
                        F.when(here, F.col("lost")).otherwise(0).alias("lost"))
            .where("users > 0 OR lost > 0").orderBy("role_date", "role"))
