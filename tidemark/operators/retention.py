"""Daily-cohort retention over calendar dates.

A cohort is everyone active on a UTC date.  A cohort user *returns within N
days* when they are active on some later date ``d`` with ``day0 < d <= day0 + N``.
That holds exactly when the user's **next** distinct active date is at most
``day0 + N``, so one ``lead`` over each user's distinct active dates answers
every horizon at once, instead of a range self-join that compares all pairs of
a user's days.

Shuffles: one to find distinct ``(date, user)`` pairs (with map-side
de-duplication, so a user with a tenth of all events sends at most one row per
date and map task), one to order each user's dates — bounded by the number of
calendar dates, whatever the user's event count — and one small one per cohort
date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import guarded_percent
from tidemark.functions.time import utc_date

HORIZONS = (1, 3, 7, 14, 30)


def active_user_days(events: DataFrame) -> DataFrame:
    """Distinct ``(event_date, user_id)``: users with at least one event that UTC date."""
    return events.select(utc_date("event_time").alias("event_date"), "user_id").distinct()


def daily_active_users(events: DataFrame) -> DataFrame:
    """Exact distinct active users per UTC date, ordered by date."""
    return (active_user_days(events).groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("active_users"))
            .orderBy("event_date"))


def next_active_day(user_days: DataFrame) -> DataFrame:
    """``(day0, user_id, next_day)``: each active date with the user's next active date (or NULL)."""
    w = Window.partitionBy("user_id").orderBy("event_date")
    return user_days.select(F.col("event_date").alias("day0"), "user_id",
                            F.lead("event_date").over(w).alias("next_day"))


def _returned_within(horizon: int):
    return F.col("next_day") <= F.date_add(F.col("day0"), horizon)


def returning_users(events: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Distinct ``(day0, user_id)`` where the user is active again within ``horizon_days`` dates."""
    return (next_active_day(active_user_days(events))
            .where(_returned_within(horizon_days))
            .select("day0", "user_id"))


def cohort_counts(events: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Per cohort date: ``total`` users and ``returned_<N>`` for every horizon N."""
    nxt = next_active_day(active_user_days(events))
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(_returned_within(h)).alias(f"returned_{h}") for h in horizons]
    return nxt.groupBy("day0").agg(*aggs)


def returned_per_day(events: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Per cohort date, the cohort users who returned within ``horizon_days`` (0 when none did)."""
    return (cohort_counts(events, [horizon_days])
            .select("day0", F.col(f"returned_{horizon_days}").cast("long")
                    .alias(f"returned_in_{horizon_days}_days")))


def retention(events: DataFrame, horizon_days: int = 7, decimals: int = 0) -> DataFrame:
    """Cohort size, returners and the rounded retention percentage per cohort date."""
    c = cohort_counts(events, [horizon_days])
    returned = F.col(f"returned_{horizon_days}").cast("long")
    return (c.select(F.col("day0").alias("total_users_day_0_date"),
                     F.col("total").cast("long").alias("total_users_day_0"),
                     returned.alias(f"returned_in_{horizon_days}_days"),
                     guarded_percent(returned, F.col("total"), decimals)
                     .alias(f"retention_{horizon_days}d_percent"))
            .orderBy("total_users_day_0_date"))


def retention_by_horizon(events: DataFrame, horizons: Sequence[int] = HORIZONS, decimals: int = 0) -> DataFrame:
    """One row per ``(day0, horizon_days)`` from a single pass over the cohorts."""
    c = cohort_counts(events, horizons)
    per_h = F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon_days"), F.col(f"returned_{h}").cast("long").alias("returned"))
        for h in horizons]))
    rows = c.select("day0", F.col("total").cast("long").alias("total_users"), per_h.alias("h"))
    return (rows.select("day0", F.col("h.horizon_days").alias("horizon_days"), "total_users",
                        F.col("h.returned").alias("returned"),
                        guarded_percent(F.col("h.returned"), F.col("total_users"), decimals)
                        .alias("retention_percent"))
            .orderBy("day0", "horizon_days"))


def retention_from_user_days(user_days: DataFrame, horizon_days: int = 7, decimals: int = 0) -> DataFrame:
    """:func:`retention` over a table of ``(event_date, user_id)`` pairs, repeats allowed."""
    nxt = next_active_day(user_days.select("event_date", "user_id").distinct())
    c = nxt.groupBy("day0").agg(F.count(F.lit(1)).alias("total"),
                                F.count_if(_returned_within(horizon_days)).alias("returned"))
    return (c.select(F.col("day0").alias("total_users_day_0_date"),
                     F.col("total").cast("long").alias("total_users_day_0"),
                     F.col("returned").cast("long").alias(f"returned_in_{horizon_days}_days"),
                     guarded_percent(F.col("returned"), F.col("total"), decimals)
                     .alias(f"retention_{horizon_days}d_percent"))
            .orderBy("total_users_day_0_date"))


def new_user_retention(events: DataFrame, horizon_days: int = 7, decimals: int = 0) -> DataFrame:
    """Retention of first-time users: the cohort of ``day0`` is the users first active that date.

    The first active date is the first row of the same per-user window that
    finds the next active date, so this costs no more than :func:`retention`.
    """
    w = Window.partitionBy("user_id").orderBy("event_date")
    days = active_user_days(events)
    firsts = days.select(F.col("event_date").alias("day0"), "user_id",
                         F.lead("event_date").over(w).alias("next_day"),
                         F.row_number().over(w).alias("_n")).where(F.col("_n") == 1)
    c = firsts.groupBy("day0").agg(F.count(F.lit(1)).alias("total"),
                                   F.count_if(_returned_within(horizon_days)).alias("returned"))
    return (c.select(F.col("day0").alias("first_day"),
                     F.col("total").cast("long").alias("new_users"),
                     F.col("returned").cast("long").alias(f"returned_in_{horizon_days}_days"),
                     guarded_percent(F.col("returned"), F.col("total"), decimals)
                     .alias(f"retention_{horizon_days}d_percent"))
            .orderBy("first_day"))
