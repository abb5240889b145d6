"""Mergeable daily rollups of user events.

A *state row* holds, for one ``(event_date, event_type)`` and one load batch,
a HyperLogLog sketch of the users (``user_unique``), the points spent
(``points_spent_sum``) and the number of rows (``actions_count``).  States of
any batching merge into the same totals: sums add, and sketch unions are
order-independent.  Unique-user counts are therefore estimates, within about
1% at the default ``lg_k = 14`` (relative standard error 1.04 / sqrt(2^14)).

Every aggregation here runs as partial (map-side) plus final aggregation, so a
user or a day holding a large share of the rows costs no more than any other.
Unions accept sketches of different ``lg_k`` (states kept across a precision
change stay mergeable; the union takes the smaller one).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import date_literal, utc_date

DEFAULT_LG_K = 14
STATE_KEYS = ("event_date", "event_type")


def rollup_states(events: DataFrame, lg_k: int = DEFAULT_LG_K, extra_keys: Sequence[str | Column] = ()) -> DataFrame:
    """Partial aggregates per UTC ``event_date`` and byte-exact ``event_type``.

    ``extra_keys`` adds grouping columns, e.g. a load-batch id, so that one
    call builds the states of many batches at once.
    """
    return (events
            .groupBy(utc_date("event_time").alias("event_date"), "event_type", *extra_keys)
            .agg(F.hll_sketch_agg("user_id", lg_k).alias("user_unique"),
                 F.sum("points_spent").cast("long").alias("points_spent_sum"),
                 F.count(F.lit(1)).alias("actions_count")))


def compact_states(states: DataFrame, keys: Sequence[str] = STATE_KEYS) -> DataFrame:
    """Fold state rows with equal ``keys`` into one row that stays mergeable."""
    return (states.groupBy(*keys)
            .agg(F.hll_union_agg("user_unique", True).alias("user_unique"),
                 F.sum("points_spent_sum").cast("long").alias("points_spent_sum"),
                 F.sum("actions_count").cast("long").alias("actions_count")))


def finalize_states(states: DataFrame, keys: Sequence[str | Column] = STATE_KEYS, order: bool = True) -> DataFrame:
    """Merge states per ``keys`` into ``unique_users`` (estimate), ``total_spent`` and ``total_actions``."""
    out = (states.groupBy(*keys)
           .agg(F.hll_sketch_estimate(F.hll_union_agg("user_unique", True)).cast("long").alias("unique_users"),
                F.sum("points_spent_sum").cast("long").alias("total_spent"),
                F.sum("actions_count").cast("long").alias("total_actions")))
    if order:
        names = [k if isinstance(k, str) else None for k in keys]
        out = out.orderBy(*[n for n in names if n])
    return out


def daily_metrics(events: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Daily report per event type from raw events: states, then their final merge."""
    return finalize_states(rollup_states(events, lg_k))


def daily_metrics_exact(events: DataFrame) -> DataFrame:
    """Daily report per event type with exact distinct users."""
    return (events
            .groupBy(utc_date("event_time").alias("event_date"), "event_type")
            .agg(F.count_distinct("user_id").alias("unique_users"),
                 F.sum("points_spent").cast("long").alias("total_spent"),
                 F.count(F.lit(1)).alias("total_actions"))
            .orderBy("event_date", "event_type"))


def states_in_range(states: DataFrame, start, end) -> DataFrame:
    """State rows with ``start <= event_date <= end`` (dates, both included)."""
    return states.where(F.col("event_date").between(date_literal(start), date_literal(end)))


def unique_users_over_range(states: DataFrame) -> DataFrame:
    """Per event type, merged over all given days: a user active on many days counts once."""
    return finalize_states(states, keys=("event_type",))


def monthly_metrics(states: DataFrame) -> DataFrame:
    """Per calendar month and event type, merged from daily states."""
    monthly = states.withColumn("month", F.trunc("event_date", "month"))
    return finalize_states(monthly, keys=("month", "event_type"))


def daily_metrics_all_types(states: DataFrame) -> DataFrame:
    """Per day over all event types together, merged from the per-type states."""
    return (states.groupBy("event_date")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("user_unique", True)).cast("long").alias("unique_users"),
                 F.sum("actions_count").cast("long").alias("total_actions"))
            .orderBy("event_date"))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per UTC event date: rows, rows that arrived on a later UTC date, and the largest delay in days.

    Tells when a day's report is final: a late row lands in its own day's
    states whenever it arrives.
    """
    delay = F.datediff(utc_date("inserted_at"), utc_date("event_time"))
    return (events.groupBy(utc_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > 0).alias("late_rows"),
                 F.max(F.greatest(delay, F.lit(0))).alias("max_delay_days"))
            .orderBy("event_date"))


def weekly_metrics_exact(events: DataFrame) -> DataFrame:
    """Per ISO week (starting Monday, UTC dates) and event type: exact distinct users, points, actions."""
    week = F.trunc(utc_date("event_time"), "week")
    return (events.groupBy(week.alias("week_start"), "event_type")
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.sum("points_spent").cast("long").alias("total_spent"),
                 F.count(F.lit(1)).alias("total_actions"))
            .orderBy("week_start", "event_type"))


def trends(daily: DataFrame, first, last) -> DataFrame:
    """Per event type, the daily average and the least-squares slope per day of users, points and actions.

    ``daily`` is a report of :func:`finalize_states`.  Dates from ``first`` to ``last``
    that a type lacks count as zeros, so that a type that stops being used falls.
    """
    values = {"users": "unique_users", "spent": "total_spent", "actions": "total_actions"}
    dates = F.explode(F.sequence(date_literal(first), date_literal(last))).alias("event_date")
    in_range = states_in_range(daily, first, last)
    series = (in_range.select("event_type").distinct().select("event_type", dates)
              .join(in_range, ["event_type", "event_date"], "left").na.fill(0, list(values.values())))
    day = F.datediff("event_date", date_literal(first))
    figures = [f(name, F.col(column).cast("double")) for name, column in values.items()
               for f in (lambda n, c: F.avg(c).alias(f"{n}_per_day"), lambda n, c: F.regr_slope(c, day).alias(f"{n}_trend"))]
    return series.groupBy("event_type").agg(*figures).orderBy("event_type")
