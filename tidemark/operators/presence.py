"""Which users were active on a date, kept in a form that outlives the raw events.

Two kinds of daily rows can be merged over any dates without the events:

* bitmaps, exact: one row per date and block of 32,768 user ids;
* theta sketches, about 0.4 % off at their default size: one row per date.  Sketches of
  different dates can also be intersected, which tells how many users came back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import guarded_percent
from tidemark.functions.time import date_literal, utc_date

THETA_LG_K = 16  # sketches are exact up to 65,536 users and take 512 KB at most


def daily_bitmaps(events: DataFrame) -> DataFrame:
    """``(event_date, block, users)``: the active users of each date as bitmaps; user ids must not be negative."""
    return (events.where(F.col("user_id").isNotNull())
            .groupBy(utc_date("event_time").alias("event_date"), F.bitmap_bucket_number("user_id").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users")))


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Fold rows of the same date and block, such as those of separate loads, into one."""
    return bitmaps.groupBy("event_date", "block").agg(F.bitmap_or_agg("users").alias("users"))


def users_over_range(bitmaps: DataFrame, first, last) -> DataFrame:
    """One row ``users``: the exact number of users active on any date from ``first`` to ``last``."""
    in_range = bitmaps.where(F.col("event_date").between(date_literal(first), date_literal(last)))
    blocks = in_range.groupBy("block").agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("n"))
    return blocks.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("users"))


def rolling_active_users(bitmaps: DataFrame, first, last, windows: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For every date from ``first`` to ``last``, the exact users of the last 1, 7 and 30 dates, that date included.

    Each block of users has at most one row per date, so its windows are small
    however many events a user has.
    """
    dates = F.explode(F.sequence(F.date_sub(date_literal(first), max(windows) - 1), date_literal(last))).alias("event_date")
    days = bitmaps.select("block").distinct().select("block", dates).join(merge_bitmaps(bitmaps), ["event_date", "block"], "left")
    by_date = Window.partitionBy("block").orderBy("event_date")
    merged = days.select("event_date", *[F.bitmap_count(F.bitmap_or_agg("users").over(by_date.rowsBetween(1 - n, 0))).alias(f"users_{n}d") for n in windows])
    counts = merged.groupBy("event_date").agg(*[F.sum(f"users_{n}d").alias(f"users_{n}d") for n in windows])
    every = bitmaps.sparkSession.range(1).select(F.explode(F.sequence(date_literal(first), date_literal(last))).alias("event_date"))
    return every.join(counts, "event_date", "left").na.fill(0).orderBy("event_date")


def daily_sketches(events: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """``(event_date, users)``: a theta sketch of the active users of each date."""
    return events.groupBy(utc_date("event_time").alias("event_date")).agg(F.theta_sketch_agg("user_id", lg_k).alias("users"))


def retention_of_sketches(sketches: DataFrame, horizon_days: int = 7, decimals: int = 0, lg_k: int = THETA_LG_K) -> DataFrame:
    """Retention per cohort date from daily sketches alone.

    A cohort's returning users are those its sketch shares with the union of the
    next ``horizon_days`` dates.  The estimate is off by about
    ``sqrt(horizon_days + 1) / 2**(lg_k / 2)`` of the cohort, 1.1 % by default.
    """
    days = sketches.groupBy("event_date").agg(F.theta_union_agg("users", lg_k).alias("users"))
    back = F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("gap")
    later = (days.select("event_date", "users", back).groupBy(F.date_sub("event_date", F.col("gap")).alias("event_date"))
             .agg(F.theta_union_agg("users", lg_k).alias("later")))
    total = F.theta_sketch_estimate("users")
    shared = F.coalesce(F.theta_sketch_estimate(F.theta_intersection("users", "later")), F.lit(0))
    counted = days.join(later, "event_date", "left").select(
        F.col("event_date").alias("total_users_day_0_date"), total.alias("total_users_day_0"), F.least(shared, total).alias("returned_in_7_days"))
    return (counted.withColumn("retention_7d_percent", guarded_percent(F.col("returned_in_7_days"), F.col("total_users_day_0"), decimals))
            .orderBy("total_users_day_0_date"))
