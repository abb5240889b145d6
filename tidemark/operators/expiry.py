"""Lifetimes of stored rows: raw events, daily states and objects expire independently."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import as_date, as_datetime, utc_instant


def expire_events(events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Raw events still alive at ``as_of``: ``event_time + days > as_of``.

    Written as ``event_time > as_of - days`` so the bound is a constant the
    Parquet scan can use to skip row groups.
    """
    cutoff = utc_instant(as_datetime(as_of) - _dt.timedelta(days=days))
    return events.where(F.col("event_time") > cutoff)


def expire_rollups(states: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Daily states still alive at ``as_of``: ``event_date + days > as_of``.

    For a midnight ``as_of`` that is ``event_date > as_of_date - days``; a later
    time of day keeps the same dates, since a date lives until its midnight.
    """
    last_dropped = as_date(as_datetime(as_of) - _dt.timedelta(days=days))
    return states.where(F.col("event_date") > F.lit(last_dropped.isoformat()).cast("date"))
