"""Date and time expressions that do not depend on the session time zone.

Two kinds of timestamps occur in the data:

* ``TIMESTAMP`` (an instant).  Calendar dates and whole seconds are taken in
  UTC through ``unix_seconds``/``unix_micros``, which ignore the session zone.
* ``TIMESTAMP_NTZ`` (a wall-clock reading that is UTC by convention).  Cutoffs
  are built as NTZ literals and compared directly; epochs are a difference to
  1970-01-01 00:00:00, which Spark computes without a zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
_EPOCH_NTZ = "1970-01-01 00:00:00"


def _iso(value) -> str:
    return as_datetime(value).isoformat(sep=" ")


def as_datetime(value) -> _dt.datetime:
    """A naive UTC ``datetime`` from a date, datetime or ISO text."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value).replace("Z", ""))


def as_date(value) -> _dt.date:
    return as_datetime(value).date()


def utc_instant(value) -> Column:
    """A ``TIMESTAMP`` literal for a UTC reading (date, datetime or ISO text)."""
    return F.lit(_iso(value).replace(" ", "T") + "Z").cast("timestamp")


def wall_clock(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a UTC wall-clock reading."""
    return F.lit(_iso(value)).cast("timestamp_ntz")


def date_literal(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a ``TIMESTAMP`` instant (``toDate``)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def whole_seconds(ts: Column | str) -> Column:
    """Truncate a ``TIMESTAMP`` down to the whole second."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.unix_seconds(ts))


def shift_days(ts: Column | str, days: int, instant: bool = False) -> Column:
    """Add (or, for negative ``days``, subtract) whole days to a date or ``TIMESTAMP_NTZ`` reading.

    For a ``TIMESTAMP``, set ``instant``: a day is then 24 hours in every session
    time zone, also where the clocks change.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    if instant:
        return F.timestamp_micros(F.unix_micros(ts) + F.lit(days * SECONDS_PER_DAY * 1_000_000))
    return ts + F.make_dt_interval(days=F.lit(days))


def to_epoch_seconds(ts_ntz: Column | str) -> Column:
    """Seconds since 1970-01-01 of a UTC ``TIMESTAMP_NTZ`` reading, fraction kept."""
    ts = F.col(ts_ntz) if isinstance(ts_ntz, str) else ts_ntz
    since = ts - F.lit(_EPOCH_NTZ).cast("timestamp_ntz")  # an interval of readings: no time zone is involved
    return since.cast("interval second").cast("decimal(20,6)").cast("double")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """A ``TIMESTAMP`` at the whole second at or before an epoch-seconds number."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(F.floor(seconds).cast("long"))


def next_midnight_at_or_after(ts_ntz: Column) -> Column:
    """The first 00:00 reading at or after ``ts_ntz``, as a date."""
    day = F.to_date(ts_ntz)
    return F.when(ts_ntz == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading (``TIMESTAMP_NTZ``) of a ``TIMESTAMP`` instant, whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
