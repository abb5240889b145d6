"""Event analytics jobs over a folder holding ``user_events.parquet``.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame.  Jobs that maintain stored tables (event table, state table,
streams) write them under the session's shared checkpoint folder and return
what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import as_datetime, utc_date, utc_instant, whole_seconds
from tidemark.operators import cohorts, expiry, presence, retention as ret, rollup
from tidemark.session import list_dir, work_path
from tidemark.sources import partitions, versioned
from tidemark.sources.tables import USER_EVENTS, read_table
from tidemark.streaming import jobs as streams

EVENT_COLUMNS = ["user_id", "event_type", "points_spent", "event_time"]


def _events(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, "user_events", columns)


def _states_by_load_day(events: DataFrame, lg_k: int = rollup.DEFAULT_LG_K) -> DataFrame:
    """State rows as daily loads produce them: one batch per UTC date of ``inserted_at``."""
    return rollup.rollup_states(events, lg_k, extra_keys=[utc_date("inserted_at").alias("load_date")])


# --- rollups --------------------------------------------------------------------------------

def daily_event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily approximate uniques, points and actions per event type, from raw events."""
    return rollup.daily_metrics(_events(spark, data_dir, EVENT_COLUMNS))


def daily_event_metrics_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report per event type with exact distinct users."""
    return rollup.daily_metrics_exact(_events(spark, data_dir, EVENT_COLUMNS))


def rollup_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable state rows per day and event type over all events."""
    return rollup.rollup_states(_events(spark, data_dir, EVENT_COLUMNS))


def compact_rollup_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """States of all daily loads folded into one row per day and event type."""
    states = _states_by_load_day(_events(spark, data_dir))
    return rollup.compact_states(states)


def finalize_rollup_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final daily report merged from the states of all daily loads."""
    states = _states_by_load_day(_events(spark, data_dir))
    return rollup.finalize_states(states)


def unique_users_over_range(spark: SparkSession, data_dir: str, start="2024-03-01",
                            end="2024-03-31") -> DataFrame:
    """Per event type over ``[start, end]`` (dates), merging the daily states of the range.

    The range is applied to ``event_time`` first, so the Parquet scan skips
    row groups outside it.
    """
    lo = utc_instant(as_datetime(start))
    hi = utc_instant(as_datetime(end) + dt.timedelta(days=1))
    events = _events(spark, data_dir, EVENT_COLUMNS).where(
        (F.col("event_time") >= lo) & (F.col("event_time") < hi))
    states = rollup.states_in_range(rollup.rollup_states(events), start, end)
    return rollup.unique_users_over_range(states)


def monthly_event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly report per event type merged from daily states."""
    return rollup.monthly_metrics(rollup.rollup_states(_events(spark, data_dir, EVENT_COLUMNS)))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact active users, points and actions per ISO week and event type."""
    return rollup.weekly_metrics_exact(_events(spark, data_dir, EVENT_COLUMNS))


def daily_unique_users_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily uniques over all event types, merged from the per-type states."""
    return rollup.daily_metrics_all_types(rollup.rollup_states(_events(spark, data_dir, EVENT_COLUMNS)))


# --- event table and expiry -----------------------------------------------------------------

def append_events(events: DataFrame, table_root: str) -> str:
    """Append events to the event table at ``table_root``, creating it if absent.

    Rows are stored at whole seconds, in ``(event_time, user_id)`` order:
    range-partitioned on that order, sorted within each file, and split into
    ``event_date`` folders so date filters prune whole folders.
    """
    rows = events.select("user_id", "event_type", "points_spent",
                         whole_seconds("event_time").alias("event_time"))
    rows = rows.withColumn("event_date", utc_date("event_time"))
    # The date leads the sort so the partitioned writer finds its required
    # ordering already met and keeps ours (it would otherwise re-sort by date).
    ordered = (rows.repartitionByRange("event_time", "user_id")
               .sortWithinPartitions("event_date", "event_time", "user_id"))
    ordered.write.mode("append").partitionBy("event_date").parquet(table_root)
    return table_root


def read_event_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The event table at ``table_root`` without its date folder column."""
    return (spark.read.schema("user_id BIGINT, event_type STRING, points_spent BIGINT, "
                              "event_time TIMESTAMP, event_date DATE")
            .parquet(table_root).select(*EVENT_COLUMNS))


def ingest_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all raw events to a new event table and read it back."""
    root = work_path(spark, "event_table")
    append_events(_events(spark, data_dir), root)
    return read_event_table(spark, root)


def store_by_date(events: DataFrame, table_root: str) -> None:
    """Append events with all their columns to a table of ``event_date`` folders."""
    (events.withColumn("event_date", utc_date("event_time")).repartitionByRange("event_time")
     .sortWithinPartitions("event_date", "event_time").write.mode("append").partitionBy("event_date").parquet(table_root))


def read_by_date(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.schema(USER_EVENTS + ", event_date DATE").parquet(table_root)


def expire_event_dates(spark: SparkSession, table_root: str, as_of, days: int = 30) -> str:
    """Drop events ``days`` old at ``as_of`` from a table of date folders.

    Folders of expired dates leave the table by a rename, and only the date on
    which the lifetime ends is rewritten; a run that stopped is finished by the
    next.  What left the table is kept beside it, in the folder returned, until
    its owner clears it.
    """
    partitions.settle(spark, table_root)
    cutoff = as_datetime(as_of) - dt.timedelta(days=days)
    last = f"event_date={cutoff.date().isoformat()}"
    folders = [name for name in list_dir(spark, table_root) if name.startswith("event_date=")]
    # An event without a time has no lifetime left.
    expired = [name for name in folders if name <= last or name == "event_date=__HIVE_DEFAULT_PARTITION__"]
    live = None
    if last in folders:
        day = read_by_date(spark, table_root).where(F.col("event_date") == F.lit(cutoff.date()))
        live = expiry.expire_events(day, as_of, days)
    return partitions.replace_partitions(spark, table_root, expired, "event_date", live)


def expire_raw_events(spark: SparkSession, data_dir: str, as_of="2024-06-15 00:00:00",
                      days: int = 30) -> DataFrame:
    """Store the events by date and expire those ``days`` old at ``as_of``; states are not touched."""
    root = work_path(spark, "raw_events")
    store_by_date(_events(spark, data_dir), root)
    expire_event_dates(spark, root, as_of, days)
    return read_by_date(spark, root).drop("event_date")


def expire_rollups(spark: SparkSession, data_dir: str, as_of="2024-07-15 00:00:00",
                   days: int = 180) -> DataFrame:
    """Rewrite the state table without dates ``days`` old at ``as_of``; raw events are not read."""
    root = work_path(spark, "rollup_states")
    versioned.seed(spark, root, rollup.rollup_states(_events(spark, data_dir, EVENT_COLUMNS)))
    versioned.publish(expiry.expire_rollups(versioned.read_current(spark, root), as_of, days), root)
    return versioned.read_current(spark, root)


def retained_daily_metrics(spark: SparkSession, data_dir: str, as_of="2024-07-15 00:00:00",
                           event_days: int = 30, state_days: int = 180) -> DataFrame:
    """Daily report from the stored states after both lifetimes were applied at ``as_of``.

    States are kept per daily load as the rollup maintenance writes them;
    raw events expire after ``event_days`` and states after ``state_days``,
    independently.  The report reads only the states, so it still covers days
    whose raw events are gone.
    """
    events = _events(spark, data_dir)
    event_root = work_path(spark, "raw_events")
    state_root = work_path(spark, "rollup_states")
    # The state table as the daily loads left it, built once from the raw events.
    versioned.seed(spark, state_root, _states_by_load_day(events))
    current_events = versioned.read_current_or(spark, event_root, events)
    versioned.publish(expiry.expire_events(current_events, as_of, event_days), event_root)
    versioned.publish(expiry.expire_rollups(versioned.read_current(spark, state_root), as_of, state_days),
                      state_root)
    return rollup.finalize_states(versioned.read_current(spark, state_root))


def _kept_after_expiry(spark: SparkSession, data_dir: str, kept: DataFrame, as_of, event_days: int, kept_days: int) -> DataFrame:
    """Store daily rows, expire them and the raw events they came from at ``as_of``, and read the former back."""
    event_root, kept_root = work_path(spark, "raw_events"), work_path(spark, "kept_per_date")
    versioned.seed(spark, kept_root, kept)
    versioned.publish(expiry.expire_events(_events(spark, data_dir), as_of, event_days), event_root)
    versioned.publish(expiry.expire_rollups(versioned.read_current(spark, kept_root), as_of, kept_days), kept_root)
    return versioned.read_current(spark, kept_root)


def rolling_active_users(spark: SparkSession, data_dir: str, first="2024-02-16", last="2024-06-30", as_of="2024-07-15 00:00:00",
                         event_days: int = 30, kept_days: int = 180) -> DataFrame:
    """Exact users of the last 1, 7 and 30 dates for each date, from stored bitmaps after the raw events expired."""
    bitmaps = presence.daily_bitmaps(_events(spark, data_dir, ["user_id", "event_time"]))
    return presence.rolling_active_users(_kept_after_expiry(spark, data_dir, bitmaps, as_of, event_days, kept_days), first, last)


def retention_after_expiry(spark: SparkSession, data_dir: str, as_of="2024-07-15 00:00:00",
                           event_days: int = 30, kept_days: int = 180) -> DataFrame:
    """Seven-day retention per cohort from stored daily sketches, also for dates whose raw events are gone."""
    sketches = presence.daily_sketches(_events(spark, data_dir, ["user_id", "event_time"]))
    return presence.retention_of_sketches(_kept_after_expiry(spark, data_dir, sketches, as_of, event_days, kept_days))


def event_type_trends(spark: SparkSession, data_dir: str, first="2024-01-03", last="2024-06-30") -> DataFrame:
    """Which event types gain or lose users, points and actions over the kept daily aggregates."""
    states = rollup.states_in_range(rollup.rollup_states(_events(spark, data_dir, EVENT_COLUMNS)), first, last)
    return rollup.trends(rollup.finalize_states(states, order=False), first, last)


# --- streaming rollup -----------------------------------------------------------------------

def stream_user_events(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                       file_glob: str = "user_events.parquet") -> DataFrame:
    """Event tables of ``data_dir`` matching ``file_glob``, each a file or a folder of parts, as a stream."""
    reader = spark.readStream.schema(USER_EVENTS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{file_glob}")


def maintain_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events into a state table, then report daily metrics from the merged states."""
    states_path = work_path(spark, "stream_states")
    q = streams.maintain_rollup(stream_user_events(spark, data_dir), states_path,
                                work_path(spark, "stream_states_ckpt"))
    q.awaitTermination()
    # Compaction (streams.compact_state_store) is periodic upkeep; readers see the
    # same states with or without it.
    return rollup.finalize_states(streams.read_state_store(spark, states_path))


def retention_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events into a table of active user-days, keeping the 7-day retention report current."""
    days_path, report_path = work_path(spark, "stream_user_days"), work_path(spark, "stream_retention")
    q = streams.maintain_active_days(stream_user_events(spark, data_dir), days_path,
                                     work_path(spark, "stream_user_days_ckpt"), report_path)
    q.awaitTermination()
    return streams.current_retention(spark, report_path)


# --- retention ------------------------------------------------------------------------------

def active_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pairs of UTC date and user with at least one event."""
    return ret.active_user_days(_events(spark, data_dir, ["user_id", "event_time"]))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct active users per UTC date."""
    return ret.daily_active_users(_events(spark, data_dir, ["user_id", "event_time"]))


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active user-days whose user is active again within seven calendar days."""
    return ret.returning_users(_events(spark, data_dir, ["user_id", "event_time"]), 7)


def returned_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort date, the users who returned within seven calendar days."""
    return ret.returned_per_day(_events(spark, data_dir, ["user_id", "event_time"]), 7)


def retention_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day retention per daily cohort of active users, rounded half to even."""
    return ret.retention(_events(spark, data_dir, ["user_id", "event_time"]), 7, 0)


def retention_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per daily cohort for horizons of 1, 3, 7, 14 and 30 days."""
    return ret.retention_by_horizon(_events(spark, data_dir, ["user_id", "event_time"]), ret.HORIZONS)


def new_user_retention_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day retention of users on their first active date."""
    return ret.new_user_retention(_events(spark, data_dir, ["user_id", "event_time"]), 7, 0)


def cohort_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the users of each start week spend in every later week, and how many are still active."""
    return cohorts.cohort_spending(_events(spark, data_dir, ["user_id", "points_spent", "event_time"]))


def late_arrivals_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date, how many rows arrived on later dates and how late the latest was."""
    return rollup.late_arrivals(_events(spark, data_dir, ["event_time", "inserted_at"]))



# --- equivalent SQL (DuckDB, tables registered as views by name) -------------------------------
# Written in the direct shape of each definition (a range self-join for returns), so that
# tests check the Spark plans against an independent formulation.

_UTC_DATE = "CAST(timezone('UTC', event_time) AS DATE)"

DAILY_EVENT_METRICS_EXACT_SQL = f"""
SELECT {_UTC_DATE} AS event_date, event_type, count(DISTINCT user_id) AS unique_users,
       CAST(sum(points_spent) AS BIGINT) AS total_spent, count(*) AS total_actions
FROM user_events GROUP BY 1, 2 ORDER BY 1, 2
"""

ACTIVE_USER_DAYS_SQL = f"SELECT DISTINCT {_UTC_DATE} AS event_date, user_id FROM user_events"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_UTC_DATE} AS event_date, count(DISTINCT user_id) AS active_users
FROM user_events GROUP BY 1 ORDER BY 1
"""

_USER_DAYS = f"d AS (SELECT DISTINCT {_UTC_DATE} AS day, user_id FROM user_events)"

RETURNING_USERS_SQL = f"""
WITH {_USER_DAYS}
SELECT DISTINCT a.day AS day0, a.user_id
FROM d a JOIN d b ON a.user_id = b.user_id AND b.day > a.day AND b.day <= a.day + 7
"""

RETURNED_PER_DAY_SQL = f"""
WITH {_USER_DAYS},
r AS (SELECT DISTINCT a.day AS day0, a.user_id
      FROM d a JOIN d b ON a.user_id = b.user_id AND b.day > a.day AND b.day <= a.day + 7)
SELECT c.day AS day0, CAST(count(r.user_id) AS BIGINT) AS returned_in_7_days
FROM (SELECT DISTINCT day FROM d) c LEFT JOIN r ON r.day0 = c.day GROUP BY c.day
"""

RETENTION_7D_SQL = f"""
WITH {_USER_DAYS},
r AS (SELECT DISTINCT a.day AS day0, a.user_id
      FROM d a JOIN d b ON a.user_id = b.user_id AND b.day > a.day AND b.day <= a.day + 7),
t AS (SELECT day, count(*) AS total FROM d GROUP BY day),
n AS (SELECT day0, count(*) AS returned FROM r GROUP BY day0)
SELECT t.day AS total_users_day_0_date, t.total AS total_users_day_0,
       CAST(coalesce(n.returned, 0) AS BIGINT) AS returned_in_7_days,
       CASE WHEN t.total > 0 THEN round_even(coalesce(n.returned, 0) * 100.0 / t.total, 0) ELSE 0.0 END
         AS retention_7d_percent
FROM t LEFT JOIN n ON n.day0 = t.day ORDER BY 1
"""

RETENTION_BY_HORIZON_SQL = f"""
WITH {_USER_DAYS},
h AS (SELECT * FROM (VALUES (1), (3), (7), (14), (30)) v(horizon_days)),
r AS (SELECT DISTINCT h.horizon_days, a.day AS day0, a.user_id
      FROM d a JOIN d b ON a.user_id = b.user_id AND b.day > a.day
      JOIN h ON b.day <= a.day + h.horizon_days),
t AS (SELECT day, count(*) AS total FROM d GROUP BY day),
n AS (SELECT horizon_days, day0, count(*) AS returned FROM r GROUP BY 1, 2)
SELECT t.day AS day0, CAST(h.horizon_days AS INTEGER) AS horizon_days, t.total AS total_users,
       CAST(coalesce(n.returned, 0) AS BIGINT) AS returned,
       CASE WHEN t.total > 0 THEN round_even(coalesce(n.returned, 0) * 100.0 / t.total, 0) ELSE 0.0 END
         AS retention_percent
FROM t CROSS JOIN h LEFT JOIN n ON n.day0 = t.day AND n.horizon_days = h.horizon_days ORDER BY 1, 2
"""

WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(date_trunc('week', {_UTC_DATE}) AS DATE) AS week_start, event_type,
       count(DISTINCT user_id) AS active_users, CAST(sum(points_spent) AS BIGINT) AS total_spent,
       count(*) AS total_actions
FROM user_events GROUP BY 1, 2 ORDER BY 1, 2
"""

NEW_USER_RETENTION_7D_SQL = f"""
WITH {_USER_DAYS},
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id),
r AS (SELECT DISTINCT f.first_day, f.user_id FROM f JOIN d ON d.user_id = f.user_id
      AND d.day > f.first_day AND d.day <= f.first_day + 7),
t AS (SELECT first_day, count(*) AS total FROM f GROUP BY first_day),
n AS (SELECT first_day, count(*) AS returned FROM r GROUP BY first_day)
SELECT t.first_day, t.total AS new_users, CAST(coalesce(n.returned, 0) AS BIGINT) AS returned_in_7_days,
       CASE WHEN t.total > 0 THEN round_even(coalesce(n.returned, 0) * 100.0 / t.total, 0) ELSE 0.0 END
         AS retention_7d_percent
FROM t LEFT JOIN n ON n.first_day = t.first_day ORDER BY 1
"""

COHORT_SPENDING_SQL = f"""
WITH e AS (SELECT user_id, points_spent, CAST(date_trunc('week', {_UTC_DATE}) AS DATE) AS week FROM user_events),
s AS (SELECT user_id, min(week) AS start_week FROM e GROUP BY user_id),
n AS (SELECT start_week, count(*) AS cohort_users FROM s GROUP BY start_week),
grid AS (SELECT start_week, cohort_users, CAST(unnest(generate_series(start_week, (SELECT max(week) FROM e), INTERVAL 7 DAY)) AS DATE) AS week FROM n)
SELECT g.start_week, CAST((g.week - g.start_week) // 7 AS INTEGER) AS weeks_since, g.cohort_users,
       count(DISTINCT e.user_id) FILTER (WHERE e.week = g.week) AS active_users,
       CAST(coalesce(sum(e.points_spent) FILTER (WHERE e.week = g.week), 0) AS BIGINT) AS points_spent,
       CAST(sum(e.points_spent) AS DOUBLE) / g.cohort_users AS points_per_user
FROM grid g JOIN s USING (start_week) JOIN e ON e.user_id = s.user_id AND e.week <= g.week
GROUP BY g.start_week, g.week, g.cohort_users
"""

LATE_ARRIVALS_PER_DAY_SQL = f"""
SELECT {_UTC_DATE} AS event_date, count(*) AS "rows",
       count(*) FILTER (WHERE CAST(timezone('UTC', inserted_at) AS DATE) > {_UTC_DATE}) AS late_rows,
       max(greatest(CAST(timezone('UTC', inserted_at) AS DATE) - {_UTC_DATE}, 0)) AS max_delay_days
FROM user_events GROUP BY 1 ORDER BY 1
"""

EXPIRE_RAW_EVENTS_SQL = """
SELECT user_id, event_type, points_spent, event_time, inserted_at FROM user_events
WHERE event_time + INTERVAL 30 DAY > TIMESTAMPTZ '2024-06-15 00:00:00+00'
"""

INGEST_USER_EVENTS_SQL = """
SELECT user_id, event_type, points_spent, date_trunc('second', event_time) AS event_time FROM user_events
"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH {_USER_DAYS},
c AS (SELECT CAST(unnest(generate_series(DATE '2024-02-16', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS event_date)
SELECT event_date, count(DISTINCT user_id) FILTER (WHERE day = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (WHERE day > event_date - 7) AS users_7d, count(DISTINCT user_id) AS users_30d
FROM c LEFT JOIN d ON day BETWEEN event_date - 29 AND event_date GROUP BY event_date
"""

EVENT_TYPE_TRENDS_EXACT_SQL = f"""
WITH c AS (SELECT CAST(unnest(generate_series(DATE '2024-01-03', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
e AS (SELECT {_UTC_DATE} AS day, event_type, count(DISTINCT user_id) AS users, sum(points_spent) AS spent, count(*) AS actions
      FROM user_events GROUP BY 1, 2),
s AS (SELECT t.event_type, c.day - DATE '2024-01-03' AS x, coalesce(users, 0) AS users, coalesce(spent, 0) AS spent, coalesce(actions, 0) AS actions
      FROM (SELECT DISTINCT event_type FROM e WHERE day BETWEEN '2024-01-03' AND '2024-06-30') t CROSS JOIN c LEFT JOIN e USING (event_type, day))
SELECT event_type, avg(users) AS users_per_day, regr_slope(users, x) AS users_trend, avg(spent) AS spent_per_day,
       regr_slope(spent, x) AS spent_trend, avg(actions) AS actions_per_day, regr_slope(actions, x) AS actions_trend
FROM s GROUP BY event_type
"""
