"""Cohort spending over weeks without activity, roles that change hands, and running maxima of a hot key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import cohorts
from tidemark.operators.numbering import running_max


def test_weeks_without_activity_have_rows(spark):
    events = spark.createDataFrame([(1, 5, "2024-01-07 23:59:59Z"), (1, 2, "2024-01-23 00:00:00Z"), (2, 7, "2024-01-08 00:00:00Z")],
                                   "user_id BIGINT, points_spent BIGINT, at STRING").withColumn("event_time", F.col("at").cast("timestamp"))
    got = [(r.start_week.day, r.weeks_since, r.cohort_users, r.active_users, r.points_spent, r.points_per_user)
           for r in cohorts.cohort_spending(events).collect()]
    assert got == [(1, 0, 1, 1, 5, 5.0), (1, 1, 1, 0, 0, 5.0), (1, 2, 1, 0, 0, 5.0), (1, 3, 1, 1, 2, 7.0),
                   (8, 0, 1, 1, 7, 7.0), (8, 1, 1, 0, 0, 7.0), (8, 2, 1, 0, 0, 7.0)]
    assert cohorts.cohort_spending(events.limit(0)).count() == 0


def test_roles_before_the_range_and_null_roles_count(spark):
    day = lambda text: dt.datetime.fromisoformat(text) if text else None
    versions = spark.createDataFrame([
        (1, 1, "admin", day("2023-12-01")), (1, 2, None, day("2024-01-02")), (1, 2, None, day("2024-01-02")),
        (2, 3, "admin", None), (2, 4, "user", day("2024-01-03")), (2, 5, "admin", day("2024-01-01")), (3, 6, "user", day("2024-01-09")),
    ], "id BIGINT, seq BIGINT, role STRING, updated_at TIMESTAMP_NTZ")
    got = [(r.role_date.day, r.role, r.users, r.gained, r.lost) for r in cohorts.role_holders(versions, "2024-01-01", "2024-01-03").collect()]
    # The late version 5 takes effect with version 4 and hides it.
    assert got == [(1, "admin", 2, 1, 0), (2, None, 1, 1, 0), (2, "admin", 1, 0, 1), (3, None, 1, 0, 0), (3, "admin", 1, 0, 0)]


def test_running_max_equals_a_plain_window(spark):
    rng = random.Random(5)
    rows = [(None if rng.random() < .1 else 1 if rng.random() < .5 else rng.randrange(9), rng.randrange(200), rng.choice([None, *range(50)]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "key INT, seq INT, value INT")
    plain = df.withColumn("want", F.max("value").over(Window.partitionBy("key").orderBy("seq")))
    want = sorted((tuple(r) for r in plain.collect()), key=str)
    for bounds in (None, [], [20.0, 21.0, 150.0]):
        assert sorted((tuple(r) for r in running_max(df, ["key"], "seq", "value", bounds).collect()), key=str) == want
