"""Retention by calendar dates: day 7 counts, day 8 does not, same day never; rounding half to even."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.numbers import guarded_percent
from tidemark.operators import retention as ret

UTC = dt.timezone.utc
SCHEMA = "user_id BIGINT, event_time TIMESTAMP"


def _ev(spark, rows):
    return spark.createDataFrame([(u, dt.datetime(*t, tzinfo=UTC)) for u, t in rows], SCHEMA)


def test_cohorts_and_returns(spark):
    events = _ev(spark, [(1, (2024, 1, 1, 9)), (1, (2024, 1, 8, 9)), (2, (2024, 1, 1, 9)),
                         (2, (2024, 1, 9, 9)), (3, (2024, 1, 1, 9)), (3, (2024, 1, 1, 10))])
    got = [tuple(r) for r in ret.retention(events).collect()]
    assert got == [(dt.date(2024, 1, 1), 3, 1, 33.0), (dt.date(2024, 1, 8), 1, 0, 0.0),
                   (dt.date(2024, 1, 9), 1, 0, 0.0)]


def test_midnight_neighbours_are_a_return(spark):
    events = _ev(spark, [(1, (2024, 1, 1, 23, 59, 59)), (1, (2024, 1, 2, 0, 0, 0))])
    assert [tuple(r) for r in ret.returning_users(events).collect()] == [(dt.date(2024, 1, 1), 1)]


def test_guarded_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (0, 0)], "p BIGINT, t BIGINT")
    assert [r[0] for r in df.select(guarded_percent("p", "t")).collect()] == [12.0, 38.0, 0.0]


def test_horizons_are_monotone_and_match_seven_days(spark, sf001):
    events = spark.read.parquet(f"{sf001}/user_events.parquet")
    by_h = ret.retention_by_horizon(events).collect()
    seven = {r[0]: tuple(r)[1:] for r in ret.retention(events).collect()}
    last = {}
    for r in by_h:
        assert r.returned >= last.get(r.day0, 0)
        last[r.day0] = r.returned
        if r.horizon_days == 7:
            assert seven[r.day0] == (r.total_users, r.returned, r.retention_percent)


def test_stream_of_batches_with_late_events_equals_batch(spark, tmp_path):
    from tidemark.streaming import jobs

    src = tmp_path / "events"
    rows = [(1, (2024, 1, 5, 1)), (2, (2024, 1, 5, 2)), (1, (2024, 1, 9, 1)),
            (2, (2024, 1, 1, 1)), (3, (2024, 1, 2, 1)), (3, (2024, 1, 3, 1))]
    full = _ev(spark, rows).withColumn("batch", F.lit(0))
    # Three arrival batches; the last brings events that are days late.
    for i, chunk in enumerate([rows[:2], rows[2:4], rows[4:]]):
        _ev(spark, chunk).write.parquet(str(src / f"part{i}"))
    stream = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(str(src)))
    days, ckpt, report = str(tmp_path / "days"), str(tmp_path / "ckpt"), str(tmp_path / "report")
    jobs.maintain_active_days(stream, days, ckpt, report).awaitTermination()
    # A restart on the same checkpoint finds nothing new and adds nothing.
    stream2 = (spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(str(src)))
    jobs.maintain_active_days(stream2, days, ckpt, report).awaitTermination()
    want = [tuple(r) for r in ret.retention(full).collect()]
    assert [tuple(r) for r in jobs.retention_report(spark, days).collect()] == want
    assert [tuple(r) for r in jobs.current_retention(spark, report).collect()] == want
