"""Rollup states: exact sums and counts, sketch estimates within tolerance, batching independence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tidemark.operators import expiry, rollup
from tidemark.plans import analytics

UTC = dt.timezone.utc
EVENTS = "user_id BIGINT, event_type STRING, points_spent BIGINT, event_time TIMESTAMP, inserted_at TIMESTAMP"
MAX32 = 4_294_967_295


def _ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def _within(est, exact):
    return abs(est - exact) <= max(1, 0.05 * exact)


def test_states_of_two_batches_merge_to_exact_totals(spark):
    rows = [(7, "purchase", MAX32, _ts(2024, 1, 1, 10), _ts(2024, 1, 1, 10)),
            (7, "purchase", MAX32, _ts(2024, 1, 1, 11), _ts(2024, 1, 2, 0))]
    events = spark.createDataFrame(rows, EVENTS)
    batch1 = rollup.rollup_states(events.where(F.col("inserted_at") < _ts(2024, 1, 2)))
    batch2 = rollup.rollup_states(events.where(F.col("inserted_at") >= _ts(2024, 1, 2)))
    out = rollup.finalize_states(batch1.union(batch2)).collect()
    assert [(r.unique_users, r.total_spent, r.total_actions) for r in out] == [(1, 2 * MAX32, 2)]


def test_event_types_are_grouped_byte_for_byte(spark):
    # Made-up rows: stray spellings of one event type.
    rows = [(1, t, 1, _ts(2024, 1, 1, 1), _ts(2024, 1, 1, 1))
            for t in ["purchase", "Purchase", "purchase ", "purchase​"]]
    out = rollup.daily_metrics(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted(r.event_type for r in out) == sorted(["purchase", "Purchase", "purchase ", "purchase​"])


def test_utc_date_ignores_session_time_zone(spark):
    rows = [(1, "login", 0, _ts(2024, 1, 1, 23, 59, 59), _ts(2024, 1, 1)),
            (2, "login", 0, _ts(2024, 1, 2, 0, 0, 0), _ts(2024, 1, 2))]
    events = spark.createDataFrame(rows, EVENTS)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        dates = sorted(r.event_date for r in rollup.daily_metrics(events).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert dates == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_utc_wall_clock_ignores_session_time_zone(spark):
    from tidemark.functions.time import utc_wall_clock

    df = spark.createDataFrame([(_ts(2024, 1, 1, 23, 30),)], "t TIMESTAMP")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = df.select(utc_wall_clock("t").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2024-01-01 23:30:00"


def test_estimates_within_tolerance_and_sums_exact(spark, sf001):
    approx = {(r.event_date, r.event_type): r for r in analytics.daily_event_metrics(spark, sf001).collect()}
    exact = {(r.event_date, r.event_type): r for r in analytics.daily_event_metrics_exact(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a.total_spent, a.total_actions) == (e.total_spent, e.total_actions)
        assert _within(a.unique_users, e.unique_users), key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_day_states_compact_and_finalize(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    exact = {(r.event_date, r.event_type): r for r in analytics.daily_event_metrics_exact(spark, sf001).collect()}
    compacted = analytics.compact_rollup_states(spark, sf001)
    est = compacted.select("event_date", "event_type", "points_spent_sum", "actions_count",
                           F.hll_sketch_estimate("user_unique").alias("u")).collect()
    assert len(est) == len(exact)
    for r in est:
        e = exact[(r.event_date, r.event_type)]
        assert (r.points_spent_sum, r.actions_count) == (e.total_spent, e.total_actions)
        assert _within(r.u, e.unique_users)
    final = analytics.finalize_rollup_states(spark, sf001).collect()
    assert [(r.event_date, r.event_type) for r in final] == sorted(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_range_and_all_type_merges(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    con = duck(sf001)
    month = {(m, t): (u, s, n) for m, t, u, s, n in con.execute("""
        SELECT date_trunc('month', timezone('UTC', event_time))::DATE, event_type, count(DISTINCT user_id),
               CAST(sum(points_spent) AS BIGINT), count(*) FROM user_events GROUP BY 1, 2""").fetchall()}
    got = analytics.monthly_event_metrics(spark, sf001).collect()
    assert len(got) == len(month)
    for r in got:
        u, s, n = month[(r.month, r.event_type)]
        assert (r.total_spent, r.total_actions) == (s, n) and _within(r.unique_users, u)
    rng = {t: (u, s, n) for t, u, s, n in con.execute("""
        SELECT event_type, count(DISTINCT user_id), CAST(sum(points_spent) AS BIGINT), count(*) FROM user_events
        WHERE timezone('UTC', event_time)::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
        GROUP BY 1""").fetchall()}
    got = analytics.unique_users_over_range(spark, sf001).collect()
    assert len(got) == len(rng)
    for r in got:
        u, s, n = rng[r.event_type]
        assert (r.total_spent, r.total_actions) == (s, n) and _within(r.unique_users, u)
    daily = {d: (u, n) for d, u, n in con.execute("""
        SELECT timezone('UTC', event_time)::DATE, count(DISTINCT user_id), count(*) FROM user_events
        GROUP BY 1""").fetchall()}
    got = analytics.daily_unique_users_all_types(spark, sf001).collect()
    assert len(got) == len(daily)
    for r in got:
        u, n = daily[r.event_date]
        assert r.total_actions == n and _within(r.unique_users, u)


def test_expiry_boundaries(spark):
    as_of = "2024-06-15 00:00:00"
    rows = [(1, "a", 0, _ts(2024, 5, 16), _ts(2024, 5, 16)),
            (2, "a", 0, _ts(2024, 5, 16, 0, 0, 0, 1), _ts(2024, 5, 16)),
            (3, "a", 0, _ts(2024, 7, 1), _ts(2024, 7, 1))]
    kept = expiry.expire_events(spark.createDataFrame(rows, EVENTS), as_of, 30).collect()
    assert sorted(r.user_id for r in kept) == [2, 3]
    states = spark.createDataFrame([(dt.date(2024, 1, 17), "a"), (dt.date(2024, 1, 18), "a")],
                                   "event_date DATE, event_type STRING")
    assert [r.event_date for r in expiry.expire_rollups(states, "2024-07-15 00:00:00", 180).collect()] == [
        dt.date(2024, 1, 18)]


def test_retained_report_keeps_days_without_raw_events(spark, sf001):
    exact = {(r.event_date, r.event_type): r for r in analytics.daily_event_metrics_exact(spark, sf001).collect()}
    got = analytics.retained_daily_metrics(spark, sf001).collect()
    want = {k for k in exact if k[0] > dt.date(2024, 1, 17)}
    assert {(r.event_date, r.event_type) for r in got} == want
    for r in got:
        e = exact[(r.event_date, r.event_type)]
        assert (r.total_spent, r.total_actions) == (e.total_spent, e.total_actions)
    kept = analytics.expire_rollups(spark, sf001).collect()
    assert all(r.event_date > dt.date(2024, 1, 17) for r in kept) and len(kept) == len(want)


def test_ingested_events_are_whole_seconds_in_order(spark, sf001):
    from tidemark.plans.analytics import append_events, read_event_table
    from tidemark.session import work_path

    root = work_path(spark, "events-test")
    src = spark.read.parquet(f"{sf001}/user_events.parquet")
    append_events(src, root)
    append_events(src, root)
    back = read_event_table(spark, root)
    assert back.count() == 2 * src.count()
    assert back.where(F.unix_micros("event_time") % 1_000_000 != 0).count() == 0
    files = spark.read.parquet(root).withColumn("f", F.input_file_name())
    w = __import__("pyspark.sql.window", fromlist=["Window"]).Window.partitionBy("f").orderBy(
        F.monotonically_increasing_id())
    prev = files.withColumn("p", F.lag(F.struct("event_time", "user_id")).over(w))
    assert prev.where(F.col("p") > F.struct("event_time", "user_id")).count() == 0


def test_rollup_stream_batches_restart_replay_and_compaction(spark, tmp_path):
    from tidemark.streaming import jobs

    rows = [(1, "a", 5, _ts(2024, 1, 1, 1), _ts(2024, 1, 1, 1)), (2, "a", 7, _ts(2024, 1, 1, 2), _ts(2024, 1, 1, 2)),
            (1, "b", 1, _ts(2024, 1, 2, 1), _ts(2024, 1, 2, 1)),
            # Made-up late row: a Jan 1 event that arrives weeks later, after everything else.
            (3, "a", 11, _ts(2024, 1, 1, 3), _ts(2024, 2, 1))]
    src = tmp_path / "events"
    for i, chunk in enumerate([rows[:2], rows[2:3], rows[3:]]):
        spark.createDataFrame(chunk, EVENTS).coalesce(1).write.parquet(str(src / f"part{i}"))
    states, compacted, ckpt = str(tmp_path / "states"), str(tmp_path / "compacted"), str(tmp_path / "ckpt")

    def run(max_files):
        s = (spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", max_files)
             .option("recursiveFileLookup", "true").parquet(str(src)))
        jobs.maintain_rollup(s, states, ckpt).awaitTermination()

    run(1)
    assert jobs.compact_state_store(spark, states, compacted) == 2
    run(1)  # restart: nothing new
    # Deliver batch 1 again after compaction; its folder is rewritten with the same rows.
    spark.createDataFrame(rows[2:3], EVENTS).transform(rollup.rollup_states).write.mode("overwrite").parquet(
        f"{states}/batch_id=1")
    got = [tuple(r) for r in rollup.finalize_states(jobs.read_state_store(spark, states, compacted)).collect()]
    want = [tuple(r) for r in rollup.daily_metrics(spark.createDataFrame(rows, EVENTS)).collect()]
    assert got == want == [(dt.date(2024, 1, 1), "a", 3, 23, 3), (dt.date(2024, 1, 2), "b", 1, 1, 1)]



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["daily_event_metrics", "finalize_rollup_states", "maintain_daily_rollup",
                                 "retained_daily_metrics"])
def test_daily_reports_against_exact_counts(spark, data_root, folder, job):
    data_dir = f"{data_root}/{folder}"
    exact = {(r.event_date, r.event_type): r for r in analytics.daily_event_metrics_exact(spark, data_dir).collect()}
    got = getattr(analytics, job)(spark, data_dir).collect()
    keys = {(r.event_date, r.event_type) for r in got}
    if job == "retained_daily_metrics":
        assert keys == {k for k in exact if k[0] > dt.date(2024, 1, 17)}
    else:
        assert keys == set(exact)
    for r in got:
        e = exact[(r.event_date, r.event_type)]
        assert (r.total_spent, r.total_actions) == (e.total_spent, e.total_actions)
        assert _within(r.unique_users, e.unique_users)


def test_states_of_different_precision_still_merge(spark):
    rows = [(u, "a", 1, _ts(2024, 1, 1, 1), _ts(2024, 1, 1, 1)) for u in range(50)]
    events = spark.createDataFrame(rows, EVENTS)
    old = rollup.rollup_states(events.where("user_id < 30"), lg_k=12)
    new = rollup.rollup_states(events.where("user_id >= 20"), lg_k=14)
    out = rollup.finalize_states(old.union(new)).collect()
    assert [(r.unique_users, r.total_actions) for r in out] == [(50, 60)]


def test_landing_folder_of_event_files_streams_to_the_batch_report(spark, sf001, tmp_path):
    from tidemark.plans.analytics import stream_user_events
    from tidemark.streaming import jobs

    events = spark.read.parquet(f"{sf001}/user_events.parquet")
    landing = tmp_path / "landing"
    events.repartition(3).write.parquet(str(landing))
    stream = stream_user_events(spark, str(landing), max_files_per_trigger=1, file_glob="*.parquet")
    states = str(tmp_path / "states")
    jobs.maintain_rollup(stream, states, str(tmp_path / "ckpt")).awaitTermination()
    got = [tuple(r) for r in rollup.finalize_states(jobs.read_state_store(spark, states)).collect()]
    assert got == [tuple(r) for r in rollup.daily_metrics(events).collect()]
    assert len(jobs._batch_ids(spark, states)) == 3
