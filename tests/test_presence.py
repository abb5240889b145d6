"""Daily user sets that outlive the raw events: exact bitmaps and theta sketches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tidemark.operators import presence, retention
from tidemark.plans import analytics


def test_bitmaps_of_separate_loads_give_exact_users_of_any_range(spark):
    at = lambda day: dt.datetime(2024, 5, day, 23, 59, 59, tzinfo=dt.timezone.utc)
    events = [(1, at(1)), (1, at(1)), (40_000, at(1)), (1, at(3)), (4_294_967_295, at(3)), (2, at(9)), (None, at(9))]
    frame = spark.createDataFrame(events, "user_id long, event_time timestamp")
    loads = presence.daily_bitmaps(frame.where("user_id = 1")).unionAll(presence.daily_bitmaps(frame))
    users = lambda first, last: presence.users_over_range(loads, f"2024-05-{first:02}", f"2024-05-{last:02}").first()[0]
    assert [users(1, 1), users(1, 3), users(2, 2), users(3, 9)] == [2, 3, 0, 3]
    rows = presence.rolling_active_users(loads, "2024-05-01", "2024-05-10", (1, 3)).collect()
    assert [tuple(r)[1:] for r in rows] == [(2, 2), (0, 2), (2, 3), (0, 2), (0, 2), (0, 0), (0, 0), (0, 0), (1, 1), (0, 1)]


def test_retention_from_sketches_stays_within_its_stated_error(spark):
    # 60,000 users a day out of 150,000: the union of a week is beyond what a small sketch holds exactly.
    events = (spark.range(600_000).select(F.pmod(F.xxhash64("id"), F.lit(150_000)).alias("user_id"),
                                          F.timestamp_seconds(1_714_521_600 + 86_400 * (F.col("id") % 10)).alias("event_time")))
    exact = {r[0]: r for r in retention.retention(events, 7, 0).collect()}
    for lg_k in (12, presence.THETA_LG_K):
        rows = presence.retention_of_sketches(presence.daily_sketches(events, lg_k), lg_k=lg_k).collect()
        assert len(rows) == len(exact) == 10
        for day, total, returned, _ in rows:
            error = 4 * 8 ** 0.5 / 2 ** (lg_k / 2)
            assert abs(total - exact[day][1]) <= error * exact[day][1] and abs(returned - exact[day][2]) <= error * exact[day][1]
            assert returned <= total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_after_expiry_are_close_to_the_raw_events(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    exact = {r[0]: r for r in con.execute(analytics.RETENTION_7D_SQL).fetchall() if r[0] > dt.date(2024, 1, 17)}
    rows = analytics.retention_after_expiry(spark, data_dir).collect()
    assert {r[0] for r in rows} == set(exact)
    assert all(abs(r[i] - exact[r[0]][i]) <= max(1, 0.05 * exact[r[0]][1]) for r in rows for i in (1, 2))

    exact = {r[0]: r for r in con.execute(analytics.EVENT_TYPE_TRENDS_EXACT_SQL).fetchall()}
    rows = analytics.event_type_trends(spark, data_dir).collect()
    assert {r[0] for r in rows} == set(exact)
    for row in rows:
        assert row[1] == pytest.approx(exact[row[0]][1], rel=0.05, abs=1)
        assert list(row[3:]) == pytest.approx(list(exact[row[0]][3:]), rel=1e-9, abs=1e-9)
