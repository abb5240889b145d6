"""Expiry of events by date folder."""

from __future__ import annotations

import datetime as dt

from tidemark.plans.analytics import expire_event_dates, read_by_date, store_by_date
from tidemark.sources.tables import USER_EVENTS


def test_only_the_last_expired_date_is_rewritten(spark, tmp_path):
    noon = [dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc) for day in (14, 15, 16, 17) for hour in (6, 18)]
    rows = [(i, "login", 0, t, t) for i, t in enumerate(noon)] + [(99, "login", 0, None, noon[0])]
    root = tmp_path / "events"
    store_by_date(spark.createDataFrame(rows, USER_EVENTS), str(root))
    files = lambda: {p.relative_to(root): p.stat().st_mtime_ns for p in root.rglob("event_date=*/*.parquet")}
    before = files()
    expire_event_dates(spark, str(root), "2024-06-15 12:00:00", 30)  # the lifetime ends on 16 May at noon
    after = files()
    assert sorted(r.user_id for r in read_by_date(spark, str(root)).collect()) == [5, 6, 7]
    kept = {p: t for p, t in before.items() if p.parts[0] == "event_date=2024-05-17"}
    assert kept and kept.items() <= after.items()
    assert {p.parts[0] for p in after.keys() - kept.keys()} == {"event_date=2024-05-16"}
    expire_event_dates(spark, str(root), "2024-08-01", 30)
    assert read_by_date(spark, str(root)).count() == 0
