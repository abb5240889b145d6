"""Replaced partitions and keyed tables: what stops halfway is finished, and what is not touched stays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.archive import delete_by_key, upsert_by_key
from tidemark.operators.relay import mark_sent_keys
from tidemark.plans.analytics import expire_event_dates, read_by_date, store_by_date
from tidemark.plans.archive import archive_folder
from tidemark.sources import partitions
from tidemark.sources.keyed import KeyedTable
from tidemark.sources.tables import ACTIVITY_DOCS, ARCHIVED_DOCS, LOGIN_OUTBOX, USER_EVENTS


@pytest.mark.parametrize("stop_at", range(1, 6))
def test_expiry_stopped_before_any_rename_loses_no_event(spark, tmp_path, monkeypatch, stop_at):
    hours = [dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc) for day in (14, 15, 16, 17) for hour in (6, 18)]
    root = str(tmp_path / "events")
    store_by_date(spark.createDataFrame([(i, "login", 0, t, t) for i, t in enumerate(hours)], USER_EVENTS), root)
    done, rename = [], partitions.rename

    def stopping(*args):
        done.append(args)
        if len(done) == stop_at:
            raise KeyboardInterrupt
        rename(*args)

    monkeypatch.setattr(partitions, "rename", stopping)
    with pytest.raises(KeyboardInterrupt):
        expire_event_dates(spark, root, "2024-06-15 12:00:00", 30)
    expire_event_dates(spark, root, "2024-06-15 12:00:00", 30)
    assert sorted(r.user_id for r in read_by_date(spark, root).collect()) == [5, 6, 7]
    partitions.settle(spark, root)
    assert read_by_date(spark, root).count() == 3


def files_of(root):
    return {p.relative_to(root): p.stat().st_mtime_ns for p in root.rglob("*.parquet")}


def test_upsert_delete_and_mark_leave_other_buckets_alone(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "docs"), ("_id",), 32)
    table.create(spark.range(400).select(F.col("id").alias("_id"), F.lit("old").alias("v"), F.lit("kept").alias("note")))
    before = files_of(tmp_path / "docs")
    updates = spark.createDataFrame([(3, "new", 1), (1000, "new", None)], "_id int, v string, extra int")
    assert table.change(updates, lambda rows: upsert_by_key(rows, updates)) <= 2
    assert table.change(spark.createDataFrame([(5,)], "_id long"), lambda rows: delete_by_key(rows, spark.createDataFrame([(5,)], "_id long"))) == 1
    after = files_of(tmp_path / "docs")
    kept = {p.parts[0] for p in before.keys() & after.keys() if before[p] == after[p]}
    assert len(kept) >= 32 + 1 - 3  # one folder holds the columns alone
    rows = {r["_id"]: tuple(r)[1:] for r in table.read(spark).select("_id", "v", "note", "extra").collect()}
    assert rows[3] == ("new", "kept", 1) and rows[1000] == ("new", None, None) and rows[4] == ("old", "kept", None)
    assert set(rows) == {*range(400), 1000} - {5}

    outbox = KeyedTable(str(tmp_path / "outbox"), ("username", "event_type", "event_time"), 16)
    when = dt.datetime(2024, 5, 1, 12)
    outbox.create(spark.createDataFrame([(f"u{i}", "login", when, False) for i in range(200)] + [(None, "login", None, False)] * 2, LOGIN_OUTBOX))
    sent = spark.createDataFrame([("u7", "login", when, False), (None, "login", None, False)], LOGIN_OUTBOX)
    before = files_of(tmp_path / "outbox")
    assert outbox.change(sent, lambda rows: mark_sent_keys(rows, sent)) <= 2
    assert len(before.keys() & files_of(tmp_path / "outbox").keys()) >= len(before) - 2
    assert sorted(str(r.username) for r in outbox.read(spark).where("sent_to_kafka").collect()) == ["None", "None", "u7"]


def test_a_keyed_table_may_be_empty(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ("k",), 4)
    table.create(spark.createDataFrame([], "k long, v string"))
    assert table.read(spark).columns == ["k", "v"] and table.read(spark).count() == 0
    row = spark.createDataFrame([(1, "a")], "k long, v string")
    table.change(row, lambda rows: upsert_by_key(rows, row, "k"))
    assert [tuple(r) for r in table.read(spark).collect()] == [(1, "a")]
    table.change(row, lambda rows: delete_by_key(rows, row, "k"))
    assert table.read(spark).count() == 0


def test_fields_of_any_file_survive_three_archival_runs(spark, tmp_path):
    day = lambda month: dt.datetime(2024, month, 1)
    docs = [(i, i // 2, "login", day(2 + i % 4), (day(1), "free", "EE"), None, ["t"]) for i in range(24)]
    live = str(tmp_path / "live")
    base = spark.createDataFrame(docs, ACTIVITY_DOCS)
    parts = [base.where("_id % 3 = 0").withColumn("score", F.col("_id")),
             base.where("_id % 3 = 1").withColumn("user_info", F.col("user_info").withField("locale", F.lit("et"))),
             base.where("_id % 3 = 2").withColumn("labels", F.array(F.struct(F.col("_id").alias("n"))))]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(live)
    archived = str(tmp_path / "archived")
    spark.createDataFrame([], ARCHIVED_DOCS).coalesce(1).write.parquet(archived)
    runs = [f"2024-0{m}-20 00:00:00" for m in (2, 3, 4)]
    tables = archive_folder(spark, live, archived, runs)
    rows = [r for t in tables for r in t.read(spark).select("_id", "score", "user_info.locale", "labels.n").collect()]
    assert sorted(rows) == [(i, i if i % 3 == 0 else None, "et" if i % 3 == 1 else None, [i] if i % 3 == 2 else None) for i in range(24)]
    assert 0 < tables[0].read(spark).count() < 24
