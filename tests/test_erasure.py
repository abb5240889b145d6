"""Erasing users from all tables and daily states, also after a stop at any table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tidemark.operators import rollup
from tidemark.plans.erasure import UserTable, erase_users
from tidemark.session import work_path
from tidemark.sources import versioned


@pytest.mark.parametrize("stop_at", ["user_events", "daily_states", "documents"])
def test_a_stopped_erasure_is_finished_by_the_next_run(spark, monkeypatch, stop_at):
    events = spark.createDataFrame(
        [(1, "login", 5, "2024-01-01 10:00:00Z"), (2, "login", 1, "2024-01-01 11:00:00Z"), (1, "login", 5, "2024-01-02 10:00:00Z"),
         (1, "login", 5, None), (None, "view", 2, "2024-01-03 00:00:00Z"), (2, "view", 2, "2024-01-04 00:00:00Z")],
        "user_id BIGINT, event_type STRING, points_spent BIGINT, at STRING").withColumn("event_time", F.col("at").cast("timestamp")).drop("at")
    documents = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "owner BIGINT, text STRING")
    root = {name: work_path(spark, name) for name in ("user_events", "daily_states", "documents", "receipt", "next_receipt")}
    tables = {"user_events": UserTable(root["user_events"], initial=events), "documents": UserTable(root["documents"], "owner", documents)}
    versioned.publish(rollup.rollup_states(events), root["daily_states"])
    users = spark.createDataFrame([(1,), (1,), (None,), (77,)], "user_id BIGINT")
    publish = versioned.publish

    def stop(df, target, **options):
        if target == root[stop_at]:
            raise RuntimeError("stopped")
        return publish(df, target, **options)

    monkeypatch.setattr(versioned, "publish", stop)
    with pytest.raises(RuntimeError):
        erase_users(users, tables, "user_events", root["daily_states"], root["receipt"])
    monkeypatch.undo()
    run = lambda receipt: [tuple(r) for r in erase_users(users, tables, "user_events", root["daily_states"], root[receipt]).collect()]
    assert run("receipt") == [("documents", 1, 1), ("user_events", 1, 3)]
    left = tables["user_events"].read(spark)
    assert sorted((r.user_id for r in left.collect()), key=str) == [2, 2, None]
    assert sorted(r.text for r in tables["documents"].read(spark).collect()) == ["b", "c"]
    states = versioned.read_current(spark, root["daily_states"])
    assert rows_of_spark(rollup.finalize_states(states)) == rows_of_spark(rollup.finalize_states(rollup.rollup_states(left)))
    assert run("next_receipt") == []
