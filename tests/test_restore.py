"""Restoring archived users, also after a stop between the two tables."""

from __future__ import annotations

import pytest

from tests.compare import rows_of_spark
from tidemark.plans import archive
from tidemark.session import work_path
from tidemark.sources import versioned


@pytest.fixture(scope="module")
def tables(spark):
    live = spark.createDataFrame([(1, 1, "phone"), (2, None, "phone"), (3, 2, "phone")], "_id BIGINT, user_id BIGINT, device STRING")
    archived = spark.createDataFrame([(1, 1, None, "x"), (4, 1, "tv", None), (5, None, "tv", "y"), (6, 3, "tv", "z"), (3, 4, "tv", "w")],
                                     "_id BIGINT, user_id BIGINT, device STRING, archive_note STRING")
    return live, archived


def rows(spark, root):
    return [tuple(r) for r in versioned.read_current(spark, root).orderBy("_id").collect()]


def test_restore_survives_a_stop_between_the_tables(spark, tables, monkeypatch):
    live_root, archive_root = work_path(spark, "live"), work_path(spark, "archive")
    for root, table in zip((live_root, archive_root), tables):
        versioned.publish(table, root)
    users = spark.createDataFrame([(1,), (1,), (None,), (99,)], "user_id BIGINT")
    publish = versioned.publish

    def stop_before_archive(df, root, **options):
        if root == archive_root:
            raise RuntimeError("stopped")
        return publish(df, root, **options)

    monkeypatch.setattr(versioned, "publish", stop_before_archive)
    with pytest.raises(RuntimeError):
        archive.run_restore(spark, live_root, archive_root, users)
    monkeypatch.undo()
    assert len(rows(spark, archive_root)) == 5  # nothing is lost: the archive still has what the live table got
    assert archive.run_restore(spark, live_root, archive_root, users) == 3
    assert rows(spark, live_root) == [(1, 1, None, "x"), (2, None, "phone", None), (3, 2, "phone", None), (4, 1, "tv", None), (5, None, "tv", "y")]
    assert rows(spark, archive_root) == [(3, 4, "tv", "w"), (6, 3, "tv", "z")]
    before = versioned.current_version_path(spark, live_root)
    assert archive.run_restore(spark, live_root, archive_root, users) == 0
    assert versioned.current_version_path(spark, live_root) == before


def test_restoring_nobody_keeps_the_live_table(spark, tables):
    live, archived = tables
    restored = archive.restore_users(live, archived, spark.createDataFrame([(99,)], "user_id BIGINT"))
    assert restored.columns == archived.columns and rows_of_spark(restored.drop("archive_note")) == rows_of_spark(live)
