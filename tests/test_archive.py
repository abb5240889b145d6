"""Archival: inclusive cutoffs, per-document registration test, upsert semantics, reruns, backfill."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import archive
from tidemark.plans import archive as jobs
from tidemark.session import path_exists, work_path
from tidemark.sources import versioned
from tidemark.sources.tables import ACTIVITY_DOCS, ARCHIVED_DOCS

AS_OF = "2024-05-01 00:00:00"
REG_CUT = dt.datetime(2024, 4, 1)
SEEN_CUT = dt.datetime(2024, 4, 17)
SEC = dt.timedelta(seconds=1)


def _docs(spark, rows):
    full = [(i, u, "view", t, None if reg is False else (reg, "free", "DE"), None, None)
            for i, u, t, reg in rows]
    return spark.createDataFrame(full, ACTIVITY_DOCS)


def _users(df):
    return sorted((r.user_id for r in df.collect()), key=lambda u: (u is None, u))


def test_cutoffs_are_inclusive(spark):
    docs = _docs(spark, [(1, 1, SEEN_CUT, REG_CUT), (2, 2, SEEN_CUT + SEC, REG_CUT),
                         (3, 3, SEEN_CUT, REG_CUT + SEC)])
    assert _users(archive.find_inactive_users(docs, AS_OF)) == [1]


def test_null_times_and_missing_registration_do_not_qualify(spark):
    docs = _docs(spark, [(1, 1, None, REG_CUT), (2, 2, dt.datetime(2024, 1, 1), False),
                         (3, 3, dt.datetime(2024, 1, 1), None)])
    assert _users(archive.find_inactive_users(docs, AS_OF)) == []


def test_recent_document_without_registration_moves_with_its_user(spark):
    docs = _docs(spark, [(1, 9, dt.datetime(2024, 1, 5), dt.datetime(2023, 12, 1)),
                         (2, 9, dt.datetime(2024, 4, 30), False), (3, 8, dt.datetime(2024, 4, 30), REG_CUT)])
    users = archive.find_inactive_users(docs, AS_OF)
    assert sorted(r._id for r in archive.documents_of_users(docs, users).collect()) == [1, 2]
    assert [tuple(r) for r in archive.archive_report(users, AS_OF).collect()] == [("2024-05-01", 1)]
    ids = archive.collect_document_ids(docs, AS_OF).collect()
    assert [(r.user_id, r.document_ids) for r in ids] == [(9, [1])]


def test_null_user_group_is_one_user(spark):
    docs = _docs(spark, [(1, None, dt.datetime(2024, 1, 5), REG_CUT), (2, None, dt.datetime(2024, 1, 6), REG_CUT)])
    users = archive.find_inactive_users(docs, AS_OF)
    assert _users(users) == [None]
    assert archive.documents_of_users(docs, users).count() == 2
    assert archive.documents_not_of_users(docs, users).count() == 0


def test_upsert_sets_supplied_fields_and_keeps_archive_only_ones(spark):
    old = spark.createDataFrame([(1, 5, "old", None, None, "tablet", ["x"], dt.datetime(2024, 1, 1), "kept"),
                                 (2, 6, "stay", None, None, None, None, None, None)], ARCHIVED_DOCS)
    new = spark.createDataFrame([(1, 5, "new", None, None, None, None), (3, 7, "fresh", None, None, "pc", None)],
                                ACTIVITY_DOCS)
    got = {r._id: r for r in archive.upsert_by_key(old, new).collect()}
    assert (got[1].event_type, got[1].device, got[1].tags, got[1].archive_note) == ("new", None, None, "kept")
    assert got[2].event_type == "stay" and got[3].archive_note is None and got[3].device == "pc"


def test_run_moves_documents_reports_and_second_run_changes_nothing(spark, sf001):
    live_root, arch_root = work_path(spark, "live"), work_path(spark, "arch")
    live0 = spark.read.parquet(f"{sf001}/activity_docs.parquet")
    arch0 = spark.read.parquet(f"{sf001}/archived_docs.parquet")
    versioned.seed(spark, live_root, live0)
    versioned.seed(spark, arch_root, arch0)
    reports = work_path(spark, "reports")
    moved = jobs.run_archival(spark, live_root, arch_root, reports, AS_OF)
    assert moved > 0
    live1 = versioned.read_current(spark, live_root, ACTIVITY_DOCS)
    arch1 = versioned.read_current(spark, arch_root, ARCHIVED_DOCS)
    ids = {r._id for r in live0.select("_id").union(arch0.select("_id")).collect()}
    assert {r._id for r in live1.select("_id").union(arch1.select("_id")).collect()} == ids
    report = spark.read.json(f"{reports}/archive_report_users_2024-05-01.json").collect()
    assert [(r.date, r.archived_users_count) for r in report] == [("2024-05-01", moved)]
    second_reports = work_path(spark, "reports")
    versions_before = (versioned.current_version_path(spark, live_root),
                       versioned.current_version_path(spark, arch_root))
    assert jobs.run_archival(spark, live_root, arch_root, second_reports, AS_OF) == 0
    # Nothing qualifies on the rerun: no new table versions and no report.
    assert (versioned.current_version_path(spark, live_root),
            versioned.current_version_path(spark, arch_root)) == versions_before
    assert not path_exists(spark, second_reports)


@pytest.mark.parametrize("folder,first,last", [
    ("sf0.01", dt.date(2024, 2, 1), dt.date(2024, 3, 15)),
    ("odd", dt.date(2024, 4, 20), dt.date(2024, 5, 10)),
])
def test_one_pass_backfill_equals_daily_runs_in_turn(spark, data_root, folder, first, last):
    """Brute force: replay every daily run on the tables the previous run left."""
    sf001 = f"{data_root}/{folder}"
    live_root, arch_root = work_path(spark, "live"), work_path(spark, "arch")
    versioned.seed(spark, live_root, spark.read.parquet(f"{sf001}/activity_docs.parquet"))
    versioned.seed(spark, arch_root, spark.read.parquet(f"{sf001}/archived_docs.parquet"))
    reports = work_path(spark, "reports")
    expected = {}
    day = first
    while day <= last:
        n = jobs.run_archival(spark, live_root, arch_root, reports, day)
        if n:
            expected[day.isoformat()] = n
        day += dt.timedelta(days=1)
    roots = work_path(spark, "b-live"), work_path(spark, "b-arch")
    got = jobs.backfill_archival(spark, spark.read.parquet(f"{sf001}/activity_docs.parquet"),
                                 spark.read.parquet(f"{sf001}/archived_docs.parquet"), first, last,
                                 *roots, work_path(spark, "b-reports")).collect()
    assert {r.date: r.archived_users_count for r in got} == expected
    for mine, theirs, schema in [(roots[0], live_root, ACTIVITY_DOCS), (roots[1], arch_root, ARCHIVED_DOCS)]:
        a = sorted(map(tuple, versioned.read_current(spark, mine, schema).select("_id", "user_id", "device").collect()))
        b = sorted(map(tuple, versioned.read_current(spark, theirs, schema).select("_id", "user_id", "device").collect()))
        assert a == b


def test_undeclared_columns_survive_every_run(spark, sf001):
    from pyspark.sql import functions as F

    roots = work_path(spark, "live"), work_path(spark, "arch")
    versioned.seed(spark, roots[0], spark.read.parquet(f"{sf001}/activity_docs.parquet").withColumn("referrer", F.lit("mail")))
    versioned.seed(spark, roots[1], spark.read.parquet(f"{sf001}/archived_docs.parquet"))
    runs = [jobs.run_archival(spark, *roots, work_path(spark, "reports"), day) for day in ("2024-03-01", "2024-04-01", "2024-05-01")]
    assert all(runs)
    assert all("referrer" in versioned.read_current(spark, root).columns for root in roots)


def test_backfill_twice_into_one_folder_and_with_nobody_to_archive(spark, sf001):
    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("activity_docs", "archived_docs")]
    folders = work_path(spark, "live"), work_path(spark, "arch"), work_path(spark, "reports")
    first, second = (sorted(map(tuple, jobs.backfill_archival(spark, *tables, "2024-04-20", "2024-04-25", *folders).collect())) for _ in range(2))
    assert first == second != []
    assert jobs.backfill_archival(spark, *tables, "2020-01-01", "2020-01-02", *folders).count() == 0


def test_json_documents_read_with_declared_schema(spark, tmp_path):
    from tidemark.sources.documents import read_documents

    # Made-up documents: one complete, one without user_info, one with an empty user_info.
    lines = ['{"_id": 1, "user_id": 5, "event_time": "2024-01-02T03:04:05", '
             '"user_info": {"registration_date": "2023-12-01T00:00:00", "plan": "free"}, "tags": ["a"]}',
             '{"_id": 2, "user_id": 5}',
             '{"_id": 3, "user_info": {}}']
    (tmp_path / "docs.json").write_text("\n".join(lines))
    docs = {r._id: r for r in read_documents(spark, str(tmp_path / "docs.json"), ACTIVITY_DOCS, fmt="json").collect()}
    assert docs[1].user_info.registration_date == dt.datetime(2023, 12, 1) and docs[1].tags == ["a"]
    assert docs[2].user_info is None and docs[2].event_time is None
    assert docs[3].user_info is not None and docs[3].user_info.registration_date is None
