"""The command-line entry lists the jobs and writes a job's result."""

from __future__ import annotations

from tidemark.__main__ import jobs, main


def test_jobs_are_listed_with_their_parameters():
    table = jobs()
    assert {"daily_event_metrics", "retention_7d", "export_audit_csv", "archive_inactive_users"} <= set(table)
    assert "stream_user_events" not in table


def test_main_writes_the_result(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    assert main(["expire_objects", "--data-dir", f"{data_root}/sf0.001", "--param", "days=3",
                 "--out", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() > 0
