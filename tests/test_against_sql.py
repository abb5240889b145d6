"""Every job with an exact result equals its equivalent SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tidemark.plans import analytics, archive, audit, objects, relay

CASES = [
    (analytics.daily_event_metrics_exact, analytics.DAILY_EVENT_METRICS_EXACT_SQL),
    (analytics.ingest_user_events, analytics.INGEST_USER_EVENTS_SQL),
    (analytics.expire_raw_events, analytics.EXPIRE_RAW_EVENTS_SQL),
    (analytics.active_user_days, analytics.ACTIVE_USER_DAYS_SQL),
    (analytics.daily_active_users, analytics.DAILY_ACTIVE_USERS_SQL),
    (analytics.returning_users, analytics.RETURNING_USERS_SQL),
    (analytics.returned_per_day, analytics.RETURNED_PER_DAY_SQL),
    (analytics.retention_7d, analytics.RETENTION_7D_SQL),
    (analytics.retention_by_horizon, analytics.RETENTION_BY_HORIZON_SQL),
    (analytics.retention_stream, analytics.RETENTION_7D_SQL),
    (analytics.new_user_retention_7d, analytics.NEW_USER_RETENTION_7D_SQL),
    (analytics.late_arrivals_per_day, analytics.LATE_ARRIVALS_PER_DAY_SQL),
    (analytics.weekly_active_users, analytics.WEEKLY_ACTIVE_USERS_SQL),
    (analytics.cohort_spending, analytics.COHORT_SPENDING_SQL),
    (analytics.rolling_active_users, analytics.ROLLING_ACTIVE_USERS_SQL),
    (audit.pair_versions, audit.PAIR_VERSIONS_SQL),
    (audit.field_changes, audit.FIELD_CHANGES_SQL),
    (audit.audit_user_changes, audit.AUDIT_USER_CHANGES_SQL),
    (audit.assign_audit_ids, audit.ASSIGN_AUDIT_IDS_SQL),
    (audit.previous_day_changes, audit.PREVIOUS_DAY_CHANGES_SQL),
    (audit.export_audit_csv, audit.EXPORT_AUDIT_CSV_SQL),
    (audit.audit_export_backfill, audit.AUDIT_EXPORT_BACKFILL_SQL),
    (audit.audit_change_stream, audit.AUDIT_CHANGE_STREAM_SQL),
    (audit.current_users, audit.CURRENT_USERS_SQL),
    (audit.audit_user_history, audit.AUDIT_USER_HISTORY_SQL),
    (audit.undo_account_changes, audit.UNDO_ACCOUNT_CHANGES_SQL),
    (audit.role_holders_per_day, audit.ROLE_HOLDERS_PER_DAY_SQL),
    (audit.daily_field_change_counts, audit.DAILY_FIELD_CHANGE_COUNTS_SQL),
    (archive.read_activity_docs, archive.READ_ACTIVITY_DOCS_SQL),
    (archive.registered_before, archive.REGISTERED_BEFORE_SQL),
    (archive.last_activity, archive.LAST_ACTIVITY_SQL),
    (archive.inactive_since, archive.INACTIVE_SINCE_SQL),
    (archive.find_inactive_users, archive.FIND_INACTIVE_USERS_SQL),
    (archive.collect_document_ids, archive.COLLECT_DOCUMENT_IDS_SQL),
    (archive.documents_of_users, archive.DOCUMENTS_OF_USERS_SQL),
    (archive.remaining_live_docs, archive.REMAINING_LIVE_DOCS_SQL),
    (archive.upsert_archive, archive.UPSERT_ARCHIVE_SQL),
    (archive.archive_inactive_users, archive.ARCHIVE_INACTIVE_USERS_SQL),
    (archive.archive_report, archive.ARCHIVE_REPORT_SQL),
    (relay.read_outbox, relay.READ_OUTBOX_SQL),
    (relay.select_unsent, relay.SELECT_UNSENT_SQL),
    (relay.mark_sent, relay.MARK_SENT_SQL),
    (relay.relay_outbox, relay.RELAY_OUTBOX_SQL),
    (relay.relay_rerun, relay.RELAY_RERUN_SQL),
    (relay.relay_roundtrip, relay.RELAY_ROUNDTRIP_SQL),
    (relay.decode_messages, relay.DECODE_MESSAGES_SQL),
    (relay.ingest_login_messages, relay.INGEST_LOGIN_MESSAGES_SQL),
    (objects.load_objects, objects.LOAD_OBJECTS_SQL),
    (objects.object_versions, objects.OBJECT_VERSIONS_SQL),
    (objects.current_objects, objects.CURRENT_OBJECTS_SQL),
    (objects.list_objects, objects.LIST_OBJECTS_SQL),
    (objects.expire_objects, objects.EXPIRE_OBJECTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
