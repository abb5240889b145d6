"""Archival jobs over a folder holding ``activity_docs.parquet`` and ``archived_docs.parquet``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import dated_name
from tidemark.operators import archive
from tidemark.session import list_dir, pin, rename_many, work_path
from tidemark.sources import exports, versioned
from tidemark.sources.documents import read_documents
from tidemark.sources.keyed import KeyedTable
from tidemark.sources.tables import ACTIVITY_DOCS, ARCHIVED_DOCS, table_path

AS_OF = "2024-05-01 00:00:00"
REPORT_PREFIX = "archive_report_users_"
REPORT_SUFFIX = ".json"
REPORT_SCHEMA = "date STRING, archived_users_count BIGINT"


def _live(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, table_path(data_dir, "activity_docs"), ACTIVITY_DOCS)


def _archived(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, table_path(data_dir, "archived_docs"), ARCHIVED_DOCS)


def read_activity_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live documents with their declared nested schema."""
    return _live(spark, data_dir)


def registered_before(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Documents registered at least 30 days before ``as_of`` (inclusive, time of day kept)."""
    return archive.registered_before(_live(spark, data_dir), as_of)


def last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event time of every user over all of their documents."""
    return archive.last_activity(_live(spark, data_dir))


def inactive_since(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Users whose latest event is at least 14 days before ``as_of`` (inclusive)."""
    return archive.inactive_since(archive.last_activity(_live(spark, data_dir)), as_of)


def find_inactive_users(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Users registered at least 30 days and inactive at least 14 days at ``as_of``."""
    return archive.find_inactive_users(_live(spark, data_dir), as_of)


def collect_document_ids(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per inactive user, the sorted ids of the documents that passed the registration test."""
    return archive.collect_document_ids(_live(spark, data_dir), as_of)


def _chosen_users(docs: DataFrame, as_of) -> DataFrame:
    """The users to archive, fixed once."""
    return pin(archive.find_inactive_users(docs, as_of).select("user_id"))


def documents_of_users(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Every live document of the users chosen for archival at ``as_of``."""
    docs = _live(spark, data_dir)
    return archive.documents_of_users(docs, _chosen_users(docs, as_of))


def remaining_live_docs(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The live documents left once the chosen users' documents are moved."""
    docs = _live(spark, data_dir)
    return archive.documents_not_of_users(docs, _chosen_users(docs, as_of))


def upsert_archive(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The archive after upserting the chosen users' documents by ``_id``."""
    docs = _live(spark, data_dir)
    moved = archive.documents_of_users(docs, _chosen_users(docs, as_of))
    return archive.upsert_by_key(_archived(spark, data_dir), moved, "_id")


def archive_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Write the run's report file (run date, number of users archived) and read it back; no row when none qualify."""
    users = archive.find_inactive_users(_live(spark, data_dir), as_of)
    path = f"{work_path(spark, 'archive_reports')}/{dated_name(REPORT_PREFIX, as_of, REPORT_SUFFIX)}"
    exports.write_json_report(archive.archive_report(users, as_of), path)
    return spark.read.schema(REPORT_SCHEMA).json(path)


def run_archival(spark: SparkSession, live_root: str, archive_root: str, report_dir: str, as_of,
                 initial_live: DataFrame | None = None, initial_archive: DataFrame | None = None) -> int:
    """One daily archival run on versioned live and archive tables; returns the users moved.

    The user set is fixed once (pinned) before any table changes.  Then the new
    archive is published, then the report, and the live table last, so a
    retry after a crash finds the same users and converges.  With no user to
    move nothing is written.  ``initial_live`` and ``initial_archive`` are the
    tables as first given, used while a root has no version of its own.
    """
    # Stored versions are read with their own schema, so columns of any run survive the next.
    live = (versioned.read_current(spark, live_root) if initial_live is None
            else versioned.read_current_or(spark, live_root, initial_live))
    users = pin(archive.find_inactive_users(live, as_of).select("user_id"))
    n_users = users.count()
    if n_users == 0:
        return 0
    moved = archive.documents_of_users(live, users)
    current_archive = (versioned.read_current(spark, archive_root) if initial_archive is None
                       else versioned.read_current_or(spark, archive_root, initial_archive))
    versioned.publish(archive.upsert_by_key(current_archive, moved, "_id"), archive_root)
    report = archive.archive_report(users, as_of)
    exports.write_json_report(report, f"{report_dir}/{dated_name(REPORT_PREFIX, as_of, REPORT_SUFFIX)}")
    versioned.publish(archive.documents_not_of_users(live, users), live_root)
    return n_users


def archive_inactive_users(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Daily archival on copies of the live and archive tables; returns the new archive."""
    live_root, archive_root = work_path(spark, "live_docs"), work_path(spark, "archived_docs")
    archived = _archived(spark, data_dir)
    run_archival(spark, live_root, archive_root, work_path(spark, "archive_reports"), as_of,
                 initial_live=_live(spark, data_dir), initial_archive=archived)
    return versioned.read_current_or(spark, archive_root, archived)


def run_restore(spark: SparkSession, live_root: str, archive_root: str, users: DataFrame,
                initial_live: DataFrame | None = None, initial_archive: DataFrame | None = None) -> int:
    """Move all archived documents of ``users`` (column ``user_id``, NULL for those without) back; returns their number.

    The inverse of :func:`run_archival`, with the same upsert rules: an archived document
    replaces the live one of its ``_id``.  The live table is published before the
    archive, so a document is in at least one of them at any time, and a retry after a
    crash in between converges.  With no document to return nothing is written.
    """
    archived = (versioned.read_current(spark, archive_root) if initial_archive is None
                else versioned.read_current_or(spark, archive_root, initial_archive))
    returned = pin(archive.documents_of_users(archived, users))
    n_returned = returned.count()
    if n_returned:
        live = (versioned.read_current(spark, live_root) if initial_live is None
                else versioned.read_current_or(spark, live_root, initial_live))
        versioned.publish(archive.upsert_by_key(live, returned, "_id"), live_root)
        versioned.publish(archive.delete_by_key(archived, returned, "_id"), archive_root)
    return n_returned


def restore_users(live: DataFrame, archived: DataFrame, users: DataFrame) -> DataFrame:
    """Restore ``users`` on new versions of the two tables; returns the new live table with the archive's columns."""
    spark = live.sparkSession
    live_root, archive_root = work_path(spark, "live_docs"), work_path(spark, "archived_docs")
    live = live.unionByName(archived.limit(0), allowMissingColumns=True)
    run_restore(spark, live_root, archive_root, users, initial_live=live, initial_archive=archived)
    return versioned.read_current_or(spark, live_root, live)


def run_keyed_archival(spark: SparkSession, live: KeyedTable, archived: KeyedTable, report_dir: str, as_of) -> int:
    """One daily archival run that rewrites only the buckets its users and documents fall in; returns the users moved.

    ``live`` is keyed by ``user_id`` and ``archived`` by ``_id``.  The order of steps is that of
    :func:`run_archival`: archive, report, live table, so a retry after a crash converges.
    """
    docs = live.read(spark)
    users = pin(archive.find_inactive_users(docs, as_of).select("user_id"))
    n_users = users.count()
    if n_users:
        moved = pin(archive.documents_of_users(docs, users))
        archived.change(moved, lambda old: archive.upsert_by_key(old, moved, "_id"))
        exports.write_json_report(archive.archive_report(users, as_of), f"{report_dir}/{dated_name(REPORT_PREFIX, as_of, REPORT_SUFFIX)}")
        live.change(users, lambda old: archive.documents_not_of_users(old, users))
    return n_users


def archive_folder(spark: SparkSession, live_path: str, archived_path: str, dates: list[str], buckets: int = 16) -> tuple[KeyedTable, KeyedTable]:
    """Load document folders into keyed tables and run the archival for each of ``dates`` in turn.

    The files of a folder may differ in their fields; all fields of all files are
    kept.  Returns the live and the archive table.
    """
    docs = read_documents(spark, live_path, ACTIVITY_DOCS)
    live = KeyedTable(work_path(spark, "live_docs"), ("user_id",), buckets)
    archived = KeyedTable(work_path(spark, "archived_docs"), ("_id",), buckets)
    live.create(docs)
    # Upserting no documents gives the archive the fields of the live ones.
    archived.create(archive.upsert_by_key(read_documents(spark, archived_path, ARCHIVED_DOCS), docs.limit(0), "_id"))
    reports = work_path(spark, "archive_reports")
    for as_of in dates:
        run_keyed_archival(spark, live, archived, reports, as_of)
    return live, archived


def backfill_archival(spark: SparkSession, live: DataFrame, archived: DataFrame, first, last,
                      live_root: str, archive_root: str, report_dir: str) -> DataFrame:
    """Daily archival for every date from ``first`` to ``last`` in turn, computed in one pass.

    Each user's archival run is found by :func:`archive.first_archive_dates`;
    the reports per run date, the final archive and the final live table are
    then written once each.  Returns the reports, one row per run that moved
    users.
    """
    firsts = pin(archive.first_archive_dates(live, first, last))
    users = firsts.select("user_id")
    date = F.date_format("archive_date", "yyyy-MM-dd")
    report = (firsts.groupBy("archive_date").agg(F.count(F.lit(1)).alias("archived_users_count"))
              .select(date.alias("run"), date.alias("date"), "archived_users_count"))
    staging = f"{report_dir}/_staging-{uuid.uuid4().hex[:12]}"
    report.repartition("run").write.partitionBy("run").json(staging)
    moves = [(f"{staging}/{name}", f"{report_dir}/{dated_name(REPORT_PREFIX, name.split('=', 1)[1], REPORT_SUFFIX)}")
             for name in list_dir(spark, staging) if name.startswith("run=")]
    rename_many(spark, moves)
    moved = archive.documents_of_users(live, users)
    versioned.publish(archive.upsert_by_key(archived, moved, "_id"), archive_root)
    versioned.publish(archive.documents_not_of_users(live, users), live_root)
    if not moves:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).json([path for _, path in moves])


def archive_backfill(spark: SparkSession, data_dir: str, first="2024-02-01", last="2024-07-01") -> DataFrame:
    """Daily archival for every date of a range in turn, on new versions of the two tables."""
    return backfill_archival(spark, _live(spark, data_dir), _archived(spark, data_dir), first, last,
                             work_path(spark, "live_docs"), work_path(spark, "archived_docs"),
                             work_path(spark, "archive_reports"))


# --- equivalent SQL (DuckDB) -------------------------------------------------------------------
# Cutoffs for the run at 2024-05-01 00:00:00: registered by 2024-04-01, inactive since 2024-04-17.

_CHOSEN = """
chosen AS (
  SELECT user_id, max(event_time) AS last_event FROM activity_docs
  WHERE user_info.registration_date <= TIMESTAMP '2024-04-01 00:00:00'
  GROUP BY user_id HAVING max(event_time) <= TIMESTAMP '2024-04-17 00:00:00')"""

_MOVED = f"""WITH {_CHOSEN},
moved AS (SELECT d.* FROM activity_docs d
          WHERE EXISTS (SELECT 1 FROM chosen c WHERE c.user_id IS NOT DISTINCT FROM d.user_id))"""

READ_ACTIVITY_DOCS_SQL = "SELECT * FROM activity_docs"

REGISTERED_BEFORE_SQL = """
SELECT * FROM activity_docs WHERE user_info.registration_date <= TIMESTAMP '2024-04-01 00:00:00'
"""

LAST_ACTIVITY_SQL = "SELECT user_id, max(event_time) AS last_event FROM activity_docs GROUP BY user_id"

INACTIVE_SINCE_SQL = """
SELECT user_id, max(event_time) AS last_event FROM activity_docs
GROUP BY user_id HAVING max(event_time) <= TIMESTAMP '2024-04-17 00:00:00'
"""

FIND_INACTIVE_USERS_SQL = f"WITH {_CHOSEN} SELECT * FROM chosen"

COLLECT_DOCUMENT_IDS_SQL = f"""WITH {_CHOSEN}
SELECT c.user_id, list_sort(list(DISTINCT d._id)) AS document_ids
FROM chosen c JOIN activity_docs d ON d.user_id IS NOT DISTINCT FROM c.user_id
WHERE d.user_info.registration_date <= TIMESTAMP '2024-04-01 00:00:00'
GROUP BY c.user_id"""

DOCUMENTS_OF_USERS_SQL = f"{_MOVED} SELECT * FROM moved"

REMAINING_LIVE_DOCS_SQL = f"""{_MOVED}
SELECT * FROM activity_docs d WHERE NOT EXISTS (SELECT 1 FROM moved m WHERE m._id = d._id)"""

UPSERT_ARCHIVE_SQL = f"""{_MOVED}
SELECT coalesce(m._id, a._id) AS _id,
       CASE WHEN m._id IS NOT NULL THEN m.user_id ELSE a.user_id END AS user_id,
       CASE WHEN m._id IS NOT NULL THEN m.event_type ELSE a.event_type END AS event_type,
       CASE WHEN m._id IS NOT NULL THEN m.event_time ELSE a.event_time END AS event_time,
       CASE WHEN m._id IS NOT NULL THEN m.user_info ELSE a.user_info END AS user_info,
       CASE WHEN m._id IS NOT NULL THEN m.device ELSE a.device END AS device,
       CASE WHEN m._id IS NOT NULL THEN m.tags ELSE a.tags END AS tags,
       a.archived_at, a.archive_note
FROM archived_docs a FULL OUTER JOIN moved m ON m._id = a._id"""

ARCHIVE_INACTIVE_USERS_SQL = UPSERT_ARCHIVE_SQL

ARCHIVE_REPORT_SQL = f"""WITH {_CHOSEN}
SELECT '2024-05-01' AS date, count(*) AS archived_users_count FROM chosen HAVING count(*) > 0"""
