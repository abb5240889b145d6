"""User change-audit jobs over a folder holding ``user_versions.parquet``."""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import dated_name
from tidemark.functions.time import as_date
from tidemark.operators import audit, cohorts
from tidemark.operators.numbering import bucket_bounds
from tidemark.session import list_dir, pin, rename_many, set_aside, work_path
from tidemark.sources import exports
from tidemark.sources.tables import USER_VERSIONS, read_table
from tidemark.streaming import jobs as streams

AUDIT_SCHEMA = ("id BIGINT, user_id BIGINT, changed_at TIMESTAMP_NTZ, changed_by STRING, "
                "field_changed STRING, old_value STRING, new_value STRING")
EXPORT_PREFIX = "user_audit_export_"
EXPORT_SUFFIX = ".csv"


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_versions")


def pair_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each update paired with the version it replaced."""
    return audit.pair_versions(_versions(spark, data_dir))


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per changed field of each update."""
    pairs = audit.pair_versions(_versions(spark, data_dir))
    return audit.field_changes(pairs).select("user_id", "seq", "field_changed", "old_value", "new_value")


def append_audit(spark: SparkSession, rows: DataFrame, audit_root: str) -> DataFrame:
    """Append audit rows to the audit table at ``audit_root`` (created if absent) and read it back."""
    rows.select(*audit.AUDIT_COLUMNS).write.mode("append").parquet(audit_root)
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_root)


def audit_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every update of the change feed into a new audit table and read it back."""
    return append_audit(spark, _audit_table(spark, data_dir), work_path(spark, "users_audit"))


def assign_audit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows numbered 1..n in ``(seq, field)`` order."""
    versions = _versions(spark, data_dir)
    bounds = bucket_bounds(versions, "seq")
    rows = audit.assign_ids(audit.audit_rows(versions, bounds=bounds), start_id=1, bounds=bounds)
    return rows.select("id", "user_id", "seq", "field_changed")


def _audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_changes(_versions(spark, data_dir))


def previous_day_changes(spark: SparkSession, data_dir: str, as_of="2024-03-15") -> DataFrame:
    """Audit rows changed on the calendar day before ``as_of``, by change time."""
    return audit.previous_day_rows(_audit_table(spark, data_dir), "changed_at", as_of).orderBy("changed_at")


def export_audit_csv(spark: SparkSession, data_dir: str, as_of="2024-03-15",
                     out_dir: str | None = None, single_file: bool = False) -> DataFrame:
    """Write the previous day's audit rows to ``user_audit_export_<as_of>.csv`` and read it back."""
    out_dir = out_dir or work_path(spark, "audit_exports")
    path = export_day(_audit_table(spark, data_dir), out_dir, as_of, single_file)
    return exports.read_csv(spark, path, AUDIT_SCHEMA)


def export_day(audit_rows: DataFrame, out_dir: str, as_of, single_file: bool = False) -> str:
    """Export one run date: the rows of the day before, ordered by change time, with a header.

    The export is a folder of ordered parts, or with ``single_file`` one file.
    """
    path = f"{out_dir}/{dated_name(EXPORT_PREFIX, as_of, EXPORT_SUFFIX)}"
    rows = audit.previous_day_rows(audit_rows, "changed_at", as_of).select(*audit.AUDIT_COLUMNS)
    exports.write_csv(rows, path, order_by=["changed_at"], single_file=single_file)
    return path


def export_range(audit_rows: DataFrame, out_dir: str, first, last) -> list[str]:
    """Daily exports for every run date from ``first`` to ``last`` in one pass over the audit rows.

    Rows are split by run date (the day after their change date) in one
    partitioned write, and each run-date folder is then renamed to its dated
    export name.  Run dates with no rows get a header-only export.
    """
    spark = audit_rows.sparkSession
    first_d, last_d = as_date(first), as_date(last)
    lo = F.lit(first_d - _dt.timedelta(days=1)).cast("date")
    hi = F.lit(last_d - _dt.timedelta(days=1)).cast("date")
    change_day = F.to_date("changed_at")
    rows = (audit_rows.where(change_day.between(lo, hi))
            .withColumn("export_date", F.date_add(change_day, 1))
            .select("export_date", *audit.AUDIT_COLUMNS))
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex[:12]}"
    # Range partitioning spreads a busy day over several writers; each writes its
    # own part into the day's folder, and parts follow the change-time order.
    (rows.repartitionByRange("export_date", "changed_at").sortWithinPartitions("export_date", "changed_at")
     .write.mode("errorifexists").partitionBy("export_date").options(**exports.CSV_OPTIONS).csv(staging))
    written = {}
    for name in list_dir(spark, staging):
        if name.startswith("export_date="):
            written[name.split("=", 1)[1]] = f"{staging}/{name}"
    paths, moves = [], []
    day = first_d
    while day <= last_d:
        target = f"{out_dir}/{dated_name(EXPORT_PREFIX, day, EXPORT_SUFFIX)}"
        if day.isoformat() in written:
            moves.append((written[day.isoformat()], target))
        else:
            set_aside(spark, target)
            exports.write_header_only_csv(spark, target, list(audit.AUDIT_COLUMNS))
        paths.append(target)
        day += _dt.timedelta(days=1)
    rename_many(spark, moves)
    return paths


def audit_export_backfill(spark: SparkSession, data_dir: str, first="2024-01-02",
                          last="2024-07-01") -> DataFrame:
    """Daily exports for a range of run dates, read back with their run date."""
    out_dir = work_path(spark, "audit_exports")
    files = exports.read_csv(spark, export_range(_audit_table(spark, data_dir), out_dir, first, last), AUDIT_SCHEMA)
    stamp = F.regexp_extract(F.input_file_name(), EXPORT_PREFIX + r"(\d{4}-\d{2}-\d{2})", 1)
    return files.select(F.to_date(stamp).alias("export_date"), *audit.AUDIT_COLUMNS)


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every user."""
    return audit.current_versions(_versions(spark, data_dir))


def audit_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value each user's fields held, checked against the current users.

    Fields whose last value differs from the users table are written to a
    report table, and a warning names their number and that table.
    """
    versions = _versions(spark, data_dir)
    history = pin(audit.field_history(versions))
    report = work_path(spark, "history_differences")
    audit.history_differences(history, audit.current_versions(versions)).write.parquet(report)
    if differences := spark.read.parquet(report).count():
        logging.getLogger(__name__).warning("%d fields differ from the users table: %s", differences, report)
    return history


def undo_account_changes(spark: SparkSession, data_dir: str, account: str = "op_anna") -> DataFrame:
    """The users table after undoing every change that ``account`` made."""
    return audit.undo_changes(_versions(spark, data_dir), account)


def daily_field_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes and changed users per day and field."""
    return audit.daily_field_change_counts(audit.audit_rows(_versions(spark, data_dir)))


def role_holders_per_day(spark: SparkSession, data_dir: str, first="2024-01-01", last="2024-06-30") -> DataFrame:
    """Access review: how many users held, gained or lost each role at the end of every date."""
    return cohorts.role_holders(_versions(spark, data_dir), first, last)


def audit_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed through the audit stream job and read the audit table back."""
    stream = (spark.readStream.schema(USER_VERSIONS)
              .option("recursiveFileLookup", "true").parquet(f"{data_dir.rstrip('/')}/user_versions.parquet"))
    audit_path = work_path(spark, "stream_audit")
    q = streams.audit_stream(stream, work_path(spark, "stream_versions"), audit_path,
                             work_path(spark, "stream_audit_ckpt"))
    q.awaitTermination()
    return streams.read_audit(spark, audit_path)


# --- equivalent SQL (DuckDB) -------------------------------------------------------------------
# Pairs by LAG over each id's distinct versions and one UNION ALL branch per field, the
# direct shape of the definitions; ids are derived from (seq, field), dense ids numbered in
# (seq, field) order.

_PAIRS = """
v AS (SELECT DISTINCT ON (id, seq) * FROM user_versions),
p AS (SELECT id, lag(seq) OVER w AS old_seq, seq AS new_seq,
             lag(name) OVER w AS old_name, name AS new_name,
             lag(email) OVER w AS old_email, email AS new_email,
             lag(role) OVER w AS old_role, role AS new_role, updated_at, changed_by
      FROM v WINDOW w AS (PARTITION BY id ORDER BY seq)),
pairs AS (SELECT * FROM p WHERE old_seq IS NOT NULL)"""

_CHANGES = _PAIRS + """,
c AS (
  SELECT id AS user_id, new_seq AS seq, 0 AS field_rank, 'name' AS field_changed,
         old_name AS old_value, new_name AS new_value, updated_at, changed_by
  FROM pairs WHERE old_name IS DISTINCT FROM new_name
  UNION ALL
  SELECT id, new_seq, 1, 'email', old_email, new_email, updated_at, changed_by
  FROM pairs WHERE old_email IS DISTINCT FROM new_email
  UNION ALL
  SELECT id, new_seq, 2, 'role', old_role, new_role, updated_at, changed_by
  FROM pairs WHERE old_role IS DISTINCT FROM new_role),
a AS (
  SELECT CAST((seq - least(0, (SELECT min(seq) FROM user_versions))) * 4 + field_rank + 1 AS BIGINT) AS id,
         user_id, seq, field_rank, updated_at AS changed_at, changed_by, field_changed, old_value, new_value
  FROM c)"""

PAIR_VERSIONS_SQL = f"WITH {_PAIRS} SELECT * FROM pairs"

FIELD_CHANGES_SQL = f"""WITH {_CHANGES}
SELECT user_id, seq, field_changed, old_value, new_value FROM c"""

AUDIT_USER_CHANGES_SQL = f"""WITH {_CHANGES}
SELECT id, user_id, changed_at, changed_by, field_changed, old_value, new_value FROM a"""

ASSIGN_AUDIT_IDS_SQL = f"""WITH {_CHANGES}
SELECT CAST(row_number() OVER (ORDER BY seq, field_rank) AS BIGINT) AS id, user_id, seq, field_changed FROM a"""

PREVIOUS_DAY_CHANGES_SQL = f"""WITH {_CHANGES}
SELECT id, user_id, changed_at, changed_by, field_changed, old_value, new_value FROM a
WHERE changed_at >= TIMESTAMP '2024-03-14 00:00:00' AND changed_at < TIMESTAMP '2024-03-15 00:00:00'
ORDER BY changed_at"""

EXPORT_AUDIT_CSV_SQL = PREVIOUS_DAY_CHANGES_SQL

AUDIT_EXPORT_BACKFILL_SQL = f"""WITH {_CHANGES}
SELECT CAST(changed_at AS DATE) + 1 AS export_date, id, user_id, changed_at, changed_by, field_changed,
       old_value, new_value FROM a
WHERE changed_at >= TIMESTAMP '2024-01-01 00:00:00' AND changed_at < TIMESTAMP '2024-07-01 00:00:00'"""

AUDIT_CHANGE_STREAM_SQL = f"""WITH {_CHANGES}
SELECT CAST(4 * seq + field_rank + 1 AS BIGINT) AS id, user_id, updated_at AS changed_at, changed_by,
       field_changed, old_value, new_value FROM c"""

_FIRST = "first AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)"

AUDIT_USER_HISTORY_SQL = f"""WITH {_CHANGES}, {_FIRST}
SELECT id AS user_id, field, 0 AS step, value, NULL::TIMESTAMP AS changed_at, NULL::VARCHAR AS changed_by FROM (
  SELECT id, 'name' AS field, name AS value FROM first UNION ALL SELECT id, 'email', email FROM first
  UNION ALL SELECT id, 'role', role FROM first)
UNION ALL
SELECT user_id, field_changed, CAST(row_number() OVER (PARTITION BY user_id, field_changed ORDER BY seq) AS INTEGER),
       new_value, changed_at, changed_by FROM a"""

UNDO_ACCOUNT_CHANGES_SQL = f"""WITH {_CHANGES}, {_FIRST},
last AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
o AS (SELECT * FROM c WHERE changed_by IS DISTINCT FROM 'op_anna'
      QUALIFY row_number() OVER (PARTITION BY user_id, field_changed ORDER BY seq DESC) = 1),
r AS (SELECT f.id, CASE WHEN n.seq IS NULL THEN f.name ELSE n.new_value END AS name,
             CASE WHEN e.seq IS NULL THEN f.email ELSE e.new_value END AS email,
             CASE WHEN r.seq IS NULL THEN f.role ELSE r.new_value END AS role
      FROM first f LEFT JOIN o n ON n.user_id = f.id AND n.field_changed = 'name'
      LEFT JOIN o e ON e.user_id = f.id AND e.field_changed = 'email'
      LEFT JOIN o r ON r.user_id = f.id AND r.field_changed = 'role')
SELECT r.*, CAST(r.name IS DISTINCT FROM l.name AS INTEGER) + CAST(r.email IS DISTINCT FROM l.email AS INTEGER)
       + CAST(r.role IS DISTINCT FROM l.role AS INTEGER) AS fields_undone
FROM r JOIN last l ON l.id = r.id"""

CURRENT_USERS_SQL = """
SELECT id, seq, name, email, role, updated_at, changed_by FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM user_versions) WHERE rn = 1
"""

ROLE_HOLDERS_PER_DAY_SQL = """
WITH e AS (SELECT id, seq, role, coalesce(CAST(max(updated_at) OVER (PARTITION BY id ORDER BY seq) AS DATE), DATE '2024-01-01') AS day
           FROM user_versions),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-12-31', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS d),
held AS (SELECT d, id, arg_max(struct_pack(r := role), seq).r AS role FROM days JOIN e ON e.day <= d GROUP BY d, id),
moves AS (SELECT d, role, 1 AS users, CASE WHEN EXISTS (SELECT 1 FROM held b WHERE b.id = h.id AND b.d = h.d - 1
                                                        AND b.role IS NOT DISTINCT FROM h.role) THEN 0 ELSE 1 END AS gained, 0 AS lost FROM held h
          UNION ALL
          SELECT b.d + 1, b.role, 0, 0, 1 FROM held b JOIN held h ON h.id = b.id AND h.d = b.d + 1 AND h.role IS DISTINCT FROM b.role)
SELECT d AS role_date, role, sum(users) AS users, sum(gained) AS gained, sum(lost) AS lost
FROM moves WHERE d >= DATE '2024-01-01' GROUP BY d, role
"""

DAILY_FIELD_CHANGE_COUNTS_SQL = f"""WITH {_CHANGES}
SELECT CAST(changed_at AS DATE) AS change_date, field_changed, count(*) AS changes,
       count(DISTINCT user_id) AS users FROM a GROUP BY 1, 2"""
