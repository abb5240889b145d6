"""Structured Streaming jobs built on the batch operators.

Every job writes each micro-batch's output to ``<table>/batch_id=<n>``,
replacing that folder.  Spark's checkpoint records which source files (or
offsets) each batch covered, so:

* a restart resumes after the last committed batch, without loss;
* a batch delivered again after a failure rewrites its own folder with the
  same rows, so nothing is counted twice;
* no watermark is used: a row arriving weeks late still lands in its own day.

Readers of these tables see the union of all batch folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.audit import (AUDIT_COLUMNS, FIELDS, derived_ids, distinct_versions, field_changes,
                                      pair_versions)
from tidemark.operators.relay import decode_records
from tidemark.operators.retention import retention_from_user_days
from tidemark.operators.rollup import DEFAULT_LG_K, compact_states, rollup_states
from tidemark.functions.time import utc_date
from tidemark.session import list_dir, path_exists
from tidemark.sources import versioned
from tidemark.streaming.history import PAIRS, PairVersions


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, name: str, mode: str = "append") -> StreamingQuery:
    # A unique name, so the same job can run more than once in a session at a time.
    writer = (stream.writeStream.foreachBatch(fn).outputMode(mode)
              .option("checkpointLocation", checkpoint).queryName(f"{name}_{uuid.uuid4().hex[:8]}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batch folders of a streaming output table, with their ``batch_id`` column.

    Before the first batch is written the table is empty (given a ``schema``).
    """
    if schema is not None and not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(root)


# --- daily rollup ---------------------------------------------------------------------------

STATE_SCHEMA = ("event_date DATE, event_type STRING, user_unique BINARY, "
                "points_spent_sum BIGINT, actions_count BIGINT, batch_id BIGINT")


def maintain_rollup(events: DataFrame, states_path: str, checkpoint: str,
                    lg_k: int = DEFAULT_LG_K, available_now: bool = True) -> StreamingQuery:
    """Add each micro-batch's partial states to the state table at ``states_path``."""

    def write_states(batch: DataFrame, batch_id: int) -> None:
        rollup_states(batch, lg_k).write.mode("overwrite").parquet(_batch_path(states_path, batch_id))

    return _start(events, write_states, checkpoint, available_now, "maintain_rollup")


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in list_dir(spark, root)
                  if n.startswith("batch_id=") and n.split("=", 1)[1].isdigit())


STATE_COLUMNS = ["event_date", "event_type", "user_unique", "points_spent_sum", "actions_count"]
COMPACTED_SCHEMA = ("event_date DATE, event_type STRING, user_unique BINARY, points_spent_sum BIGINT, "
                    "actions_count BIGINT, folded_upto BIGINT")


def _compacted(spark: SparkSession, compacted_root: str | None) -> tuple[DataFrame | None, int]:
    """The current compacted state version and the highest batch it folded (-1 if none)."""
    if not compacted_root or versioned.current_version_path(spark, compacted_root) is None:
        return None, -1
    compacted = versioned.read_current(spark, compacted_root, COMPACTED_SCHEMA)
    upto = compacted.agg(F.max("folded_upto")).first()[0]
    return compacted.select(*STATE_COLUMNS), (-1 if upto is None else upto)


def read_state_store(spark: SparkSession, states_path: str, compacted_root: str | None = None) -> DataFrame:
    """All state rows: the latest compacted version plus the batch folders it has not folded yet."""
    compacted, upto = _compacted(spark, compacted_root)
    parts = [compacted] if compacted is not None else []
    if _batch_ids(spark, states_path):
        fresh = read_batches(spark, states_path, STATE_SCHEMA).where(F.col("batch_id") > upto)
        parts.append(fresh.select(*STATE_COLUMNS))
    if not parts:
        return spark.createDataFrame([], STATE_SCHEMA.rsplit(", ", 1)[0])
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def compact_state_store(spark: SparkSession, states_path: str, compacted_root: str) -> int:
    """Fold the batch folders not yet folded into a new compacted version; returns the highest batch folded.

    The version records that batch id, so readers skip the folders it
    covers: a batch delivered again after compaction rewrites its folder with
    the same rows and is still counted once.  Folders are left in place.
    """
    compacted, prev = _compacted(spark, compacted_root)
    ids = [i for i in _batch_ids(spark, states_path) if i > prev]
    if not ids:
        return prev
    upto = ids[-1]
    new = (read_batches(spark, states_path, STATE_SCHEMA)
           .where((F.col("batch_id") > prev) & (F.col("batch_id") <= upto)).select(*STATE_COLUMNS))
    folded = new if compacted is None else compacted.unionByName(new)
    versioned.publish(compact_states(folded).withColumn("folded_upto", F.lit(upto).cast("long")), compacted_root)
    return upto


# --- seven-day retention --------------------------------------------------------------------

USER_DAY_SCHEMA = "user_id BIGINT, batch_id BIGINT, event_date DATE"
REPORT_SCHEMA = ("total_users_day_0_date DATE, total_users_day_0 BIGINT, returned_in_7_days BIGINT, "
                 "retention_7d_percent DOUBLE, batch_id BIGINT")


def maintain_active_days(events: DataFrame, user_days_path: str, checkpoint: str,
                         report_path: str | None = None, horizon_days: int = 7,
                         available_now: bool = True) -> StreamingQuery:
    """Record each micro-batch's distinct ``(event_date, user_id)`` pairs and refresh the report.

    Retention depends on events only through these pairs, so a late event
    adds its pair and thereby both joins its own cohort and can turn an
    earlier cohort member into a returner.  With ``report_path``, each batch
    recomputes the cohorts its pairs can change — dates from ``horizon_days``
    before its earliest pair to its latest — from the pair partitions of those
    dates only (files are sorted by date, so the filter skips row groups), and
    writes them as the batch's report rows.
    """

    def write_days(batch: DataFrame, batch_id: int) -> None:
        path = _batch_path(user_days_path, batch_id)
        pairs = batch.select(utc_date("event_time").alias("event_date"), "user_id").distinct()
        # Sorted by date within each file, so row-group statistics let the date
        # filter below skip the rest without one folder per date.
        pairs.sortWithinPartitions("event_date", "user_id").write.mode("overwrite").parquet(path)
        if report_path is None:
            return
        written = batch.sparkSession.read.schema("user_id BIGINT, event_date DATE").parquet(path)
        lo, hi = written.agg(F.min("event_date"), F.max("event_date")).first()
        if lo is None:
            return
        first = F.date_sub(F.lit(lo), horizon_days)
        days = (read_batches(batch.sparkSession, user_days_path, USER_DAY_SCHEMA)
                .where((F.col("batch_id") <= batch_id)
                       & F.col("event_date").between(first, F.date_add(F.lit(hi), horizon_days))))
        report = retention_from_user_days(days, horizon_days).where(
            F.col("total_users_day_0_date").between(first, F.lit(hi)))
        report.write.mode("overwrite").parquet(_batch_path(report_path, batch_id))

    return _start(events, write_days, checkpoint, available_now, "maintain_active_days")


def current_retention(spark: SparkSession, report_path: str) -> DataFrame:
    """The report kept by :func:`maintain_active_days`: each cohort's row from the latest batch that refreshed it."""
    rows = read_batches(spark, report_path, REPORT_SCHEMA)
    latest = rows.groupBy("total_users_day_0_date").agg(F.max("batch_id").alias("batch_id"))
    return (rows.join(latest, ["total_users_day_0_date", "batch_id"], "left_semi")
            .drop("batch_id").orderBy("total_users_day_0_date"))


def retention_report(spark: SparkSession, user_days_path: str, horizon_days: int = 7) -> DataFrame:
    """Retention recomputed from the whole pair table."""
    return retention_from_user_days(read_batches(spark, user_days_path, USER_DAY_SCHEMA), horizon_days)


# --- message ingestion ----------------------------------------------------------------------

SINK_SCHEMA = "username STRING, event_type STRING, event_time TIMESTAMP, batch_id BIGINT"
REJECT_SCHEMA = "partition INT, offset BIGINT, raw STRING, reason STRING, batch_id BIGINT"


def ingest_messages(records: DataFrame, sink_path: str, rejects_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Decode topic records into the sink table; invalid ones go to a rejects table.

    A reject never stops the stream.  Every record of a batch lands in exactly
    one of the two tables.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch).persist()
        try:
            (decoded.where(F.col("m.reason").isNull())
             .select("m.username", "m.event_type", "m.event_time")
             .write.mode("overwrite").parquet(_batch_path(sink_path, batch_id)))
            (decoded.where(F.col("m.reason").isNotNull())
             .select("partition", "offset", "m.raw", "m.reason")
             .write.mode("overwrite").parquet(_batch_path(rejects_path, batch_id)))
        finally:
            decoded.unpersist()

    return _start(records, write_batch, checkpoint, available_now, "ingest_messages")


# --- change-feed audit ----------------------------------------------------------------------

VERSION_SCHEMA = ("id BIGINT, seq BIGINT, name STRING, email STRING, role STRING, "
                  "updated_at TIMESTAMP_NTZ, changed_by STRING, batch_id BIGINT, id_bucket INT")
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Hash buckets of ids in the version store; a batch reads only the row groups of its ids' buckets.
ID_BUCKETS = 256
FRAGMENT_SCHEMA = ("user_id BIGINT, seq BIGINT, field_rank INT, changed_at TIMESTAMP_NTZ, "
                   "changed_by STRING, field_changed STRING, old_value STRING, new_value STRING, "
                   "batch_id BIGINT")


def audit_stream(changes: DataFrame, store_path: str, audit_path: str, checkpoint: str,
                 available_now: bool = True, id_buckets: int = ID_BUCKETS) -> StreamingQuery:
    """Audit user updates as change-feed rows arrive.

    State is the version history of each id (``store_path``); with it a
    version that arrives out of ``seq`` order is slotted into place.  Only
    pairs whose new or old side is a version of this batch can change, so
    each batch writes the audit rows of just those pairs, with the list of
    pair ``seq`` values it recomputed (a pair may now have no changed field).
    The audit table is, per pair ``seq``, the rows of the latest batch that
    recomputed it; so a batch's output is proportional to the batch, even for
    an id with very many versions.  The version store is split by a hash of
    the id into ``id_buckets`` buckets, sorted by bucket within each file, and a
    batch reads only the row groups of the buckets its ids fall in.
    """
    spark = changes.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        cols = ["id", "seq", *FIELDS, "updated_at", "changed_by"]
        bucket = F.pmod(F.xxhash64("id"), F.lit(id_buckets)).cast("int")
        path = _batch_path(store_path, batch_id)
        # Sorted by bucket within each file, so row-group statistics let a later
        # batch's bucket filter skip the rest without one folder per bucket.
        (distinct_versions(batch.select(*cols)).withColumn("id_bucket", bucket)
         .sortWithinPartitions("id_bucket", "id", "seq")
         .write.mode("overwrite").parquet(path))
        new = spark.read.schema(VERSION_SCHEMA.replace(", batch_id BIGINT", "")).parquet(path)
        # At most ``id_buckets`` small numbers reach the driver, to filter the store's row groups.
        buckets = [r[0] for r in new.select("id_bucket").distinct().collect()]
        stored = (read_batches(spark, store_path, VERSION_SCHEMA)
                  .where((F.col("batch_id") <= batch_id) & F.col("id_bucket").isin(buckets)))
        history = (stored.join(new.select("id").distinct(), "id", "left_semi")
                   .drop("batch_id", "id_bucket"))
        new = new.drop("id_bucket")
        pairs = pair_versions(history).persist()
        try:
            seqs = new.select("seq").distinct()
            by_new = pairs.join(seqs.withColumnRenamed("seq", "new_seq"), "new_seq", "left_semi")
            by_old = (pairs.join(seqs.withColumnRenamed("seq", "old_seq"), "old_seq", "left_semi")
                      .join(seqs.withColumnRenamed("seq", "new_seq"), "new_seq", "left_anti"))
            affected = by_new.unionByName(by_old)
            _write_audit(affected, audit_path, batch_id)
        finally:
            pairs.unpersist()

    return _start(changes, process, checkpoint, available_now, "audit_stream")


def _write_audit(pairs: DataFrame, audit_path: str, batch_id: int) -> None:
    """Write a batch's audit rows, and the ``seq`` of every pair it computed."""
    rows = field_changes(pairs).select(
        "user_id", "seq", "field_rank", F.col("updated_at").alias("changed_at"), "changed_by",
        "field_changed", "old_value", "new_value")
    rows.write.mode("overwrite").parquet(_batch_path(audit_path, batch_id))
    pairs.select(F.col("new_seq").alias("seq")).write.mode("overwrite").parquet(_batch_path(f"{audit_path}_touched", batch_id))


def keyed_audit_stream(changes: DataFrame, audit_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The audit of :func:`audit_stream` with each user's versions in Spark's state store.

    A batch reads the state of its own users only, however long the history, which
    suits a stream that keeps running; :func:`audit_stream` works through a large
    backlog faster.  Read the result with :func:`read_audit`.  State needs the RocksDB
    provider, which this sets for the session.
    """
    spark = changes.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    columns = ["id", "seq", *FIELDS, "updated_at", "changed_by"]
    pairs = changes.select(*columns).groupBy("id").transformWithState(PairVersions(), PAIRS, "Update", "None")

    def process(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("new_seq").agg(F.max_by(F.struct("*"), "turn").alias("pair")).select("pair.*").persist()
        try:
            _write_audit(latest, audit_path, batch_id)
        finally:
            latest.unpersist()

    return _start(pairs, process, checkpoint, available_now, "keyed_audit_stream", "update")


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """The audit table kept by :func:`audit_stream`, with ids derived from ``(seq, field)``.

    Ids are those of :func:`tidemark.operators.audit.derived_ids` with base 0:
    distinct, stable across batches and restarts, equal to the batch audit's
    ids, and positive for non-negative sequence numbers.
    """
    touched_path = f"{audit_path}_touched"
    if not path_exists(spark, audit_path):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(
            AUDIT_COLUMNS, ["BIGINT", "BIGINT", "TIMESTAMP_NTZ", "STRING", "STRING", "STRING", "STRING"])))
    latest = (read_batches(spark, touched_path, "seq BIGINT, batch_id BIGINT")
              .groupBy("seq").agg(F.max("batch_id").alias("batch_id")))
    frags = read_batches(spark, audit_path, FRAGMENT_SCHEMA)
    rows = frags.join(latest, ["seq", "batch_id"], "left_semi")
    return derived_ids(rows).select(*AUDIT_COLUMNS)
