"""Change audit: null-safe byte-exact comparison, seq order, dense ids, CSV round trip, streaming."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import audit
from tidemark.operators.numbering import bucket_bounds, number_rows, previous_row
from tidemark.plans import audit as audit_jobs
from tidemark.session import work_path
from tidemark.sources import exports

VERSIONS = "id BIGINT, seq BIGINT, name STRING, email STRING, role STRING, updated_at TIMESTAMP_NTZ, changed_by STRING"
T0 = dt.datetime(2024, 1, 1)


def _versions(spark, rows):
    full = [(i, s, n, e, r, T0 + dt.timedelta(hours=s), f"op{s}") for i, s, n, e, r in rows]
    return spark.createDataFrame(full, VERSIONS)


def _changes(df):
    return sorted((r.seq, r.field_changed, r.old_value, r.new_value)
                  for r in audit.field_changes(audit.pair_versions(df)).collect())


def test_insert_identical_update_and_full_change(spark):
    rows = [(1, 1, "Ann", "a@x", "user"), (1, 2, "Ann", "a@x", "user"), (1, 3, "Bo", "b@x", "admin")]
    assert _changes(_versions(spark, rows)) == [
        (3, "email", "a@x", "b@x"), (3, "name", "Ann", "Bo"), (3, "role", "user", "admin")]
    assert _changes(_versions(spark, rows[:1])) == []


def test_null_empty_and_value_are_all_distinct(spark):
    rows = [(1, 1, "n", None, "r"), (1, 2, "n", "a", "r"), (1, 3, "n", "", "r"),
            (1, 4, "n", None, "r"), (1, 5, "n", None, "r")]
    assert _changes(_versions(spark, rows)) == [
        (2, "email", None, "a"), (3, "email", "a", ""), (4, "email", "", None)]


def test_case_space_and_unicode_forms_count_as_changes(spark):
    # Made-up names: composed and decomposed spellings of one visible name.
    rows = [(1, 1, "José", "e", "r"), (1, 2, "José", "e", "r"), (1, 3, "josé", "e", "r"),
            (1, 4, "josé ", "e", "r")]
    assert [c[0] for c in _changes(_versions(spark, rows))] == [2, 3, 4]


def test_seq_order_wins_over_arrival_and_repeats_count_once(spark):
    rows = [(1, 30, "c", "e", "r"), (1, 10, "a", "e", "r"), (1, 20, "b", "e", "r"), (1, 20, "b", "e", "r")]
    assert _changes(_versions(spark, rows)) == [(20, "name", "a", "b"), (30, "name", "b", "c")]


def test_replaying_the_audit_rebuilds_the_last_version(spark, sf001):
    versions = spark.read.parquet(f"{sf001}/user_versions.parquet")
    changes = audit.audit_rows(versions).collect()
    lowest, latest = {}, {}
    for r in versions.collect():
        if r.id not in lowest or r.seq < lowest[r.id].seq:
            lowest[r.id] = r
        if r.id not in latest or r.seq > latest[r.id].seq:
            latest[r.id] = r
    state = {i: {"name": r.name, "email": r.email, "role": r.role} for i, r in lowest.items()}
    for c in sorted(changes, key=lambda c: (c.seq, c.field_rank)):
        assert state[c.user_id][c.field_changed] == c.old_value
        state[c.user_id][c.field_changed] = c.new_value
    for i, r in latest.items():
        assert state[i] == {"name": r.name, "email": r.email, "role": r.role}


@pytest.mark.parametrize("bounds", [None, [], [50.0, 51.0, 300.0], [float(i) for i in range(600)]])
def test_bucketed_helpers_equal_plain_windows(spark, bounds):
    rng = random.Random(7)
    # A hot key with most rows, plus small keys, with gaps in the sequence.
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", "c"]), s * rng.randint(1, 3)) for s in range(1, 200)]
    rows = list({s: (k, s) for k, s in rows}.values())
    df = spark.createDataFrame(rows, "k STRING, s BIGINT")
    w = Window.partitionBy("k").orderBy("s")
    plain = {(r.k, r.s): (r.rn, r.p, r.n) for r in df.select(
        "k", "s", F.row_number().over(w).alias("rn"), F.lag("s").over(w).alias("p"),
        F.count(F.lit(1)).over(Window.partitionBy("k")).alias("n")).collect()}
    numbered = number_rows(df, ["k"], ["s"], bounds, name="rn", total="n").collect()
    prev = previous_row(df, ["k"], "s", ["s"], bounds).collect()
    assert {(r.k, r.s): (r.rn, r.n) for r in numbered} == {k: (v[0], v[2]) for k, v in plain.items()}
    assert {(r.k, r.s): (r.prev.s if r.prev else None) for r in prev} == {k: v[1] for k, v in plain.items()}
    glob = number_rows(df, [], ["s"], bounds, name="g").collect()
    assert sorted(r.g for r in glob) == list(range(1, len(rows) + 1))
    assert [r.s for r in sorted(glob, key=lambda r: r.g)] == sorted(r[1] for r in rows)


def test_bucket_bounds_follow_the_rows_not_the_range(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 2001)] + [(10**15,)], "s BIGINT")
    bounds = bucket_bounds(df, "s", 10)
    sizes = [sum(lo <= i < hi for i in range(1, 2001)) for lo, hi in zip([0, *bounds], [*bounds, 10**16])]
    assert len(sizes) == 10 and max(sizes) <= 320


def test_history_and_undo_keep_changes_by_others(spark):
    # Made-up accounts: op2 writes the second version, op3 the third, and so on.
    df = _versions(spark, [(1, 1, "a", None, "r"), (1, 2, "b", "", "r"), (1, 3, "c", "", "r"), (2, 4, "x", "e", "r")])
    history = audit.field_history(df)
    steps = sorted((r.user_id, r.field, r.step, r.value or repr(r.value)) for r in history.collect())
    assert steps == [(1, "email", 0, "None"), (1, "email", 1, "''"), (1, "name", 0, "a"), (1, "name", 1, "b"), (1, "name", 2, "c"),
                     (1, "role", 0, "r"), (2, "email", 0, "e"), (2, "name", 0, "x"), (2, "role", 0, "r")]
    assert audit.history_differences(history, audit.current_versions(df)).count() == 0
    stale = audit.current_versions(df.where("seq != 3"))
    assert [tuple(r) for r in audit.history_differences(history, stale).collect()] == [(1, "name", "c", "b")]
    assert sorted(map(tuple, audit.undo_changes(df, "op2").collect())) == [(1, "c", None, "r", 1), (2, "x", "e", "r", 0)]


def test_ids_are_dense_in_seq_then_field_order(spark, sf001):
    got = audit_jobs.assign_audit_ids(spark, sf001).collect()
    order = {"name": 0, "email": 1, "role": 2}
    ranked = sorted(got, key=lambda r: (r.seq, order[r.field_changed]))
    assert [r.id for r in ranked] == list(range(1, len(got) + 1))


def test_previous_day_is_half_open(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 15)), (2, dt.datetime(2024, 1, 16)), (3, dt.datetime(2024, 1, 14, 23, 59)),
         (4, None)], "id BIGINT, changed_at TIMESTAMP_NTZ")
    assert [r.id for r in audit.previous_day_rows(df, "changed_at", "2024-01-16").collect()] == [1]


def test_csv_export_round_trips_awkward_values(spark):
    # Made-up audit values: separators, quotes, line breaks, outer spaces, '' and NULL.
    values = ["a,b", 'say "hi"', "two\nlines", "  padded  ", "", None, "naïve ß ✓"]
    rows = [(i + 1, 7, dt.datetime(2024, 1, 15, 0, 0, i, 123456), "op", "name", v, v)
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, audit_jobs.AUDIT_SCHEMA)
    out = work_path(spark, "csv-test")
    path = audit_jobs.export_day(df, out, "2024-01-16")
    assert path.endswith("/user_audit_export_2024-01-16.csv")
    back = sorted(exports.read_csv(spark, path, audit_jobs.AUDIT_SCHEMA).collect())
    assert [tuple(r) for r in back] == [tuple(r) for r in sorted(df.collect())]
    empty = audit_jobs.export_day(df, out, "2024-03-01")
    lines = "".join(open(p).read() for p in __import__("glob").glob(empty.replace("file:", "") + "/part-*"))
    assert lines.startswith("id,user_id,changed_at") and exports.read_csv(
        spark, empty, audit_jobs.AUDIT_SCHEMA).count() == 0


def test_single_file_export_is_one_ordered_file(spark, sf001, tmp_path):
    back = audit_jobs.export_audit_csv(spark, sf001, "2024-03-15", out_dir=str(tmp_path), single_file=True)
    target = tmp_path / "user_audit_export_2024-03-15.csv"
    # Hidden checksum files of the local file system aside, only the export remains.
    assert target.is_file() and [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == [target.name]
    text = target.read_text(encoding="utf-8")
    assert text.startswith("id,user_id,changed_at,changed_by,field_changed,old_value,new_value")
    times = [r.changed_at for r in back.collect()]
    assert times == sorted(times) and len(times) == audit_jobs.previous_day_changes(spark, sf001).count()


def test_backfill_puts_each_row_in_the_export_of_the_next_day(spark, sf001):
    got = audit_jobs.audit_export_backfill(spark, sf001, "2024-03-01", "2024-03-10").collect()
    for r in got:
        assert r.export_date == r.changed_at.date() + dt.timedelta(days=1)
        assert dt.date(2024, 2, 29) <= r.changed_at.date() <= dt.date(2024, 3, 9)


def test_exporting_a_range_again_replaces_its_exports(spark, tmp_path):
    day = dt.datetime(2024, 1, 15)
    df = spark.createDataFrame([(1, 7, day, "op", "name", "a", "\u0001")], audit_jobs.AUDIT_SCHEMA)
    for rows in (df, df, df.where("id > 1")):
        paths = audit_jobs.export_range(rows, str(tmp_path), "2024-01-15", "2024-01-17")
        got = exports.read_csv(spark, paths, audit_jobs.AUDIT_SCHEMA).collect()
        assert [tuple(r) for r in got] == [tuple(r) for r in rows.collect()]


def test_audit_stream_out_of_order_batches_restart_and_replay(spark, tmp_path):
    from tidemark.streaming import jobs

    rows = [(1, 10, "a", "e", "r"), (2, 11, "x", None, "r"), (1, 30, "c", "e", "r"),
            (2, 12, "x", "", "r"), (1, 20, "b", "e", "admin"), (1, 20, "b", "e", "admin"),
            (3, 40, "solo", "s", "r")]
    src = tmp_path / "feed"
    # Arrival order differs from seq order; seq 20 comes last and twice.
    for i, chunk in enumerate([rows[:2], rows[2:4], rows[4:]]):
        _versions(spark, chunk).write.parquet(str(src / f"part{i}"))
    store, out, ckpt = str(tmp_path / "store"), str(tmp_path / "audit"), str(tmp_path / "ckpt")

    def run():
        s = (spark.readStream.schema(VERSIONS).option("maxFilesPerTrigger", 1)
             .option("recursiveFileLookup", "true").parquet(str(src)))
        jobs.audit_stream(s, store, out, ckpt).awaitTermination()

    run()
    run()
    got = sorted((r.user_id, r.field_changed, r.old_value, r.new_value) for r in jobs.read_audit(spark, out).collect())
    want = sorted((r.user_id, r.field_changed, r.old_value, r.new_value)
                  for r in audit.audit_changes(_versions(spark, rows)).collect())
    assert got == want


def test_stamp_change_fills_only_missing_columns(spark):
    from tidemark.operators.audit import stamp_change

    bare = spark.createDataFrame([(1, "name")], "user_id BIGINT, field_changed STRING")
    got = stamp_change(bare, "2024-03-15 03:00:00", actor="exporter").collect()[0]
    assert (got.changed_at, got.changed_by) == (dt.datetime(2024, 3, 15, 3), "exporter")
    kept = spark.createDataFrame([(1, None, None)], "user_id BIGINT, changed_at TIMESTAMP_NTZ, changed_by STRING")
    got = stamp_change(kept, "2024-03-15").collect()[0]
    assert (got.changed_at, got.changed_by) == (None, None)
    assert stamp_change(bare, "2024-03-15").collect()[0].changed_by


def test_audit_stream_late_middle_version_supersedes_a_pair(spark, tmp_path):
    from tidemark.streaming import jobs

    src = tmp_path / "feed"
    # seq 10 -> 30 changes the name; seq 20 arrives later with the final name,
    # so the change moves to seq 20 and the pair ending at seq 30 has none.
    _versions(spark, [(1, 10, "a", "e", "r"), (1, 30, "c", "e", "r")]).coalesce(1).write.parquet(str(src / "p0"))
    _versions(spark, [(1, 20, "c", "e", "r")]).coalesce(1).write.parquet(str(src / "p1"))
    store, out, ckpt = str(tmp_path / "store"), str(tmp_path / "audit"), str(tmp_path / "ckpt")
    s = (spark.readStream.schema(VERSIONS).option("maxFilesPerTrigger", 1)
         .option("recursiveFileLookup", "true").parquet(str(src)))
    jobs.audit_stream(s, store, out, ckpt).awaitTermination()
    got = [(r.id, r.field_changed, r.old_value, r.new_value) for r in jobs.read_audit(spark, out).collect()]
    assert got == [(4 * 20 + 1, "name", "a", "c")]
