"""Objects: base-name keys, versions by seq, literal prefixes, lookups, expiry, bulk file loading."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tidemark.operators import objects
from tidemark.sources.objects import read_upload_folder, stored_files, sync_files

PUTS = "seq BIGINT, path STRING, content BINARY, length BIGINT, last_modified TIMESTAMP_NTZ"
D = dt.datetime(2024, 1, 20)


def _puts(spark, rows):
    return spark.createDataFrame([(s, p, c.encode(), len(c), m) for s, p, c, m in rows], PUTS)


def test_same_base_name_is_one_key_with_versions(spark):
    puts = _puts(spark, [(1, "a/x.txt", "one", D + dt.timedelta(days=5)), (2, "b/x.txt", "two", D)])
    v = sorted(objects.object_versions(puts).collect(), key=lambda r: r.seq)
    assert [(r.object_key, r.version, r.is_current) for r in v] == [("x.txt", 1, False), ("x.txt", 2, True)]
    cur = objects.current_objects(puts).collect()
    assert [(r.object_key, r.seq, bytes(r.content)) for r in cur] == [("x.txt", 2, b"two")]


def test_prefix_is_literal(spark):
    puts = _puts(spark, [(1, "a_1", "", D), (2, "ab1", "", D), (3, "d/a%", "", D)])
    cur = objects.current_objects(puts)
    assert [r.object_key for r in objects.list_objects(cur, "a_").collect()] == ["a_1"]
    assert sorted(r.object_key for r in objects.list_objects(cur, "").collect()) == ["a%", "a_1", "ab1"]


def test_missing_key_fails_lookup_and_existence_is_boolean(spark):
    puts = _puts(spark, [(1, "k", "old", D), (2, "k", "v", D)])
    cur = objects.current_objects(puts)
    keys = spark.createDataFrame([("k",), ("nope",)], "object_key STRING")
    with pytest.raises((PySparkException, Py4JJavaError)):
        objects.get_objects(puts, keys).collect()
    ok = objects.get_objects(puts, spark.createDataFrame([("k",)], "object_key STRING")).collect()
    assert [(r.object_key, r.seq, bytes(r.content)) for r in ok] == [("k", 2, b"v")]
    assert sorted(map(tuple, objects.objects_exist(cur, keys).collect())) == [("k", True), ("nope", False)]


def test_expiry_is_inclusive_and_leaves_history_alone(spark):
    as_of = dt.datetime(2024, 1, 31)
    puts = _puts(spark, [(1, "old/k", "v1", as_of), (2, "k", "v2", as_of - dt.timedelta(days=3)),
                         (3, "j", "v", as_of - dt.timedelta(days=3) + dt.timedelta(seconds=1))])
    marked = {r.object_key: r for r in objects.expire_objects(objects.current_objects(puts), as_of).collect()}
    assert marked["k"].expired and marked["k"].seq == 2 and not marked["j"].expired


def test_files_load_in_bulk_with_base_name_keys(spark, tmp_path):
    from tidemark.sources.objects import read_files_as_puts

    for i, (folder, name, body) in enumerate([("b", "x.txt", "22"), ("a", "x.txt", "1"), ("b", "y.bin", "333")]):
        os.makedirs(tmp_path / folder, exist_ok=True)
        (tmp_path / folder / name).write_text(body)
        # Modification times in the listed order; the later file is the later put.
        os.utime(tmp_path / folder / name, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    puts = read_files_as_puts(spark, str(tmp_path / "*" / "*"))
    cur = {r.object_key: bytes(r.content) for r in objects.current_objects(puts).collect()}
    assert cur == {"x.txt": b"1", "y.bin": b"333"}
    assert sorted((r.seq, r.path.rsplit("/", 2)[-2]) for r in puts.collect()) == [(1, "b"), (2, "a"), (3, "b")]


def test_put_objects_appends_to_the_object_table(spark, tmp_path):
    from tidemark.sources.objects import put_objects

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "report.txt").write_text("abc")
    store = str(tmp_path / "store")
    rows = put_objects(spark, str(tmp_path / "in" / "*"), store).collect()
    assert [(r.object_key, r.seq, bytes(r.content)) for r in rows] == [("report.txt", 1, b"abc")]


def test_store_serves_the_newer_bytes_until_the_key_expires(spark, tmp_path):
    from tidemark.sources.objects import expire_stored, put_objects, stored_current, stored_puts

    (tmp_path / "in").mkdir()
    source, store = str(tmp_path / "in" / "*"), str(tmp_path / "store")
    keys = spark.createDataFrame([("report.txt",)], "object_key STRING")
    for body in ("old", "newer"):
        (tmp_path / "in" / "report.txt").write_text(body)
        put_objects(spark, source, store)
    got = objects.get_objects(stored_puts(spark, store), keys, stored_current(spark, store)).collect()
    assert [(r.seq, bytes(r.content)) for r in got] == [(2, b"newer")]
    marked = expire_stored(spark, store, dt.datetime.now() + dt.timedelta(days=10)).collect()
    assert [(r.object_key, r.expired) for r in marked] == [("report.txt", True)]
    assert objects.list_objects(stored_current(spark, store)).count() == 0
    assert not objects.objects_exist(stored_current(spark, store), keys).first()["exists"]
    (tmp_path / "in" / "report.txt").rename(tmp_path / "in" / "other.txt")
    put_objects(spark, source, store)  # another key's put does not bring the expired one back
    assert [r.object_key for r in objects.list_objects(stored_current(spark, store)).collect()] == ["other.txt"]


def test_an_upload_folder_is_loaded_file_by_file_once(spark, tmp_path):
    folder, store = tmp_path / "up", str(tmp_path / "store")
    folder.mkdir()
    sync = lambda: sync_files(read_upload_folder(spark, f"{folder}/*"), store)
    loaded = lambda: sorted((r.object_key, bytes(r.content)) for r in stored_files(spark, store).collect())
    assert stored_files(spark, store) is None
    for name in "ab":
        (folder / name).write_bytes(b"1" + name.encode())
    sync(), sync()
    assert loaded() == [("a", b"1a"), ("b", b"1b")]
    (folder / "a").write_bytes(b"2a")
    os.utime(folder / "a", (2_000_000_000, 2_000_000_000))
    (folder / "c").write_bytes(b"1c")
    stopped = sync()
    os.remove(f"{stopped}/_SUCCESS")  # as if the load had stopped before its end
    assert loaded() == [("a", b"1a"), ("b", b"1b")]
    sync(), sync()
    assert loaded() == [("a", b"1a"), ("a", b"2a"), ("b", b"1b"), ("c", b"1c")]
