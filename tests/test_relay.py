"""Outbox relay and message decoding: flags, null-safe marking, reruns, rejects, round trips."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import relay
from tidemark.plans import relay as jobs
from tidemark.session import work_path
from tidemark.sources import versioned
from tidemark.sources.tables import LOGIN_OUTBOX
from tidemark.sources.topics import Topic, read_messages

T = dt.datetime(2024, 1, 1, 0, 0, 7, 900000)


def _outbox(spark, rows):
    return spark.createDataFrame(rows, LOGIN_OUTBOX)


def _relay_twice(spark, outbox):
    root = work_path(spark, "outbox")
    versioned.seed(spark, root, outbox)
    topic = Topic("t", path=work_path(spark, "topic"))
    counts = [jobs.relay_once(spark, root, topic) for _ in range(2)]
    return counts, versioned.read_current(spark, root, LOGIN_OUTBOX), read_messages(spark, topic)


def test_only_false_flags_are_sent_and_all_matching_keys_marked(spark):
    rows = [("a", "login", T, False), ("a", "login", T, False), ("b", "login", T, True),
            ("c", "login", T, None), (None, "login", T, False), (None, "login", T, None)]
    counts, outbox, records = _relay_twice(spark, _outbox(spark, rows))
    assert counts == [3, 0]
    assert sorted((r.username, r.sent_to_kafka) for r in outbox.collect() if r.username) == [
        ("a", True), ("a", True), ("b", True), ("c", None)]
    assert [r.sent_to_kafka for r in outbox.collect() if r.username is None] == [True, True]
    msgs = jobs.parse_published(records).collect()
    assert sorted((m.user or "", m.timestamp) for m in msgs) == [
        ("", 1704067207.9), ("a", 1704067207.9), ("a", 1704067207.9)]


def test_mark_sent_by_key_flags_equals_marking_by_the_sent_keys(spark, sf001):
    outbox = jobs.read_outbox(spark, sf001)
    by_flags = sorted(map(tuple, relay.mark_sent(outbox).collect()), key=repr)
    by_join = sorted(map(tuple, relay.mark_sent_keys(outbox, relay.select_unsent(outbox)).collect()), key=repr)
    assert by_flags == by_join
    assert relay.mark_sent(outbox).where(F.col("sent_to_kafka") == F.lit(False)).count() == 0


def test_decoding_rules(spark):
    # Made-up payloads: one valid, the rest broken in the ways a topic can deliver.
    payloads = {
        1: '{"user": "a", "event": "login", "timestamp": 1704067207.9}',
        2: "{oops",
        3: '{"user": "a", "timestamp": 1704067207}',
        4: '{"user": "a", "event": "login", "timestamp": "1704067207"}',
        5: '{"user": null, "event": "login", "timestamp": 1}',
        6: "[]",
        7: "null",
        8: "",
        9: '{"x": 1, "timestamp": 1704067200, "event": "logout", "user": "\\u00e9mile"}',
        10: None,
    }
    rows = [(None, None if v is None else v.encode(), "t", 0, k, dt.datetime(2024, 1, 1), 0)
            for k, v in payloads.items()]
    records = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, "
                                          "offset BIGINT, timestamp TIMESTAMP, timestampType INT")
    good = {r.offset: r for r in relay.decode_messages(records).collect()}
    bad = {r.offset: r for r in relay.split_rejects(records).collect()}
    assert sorted(good) == [1, 9] and sorted(bad) == [2, 3, 4, 5, 6, 7, 8, 10]
    assert good[1].event_time == dt.datetime(2024, 1, 1, 0, 0, 7)
    assert good[9].username == "émile"
    assert bad[2].raw == "{oops" and bad[10].raw is None and all(r.reason for r in bad.values())


def test_encoding_then_decoding_gives_the_row_back_to_the_second(spark, sf001):
    outbox = jobs.read_outbox(spark, sf001)
    msgs = relay.outbox_messages(outbox)
    for r in msgs.limit(50).collect():
        assert json.loads(r.value) == {"user": r.user, "event": r.event, "timestamp": r.timestamp}
    roundtrip = jobs.relay_roundtrip(spark, sf001)
    want = (relay.select_unsent(outbox).dropna()
            .select("username", "event_type",
                    F.timestamp_seconds(F.floor(F.timestamp_diff(
                        "SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "event_time"))).alias("t")))
    assert sorted(map(tuple, roundtrip.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_stream_restart_counts_every_record_once(spark, tmp_path):
    from tidemark.streaming import jobs as streams
    from tidemark.sources.topics import stream_messages, publish_messages

    topic = Topic("t", path=str(tmp_path / "topic"))
    base = spark.createDataFrame([("u", "login", 1704067207.5)], "user STRING, event STRING, timestamp DOUBLE")
    msg = base.select(F.to_json(F.struct("*")).alias("value"))
    publish_messages(msg.union(msg), topic)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    streams.ingest_messages(stream_messages(spark, topic), sink, sink + "_rej", ckpt).awaitTermination()
    publish_messages(spark.createDataFrame([("{bad",)], "value STRING").union(msg), topic)
    streams.ingest_messages(stream_messages(spark, topic), sink, sink + "_rej", ckpt).awaitTermination()
    streams.ingest_messages(stream_messages(spark, topic), sink, sink + "_rej", ckpt).awaitTermination()
    assert streams.read_batches(spark, sink, streams.SINK_SCHEMA).count() == 3
    assert streams.read_batches(spark, sink + "_rej", streams.REJECT_SCHEMA).count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoded_and_rejected_records_partition_the_topic(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    good = {(r.partition, r.offset) for r in jobs.decode_messages(spark, data_dir).collect()}
    bad = {(r.partition, r.offset) for r in jobs.split_rejects(spark, data_dir).collect()}
    everything = {(r.partition, r.offset) for r in spark.read.parquet(f"{data_dir}/login_messages.parquet").collect()}
    assert good.isdisjoint(bad) and good | bad == everything


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_values_parse_back_to_their_rows(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    shaped = jobs.outbox_messages(spark, data_dir).collect()
    for r in shaped:
        assert json.loads(r.value) == {"user": r.user, "event": r.event, "timestamp": r.timestamp}
    published = jobs.publish_messages(spark, data_dir).collect()
    assert all(r.key is None for r in published)
    parsed = sorted((json.dumps(json.loads(bytes(r.value).decode("utf-8")), sort_keys=True) for r in published))
    assert parsed == sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in shaped)


def test_ledger_relay_sends_once_without_updating_the_source(spark, sf001):
    outbox = jobs.read_outbox(spark, sf001)
    ledger, topic = work_path(spark, "ledger"), Topic("t", path=work_path(spark, "topic"))
    first = jobs.relay_with_ledger(spark, outbox, ledger, topic)
    assert first == relay.select_unsent(outbox).count()
    assert jobs.relay_with_ledger(spark, outbox, ledger, topic) == 0
    sent = sorted(map(tuple, jobs.parse_published(read_messages(spark, topic)).collect()), key=repr)
    want = sorted(map(tuple, relay.to_message_fields(relay.select_unsent(outbox)).collect()), key=repr)
    assert sent == want


def test_verified_delivery_counts_every_copy(spark):
    at = dt.datetime(2024, 5, 1, 12, 0, 0, 700_000)
    landed_at = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    outbox = [("a", "login", at, True), ("a", "login", at, False), ("b", "login", at, True), ("c", "login", at, None), (None, "login", at, True), ("d", None, None, True)]
    landed = [("a", "login", landed_at)] * 3 + [("b", "login", landed_at), ("e", "login", landed_at)]
    rows = relay.verify_delivery(spark.createDataFrame(outbox, LOGIN_OUTBOX), spark.createDataFrame(landed, "username string, event_type string, event_time timestamp"))
    assert sorted(((r.username, r.relayed, r.landed) for r in rows.collect()), key=str) == [("a", 2, 3), ("d", 1, 0), ("e", 0, 1), (None, 1, 0)]


def test_text_after_a_message_is_a_reject_and_json_is_parsed_once(spark):
    good = '{"user": "a", "event": "login", "timestamp": 1}'
    texts = [good, good + ',"#end"]', good + ',"#end"]]', good + "]", good + ', "x"', good + " x", "[" + good + "]"]
    rows = relay.split_rejects(spark.createDataFrame([(0, i, t.encode()) for i, t in enumerate(texts)], "partition int, offset long, value binary"))
    assert sorted((r.offset, r.reason) for r in rows.collect()) == [(i, "not valid JSON") for i in range(1, 6)] + [(6, "not a JSON object")]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
