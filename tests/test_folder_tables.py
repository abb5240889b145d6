"""Tables give the same results as one file and as a folder of part files."""

from __future__ import annotations

import pytest

from tidemark.operators.numbering import number_rows, previous_row
from tidemark.plans import analytics, audit, relay

TABLES = ("user_events", "user_versions", "login_messages")


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("folders"))
    for table in TABLES:
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{out}/{table}.parquet")
    return out


@pytest.mark.parametrize("job", [analytics.maintain_daily_rollup, analytics.retention_stream, audit.audit_change_stream,
                                 relay.decode_messages, relay.split_rejects, relay.ingest_login_messages])
def test_folder_tables_are_read_whole(spark, sf001, folders, job):
    rows = job(spark, folders).count()
    assert rows == job(spark, sf001).count() > 0


def test_bucketed_numbering_keeps_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (7, 1), (7, 900_000)], "k long, seq long")
    numbered = number_rows(df, ["k"], ["seq"])
    assert sorted((r.k or 0, r.row_number) for r in numbered.collect()) == [(0, 1), (0, 2), (7, 1), (7, 2)]
    lagged = previous_row(df, ["k"], "seq", ["seq"])
    assert sorted((r.k or 0, r.prev.seq if r.prev else 0) for r in lagged.collect()) == [(0, 0), (0, 1), (7, 0), (7, 1)]


@pytest.mark.parametrize("tail", [" garbage", '{"user":"b"}', "}", "]", ',"#end"'])
def test_text_after_the_object_is_a_reject(spark, tail):
    from tidemark.functions.messages import parse_messages

    good = '{"user":"a","event":"login","timestamp":1.5}'  # made up for the test
    df = spark.createDataFrame([(bytearray((good + tail).encode()),), (bytearray(good.encode()),)], "value binary")
    assert sorted(r.m.reason is None for r in parse_messages(df).collect()) == [False, True]
