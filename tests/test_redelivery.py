"""A batch that is delivered again after a failure changes no result, whatever the stream job."""

from __future__ import annotations

import datetime as dt
import random
import shutil

import pytest

from tidemark.operators import audit, retention
from tidemark.operators.relay import decode_messages
from tidemark.sources.tables import LOGIN_MESSAGES, USER_EVENTS, USER_VERSIONS
from tidemark.streaming import jobs

DAY = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def versions():
    rng = random.Random(8)
    rows = [(rng.randrange(5), seq, rng.choice("ab"), rng.choice([None, "", "e"]), "r", dt.datetime(2024, 5, 1), "op") for seq in range(1, 90)]
    rng.shuffle(rows)  # late versions come in any order
    return rows + rows[:7]


def events():
    rng = random.Random(9)
    return [(rng.randrange(9), "login", 1, DAY + dt.timedelta(days=rng.randrange(12)), DAY) for _ in range(120)]


def messages():
    values = [b'{"user": "a", "event": "login", "timestamp": 1.5}', b"not JSON", b'{"user": "b", "event": "logout", "timestamp": 7}']
    return [(None, values[i % 3], "t", 0, i, DAY, 0) for i in range(30)]


def stored_audit(spark, folder, stream, checkpoint):
    jobs.audit_stream(stream, f"{folder}/store", f"{folder}/audit", checkpoint).awaitTermination()
    return jobs.read_audit(spark, f"{folder}/audit")


def keyed_audit(spark, folder, stream, checkpoint):
    jobs.keyed_audit_stream(stream, f"{folder}/audit", checkpoint).awaitTermination()
    return jobs.read_audit(spark, f"{folder}/audit")


def kept_retention(spark, folder, stream, checkpoint):
    jobs.maintain_active_days(stream, f"{folder}/days", checkpoint, f"{folder}/report").awaitTermination()
    return jobs.current_retention(spark, f"{folder}/report")


def ingested(spark, folder, stream, checkpoint):
    jobs.ingest_messages(stream, f"{folder}/sink", f"{folder}/rejects", checkpoint).awaitTermination()
    return jobs.read_batches(spark, f"{folder}/sink", jobs.SINK_SCHEMA).select("username", "event_type", "event_time")


@pytest.mark.parametrize("job,rows,schema,batch_result", [
    (stored_audit, versions, USER_VERSIONS, audit.audit_changes),
    (keyed_audit, versions, USER_VERSIONS, audit.audit_changes),
    (kept_retention, events, USER_EVENTS, retention.retention),
    (ingested, messages, LOGIN_MESSAGES, lambda df: decode_messages(df).select("username", "event_type", "event_time")),
], ids=lambda x: getattr(x, "__name__", None))
def test_a_batch_delivered_again_changes_nothing(spark, tmp_path, job, rows, schema, batch_result):
    rows, source = rows(), str(tmp_path / "source")
    sorted_rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(source)
    third = len(rows) // 3
    for part in (rows[:third], rows[third:2 * third]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
    job(spark, tmp_path, stream(), str(tmp_path / "checkpoint"))
    spark.createDataFrame(rows[2 * third:], schema).coalesce(1).write.mode("append").parquet(source)
    wanted = sorted_rows(batch_result(spark.createDataFrame(rows, schema)))
    assert sorted_rows(job(spark, tmp_path, stream(), str(tmp_path / "checkpoint"))) == wanted  # after a restart

    again = tmp_path / "checkpoint-again"  # as the checkpoint was before the last batch was marked done
    shutil.copytree(tmp_path / "checkpoint", again, ignore=lambda folder, names: [n for n in names if folder.endswith("commits") and n.strip(".").split(".")[0] == "2"])
    assert sorted_rows(job(spark, tmp_path, stream(), str(again))) == wanted
    assert (again / "commits" / "2").exists()
