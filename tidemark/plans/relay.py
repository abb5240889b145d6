"""Outbox relay jobs over a folder holding ``login_outbox.parquet`` and ``login_messages.parquet``.

Without a broker the login topic is a folder of Parquet records (see
:mod:`tidemark.sources.topics`); with ``bootstrap_servers`` set, the same jobs
publish to and read from Kafka.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import relay
from tidemark.session import path_exists, pin, work_path
from tidemark.sources import versioned
from tidemark.sources.tables import LOGIN_OUTBOX, read_table
from tidemark.sources.topics import Topic, publish_messages as publish, read_messages, stream_messages
from tidemark.streaming import jobs as streams

MESSAGE_SCHEMA = "user STRING, event STRING, timestamp DOUBLE"


def read_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four relay columns of the outbox; the scan reads only those."""
    return read_table(spark, data_dir, "login_outbox", list(relay.OUTBOX_COLUMNS))


def select_unsent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox rows whose flag is false."""
    return relay.select_unsent(read_outbox(spark, data_dir))


def outbox_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsent outbox rows shaped as relay messages with their JSON text."""
    return relay.outbox_messages(read_outbox(spark, data_dir))


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the unsent rows to a new topic folder and read the records back."""
    topic = Topic("user_events", path=work_path(spark, "login_topic"))
    publish(relay.outbox_messages(read_outbox(spark, data_dir)), topic)
    return read_messages(spark, topic).select("key", "value")


def mark_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new version of the outbox with every row matching an unsent row's key flagged sent."""
    root = work_path(spark, "login_outbox")
    versioned.publish(relay.mark_sent(read_outbox(spark, data_dir)), root)
    return versioned.read_current(spark, root, LOGIN_OUTBOX)


def parse_published(records: DataFrame) -> DataFrame:
    """Published records parsed back into ``user``, ``event`` and ``timestamp``."""
    return (records.select(F.from_json(F.col("value").cast("string"), MESSAGE_SCHEMA).alias("m"))
            .select("m.user", "m.event", "m.timestamp"))


def relay_once(spark: SparkSession, outbox_root: str, topic: Topic, initial: DataFrame | None = None) -> int:
    """One relay run on a versioned outbox table; returns the number of messages sent.

    The unsent rows are pinned before publishing, so the run marks exactly
    the keys it sent.  Messages are written first and the
    new outbox version after them: a crash in between resends on the next run
    (at-least-once) but never loses a message.  ``initial`` is the outbox as
    first given, used while ``outbox_root`` has no version of its own.
    """
    current = (versioned.read_current(spark, outbox_root, LOGIN_OUTBOX) if initial is None
               else versioned.read_current_or(spark, outbox_root, initial, LOGIN_OUTBOX))
    # Only the rows to send are pinned, not the whole outbox.
    unsent = pin(relay.select_unsent(current))
    sent = unsent.count()
    if sent:
        publish(relay.outbox_messages(unsent), topic)
        versioned.publish(relay.mark_sent_keys(current, unsent), outbox_root)
    return sent


LEDGER_SCHEMA = "username STRING, event_type STRING, event_time TIMESTAMP_NTZ, messages BIGINT"


def relay_with_ledger(spark: SparkSession, outbox: DataFrame, ledger_root: str, topic: Topic) -> int:
    """Relay from an outbox Spark reads but cannot update, such as a JDBC table.

    The ledger at ``ledger_root`` holds how many messages were sent per key.  Of
    the rows whose flag is false, those beyond that number are sent, so a new
    row equal to a sent one still goes out.  What to send is pinned, published,
    and then appended to the ledger as one new folder: a rerun sends nothing
    new (at least once, as with flags).  Returns the number of messages sent.
    """
    due = relay.select_unsent(outbox).groupBy(*relay.KEY).agg(F.count(F.lit(1)).alias("messages"))
    if path_exists(spark, ledger_root):
        ledger = spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(ledger_root)
        done = ledger.groupBy(*[F.col(k).alias(f"_l_{k}") for k in relay.KEY]).agg(F.sum("messages").alias("_sent"))
        cond = [F.col(k).eqNullSafe(F.col(f"_l_{k}")) for k in relay.KEY]
        due = due.join(done, cond, "left").withColumn("messages", F.col("messages") - F.coalesce("_sent", F.lit(0)))
    pinned = pin(due.where("messages > 0").select(*relay.KEY, "messages"))
    sent = pinned.agg(F.sum("messages")).first()[0] or 0
    if sent:
        rows = pinned.select(*relay.KEY, F.lit(False).alias(relay.FLAG), F.explode(F.sequence(F.lit(1), F.col("messages"))))
        publish(relay.outbox_messages(rows), topic)
        pinned.write.mode("errorifexists").parquet(f"{ledger_root}/run-{uuid.uuid4().hex[:12]}")
    return sent


def relay_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the unsent rows of a copy of the outbox; returns the published messages, parsed."""
    outbox_root = work_path(spark, "login_outbox")
    topic = Topic("user_events", path=work_path(spark, "login_topic"))
    relay_once(spark, outbox_root, topic, initial=read_outbox(spark, data_dir))
    return parse_published(read_messages(spark, topic))


def relay_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay twice in a row and count each run's messages; the second run sends none."""
    outbox_root = work_path(spark, "login_outbox")
    topic = Topic("user_events", path=work_path(spark, "login_topic"))
    initial = read_outbox(spark, data_dir)
    counts = [relay_once(spark, outbox_root, topic, initial=initial) for _ in range(2)]
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(counts)], "run INT, messages BIGINT")


def _login_topic(data_dir: str) -> Topic:
    return Topic("user_events", path=data_dir.rstrip("/"), file_name="login_messages.parquet")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of the login topic decoded into sink rows."""
    return relay.decode_messages(read_messages(spark, _login_topic(data_dir)))


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the login topic that cannot be decoded, with the reason."""
    return relay.split_rejects(read_messages(spark, _login_topic(data_dir)))


def ingest_topic(spark: SparkSession, topic: Topic, sink_path: str) -> DataFrame:
    """Consume the whole topic into the sink table and read the sink back."""
    q = streams.ingest_messages(stream_messages(spark, topic), sink_path, f"{sink_path}_rejects",
                                work_path(spark, "ingest_ckpt"))
    q.awaitTermination()
    return streams.read_batches(spark, sink_path, streams.SINK_SCHEMA).select(
        "username", "event_type", "event_time")


def ingest_login_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login topic from the earliest offset into the login analytics table."""
    return ingest_topic(spark, _login_topic(data_dir), work_path(spark, "login_sink"))


def relay_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the unsent outbox rows through a topic and ingest them into the analytics table."""
    outbox_root = work_path(spark, "login_outbox")
    topic = Topic("user_events", path=work_path(spark, "login_topic"))
    relay_once(spark, outbox_root, topic, initial=read_outbox(spark, data_dir))
    return ingest_topic(spark, topic, work_path(spark, "login_sink"))


# --- equivalent SQL (DuckDB) -------------------------------------------------------------------

READ_OUTBOX_SQL = "SELECT username, event_type, event_time, sent_to_kafka FROM login_outbox"

SELECT_UNSENT_SQL = READ_OUTBOX_SQL + " WHERE sent_to_kafka = false"

MARK_SENT_SQL = """
SELECT o.username, o.event_type, o.event_time,
       CASE WHEN EXISTS (SELECT 1 FROM login_outbox s WHERE s.sent_to_kafka = false
                         AND s.username IS NOT DISTINCT FROM o.username
                         AND s.event_type IS NOT DISTINCT FROM o.event_type
                         AND s.event_time IS NOT DISTINCT FROM o.event_time)
            THEN true ELSE o.sent_to_kafka END AS sent_to_kafka
FROM login_outbox o
"""

RELAY_OUTBOX_SQL = """
SELECT username AS "user", event_type AS event, epoch_us(event_time) / 1000000.0 AS "timestamp"
FROM login_outbox WHERE sent_to_kafka = false
"""

RELAY_RERUN_SQL = """
SELECT 1 AS run, count(*) AS messages FROM login_outbox WHERE sent_to_kafka = false
UNION ALL SELECT 2, 0
"""

RELAY_ROUNDTRIP_SQL = """
SELECT username, event_type, to_timestamp(floor(epoch_us(event_time) / 1000000.0)) AS event_time
FROM login_outbox
WHERE sent_to_kafka = false AND username IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
"""

_DECODED = """
WITH t AS (SELECT "partition", "offset", try(decode(value)) AS txt FROM login_messages),
j AS (SELECT "partition", "offset", CAST(txt AS JSON) AS doc FROM t WHERE txt IS NOT NULL AND json_valid(txt)),
ok AS (SELECT * FROM j
       WHERE json_type(doc) = 'OBJECT'
         AND json_type(doc, '$.user') = 'VARCHAR' AND json_type(doc, '$.event') = 'VARCHAR'
         AND json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))
SELECT "partition", "offset", json_extract_string(doc, '$.user') AS username,
       json_extract_string(doc, '$.event') AS event_type,
       to_timestamp(floor(CAST(json_extract(doc, '$.timestamp') AS DOUBLE))) AS event_time
FROM ok"""

DECODE_MESSAGES_SQL = _DECODED

INGEST_LOGIN_MESSAGES_SQL = f"SELECT username, event_type, event_time FROM ({_DECODED})"
