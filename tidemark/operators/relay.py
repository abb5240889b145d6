"""Outbox relay: unsent rows of a relational outbox become JSON messages on a topic.

The outbox has no key; a row's identity for marking is its
``(username, event_type, event_time)``, compared null-safely.  Rows whose flag
is ``false`` are sent (two identical unsent rows give two messages); ``true``
and NULL flags are not.  After publishing, every row whose key equals a sent
key is flagged ``true``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.messages import encode_message, parse_messages
from tidemark.functions.time import from_epoch_seconds, to_epoch_seconds

OUTBOX_COLUMNS = ("username", "event_type", "event_time", "sent_to_kafka")
KEY = ("username", "event_type", "event_time")
FLAG = "sent_to_kafka"


def select_unsent(outbox: DataFrame, flag: str = FLAG) -> DataFrame:
    """Rows whose flag is false; a NULL flag is not selected."""
    return outbox.where(F.col(flag) == F.lit(False))


def to_message_fields(outbox: DataFrame) -> DataFrame:
    """``user``, ``event`` and epoch-seconds ``timestamp`` (fraction kept, NULL kept)."""
    return outbox.select(F.col("username").alias("user"), F.col("event_type").alias("event"),
                         to_epoch_seconds("event_time").alias("timestamp"))


def outbox_messages(outbox: DataFrame) -> DataFrame:
    """Unsent rows shaped as messages, with ``value`` the JSON text."""
    fields = to_message_fields(select_unsent(outbox))
    return fields.withColumn("value", encode_message(F.col("user"), F.col("event"), F.col("timestamp")))


def mark_sent(outbox: DataFrame, flag: str = FLAG) -> DataFrame:
    """Flag ``true`` every row whose key equals the key of an unsent row of ``outbox``.

    Whether a key has an unsent row is a partial-aggregated ``bool_or`` per
    key (a key with very many rows sends one row per map task), joined back
    null-safely; adaptive execution can split a join partition that a hot key
    makes large, which a window over the key could not.
    """
    unsent = F.coalesce(F.col(flag) == F.lit(False), F.lit(False))
    keys = outbox.groupBy(*[F.col(k).alias(f"_s_{k}") for k in KEY]).agg(F.bool_or(unsent).alias("_hit"))
    cond = [outbox[k].eqNullSafe(keys[f"_s_{k}"]) for k in KEY]
    joined = outbox.join(keys, cond, "left")
    return joined.select(*KEY, F.when(F.col("_hit"), F.lit(True)).otherwise(F.col(flag)).alias(flag))


def mark_sent_keys(outbox: DataFrame, sent: DataFrame, flag: str = FLAG) -> DataFrame:
    """Flag ``true`` every outbox row whose key is among the ``sent`` keys (null-safe match).

    The distinct sent keys are a partial-aggregated set; the join back can have
    its skewed partitions split by adaptive execution.
    """
    keys = sent.select(*[F.col(k).alias(f"_s_{k}") for k in KEY]).distinct().withColumn("_hit", F.lit(True))
    cond = [outbox[k].eqNullSafe(keys[f"_s_{k}"]) for k in KEY]
    joined = outbox.join(keys, cond, "left")
    return joined.select(*KEY, F.when(F.col("_hit"), F.lit(True)).otherwise(F.col(flag)).alias(flag))


def decode_records(records: DataFrame) -> DataFrame:
    """Records with the decoded fields and a reject ``reason`` (NULL when valid)."""
    return parse_messages(records.select("partition", "offset", "value")).select("partition", "offset", "m")


def decode_messages(records: DataFrame) -> DataFrame:
    """Valid records as sink rows ``(partition, offset, username, event_type, event_time)``."""
    d = decode_records(records)
    return d.where(F.col("m.reason").isNull()).select(
        "partition", "offset", F.col("m.username").alias("username"),
        F.col("m.event_type").alias("event_type"), F.col("m.event_time").alias("event_time"))


def split_rejects(records: DataFrame) -> DataFrame:
    """Invalid records with their raw text and the reason they were rejected."""
    d = decode_records(records)
    return d.where(F.col("m.reason").isNotNull()).select(
        "partition", "offset", F.col("m.raw").alias("raw"), F.col("m.reason").alias("reason"))


def verify_delivery(outbox: DataFrame, landed: DataFrame, flag: str = FLAG) -> DataFrame:
    """Relayed logins whose number of rows in the login table differs from that in the outbox.

    Compares both tables as multisets of ``(username, event_type, event_time)`` at whole
    seconds, NULLs being equal.  Outbox rows with an unknown flag were not relayed.
    Both sides are counted before they meet, so a frequent key is one row per task.
    """
    second = from_epoch_seconds(to_epoch_seconds("event_time")).alias("event_time")
    count = lambda relayed: [F.lit(int(relayed)).alias("relayed"), F.lit(int(not relayed)).alias("landed")]
    rows = (outbox.where(F.col(flag).isNotNull()).select("username", "event_type", second, *count(True))
            .unionAll(landed.select("username", "event_type", "event_time", *count(False))))
    counts = rows.groupBy(*KEY).agg(F.sum("relayed").alias("relayed"), F.sum("landed").alias("landed"))
    return counts.where("relayed <> landed")
