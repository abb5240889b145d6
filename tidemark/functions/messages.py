"""JSON codecs for relay messages ``{"user": ..., "event": ..., "timestamp": epoch seconds}``.

Encoding keeps NULL fields as JSON ``null``.  Decoding parses the payload into
a ``VARIANT`` so that the JSON type of every field can be checked exactly: a
quoted timestamp or a ``null`` user is a reject, not a silently cast value.
Everything stays in JVM expressions; no Python runs per message.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rows import once

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
# Seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC: the range a TIMESTAMP holds.
_MIN_EPOCH = -62_135_596_800
_MAX_EPOCH = 253_402_300_799


def encode_message(user: Column, event: Column, timestamp: Column) -> Column:
    """The JSON text of one message; NULL values are written as ``null``."""
    payload = F.struct(user.alias("user"), event.alias("event"), timestamp.alias("timestamp"))
    return F.to_json(payload, {"ignoreNullFields": "false"})


def parse_messages(records: DataFrame, value: str = "value") -> DataFrame:
    """Add a struct column ``m`` with the decoded fields and, for an invalid payload, a reason.

    Fields of ``m``: ``raw`` (the payload as text), ``username``, ``event_type``,
    ``event_time`` (``TIMESTAMP`` at the whole second at or before the epoch
    number) and ``reason`` (NULL for a valid message).

    Each stage's columns come out of a generator, which fixes their values: as plain
    projections the stages would be merged, and the payload parsed anew for every use.
    """
    raw = F.col(value).cast("string")
    # The parser stops after one value; a closing mark that no text can foresee shows whether it held anything else.
    mark = uuid.uuid4().hex
    listed = once(records, {"_raw": raw, "_list": F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f',"{mark}"]')))})
    closed = (F.try_variant_get("_list", "$[1]", "string") == mark) & F.variant_get("_list", "$[2]", "variant").isNull()
    fields = once(listed, {
        "_doc_type": F.when(closed, F.schema_of_variant(F.variant_get("_list", "$[0]", "variant"))),
        "_user": F.try_variant_get("_list", "$[0].user", "variant"),
        "_event": F.try_variant_get("_list", "$[0].event", "variant"),
        "_stamp": F.try_variant_get("_list", "$[0].timestamp", "variant"),
    })
    typed = once(fields, {
        "_user_type": F.schema_of_variant("_user"),
        "_event_type": F.schema_of_variant("_event"),
        "_stamp_type": F.schema_of_variant("_stamp"),
        "_seconds": F.floor(F.try_variant_get("_stamp", "$", "decimal(38,18)")),
    })
    seconds = F.col("_seconds")
    reason = (
        F.when(F.col(value).isNull(), F.lit("no payload"))
        .when(F.col("_doc_type").isNull(), F.lit("not valid JSON"))
        .when(~F.col("_doc_type").startswith("OBJECT<"), F.lit("not a JSON object"))
        .when(~F.coalesce(F.col("_user_type") == "STRING", F.lit(False)),
              F.lit("user missing or not a string"))
        .when(~F.coalesce(F.col("_event_type") == "STRING", F.lit(False)),
              F.lit("event missing or not a string"))
        .when(~F.coalesce(F.col("_stamp_type").rlike(_NUMBER_TYPE), F.lit(False)),
              F.lit("timestamp missing or not a number"))
        .when(seconds.isNull() | (seconds < _MIN_EPOCH) | (seconds > _MAX_EPOCH),
              F.lit("timestamp out of range"))
    )
    checked = once(typed, {"_reason": reason})
    valid = F.col("_reason").isNull()
    decoded = F.struct(
        F.col("_raw").alias("raw"),
        F.when(valid, F.variant_get("_user", "$", "string")).alias("username"),
        F.when(valid, F.variant_get("_event", "$", "string")).alias("event_type"),
        F.when(valid, F.timestamp_seconds(seconds.cast("long"))).alias("event_time"),
        F.col("_reason").alias("reason"),
    )
    return checked.select(*records.columns, decoded.alias("m"))
