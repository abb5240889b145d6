"""Versioned objects: puts keyed by file base name, numbered, current, listed and expired.

A put's object key is the base name of its path, so ``landing/x.txt`` and
``tmp/x.txt`` are two versions of ``x.txt``.  Keys compare byte for byte.  The
current version of a key is its put with the highest ``seq``, whatever the
modification times say.

Content bytes never travel through a window or an aggregation: versions are
computed on ``(object_key, seq)`` alone and content is fetched by a join on the
unique ``seq``, which spreads evenly whatever a key's popularity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import object_key
from tidemark.functions.time import shift_days, wall_clock
from tidemark.operators.numbering import number_rows


def key_of(puts: DataFrame) -> Column:
    """The object key: stored objects have it, put rows get it from their path."""
    return F.col("object_key") if "object_key" in puts.columns else object_key("path").alias("object_key")


def load_objects(puts: DataFrame) -> DataFrame:
    """Put rows as object rows ``(object_key, seq, content, last_modified)``."""
    return puts.select(key_of(puts), "seq", "content", "last_modified")


def object_versions(puts: DataFrame) -> DataFrame:
    """Every put with its ``version`` (1 for a key's lowest seq) and ``is_current``."""
    meta = puts.select(key_of(puts), "seq", "length", "last_modified")
    numbered = number_rows(meta, ["object_key"], ["seq"], name="version", total="_versions")
    return numbered.select("object_key", "seq", F.col("version").cast("int").alias("version"),
                           (F.col("version") == F.col("_versions")).alias("is_current"),
                           "length", "last_modified")


def current_seqs(puts: DataFrame) -> DataFrame:
    """``(object_key, seq)`` of every key's current put: a partial-aggregated max."""
    return (puts.select(key_of(puts), "seq")
            .groupBy("object_key").agg(F.max("seq").alias("seq")))


def current_objects(puts: DataFrame) -> DataFrame:
    """The current put of every key, with its content."""
    cur = current_seqs(puts)
    return (puts.drop("object_key").join(cur, "seq")
            .select("object_key", "seq", "content", "length", "last_modified"))


def list_objects(current: DataFrame, prefix: str = "") -> DataFrame:
    """Current keys starting with the literal ``prefix`` (no patterns, no normalisation)."""
    return current.where(F.col("object_key").startswith(F.lit(prefix))).select("object_key")


def get_objects(puts: DataFrame, keys: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current ``seq`` and ``content`` for each requested key; a missing key fails the job.

    Keys are resolved to their current ``seq`` without touching content, and
    the bytes are then fetched by a join on that unique ``seq``.  ``current`` is
    a maintained table of current objects; without it, the latest puts count.
    """
    wanted = keys.select("object_key").distinct()
    resolved = wanted.join(current_seqs(puts) if current is None else current.select("object_key", "seq"), "object_key", "left")
    missing = F.raise_error(F.concat(F.lit("object not found: "), F.col("object_key")))
    checked = resolved.select(
        "object_key",
        F.when(F.col("seq").isNull(), missing.cast("long")).otherwise(F.col("seq")).alias("seq"))
    return checked.join(puts.select("seq", "content"), "seq").select("object_key", "seq", "content")


def objects_exist(current_keys: DataFrame, keys: DataFrame) -> DataFrame:
    """Per requested key, whether a current object has exactly that key."""
    wanted = keys.select("object_key").distinct()
    have = current_keys.select("object_key").distinct().withColumn("_hit", F.lit(True))
    return (wanted.join(have, "object_key", "left")
            .select("object_key", F.coalesce(F.col("_hit"), F.lit(False)).alias("exists")))


def expire_objects(current: DataFrame, as_of, days: int = 3, prefix: str = "") -> DataFrame:
    """Current objects with ``expired`` = key starts with ``prefix`` and ``last_modified + days <= as_of``.

    Older versions are not looked at: an expired key simply has no current
    version afterwards.
    """
    cutoff = shift_days(wall_clock(as_of), -days)
    expired = F.col("object_key").startswith(F.lit(prefix)) & (F.col("last_modified") <= cutoff)
    return current.select("object_key", "seq", "last_modified", expired.alias("expired"))
