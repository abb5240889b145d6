"""Bulk loading of files into an object table.

Spark's ``binaryFile`` source reads many files in parallel.  Note that it
skips empty files and file names that start with ``_`` or ``.`` (Hadoop's
hidden-file rule), so objects with such names must arrive through a table of
puts instead (see :func:`tidemark.operators.objects.load_objects`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import object_key
from tidemark.functions.time import utc_wall_clock
from tidemark.operators.numbering import number_rows
from tidemark.operators.objects import current_seqs, expire_objects, key_of
from tidemark.session import list_dir, path_exists
from tidemark.sources import versioned

STORED = ("object_key", "seq", "content", "length", "last_modified")


def read_files_as_puts(spark: SparkSession, src_glob: str, first_seq: int = 1) -> DataFrame:
    """Read files matching ``src_glob`` as put rows ``(seq, path, content, length, last_modified)``.

    ``seq`` numbers the files from ``first_seq`` in order of modification
    time, then path, so a later file is a later put.  The numbering runs on
    the file metadata only, split into buckets of modification time so no
    task holds the whole listing; contents are joined on afterwards by path.
    """
    files = spark.read.format("binaryFile").load(src_glob)
    meta = files.select("path", F.unix_micros("modificationTime").alias("_mtime"))
    numbered = number_rows(meta, [], ["_mtime", "path"], name="_n")
    return (files.join(numbered.select("path", "_n"), "path")
            .select((F.col("_n") + F.lit(first_seq - 1)).cast("long").alias("seq"),
                    "path", "content", F.col("length").cast("long").alias("length"),
                    utc_wall_clock("modificationTime").alias("last_modified")))


def stored_files(spark: SparkSession, store: str) -> DataFrame | None:
    """All file versions that :func:`sync_files` loaded, or None before the first; unfinished loads do not count."""
    loads = [f"{store}/{name}" for name in list_dir(spark, store) if name.startswith("load-")]
    done = [path for path in loads if path_exists(spark, f"{path}/_SUCCESS")]
    return spark.read.parquet(*done) if done else None


def sync_files(files: DataFrame, store: str, version: tuple[str, ...] = ("path", "last_modified", "length")) -> str:
    """Load the files of an upload folder that the table at ``store`` does not hold yet, each version once.

    ``files`` lists the folder as it is now, with ``path``, ``content`` and the columns of
    ``version``, which tell whether a file was replaced since.  The loaded rows are
    the memory of what was loaded: each load is a folder of its own that counts
    once it is complete, so a load that stopped is simply run again.
    """
    known = stored_files(files.sparkSession, store)
    new = files if known is None else files.join(known.select(*version), list(version), "left_anti")
    path = f"{store}/load-{uuid.uuid4().hex}"
    new.select(object_key("path").alias("object_key"), *files.columns).write.parquet(path)
    return path


def read_upload_folder(spark: SparkSession, src_glob: str) -> DataFrame:
    """The files matching ``src_glob`` as ``(path, content, length, last_modified)``."""
    files = spark.read.format("binaryFile").load(src_glob)
    return files.select("path", "content", "length", utc_wall_clock("modificationTime").alias("last_modified"))


def append_puts(puts: DataFrame, store: str) -> None:
    """Append put rows to the object store at ``store`` and bring its current objects up to date.

    ``<store>/puts`` keeps every version with its bytes, ``<store>/current`` the
    latest version of each key without them.  The latter is derived from the
    former, so a run that stopped between the two is mended by the next.  An
    expired key stays expired until it is put again.
    """
    spark = puts.sparkSession
    puts.select(key_of(puts), *STORED[1:]).write.mode("append").parquet(f"{store}/puts")
    versions = stored_puts(spark, store).select("object_key", "seq", "length", "last_modified")
    latest = versions.join(current_seqs(versions), ["object_key", "seq"])
    if versioned.current_version_path(spark, f"{store}/current") is None:
        marked = latest.withColumn("live", F.lit(True))
    else:
        expired = versioned.read_current(spark, f"{store}/current").where("NOT live").select("object_key", "seq", "live")
        marked = latest.join(expired, ["object_key", "seq"], "left").withColumn("live", F.coalesce("live", F.lit(True)))
    versioned.publish(marked, f"{store}/current")


def stored_puts(spark: SparkSession, store: str) -> DataFrame:
    """Every stored version: ``(object_key, seq, content, length, last_modified)``."""
    return spark.read.parquet(f"{store}/puts").select(*STORED)


def stored_current(spark: SparkSession, store: str) -> DataFrame:
    """Current objects of the store, without their bytes; what every lookup starts from."""
    return versioned.read_current(spark, f"{store}/current").where("live").drop("live")


def expire_stored(spark: SparkSession, store: str, as_of, days: int = 3, prefix: str = "") -> DataFrame:
    """Expire current objects of the store by age; returns them with the mark ``expired``.

    No older version becomes current.
    """
    table = versioned.read_current(spark, f"{store}/current")
    marked = expire_objects(table.where("live"), as_of, days, prefix)
    kept = table.join(marked.select("object_key", "seq", "expired"), ["object_key", "seq"], "left")
    versioned.publish(kept.withColumn("live", F.col("live") & ~F.coalesce("expired", F.lit(False))).drop("expired"), f"{store}/current")
    return marked


def put_objects(spark: SparkSession, src_glob: str, store: str) -> DataFrame:
    """Load the files matching ``src_glob`` into the object store at ``store``; returns all its versions.

    Their ``seq`` continues after the highest stored one.
    """
    last = stored_puts(spark, store).agg(F.max("seq")).first()[0] if path_exists(spark, f"{store}/puts/_SUCCESS") else None
    append_puts(read_files_as_puts(spark, src_glob, (last or 0) + 1), store)
    return stored_puts(spark, store)
