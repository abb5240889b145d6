"""Object-store jobs over a folder holding ``object_puts.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import objects
from tidemark.session import work_path
from tidemark.sources.objects import append_puts, expire_stored
from tidemark.sources.tables import read_table


def _puts(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, "object_puts", columns)


def load_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all puts to a new object table and read it back."""
    root = work_path(spark, "objects")
    rows = objects.load_objects(_puts(spark, data_dir))
    rows.write.mode("append").parquet(root)
    return spark.read.parquet(root).select("object_key", "seq", "content", "last_modified")


def object_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every put numbered within its key, with the current one marked."""
    return objects.object_versions(_puts(spark, data_dir, ["seq", "path", "length", "last_modified"]))


def current_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest put of every object key, with its content."""
    return objects.current_objects(_puts(spark, data_dir))


def list_objects(spark: SparkSession, data_dir: str, prefix: str = "re") -> DataFrame:
    """Current object keys starting with the literal ``prefix``."""
    current = objects.current_seqs(_puts(spark, data_dir, ["seq", "path"]))
    return objects.list_objects(current, prefix)


def get_objects_for(spark: SparkSession, data_dir: str, keys: DataFrame) -> DataFrame:
    """Current bytes of the requested ``keys`` (column ``object_key``); fails on a missing key."""
    return objects.get_objects(_puts(spark, data_dir, ["seq", "path", "content"]), keys)


def objects_exist_for(spark: SparkSession, data_dir: str, keys: DataFrame) -> DataFrame:
    """Whether each requested key has a current object; contents are not read."""
    current = objects.current_seqs(_puts(spark, data_dir, ["seq", "path"]))
    return objects.objects_exist(current, keys)


def expire_objects(spark: SparkSession, data_dir: str, as_of="2024-06-01 00:00:00", days: int = 3,
                   prefix: str = "") -> DataFrame:
    """Store all puts, then expire current objects by age; returns them with the mark.

    Only the table of current objects is rewritten.
    """
    store = work_path(spark, "object_store")
    append_puts(_puts(spark, data_dir), store)
    return expire_stored(spark, store, as_of, days, prefix)


# --- equivalent SQL (DuckDB) -------------------------------------------------------------------

_KEYED = "k AS (SELECT regexp_replace(path, '^.*/', '') AS object_key, * FROM object_puts)"

LOAD_OBJECTS_SQL = f"WITH {_KEYED} SELECT object_key, seq, content, last_modified FROM k"

OBJECT_VERSIONS_SQL = f"""WITH {_KEYED}
SELECT object_key, seq, CAST(row_number() OVER w AS INTEGER) AS version,
       seq = max(seq) OVER (PARTITION BY object_key) AS is_current, length, last_modified
FROM k WINDOW w AS (PARTITION BY object_key ORDER BY seq)"""

CURRENT_OBJECTS_SQL = f"""WITH {_KEYED}
SELECT object_key, seq, content, length, last_modified FROM k
WHERE seq = (SELECT max(seq) FROM k k2 WHERE k2.object_key = k.object_key)"""

LIST_OBJECTS_SQL = f"""WITH {_KEYED}
SELECT DISTINCT object_key FROM k WHERE starts_with(object_key, 're')"""

EXPIRE_OBJECTS_SQL = f"""WITH {_KEYED},
cur AS (SELECT * FROM k WHERE seq = (SELECT max(seq) FROM k k2 WHERE k2.object_key = k.object_key))
SELECT object_key, seq, last_modified,
       last_modified + INTERVAL 3 DAY <= TIMESTAMP '2024-06-01 00:00:00' AS expired FROM cur"""
