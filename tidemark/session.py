"""Session-level helpers: shared work folders, lineage cuts and file operations.

Jobs that write intermediate or output tables put them under the folder named
by ``spark.checkpoint.dir``, which on a cluster must be a shared file system
(HDFS, S3, ...).  When the setting is absent and Spark runs in local mode, a
fresh local folder is created and registered; on a cluster the jobs refuse to
guess a location.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, creating one in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    Used where a job must fix a set of rows before it changes the tables the
    set was computed from, and where a lost executor must not recompute a long
    lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path`` and the JVM Path object, for metadata operations."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = hadoop_fs(spark, src)
    _, jdst = hadoop_fs(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a few bytes of text to ``path`` through the Hadoop FileSystem (no Spark job)."""
    fs, jpath = hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    """The text of a small file, through the Hadoop FileSystem."""
    fs, jpath = hadoop_fs(spark, path)
    source = fs.open(jpath)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()


def set_aside(spark: SparkSession, path: str) -> None:
    """Keep what an earlier run left at ``path`` beside it, under a name ending in ``.replaced-<id>``."""
    if path_exists(spark, path):
        rename(spark, path, f"{path}.replaced-{uuid.uuid4().hex[:12]}")


def rename_many(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Rename each ``(src, dst)`` pair; all destinations share one parent folder, made once.

    An earlier result at a destination is set aside, not deleted.
    """
    if not moves:
        return
    jvm = spark.sparkContext._jvm
    fs, first_dst = hadoop_fs(spark, moves[0][1])
    parent = first_dst.getParent()
    if parent is not None:
        fs.mkdirs(parent)
    for src, dst in moves:
        set_aside(spark, dst)
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)):
            raise OSError(f"could not rename {src} to {dst}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created earlier in the same run."""
    fs, jpath = hadoop_fs(spark, path)
    fs.delete(jpath, True)
