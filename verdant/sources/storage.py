"""Folder helpers on Spark's file systems (local, HDFS, object stores).

Jobs never delete: a table or manifest that is "replaced" gets a new numbered
snapshot folder and a commit marker, and readers take the newest committed
snapshot. Paths go through Hadoop's FileSystem so the same code runs on a
cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

COMMIT_MARKER = "_committed"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def touch(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; fails if it exists."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    out.write(text.encode())
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, jpath = _fs(spark, path)
    source = fs.open(jpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def _snapshot_numbers(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_children(spark, root):
        if name.startswith("snapshot-") and name[9:].isdigit():
            out.append(int(name[9:]))
    return sorted(out)


def new_snapshot(spark: SparkSession, root: str) -> str:
    """Folder for the next snapshot below ``root``."""
    numbers = _snapshot_numbers(spark, root)
    nxt = (numbers[-1] + 1) if numbers else 0
    return f"{root.rstrip('/')}/snapshot-{nxt:06d}"


def commit_snapshot(spark: SparkSession, root: str, folder: str) -> None:
    touch(spark, f"{folder}/{COMMIT_MARKER}")


def latest_snapshot(spark: SparkSession, root: str) -> str:
    """The newest committed snapshot folder below ``root``."""
    for number in reversed(_snapshot_numbers(spark, root)):
        folder = f"{root.rstrip('/')}/snapshot-{number:06d}"
        if exists(spark, f"{folder}/{COMMIT_MARKER}"):
            return folder
    raise FileNotFoundError(f"no committed snapshot below {root}")
