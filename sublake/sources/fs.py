"""File-system helpers through the session's Hadoop FileSystem.

These work on any store Spark can reach (local, HDFS, object stores),
because they use the same FileSystem classes as Spark's own readers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of each entry of a folder; empty if absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def move_if_absent(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a file or folder this library just wrote to ``dst`` unless ``dst`` exists.

    Returns False when the destination was already there (the move of an
    earlier attempt of the same write), True when the file was moved.
    """
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        return False
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")
    return True


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the data files directly in a folder."""
    return [f"{path.rstrip('/')}/{n}" for n, d in list_dir(spark, path) if not d and not n.startswith((".", "_"))]


def delete(spark: SparkSession, path: str) -> bool:
    """Remove a folder this library wrote (callers check that it did)."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme and authority added)."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p))
