"""File-system steps through Hadoop's FileSystem API, so they work on any
store the cluster can reach (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when the folder holds the marker of a committed job."""
    return exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a new name; fails rather than merge into an existing one."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if fs.exists(dst):
        raise FileExistsError(f"output folder already exists: {target}")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path (scheme and authority added)."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it is missing)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def delete(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller made itself in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
