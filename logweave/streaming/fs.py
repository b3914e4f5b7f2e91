"""File-system steps of commit protocols through Hadoop's FileSystem API, so the same code
works on local disks, HDFS and object stores the cluster is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) where the path says: local disk, HDFS or object store."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def entries(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of a folder's entries that start with it, sorted."""
    fs, p = _fs(spark, f"{folder}/{prefix}*")
    return sorted(f.getPath().getName()[len(prefix):] for f in fs.globStatus(p) or [])


def last_number(spark: SparkSession, folder: str, prefix: str) -> int | None:
    """The largest number that follows ``prefix`` in an entry's name; None when there is none."""
    return max((int(n) for n in entries(spark, folder, prefix) if n.isdigit()), default=None)


def size_of(spark: SparkSession, folders: list[str]) -> int:
    """Bytes of all files below ``folders``."""
    total = 0
    for folder in folders:
        fs, p = _fs(spark, folder)
        total += fs.getContentSummary(p).getLength()
    return total


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Publish a finished folder under its final name (atomic on HDFS and local disks)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not publish {src} as {dst}")
