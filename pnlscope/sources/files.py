"""File-system helpers over the Hadoop API of the session.

They work for any file system Spark is configured for (local, HDFS, object
stores), so jobs can list versions and test for markers on shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (0 when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return 0
    return int(fs.getContentSummary(jpath).getLength())


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) if it does not exist yet."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)
