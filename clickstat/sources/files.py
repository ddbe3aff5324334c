"""File-system checks through the cluster's Hadoop file system, from the driver."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path itself, as JVM objects.

    ``path`` may be a plain path or a URI such as ``_metadata.file_path`` returns.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path)) if "://" in path else jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def has_commit_log(spark: SparkSession, root: str) -> bool:
    """True when ``root`` was written by a streaming file sink, which logs its commits."""
    return path_exists(spark, f"{root.rstrip('/')}/_spark_metadata")
