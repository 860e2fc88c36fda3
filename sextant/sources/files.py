"""Paths in any file system that Spark reads: local, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, hadoop_path = file_system(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``."""
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)
