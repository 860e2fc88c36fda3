"""Columnar tables: every job starts from Parquet so that Catalyst can push
filters into the scan and prune the columns it does not need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
