"""Catalog tables and Avro files.

External tables register files that already exist (no copy); managed tables
are overwritten as a whole so that a rerun leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Spark's Avro source class; the short name "avro" is an alias that some
# installations do not register.
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


def create_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create ``db`` if it is absent; managed tables go below ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{where}")


def external_table(
    spark: SparkSession,
    db: str,
    name: str,
    location: str,
    source: str = "parquet",
    schema=None,
    **options,
) -> DataFrame:
    """Register existing files at ``location`` as table ``db.name``.

    The files stay where they are; dropping the table leaves them.  An
    existing registration of the same name is replaced.
    """
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
    spark.catalog.createTable(
        f"{db}.{name}", path=location, source=source, schema=schema, **options
    )
    return spark.table(f"`{db}`.`{name}`")


def overwrite_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the rows of managed table ``name`` (created if absent)."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def write_avro(df: DataFrame, path: str, max_files: int = 2, mode: str = "errorifexists") -> None:
    """Write ``df`` as Avro in at most ``max_files`` files.

    The row count is redistributed into ``max_files`` partitions by a shuffle
    so that the upstream stages keep their full parallelism.
    """
    out = df.repartition(max_files)
    try:
        out.write.mode(mode).format("avro").save(path)
    except AnalysisException:
        out.write.mode(mode).format(AVRO_CLASS).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.format("avro").load(path)
    except AnalysisException:
        return spark.read.format(AVRO_CLASS).load(path)
