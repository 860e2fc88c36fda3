"""Access logs as a stream: parsed lines into a restartable table, running
status counts, and status counts per hour of event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sextant.functions.text import log_fields
from sextant.plans.weblogs import hour_start, parse_access_log
from sextant.session import run_dir
from sextant.sources.schemas import ACCESS_LOG
from sextant.streaming.runner import (
    append_to_files,
    batch_writer,
    file_stream,
    for_each_batch,
    read_latest,
    read_output,
    read_snapshot,
    table_stream,
)

PARSED_SCHEMA = (
    "log_file string, line_no bigint, host string, timestamp string, event_time timestamp, "
    "method string, endpoint string, protocol string, status int, content_size int"
)


def log_stream(
    spark: SparkSession, data_dir: str, source: str | None = None, glob: str | None = None
) -> DataFrame:
    """The access_log table of ``data_dir`` as a stream, or the log files
    arriving in ``source``."""
    return table_stream(spark, data_dir, "access_log", ACCESS_LOG, source=source, glob=glob)


def access_log_stream_to_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Parse arriving log lines into a Parquet table, each line exactly once
    across stops and restarts; returns the table."""
    run = out_dir or run_dir(spark, "access_log_stream_to_table")
    parsed = parse_access_log(log_stream(spark, data_dir, source, glob))
    append_to_files(parsed, f"{run}/table", f"{run}/checkpoint", name="parsed_access_log")
    return read_output(spark, f"{run}/table", PARSED_SCHEMA)


def text_log_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse the lines of plain-text log files arriving in ``folder``, each
    file once across stops and restarts; returns the table of lines with their
    fields, junk and empty lines included."""
    run = out_dir or run_dir(spark, "text_log_stream")
    lines = file_stream(spark, folder, StructType([StructField("value", StringType())]), fmt="text")
    parsed = lines.select(F.col("value").alias("line"), *log_fields(F.col("value")))
    append_to_files(parsed, f"{run}/table", f"{run}/checkpoint", name="text_access_log")
    return read_output(spark, f"{run}/table", PARSED_SCHEMA.replace("log_file string, line_no bigint", "line string"))


def access_log_status_counts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Running count of lines per HTTP status (NULL for lines without one).

    The named query emits the whole count table after every trigger
    (complete mode); the newest snapshot is returned.
    """
    run = out_dir or run_dir(spark, "access_log_status_counts")
    counts = (
        parse_access_log(log_stream(spark, data_dir, source, glob))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    for_each_batch(counts, batch_writer(f"{run}/counts"), f"{run}/checkpoint", mode="complete",
                   name="status_counts")
    return read_snapshot(spark, f"{run}/counts", "status int, n bigint")


def status_counts_per_hour_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Lines per status in each UTC hour of event time; late lines count in
    their own hour (no watermark, update mode)."""
    run = out_dir or run_dir(spark, "status_counts_per_hour")
    # lines without a time are dropped after counting: a filter on the time
    # before it would make Spark extract the time twice
    counts = (
        parse_access_log(log_stream(spark, data_dir, source, glob))
        .groupBy(hour_start("event_time").alias("window_start"), "status")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("window_start").isNotNull())
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "status", "n")
    )
    for_each_batch(counts, batch_writer(f"{run}/updates"), f"{run}/checkpoint", mode="update",
                   name="hourly_status_counts")
    return read_latest(
        spark,
        f"{run}/updates",
        ["window_start", "window_end", "status"],
        ["n"],
        "window_start timestamp, window_end timestamp, status int, n bigint",
    )
