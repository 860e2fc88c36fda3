"""Quote files ingested as a stream into a restartable Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sextant.session import run_dir
from sextant.sources.schemas import QUOTES
from sextant.streaming.runner import append_to_files, read_output, table_stream


def quotes_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the quotes table of ``data_dir`` (or the quote files arriving in
    ``source``) with the declared 13-column schema into a Parquet table, each
    input row exactly once across stops and restarts; returns the table.
    ``out_dir`` holds the table and the checkpoint, so the same call resumes
    where a stopped run left off."""
    run = out_dir or run_dir(spark, "quotes_stream_ingest")
    stream = table_stream(
        spark, data_dir, "quotes", QUOTES, source=source, glob=glob,
        max_files_per_trigger=max_files_per_trigger,
    )
    append_to_files(stream, f"{run}/table", f"{run}/checkpoint", name="quotes_ingest")
    return read_output(spark, f"{run}/table", QUOTES)
