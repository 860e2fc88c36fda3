"""Structured Streaming plumbing: file sources, checkpointed sinks and the
read side of update-mode outputs.

Every sink here is restartable: progress and state live in the checkpoint
folder, file sinks commit through their metadata log, and ``foreachBatch``
writers key their output by batch id so a replayed batch overwrites itself
instead of adding rows twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sextant.sources.files import exists, is_directory

# Files in one micro-batch, so that a failure costs one batch, not the backlog.
FILES_PER_TRIGGER = 1_000
# A source that sees a newer file skips files older than this; the default of
# seven days would lose files that arrive late or were written long ago.
MAX_FILE_AGE = "36500d"

# State on the executors' disks, for streams whose keys are never forgotten: Spark's
# default keeps every key in memory.  What changes is saved with each batch.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files of any age arriving in ``folder`` as a stream, read with a declared schema
    and processed in arrival (modification time) order."""
    reader = (
        spark.readStream.schema(schema)
        .format(fmt)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_TRIGGER)
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    source: str | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of table ``name``: the Parquet files of ``data_dir/name.parquet``
    whether it is a folder of part files or a single file, or, when
    ``source`` is given, the files arriving in that folder (``glob`` filters
    their names)."""
    if source is not None:
        return file_stream(spark, source, schema, glob=glob, max_files_per_trigger=max_files_per_trigger)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return file_stream(
        spark, data_dir, schema, glob=f"{name}.parquet", max_files_per_trigger=max_files_per_trigger
    )


def _trigger(writer, once: bool, interval: str | None):
    if once:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


@contextmanager
def _state(spark: SparkSession, on_disk: bool) -> Iterator[None]:
    """Settings that a query takes over when it starts."""
    before = {k: spark.conf.get(k, None) for k in DISK_STATE} if on_disk else {}
    try:
        for k in before:
            spark.conf.set(k, DISK_STATE[k])
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _run(writer: DataStreamWriter, spark: SparkSession, once: bool, interval: str | None, disk_state: bool) -> StreamingQuery:
    with _state(spark, disk_state):
        query = _trigger(writer, once, interval).start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def append_to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    name: str | None = None,
    once: bool = True,
    interval: str | None = None,
    partition_by: Sequence[str] | None = None,
    disk_state: bool = False,
) -> StreamingQuery:
    """Append the stream to Parquet files at ``path`` exactly once.

    The file sink records every committed batch in its metadata log, so a
    restart from ``checkpoint`` neither loses nor repeats rows, and readers of
    ``path`` only see committed files.  With ``once`` all available input is
    processed and the call returns when done.  ``disk_state`` suits streams whose
    keys are never forgotten.
    """
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _run(writer, df.sparkSession, once, interval, disk_state)


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str,
    name: str | None = None,
    once: bool = True,
    interval: str | None = None,
    disk_state: bool = False,
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` for every micro-batch of ``df`` in
    output ``mode``; the handler must be idempotent per batch id."""
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    if name:
        writer = writer.queryName(name)
    return _run(writer, df.sparkSession, once, interval, disk_state)


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that writes each batch to ``path/batch_id=N``,
    replacing that folder if the batch is replayed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet rows a stream wrote to ``path``; no rows when the stream
    found no input and so never wrote."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_latest(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    values: Sequence[str],
    schema: StructType | str,
) -> DataFrame:
    """The newest value of every key across update-mode batch folders written
    by :func:`batch_writer`; ``schema`` describes the written rows."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    batches = spark.read.parquet(path)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    return batches.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_snapshot(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The newest batch folder written by :func:`batch_writer` from a
    complete-mode stream, whose every batch is the whole result.  Readers never
    find it missing, as a new batch leaves the older ones in place."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    batches = spark.read.parquet(path)
    newest = batches.agg(F.max("batch_id").alias("batch_id"))
    return batches.join(newest, "batch_id", "left_semi").drop("batch_id")
