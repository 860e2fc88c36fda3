"""Small helpers shared by the operators: saved intermediate tables and
building the rows that a task returns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sextant.session import run_dir, ship_library


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder below spark.checkpoint.dir and read
    back: it is computed once, and lost executors don't cost it again."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """Tells rows apart by doc_id and text, also where ids are missing or repeated.
    Rows that share it are equal in both, so they can share what was found."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))


def with_fields(df: DataFrame, carry: list[str], added: str) -> StructType:
    """The ``carry`` columns of ``df`` and then the ``added`` ones."""
    return StructType([df.schema[c] for c in carry] + StructType.fromDDL(added).fields)


def rows_where(docs: DataFrame, search: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """The whole rows of ``docs`` that ``search(rows, carry)`` returns.  Columns
    besides doc_id and text travel as one, so their names can't clash with
    those that the search adds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns")] if others else []
    found = search(docs.select("doc_id", "text", *packed), ["doc_id", "text", *(["other_columns"] if others else [])])
    return found.select(*[F.col("other_columns").getField(c).alias(c) if c in others else F.col(c) for c in docs.columns])


def map_arrow(
    df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]], schema: str | StructType
) -> DataFrame:
    """``df.mapInArrow`` for work that yields columns by name, as NumPy
    arrays, Arrow arrays or lists."""
    ship_library(df.sparkSession)
    target = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            arrays = [
                v if isinstance(v := columns[f.name], pa.Array) else pa.array(v, type=f.type, from_pandas=False)
                for f in target
            ]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, target, strict=True)], schema=target)

    return df.mapInArrow(run, schema)


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as Spark's long."""
    return np.ascontiguousarray(x).view(np.int64)


def kth_largest(values: DataFrame, name: str, k: int, bins: int = 4096) -> int | None:
    """The k-th largest whole number of a column, by counting in ever finer
    ranges; None if there are fewer."""
    low, high, n = values.agg(F.min(name), F.max(name), F.count(name)).first()
    if k < 1 or k > n:
        return None
    while low < high:
        width = (high - low) // bins + 1
        within = values.where(F.col(name).between(low, high))
        counts = within.groupBy(F.floor((F.col(name) - low) / width).alias("bin")).count().collect()
        for r in sorted(counts, key=lambda r: -r["bin"]):
            if k <= r["count"]:
                low, high = low + r["bin"] * width, min(high, low + (r["bin"] + 1) * width - 1)
                break
            k -= r["count"]
    return low
