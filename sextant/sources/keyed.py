"""Tables that hold one row per key and take changes by key.

Rows lie in buckets by a hash of their key.  A change rewrites only the buckets
that it touches, into a new folder, and then publishes a list of the folders
that make up the table.  Readers see the table before or after a change, never
in between, and a change that is applied again after a failure is not doubled.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sextant.sources.files import file_system


def newest_row(keys: Sequence[str], by: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Of the rows of a key keep the one with the greatest ``by``."""

    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in keys]
        best = F.max_by(F.struct(*rest), F.struct(*by, *[c for c in rest if c not in by]))
        return rows.groupBy(*keys).agg(best.alias("_row")).select(*[c if c in keys else f"_row.{c}" for c in rows.columns])

    return merge


@dataclass(frozen=True)
class KeyedTable:
    """A table below ``path`` with the columns of ``schema``.

    ``merge`` makes one row per key of the stored and the new rows together; it
    must give the same whatever the order of changes.  ``buckets`` counts for a new
    table, later changes keep its number.  One writer may change a table at a
    time.  Folders that a change replaced stay until someone deletes them; see
    :meth:`replaced_folders`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    buckets: int = 64

    def _published(self) -> tuple[int, dict]:
        """Number and content of the newest list of folders."""
        fs, folder = file_system(self.spark, f"{self.path}/versions")
        found = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = [int(n.removesuffix(".json")) for n in found if n.endswith(".json") and not n.startswith((".", "_"))]
        if not numbers:
            return -1, {"buckets": self.buckets, "folders": {}}
        text = self.spark.read.text(f"{self.path}/versions/{max(numbers)}.json", wholetext=True).first()[0]
        return max(numbers), json.loads(text)

    def _publish(self, number: int, content: dict) -> None:
        """Make a list of folders visible under its final name, all at once."""
        fs, draft = file_system(self.spark, f"{self.path}/versions/_{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(json.dumps(content).encode())
        out.close()
        _, final = file_system(self.spark, f"{self.path}/versions/{number}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another writer has published version {number} of {self.path}")

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """The table as last published."""
        return self._rows(list(self._published()[1]["folders"].values()))

    def apply(self, changes: DataFrame, number: int | None = None) -> None:
        """Merge ``changes`` into the table.

        ``number`` identifies the change, for instance the batch of a stream:
        numbers ascend, and one that is not above the last is skipped.
        """
        last, content = self._published()
        if number is not None and number <= last:
            return
        n, folders = content["buckets"], content["folders"]
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(n)).cast("int").alias("_bucket")
        # kept while it is read twice: a stream would compute its batch, state included, each time
        new = changes.select(*self.schema.names).persist(StorageLevel.DISK_ONLY)
        try:
            touched = [r[0] for r in new.select(bucket).distinct().collect()]  # at most one row per bucket
            stored = self._rows([folders[str(b)] for b in touched if str(b) in folders])
            folder = f"data/{uuid.uuid4().hex}"
            merged = self.merge(stored.unionByName(new)).select("*", bucket)
            merged.repartition(max(1, len(touched)), "_bucket").write.partitionBy("_bucket").parquet(f"{self.path}/{folder}")
        finally:
            new.unpersist()
        folders |= {str(b): f"{folder}/_bucket={b}" for b in touched}
        self._publish(last + 1 if number is None else number, {"buckets": n, "folders": folders})

    def replaced_folders(self) -> list[str]:
        """Folders below the table's that no longer belong to it.  Readers that
        began before the last change may still need them."""
        used = set(self._published()[1]["folders"].values())
        fs, data = file_system(self.spark, f"{self.path}/data")
        below = lambda p: [f.getPath() for f in fs.listStatus(p) if f.isDirectory()]
        every = [f"data/{top.getName()}/{b.getName()}" for top in (below(data) if fs.exists(data) else []) for b in below(top)]
        return sorted(set(every) - used)
