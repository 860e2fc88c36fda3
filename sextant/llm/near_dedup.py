"""Near-duplicate detection by SimHash fingerprints, compared exactly.

Distinct fingerprints are dealt into tiles by their number of set bits.  Two
fingerprints within ``radius`` bits of each other have bit counts at most
``radius`` apart, so other pairs of tiles are skipped; the rest are compared
whole, with exclusive-or and bit counts over arrays.  A tile pair returns only
enough links to connect what it found, never all pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.components import connected_components
from sextant.llm.tables import column, map_arrow, saved, signed
from sextant.session import ship_library
from sextant.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints in a tile: half a megabyte.
TILE = 65_536
#: Fingerprints compared at once; their differences stay in the CPU's cache.
ROWS, COLUMNS = 32, 4096


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``words`` words, lower-cased (A-Z) and joined by
    one space; of the whole text if it is shorter; none without words."""
    found = text.encode("utf-8").lower().split() if text else []
    if not found:
        return np.empty(0, dtype=np.uint64)
    joined = b" ".join(found)
    end = np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found)) + 1) - 1
    start = [0, *(end[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(start, end[min(words, len(found)) - 1 :].tolist(), strict=False)]
    return np.array(hashes, dtype=np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """The bits that are set in more than half of the hashes; 0 for none."""
    if not len(hashes):
        return 0
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its SimHash as a signed 64-bit integer."""

    def work(batches):
        for batch in batches:
            prints = [simhash(shingle_hashes(t, words)) for t in column(batch, "text").to_pylist()]
            yield {"doc_id": column(batch, "doc_id"), "fingerprint": signed(np.array(prints, dtype=np.uint64))}

    return map_arrow(docs.select("doc_id", "text"), work, "doc_id long, fingerprint long")


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of nodes a[i] and b[i]; a group's label is its least node."""
    while len(a):
        la, lb = label[a], label[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        if not len(a):
            break
        parent = np.arange(len(label))
        np.minimum.at(parent, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(up := parent[parent], parent):
            parent = up
        label = parent[label]
    return label


def links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all fingerprints of ``a`` and ``b`` that lie within
    ``radius`` of each other across the two (or within ``a`` if b is a), as
    places in both arrays joined."""
    shift = 0 if b is a else len(a)
    label = np.arange(shift + len(b))
    for i in range(0, len(a), ROWS):
        rows = a[i : i + ROWS, None]
        for j in range(i // COLUMNS * COLUMNS if b is a else 0, len(b), COLUMNS):
            near = np.bitwise_count(rows ^ b[None, j : j + COLUMNS])
            if b is not a and near.min() > radius:
                continue
            x, y = np.nonzero(near <= radius)
            label = _merge(label, x + i, y + j + shift)
    linked = np.flatnonzero(label != np.arange(len(label)))
    return linked, label[linked]


def near_links(distinct: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) between documents that connect all fingerprints within
    ``radius``.  ``distinct`` has each fingerprint once, and a doc_id for it."""
    ship_library(distinct.sparkSession)
    ones = F.bit_count("fingerprint").cast("int")
    sizes = {r["ones"]: r["n"] for r in distinct.groupBy(ones.alias("ones")).agg(F.count("*").alias("n")).collect()}
    tiles = {k: -(-n // tile) for k, n in sizes.items()}  # at most 65 bit counts
    if not tiles:
        return distinct.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b"))
    first = {k: sum(tiles[j] for j in tiles if j < k) for k in tiles}
    of_count = lambda table: F.element_at(F.create_map(*[F.lit(int(x)) for kv in table.items() for x in kv]), ones)
    number = of_count(first) + F.pmod(F.xxhash64("fingerprint"), of_count(tiles)).cast("int")
    # for each bit count, the numbers of all tiles it must be compared with
    near = {k: (min(first[j] for j in tiles if abs(j - k) <= radius), max(first[j] + tiles[j] for j in tiles if abs(j - k) <= radius) - 1) for k in tiles}
    dealt = (
        distinct.groupBy(
            number.alias("tile"), of_count({k: v[0] for k, v in near.items()}).alias("low"), of_count({k: v[1] for k, v in near.items()}).alias("high")
        )
        .agg(F.collect_list(F.struct("fingerprint", "doc_id")).alias("prints"))
        .withColumn("other", F.explode(F.sequence("low", "high")))
        .select(F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"), "tile", "prints")
    )

    def compare(table: pa.Table) -> pa.Table:
        sides = [p.values for p in table.column("prints")]
        prints = [np.asarray(s.field("fingerprint")).view(np.uint64) for s in sides]
        ids = np.concatenate([np.asarray(s.field("doc_id")) for s in sides])
        a, b = links(prints[0], prints[-1], radius)
        return pa.table({"a": ids[a], "b": ids[b]})

    return dealt.groupBy("x", "y").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most
    ``radius`` differing bits.

    Texts without words (null, empty, white space) have the fingerprint 0 and
    are linked like any other.  Returns doc_id, fingerprint (16 lowercase hex
    digits) and component_id, the smallest doc_id of the group.
    """
    prints = saved(fingerprints(docs, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = connected_components(near_links(distinct.where("doc_id is not null"), radius))
    component = distinct.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
    )
    return prints.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
