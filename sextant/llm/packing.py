"""Best-fit packing of tokenised documents into training sequences.

Only the number of pieces of each length decides how to pack, and there are at
most ``capacity`` lengths.  A recipe is worked out from these counts: a piece
is first completed by one, two or three other lengths that fill its gap
exactly, and what is left is packed by best fit.  Spark then numbers the
pieces of each length and looks up each one's place in the recipe.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.llm.encoding import WordEncoder, tokenizer_path
from sextant.llm.tables import column, map_arrow, saved, with_fields
from sextant.sources.tables import read_table

CAPACITY = 2048
END_ID = b"\0\0\0\0"
#: Pieces of one length are numbered in so many groups, so that no task has to
#: sort all pieces of a common length.
NUMBERING_GROUPS = 256


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids, end id included, into pieces of at most
    ``capacity``.  A null or empty text is one piece with only the end id."""

    def work(batches):
        encoder = WordEncoder.open(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(column(batch, "doc_id").to_pylist(), column(batch, "text").to_pylist(), strict=True):
                ids = encoder.ids(text) + END_ID
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                yield dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), map(list, zip(*rows, strict=True)), strict=True))

    return map_arrow(docs.select("doc_id", "text"), work, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packing_recipe(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many sequences of that kind.

    ``counts`` gives the number of pieces of each length; every piece is used
    exactly once."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    recipe = []

    def take(lengths: tuple[int, ...]) -> int:
        times = min(int(left[x]) // n for x, n in Counter(lengths).items())
        if times:
            for x in lengths:
                left[x] -= times
            recipe.append((lengths, times))
        return times

    def pairs(total: int) -> tuple[np.ndarray, np.ndarray]:
        """Lengths x <= y with x + y = total that are both available."""
        x = np.arange(1, total // 2 + 1)
        x = x[(left[x] > 0) & (left[total - x] > 0)]
        return x, total - x

    for first in range(capacity, 0, -1):
        gap = capacity - first
        if left[first] and not gap:
            take((first,))
        if left[first] and gap and left[gap]:
            take((first, gap))
        if left[first]:
            for x, y in zip(*map(np.ndarray.tolist, pairs(gap)), strict=True):
                take((first, y, x))
                if not left[first]:
                    break
        for x in range(gap // 3, 0, -1):
            if not left[first]:
                break
            if left[x]:
                for y, z in zip(*map(np.ndarray.tolist, pairs(gap - x)), strict=True):
                    take((first, z, y, x))
                    if not left[first]:
                        break
        while left[first]:  # best fit: the longest piece that still fits, again and again
            lengths, room = [first], gap
            spare = left.copy()
            spare[first] -= 1
            while room and len(fits := np.flatnonzero(spare[1 : room + 1])):
                best = int(fits[-1]) + 1
                lengths.append(best)
                spare[best] -= 1
                room -= best
            take(tuple(lengths))
    return recipe


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to
    ``capacity``; (doc_id, piece) names a piece.  Sequences have no gaps."""
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    recipe = packing_recipe(counts, capacity)

    # where the pieces of each length go: ranks from `rank` on belong to sequences from `sequence` on
    used: Counter = Counter()
    slots, sequence = [], 0
    for lengths, times in recipe:
        offset = 0
        for length in lengths:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    slots.sort()
    table = np.array(slots, dtype=np.int64).reshape(-1, 4)
    first_slot = np.searchsorted(table[:, 0], np.arange(capacity + 2))

    def place(batches):
        for batch in batches:
            length = column(batch, "length").to_numpy()
            rank = column(batch, "rank").to_numpy()
            at = np.empty(len(length), dtype=np.int64)
            for x in np.unique(length):
                mine, (a, b) = length == x, first_slot[x : x + 2]
                at[mine] = a + np.searchsorted(table[a:b, 1], rank[mine], side="right") - 1
            yield {name: column(batch, name) for name in batch.schema.names if name != "rank"} | {
                "sequence_id": table[at, 2] + rank - table[at, 1],
                "offset": table[at, 3],
            }

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_GROUPS)).alias("part")
    numbered = pieces.select("*", group).withColumn(
        "in_part", F.row_number().over(Window.partitionBy("length", "part").orderBy(*pieces.columns))
    )
    before = (
        pieces.select("length", group)
        .groupBy("length", "part")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
        .drop("n")
    )
    ranked = numbered.join(before, ["length", "part"]).select(
        *pieces.columns, (F.col("before") + F.col("in_part") - 1).alias("rank")
    )
    return map_arrow(ranked, place, with_fields(pieces, pieces.columns, "sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents and pack them into as few sequences as possible."""
    return pack(saved(token_pieces(docs, tokenizer, capacity), "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus packed into 2048-token sequences: one row
    per piece with its sequence and offset."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
