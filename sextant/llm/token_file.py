"""Compressed token-id files.

A row of the file is a segment: some whole documents, in order of doc_id, with
their ids in one payload.  The ids are cut into blocks, each coded on its own
from a fresh state and with its own checksum, so any block can be read alone.
A range coder codes one id at a time under a mixture of three predictions: the
segment's id frequencies, and the id that last followed the same one and the
same two ids in the block.  The weights follow how often each has been right.
All blocks of a segment advance together as NumPy arrays.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.llm.encoding import ByteLevelEncoder, tokenizer_path
from sextant.llm.tables import column, map_arrow, saved
from sextant.sources.tables import read_table

BLOCK = 1024
#: A segment is closed once it has so many ids.
SEGMENT = 4096 * BLOCK
END_ID = b"\0\0\0\0"

CONTEXTS = 1024
#: Bits of the frequency total and of the weights.
TOTAL, WEIGHT = 21, 8
_HEADER = struct.Struct("<QQQ")
_U32, _32 = np.uint64(0xFFFFFFFF), np.uint64(32)


class _Mixture:
    """The predictions for the next id of every block, as cumulative shares
    of 2**(TOTAL + WEIGHT).  Ids are numbered by their place among those used.
    All shares fit 32 bits, which halves the time."""

    def __init__(self, blocks: int, frequency: np.ndarray):
        self.frequency = np.append(frequency, 0).astype(np.int32)
        self.below = np.concatenate([[0], np.cumsum(frequency)]).astype(np.int32)
        self.none = np.int32(len(frequency))
        # for the last id and the last two: what followed, and how often that was right
        self.follower = np.full(2 * blocks * CONTEXTS, self.none, dtype=np.int32)
        self.right = np.full((2, blocks), 1 << 14, dtype=np.int32)
        self.base = (np.arange(2 * blocks) * CONTEXTS).reshape(2, blocks)
        self.last = np.zeros(blocks, dtype=np.int32)
        self.context = np.zeros((2, blocks), dtype=np.int32)

    @cached_property
    def holder(self) -> np.ndarray:
        """The symbol that holds each place of the frequency total."""
        return np.repeat(np.arange(self.none, dtype=np.int32), self.frequency[:-1])

    def predict(self, n: int) -> None:
        """Look up the predictions of the first n blocks."""
        self.at = self.base[:, :n] + self.context[:, :n]
        self.guess = self.follower[self.at]
        self.known = self.guess != self.none
        weight = (self.right[:, :n] >> 9) * self.known
        self.rest = (1 << WEIGHT) - weight[0] - weight[1]
        self.mass = weight << TOTAL

    def share(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The share below each symbol and its own."""
        self.hit = self.guess == symbol
        lower = self.mass * (self.guess < symbol)
        own = self.mass * self.hit
        return self.rest * self.below[symbol] + lower[0] + lower[1], self.rest * self.frequency[symbol] + own[0] + own[1]

    def find(self, value: np.ndarray) -> np.ndarray:
        """The symbol whose share holds each value."""
        start = self.rest * self.below[self.guess]
        lower = self.mass[::-1] * (self.guess[::-1] < self.guess)
        start += lower
        end = start + self.rest * self.frequency[self.guess] + self.mass + self.mass[::-1] * (self.guess[0] == self.guess[1])
        passed = self.mass * (value >= end)
        symbol = self.holder.take((value - passed[0] - passed[1]) // self.rest, mode="clip")
        within = self.known & (value >= start) & (value < end)
        return np.where(within[0], self.guess[0], np.where(within[1], self.guess[1], symbol))

    def learn(self, symbol: np.ndarray) -> None:
        """Take in the symbol that ``share`` was last asked for."""
        n = len(symbol)
        right = self.right[:, :n]
        right += self.known * ((self.hit * np.int32(65535) - right) >> 5)
        self.follower[self.at] = symbol
        mixed = symbol * np.int32(0x1E3779B1)
        self.context[0, :n] = mixed >> 9 & CONTEXTS - 1
        self.context[1, :n] = (mixed + self.last[:n] * np.int32(0x05EBCA77)) >> 11 & CONTEXTS - 1
        self.last[:n] = symbol


def _narrow(low: np.ndarray, width: np.ndarray, below: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Narrow each block's interval to a symbol's share; returns the blocks
    whose next 32 bits are settled, and those bits."""
    unit = width >> np.uint64(TOTAL + WEIGHT)
    low += unit * below.astype(np.uint64)
    np.multiply(unit, own.astype(np.uint64), out=width)
    full = np.flatnonzero(width <= _U32)
    start, size = low[full], width[full]
    crossing = (start ^ (start + size - np.uint64(1))) >> _32 != 0
    size = np.where(crossing, (~start + np.uint64(1)) & _U32, size)
    low[full], width[full] = start << _32, size << _32
    return full, start >> _32


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a total of 2**TOTAL, none below 1."""
    if len(counts) > 1 << (TOTAL - 1):
        raise ValueError("too many different ids in one segment")
    scaled = np.maximum(1, counts * ((1 << TOTAL) - len(counts)) // counts.sum())
    scaled[np.argmax(counts)] += (1 << TOTAL) - scaled.sum()
    return scaled


def _numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids in order, the place of each id among them, and their
    counts; ids of ordinary vocabularies are counted without sorting."""
    if int(ids.max()) >= 1 << 22:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    place = np.zeros(len(counts), dtype=np.int32)
    place[used] = np.arange(len(used))
    return used, place[ids], counts[used]


def compress(ids: np.ndarray) -> bytes:
    """Code ids (unsigned 32-bit) into a payload."""
    if not len(ids):
        return _HEADER.pack(0, 0, 0)
    used, symbols, counts = _numbered(ids)
    frequency = _frequencies(counts)
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, dtype=np.int32)
    padded[: len(ids)] = symbols
    steps = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    tail = len(ids) - (blocks - 1) * BLOCK
    low, width = np.zeros(blocks, dtype=np.uint64), np.full(blocks, 2**64 - 1, dtype=np.uint64)
    out, length = np.zeros((blocks, BLOCK + 2), dtype="<u4"), np.zeros(blocks, dtype=np.int64)
    model = _Mixture(blocks, frequency)
    for t in range(min(BLOCK, len(ids))):
        n = blocks if t < tail else blocks - 1
        symbol = steps[t, :n]
        model.predict(n)
        full, bits = _narrow(low[:n], width[:n], *model.share(symbol))
        out[full, length[full]] = bits
        length[full] += 1
        model.learn(symbol)
    every = np.arange(blocks)
    out[every, length], out[every, length + 1] = low >> _32, low & _U32
    length += 2
    coded = [row[:n].tobytes() for row, n in zip(out, length.tolist(), strict=True)]
    sums = np.array([zlib.crc32(c) for c in coded], dtype="<u4")
    table = zlib.compress(np.diff(used.astype("<i8"), prepend=0).astype("<u4").tobytes() + frequency.astype("<u4").tobytes())
    return b"".join([_HEADER.pack(len(ids), len(used), len(table)), table, length.astype("<u4").tobytes(), sums.tobytes(), *coded])


def decompress(payload: bytes) -> np.ndarray:
    """The ids of a payload; a damaged block raises ValueError."""
    total, n_used, size = _HEADER.unpack_from(payload)
    if not total:
        return np.empty(0, dtype="<u4")
    at = _HEADER.size
    table = np.frombuffer(zlib.decompress(payload[at : at + size]), dtype="<u4")
    used, frequency = np.cumsum(table[:n_used].astype(np.int64)), table[n_used:]
    at += size
    blocks = -(-total // BLOCK)
    length, sums = np.frombuffer(payload, dtype="<u4", count=2 * blocks, offset=at).reshape(2, blocks).astype(np.int64)
    at += 8 * blocks
    coded = np.zeros((blocks, int(length.max()) + 1), dtype=np.uint64)
    for i, n in enumerate(length.tolist()):
        part = payload[at : at + 4 * n]
        if len(part) != 4 * n or zlib.crc32(part) != sums[i]:
            raise ValueError(f"block {i} is damaged")
        coded[i, :n] = np.frombuffer(part, dtype="<u4")
        at += 4 * n
    code, read = coded[:, 0] << _32 | coded[:, 1], np.full(blocks, 2, dtype=np.int64)
    low, width = np.zeros(blocks, dtype=np.uint64), np.full(blocks, 2**64 - 1, dtype=np.uint64)
    tail = total - (blocks - 1) * BLOCK
    steps = np.zeros((BLOCK, blocks), dtype=np.int32)
    model = _Mixture(blocks, frequency)
    for t in range(min(BLOCK, total)):
        n = blocks if t < tail else blocks - 1
        model.predict(n)
        unit = width[:n] >> np.uint64(TOTAL + WEIGHT)
        steps[t, :n] = symbol = model.find(((code[:n] - low[:n]) // unit).astype(np.int32))
        full, _ = _narrow(low[:n], width[:n], *model.share(symbol))
        code[full] = code[full] << _32 | coded[full, read[full]]
        read[full] += 1
        model.learn(symbol)
    return used[steps.T.ravel()[:total]].astype("<u4")


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of a token file: part and segment give their order, doc_ids and
    lengths the documents, payload the ids.  Every document ends with id 0; a
    null or empty text is that id alone."""

    def work(batches):
        encoder = ByteLevelEncoder.open(tokenizer)
        part, segment = TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def close():
            return {
                "part": [part],
                "segment": [segment],
                "doc_ids": [doc_ids],
                "lengths": [[len(x) // 4 for x in ids]],
                "payload": [compress(np.frombuffer(b"".join(ids), dtype="<u4"))],
            }

        for batch in batches:
            for doc, text in zip(column(batch, "doc_id").to_pylist(), column(batch, "text").to_pylist(), strict=True):
                doc_ids.append(doc)
                ids.append(encoder.ids(text) + END_ID)
                size += len(ids[-1]) // 4
                if size >= SEGMENT:
                    yield close()
                    doc_ids, ids, size, segment = [], [], 0, segment + 1
        if ids:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return map_arrow(ordered, work, "part int, segment int, doc_ids array<bigint>, lengths array<bigint>, payload binary")


def read_documents(file: DataFrame) -> DataFrame:
    """Decode a token file: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 of each document."""

    def work(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = decompress(column(row, "payload")[0].as_py()).tobytes()
                length = np.array(column(row, "lengths")[0].as_py(), dtype=np.int64)
                end = np.cumsum(length)
                yield {
                    "part": np.repeat(column(row, "part")[0].as_py(), len(length)),
                    "segment": np.repeat(column(row, "segment")[0].as_py(), len(length)),
                    "doc_id": column(row, "doc_ids").flatten(),
                    "within": end - length,
                    "n_tokens": length,
                    "ids_crc32": [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(end - length, end, strict=True)],
                }

    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    segments = file.select("part", "segment", size.alias("size"))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = segments.groupBy("part").agg(F.sum("size").alias("size"))  # one row per written part
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = segments.withColumn("segment_start", before(Window.partitionBy("part").orderBy("segment"))).join(parts, "part")
    decoded = map_arrow(file, work, "part int, segment int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return decoded.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("part_start") + F.col("segment_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token file and list the documents read back."""
    docs = read_table(spark, data_dir, "documents")
    return read_documents(saved(encode_documents(docs, tokenizer_path("byte_bpe_50k.json")), "token-file"))
