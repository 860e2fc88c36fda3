"""Texts of an Arrow batch as NumPy arrays of words.

The UTF-8 bytes of a whole slice of rows are scanned at once: no Python object
is made per word.  Word hashes are 64-bit polynomials over randomised byte
values; equal words always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space, bytes 0x20 and 0x09 to 0x0D
WHITE = np.zeros(256, dtype=np.uint8)
WHITE[[0x20, *range(0x09, 0x0E)]] = 1

SLICE_BYTES = 4 << 20


def splitmix(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = splitmix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_FOLDED_VALUES = _BYTE_VALUES[_FOLDED]
_BASE = np.uint64(0xD1342543DE82EF95)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of some texts: byte positions in ``data`` and, per text, the
    index of its first word (``first`` has one entry more than texts)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash per word, with A-Z taken as a-z when ``fold_case``."""
        if not len(self.start):
            return np.empty(0, dtype=np.uint64)
        length = self.end - self.start
        values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
        at = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
        term = values[self.data[at + np.repeat(self.start, length)]]
        term *= powers(_BASE, int(length.max()))[at]
        return splitmix(np.add.reduceat(term, np.cumsum(length) - length))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of texts or binary values and the offset of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, kinds: np.ndarray | None = None) -> Words:
    """Cut texts into words.  ``kinds`` gives every byte value a kind, 0 for
    bytes between words; a word is a longest run of one other kind.  By
    default a word is a longest run without ASCII white space."""
    data, at = text_bytes(texts)
    n = len(data)
    kind = (1 - WHITE if kinds is None else kinds)[data]
    new = np.empty(n + 1, dtype=bool)
    new[0] = new[n] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:n])
    new[at] = True
    edge = np.flatnonzero(new)
    keep = kind[edge[:-1]] != 0 if n else np.empty(0, dtype=bool)
    start, end = edge[:-1][keep], edge[1:][keep]
    return Words(data, start, end, np.searchsorted(start, at))


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``limit`` bytes of text; a longer text is a
    slice of its own."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        total = np.cumsum(size.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = int(total[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(total, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
