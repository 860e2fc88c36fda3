"""SHA-256 of texts that are too long for one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from sextant.llm.tables import column, map_arrow, with_fields


def ordered_digests(pieces: DataFrame, keys: Sequence[str], order: Sequence[str], text: str, between: str) -> DataFrame:
    """For every key the lowercase hex SHA-256 of its pieces of text in
    ``order``, with ``between`` set between them.

    The pieces of a key pass through one task in sorted batches, so only the
    state of the hash is kept in memory.  A null text counts as empty.
    """
    keys = list(keys)
    dealt = pieces.select(*keys, *order, text).repartition(*keys).sortWithinPartitions(*keys, *order)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        now, state = None, None
        for batch in batches:
            done = []
            for key, piece in zip(zip(*[column(batch, k).to_pylist() for k in keys]), column(batch, text).to_pylist()):
                if state is None or key != now:
                    if state is not None:
                        done.append((*now, state.hexdigest()))
                    now, state = key, hashlib.sha256()
                else:
                    state.update(between.encode())
                state.update((piece or "").encode())
            if done:
                yield dict(zip([*keys, "sha256"], map(list, zip(*done))))
        if state is not None:
            yield dict(zip([*keys, "sha256"], [[x] for x in (*now, state.hexdigest())]))

    return map_arrow(dealt, work, with_fields(dealt, keys, "sha256 string"))
