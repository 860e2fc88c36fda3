"""Remove passages that documents repeat.

Every run of 20 words is hashed, and a run that also starts earlier in the
corpus marks its words for removal.  Shuffling one row per run would move
several times the input, so runs travel in groups: neighbouring runs share the
least hash of the shorter word groups inside them, equal runs have an equal
least hash, and so all copies of a run meet under that one key.  Copies within
a slice of documents are settled before the shuffle, which keeps a passage in
every document from filling one task.  A phrase that is common in ever different
surroundings would fill one too: runs with such a key travel under their own hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.arrowtext import powers, slices, split_words, splitmix
from sextant.llm.tables import column, map_arrow, saved, signed
from sextant.sources.tables import read_table

WINDOW = 20
#: Words of the groups whose least hash is a run's key.
ANCHOR = 8
#: Runs in one row, at most: a bit each in a signed 64-bit integer.
PER_ROW = 32
#: Bytes of a run's own hash, besides the 8 of its key.
HASH_BYTES = 6
#: Documents looked at to find common keys, and what makes a key common: this share
#: of the runs sent (so there are 2,000 at most) and this many of them.
SAMPLED, COMMON_SHARE, COMMON_RUNS = 0.05, 1 / 2000, 10_000

_WORD_BASE = np.uint64(0x9FB21C651E98DF25)


def rolling(hashes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Rabin-Karp hash of every ``size`` neighbours, modulo 2**64."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i, power in enumerate(powers(_WORD_BASE + np.uint64(2 * seed), size)):
        total += hashes[i : i + n] * power
    return splitmix(total)


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _places(ids: pa.Array, owner: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Numbers in the order of doc_id and start, equal where both are.  Rows without
    a doc_id come last, as one document."""
    ids = pc.fill_null(ids, np.iinfo(np.int64).max).to_numpy()
    return np.unique(ids, return_inverse=True)[1][owner] * (1 << 33) + start


def _later(run: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which of the runs also stand at a smaller place."""
    order = np.lexsort((place, run)) if (place[1:] < place[:-1]).any() else np.argsort(run, kind="stable")
    first = np.concatenate([[True], run[order[1:]] != run[order[:-1]]])
    later = np.empty(len(run), dtype=bool)
    later[order] = place[order] > place[order[first]][np.cumsum(first) - 1]
    return later


def common_keys(docs: DataFrame, window: int = WINDOW) -> np.ndarray:
    """The keys that a large share of all runs have, estimated from a sample of the
    documents.  They only decide which task compares a run, not the result."""
    runs = F.length("hashes") / HASH_BYTES
    keys = _window_rows(docs.sample(SAMPLED, seed=1), window).groupBy("key").agg(F.sum(runs).alias("n"))
    keys = saved(keys.where("n > 0"), "run-keys")
    least = max(COMMON_RUNS, COMMON_SHARE * (keys.agg(F.sum("n")).first()[0] or 0))
    return np.array([r["key"] for r in keys.where(F.col("n") > least).collect()], dtype=np.int64).view(np.uint64)


def _window_rows(docs: DataFrame, window: int, common: np.ndarray | None = None) -> DataFrame:
    """Rows of neighbouring runs with one key: doc_id and mark of the text, the
    first run's start, how many, their hashes, and ``repeated``, a bit for each
    run that is known to start earlier.  Rows without hashes are settled.  Runs with
    a ``common`` key have their own hash for a key."""
    anchor = min(ANCHOR, window)

    def work(batches):
        for batch in slices(batches, "text"):
            batch = batch.take(pc.sort_indices(column(batch, "doc_id")))
            words = split_words(column(batch, "text"))
            hashes = words.hashes()
            if len(hashes) < window:
                continue
            own, key = rolling(hashes, window, 1), _least(rolling(hashes, anchor, 2), window - anchor + 1)
            text = words.texts()
            inside = np.flatnonzero(text[: len(own)] == text[window - 1 :])
            own, key, text = own[inside], key[inside], text[inside]
            if not len(own):
                continue
            if common is not None and len(common):
                key = np.where(np.isin(key, common), own, key)
            start = inside - words.first[text]
            again = _later(own, _places(column(batch, "doc_id"), text, start))
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (text[1:] != text[:-1])])
            since = np.arange(len(own)) - np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))
            row = np.flatnonzero(new | (since % PER_ROW == 0))
            count = np.diff(row, append=len(own))
            bit = np.arange(len(own)) - np.repeat(row, count)
            repeated = np.add.reduceat(again.astype(np.int64) << bit, row)
            settled = repeated == (np.int64(1) << count) - 1
            sent = ~np.repeat(settled, count)
            data = np.ascontiguousarray(own[sent].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
            offsets = np.concatenate([[0], np.cumsum(np.where(settled, 0, count) * HASH_BYTES)]).astype(np.int32)
            texts = pa.array(text[row])
            # settled rows need no company; they are spread evenly
            spread = splitmix(own[row] + start[row].astype(np.uint64) + text[row].astype(np.uint64) * np.uint64(7919))
            yield {
                "key": signed(np.where(settled, spread, key[row])),
                "hashes": pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
                "start": start[row],
                "doc_id": column(batch, "doc_id").take(texts),
                "mark": column(batch, "mark").take(texts),
                "repeated": repeated,
            }

    marked = docs.select("doc_id", "text", F.hash("text").cast("long").alias("mark"))
    return map_arrow(marked, work, "key long, hashes binary, start long, doc_id long, mark long, repeated long")


def _settle(rows: DataFrame) -> DataFrame:
    """Compare the runs of each key, in order of document and start, and
    return doc_id, mark, start and the final ``repeated`` bits of rows with any."""

    def work(batches):
        # the key at the end of the batch before, and its runs with the least doc_id and start of each
        last, seen = None, np.empty((3, 0), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            key, repeated = column(batch, "key").to_numpy(), column(batch, "repeated").to_numpy().copy()
            company = np.concatenate([[key[0] == last], key[1:] == key[:-1]])
            company[:-1] |= company[1:]
            company[-1] = True  # the next batch may go on with it
            size = pc.binary_length(column(batch, "hashes")).to_numpy() // HASH_BYTES
            pick = np.flatnonzero(company & (size > 0))
            tail = np.empty((3, 0), dtype=np.int64)
            if len(pick):
                blobs = column(batch, "hashes").take(pa.array(pick))
                raw = np.frombuffer(b"".join(blobs.to_pylist()), dtype=np.uint8).reshape(-1, HASH_BYTES)
                wide = np.zeros((len(raw), 8), dtype=np.uint8)
                wide[:, :HASH_BYTES] = raw
                run, owner = wide.view("<i8").ravel(), np.repeat(pick, size[pick])
                bit = np.arange(len(run)) - np.repeat(np.cumsum(size[pick]) - size[pick], size[pick])
                group = np.cumsum(np.concatenate([[1], key[1:] != key[:-1]]))[owner]
                start = column(batch, "start").to_numpy()[owner] + bit
                doc = pc.fill_null(column(batch, "doc_id"), np.iinfo(np.int64).max).to_numpy()[owner]
                # runs take 48 bits: equal ones of different keys are told apart by the key
                again = _later(splitmix(run.astype(np.uint64)) + splitmix(group.astype(np.uint64)), _places(column(batch, "doc_id"), owner, start))
                if key[0] == last and seen.shape[1]:
                    at = np.minimum(np.searchsorted(seen[0], run), seen.shape[1] - 1)
                    earlier = (seen[1, at] < doc) | ((seen[1, at] == doc) & (seen[2, at] < start))
                    again |= (group == 1) & (seen[0, at] == run) & earlier
                np.bitwise_or.at(repeated, owner, again.astype(np.int64) << bit)
                ours = key[owner] == key[-1]
                tail = np.stack([run[ours], doc[ours], start[ours]])
            if key[-1] == last:
                tail = np.concatenate([seen, tail], axis=1)
            tail = tail[:, np.lexsort(tail[::-1])]
            seen = tail[:, np.diff(tail[0], prepend=-1) != 0]
            last = key[-1]
            found = pa.array(repeated != 0)
            yield {c: column(batch, c).filter(found) for c in ("doc_id", "mark", "start")} | {"repeated": pa.array(repeated).filter(found)}

    ordered = rows.repartition("key").sortWithinPartitions("key", "doc_id", "start")
    return map_arrow(ordered, work, "doc_id long, mark long, start long, repeated long")


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The words to remove from each document: doc_id, ``mark`` (a 32-bit hash of the
    text) and ``spans``, maximal intervals (start, end) of words, end excluded.

    A word goes when a run of ``window`` words around it also starts earlier,
    in a document with a smaller doc_id or sooner in the same one.  Rows that
    repeat a doc_id are one document in this, so equal ones lose nothing to each
    other, and so are all rows without a doc_id, which come last.  Documents
    without such words have no row.
    """

    def work(batches):
        for batch in batches:
            spans = []
            for runs in column(batch, "runs").to_pylist():  # equal rows bring the same runs
                at = np.array([(r["start"], r["repeated"]) for r in runs], dtype=np.int64)
                bits = at[:, 1:] >> np.arange(PER_ROW) & 1
                start = np.unique((at[:, :1] + np.arange(PER_ROW))[bits == 1])
                gap = np.flatnonzero(np.diff(start) > window)
                first, end = start[np.concatenate([[0], gap + 1])], start[np.concatenate([gap, [len(start) - 1]])] + window
                spans.append([{"start": a, "end": b} for a, b in zip(first.tolist(), end.tolist(), strict=True)])
            yield {"doc_id": column(batch, "doc_id"), "mark": column(batch, "mark"), "spans": spans}

    found = _settle(_window_rows(docs, window, common_keys(docs, window))).groupBy("doc_id", "mark")
    return map_arrow(
        found.agg(F.collect_list(F.struct("start", "repeated")).alias("runs")),
        work,
        "doc_id long, mark long, spans array<struct<start:bigint,end:bigint>>",
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the passages that ``repeated_spans`` finds.

    Returns doc_id, text (the words left, joined by one space), n_words and
    n_removed.  Null texts have no words and become empty.
    """
    spans = saved(repeated_spans(docs, window), "repeated-spans")

    def work(batches):
        for batch in batches:
            texts, total, removed = [], [], []
            for text, cut in zip(column(batch, "text").to_pylist(), column(batch, "spans").to_pylist(), strict=True):
                words = text.encode("utf-8").split() if text else []
                total.append(len(words))
                for span in reversed(cut or []):
                    del words[span["start"] : span["end"]]
                removed.append(total[-1] - len(words))
                texts.append(b" ".join(words).decode("utf-8"))
            yield {"doc_id": column(batch, "doc_id"), "text": texts, "n_words": total, "n_removed": removed}

    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.mark") == F.col("s.mark"))
    marked = docs.select("doc_id", "text", F.hash("text").cast("long").alias("mark"))
    rows = marked.alias("d").join(spans.alias("s"), same, "left").select("d.doc_id", "text", "spans")
    return map_arrow(rows, work, "doc_id long, text string, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
