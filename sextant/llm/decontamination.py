"""Find benchmark text in training documents.

The benchmark's phrases are searched in an FM-index that a task builds over
each slice of documents.  Words that no phrase holds cannot be part of a match,
so a stretch of them, or one too short for any phrase, is one symbol there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.arrowtext import Words, slices, split_words
from sextant.llm.fm_index import FMIndex
from sextant.llm.tables import column, map_arrow, rows_where, saved, with_fields
from sextant.sources.tables import read_table

PHRASE_WORDS = 13
#: Share of a document's words that makes it contaminated, as one in so many.
ONE_IN = 20
#: Characters of benchmark text searched for in one pass over the documents.  A
#: word takes about 100 bytes in the tables that every task gets.
TEXT_PER_PASS = 20_000_000
#: The column that numbers rows while several passes search them.
ROW = "row_of_passes"

#: digits, letters and all bytes of non-ASCII characters make words
_WORD_BYTES = np.zeros(256, dtype=np.uint8)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


@dataclass
class Phrases:
    """Distinct phrases as numbered words, and the items that have each."""

    vocabulary: np.ndarray  # sorted word hashes; the number of a word is its place + 1
    ids: np.ndarray  # one row per phrase, filled on the left with 0
    lengths: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    names: list[str]


def benchmark_phrases(items: list[tuple[str, str | None]], size: int = PHRASE_WORDS) -> Phrases:
    """All runs of ``size`` words of every item; a shorter item is one phrase.
    Rows with one item_id are one item with the phrases of all."""
    words = split_words(pa.array([t for _, t in items], type=pa.string()), _WORD_BYTES)
    vocabulary, ids = np.unique(words.hashes(fold_case=True), return_inverse=True)
    rows: dict[tuple, set[int]] = {}
    names = {str(name): 0 for name, _ in items}
    names = {name: i for i, name in enumerate(names)}
    item = [names[str(name)] for name, _ in items]
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        own = (ids[a:b] + 1).tolist()
        for k in range(max(1, len(own) - size + 1) if own else 0):
            rows.setdefault(tuple(own[k : k + size]), set()).add(item[i])
    table = np.zeros((len(rows), size), dtype=np.int64)
    for r, phrase in enumerate(rows):
        table[r, size - len(phrase) :] = phrase
    counts = [len(x) for x in rows.values()]
    return Phrases(
        vocabulary,
        table,
        np.array([len(p) for p in rows], dtype=np.int64),
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int64),
        np.array([i for x in rows.values() for i in sorted(x)], dtype=np.int64),
        [*names],
    )


def find_phrases(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence in the texts, as the index of its first word and the
    phrase.  Occurrences don't cross from one text to the next."""
    none = np.empty(0, dtype=np.int64)
    if not len(words) or not len(phrases.ids):
        return none, none
    hashes = words.hashes(fold_case=True)
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    ids = np.where(phrases.vocabulary[at] == hashes, at + 1, 0)
    # stretches of benchmark words within one text, long enough for a phrase
    known = np.concatenate([[False], ids > 0, [False]])
    edge = known[1:] != known[:-1]
    inner = words.first[(words.first > 0) & (words.first < len(words))]
    start = np.union1d(np.flatnonzero(edge & known[1:]), inner[ids[inner] > 0])
    end = np.union1d(np.flatnonzero(edge & known[:-1]), inner[ids[inner - 1] > 0])
    long = end - start >= phrases.lengths.min()
    start, size = start[long], (end - start)[long]
    if not len(start):
        return none, none
    place = np.cumsum(size + 1) - size - 1
    text = np.zeros(int(size.sum()) + len(size), dtype=np.int64)
    origin = np.full(len(text), -1, dtype=np.int64)
    step = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    origin[np.repeat(place, size) + step] = word = np.repeat(start, size) + step
    text[np.repeat(place, size) + step] = ids[word]
    index = FMIndex(text, len(phrases.vocabulary) + 1)
    first, end = index.search(phrases.ids, phrases.lengths)
    found = np.repeat(np.arange(len(first)), end - first)
    row = np.arange(len(found)) - np.repeat(np.cumsum(end - first) - (end - first), end - first) + first[found]
    return origin[index.locate(row)], found


def _search(docs: DataFrame, phrases: Phrases, carry: list[str]) -> DataFrame:
    def work(batches):
        for batch in slices(batches, "text"):
            words = split_words(column(batch, "text"), _WORD_BYTES)
            at, phrase = find_phrases(words, phrases)
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + phrases.lengths[phrase], -1)
            hit = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
            hits = np.concatenate([[0], np.cumsum(hit[1:-1])])
            inner = words.first[(words.first > 0) & (words.first < len(words))]
            opens = np.union1d(np.flatnonzero(hit[1:] & ~hit[:-1]), inner[hit[inner + 1]])
            closes = np.union1d(np.flatnonzero(~hit[1:] & hit[:-1]), inner[hit[inner]])
            spans_at = np.searchsorted(opens, words.first)
            base = np.repeat(words.first[:-1], np.diff(spans_at))
            spans = pa.StructArray.from_arrays([pa.array(opens - base), pa.array(closes - base)], ["start", "end"])

            counts = np.diff(phrases.first_item)[phrase]
            doc = np.repeat(np.searchsorted(words.first, at, side="right") - 1, counts)
            k = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            item = phrases.items[np.repeat(phrases.first_item[phrase], counts) + k]
            pair = np.unique(doc * len(phrases.names) + item) if len(doc) else doc
            items_at = np.searchsorted(pair, np.arange(batch.num_rows + 1) * len(phrases.names))
            names = pa.array([phrases.names[i] for i in pair % max(1, len(phrases.names))], type=pa.string())
            yield {c: column(batch, c) for c in carry} | {
                "n_words": np.diff(words.first),
                "n_hit": np.diff(hits[words.first]),
                "spans": pa.ListArray.from_arrays(pa.array(spans_at, type=pa.int32()), spans),
                "items": pa.ListArray.from_arrays(pa.array(items_at, type=pa.int32()), names),
            }

    return map_arrow(
        docs.select(*dict.fromkeys([*carry, "text"])),
        work,
        with_fields(docs, carry, "n_words long, n_hit long, spans array<struct<start:bigint,end:bigint>>, items array<string>"),
    )


def find_benchmark(docs: DataFrame, benchmark: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Search documents for the phrases of benchmark items (item_id, text).

    A word is lower-cased (A-Z) and made of letters, digits and non-ASCII
    characters.  Null texts have no words.  Returns the ``carry`` columns of
    documents (doc_id), n_words, n_hit (words inside any match), ``spans`` (the
    same words as maximal runs, end excluded) and ``items`` (ids of the items
    found, as strings).  A benchmark above TEXT_PER_PASS characters takes several
    passes over a saved copy with numbered rows; every row stays one.
    """
    carry = carry or ["doc_id"]
    passes, items, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        items.append((row[0], row[1]))
        size += len(row[1] or "") + 10
        if size >= TEXT_PER_PASS:
            passes.append(benchmark_phrases(items))
            items, size = [], 0
    if items or not passes:
        passes.append(benchmark_phrases(items))
    if len(passes) == 1:
        return _search(docs, passes[0], carry)
    # numbers are stored, since a repeated read may deal rows out differently
    numbered = saved(docs.select(*dict.fromkeys([*carry, "text"])).withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    found = _search(numbered, passes[0], [*carry, ROW])
    for phrases in passes[1:]:
        found = found.unionByName(_search(numbered, phrases, [*carry, ROW]))
    return _merged(found, carry)


def _merged(found: DataFrame, carry: list[str]) -> DataFrame:
    """One row per numbered row of several passes, with overlapping spans joined."""

    def work(batches):
        for batch in batches:
            merged = []
            for spans in column(batch, "spans").to_pylist():
                out: list[dict] = []
                for span in sorted(spans, key=lambda s: s["start"]):
                    if out and span["start"] <= out[-1]["end"]:
                        out[-1]["end"] = max(out[-1]["end"], span["end"])
                    else:
                        out.append(span)
                merged.append(out)
            hits = [sum(s["end"] - s["start"] for s in spans) for spans in merged]
            yield {name: column(batch, name) for name in batch.schema.names} | {"spans": merged, "n_hit": hits}

    rows = found.groupBy(ROW).agg(
        *[F.first(c).alias(c) for c in carry],
        F.max("n_words").alias("n_words"),
        F.max("n_hit").alias("n_hit"),
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    ).drop(ROW)
    return map_arrow(rows, work, rows.schema)


def is_contaminated() -> F.Column:
    """Some words are hit, and they are at least a twentieth of the text."""
    return (F.col("n_hit") > 0) & (F.lit(ONE_IN) * F.col("n_hit") >= F.col("n_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    return rows_where(docs, lambda rows, carry: find_benchmark(rows, benchmark, carry).where(~is_contaminated()))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = find_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "spans",
    )
