"""Score documents with a class-based bigram model.

The probability of a word is that of its class after the class before it,
times that of the word within its class.  Exchange clustering of the most
frequent words and of groups of word endings gives every word a class to start
from.  Then every word of the training corpus, however rare, moves to the class
that suits its own neighbours best.  Words never seen keep the class of their
ending.  Counts and classes of frequent words go to every task, those of the
rest are joined.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.arrowtext import slices, text_bytes
from sextant.llm.tables import column, kth_largest, map_arrow, saved
from sextant.llm.word_classes import exchange_classes
from sextant.sources.tables import read_table

CLASSES = 64
#: Frequent words and groups of word endings that the first classes are made of.
OWN_UNIT, ENDINGS = 511, 512
UNITS = OWN_UNIT + ENDINGS + 1
END_UNIT = UNITS - 1
#: Words whose counts and classes are sent to every task, at most; about 25 MB.
SENT_WORDS = 200_000
#: Different words that a task counts before it passes them on.
HELD_WORDS = 500_000
#: Running words whose neighbours a task holds before it passes them on.
HELD_TOKENS = 2_000_000
SMOOTHING = 0.5


def _units(words: pa.Array, own: dict[bytes, int]) -> np.ndarray:
    """The unit of each word: its own, or that of its last three bytes."""
    endings = pc.binary_slice(words.cast(pa.binary()), -3).dictionary_encode()
    shared = np.array([OWN_UNIT + zlib.crc32(e) % ENDINGS for e in endings.dictionary.to_pylist()], dtype=np.int64)
    at = _places(words, pa.array([w.decode("utf-8") for w in own], type=pa.string()))
    return np.where(at < 0, shared[endings.indices.to_numpy()], np.array([*own.values()], dtype=np.int64)[at])


def _places(words: pa.Array, among: pa.Array) -> np.ndarray:
    """Where each word stands in ``among``; -1 if it doesn't."""
    return pc.fill_null(pc.index_in(words, value_set=among), -1).to_numpy()


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased words (A-Z) of all texts, one end, the empty word, after
    those of each; and the number of tokens per text."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # splitting leaves an empty word behind a last space, and of an empty text
    words = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, pc.if_else(pc.equal(texts, ""), "", " "), ""))
    return words.flatten(), pc.list_value_length(words).to_numpy().astype(np.int64)


def _numbered(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The place of each word among the different ones, and these."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n over all documents; the end of a text is the word ''."""

    def summed(held: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(held).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])

    def columns(counts: pa.Table) -> dict:
        return {name: counts[name].combine_chunks() for name in ("word", "n")}

    def work(batches):
        held = []
        for part in slices(batches, "text"):
            words, n = pc.value_counts(_tokens(column(part, "text"))[0]).flatten()
            held.append(pa.table({"word": words, "n": n}))
            if sum(map(len, held)) > 2 * HELD_WORDS:
                held = [summed(held)]
                if len(held[0]) > HELD_WORDS:
                    yield columns(held.pop())
        if held:
            yield columns(summed(held))

    return map_arrow(docs.select("text"), work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class FirstClasses:
    """The class that a word starts from: its own, or that of its ending."""

    own: dict[bytes, int]  # units of the words that have one
    of: np.ndarray  # class of each unit

    def __call__(self, words: pa.Array) -> np.ndarray:
        return self.of[_units(words, self.own)]


@dataclass
class ClassModel:
    words: DataFrame  # word, n, class
    tokens: int
    types: int
    first: FirstClasses
    sent: pa.Array  # frequent words, in the order of the two arrays below
    sent_n: np.ndarray
    sent_class: np.ndarray
    step: np.ndarray  # log10 of class after class less the class's size


def _links(follows: np.ndarray, types: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 of class after class, and the same less the size of the second."""
    after = follows + SMOOTHING
    link = np.log10(after / after.sum(axis=1, keepdims=True))
    return link, link - np.log10(follows.sum(axis=0) + SMOOTHING * (types + 1))


def _counted(pairs: DataFrame, n: int) -> np.ndarray:
    """The sums of (pair, n) as an n x n table."""
    table = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(n * n)
    out[table["pair"].to_numpy(dtype=np.int64)] = table["n"]
    return out.reshape(n, n)


def _neighbours(docs: DataFrame, first: FirstClasses) -> DataFrame:
    """Per word and task: the first classes before it, and those after it
    (CLASSES and up), with how often each stood there."""
    shared = docs.sparkSession.sparkContext.broadcast(first)

    def found(held: list[pa.Array]) -> dict:
        word, words = _numbered(pa.concat_arrays(held))
        kind = shared.value(words)[word]
        # every text ends with the end, which therefore also stands before the next
        keys = np.concatenate([word * 2 * CLASSES + np.roll(kind, 1), (np.roll(word, 1) * 2 + 1) * CLASSES + kind])
        pairs, times = np.unique(keys, return_counts=True)
        at = pa.array(np.searchsorted(pairs, np.arange(len(words) + 1) * 2 * CLASSES), type=pa.int32())
        lists = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (pairs % (2 * CLASSES), times)]
        return {"word": words, "beside": lists[0], "times": lists[1]}

    def work(batches):
        held = []
        for part in slices(batches, "text"):
            held.append(_tokens(column(part, "text"))[0])
            if sum(map(len, held)) > HELD_TOKENS:
                yield found(held)
                held = []
        if held:
            yield found(held)

    return map_arrow(docs.select("text"), work, "word string, beside array<smallint>, times array<int>")


def _own_classes(neighbours: DataFrame, first: FirstClasses, link: np.ndarray, step: np.ndarray) -> DataFrame:
    """word, n and class of every word: the class that makes the word and what
    stands after it most likely.  Leaving the first class must gain more than it
    costs to name another one, or words seen once or twice would follow chance."""
    shared = neighbours.sparkSession.sparkContext.broadcast((first, np.concatenate([step, link.T])))

    def best(words: pa.Array, times: np.ndarray) -> dict:
        first, gains = shared.value
        start = first(words)
        gain = times @ gains
        gain[np.arange(len(words)), start] += np.log10(CLASSES)
        # rounded, so that equal gains don't depend on the order of additions
        new = np.argmax(np.round(gain, 6), axis=1)
        is_end = pc.equal(words, "").to_numpy(zero_copy_only=False)
        return {"word": words, "n": times[:, :CLASSES].sum(axis=1).astype(np.int64), "class": np.where(is_end, start, new)}

    def work(batches):
        last, held = pa.array([], type=pa.string()), np.zeros(2 * CLASSES)  # a word's rows may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            words = pa.concat_arrays([last, column(batch, "word")])
            new = np.append(not len(last), pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False))
            run = np.cumsum(new)[len(last) :]
            beside, times = column(batch, "beside"), column(batch, "times").flatten().to_numpy()
            at = np.repeat(run, pc.list_value_length(beside).to_numpy()) * 2 * CLASSES + beside.flatten().to_numpy()
            sums = np.bincount(at, weights=times, minlength=(run[-1] + 1) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            sums[0] += held
            sums = sums[1 - len(last) :]
            names = pa.concat_arrays([last, words.filter(pa.array(new))])
            yield best(names[:-1], sums[:-1])
            last, held = names[-1:], sums[-1]
        if len(last):
            yield best(last, held[None])

    return map_arrow(neighbours.repartition("word").sortWithinPartitions("word"), work, "word string, n long, class int")


def _packed(values: np.ndarray, start: np.ndarray) -> pa.Array:
    """The bytes of ``values`` cut into binary values; ``start`` has one entry more."""
    at = (start * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(start) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])


def _classified(docs: DataFrame, model: ClassModel) -> DataFrame:
    """One row for each of ``docs``: doc_id, n_tokens, n_known, words (the sum of
    log10 of the known words' smoothed counts), classes (one byte per token) and
    moved, which says where the classes of joined words belong."""
    shared = docs.sparkSession.sparkContext.broadcast((model.first, model.sent, model.sent_n, model.sent_class))

    def work(batches):
        first, sent, sent_n, sent_class = shared.value
        # the last entries are for words at place -1
        log_n, sent_class = np.append(np.log10(sent_n + SMOOTHING), 0), np.append(sent_class, 0)
        for part in slices(batches, "text"):
            tokens, length = _tokens(column(part, "text"))
            word, words = _numbered(tokens)
            at = _places(words, sent)
            start = np.append(0, np.cumsum(length))
            classes = np.where(at < 0, first(words), sent_class[at]).astype(np.uint8)[word]
            yield {
                "row": column(part, "row"),
                "doc_id": column(part, "doc_id"),
                "n_tokens": length,
                "n_known": np.add.reduceat((at >= 0).astype(np.int64)[word], start[:-1]),
                "words": np.add.reduceat(log_n[at][word], start[:-1]),
                "classes": _packed(classes, start),
                # a word that can't exist
                "word": pc.binary_join_element_wise(" ", column(part, "row").cast(pa.string()), ""),
                "places": pa.nulls(len(length), pa.binary()),
            }
            rare = np.flatnonzero((at < 0)[word])
            text = np.repeat(np.arange(len(length)), length)[rare]
            key = text * len(words) + word[rare]
            order = np.argsort(key, kind="stable")
            new = np.flatnonzero(np.diff(key[order], prepend=-1))
            entry = order[new]
            none = {name: pa.nulls(len(new), kind) for name, kind in (("n_tokens", pa.int64()), ("n_known", pa.int64()), ("words", pa.float64()), ("classes", pa.binary()))}
            yield none | {
                "row": column(part, "row").take(pa.array(text[entry])),
                "doc_id": pa.nulls(len(new), pa.int64()),
                "word": words.take(pa.array(word[rare[entry]])),
                "places": _packed((rare - start[text])[order].astype("<i4"), np.append(new, len(rare))),
            }

    # a row with the sums of each text, and one for each of its rare words
    rows = map_arrow(
        docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")),
        work,
        "row long, doc_id long, n_tokens long, n_known long, words double, classes binary, word string, places binary",
    )
    n, times = F.coalesce("n", F.lit(0)), F.coalesce(F.octet_length("places") / 4, F.lit(0)).cast("long")
    return (
        rows.join(model.words, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_known") + F.sum(F.when(n > 0, times).otherwise(0))).alias("n_known"),
            (F.sum("words") + F.sum(times * F.log10(n + F.lit(SMOOTHING)))).alias("words"),
            F.first("classes", ignorenulls=True).alias("classes"),
            F.collect_list(F.when(F.col("class").isNotNull(), F.struct("class", "places"))).alias("moved"),
        )
    )


def _token_classes(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The class of every token of some rows of :func:`_classified`, and where
    each row starts."""
    coded, start = text_bytes(column(rows, "classes"))
    classes = coded.astype(np.int64)
    moved = column(rows, "moved")
    new, places = moved.flatten().flatten()
    places, at = text_bytes(places)
    times = np.diff(at) // 4
    row_start = np.repeat(start[:-1], pc.list_value_length(moved).to_numpy())
    classes[np.repeat(row_start, times) + places.view("<i4")] = np.repeat(new.to_numpy(), times)
    return classes, start[:-1]


def train(docs: DataFrame) -> ClassModel:
    """Fit the model to all given documents."""
    counts = saved(word_counts(docs), "word-counts")
    types, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = counts.where("word <> ''").orderBy(F.desc("n"), "word").limit(OWN_UNIT).collect()
    own = {r["word"].encode("utf-8"): i for i, r in enumerate(top)} | {b"": END_UNIT}
    shared = docs.sparkSession.sparkContext.broadcast(own)

    def unit_pairs(batches):
        seen = np.zeros(UNITS * UNITS, dtype=np.int64)
        for part in slices(batches, "text"):
            word, words = _numbered(_tokens(column(part, "text"))[0])
            unit = _units(words, shared.value)[word]
            # the last token is an end, which also stands before the first
            seen += np.bincount(np.roll(unit, 1) * UNITS + unit, minlength=UNITS * UNITS)
        found = np.flatnonzero(seen)
        yield {"pair": found, "n": seen[found]}

    def first_types(batches):
        seen = np.zeros(CLASSES, dtype=np.int64)
        for batch in batches:
            seen += np.bincount(first(column(batch, "word")), minlength=CLASSES)
        yield {"class": np.arange(CLASSES), "n": seen}

    def class_pairs(batches):
        seen = np.zeros(CLASSES * CLASSES, dtype=np.int64)
        for part in slices(batches, "classes"):
            classes, _ = _token_classes(part)
            seen += np.bincount(np.roll(classes, 1) * CLASSES + classes, minlength=CLASSES * CLASSES)
        yield {"pair": np.arange(CLASSES * CLASSES), "n": seen}

    def per_class(rows: DataFrame) -> np.ndarray:
        out = np.zeros(CLASSES)
        for r in rows.groupBy("class").agg(F.sum("n").alias("n")).collect():
            out[r["class"]] = r["n"]
        return out

    follows = _counted(map_arrow(docs.select("text"), unit_pairs, "pair int, n long"), UNITS)
    first = FirstClasses(own, exchange_classes(follows, CLASSES))
    member = np.eye(CLASSES)[first.of]
    link, step = _links(member.T @ follows @ member, per_class(map_arrow(counts.select("word"), first_types, "class int, n long")))
    words = saved(_own_classes(_neighbours(docs, first), first, link, step), "word-classes")

    least = kth_largest(words, "n", SENT_WORDS + 1)  # words as rare as this one are joined
    frequent = (words if least is None else words.where(F.col("n") > least)).toArrow()
    sent, n, own_class = (frequent[c].combine_chunks() for c in ("word", "n", "class"))
    model = ClassModel(words, tokens, types, first, sent, n.to_numpy(), own_class.to_numpy(), step)
    follows = _counted(map_arrow(_classified(docs, model).select("classes", "moved"), class_pairs, "pair int, n long"), CLASSES)
    model.step = _links(follows, per_class(words.select("class", F.lit(1).alias("n"))))[1]
    return model


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """The log10 probability of each text under the model (``score``) and
    under smoothed word frequencies alone (``base_score``).

    Returns doc_id, n_tokens (words and one end), n_known (seen in training),
    train_tokens, base_score and score, one row for each of ``docs``, whether its
    doc_id is missing or repeated.  A null text is an empty one.
    """
    step = model.step
    carried = ["doc_id", "n_tokens", "n_known", "words"]

    def work(batches):
        for part in slices(batches, "classes"):
            classes, start = _token_classes(part)
            # every text ends with the end, which also stands before the next
            steps = np.add.reduceat(step[np.roll(classes, 1), classes], start)
            yield {name: column(part, name) for name in carried} | {"steps": steps}

    sums = map_arrow(
        _classified(docs, model).select(*carried, "classes", "moved"), work, "doc_id long, n_tokens long, n_known long, words double, steps double"
    )
    per_token = float(np.log10(model.tokens + SMOOTHING * (model.types + 1)))
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("words") - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("words") + F.col("steps")).alias("score"),
    )


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four fifths of the corpus, chosen by doc_id, and score all."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score(docs, train(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
