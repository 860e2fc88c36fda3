"""Quality selection by importance resampling.

Two generative models of hashed word and word-pair counts are fitted, one to
documents labelled good and one to the whole corpus.  A document's weight is
the ratio of its probabilities under the two.  A sample without replacement in
proportion to the weights is drawn by adding Gumbel noise to their logarithms
and keeping the top k.  Weights are taken per word or pair, as if all texts had
one length; else long texts alone would decide.  By default k is the number of
documents that weigh more than the cut that best parts good labels from bad.

Toxic documents are never drawn.  A few words can make a long text toxic, so it
is judged by its most telling words, not by their mean.  What a word tells comes
from the labelled documents that hold it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.arrowtext import Words, slices, split_words, splitmix
from sextant.llm.tables import column, kth_largest, map_arrow, rows_where, saved, signed, with_fields
from sextant.sources.tables import read_table

BUCKETS = 10_000
#: Labelled documents that the target model is fitted to, at most.
LABELLED = 50_000
#: Weight of the corpus model in the target model, in counted features.
PRIOR = 10_000
#: Log ratios are whole numbers of this fraction, so that sums don't depend on
#: their order.
UNIT = 1 << 24
#: The length, in features, that every text is taken to have.
TYPICAL_LENGTH = 200
#: A good document lost counts as much as so many bad ones kept.
COST_OF_LOSS = 5
#: A text is as toxic as so many of its most telling words together.
TELLING_WORDS = 3
#: A word counts as if so many more documents, toxic at the usual rate, held it.
TOXIC_PRIOR = 10

#: words are letters, digits and non-ASCII characters; other signs form words of their own
_KINDS = np.full(256, 2, dtype=np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] = 0
_KINDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words and word pairs, and the text of each.  A word after
    itself falls into the last bucket, whatever the word."""
    hashes, text = words.hashes(), words.texts()
    single = (hashes % np.uint64(BUCKETS - 1)).astype(np.int64)
    pair = (splitmix(hashes[:-1] * np.uint64(3) + hashes[1:]) % np.uint64(BUCKETS - 1)).astype(np.int64)
    pair[hashes[:-1] == hashes[1:]] = BUCKETS - 1
    inside = text[:-1] == text[1:]
    return np.concatenate([single, pair[inside]]), np.concatenate([text, text[:-1][inside]])


def labelled_sample(labels: DataFrame) -> DataFrame:
    """doc_id, good (of quality 1 and not toxic) and toxic of the labelled
    documents: all, or an even sample of LABELLED.  A null label leaves open
    what depends on it; without a column ``toxic`` no document is toxic."""
    toxic = F.col("toxic") == 1 if "toxic" in labels.columns else F.lit(False)
    rows = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("fine"), F.max(toxic).alias("toxic"))
    known = rows.select("doc_id", F.expr("fine and not toxic").alias("good"), "toxic").where("good is not null or toxic is not null")
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)


@dataclass
class ToxicWords:
    """Hashes of words in rising order, what each tells in UNITs, and the
    toxicity from which on a text is toxic."""

    hashes: np.ndarray
    tells: np.ndarray
    limit: float = np.inf

    def toxicity(self, words: Words) -> np.ndarray:
        """What the TELLING_WORDS most telling different words of each text
        tell together."""
        out = np.zeros(len(words.first) - 1, dtype=np.int64)
        n = len(self.hashes)
        if n and len(words):
            hashes = words.hashes(fold_case=True)
            at = np.minimum(np.searchsorted(self.hashes, hashes), n - 1)
            found = self.hashes[at] == hashes
            text, word = np.divmod(np.unique(words.texts()[found] * n + at[found]), n)
            order = np.lexsort((-self.tells[word], text))
            text, tells = text[order], self.tells[word[order]]
            top = np.arange(len(text)) - np.searchsorted(text, text) < TELLING_WORDS
            np.add.at(out, text[top], tells[top])
        return out


def find_toxic_words(docs: DataFrame, known: DataFrame) -> ToxicWords:
    """Learn from labelled documents which words tell toxic texts.  The limit
    is the one that best parts toxic from clean documents when each is judged
    by the others alone."""
    rows = docs.select("doc_id", "text").join(known.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicWords(np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64))

    def count(batches):
        for batch in slices(batches, "text"):
            words = split_words(column(batch, "text"), _KINDS)
            different, at = np.unique(words.hashes(fold_case=True), return_inverse=True)
            text, word = np.divmod(np.unique(words.texts() * max(len(different), 1) + at), max(len(different), 1))
            toxic = column(batch, "toxic").to_numpy(zero_copy_only=False)[text]
            held = [np.bincount(word[kind], minlength=len(different)) for kind in (toxic, ~toxic)]
            yield {"word": signed(different), "toxic": held[0], "clean": held[1]}

    counts = map_arrow(rows, count, "word long, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # a word of a single toxic document tells nothing about others
    table = counts.where("toxic > 1").toPandas()
    hashes = table["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, toxic, clean = hashes[order], table["toxic"].to_numpy()[order], table["clean"].to_numpy()[order]
    share = sizes[True] / (sizes[True] + sizes[False])

    def tells(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        ratio = (toxic + TOXIC_PRIOR * share) / sizes[True] / ((clean + TOXIC_PRIOR * (1 - share)) / sizes[False])
        return np.where(toxic > 1, np.rint(np.log(np.maximum(ratio, 1)) * UNIT), 0).astype(np.int64)

    without_toxic, without_clean = (ToxicWords(hashes, tells(*n)) for n in ((toxic - 1, clean), (toxic, np.maximum(clean - 1, 0))))

    def judge(batches):
        for batch in slices(batches, "text"):
            words, toxic = split_words(column(batch, "text"), _KINDS), column(batch, "toxic")
            judged = np.where(toxic.to_numpy(zero_copy_only=False), without_toxic.toxicity(words), without_clean.toxicity(words))
            yield {"toxic": toxic, "toxicity": judged}

    judged = map_arrow(rows, judge, "toxic boolean, toxicity long").toPandas()
    cut = best_cut(-judged["toxicity"].to_numpy(dtype=float), ~judged["toxic"].to_numpy(dtype=bool))
    return ToxicWords(hashes, tells(toxic, clean), -cut)


def fit(docs: DataFrame, known: DataFrame) -> np.ndarray:
    """The logarithm, in UNITs, of each bucket's probability among the good
    labelled documents over that in the corpus.  All are 0 if none is good."""
    good = np.array(sorted(r["doc_id"] for r in known.where("good").collect()), dtype=np.int64)

    def count(batches):
        corpus, target = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for batch in slices(batches, "text"):
            buckets, texts = _features(split_words(column(batch, "text"), _KINDS))
            chosen = np.isin(pc.fill_null(column(batch, "doc_id"), -1).to_numpy(), good)
            corpus += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[chosen[texts]], minlength=BUCKETS)
        yield {"bucket": np.arange(BUCKETS), "corpus": corpus, "target": target}

    counts = map_arrow(docs.select("doc_id", "text"), count, "bucket int, corpus long, target long")
    total = np.zeros((2, BUCKETS))
    for r in counts.groupBy("bucket").agg(F.sum("corpus").alias("c"), F.sum("target").alias("t")).collect():
        total[:, r["bucket"]] = r["c"], r["t"]
    corpus = (total[0] + 0.5) / (total[0] + 0.5).sum()
    target = (total[1] + PRIOR * corpus) / (total[1].sum() + PRIOR)
    return np.rint(np.log(target / corpus) * UNIT).astype(np.int64)


def weigh(docs: DataFrame, ratio: np.ndarray, toxic: ToxicWords, seed: int = 17, carry: list[str] | None = None) -> DataFrame:
    """Leave out toxic documents and add to the ``carry`` columns (doc_id) n_features, log_weight (0 for a
    text without words), and key: the same with Gumbel noise that depends on
    doc_id and seed only, in UNITs."""
    carry = carry or ["doc_id"]

    def work(batches):
        for batch in slices(batches, "text"):
            words = split_words(column(batch, "text"), _KINDS)
            clean = np.flatnonzero(toxic.toxicity(words) < toxic.limit)
            buckets, texts = _features(words)
            order = np.argsort(texts, kind="stable")
            sums = np.concatenate([[0], np.cumsum(ratio[buckets[order]])])
            ends = np.searchsorted(texts[order], np.arange(batch.num_rows + 1))
            n = np.diff(ends)
            weight = np.diff(sums[ends]) * TYPICAL_LENGTH // np.maximum(n, 1)
            ids = pc.fill_null(column(batch, "doc_id"), 0).to_numpy().astype(np.int64).view(np.uint64)
            uniform = ((splitmix(ids ^ splitmix(np.array([seed], dtype=np.uint64))) >> np.uint64(11)).astype(float) + 0.5) / 2**53
            noise = np.rint(-np.log(-np.log(uniform)) * UNIT).astype(np.int64)
            yield {c: column(batch, c).take(pa.array(clean)) for c in carry} | {
                "n_features": n[clean],
                "log_weight": weight[clean] / UNIT,
                "key": (weight + noise)[clean],
            }

    return map_arrow(
        docs.select(*dict.fromkeys([*carry, "doc_id", "text"])),
        work,
        with_fields(docs, carry, "n_features long, log_weight double, key long"),
    )


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that parts good from bad with the least cost, halfway
    between two documents; minus infinity if only one kind is there."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    lost = np.cumsum(good) / good.sum()
    kept = 1 - np.cumsum(~good) / (~good).sum()
    cost = np.where(np.diff(weights, append=np.inf) > 0, COST_OF_LOSS * lost + kept, np.inf)[:-1]
    at = int(np.argmin(cost))
    return float(weights[at] + weights[at + 1]) / 2 if cost[at] < 1 else -np.inf


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 17, carry: list[str] | None = None) -> DataFrame:
    """Draw k documents that are not toxic by importance; documents tied with
    the k-th stay too.

    A null or empty text has the weight 1.  Returns the ``carry`` columns
    (doc_id), n_features, log_weight and key of the documents drawn.
    """
    known = saved(labelled_sample(labels), "labelled")
    ratio, toxic = fit(docs, known), find_toxic_words(docs, known)
    keys = saved(weigh(docs, ratio, toxic, seed), "importance")
    if k is None:
        judged = keys.join(known.where("good is not null and not coalesce(toxic, false)"), "doc_id").select("log_weight", "good").toPandas()
        k = keys.where(F.col("log_weight") >= best_cut(judged["log_weight"].to_numpy(), judged["good"].to_numpy(dtype=bool))).count()
    least = kth_largest(keys, "key", k)
    drawn = keys if carry is None else weigh(docs, ratio, toxic, seed, carry)
    if least is None:
        return drawn if k > 0 else drawn.limit(0)
    return drawn.where(F.col("key") >= least)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``resample`` keeps, unchanged."""
    return rows_where(docs, lambda rows, carry: resample(rows, labels, carry=carry))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that resampling towards the good labelled ones keeps."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return resample(docs, labels).withColumn("key", F.col("key") / UNIT)
