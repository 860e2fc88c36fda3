"""Exact deduplication of incoming documents against a fixed snapshot.

A snapshot of a corpus never changes once taken, so its text digests are held
in static binary-fuse filters, one per bucket, at about nine bits a text.
Incoming digests are screened by them; only digests that may be known go on to
the exact table, where the texts themselves are compared.  Copies within the
incoming documents are grouped on their own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.arrowtext import splitmix
from sextant.llm.tables import saved
from sextant.session import ship_library
from sextant.sources.tables import read_table

TEXTS_PER_BUCKET = 50_000
LEAST_BUCKETS = 128


# -- the filter ---------------------------------------------------------------


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three places of each key, in successive segments, and its fingerprint."""
    mixed = splitmix(keys ^ splitmix(np.array([seed], dtype=np.uint64)))
    start = (mixed >> np.uint64(32)) * np.uint64(segments - 2) >> np.uint64(32)
    within = splitmix(mixed)
    at = [
        (start + np.uint64(i)) * np.uint64(segment) + (within >> np.uint64(20 * i) & np.uint64(segment - 1))
        for i in range(3)
    ]
    return np.stack(at).astype(np.int64), (mixed & np.uint64(0xFF)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, bytes]:
    """A binary-fuse filter (seed, segment length, fingerprints) that holds
    all ``keys`` (unsigned 64-bit); others pass one time in 256."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    slack = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(3, math.ceil(n * slack / segment) + 2)
    for seed in range(1000):
        at, prints = _places(keys, seed, segment, segments)
        size = segments * segment
        count = np.bincount(at.ravel(), minlength=size)
        held = np.bincount(at.ravel(), weights=np.tile(np.arange(len(keys)), 3), minlength=size).astype(np.int64)
        order, single = [], np.flatnonzero(count == 1)
        while len(single):  # peel the keys that have a place of their own
            key, first = np.unique(held[single], return_index=True)
            order.append((key, single[first]))
            gone = at[:, key].ravel()
            np.subtract.at(count, gone, 1)
            np.subtract.at(held, gone, np.tile(key, 3))
            single = np.unique(gone[count[gone] == 1])
        if sum(len(k) for k, _ in order) == len(keys):
            table = np.zeros(size, dtype=np.uint8)
            for key, own in reversed(order):
                table[own] = 0
                table[own] = prints[key] ^ np.bitwise_xor.reduce(table[at[:, key]], axis=0)
            return seed, segment, table.tobytes()
    raise RuntimeError("no seed gives a filter")


def in_filter(keys: np.ndarray, seed: int, segment: int, table: bytes) -> np.ndarray:
    """Which keys the filter may hold; never False for one that it holds."""
    cells = np.frombuffer(table, dtype=np.uint8)
    at, prints = _places(keys, seed, segment, len(cells) // segment)
    return np.bitwise_xor.reduce(cells[at], axis=0) == prints


# -- deduplication ------------------------------------------------------------


@dataclass
class Snapshot:
    """Distinct texts of a fixed corpus, and the filters over their digests."""

    texts: DataFrame  # bucket, digest, text, first_id, copies
    filters: DataFrame  # bucket, seed, segment, cells
    buckets: int


def normalised(text: str = "text") -> F.Column:
    """A text with every run of ASCII white space made one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _distinct_texts(docs: DataFrame, buckets: int) -> DataFrame:
    """One row per distinct text.  Grouping by digest and text compares bytes."""
    texts = docs.select("doc_id", normalised().alias("text")).withColumn("digest", F.sha2("text", 256))
    return (
        texts.groupBy("digest", "text")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("bucket", _bucket(buckets))
    )


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def _keys(digests: pd.Series) -> np.ndarray:
    """The first 64 bits of hexadecimal digests."""
    return np.array([int(d[:16], 16) for d in digests], dtype=np.uint64)


def take_snapshot(docs: DataFrame) -> Snapshot:
    """Store the distinct texts of a corpus and build their filters."""
    ship_library(docs.sparkSession)
    buckets = max(LEAST_BUCKETS, docs.count() // TEXTS_PER_BUCKET)
    texts = saved(_distinct_texts(docs, buckets), "snapshot")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        seed, segment, cells = build_filter(_keys(rows["digest"]))
        return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "seed": [seed], "segment": [segment], "cells": [cells]})

    filters = texts.select("bucket", "digest").groupBy("bucket").applyInPandas(
        build, "bucket int, seed int, segment int, cells binary"
    )
    return Snapshot(texts, saved(filters, "snapshot-filters"), buckets)


def screen(digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The digests (distinct, with their bucket) that the snapshot may hold.  Where
    many more come in than the snapshot has, those of a bucket are cut into slices
    of ordinary size, each with a copy of the filter."""
    slices = 1 + digests.count() // (snapshot.buckets * TEXTS_PER_BUCKET)
    filters = snapshot.filters.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

    def keep(rows: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(held):
            return rows[["digest"]].iloc[:0]
        f = held.iloc[0]
        return rows.loc[in_filter(_keys(rows["digest"]), int(f["seed"]), int(f["segment"]), f["cells"]), ["digest"]]

    return (
        digests.select("bucket", F.pmod(F.hash("digest"), F.lit(slices)).alias("slice"), "digest")
        .groupBy("bucket", "slice")
        .cogroup(filters.groupBy("bucket", "slice"))
        .applyInPandas(keep, "digest string")
    )


def known_texts(incoming: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Of the incoming distinct texts, those in the snapshot: digest, known_id
    (its first document there) and known_copies.  A digest that passes the
    filter counts only when the stored text is the same, byte by byte."""
    held = snapshot.texts.select(
        "digest", "text", F.col("first_id").alias("known_id"), F.col("copies").alias("known_copies")
    )
    maybe = incoming.join(screen(incoming, snapshot), "digest", "left_semi").select("digest", "text")
    return maybe.join(held, ["digest", "text"]).select("digest", "known_id", "known_copies")


def mark_copies(docs: DataFrame, snapshot: Snapshot, snapshot_docs: DataFrame | None = None) -> DataFrame:
    """Find the copies among incoming documents.

    Of equal texts the snapshot's first document stays, or else the incoming
    one with the smallest doc_id.  Texts are equal when they are the same after
    each run of white space is made one space; a null text is an empty one.
    Rows that repeat a doc_id are one document and are marked alike; kept is
    null for a row without a doc_id.  With
    ``snapshot_docs``, the snapshot's own documents are reported too.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    new = saved(_distinct_texts(docs, snapshot.buckets), "incoming-texts")
    known = saved(known_texts(new, snapshot), "known-texts")
    copies = new.select("digest", "first_id", "copies")
    group = lambda first, size: ("digest", F.col(first).alias("keep_id"), size.alias("group_size"))
    only_new = copies.join(known, "digest", "left_anti").select(*group("first_id", F.col("copies")))
    both = copies.join(known, "digest").select(*group("known_id", F.col("known_copies") + F.col("copies")))
    groups, rows = only_new.unionByName(both), docs.select("doc_id", "text")
    if snapshot_docs is not None:
        only_old = snapshot.texts.join(known, "digest", "left_anti").select(*group("first_id", F.col("copies")))
        groups, rows = groups.unionByName(only_old), rows.unionByName(snapshot_docs.select("doc_id", "text"))
    return (
        rows.select("doc_id", F.sha2(normalised(), 256).alias("digest"))
        .join(groups, "digest")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def corpus_copies(docs: DataFrame) -> DataFrame:
    """``mark_copies`` for a whole corpus: the lower half of its range of
    doc_id is the snapshot, the upper half comes in, and with it any
    row without a doc_id."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = ((low or 0) + (high or 0)) // 2
    older, newer = docs.where(F.col("doc_id") <= middle), docs.where(F.col("doc_id").isNull() | (F.col("doc_id") > middle))
    return mark_copies(newer, take_snapshot(older), older)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all documents with its text."""
    return corpus_copies(read_table(spark, data_dir, "documents"))
