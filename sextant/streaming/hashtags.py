"""Hashtag counts on a stream of posts, windowed on event time (created_at).

Sliding counts use a watermark: a post more than ``lateness`` older than the
newest post seen so far may be dropped, which bounds the state to the open
windows.  The hourly tumbling counts keep every post, however late, and are
emitted in update mode.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators.relational import top_k_per_group
from sextant.plans.text import tag_rows
from sextant.session import run_dir
from sextant.sources.schemas import POSTS
from sextant.streaming.runner import (
    append_to_files,
    batch_writer,
    for_each_batch,
    read_latest,
    read_output,
    table_stream,
)

# Up to so many windows an occurrence is copied to each of them, which costs less
# than a second table of state.
MOST_COPIES = 10

COUNT_SCHEMA = "window_start timestamp, window_end timestamp, tag string, n bigint"
RANK_SCHEMA = "window_start timestamp, window_end timestamp, rank int, tag string, n bigint"


def post_stream(
    spark: SparkSession, data_dir: str, source: str | None = None, glob: str | None = None
) -> DataFrame:
    """The posts table of ``data_dir`` as a stream, or the post files
    arriving in ``source``."""
    return table_stream(spark, data_dir, "posts", POSTS, source=source, glob=glob)


def tag_events(posts: DataFrame) -> DataFrame:
    """(created_at, tag) for every hashtag occurrence."""
    return tag_rows(posts, keep=["created_at"])


def _windows(counted: DataFrame) -> DataFrame:
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "n")


def tumbling_tag_counts(tags: DataFrame, length: str) -> DataFrame:
    """Occurrences per (window, tag) of event time, late ones included."""
    return _windows(tags.groupBy(F.window("created_at", length).alias("w"), "tag").agg(F.count(F.lit(1)).alias("n")))


def sliding_tag_counts(tags: DataFrame, length: str, slide: str, lateness: str) -> DataFrame:
    """Occurrences per (window, tag) of event time; only tags that occur get a
    row.  A watermark of ``lateness`` bounds the state.

    Where an occurrence belongs to more than ``MOST_COPIES`` windows, occurrences
    are first counted in panes, as long as the greatest common divisor of length
    and slide.  A window is a whole number of panes, and adds up their counts, so
    an occurrence is counted once, however many windows it belongs to.
    """
    late = tags.withWatermark("created_at", lateness)
    length_us, slide_us = (pd.Timedelta(x).value // 1000 for x in (length, slide))
    if length_us <= MOST_COPIES * slide_us:
        return _windows(late.groupBy(F.window("created_at", length, slide).alias("w"), "tag").agg(F.count(F.lit(1)).alias("n")))
    pane = math.gcd(length_us, slide_us)
    panes = late.groupBy(F.window("created_at", f"{pane} microseconds").alias("pane"), "tag").agg(F.count(F.lit(1)).alias("n"))
    return _windows(panes.groupBy(F.window("pane", length, slide).alias("w"), "tag").agg(F.sum("n").alias("n")))


def popular_hashtags_sliding(
    spark: SparkSession,
    data_dir: str,
    length: str = "300 seconds",
    slide: str = "60 seconds",
    lateness: str = "10 minutes",
    out_dir: str | None = None,
    source: str | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Hashtag counts in 300-second windows sliding every 60 seconds.

    Runs the stream over every available post file in ``data_dir`` and
    appends each window once the watermark closes it; returns the committed
    counts.  ``out_dir`` holds the counts and the checkpoint, so the same
    call resumes after a stop.
    """
    run = out_dir or run_dir(spark, "popular_hashtags_sliding")
    counts = sliding_tag_counts(tag_events(post_stream(spark, data_dir, source, glob)), length, slide, lateness)
    append_to_files(counts, f"{run}/counts", f"{run}/checkpoint", name="popular_hashtags")
    return read_output(spark, f"{run}/counts", COUNT_SCHEMA)


def trending_hashtags_top10(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    length: str = "300 seconds",
    slide: str = "60 seconds",
    lateness: str = "10 minutes",
    out_dir: str | None = None,
    source: str | None = None,
    glob: str | None = None,
) -> DataFrame:
    """The ``k`` most frequent tags of every closed sliding window.

    Windows arrive complete in append mode, so each micro-batch ranks them
    exactly and writes the ranking under its batch id; a replayed batch
    replaces its own folder.
    """
    run = out_dir or run_dir(spark, "trending_hashtags_top10")
    counts = sliding_tag_counts(tag_events(post_stream(spark, data_dir, source, glob)), length, slide, lateness)
    ranks = f"{run}/ranks"
    write = batch_writer(ranks)

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        order = [F.col("n").desc(), F.col("tag").asc()]
        best = top_k_per_group(batch, ["window_start", "window_end"], order, k)
        write(best.select("window_start", "window_end", "rank", "tag", "n"), batch_id)

    for_each_batch(counts, rank_batch, f"{run}/checkpoint", mode="append", name="trending_hashtags")
    return read_output(spark, ranks, RANK_SCHEMA + ", batch_id int").drop("batch_id")


def hashtag_counts_tumbling(
    spark: SparkSession,
    data_dir: str,
    length: str = "1 hour",
    out_dir: str | None = None,
    source: str | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Hashtag counts per hour of event time, late posts included.

    Without a watermark every window stays open, so counts are emitted in
    update mode: each batch writes the windows it changed under its batch
    id, and the current count of a window is its newest row.
    """
    run = out_dir or run_dir(spark, "hashtag_counts_tumbling")
    counts = tumbling_tag_counts(tag_events(post_stream(spark, data_dir, source, glob)), length)
    for_each_batch(counts, batch_writer(f"{run}/updates"), f"{run}/checkpoint", mode="update",
                   name="hourly_hashtags", disk_state=True)
    return read_latest(
        spark, f"{run}/updates", ["window_start", "window_end", "tag"], ["n"], COUNT_SCHEMA
    )


# ------------------------------------------------------ expected-result SQL

_TAGS = """
WITH t AS (SELECT created_at, unnest(string_split(text, ' ')) AS tag FROM posts),
tags AS (SELECT created_at, tag FROM t WHERE starts_with(tag, '#'))
"""

HASHTAG_COUNTS_TUMBLING_SQL = _TAGS + """
SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, created_at) + INTERVAL 1 HOUR AS window_end,
       tag, count(*) AS n
FROM tags GROUP BY 1, 2, 3
"""

# Sliding windows of 300 s every 60 s: a post at time t belongs to the five
# windows starting at floor(t / 60) * 60 - k * 60 for k = 0..4.  Only windows
# that end at least 10 minutes before the newest post are certain to be
# closed by the watermark.
SLIDING_COUNTS_SQL = _TAGS + """,
w AS (SELECT tag, CAST(floor(epoch(created_at) / 60) AS BIGINT) * 60 - k * 60 AS ws
      FROM tags, range(0, 5) r(k)),
c AS (SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, tag,
             count(*) AS n FROM w GROUP BY ws, tag)
SELECT * FROM c WHERE window_end <= (SELECT max(created_at) FROM posts) - INTERVAL 10 MINUTE
"""

TRENDING_TOP10_SQL = "WITH s AS (" + SLIDING_COUNTS_SQL + """),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS INTEGER) AS rank
      FROM s)
SELECT window_start, window_end, rank, tag, n FROM r WHERE rank <= 10
"""
