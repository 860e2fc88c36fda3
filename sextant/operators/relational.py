"""Relational building blocks: predicates, keyed aggregates, top-k, lookups
and the skew-safe self-join that pairs rows sharing a key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sextant.functions.numeric import half_up_ratio

# A key with more rows than this is split into buckets before it is paired
# with itself: a key of R rows becomes (R / 10,000)^2 tasks of at most about
# 10,000 x 10,000 pairs each, instead of one task of R x R pairs.
PAIR_ROWS_PER_BUCKET = 10_000


def spread(df: DataFrame, partitions: int = 8) -> DataFrame:
    """Give CPU-heavy per-row work (regex parsing, tokenising) at least
    ``partitions`` tasks.

    An input stored as one file or row group is read by a single task and is
    dealt out round-robin; one with as many splits is returned unchanged.  The
    number doesn't follow the cluster, so large tables are never moved.
    """
    splits = df.rdd.getNumPartitions()  # plans the scan; runs no job
    return df if splits >= partitions else df.repartition(partitions)


def filter_equals(df: DataFrame, column: str, value, ignore_case: bool = False) -> DataFrame:
    """Rows whose ``column`` equals ``value``; with ``ignore_case`` both sides
    are lower-cased first (spaces still matter)."""
    if ignore_case:
        return df.where(F.lower(F.col(column)) == F.lower(F.lit(value)))
    return df.where(F.col(column) == F.lit(value))


def filter_in(df: DataFrame, column: str, values: Iterable, ignore_case: bool = False) -> DataFrame:
    """Rows whose ``column`` equals a member of ``values``; an empty list gives
    no rows."""
    values = list(dict.fromkeys(values))
    if not values:
        return df.where(F.lit(False))
    if ignore_case:
        return df.where(F.lower(F.col(column)).isin([str(v).lower() for v in values]))
    return df.where(F.col(column).isin(values))


def filter_range(
    df: DataFrame,
    column: str,
    low=None,
    high=None,
    low_inclusive: bool = True,
    high_inclusive: bool = True,
) -> DataFrame:
    """Rows with ``column`` inside the range; NULLs never qualify."""
    c = F.col(column)
    cond = c.isNotNull()
    if low is not None:
        cond = cond & ((c >= low) if low_inclusive else (c > low))
    if high is not None:
        cond = cond & ((c <= high) if high_inclusive else (c < high))
    return df.where(cond)


def count_rows(df: DataFrame, name: str = "num_rows") -> DataFrame:
    """The row count as a one-row table (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, key: str | Column, name: str = "n") -> DataFrame:
    """Rows per value of ``key``; NULL forms its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def exact_total(
    df: DataFrame, key: str, amount: str, scale: int = 2, name: str = "total"
) -> DataFrame:
    """Exact sum of a ``scale``-place amount per key as decimal(38, scale).

    NULL amounts are skipped; a key whose amounts are all NULL gets NULL.
    """
    return df.groupBy(key).agg(
        F.sum(F.col(amount).cast(f"decimal(18,{scale})")).cast(f"decimal(38,{scale})").alias(name)
    )


def mean_by_key(
    df: DataFrame,
    key: str,
    value: str,
    scale: int = 2,
    truncate: bool = False,
    name: str = "mean",
) -> DataFrame:
    """Mean of the non-null integer ``value`` per key.

    Rounded half-up to ``scale`` places, or with ``truncate`` the floor of the
    integer quotient.  NULL when every value of the key is NULL.
    """
    agg = df.groupBy(key).agg(
        F.sum(F.col(value).cast("long")).alias("_s"), F.count(value).alias("_n")
    )
    if truncate:
        out = F.when(F.col("_n") > 0, F.floor(F.col("_s") / F.col("_n")).cast("long"))
    else:
        out = half_up_ratio(F.col("_s"), F.col("_n"), scale)
    return agg.select(key, out.alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), numbered from 1.

    Planned as a distributed take-ordered: each task keeps its own best k and
    only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    # numbering needs one ordered partition, but it only ever holds k rows
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def sql_over_views(spark, sql: str, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` after registering each keyword argument as a temporary
    view of that name; the statement is planned like any DataFrame query."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def mark_matches(
    df: DataFrame,
    other: DataFrame,
    key: str,
    eligible: Column,
    flag: str = "matched",
) -> DataFrame:
    """Every row of ``df`` with ``flag`` true when its ``key`` occurs in
    ``other`` and the row satisfies ``eligible``; other rows are kept with
    ``flag`` false.  ``other`` is reduced to its distinct keys first, so the
    left outer join never multiplies rows."""
    keys = other.select(F.col(key).alias("_match_key")).distinct()
    joined = df.join(keys, on=(F.col(key) == F.col("_match_key")) & eligible, how="left")
    return joined.withColumn(flag, F.col("_match_key").isNotNull()).drop("_match_key")


def attach_names(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Add the lookup's columns by ``key``.  The lookup must hold each key at
    most once; rows of ``df`` without a match keep NULL names with ``how='left'``
    and are dropped with ``'inner'``.  Spark broadcasts the lookup when its
    measured size is small and shuffles both sides otherwise."""
    return df.join(lookup, on=key, how=how)


def hot_key_buckets(df: DataFrame, key: Sequence[str], rows_per_bucket: int) -> DataFrame:
    """Keys with more than ``rows_per_bucket`` rows with their bucket count
    ``_buckets`` (rows / rows_per_bucket, rounded up), from partial counts."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > rows_per_bucket)
        .select(*key, F.ceil(F.col("_rows") / rows_per_bucket).cast("int").alias("_buckets"))
    )


def pair_within_key(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    condition: Column,
    rows_per_bucket: int = PAIR_ROWS_PER_BUCKET,
) -> DataFrame:
    """Join ``left`` and ``right`` rows that share ``key`` and satisfy the theta
    ``condition`` (for instance ``a.member < b.member``).

    The work per key is quadratic, so a key holding more than
    ``rows_per_bucket`` rows of ``left`` is spread over a grid of tasks: with B
    buckets, each left row is dealt into a bucket i and each right row into a
    bucket j by a hash of the row, every row is copied across the other side's B
    buckets, and cell (i, j) pairs left bucket i with right bucket j.  Each
    pair is produced exactly once, and no task pairs more than about
    ``rows_per_bucket`` rows with ``rows_per_bucket`` rows.  Both inputs must
    carry the key columns under the same names and no other shared names.

    All of it is one plan: hot keys are counted while it runs.  The rows are dealt
    into the session's number of shuffle partitions, because Spark would merge
    small inputs into a few tasks whose pairs are many.
    """
    key = list(key)
    hot = hot_key_buckets(left, key, rows_per_bucket)
    cell = [*key, "_bl", "_br"]
    lb = _grid_side(left, hot, key, own="_bl", copies="_br")
    rb = _grid_side(right, hot, key, own="_br", copies="_bl")
    return _plain_pairs(lb, rb, cell, condition).drop("_bl", "_br")


def _grid_side(df: DataFrame, hot: DataFrame, key: list[str], own: str, copies: str) -> DataFrame:
    """One side of the bucket grid: each row of a hot key lands in bucket ``own``
    (a hash of the row) and is copied to every bucket ``copies`` of the other
    side; keys that are not hot keep a single cell (0, 0)."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = F.coalesce(F.col("_buckets"), F.lit(1))
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return (
        df.join(hot, on=key, how="left")
        .withColumn(own, F.pmod(row_hash, buckets))
        .withColumn(copies, F.explode(F.sequence(F.lit(0), buckets - 1)))
        .drop("_buckets")
        .repartition(parts, *key, "_bl", "_br")
    )


def _plain_pairs(left: DataFrame, right: DataFrame, key: list[str], condition: Column) -> DataFrame:
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in key],
        *[F.col(c) for c in right.columns if c not in key],
    )
    cond = condition
    for k in key:
        cond = (F.col(k) == F.col(f"_r_{k}")) & cond
    return left.join(renamed, on=cond, how="inner").drop(*[f"_r_{k}" for k in key])
