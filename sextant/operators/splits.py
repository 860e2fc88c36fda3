"""Train/test and cross-validation splits that depend only on the data, never
on how it happens to be partitioned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sextant.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def holdout_per_user(
    df: DataFrame,
    user: str,
    order: Sequence[Column],
    start: int = 1,
    stop: int = 10,
    label: str = "split",
    max_test: int = 0,
) -> DataFrame:
    """Label each user's rows ``start``..``stop`` (1-based, in ``order``) as
    'test' and the rest as 'base'.

    ``order``, all ascending, together with ``user`` must order rows totally up to
    identical rows.  Only the first ``stop`` rows of each user leave a task (Spark limits
    the groups of a window before it shuffles them), so a user with a third of
    all rows costs no more than others, and no user's rows are sorted as a whole.
    Every row is then labelled by its place between the first and the last test
    row of its user.  Rows equal to one of these two are counted, as some of them
    may be on the other side.  A positive ``max_test`` keeps only the first
    ``max_test`` test rows overall, in (``user``, ``order``) order; the others
    become 'base'.
    """
    cols = df.columns
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    first = Window.partitionBy(user).orderBy(*order)
    leading = df.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= stop).where(F.col("_n") >= start)
    if max_test > 0:
        # number the test rows in one distributed sort rather than funnelling
        # a possibly large cap through a single take-ordered task
        leading = global_index(leading, [F.col(user), *order, F.col("_n")]).where(F.col("_idx") < max_test)
    tests = leading.select(F.col(user).alias("_user"), key.alias("_key"))
    # the first and the last test row of the user, each with the number of test rows equal to it
    counted = tests.groupBy("_user", "_key").agg(F.count(F.lit(1)).alias("_take"))
    edges = counted.groupBy("_user").agg(
        F.min(F.struct("_key", "_take")).alias("_first"), F.max(F.struct("_key", "_take")).alias("_last")
    )
    placed = df.withColumn("_key", key).join(edges, F.col(user).eqNullSafe(F.col("_user")), "left")
    at, low, high = F.col("_key"), F.col("_first._key"), F.col("_last._key")
    at_edge = F.coalesce((at == low) | (at == high), F.lit(False))
    inside = F.coalesce((at > low) & (at < high), F.lit(False))
    name = lambda test: F.when(test, "test").otherwise("base").alias(label)
    clear = placed.where(~at_edge).select(*cols, name(inside))
    same = Window.partitionBy(user, "_key").orderBy(F.lit(0))
    take = F.when(at == low, F.col("_first._take")).otherwise(F.col("_last._take"))
    edge = placed.where(at_edge).withColumn("_n", F.row_number().over(same)).select(*cols, name(F.col("_n") <= take))
    return clear.unionByName(edge)


def global_index(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` with ``_idx``, each row's 0-based position in ``order``, and
    ``_total``, the row count.

    The rows are range-partitioned and sorted once; the sorted rows are
    checkpointed to the shared folder so that the per-partition counts and
    the final numbering see the same partitions.  Only one count per
    partition reaches the small offset table.
    """
    shared_dir(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    low = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), on="_part", how="inner")
        .withColumn("_idx", F.col("_offset") + low)
        .drop("_part", "_mid", "_offset")
    )


def kfold_split(df: DataFrame, order: Sequence[Column], k: int = 5, label: str = "fold") -> DataFrame:
    """Cut the rows, in ``order``, into ``k`` contiguous folds numbered 1..k
    whose sizes differ by at most one, larger folds first."""
    cols = df.columns
    indexed = global_index(df, order)
    idx, n = F.col("_idx"), F.col("_total")
    base = F.floor(n / k)
    rem = n - base * k
    big = base + 1
    head = rem * big
    fold = F.when(idx < head, F.floor(idx / big) + 1).otherwise(
        rem + F.floor((idx - head) / base) + 1
    )
    return indexed.select(*cols, fold.cast("int").alias(label))


def keyed_split(
    df: DataFrame,
    key: Sequence[str],
    weights: Sequence[float] = (0.5, 0.5),
    seed: int = 7,
    names: Sequence[str] = ("train", "test"),
    label: str = "side",
) -> DataFrame:
    """Assign each row to a side with probability proportional to
    ``weights``, from a seeded hash of its ``key`` columns.

    The side depends only on the key and the seed, so it does not change with
    partitioning or on recomputation after a lost executor.
    """
    total = float(sum(weights))
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(1 << 53)) / float(1 << 53)
    side = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        side = (F.when(u < acc, name) if side is None else side.when(u < acc, name))
    side = F.lit(names[-1]) if side is None else side.otherwise(names[-1])
    return df.withColumn(label, side)
