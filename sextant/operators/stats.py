"""Grouped statistics of two-place prices: exact mean and deviation per group,
Pearson correlation of paired observations, and approximate quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.functions.numeric import EXACT, cents, half_up_ratio, pearson_from_sums


def group_statistics(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    ddof: int = 0,
    scale: int = 6,
    places: int = 2,
) -> DataFrame:
    """Per group: min, max, mean and standard deviation of a value that has up to
    ``places`` decimal places.

    ``ddof=0`` is the population deviation (a single row gives 0), ``ddof=1``
    the sample deviation (a single row gives NULL).  Mean and deviation are
    rounded half-up to ``scale`` places.  Sums run over whole numbers, so the
    mean is exact and a constant group has exactly zero deviation.
    """
    c = cents(value, places)
    agg = df.groupBy(*group).agg(
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.count(value).alias("_n"),
        F.sum(c.cast(EXACT)).alias("_s"),
        F.sum((c * c).cast(EXACT)).alias("_q"),
    )
    n = F.col("_n")
    var_num = n.cast(EXACT) * F.col("_q") - F.col("_s") * F.col("_s")
    denom = n * (n - ddof)
    std = F.when(
        denom > 0, F.round(F.sqrt(var_num.cast("double") / denom) / float(10**places), scale)
    )
    return agg.select(
        *group,
        "min",
        "max",
        half_up_ratio(F.col("_s"), n * 10**places, scale).alias("mean"),
        std.alias("std"),
    )


def correlation_within_key(
    df: DataFrame, key: str, member: str, value: str, scale: int | None = None, places: int = 2
) -> DataFrame:
    """Pearson correlation of a value of ``places`` decimal places between every two
    members, for some members (:mod:`sextant.operators.correlation` is for many), over the keys (such as dates) that both have: member1 > member2, the number
    of pairs ``n`` and ``corr``, NULL when either side has zero variance.

    Every row of one member pairs with every row of the other under a key, so
    the sums of the pairs follow from one row of sums per key and member.
    Rows are reduced to those first, and no pair of raw rows is ever formed.
    ``scale`` rounds half-up.
    """
    c = cents(value, places)
    sums = df.groupBy(key, member).agg(
        F.count(value).cast(EXACT).alias("c"), F.sum(c.cast(EXACT)).alias("s"), F.sum((c * c).cast(EXACT)).alias("q")
    )
    side = lambda i: sums.select(key, *[F.col(x).alias(f"{name}{i}") for x, name in ((member, member), ("c", "c"), ("s", "s"), ("q", "q"))])
    pairs = side(1).join(side(2), key).where(F.col(f"{member}1") > F.col(f"{member}2"))
    total = lambda a, b: F.sum((F.col(a) * F.col(b)).cast(EXACT))
    agg = pairs.groupBy(f"{member}1", f"{member}2").agg(
        total("c1", "c2").alias("n"),
        total("s1", "c2").alias("_sx"),
        total("s2", "c1").alias("_sy"),
        total("s1", "s2").alias("_sxy"),
        total("q1", "c2").alias("_sxx"),
        total("q2", "c1").alias("_syy"),
    )
    corr = pearson_from_sums(*[F.col(x) for x in ("n", "_sx", "_sy", "_sxy", "_sxx", "_syy")])
    corr = corr if scale is None else F.round(corr, scale)
    return agg.select(f"{member}1", f"{member}2", F.col("n").cast("long").alias("n"), corr.alias("corr"))


def approx_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probabilities: dict[str, float],
    accuracy: int = 1_000,
) -> DataFrame:
    """Approximate quantiles of ``value`` per group, each a value of the group
    whose rank is within ``n/accuracy`` of the requested one (exact for
    groups of fewer than about ``accuracy`` rows).  Each task keeps a sketch
    of bounded size per group, so memory does not grow with the group."""
    names = list(probabilities)
    q = F.percentile_approx(value, [probabilities[n] for n in names], accuracy)
    return df.groupBy(*group).agg(q.alias("_q")).select(
        *group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )
