"""Property checks over generated inputs: fold sizes, exact rounding and the
hot-key grid never change what the operators compute."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sextant.functions.numeric import half_up_ratio
from sextant.operators.relational import pair_within_key
from sextant.operators.splits import kfold_split

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(n=st.integers(min_value=0, max_value=40), k=st.integers(min_value=1, max_value=6))
def test_fold_sizes_differ_by_at_most_one_larger_first(spark, n, k):
    df = spark.range(n).select((F.col("id") * 7 % 11).alias("t"), F.col("id"))
    got = kfold_split(df, [F.col("t"), F.col("id")], k)
    sizes = {r["fold"]: r["count"] for r in got.groupBy("fold").count().collect()}
    want = [n // k + (1 if i < n % k else 0) for i in range(k)]
    assert [sizes.get(i + 1, 0) for i in range(k)] == want
    assert got.count() == n


@SLOW
@given(
    rows=st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**6)), min_size=1, max_size=30
    ),
    scale=st.integers(0, 6),
)
def test_half_up_ratio_matches_decimal_rounding(spark, rows, scale):
    df = spark.createDataFrame(rows, "num long, den long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("num"), F.col("den"), scale)).collect()]
    quantum = Decimal(1).scaleb(-scale)
    want = [float((Decimal(a) / Decimal(b)).quantize(quantum, rounding=ROUND_HALF_UP)) for a, b in rows]
    assert got == want


@SLOW
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 9), st.integers(1, 5)), min_size=0, max_size=40
    ),
    per_bucket=st.integers(1, 6),
)
def test_grid_pairs_equal_plain_pairs(spark, rows, per_bucket):
    df = spark.createDataFrame(rows, "k long, m long, v int")
    a = df.select("k", F.col("m").alias("m1"), F.col("v").alias("v1"))
    b = df.select("k", F.col("m").alias("m2"), F.col("v").alias("v2"))
    cond = F.col("m1") < F.col("m2")
    grid = pair_within_key(a, b, ["k"], cond, rows_per_bucket=per_bucket)
    plain = pair_within_key(a, b, ["k"], cond, rows_per_bucket=10**9)
    cols = ["k", "m1", "v1", "m2", "v2"]
    assert sorted(map(tuple, grid.select(cols).collect())) == sorted(
        map(tuple, plain.select(cols).collect())
    )
