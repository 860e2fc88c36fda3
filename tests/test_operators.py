"""Operators on small inputs built here, including odd rows (nulls, repeats,
ties, constant series), checked against brute-force Python."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from sextant.functions.numeric import fahrenheit_from_tenths, half_up_ratio
from sextant.operators.relational import (
    count_rows,
    filter_equals,
    filter_in,
    filter_range,
    mark_matches,
    mean_by_key,
    pair_within_key,
    sql_over_views,
)
from sextant.operators import similarity
from sextant.operators.correlation import closest_members, correlation_of_all
from sextant.operators.similarity import item_similarity, neighbours_of, neighbours_of_items, user_item_sums, with_support
from sextant.operators.splits import holdout_per_user, keyed_split, kfold_split
from sextant.operators.stats import correlation_within_key, group_statistics


def test_half_up_ratio_is_exact(spark):
    rng = random.Random(3)
    rows = [(rng.randint(-10**9, 10**9), rng.randint(1, 10**6)) for _ in range(300)]
    rows += [(5, 1000), (-5, 1000), (15, 1000), (1, 3), (2, 3), (0, 7)]
    df = spark.createDataFrame(rows, "num long, den long")
    got = df.select(half_up_ratio(F.col("num"), F.col("den"), 2).alias("r")).collect()
    for (num, den), row in zip(rows, got):
        want = (Decimal(num) / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row["r"] == float(want), (num, den, row["r"], want)


def test_fahrenheit_conversion(spark):
    df = spark.createDataFrame([(-999,), (0,), (1,), (-178,), (777,)], "t int")
    got = [r[0] for r in df.select(fahrenheit_from_tenths(F.col("t"))).collect()]
    assert got == [round(t * 0.18 + 32, 2) for t in (-999, 0, 1, -178, 777)]


def test_filters(spark):
    df = spark.createDataFrame(
        [("QUANTEX", 1), ("quantex", 2), ("QUANTEX ", 3), (None, 4), ("CODEVA", None)],
        "symbol string, age int",
    )
    assert filter_equals(df, "symbol", "QUANTEX").count() == 1
    assert filter_equals(df, "symbol", "QuAnTeX", ignore_case=True).count() == 2
    assert filter_in(df, "symbol", ["QUANTEX", "QUANTEX", "CODEVA"]).count() == 2
    assert filter_in(df, "symbol", []).count() == 0
    assert filter_range(df, "age", high=3, high_inclusive=False).count() == 2
    assert count_rows(df.where(F.lit(False))).first()["num_rows"] == 0


def test_mean_by_key_rounds_and_truncates(spark):
    df = spark.createDataFrame(
        [(20, 1), (20, 2), (30, None), (30, None), (40, 1), (40, 1), (40, 2)],
        "age int, friends int",
    )
    rounded = {r["age"]: r["mean"] for r in mean_by_key(df, "age", "friends").collect()}
    truncated = {
        r["age"]: r["mean"] for r in mean_by_key(df, "age", "friends", truncate=True).collect()
    }
    assert rounded == {20: 1.5, 30: None, 40: 1.33}
    assert truncated == {20: 1, 30: None, 40: 1}


def test_group_statistics_single_row_and_constant_group(spark):
    rows = [("A", 1, 10.1), ("B", 1, 5.25), ("B", 1, 5.25), ("C", 1, 1.0), ("C", 1, 2.0), ("C", 1, 4.0)]
    df = spark.createDataFrame(rows, "k string, g int, v double")
    pop = {r["k"]: r for r in group_statistics(df, ["k", "g"], "v").collect()}
    samp = {r["k"]: r for r in group_statistics(df, ["k", "g"], "v", ddof=1).collect()}
    assert pop["A"]["std"] == 0.0 and samp["A"]["std"] is None
    assert pop["B"]["std"] == 0.0 and samp["B"]["std"] == 0.0
    assert pop["C"]["mean"] == 2.333333
    assert pop["C"]["std"] == round(math.sqrt(((1 - 7 / 3) ** 2 + (2 - 7 / 3) ** 2 + (4 - 7 / 3) ** 2) / 3), 6)
    assert pop["C"]["min"] == 1.0 and pop["C"]["max"] == 4.0


def test_correlation_from_sums_keeps_repeats_and_bounds(spark):
    series = {"X": [1.0, 2.0, 3.0], "Y": [5.0, 5.0, 5.0], "Z": [0.1, 0.2, 0.3], "W": [3.3, 2.2, 1.1]}
    rows = [(f"d{i}", m, v) for m, values in series.items() for i, v in enumerate(values)] + [("d0", "X", 1.0)]
    df = spark.createDataFrame(rows, "day string, name string, v double")
    got = {(r["name1"], r["name2"]): (r["n"], r["corr"]) for r in correlation_within_key(df, "day", "name", "v").collect()}
    assert got[("Y", "X")] == (4, None)
    assert got[("Z", "X")] == (4, 1.0)
    assert got[("Z", "W")] == (3, -1.0)


def test_blocks_of_members_are_compared_without_shuffling_them(spark):
    df = spark.createDataFrame([(f"d{d}", f"m{m}", float(m * d % 7)) for m in range(4) for d in range(5)], "day string, name string, v double")
    plan = correlation_of_all(df, "day", "name", "v", members=2)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_correlation_by_matrix_products_equals_that_of_pairs(spark):
    rng = random.Random(12)
    # made-up prices with missing days, repeated rows, a constant series and nulls;
    # the second kind needs whole numbers beyond those that floats hold
    for unit in (0.01, 1e3):
        rows = [(f"d{d}", f"m{m}", round(rng.randint(100, 9999) * unit, 2)) for m in range(9) for d in range(30) if rng.random() < 0.8]
        rows += rows[:20] + [(f"d{d}", "flat", 5.0) for d in range(30)] + [(None, "m1", 1.0), ("d1", None, 1.0), ("d1", "m2", None), ("x", "alone", 1.0)]
        df = spark.createDataFrame(rows, "day string, name string, v double")
        want = {tuple(r) for r in correlation_within_key(df, "day", "name", "v").where("name1 is not null and name2 is not null and n > 0").collect()}
        for members in (256, 3):
            assert {tuple(r) for r in correlation_of_all(df, "day", "name", "v", members=members).collect()} == want
            best = closest_members(df, "day", "name", "v", k=3, min_pairs=18, members=members).collect()
            both = [x for a, b, n, r in want if r is not None and n > 18 for x in ((a, -r, b, n), (b, -r, a, n))]
            top = {(a, i, b, n, -r) for m in {x[0] for x in both} for i, (a, r, b, n) in enumerate(sorted(x for x in both if x[0] == m)[:3], 1)}
            assert {(r["member1"], r["rank"], r["member2"], r["n"], r["corr"]) for r in best} == top


def _pairs_brute(rows):
    out = []
    for a, b in itertools.product(rows, rows):
        if a[0] == b[0] and a[1] < b[1]:
            out.append((a[0], a[1], a[2], b[1], b[2]))
    return sorted(out)


def test_pair_within_key_splits_hot_keys_without_changing_pairs(spark):
    rng = random.Random(5)
    # made-up rows: key 0 is hot, with repeated rows
    rows = [(0, rng.randint(0, 40), rng.randint(1, 5)) for _ in range(120)]
    rows += [(k, rng.randint(0, 40), rng.randint(1, 5)) for k in range(1, 6) for _ in range(4)]
    rows += rows[:10]
    df = spark.createDataFrame(rows, "k long, m long, v int")
    a = df.select("k", F.col("m").alias("m1"), F.col("v").alias("v1"))
    b = df.select("k", F.col("m").alias("m2"), F.col("v").alias("v2"))
    for per_bucket in (1_000_000, 16):
        got = pair_within_key(a, b, ["k"], F.col("m1") < F.col("m2"), rows_per_bucket=per_bucket)
        got_rows = sorted(tuple(r) for r in got.select("k", "m1", "v1", "m2", "v2").collect())
        assert got_rows == _pairs_brute(rows)


def test_item_pairs_are_added_up_where_they_are_formed(spark):
    df = spark.createDataFrame([(u, m, 3) for u in range(3) for m in range(4)], "user_id long, movie_id long, rating int")
    for least in (0, 2):  # all pairs, and those with support
        plan = item_similarity(df, min_pairs=least)._jdf.queryExecution().executedPlan().toString()
        after_pairing = plan[: plan.index("SortMergeJoin")]
        # pairs are added up by the task that forms them, in nothing that spills to disk
        assert "MapInArrow" in after_pairing
        assert not any(x in after_pairing for x in ("Exchange", "Aggregate", "Sort"))


def test_item_similarity_example_and_brute_force(spark):
    # shared ratings (3, 4) and (4, 3) give score 0.96 over 2 pairs
    df = spark.createDataFrame([(1, 10, 3), (1, 20, 4), (2, 10, 4), (2, 20, 3)], "user_id long, movie_id long, rating int")
    row = item_similarity(df).first()
    assert (row["movie1"], row["movie2"], row["num_pairs"]) == (10, 20, 2)
    assert abs(row["score"] - 0.96) < 1e-12

    rng = random.Random(11)
    rows = [(rng.randint(1, 6), rng.randint(1, 8), rng.randint(1, 5)) for _ in range(80)]
    rows += rows[:7]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int")
    want = {}
    for a, b in itertools.product(rows, rows):
        if a[0] == b[0] and a[1] < b[1]:
            s = want.setdefault((a[1], b[1]), [0, 0, 0, 0])
            s[0] += a[2] * b[2]
            s[1] += a[2] ** 2
            s[2] += b[2] ** 2
            s[3] += 1
    got = {(r["movie1"], r["movie2"]): r for r in item_similarity(df).collect()}
    assert set(got) == set(want)
    for key, (sxy, sxx, syy, n) in want.items():
        assert got[key]["num_pairs"] == n
        assert abs(got[key]["score"] - sxy / (math.sqrt(sxx) * math.sqrt(syy))) < 1e-12
    split_users = {(r["movie1"], r["movie2"]): r for r in item_similarity(df, rows_per_bucket=3).collect()}
    assert split_users.keys() == got.keys()
    for key, row in got.items():
        assert split_users[key]["num_pairs"] == row["num_pairs"]
        assert abs(split_users[key]["score"] - row["score"]) < 1e-12
    one = {r["neighbour"]: r for r in neighbours_of(df, 3).collect()}
    for (m1, m2), (_, _, _, n) in want.items():
        if 3 in (m1, m2):
            other = m2 if m1 == 3 else m1
            assert one[other]["num_pairs"] == n
            assert abs(one[other]["score"] - got[(m1, m2)]["score"]) < 1e-12


def test_pairs_are_added_up_some_items_at_a_time(monkeypatch):
    rng = random.Random(8)
    block = lambda n, items: {"block": n, "items": range(items), "rows": 300, "user": np.sort(np.array([rng.randint(1, 20) for _ in range(300)]))} | {
        x: np.array([rng.randint(0, items - 1 if x == "at" else 5) for _ in range(300)]) for x in ("at", "c", "s", "q")
    }
    one, two = block(0, 40), block(1, 30)
    want = {}
    for i, j in itertools.product(range(300), range(300)):
        if one["user"][i] == two["user"][j]:
            sums = want.setdefault((one["at"][i], two["at"][j]), np.zeros(4, dtype=int))
            sums += [one["s"][i] * two["s"][j], one["q"][i] * two["c"][j], one["c"][i] * two["q"][j], one["c"][i] * two["c"][j]]
    for cells in (7, 100, 10**6):
        monkeypatch.setattr(similarity, "CELLS", cells)
        packed = [{k: v.tobytes() if isinstance(v, np.ndarray) else v for k, v in t.items()} for t in (one, two)]
        got = {(i, j): sums for part in similarity.pair_sums(*packed, 20) for i, j, *sums in zip(*part)}
        assert got == {k: list(v) for k, v in want.items() if v[3] > 20}


def test_items_without_support_leave_before_pairing(spark):
    rng = random.Random(4)
    # made-up ratings: many repeated, and movies 20 and up rated once or twice
    rows = [(rng.randint(1, 12), rng.randint(1, 9), rng.randint(1, 5)) for _ in range(150)]
    rows += rows[:60] + [(u, 20 + u, 3) for u in range(1, 12)] + [(13, 40, 2)] * 4 + [(13, 41, 2)] * 3
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int")
    everything = {tuple(r) for r in item_similarity(df).collect()}
    for least in (1, 11, 12, 20):
        assert {tuple(r) for r in item_similarity(df, min_pairs=least).collect()} == {r for r in everything if r[3] > least}
    sums = user_item_sums(df, "user_id", "movie_id", "rating", "1")
    kept = {r["movie1"] for r in with_support(sums, "user_id", 12).select("movie1").collect()}
    # 40 and 41 share 12 pairs, which their bounds of 16 and 12 allow
    assert 40 in kept and 41 not in kept and not kept & set(range(20, 32))
    listed = spark.createDataFrame([(3,), (5,), (3,), (999,)], "id long")
    both_ways = {(a, b, s, n) for m1, m2, s, n in everything for a, b in ((m1, m2), (m2, m1)) if a in (3, 5)}
    assert {tuple(r) for r in neighbours_of_items(df, listed).collect()} == both_ways


def test_holdout_law(spark):
    rows = [(1, m, 3, 1000 + m) for m in range(3)] + [(2, m, 4, 2000 - m) for m in range(12)]
    rows += [(2, 0, 4, 2000)]  # an identical repeat of a user-2 row
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")
    order = [F.col("rated_at"), F.col("movie_id"), F.col("rating")]
    got = holdout_per_user(df, "user_id", order, 1, 10)
    counts = {
        (r["user_id"], r["split"]): r["count"] for r in got.groupBy("user_id", "split").count().collect()
    }
    assert counts == {(1, "test"): 3, (2, "test"): 10, (2, "base"): 3}
    tested = {r["movie_id"] for r in got.where("user_id = 2 AND split = 'test'").collect()}
    assert tested == set(range(2, 12))


def test_holdout_of_a_prolific_user_and_equal_rows(spark):
    rng = random.Random(8)
    # made-up ratings: user 1 is hot, with repeated rows and equal timestamps
    rows = [(1, rng.randint(1, 30), rng.randint(1, 5), rng.randint(0, 40)) for _ in range(200)]
    rows += [(u, rng.randint(1, 30), 3, rng.randint(0, 40)) for u in range(2, 8) for _ in range(6)]
    rows += rows[:15]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")
    order = [F.col("rated_at"), F.col("movie_id"), F.col("rating")]
    rows += [(9, 1, 1, 1)] * 25 + [(10, 1, 1, 1)] * 4 + [(10, 2, 1, 2)] * 8 + [(None, 1, 1, 1)] * 12
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long").repartition(4)
    for start, stop in ((1, 10), (3, 7), (4, 4)):
        want = []
        for u in {r[0] for r in rows}:
            mine = sorted((r for r in rows if r[0] == u), key=lambda r: (r[3], r[1], r[2]))
            want += [r + ("test" if start <= i <= stop else "base",) for i, r in enumerate(mine, 1)]
        got = holdout_per_user(df, "user_id", order, start, stop)
        assert Counter(map(tuple, got.collect())) == Counter(want)
    assert "WindowGroupLimit" in got._jdf.queryExecution().executedPlan().toString()


def test_holdout_global_cap(spark):
    rows = [(u, m, 3, 100 * u + m) for u in (1, 2, 3) for m in range(4)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")
    order = [F.col("rated_at"), F.col("movie_id"), F.col("rating")]
    got = holdout_per_user(df, "user_id", order, 1, 3, max_test=5)
    tested = sorted((r["user_id"], r["movie_id"]) for r in got.where("split = 'test'").collect())
    assert tested == [(1, 0), (1, 1), (1, 2), (2, 0), (2, 1)]
    assert got.count() == len(rows)


def test_sql_over_views_and_mark_matches(spark):
    people = spark.createDataFrame([(1, 12), (2, 13), (3, 19), (4, 20), (5, None)], "id long, age int")
    teens = sql_over_views(spark, "SELECT id FROM p WHERE age BETWEEN 13 AND 19", p=people)
    assert sorted(r["id"] for r in teens.collect()) == [2, 3]
    other = spark.createDataFrame([(2,), (2,), (4,), (9,)], "id long")
    marked = mark_matches(people, other, "id", F.col("age") < 20)
    got = sorted((r["id"], r["matched"]) for r in marked.collect())
    assert got == [(1, False), (2, True), (3, False), (4, False), (5, False)]


def test_kfold_sizes(spark):
    df = spark.range(11).select(F.col("id").alias("t"))
    got = kfold_split(df, [F.col("t")], 5)
    sizes = [r["count"] for r in got.groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == [3, 2, 2, 2, 2]
    first = [r["t"] for r in got.where("fold = 1").orderBy("t").collect()]
    assert first == [0, 1, 2]


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("x"))
    a = keyed_split(df, ["k"], seed=3)
    b = keyed_split(df.repartition(13), ["k"], seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n_test = a.where("side = 'test'").count()
    assert abs(n_test - 2500) <= 3 * math.sqrt(5000)
