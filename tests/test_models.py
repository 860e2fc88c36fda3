"""Regression and ALS: the fitted elastic net equals its closed form, the
split is repeatable and complete, and recommendations obey their laws."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sextant.plans import movies, stocks, weblogs
from sextant.plans.regression import (
    linear_regression_predictions,
    random_split,
    regression_coefficients,
)


def _points(spark, data_dir):
    li = spark.read.parquet(os.path.join(data_dir, "lineitem.parquet"))
    return li.select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice",
        F.col("l_quantity").alias("x"),
        (F.lit(3.0) - 0.5 * F.col("l_quantity") + 100 * F.col("l_discount")).alias("label"),
    )


LONG_USER, LONG_MOVIE = 10**12, -(10**11)
KEY = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice"]


def closed_form(points: DataFrame, reg: float = 0.3, mixing: float = 0.8) -> DataFrame:
    """The elastic-net solution for one standardised feature, from moments:
    ``w = sign(r) * max(|r| - reg*mixing/sy, 0) / (1 + reg*(1-mixing)/sy) * sy/sx``
    and ``b = mean(label) - w * mean(x)``."""
    m = points.dropna(subset=["x", "label"]).agg(
        F.corr("x", "label").alias("r"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("label").alias("sy"),
        F.avg("x").alias("mx"),
        F.avg("label").alias("my"),
    )
    r, sx, sy = F.col("r"), F.col("sx"), F.col("sy")
    w = (
        F.signum(r)
        * F.greatest(F.abs(r) - F.lit(reg * mixing) / sy, F.lit(0.0))
        / (1 + F.lit(reg * (1 - mixing)) / sy)
        * sy
        / sx
    )
    return m.select(w.alias("slope"), (F.col("my") - w * F.col("mx")).alias("intercept"))


def test_fit_matches_closed_form(spark, sf_small):
    pts = _points(spark, sf_small)
    fit = regression_coefficients(pts).first()
    exact = closed_form(pts).first()
    assert math.isclose(fit["slope"], exact["slope"], rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(fit["intercept"], exact["intercept"], rel_tol=1e-6, abs_tol=1e-9)


def test_split_and_predictions(spark, sf_small):
    pts = _points(spark, sf_small)
    n = pts.count()
    sides = random_split(pts, KEY)
    again = random_split(pts.repartition(5), KEY)
    assert sorted(map(tuple, sides.collect())) == sorted(map(tuple, again.collect()))
    n_test = sides.where("side = 'test'").count()
    assert abs(n_test - n / 2) <= 3 * math.sqrt(n)
    pred = linear_regression_predictions(pts, KEY)
    assert pred.count() == n_test
    train = sides.where("side = 'train'").select("x", "label")
    exact = closed_form(train).first()
    row = pred.first()
    assert math.isclose(row["prediction"], exact["intercept"] + exact["slope"] * row["x"], rel_tol=1e-6)


def test_recommendation_laws(spark, sf_small):
    recs = movies.movie_recommendations_als(spark, sf_small)
    ratings = spark.read.parquet(os.path.join(sf_small, "ratings.parquet"))
    users = ratings.select("user_id").distinct().count()
    k = min(10, ratings.select("movie_id").distinct().count())
    assert recs.count() == users * k
    assert recs.select("user_id", "movie_id").distinct().count() == users * k
    w = Window.partitionBy("user_id").orderBy("rank")
    checked = recs.withColumn("prev", F.lag("score").over(w))
    assert checked.where(F.col("prev") < F.col("score")).count() == 0
    assert recs.groupBy("user_id").agg(F.max("rank").alias("m")).where(F.col("m") != k).count() == 0
    unknown = recs.join(ratings.select("movie_id").distinct(), "movie_id", "left_anti")
    assert unknown.count() == 0


def test_holdout_rmse_reports_error_and_counts(spark, sf_small):
    row = movies.als_holdout_rmse(spark, sf_small).first()
    assert row["test_rows"] > 0 and 0 < row["scored_rows"] <= row["test_rows"]
    assert row["rmse"] is not None and row["rmse"] > 0


def test_estimates_within_allowed_error(spark, sf_mid):
    from sextant.plans import stocks, weblogs

    ratings = spark.read.parquet(os.path.join(sf_mid, "ratings.parquet"))
    exact = ratings.groupBy("movie_id").agg(F.countDistinct("user_id").alias("e"))
    est = movies.approx_distinct_raters_per_movie(spark, sf_mid)
    err = exact.join(est, "movie_id").select((F.abs(F.col("raters") - F.col("e")) / F.col("e")).alias("r"))
    row = err.agg(F.max("r").alias("worst"), F.expr("percentile(r, 0.95)").alias("p95")).first()
    assert row["worst"] <= 0.2 and row["p95"] <= 0.05

    parsed = weblogs.access_log_parse(spark, sf_mid).where(
        (F.col("host") != "") & F.col("event_time").isNotNull()
    )
    exact = parsed.groupBy(F.window("event_time", "1 hour").start.alias("window_start")).agg(
        F.countDistinct("host").alias("e")
    )
    est = weblogs.approx_distinct_hosts_per_hour(spark, sf_mid)
    err = exact.join(est, "window_start").select((F.abs(F.col("hosts") - F.col("e")) / F.col("e")).alias("r"))
    assert err.agg(F.max("r")).first()[0] <= 0.15

    q = stocks.quotes(spark, sf_mid).where("series = 'EQ'").withColumn("year", stocks.year_of_trade())
    groups = q.groupBy("symbol", "year").agg(F.sort_array(F.collect_list("tottrdqty")).alias("v"))
    got = stocks.approx_daily_qty_quantiles(spark, sf_mid)
    for row in groups.join(got, ["symbol", "year"]).collect():
        n = len(row["v"])
        for p, name in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, x in enumerate(row["v"]) if x == row[name]]
            assert any(abs(r - math.ceil(p * n)) <= max(1, 0.01 * n) for r in ranks)


def test_recommendations_for_chosen_users(spark, sf_small):
    rows = movies.movie_recommendations_for_users(spark, sf_small, [1, 1, 2, -1]).collect()
    assert {r["user_id"] for r in rows} <= {1, 2} and rows
    assert movies.movie_recommendations_for_users(spark, sf_small, []).count() == 0
    for user in {r["user_id"] for r in rows}:
        own = sorted((r for r in rows if r["user_id"] == user), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert len({r["movie_id"] for r in own}) == 10
        assert all(a["score"] >= b["score"] for a, b in zip(own, own[1:]))


def test_preview_rows_come_from_the_liquid_day_screen(spark, sf_mid):
    preview, screen = stocks.liquid_days_preview(spark, sf_mid), stocks.liquid_days(spark, sf_mid)
    assert preview.count() == 25
    assert preview.exceptAll(screen).count() == 0


def test_cross_validation_counts_each_known_rating_once(spark, scratch_dir):
    rng = random.Random(1)
    # made-up ratings that follow the user's taste, and one of a user seen only once
    rows = [(u, m, 1 + (u + m) % 2 * 4, rng.randint(0, 999)) for u in range(30) for m in range(12)] + [(99, 1, 3, 5)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long").write.parquet(f"{scratch_dir}/ratings.parquet")
    got = movies.recommender_cross_validation(spark, scratch_dir, regularisations=(0.01, 5.0)).collect()
    assert {r["n"] for r in got} == {360} and len({r["baseline_rmse"] for r in got}) == 1
    best = next(r for r in got if r["chosen"])
    assert best["regularisation"] == 0.01 and best["rmse"] < 0.5 < best["baseline_rmse"] and sum(r["chosen"] for r in got) == 1


@pytest.fixture(scope="module")
def rated_films(spark, tmp_path_factory):
    """The same ratings twice: with small ids, and with ids beyond 32 bits."""
    rows = [(u, m, (u * m + u) % 5 + 1, (7 * u + 11 * m) % 31) for u in range(24) for m in range(30) if (u + 2 * m) % 3]
    folders = []
    for user, movie in ((0, 0), (LONG_USER, LONG_MOVIE)):
        d = str(tmp_path_factory.mktemp("films"))
        rated = [(u + user, m + movie, r, t) for u, m, r, t in rows]
        spark.createDataFrame(rated, "user_id long, movie_id long, rating int, rated_at long").write.parquet(f"{d}/ratings.parquet")
        films = [(m + movie, f"Film {m}") for m in range(30)]
        spark.createDataFrame(films, "movie_id long, title string").write.parquet(f"{d}/movie_titles.parquet")
        folders.append(d)
    return folders


def test_holdout_error_with_ids_beyond_32_bits(spark, rated_films):
    small, long = (movies.als_holdout_rmse(spark, d).first() for d in rated_films)
    assert long[1:] == small[1:] and math.isclose(long["rmse"], small["rmse"], rel_tol=1e-3)


def test_recommendations_with_ids_beyond_32_bits(spark, rated_films):
    small, long = (movies.movie_recommendations_als(spark, d).collect() for d in rated_films)
    want = {(r["user_id"] + LONG_USER, r["rank"], r["movie_id"] + LONG_MOVIE, r["title"]) for r in small}
    assert {tuple(r[:4]) for r in long} == want and len(long) == 240


def test_chosen_users_with_ids_beyond_32_bits(spark, rated_films):
    small = movies.movie_recommendations_for_users(spark, rated_films[0], [3, 5, -1]).collect()
    long = movies.movie_recommendations_for_users(spark, rated_films[1], [3 + LONG_USER, 5 + LONG_USER, -1]).collect()
    want = {(r["user_id"] + LONG_USER, r["rank"], r["movie_id"] + LONG_MOVIE, r["title"]) for r in small}
    assert {tuple(r[:4]) for r in long} == want and len(long) == 20


def test_cross_validation_with_ids_beyond_32_bits(spark, rated_films):
    small, long = (movies.recommender_cross_validation(spark, d, [0.1], folds=2).first() for d in rated_films)
    assert long["n"] == small["n"] and math.isclose(long["rmse"], small["rmse"], rel_tol=1e-3)
