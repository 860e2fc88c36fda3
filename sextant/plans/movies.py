"""Movie ratings: popularity, titles, item-to-item similarity, neighbours,
holdout and k-fold splits, distinct raters and ALS recommendations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.operators.models import fit_als, long_ids, number_ids, restore_ids, rmse, top_items
from sextant.operators.relational import attach_names, top_k, top_k_per_group, value_counts
from sextant.operators.similarity import (
    neighbour_order,
    item_similarity,
    neighbours_of,
    neighbours_of_items,
    strong,
    top_neighbours,
)
from sextant.operators.splits import holdout_per_user, kfold_split
from sextant.session import run_dir
from sextant.sources.delimited import read_delimited, read_lookup
from sextant.sources.schemas import RATINGS
from sextant.sources.tables import read_table

def rating_order() -> list:
    """A user's ratings by time, then movie, then rating."""
    return [F.col("rated_at"), F.col("movie_id"), F.col("rating")]


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """movie_id to title; ids are unique, titles may be NULL."""
    return read_table(spark, data_dir, "movie_titles").select("movie_id", "title")


def ratings_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ratings per star value."""
    return value_counts(ratings(spark, data_dir), "rating").orderBy("rating")


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(ratings(spark, data_dir), "movie_id")


def popular_movies_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie with its title, least rated first.  Counting happens
    before the titles are attached, so the join sees one row per movie."""
    named = attach_names(rating_counts(spark, data_dir), titles(spark, data_dir), "movie_id")
    return named.select("movie_id", "title", "n").orderBy("n", "movie_id")


def top_popular_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most rated movies with titles, ranked from 1."""
    best = top_k(rating_counts(spark, data_dir), [F.col("n").desc(), F.col("movie_id").asc()], k)
    named = attach_names(best, titles(spark, data_dir), "movie_id")
    return named.select("rank", "movie_id", "title", "n").orderBy("rank")


def attach_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its movie title (NULL when unknown)."""
    return attach_names(ratings(spark, data_dir), titles(spark, data_dir), "movie_id").select(
        "user_id", "movie_id", "rating", "rated_at", "title"
    )


def movie_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every movie pair over the users who rated both."""
    return item_similarity(ratings(spark, data_dir))


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    movie_id: int = 1,
    min_score: float = 0.97,
    min_pairs: int = 50,
    k: int = 10,
) -> DataFrame:
    """The ``k`` movies most similar to ``movie_id`` above both thresholds."""
    scores = neighbours_of(ratings(spark, data_dir), movie_id).withColumnRenamed(
        "neighbour", "neighbour_id"
    )
    kept = strong(scores, min_score, min_pairs).withColumnRenamed("num_pairs", "strength")
    best = top_k(kept, neighbour_order(), k)
    named = attach_names(
        best.withColumnRenamed("neighbour_id", "movie_id"), titles(spark, data_dir), "movie_id"
    )
    return named.select("rank", "movie_id", "title", "score", "strength").orderBy("rank")


def similar_movies_cluster(spark: SparkSession, data_dir: str, movie_id: int = 1) -> DataFrame:
    """As :func:`similar_movies` with the large-data support of 1000 pairs
    and the fifty best neighbours."""
    return similar_movies(spark, data_dir, movie_id, min_score=0.97, min_pairs=1000, k=50)


def all_movie_neighbours(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 0.97,
    min_pairs: int = 50,
    k: int = 10,
) -> DataFrame:
    """For every movie, its ``k`` most similar movies above both thresholds."""
    pairs = strong(item_similarity(ratings(spark, data_dir), min_pairs=min_pairs), min_score, min_pairs)
    return name_neighbours(top_neighbours(pairs, k), titles(spark, data_dir))


def name_neighbours(best: DataFrame, names: DataFrame) -> DataFrame:
    """Ranked neighbours with their titles."""
    named = names.select(F.col("movie_id").alias("neighbour_id"), F.col("title").alias("neighbour_title"))
    return attach_names(best, named, "neighbour_id").select(
        "movie_id", "rank", "neighbour_id", "neighbour_title", "score", "strength"
    )


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++).

    A 1.5% relative standard deviation keeps 95% of the estimates within
    about 3% of the true count with a 6 KB sketch per movie and task,
    whatever the skew; 1% would double the sketch for every movie."""
    return ratings(spark, data_dir).groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd=0.015).alias("raters")
    )


def ratings_holdout_split(
    spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10
) -> DataFrame:
    """Each user's first ten ratings (by time, movie, rating) as 'test', the
    rest as 'base'."""
    return holdout_per_user(ratings(spark, data_dir), "user_id", rating_order(), start, stop)


def ratings_kfold_split(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """All ratings in time order cut into ``k`` contiguous folds."""
    order = [F.col("rated_at"), F.col("user_id"), F.col("movie_id"), F.col("rating")]
    return kfold_split(ratings(spark, data_dir), order, k)


def movie_recommendations_als(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` recommendations of every user from ALS (rank 10, 5
    iterations, regularisation 0.01) fitted to all ratings, with titles."""
    rated = ratings(spark, data_dir)
    ids = long_ids(rated, ["user_id", "movie_id"])
    recs = restore_ids(top_items(fit_als(number_ids(rated, ids)), k), ids)
    return attach_names(recs, titles(spark, data_dir), "movie_id").select(
        "user_id", "rank", "movie_id", "title", "score"
    )


def movie_recommendations_for_users(
    spark: SparkSession, data_dir: str, user_ids: Sequence[int] = (1, 2, 3, -1), k: int = 10
) -> DataFrame:
    """Top ``k`` recommendations of the listed users only, from the same model.
    Unknown users give no rows."""
    users = spark.createDataFrame([(u,) for u in dict.fromkeys(user_ids)], "user_id bigint")
    rated = ratings(spark, data_dir)
    ids = long_ids(rated, ["user_id", "movie_id"])
    users = number_ids(users, {c: x for c, x in ids.items() if c == "user_id"}).dropna()
    recs = restore_ids(top_items(fit_als(number_ids(rated, ids)), k, users=users), ids)
    return attach_names(recs, titles(spark, data_dir), "movie_id").select(
        "user_id", "rank", "movie_id", "title", "score"
    )


def similar_movies_by_title(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] | None = None,
    min_score: float = 0.97,
    min_pairs: int = 50,
    k: int = 10,
) -> DataFrame:
    """The neighbours of every movie with one of the given titles, by default
    those of the ten most rated movies.  A title that two movies share names
    both; unknown titles give no rows."""
    movies = titles(spark, data_dir)
    if names is None:
        wanted = top_popular_movies(spark, data_dir).select("title")
    else:
        wanted = spark.createDataFrame([(n,) for n in names], "title string")
    named = movies.join(wanted, "title", "left_semi")
    scores = neighbours_of_items(ratings(spark, data_dir), named.select("movie_id"))
    kept = strong(scores, min_score, min_pairs).withColumnRenamed("num_pairs", "strength")
    best = name_neighbours(top_k_per_group(kept, ["movie_id"], neighbour_order(), k), movies)
    return best.join(named, "movie_id").select(
        "title", "movie_id", "rank", "neighbour_id", "neighbour_title", "score", "strength"
    )


def load_ratings(spark: SparkSession, tabbed: str, coloned: str, out_dir: str | None = None) -> DataFrame:
    """Read rating files in both published layouts, tab-separated and
    '::'-separated, into one typed table; returns the table."""
    out = out_dir or run_dir(spark, "ratings_file_load")
    rows = read_delimited(spark, tabbed, RATINGS, sep="\t").unionByName(read_delimited(spark, coloned, RATINGS, sep="::"))
    rows.write.mode("errorifexists").parquet(f"{out}/ratings")
    return spark.read.schema(RATINGS).parquet(f"{out}/ratings")


def als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on each user's base ratings and report the root mean squared
    error on the held-out first ten ratings per user, with the number of test
    rows and of test rows the model could score."""
    rated = ratings(spark, data_dir)
    rated = number_ids(rated, long_ids(rated, ["user_id", "movie_id"]))  # numbers keep the order of ids
    split = holdout_per_user(rated, "user_id", rating_order())
    model = fit_als(split.where(F.col("split") == "base"))
    return rmse(model, split.where(F.col("split") == "test"))


def recommender_cross_validation(
    spark: SparkSession, data_dir: str, regularisations: Sequence[float] = (0.01, 0.1, 0.3), folds: int = 5
) -> DataFrame:
    """Error of the recommender for each regularisation by cross-validation, beside
    that of predicting the mean rating, with the best one chosen.

    The fold of a rating follows from its time, so copies of a rating are never on
    both sides.  Only ratings whose user and movie the other folds know are
    predicted.
    """
    rated = ratings(spark, data_dir)
    ids = long_ids(rated, ["user_id", "movie_id"])
    if ids:  # numbered once, not for each of the fits
        rated = number_ids(rated, ids).checkpoint()
    rated = rated.withColumn("fold", F.pmod("rated_at", F.lit(folds)))
    errors = []
    for fold in range(folds):
        base, test = rated.where(F.col("fold") != fold), rated.where(F.col("fold") == fold)
        mean = base.agg(F.avg("rating")).first()[0] or 0.0
        for reg in regularisations:
            # unknown users and movies drop out of the prediction
            scored = fit_als(base, reg=reg).transform(test)
            square = lambda guess: F.sum(F.pow(guess - F.col("rating"), F.lit(2)))
            sums = scored.agg(F.count(F.lit(1)).alias("n"), square(F.col("prediction")).alias("error"), square(F.lit(mean)).alias("baseline"))
            errors.append(sums.select(F.lit(float(reg)).alias("regularisation"), "*"))
    total = reduce(DataFrame.unionByName, errors).groupBy("regularisation").agg(*[F.sum(c).alias(c) for c in ("n", "error", "baseline")])
    report = total.select("regularisation", "n", F.sqrt(F.col("error") / F.col("n")).alias("rmse"), F.sqrt(F.col("baseline") / F.col("n")).alias("baseline_rmse"))
    best = Window.orderBy("rmse", F.desc("regularisation"))  # a row per regularisation
    return report.withColumn("chosen", F.row_number().over(best) == 1)


def load_movie_titles(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read ``movie_id|title|...`` lines (Latin-1 by default) into an
    id-to-title lookup, skipping lines without a title."""
    return read_lookup(spark, path, "movie_id", "title", sep="|", encoding=encoding)


# ------------------------------------------------------ expected-result SQL

RATINGS_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY rating"

POPULAR_MOVIES_NAMED_SQL = """
SELECT r.movie_id, t.title, count(*) AS n
FROM ratings r LEFT JOIN movie_titles t ON r.movie_id = t.movie_id
GROUP BY r.movie_id, t.title ORDER BY n, r.movie_id
"""

TOP_POPULAR_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id),
r AS (SELECT movie_id, n, CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank FROM c)
SELECT r.rank, r.movie_id, t.title, r.n
FROM r LEFT JOIN movie_titles t ON r.movie_id = t.movie_id
WHERE r.rank <= 10 ORDER BY r.rank
"""

ATTACH_MOVIE_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, t.title
FROM ratings r LEFT JOIN movie_titles t ON r.movie_id = t.movie_id
"""

MOVIE_PAIR_SIMILARITY_SQL = """
SELECT a.movie_id AS movie1, b.movie_id AS movie2,
       least(1, sum(a.rating * b.rating) / sqrt(sum(a.rating * a.rating) * sum(b.rating * b.rating))) AS score,
       count(*) AS num_pairs
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id
"""

_NEIGHBOURS = """
WITH p AS (
  SELECT a.movie_id AS movie1, b.movie_id AS movie2,
         least(1, sum(a.rating * b.rating) / sqrt(sum(a.rating * a.rating) * sum(b.rating * b.rating))) AS score,
         count(*) AS num_pairs
  FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY a.movie_id, b.movie_id),
s AS (SELECT * FROM p WHERE score > {min_score} AND num_pairs > {min_pairs}),
both_sides AS (
  SELECT movie1 AS movie_id, movie2 AS neighbour_id, score, num_pairs AS strength FROM s
  UNION ALL
  SELECT movie2 AS movie_id, movie1 AS neighbour_id, score, num_pairs AS strength FROM s),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie_id
                 ORDER BY score DESC, strength DESC, neighbour_id) AS INTEGER) AS rank
  FROM both_sides)
"""

SIMILAR_MOVIES_SQL = _NEIGHBOURS.format(min_score=0.97, min_pairs=50) + """
SELECT r.rank, r.neighbour_id AS movie_id, t.title, r.score, r.strength
FROM ranked r LEFT JOIN movie_titles t ON r.neighbour_id = t.movie_id
WHERE r.movie_id = 1 AND r.rank <= 10 ORDER BY r.rank
"""

SIMILAR_MOVIES_CLUSTER_SQL = _NEIGHBOURS.format(min_score=0.97, min_pairs=1000) + """
SELECT r.rank, r.neighbour_id AS movie_id, t.title, r.score, r.strength
FROM ranked r LEFT JOIN movie_titles t ON r.neighbour_id = t.movie_id
WHERE r.movie_id = 1 AND r.rank <= 50 ORDER BY r.rank
"""

ALL_MOVIE_NEIGHBOURS_SQL = _NEIGHBOURS.format(min_score=0.97, min_pairs=50) + """
SELECT r.movie_id, r.rank, r.neighbour_id, t.title AS neighbour_title, r.score, r.strength
FROM ranked r LEFT JOIN movie_titles t ON r.neighbour_id = t.movie_id
WHERE r.rank <= 10
"""

SIMILAR_MOVIES_BY_TITLE_SQL = _NEIGHBOURS.format(min_score=0.97, min_pairs=50) + """,
popular AS (SELECT movie_id FROM ratings GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 10),
named AS (SELECT movie_id, title FROM movie_titles
          WHERE title IN (SELECT title FROM movie_titles JOIN popular USING (movie_id) WHERE title IS NOT NULL))
SELECT n.title, r.movie_id, r.rank, r.neighbour_id, t.title AS neighbour_title, r.score, r.strength
FROM ranked r JOIN named n ON r.movie_id = n.movie_id LEFT JOIN movie_titles t ON r.neighbour_id = t.movie_id
WHERE r.rank <= 10
"""

MOVIE_TITLES_WITH_TITLE_SQL = "SELECT movie_id, title FROM movie_titles WHERE title IS NOT NULL"

RATINGS_HOLDOUT_SPLIT_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating)
                 BETWEEN 1 AND 10 THEN 'test' ELSE 'base' END AS split
FROM ratings
"""

RATINGS_KFOLD_SPLIT_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CAST(ntile(5) OVER (ORDER BY rated_at, user_id, movie_id, rating) AS INTEGER) AS fold
FROM ratings
"""
