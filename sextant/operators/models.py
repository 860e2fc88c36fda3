"""MLlib models: one-feature elastic-net regression and explicit-feedback ALS."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.operators.splits import global_index


def fit_elastic_net(
    train: DataFrame,
    features: list[str],
    label: str = "label",
    reg: float = 0.3,
    mixing: float = 0.8,
    max_iter: int = 100,
    tol: float = 1e-6,
) -> PipelineModel:
    """Assemble ``features`` and fit a standardised elastic-net regression on
    the rows whose features and label are all present.

    The normal-equation solver reads the data once to form the small Gram
    matrix and then optimises on the driver (with OWL-QN for the L1 part),
    instead of one pass over the data per iteration; it suits models with a
    few thousand features at most.
    """
    train = train.dropna(subset=[*features, label])
    assembler = VectorAssembler(inputCols=features, outputCol="_features")
    lr = LinearRegression(
        featuresCol="_features",
        labelCol=label,
        predictionCol="prediction",
        regParam=reg,
        elasticNetParam=mixing,
        maxIter=max_iter,
        tol=tol,
        standardization=True,
        solver="normal",
    )
    return Pipeline(stages=[assembler, lr]).fit(train)


def coefficients(model: PipelineModel) -> tuple[list[float], float]:
    lr = model.stages[-1]
    return list(lr.coefficients.toArray()), float(lr.intercept)


def long_ids(df: DataFrame, columns: Sequence[str]) -> dict[str, DataFrame]:
    """For every column whose ids don't all fit in 32 bits, a table of its ids with
    numbers from 0 in the same order: ``_id`` and ``_number``."""
    ends = df.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in columns for f in (F.min, F.max)]).first()
    long = [c for c in columns if (ends[f"{c}_min"] or 0) < -(2**31) or (ends[f"{c}_max"] or 0) >= 2**31]
    ids = {c: df.select(F.col(c).alias("_id")).where(F.col("_id").isNotNull()).distinct() for c in long}
    return {c: global_index(x, [F.col("_id")]).select("_id", F.col("_idx").cast("int").alias("_number")) for c, x in ids.items()}


def number_ids(df: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """``df`` with the numbers of :func:`long_ids` in place of ids; null for unknown ones."""
    columns = df.columns
    for c, numbers in ids.items():
        df = df.join(numbers, F.col(c) == F.col("_id"), "left").drop(c, "_id").withColumnRenamed("_number", c)
    return df.select(*columns)


def restore_ids(df: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ids in place of their numbers."""
    columns = df.columns
    for c, numbers in ids.items():
        df = df.join(numbers, F.col(c) == F.col("_number")).drop(c, "_number").withColumnRenamed("_id", c)
    return df.select(*columns)


def fit_als(
    ratings: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
    rank: int = 10,
    max_iter: int = 5,
    reg: float = 0.01,
    seed: int = 17,
    blocks: int = 10,
) -> ALSModel:
    """Explicit-feedback alternating least squares; ids must fit in 32 bits (see
    :func:`long_ids` for others).

    Users and items are split into ``blocks`` blocks each.  The number changes
    the fitted factors slightly, so it doesn't follow the cluster; raise it for
    more users than ten tasks can hold.
    """
    als = ALS(
        userCol=user,
        itemCol=item,
        ratingCol=rating,
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        seed=seed,
        coldStartStrategy="drop",
        implicitPrefs=False,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    )
    return als.fit(ratings.select(user, item, F.col(rating).cast("float").alias(rating)))


def top_items(
    model: ALSModel, k: int, user: str = "user_id", item: str = "movie_id", users: DataFrame | None = None
) -> DataFrame:
    """(user, rank, item, score) of the ``k`` best items of every user, or of
    the known ones among ``users`` only."""
    recs = model.recommendForAllUsers(k) if users is None else model.recommendForUserSubset(users, k)
    return recs.select(
        F.col(user).cast("bigint").alias(user),
        F.posexplode("recommendations").alias("_pos", "_rec"),
    ).select(
        user,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col(f"_rec.{item}").cast("bigint").alias(item),
        F.col("_rec.rating").cast("float").alias("score"),
    )


def rmse(model: ALSModel, test: DataFrame, rating: str = "rating") -> DataFrame:
    """Root mean squared error of the model on ``test`` with the counts of
    test rows and of rows the model could score (known user and item)."""
    scored = model.copy().setColdStartStrategy("nan").transform(test)
    known = ~F.isnan(F.col("prediction"))
    err = F.col("prediction") - F.col(rating).cast("double")
    return scored.agg(
        F.sqrt(F.avg(F.when(known, err * err))).alias("rmse"),
        F.count(F.lit(1)).alias("test_rows"),
        F.count(F.when(known, 1)).alias("scored_rows"),
    )
