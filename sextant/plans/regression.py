"""One-feature linear regression: a repeatable random split, an elastic-net
fit (regularisation 0.3, mixing 0.8, at most 100 iterations, tolerance 1e-6,
standardised) and predictions for the held-out points.

The jobs take a DataFrame of points with a feature column ``x``, a ``label``
column and key columns that identify each point; the split hashes the keys,
so a point's side never depends on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.operators.models import coefficients, fit_elastic_net
from sextant.operators.splits import keyed_split

SPLIT_SEED = 7


def random_split(
    points: DataFrame,
    key: Sequence[str],
    weights: Sequence[float] = (0.5, 0.5),
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Every point with side 'train' or 'test'."""
    return keyed_split(points, key, weights, seed, ("train", "test"), "side").select(
        "x", "label", "side"
    )


def regression_coefficients(points: DataFrame) -> DataFrame:
    """Slope and intercept of the elastic net fitted to all points."""
    model = fit_elastic_net(points.select("x", "label"), ["x"])
    (slope,), intercept = coefficients(model)
    return points.sparkSession.createDataFrame(
        [(float(slope), float(intercept))], "slope double, intercept double"
    )


def linear_regression_predictions(
    points: DataFrame, key: Sequence[str], seed: int = SPLIT_SEED
) -> DataFrame:
    """Fit on a random half of the points and predict the other half as
    ``intercept + slope * x`` (NULL for a point without x)."""
    sides = keyed_split(points, key, (0.5, 0.5), seed, ("train", "test"), "side")
    model = fit_elastic_net(sides.where(F.col("side") == "train").select("x", "label"), ["x"])
    (slope,), intercept = coefficients(model)
    test = sides.where(F.col("side") == "test")
    return test.select("x", "label", (F.lit(intercept) + F.lit(slope) * F.col("x")).alias("prediction"))
