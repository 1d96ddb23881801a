"""Assign tokens to risk tiers by k-means clustering on their shares of warning and critical readings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.functions.bands import peg_status
from parwatch.sources import scratch

TIERS = 4

_MAX_STARTS = 50
_MAX_STEPS = 300
_SHARE_COLUMNS = ("warning_share", "critical_share")


def token_risk_clusters(prices: DataFrame, tiers: int = TIERS) -> DataFrame:
    """Return each token's warning and critical shares, tier and nearest centroid. Tier 1 is least often critical."""
    shares = (
        F.avg((peg_status() == name.removesuffix("_share")).cast("int")).alias(name)
        for name in _SHARE_COLUMNS
    )
    points = scratch.materialize(
        prices.dropna(subset=["token", "price"]).groupBy("token").agg(*shares), "shares"
    )
    centroids = sorted(
        _fit_centroids(points, tiers), key=lambda centroid: centroid[::-1]
    )
    candidates = (
        f"struct(hypot(warning_share - {warning}D, critical_share - {critical}D) AS distance, {tier} AS tier, "
        f"{warning}D AS centre_warning, {critical}D AS centre_critical)"
        for tier, (warning, critical) in enumerate(centroids or [(0.0, 0.0)], start=1)
    )
    nearest = F.array_min(F.array(*map(F.expr, candidates)))
    return (
        points.withColumn("nearest", nearest)
        .select("token", *_SHARE_COLUMNS, "nearest.*")
        .drop("distance")
    )


def _fit_centroids(points: DataFrame, tiers: int) -> list[tuple[float, float]]:
    """Return the centroids of the first acceptable k-means fit, or raise ``ArithmeticError`` if no seed gives one.

    A fit must converge, have no empty clusters, and have a cost of at most half the total sum of squares.
    """
    distinct_points = points.select(*_SHARE_COLUMNS).distinct().take(tiers + 1)
    if len(distinct_points) <= tiers:
        return [tuple(point) for point in distinct_points]

    total_sum_of_squares = points.agg(
        F.expr("count(*) * (var_pop(warning_share) + var_pop(critical_share))")
    ).first()[0]
    features = points.select(
        array_to_vector(F.array(*_SHARE_COLUMNS)).alias("features")
    )
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=tiers, seed=seed, initSteps=3, tol=1e-6, maxIter=_MAX_STEPS
        ).fit(features)
        is_good_fit = (
            model.summary.numIter < _MAX_STEPS
            and model.summary.trainingCost <= total_sum_of_squares / 2
        )
        if (
            is_good_fit
            and sum(size > 0 for size in model.summary.clusterSizes) == tiers
        ):
            return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    raise ArithmeticError(
        f"None of {_MAX_STARTS} starts gave {tiers} clusters that halve the scatter"
    )
