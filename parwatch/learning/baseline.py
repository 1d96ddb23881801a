"""Per-token baseline estimation by sigma clipping: iteratively remove outliers and refit."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.config import OUTLIER_ZSCORE
from parwatch.functions.bands import ROUNDING_MARGIN, deviation
from parwatch.operators.medians import group_medians
from parwatch.operators.skew import join_null_safe, exceeds_group_limit, route_by_skew
from parwatch.sources import scratch

MAX_PASSES = 10

_CUTOFF = OUTLIER_ZSCORE + ROUNDING_MARGIN
_BASELINE_FIELDS = {
    "passes": "int",
    "kept_rows": "bigint",
    "removed_rows": "bigint",
    "baseline_mean": "double",
    "baseline_stddev": "double",
}


def sigma_clipped_baseline(
    prices: DataFrame, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Compute the mean and standard deviation of each token's peg deviations after two-sigma clipping.

    Prices are discrete, so each token is first aggregated to distinct values and their counts. If those fit within
    the group limit, all passes run in a single task. Otherwise each pass is a distributed aggregation.
    """
    aggregated = (
        prices.dropna(subset=["token", "price"])
        .groupBy("token", deviation().alias("value"))
        .count()
    )
    value_counts = scratch.materialize(aggregated, "values")
    return route_by_skew(
        value_counts,
        "token",
        usual=lambda df: _clip_in_tasks(df, max_passes),
        general=lambda df: _clip_by_aggregates(df, max_passes),
        unless=exceeds_group_limit(value_counts),
    )


def _clip_in_tasks(value_counts: DataFrame, max_passes: int) -> DataFrame:
    @F.pandas_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _BASELINE_FIELDS.items())
    )
    def clip_udf(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        baselines = [
            _sigma_clip(*group, max_passes)
            for group in zip(values, counts, strict=True)
        ]
        return pd.DataFrame(baselines, columns=list(_BASELINE_FIELDS))

    grouped = value_counts.groupBy("token").agg(
        F.sort_array(F.collect_list(F.struct("value", "count"))).alias("values")
    )
    return grouped.select(
        "token", clip_udf("values.value", "values.count").alias("fit")
    ).select("token", "fit.*")


def _sigma_clip(
    values: np.ndarray, counts: np.ndarray, max_passes: int
) -> tuple[int, int, int, float, float]:
    total = counts.sum()
    for passes in range(max_passes + 1):
        mode = values[counts.argmax()]
        shift = np.average(values - mode, weights=counts)
        distances = np.abs((values - mode) - shift)
        stddev = math.sqrt(np.average(distances**2, weights=counts))
        inlier_mask = distances < _CUTOFF * stddev
        if passes == max_passes or stddev == 0 or inlier_mask.all():
            return passes, counts.sum(), total - counts.sum(), mode + shift, stddev
        values = values[inlier_mask]
        counts = counts[inlier_mask]


def _clip_by_aggregates(value_counts: DataFrame, max_passes: int) -> DataFrame:
    """Run sigma clipping as distributed aggregations.

    Inliers always form an interval, so each pass only narrows the bounds stored in one row per token.
    """
    # Centre values on the token's median, which is close to the mean in every pass. This avoids catastrophic
    # cancellation in the variance, so each pass needs only one aggregation.
    medians = scratch.materialize(
        group_medians(value_counts, ["token"], "value", "median", "count"), "medians"
    )
    centred = join_null_safe(value_counts, medians, ["token"]).withColumn(
        "offset", F.col("value") - F.col("median")
    )
    offsets = scratch.materialize(centred.select("token", "offset", "count"), "offsets")
    totals = medians.join(
        offsets.groupBy("token").agg(F.sum("count").alias("total")), "token"
    )
    initial_bounds = totals.withColumns(
        {"low": F.lit(-math.inf), "high": F.lit(math.inf), "passes": F.lit(0)}
    )

    half_width = _CUTOFF * F.col("baseline_stddev")
    low = F.col("shift") - half_width
    high = F.col("shift") + half_width
    has_outliers = (half_width > 0) & (
        (F.col("least") <= low) | (F.col("greatest") >= high)
    )
    updated_bounds = {
        "low": F.greatest("low", F.when(has_outliers, low)),
        "high": F.least("high", F.when(has_outliers, high)),
        "passes": F.col("passes") + has_outliers.cast("int"),
    }
    stats = _fit_intervals(offsets, initial_bounds)
    for _ in range(max_passes):
        if stats.where(has_outliers).isEmpty():
            break
        stats = _fit_intervals(
            offsets, stats.withColumns(updated_bounds).select(initial_bounds.columns)
        )
    derived = {
        "removed_rows": F.col("total") - F.col("kept_rows"),
        "baseline_mean": F.col("median") + F.col("shift"),
    }
    return stats.withColumns(derived).select("token", *_BASELINE_FIELDS)


def _fit_intervals(offsets: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation of the offsets within each token's interval."""
    mean = "sum(count * offset) / sum(count)"
    mean_square = "sum(count * offset * offset) / sum(count)"
    aggregates = (
        "sum(count) AS kept_rows",
        "min(offset) AS least",
        "max(offset) AS greatest",
        f"{mean} AS shift",
        f"if(min(offset) = max(offset), 0D, sqrt({mean_square} - pow({mean}, 2))) AS baseline_stddev",
    )
    inliers = join_null_safe(offsets, intervals, ["token"]).where(
        "offset > low AND offset < high"
    )
    return scratch.materialize(
        inliers.groupBy(*intervals.columns).agg(*map(F.expr, aggregates)), "baselines"
    )
