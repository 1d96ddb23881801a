"""Population and sample z-scores of each reading over its token's trailing 24-hour window."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.config import MIN_OBSERVATIONS
from parwatch.functions.bands import deviation, zscore_status
from parwatch.operators.rolling import frame_stddev, frame_zscore, with_frames


def population_zscores(
    prices: DataFrame, min_observations: int = MIN_OBSERVATIONS, by_day: bool = False
) -> DataFrame:
    """Compute z-scores using the population standard deviation.

    Rows with fewer than ``min_observations`` rows in their frame are dropped, but still count in later frames.
    A zero-variance frame gives a null z-score. ``by_day`` controls partitioning as in ``with_frames``.
    """
    frame_stats = with_frames(prices, by_day=by_day).filter(
        F.col("frame_rows") >= min_observations
    )
    return frame_stats.select(
        "token",
        "timestamp",
        "price",
        deviation().alias("deviation_from_peg"),
        F.col("frame_mean").alias("rolling_mean_24h"),
        frame_stddev().alias("rolling_stddev_24h"),
        F.col("frame_rows").alias("observations_24h"),
        frame_zscore().alias("zscore"),
    ).withColumn("zscore_status", zscore_status(F.col("zscore")))


def sample_zscores(prices: DataFrame, by_day: bool = False) -> DataFrame:
    """Compute sample z-scores for all rows. The z-score is 0 where the standard deviation is 0 or undefined."""
    return sample_zscores_of_frames(with_frames(prices, by_day=by_day))


def sample_zscores_of_frames(frame_stats: DataFrame) -> DataFrame:
    """Compute ``sample_zscores`` for rows that already have frame statistics columns."""
    return frame_stats.select(
        "timestamp",
        "token",
        "price",
        deviation().alias("deviation_from_peg"),
        F.col("frame_mean").alias("rolling_mean_24h"),
        frame_stddev(sample=True).alias("rolling_stddev_24h"),
        sample_zscore().alias("zscore"),
    ).withColumn("zscore_status", zscore_status(F.col("zscore")))


def sample_zscore() -> Column:
    """Return the sample z-score expression. Requires the frame statistics columns."""
    return F.when(frame_stddev(sample=True) > 0, frame_zscore(sample=True)).otherwise(
        0.0
    )


VARIANTS: dict[str, Callable[..., DataFrame]] = {
    "population": population_zscores,
    "sample": sample_zscores,
}
