"""Rolling statistics over each token's trailing window frame, in linear time regardless of data skew.

The frame of a row at second ``t`` contains its token's rows from ``t - seconds`` through ``t``. Null tokens form
one group, and a token's rows with a null timestamp form a separate frame.

Tokens use the single window in ``prefix_frames``, over raw rows or, if even a slot is too large for one task, over
per-second aggregates. Only tokens with a price out of range for exact sums fall back to ``summary_frames``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.config import ZSCORE_WINDOW_SECONDS
from parwatch.functions.bands import deviation
from parwatch.functions.clock import utc_date
from parwatch.operators import exact_sums, prefix_frames, summary_frames
from parwatch.operators.skew import (
    route_by_keys,
    profile_keys,
    exceeds_group_limit,
    task_count,
)


def with_frames(
    prices: DataFrame, frames: Mapping[str, int] | None = None, by_day: bool = False
) -> DataFrame:
    """Add rolling deviation statistics to each row, for frames given as ``{name: seconds}``.

    For the default name these are ``frame_rows`` (including null prices), ``frame_count``, ``frame_mean``,
    ``frame_offset`` (the row's difference from that mean) and ``frame_spread`` (the sum of squared differences
    from it). One aggregation runs eagerly to size the tasks and choose a strategy for each token.

    With ``by_day`` the output is laid out for writes partitioned by UTC date: for a large history each task holds
    only a few days, and rows are clustered by token within a task.
    """
    frames = frames or {"frame": ZSCORE_WINDOW_SECONDS}
    is_out_of_range = F.max(F.abs(deviation())) >= exact_sums.VALUE_LIMIT
    span = prefix_frames.span_index(F.col("timestamp"), frames)
    row_count, (fallback_tokens, out_of_range_tokens) = profile_keys(
        prices,
        "token",
        [exceeds_group_limit(prices) | is_out_of_range, is_out_of_range],
        [span],
    )
    tasks = task_count(prices.sparkSession, row_count)
    slotted_tokens = set()
    if fallback_tokens:
        slotted_tokens = prefix_frames.find_slottable_tokens(
            prices, frames, fallback_tokens - out_of_range_tokens
        )
        fallback_tokens -= slotted_tokens

    def with_preaggregated_frames(df: DataFrame) -> DataFrame:
        return route_by_keys(
            df,
            "token",
            out_of_range_tokens,
            usual=lambda in_range_df: prefix_frames.with_frames_by_second(
                in_range_df, frames, tasks
            ),
            general=lambda out_of_range_df: summary_frames.with_frames(
                out_of_range_df, frames
            ),
        )

    windowed = route_by_keys(
        prices,
        "token",
        fallback_tokens,
        usual=lambda df: prefix_frames.with_frames(
            df, frames, tasks, slotted_tokens, by_day
        ),
        general=lambda df: (
            _rebalance_by_day(with_preaggregated_frames(df))
            if by_day and tasks
            else with_preaggregated_frames(df)
        ),
    )
    return _rebalance_by_day(windowed) if by_day and not tasks else windowed


def frame_stddev(sample: bool = False, frame: str = "frame") -> Column:
    """Return the frame's standard deviation; null if it has no values, or fewer than two with ``sample``."""
    return F.sqrt(
        F.try_divide(f"{frame}_spread", F.col(f"{frame}_count") - int(sample))
    )


def frame_zscore(sample: bool = False, frame: str = "frame") -> Column:
    """Return the row's z-score within its frame; null if the frame has zero variance."""
    return F.try_divide(f"{frame}_offset", frame_stddev(sample, frame))


def rolling_statistics(
    prices: DataFrame, frame_seconds: int = ZSCORE_WINDOW_SECONDS
) -> DataFrame:
    """Return each row's rolling count and the mean, population stddev and sample stddev of its frame's deviations."""
    return with_frames(prices, {"frame": frame_seconds}).select(
        "token",
        "timestamp",
        "price",
        F.col("frame_rows").alias("rolling_count"),
        F.col("frame_mean").alias("rolling_mean"),
        frame_stddev().alias("rolling_stddev_pop"),
        frame_stddev(sample=True).alias("rolling_stddev_samp"),
    )


def _rebalance_by_day(df: DataFrame) -> DataFrame:
    with_day = df.withColumn("_day", utc_date(F.col("timestamp")))
    return (
        with_day.hint("rebalance", "_day")
        .sortWithinPartitions("_day", "token", "timestamp")
        .drop("_day")
    )
