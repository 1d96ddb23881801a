"""Deadband downsampling of price series for charts, keeping every tick within a tolerance of the plotted line.

A tick is retained when it differs from the last retained price (the anchor) by more than the tolerance. The
filter runs sequentially over a token's full history, because resetting it each day can retain far more ticks.

A history that is too large for one task can still be processed per day. For any starting anchor, the first tick
a day retains is a running high or low of that day, and determines which later ticks are retained. Each day
therefore lists these candidate ticks with their resulting end anchors. A sequential pass over these short lists
resolves each day's actual starting anchor, and the days are then downsampled independently.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.config import DAY
from parwatch.functions.clock import period_index
from parwatch.operators import series
from parwatch.operators.skew import exceeds_group_limit, route_by_skew

TOLERANCE = 0.0005


def downsample_prices(prices: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Retain each token's first and last tick, and every tick more than ``tolerance`` from the last retained one."""
    return route_by_skew(
        prices,
        "token",
        usual=lambda df: _downsample_by_token(df, tolerance),
        general=lambda df: _downsample_by_day(df, tolerance),
        unless=exceeds_group_limit(prices),
    )


def _downsample_by_token(prices: DataFrame, tolerance: float) -> DataFrame:
    def downsample_group(history: pa.Table) -> pa.Table:
        timestamps = history["timestamp"].to_numpy()
        values = history["price"].to_numpy()
        sort_indices = np.lexsort((values, timestamps))
        tick_indices = sort_indices[
            np.append(np.diff(timestamps[sort_indices]) > 0, True)
        ]
        return history.take(
            np.union1d(
                tick_indices[
                    _select_retained_indices(
                        values[tick_indices].tolist(), math.inf, tolerance
                    )
                ],
                tick_indices[-1:],
            )
        )

    readings = series.valid_readings(prices)
    return readings.groupBy("token").applyInArrow(downsample_group, readings.schema)


def _downsample_by_day(prices: DataFrame, tolerance: float) -> DataFrame:
    @F.pandas_udf("array<array<double>>")
    def compute_candidate_anchors(daily_prices: pd.Series) -> pd.Series:
        return daily_prices.map(
            lambda values: _candidate_end_anchors(values.tolist(), tolerance)
        )

    @F.pandas_udf("array<double>")
    def resolve_start_anchors(token_candidates: pd.Series) -> pd.Series:
        return token_candidates.map(
            lambda daily_candidates: _propagate_anchors(daily_candidates, tolerance)
        )

    @F.pandas_udf("array<int>")
    def find_retained_indices(daily_prices: pd.Series, anchors: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _select_retained_indices(values.tolist(), anchor, tolerance)
                for values, anchor in zip(daily_prices, anchors, strict=True)
            ]
        )

    daily_ticks = (
        series.ticks(prices)
        .groupBy("token", period_index(F.col("timestamp"), DAY).alias("day"))
        .agg(
            F.sort_array(F.collect_list(F.struct("timestamp", "price"))).alias("ticks")
        )
    )
    start_anchors = (
        daily_ticks.select(
            "token",
            F.struct(
                "day", compute_candidate_anchors("ticks.price").alias("outcomes")
            ).alias("summary"),
        )
        .groupBy("token")
        .agg(
            F.sort_array(F.collect_list("summary")).alias("history"),
            F.max("summary.day").alias("last_day"),
        )
        .select(
            "token",
            "last_day",
            F.col("history.day"),
            resolve_start_anchors("history.outcomes").alias("anchor"),
        )
        .select("token", "last_day", F.inline_outer(F.arrays_zip("day", "anchor")))
    )
    last_tick_index = F.when(
        F.col("day") == F.col("last_day"), F.array(F.size("ticks") - 1)
    ).otherwise(F.array())
    retained_indices = F.array_union(
        find_retained_indices("ticks.price", "anchor"), last_tick_index
    )
    ticks_with_indices = daily_ticks.join(start_anchors, ["token", "day"]).select(
        "token", "ticks", retained_indices.alias("kept")
    )
    return ticks_with_indices.select(
        "token", F.inline(F.transform("kept", lambda index: F.get("ticks", index)))
    )


def _select_retained_indices(
    prices: Sequence[float], anchor: float, tolerance: float
) -> list[int]:
    """Return the indices of the prices to retain, given a starting anchor."""
    indices = []
    for index, price in enumerate(prices):
        if abs(price - anchor) > tolerance:
            indices.append(index)
            anchor = price
    return indices


def _candidate_end_anchors(
    prices: Sequence[float], tolerance: float
) -> list[list[float]]:
    """Return each running high or low of a day in order, paired with the day's end anchor if that tick is retained."""
    end_anchors = list(prices)
    # Monotonic stacks of the indices of running highs (+1) and lows (-1) after the current index, nearest on top.
    extrema_stacks: dict[int, list[int]] = {+1: [], -1: []}
    for index in reversed(range(len(prices))):
        price = prices[index]
        if index and price == prices[index - 1]:
            continue
        breach_indices = []
        for sign, stack in extrema_stacks.items():
            breach_count = _count_beyond_tolerance(
                prices, stack, price, sign, tolerance
            )
            breach_indices += stack[breach_count - 1 : breach_count]
            while stack and sign * (prices[stack[-1]] - price) <= 0:
                stack.pop()
            stack.append(index)
        if breach_indices:
            end_anchors[index] = end_anchors[min(breach_indices)]
    return [
        [prices[index], end_anchors[index]]
        for index in sorted({*extrema_stacks[+1], *extrema_stacks[-1]})
    ]


def _count_beyond_tolerance(
    prices: Sequence[float],
    extrema_indices: list[int],
    price: float,
    sign: int,
    tolerance: float,
) -> int:
    return bisect_left(
        extrema_indices,
        True,
        key=lambda index: sign * (prices[index] - price) <= tolerance,
    )


def _propagate_anchors(
    daily_candidates: Sequence[Sequence[Sequence[float]]], tolerance: float
) -> list[float]:
    """Return each day's starting anchor, given a token's ``_candidate_end_anchors`` results in day order."""
    anchors = [math.inf]
    for candidates in daily_candidates:
        anchor = anchors[-1]
        anchors.append(
            next(
                (
                    end_anchor
                    for price, end_anchor in candidates
                    if abs(price - anchor) > tolerance
                ),
                anchor,
            )
        )
    return anchors[:-1]
