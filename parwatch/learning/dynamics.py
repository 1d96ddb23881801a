"""Time-series models of each token's hourly deviation: mean reversion, status transitions and change points."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.config import PEG_STATUSES
from parwatch.functions.bands import ROUNDING_MARGIN, peg_status
from parwatch.operators import series

MIN_FIT_PAIRS = 24
MEAN_REVERTING_SLOPE_RANGE = (0.001, 0.999)

MIN_SEGMENT_CLOSES = 12
MIN_SHIFT = 0.001
GAIN_TOLERANCE = 1e-9

_STATUS_TRANSITIONS = list(product(PEG_STATUSES, repeat=2))


def hourly_pairs(prices: DataFrame) -> DataFrame:
    """Return each token's closes ``x`` and ``y`` for every pair of consecutive clock hours."""
    closes = series.hourly_closes(prices)
    return closes.select(
        "token",
        F.col("deviation").alias("x"),
        series.value_at_hour_offset("deviation").alias("y"),
    ).dropna()


def mean_reversion_fit(prices: DataFrame) -> DataFrame:
    """Fit a least-squares AR(1) model to each token's hourly closes and derive the half-life from its slope."""
    fits = (
        hourly_pairs(prices)
        .groupBy("token")
        .agg(
            F.count("*").alias("pair_count"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            (F.min("x") < F.max("x")).alias("moves"),
        )
        .where(F.col("moves") & (F.col("pair_count") >= MIN_FIT_PAIRS))
    )
    half_life = F.when(
        F.col("slope").between(*MEAN_REVERTING_SLOPE_RANGE),
        F.ln(F.lit(0.5)) / F.ln("slope"),
    )
    return fits.withColumn("half_life_hours", half_life).drop("moves")


def status_transition_model(prices: DataFrame) -> DataFrame:
    """Return hourly transition counts and 1-hour and 24-hour transition probabilities per token and status pair.

    A status with no observed outgoing transitions is absorbing. Each token's transition matrix is stored as
    nine columns of one row, so its 24th power takes five multiplications and no join.
    """
    status_pairs = hourly_pairs(prices).select(
        "token", peg_status("x").alias("x"), peg_status("y").alias("y")
    )
    counts = (
        F.expr(f"count_if(x = '{src}' AND y = '{dst}') AS n_{src}_{dst}")
        for src, dst in _STATUS_TRANSITIONS
    )

    def probability_sql(src: str, dst: str) -> str:
        row_total = " + ".join(f"n_{src}_{status}" for status in PEG_STATUSES)
        return f"nvl(try_divide(n_{src}_{dst}, {row_total}), {int(src == dst)}D) AS p1_{src}_{dst}"

    def matrix_product_sql(
        left_power: int, right_power: int, src: str, dst: str
    ) -> str:
        dot_product = " + ".join(
            f"p{left_power}_{src}_{via} * p{right_power}_{via}_{dst}"
            for via in PEG_STATUSES
        )
        return f"{dot_product} AS p{left_power + right_power}_{src}_{dst}"

    matrices = (
        status_pairs.groupBy("token")
        .agg(*counts)
        .selectExpr("*", *(probability_sql(*pair) for pair in _STATUS_TRANSITIONS))
    )
    for powers in ((1, 1), (2, 2), (4, 4), (8, 8), (16, 8)):
        matrices = matrices.selectExpr(
            "*", *(matrix_product_sql(*powers, *pair) for pair in _STATUS_TRANSITIONS)
        )
    stack_args = ", ".join(
        f"'{src}', '{dst}', n_{src}_{dst}, p1_{src}_{dst}, p24_{src}_{dst}"
        for src, dst in _STATUS_TRANSITIONS
    )
    output_columns = (
        "from_status, to_status, transitions, probability_1h, probability_24h"
    )
    return matrices.selectExpr(
        "token",
        f"stack({len(_STATUS_TRANSITIONS)}, {stack_args}) AS ({output_columns})",
    )


def deviation_change_points(prices: DataFrame) -> DataFrame:
    """Split each token's closes at change points in the mean, using binary segmentation."""

    @F.pandas_udf(
        "array<struct<first_hour: bigint, last_hour: bigint, close_count: bigint, mean_deviation: double>>"
    )
    def segment_series(hours: pd.Series, closes: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _split_into_segments(*history)
                for history in zip(hours, closes, strict=True)
            ]
        )

    return series.close_series(prices).select(
        "token", F.inline_outer(segment_series("hours", "values"))
    )


def _split_into_segments(hours: np.ndarray, closes: np.ndarray) -> list[dict]:
    segments, pending = [], [(0, len(closes))]
    while pending:
        start, stop = pending.pop()
        if split := _find_best_split(closes[start:stop]):
            pending += [(start, start + split), (start + split, stop)]
        else:
            bounds = {
                "first_hour": hours[start],
                "last_hour": hours[stop - 1],
                "close_count": stop - start,
            }
            segments.append(bounds | {"mean_deviation": closes[start:stop].mean()})
    return segments


def _find_best_split(closes: np.ndarray) -> int | None:
    """Return the split index with the highest gain, or None if the segment or its mean shift is too small."""
    left_sizes = np.arange(MIN_SEGMENT_CLOSES, len(closes) - MIN_SEGMENT_CLOSES + 1)
    if not len(left_sizes):
        return None
    right_sizes = len(closes) - left_sizes
    shift = np.abs(
        closes.cumsum()[left_sizes - 1] / left_sizes
        - closes[::-1].cumsum()[right_sizes - 1] / right_sizes
    )
    gain = left_sizes * right_sizes * shift**2
    best = np.argmax(gain >= gain.max() * (1 - GAIN_TOLERANCE))
    return int(left_sizes[best]) if shift[best] >= MIN_SHIFT + ROUNDING_MARGIN else None
