"""Tests for trailing window frames and z-scores against worked examples and exact rational arithmetic."""

import math
import random
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from parwatch.config import DAY, HOUR, WEEK
from parwatch.functions.bands import DEVIATION_SQL
from parwatch.operators import exact_sums, prefix_frames, rolling, summary_frames
from parwatch.operators.zscores import population_zscores, sample_zscores
from tests.rows import T0, prices, table, collect_sorted_tuples

# Start timestamp of a time bucket for the default window frame.
SPAN_START = T0 // WEEK * WEEK

EDGE = [
    ("EDGE", *row)
    for row in (
        (0, 1.0),
        (60, 1.0002),
        (DAY, 0.9998),
        (DAY + 1, 1.0004),
        (200_000, 1.0),
    )
]


def in_frame(row, other, seconds):
    if row[0] != other[0] or None in (row[1], other[1]):
        return row[:2] == other[:2]
    return row[1] - seconds <= other[1] <= row[1]


def assert_exact_frames(windowed_df, rows, seconds=DAY):
    """Assert that every row is preserved and its window statistics match exact arithmetic."""
    stat_columns = (
        "frame_rows",
        "frame_mean",
        rolling.frame_stddev(),
        rolling.frame_zscore(),
    )
    actual = windowed_df.select("token", "timestamp", "price", *stat_columns).collect()
    assert sorted(repr(row[:3]) for row in actual) == sorted(map(repr, rows))
    for row in actual:
        frame = [other for other in rows if in_frame(row, other, seconds)]
        values = [Fraction(price - 1) for _, _, price in frame if price is not None]
        mean = stddev = zscore = None
        if values:
            mean = sum(values) / len(values)
            stddev = math.sqrt(
                sum((value - mean) ** 2 for value in values) / len(values)
            )
        if stddev and row.price is not None:
            zscore = (Fraction(row.price - 1) - mean) / stddev
        assert row[3] == len(frame)
        assert row[4] == approx_or_none(mean, rel=1e-12, abs=1e-14)
        assert row[5] == approx_or_none(stddev, rel=1e-11, abs=0)
        assert row[6] == approx_or_none(zscore, abs=1e-10)


def approx_or_none(value, **tolerance):
    return None if value is None else pytest.approx(float(value), **tolerance)


def make_random_rows(price_levels, seed):
    """Generate rows around a bucket boundary, with nulls, duplicates, tied timestamps and rows exactly one frame apart."""
    rng = random.Random(seed)
    timestamps = [
        None,
        *(
            SPAN_START + step * 6 * HOUR + offset
            for step in range(-8, 8)
            for offset in (-1, 0, 1)
        ),
    ]
    return [
        (
            token,
            rng.choice(timestamps),
            rng.choice([None, *price_levels[token], *price_levels[token]]),
        )
        for token in price_levels
        for _ in range(90)
    ]


MODERATE_PRICE_LEVELS = {
    "STEPS": (1.0, 1.00000001, 0.99999998),
    "FLAT": (0.99987,),
    "SPIKE": (1.0, 1.00000001) * 15 + (100.0,),
    "SUNK": (0.01, 0.01000001),
    "FAR": (128.5, 128.50000001, -126.0),
    "ULP": (1.0001, math.nextafter(1.0001, 2)),
    None: (1.0, 1.002),
}
WILD = {"HUGE": (1.0, 1.00000001) * 15 + (1e60,), "SCALED": (1e10, 1e10 + 1)}


PARAMETRIZE_STRATEGIES = pytest.mark.parametrize(
    "way",
    [
        prefix_frames.with_frames,
        prefix_frames.with_frames_by_second,
        summary_frames.with_frames,
    ],
    ids=["prefix", "prefix by second", "summary"],
)


@PARAMETRIZE_STRATEGIES
@pytest.mark.parametrize("seconds", [HOUR, DAY])
def test_each_strategy_matches_exact_arithmetic(spark, way, seconds):
    rows = make_random_rows(MODERATE_PRICE_LEVELS, seed=seconds)
    assert_exact_frames(way(prices(spark, rows), {"frame": seconds}), rows, seconds)


@PARAMETRIZE_STRATEGIES
def test_frames_handle_timestamps_near_zero_and_int64_limits(spark, way):
    offsets = [0, 1, DAY, DAY + 1]
    timestamps = [
        base + sign * offset
        for base, sign in ((2**63 - 1, -1), (-(2**63), 1), (0, 1), (-1, -1))
        for offset in offsets
    ]
    rows = [
        ("A", timestamp, 1 + index / 1000) for index, timestamp in enumerate(timestamps)
    ]
    assert_exact_frames(
        way(
            table(spark, "token STRING, timestamp BIGINT, price DOUBLE", rows),
            {"frame": DAY},
        ),
        rows,
    )


def test_per_second_strategy_exactly_matches_per_row_strategy(spark):
    prices_df = prices(spark, make_random_rows(MODERATE_PRICE_LEVELS, seed=9))
    frames = {"short": HOUR, "long": DAY}
    by_row_df = prefix_frames.with_frames(prices_df, frames)
    by_second_df = prefix_frames.with_frames_by_second(prices_df, frames)
    assert collect_sorted_tuples(by_second_df) == collect_sorted_tuples(by_row_df)


@pytest.mark.parametrize("seconds", [288, HOUR, DAY])
def test_partitioning_by_slot_and_day_preserves_exact_results(spark, seconds):
    rng = random.Random(seconds)
    frames = {"frame": seconds}
    timestamps = [
        start + rng.randrange(-2 * seconds, 2 * seconds)
        for start in (0, SPAN_START)
        for _ in range(200)
    ]
    offsets = (0, 1, seconds - 1, seconds, seconds + 1)
    rows = [
        ("STEPS", timestamp + offset, rng.choice([None, *MODERATE_PRICE_LEVELS["FAR"]]))
        for timestamp in timestamps
        for offset in offsets
    ]
    prices_df = prices(
        spark, rows + make_random_rows(MODERATE_PRICE_LEVELS, seed=seconds)
    )
    slotted_df = prefix_frames.with_frames(
        prices_df, frames, tasks=4, slotted={"STEPS", "FLAT", None}, by_day=True
    )
    assert collect_sorted_tuples(slotted_df) == collect_sorted_tuples(
        prefix_frames.with_frames(prices_df, frames)
    )


@pytest.mark.usefixtures("small_groups")
def test_tokens_are_slottable_only_when_slots_reduce_skew(spark):
    rows = [
        (token, T0 + hour * HOUR, 1.0) for token in ("EVEN", None) for hour in range(20)
    ]
    rows += [("BURST", T0, 1.0), ("UNTIMED", None, 1.0)] * 13 + [
        ("ANCIENT", -(2**63), 1.0)
    ]
    prices_df = table(spark, "token STRING, timestamp BIGINT, price DOUBLE", rows)
    tokens = {row[0] for row in rows}
    assert prefix_frames.find_slottable_tokens(prices_df, {"frame": DAY}, tokens) == {
        "EVEN",
        None,
    }
    assert (
        prefix_frames.find_slottable_tokens(
            prices_df, {"short": HOUR, "long": DAY}, tokens
        )
        == set()
    )


def test_outlier_price_affects_only_frames_containing_it(spark):
    rows = make_random_rows(MODERATE_PRICE_LEVELS | WILD, seed=3)
    assert_exact_frames(rolling.with_frames(prices(spark, rows)), rows)


def test_sums_of_trillions_of_rows_stay_exact(spark):
    copies = 2**44 + 1
    levels = (128.5, 128.50000001, -126.0)
    digits_df = exact_sums.with_digits(
        prices(spark, [("A", T0, level) for level in levels]), DEVIATION_SQL
    )
    sum_exprs = (
        f"{expr} * {copies} AS {name}"
        for name, expr in exact_sums.sum_aggregate_exprs("all", large=True).items()
    )
    actual = exact_sums.with_statistics(
        digits_df.selectExpr("min(price) AS price", *sum_exprs),
        "all",
        DEVIATION_SQL,
        True,
    ).first()
    values = [Fraction(level - 1) for level in levels]
    mean = sum(values) / len(values)
    assert (actual.all_mean, actual.all_offset) == (
        approx_or_none(mean, rel=1e-15),
        approx_or_none(min(values) - mean, rel=1e-15),
    )
    assert actual.all_spread == approx_or_none(
        copies * sum((value - mean) ** 2 for value in values), rel=1e-15
    )


@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["A", "a", None]),
            st.none() | st.integers(SPAN_START - 2 * DAY, SPAN_START + 2 * DAY),
            st.none() | st.floats(0.99, 1.01) | st.floats(-120, 120),
        ),
        min_size=30,
    )
)
def test_arbitrary_rows_match_exact_arithmetic(spark, rows):
    assert_exact_frames(rolling.with_frames(prices(spark, rows)), rows)


def test_population_zscores_drop_single_row_frames_and_use_inclusive_bounds(spark):
    scores_df = population_zscores(prices(spark, EDGE))
    assert collect_sorted_tuples(
        scores_df, "timestamp", "observations_24h", "zscore", "zscore_status"
    ) == [
        (60, 2, pytest.approx(1), "normal"),
        (DAY, 3, pytest.approx(-1.224745), "unusual"),
        (DAY + 1, 3, pytest.approx(1.069045), "unusual"),
    ]


def test_sample_zscores_keep_every_row_and_are_zero_where_undefined(spark):
    scores = [
        zscore
        for _, zscore in collect_sorted_tuples(
            sample_zscores(prices(spark, EDGE)), "timestamp", "zscore"
        )
    ]
    assert scores == pytest.approx([0, 0.707107, -1, 0.872872, 0])


def test_zscore_equal_to_threshold_gets_lower_severity(spark):
    rng = random.Random(4)
    rows = []
    for index in range(300):
        old_price, new_price = (round(rng.uniform(0.9, 1.1), 8) for _ in range(2))
        rows += [
            (f"FOUR{index}", T0 - age, new_price if age == 0 else old_price)
            for age in range(5)
        ]
        rows += [
            (f"HALF{index}", T0 - age, new_price if age < 3 else old_price)
            for age in range(6)
        ]
    latest_df = population_zscores(prices(spark, rows)).filter(f"timestamp = {T0}")
    counts_df = (
        latest_df.selectExpr("left(token, 4) AS shape", "zscore_status")
        .groupBy("shape", "zscore_status")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [
        ("FOUR", "unusual", 300),
        ("HALF", "normal", 300),
    ]
