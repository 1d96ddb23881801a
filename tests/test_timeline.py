"""Edge-case tests for time-series operators, with hand-calculated expected results."""

import math
from datetime import date

import pytest

from parwatch.config import DAY, GROUP_LIMIT_SETTING, HOUR
from parwatch.operators import depegs, market, quality, smoothing, timeline
from parwatch.session import overridden
from tests.rows import INCOMPLETE_READINGS, T0, prices, collect_sorted_tuples

DEPEG_READINGS = [
    ("A", T0 - HOUR, 0.998),
    ("A", T0 + HOUR, 0.5),
    ("A", T0 + 3 * DAY, 0.5),
    ("A", T0 + 3 * DAY + 60, 0.4),
    ("A", T0 + 3 * DAY + 60, 1.0),
    ("A", T0 + 3 * DAY + 120, 1.002),
]


@pytest.fixture(params=["1000", "0"], ids=["usual", "general"])
def depeg(spark, request):
    with overridden(spark, {GROUP_LIMIT_SETTING: request.param}):
        yield prices(spark, DEPEG_READINGS * 2 + INCOMPLETE_READINGS)


def test_depeg_episode_ends_only_on_healthy_tick(depeg):
    assert collect_sorted_tuples(timeline.depeg_episodes(depeg)) == [
        (
            "A",
            T0 - HOUR,
            T0 + 3 * DAY,
            T0 + 3 * DAY + 60,
            3,
            0.5,
            T0 + HOUR,
            "critical",
        ),
        (
            "A",
            T0 + 3 * DAY + 120,
            T0 + 3 * DAY + 120,
            None,
            1,
            1.002,
            T0 + 3 * DAY + 120,
            "warning",
        ),
    ]


def test_time_in_status_is_split_at_midnight_and_capped_at_one_day_per_tick(depeg):
    assert collect_sorted_tuples(
        timeline.time_in_status_daily(depeg).drop("token")
    ) == [
        (date(2024, 2, 29), 0, HOUR, 0, pytest.approx(0.998)),
        (date(2024, 3, 1), 0, HOUR, 23 * HOUR, pytest.approx((0.998 + 23 * 0.5) / 24)),
        (date(2024, 3, 2), 0, 0, HOUR, 0.5),
        (date(2024, 3, 4), 60, 0, 60, 0.75),
    ]


def test_polling_gaps_are_reported_only_above_threshold(spark):
    prices_df = prices(
        spark,
        [
            ("A", 0, 1.0),
            ("A", 100, 1.0),
            ("A", 201, 1.0),
            ("B", 100, 1.0),
            ("C", 101, 1.0),
        ],
    )
    assert collect_sorted_tuples(timeline.polling_gaps(prices_df, 100)) == [
        ("A", 100, 201, 101, False),
        ("B", 100, None, 101, False),
    ]


def test_price_grid_forward_fills_up_to_max_age(spark):
    grid_df = timeline.aligned_price_grid(
        prices(spark, [("A", 5, 1.5), ("B", 31, 1.0)]), step=10, max_age=15
    )
    assert collect_sorted_tuples(grid_df) == [
        ("A", 10, 1.5, 5),
        ("A", 20, 1.5, 15),
        ("A", 30, None, 25),
    ]


def test_spread_ignores_future_and_stale_benchmark_ticks(spark):
    benchmark_rows = [("USDC", T0, 1.0), ("USDC", T0 + 30, 1.25)]
    token_rows = [
        ("A", T0 + offset, 1.5) for offset in (-1, 29, 30, 30 + DAY, 31 + DAY)
    ]
    spreads = collect_sorted_tuples(
        market.spread_to_benchmark(prices(spark, benchmark_rows + token_rows)),
        "timestamp",
        "spread",
    )
    assert [spread for _, spread in spreads] == [None, 0.5, 0.25, 0.25, None]


@pytest.mark.parametrize("pause", [100, 5000])
def test_ewma_weight_halves_each_half_life_regardless_of_history_length(spark, pause):
    prices_df = prices(
        spark, [("A", T0 - pause * DAY, 3.0), ("A", T0, 1.0), ("A", T0 + DAY, 1.3)]
    )
    smoothed_rows = collect_sorted_tuples(
        smoothing.ewma_deviation(prices_df), "timestamp", "ewma_mean", "ewma_stddev"
    )
    expected = [2, 0, 0, 0, 0.2, math.sqrt(0.02)]
    assert [value for row in smoothed_rows for value in row[1:]] == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("group_limit", ["1000", "0"], ids=["usual", "general"])
def test_ewma_retains_tick_weight_across_two_month_gap(spark, group_limit):
    cases = {
        f"{price}/{days}": (price, days)
        for price in (0.5, 100.0)
        for days in range(50, 71, 5)
    }
    rows = [(token, T0 - days * DAY, price) for token, (price, days) in cases.items()]
    with overridden(spark, {GROUP_LIMIT_SETTING: group_limit}):
        smoothed_df = smoothing.ewma_deviation(
            prices(spark, rows + [(token, T0, 1.0) for token in cases])
        )
    actual = dict(
        collect_sorted_tuples(
            smoothed_df.filter(f"timestamp = {T0}"), "token", "ewma_stddev"
        )
    )
    assert actual == pytest.approx(
        {
            token: abs(price - 1) * 0.5 ** (days / 2)
            for token, (price, days) in cases.items()
        }
    )


def test_recovery_curve_right_censors_open_episodes(spark):
    ticks_by_token = {
        "A": [(0, 0.9), (10, 1.0), (20, 0.9), (20 + 3 * DAY, 1.0)],
        "B": [(0, 0.9), (10, 0.9)],
        "C": [(0, 0.9)],
    }
    rows = [
        (token, T0 + offset, price)
        for token, ticks in ticks_by_token.items()
        for offset, price in ticks
    ]
    assert collect_sorted_tuples(
        depegs.recovery_curve(prices(spark, rows * 2 + INCOMPLETE_READINGS))
    ) == [
        (None, 0, 4, 0, 1, 1.0),
        (None, 10, 3, 1, 1, pytest.approx(2 / 3)),
        (None, 3 * DAY, 1, 1, 0, 0.0),
        ("A", 10, 2, 1, 0, pytest.approx(0.5)),
        ("A", 3 * DAY, 1, 1, 0, 0.0),
        ("B", 10, 1, 0, 1, 1.0),
        ("C", 0, 1, 0, 1, 1.0),
    ]


def test_alarm_backtest_matches_onsets_within_inclusive_horizon(spark):
    # After five flat ticks, the two at 1.004 have z-scores of sqrt(5) and sqrt(2.5). The depeg dominates later variance.
    pre_depeg_ticks = [(offset, 1.0) for offset in range(5)] + [
        (10, 1.004),
        (20, 1.004),
    ]
    ticks = [
        *pre_depeg_ticks,
        (110, 0.5),
        (111, 0.5),
        (112, 1.0),
        (120, 0.5),
        (121, 1.0),
        (122, 0.5),
    ]
    rows = [("A", T0 - 50 + offset, price) for offset, price in ticks] + [
        ("SUNK", T0, 0.5),
        ("A", T0 + 62, 0.9),
    ]
    assert collect_sorted_tuples(
        depegs.alarm_backtest(prices(spark, rows + INCOMPLETE_READINGS), horizon=100)
    ) == [
        ("A", 1.0, 2, 2, 3, 2, 100.0),
        ("A", 2.0, 1, 1, 3, 1, 100.0),
        ("SUNK", 1.0, 0, 0, 0, 0, None),
        ("SUNK", 2.0, 0, 0, 0, 0, None),
    ]


def test_reconciliation_matches_any_stored_price_at_same_timestamp(spark):
    stored_df = prices(
        spark,
        [("A", T0, price) for price in (0.9, 1.0, 1.0, 1.1)] + [("A", T0 + 1, None)],
    )
    source_df = prices(
        spark,
        [
            ("A", T0, 1.0 + 5e-13),
            ("A", T0, 1.0 + 5e-12),
            ("A", T0 + 1, 1.0),
            ("A", T0 + 2, 1.0),
        ],
    )
    assert collect_sorted_tuples(
        quality.reconcile_sources({"mail": source_df}, stored_df)
    ) == [("mail", "A", 1, 2, 1, T0 + 2, T0 + 2)]
