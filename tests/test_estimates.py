"""Test that approximate aggregates and downsampled series stay within their error bounds of brute-force results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from parwatch.config import DAY, HOUR
from parwatch.operators import estimates
from parwatch.operators.thinning import TOLERANCE, downsample_prices
from parwatch.sources import scratch
from tests.rows import (
    INCOMPLETE_READINGS,
    T0,
    prices,
    collect_sorted_tuples,
    to_utc_datetime,
)


@pytest.fixture(scope="module")
def readings():
    """Generate a dense random walk, sparse, constant and oscillating series, duplicates, timestamp ties and an outlier."""
    rng = np.random.default_rng(7)
    walk = zip(
        np.sort(rng.integers(0, 9 * DAY, 30_000)),
        1 + rng.normal(0, 5e-5, 30_000).cumsum(),
        strict=True,
    )
    return [
        *(("BUSY", T0 + int(offset), float(price)) for offset, price in walk),
        *(
            (f"T{n}", T0 + int(rng.integers(0, 12 * DAY)), float(rng.normal(1, 1e-3)))
            for n in [*range(150)] * 5
        ),
        *(
            ("ZIGZAG", T0 + step * HOUR, 1 + (-1) ** step * 4e-4 * (step > 0))
            for step in range(200)
        ),
        *[("FLAT", T0 + 5, 0.99)] * 500,
        ("BUSY", T0 + DAY, 100.0),
    ]


@pytest.fixture(scope="module")
def history(spark, readings):
    return scratch.materialize(
        prices(spark, readings + INCOMPLETE_READINGS).repartition(3), "history"
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_deviation_quantiles_are_observed_values_within_rank_error(history, readings):
    deviations = group_by_key(
        (token, abs(price - 1))
        for token, _, price in readings + INCOMPLETE_READINGS
        if token and price
    )
    deviations[None] = [value for values in deviations.values() for value in values]
    rows = estimates.deviation_quantiles(history).collect()
    assert len(rows) == len(deviations)
    for token, count, *actual in rows:
        values = np.sort(deviations[token])
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), actual, strict=True):
            min_rank = values.searchsorted(estimate) + 1
            max_rank = values.searchsorted(estimate, "right")
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * count + 1)
                <= quantile * count
                <= max_rank + (0.001 * count + 1)
            )


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(history, readings):
    quotes = group_by_key(
        (to_utc_datetime(timestamp).date(), (token, price))
        for token, timestamp, price in readings
    )
    rows = collect_sorted_tuples(estimates.distinct_counts(history))
    assert [row[:2] for row in rows] == sorted(
        (day, len(day_quotes)) for day, day_quotes in quotes.items()
    )
    for day, _, *actual in rows:
        exact_counts = []
        for window_days in (1, 7):
            distinct_quotes = {
                quote
                for quote_day in quotes
                if 0 <= (day - quote_day).days < window_days
                for quote in quotes[quote_day]
            }
            exact_counts += [
                len({token for token, _ in distinct_quotes}),
                len(distinct_quotes),
            ]
        assert actual == pytest.approx(exact_counts, rel=0.05, abs=2)
    counts_with_duplicates = collect_sorted_tuples(
        estimates.distinct_counts(history.union(history))
    )
    assert [row[2:] for row in counts_with_duplicates] == [row[2:] for row in rows]


@pytest.mark.usefixtures("either_way")
def test_rolling_quantiles_are_within_rank_error(history, readings):
    by_hour = group_by_key(
        ((token, timestamp // HOUR * HOUR), price)
        for token, timestamp, price in readings
    )
    rows = collect_sorted_tuples(estimates.rolling_price_quantiles(history))
    assert [row[:2] for row in rows] == sorted(by_hour)
    for token, hour, count, *actual in rows:
        window = sorted(
            price
            for lag in range(24)
            for price in by_hour.get((token, hour - lag * HOUR), ())
        )
        assert count == len(window)
        for quantile, estimate in zip((0.05, 0.5, 0.95), actual, strict=True):
            min_rank = math.floor((quantile - 0.02) * count)
            max_rank = math.ceil((quantile + 0.02) * count) + 1
            assert (
                window[max(min_rank, 1) - 1]
                <= estimate
                <= window[min(max_rank, count) - 1]
            )


@pytest.mark.usefixtures("either_way")
def test_downsampling_matches_sequential_reference(history, readings):
    ticks = {(token, timestamp): price for token, timestamp, price in sorted(readings)}
    expected = set()
    for series in group_by_key(
        (token, (token, timestamp, price))
        for (token, timestamp), price in ticks.items()
    ).values():
        downsampled = [series[0]]
        for tick in series:
            if abs(tick[2] - downsampled[-1][2]) > TOLERANCE:
                downsampled.append(tick)
        expected |= {*downsampled, series[-1]}
    assert collect_sorted_tuples(downsample_prices(history)) == sorted(expected)
