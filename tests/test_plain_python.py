"""Test queries against pure-Python reference implementations that share no code with the library or its SQL."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC
from fractions import Fraction
from itertools import accumulate, product
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parwatch.config import DAY, HOUR, WEEK
from parwatch.queries import history, learning, reports, responses, scores, warehouse
from tests.compare import assert_same_rows
from tests.rows import T0, make_hourly_readings, make_price_row, to_utc_datetime

STATUSES = ("healthy", "warning", "critical")
TOLERANCES = dict.fromkeys(("correlation", "slope", "intercept"), 1e-9) | {
    "half_life_hours": 1e-6
}


class Reading(NamedTuple):
    token: str | None
    second: int | None
    price: float | None


class Frame(NamedTuple):
    rows: int
    mean: float | None
    population_stddev: float | None
    sample_stddev: float | None
    population: float | None
    sample: float | None


@pytest.fixture(scope="module")
def folder(odd_dir, tmp_path_factory) -> Path:
    """Extend the edge-case tables with boundary cases for the pair-count, iteration and outlier thresholds."""
    path = tmp_path_factory.mktemp("plain")
    rng = random.Random(2)
    for source in Path(odd_dir).iterdir():
        if source.name != "prices.parquet":
            (path / source.name).symlink_to(source)
    lengths = {"USDC": 40, "PAIRS23": 23, "PAIRS24": 24, "PAIRS25": 25}
    series = {
        token: [rng.gauss(0, 3e-3) for _ in range(count)]
        for token, count in lengths.items()
    }
    series |= {
        "STILL": [2e-3] * 30 + [0],
        "ONION": [0] * 30 + [1e-7 * 3**step for step in range(13)],
    }
    series |= {"SPIKES": ([0] * 29 + [1e-3]) * 12, "TWOSIGMA": [0] * 4 + [1e-3]}
    extra_rows = [
        make_price_row(*row)
        for token, deviations in series.items()
        for row in make_hourly_readings(token, deviations, T0 + 40 * DAY)
    ]
    base_table = pq.read_table(f"{odd_dir}/prices.parquet")
    extra_table = pa.Table.from_pylist(
        [dict(zip(base_table.column_names, row, strict=True)) for row in extra_rows],
        base_table.schema,
    )
    pq.write_table(pa.concat_tables([base_table, extra_table]), path / "prices.parquet")
    return path


def records(folder: Path, table_name: str) -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()


def load_readings(folder: Path) -> list[Reading]:
    return [
        Reading(row["token"], row["timestamp"], row["price"])
        for row in records(folder, "prices")
    ]


def load_complete_readings(folder: Path) -> list[Reading]:
    return sorted(row for row in load_readings(folder) if None not in row)


def group_by_key(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def classify_deviation(deviation: float | None) -> str:
    return STATUSES[
        2 if deviation is None else (abs(deviation) > 0.001) + (abs(deviation) > 0.005)
    ]


def deviation_of(row: Reading) -> float | None:
    return None if row.price is None else row.price - 1


def classify_zscore(zscore: float | None) -> str:
    abs_zscore = round(abs(zscore or 0), 9)
    return ("normal", "unusual", "outlier")[(abs_zscore > 1) + (abs_zscore > 2)]


def compute_window_stats(
    rows: list[Reading], window_seconds: int = DAY
) -> dict[Reading, Frame]:
    stats_by_row = {}
    for group in group_by_key(
        rows, lambda row: (row.token, row.second is None)
    ).values():
        group.sort(key=lambda row: row.second or 0)
        timestamps = [row.second or 0 for row in group]
        powers = [
            [0 if row.price is None else Fraction(row.price - 1) ** n for row in group]
            for n in range(3)
        ]
        prefix_sums = [[0, *accumulate(terms)] for terms in powers]
        for row, timestamp in zip(group, timestamps, strict=True):
            start, end = bisect_left(
                timestamps, timestamp - window_seconds
            ), bisect_right(timestamps, timestamp)
            count, total, sum_squares = (
                sums[end] - sums[start] for sums in prefix_sums
            )
            stddevs = [
                math.sqrt((sum_squares - total**2 / count) / n) if n > 0 else None
                for n in (count, count - 1)
            ]
            residual = (
                None if row.price is None else Fraction(row.price - 1) - total / count
            )
            population_z, sample_z = (
                residual / stddev if stddev and residual is not None else None
                for stddev in stddevs
            )
            mean = float(total / count) if count else None
            stats_by_row[row] = Frame(
                end - start,
                mean,
                *stddevs,
                population_z,
                sample_z if stddevs[1] else 0.0,
            )
    return stats_by_row


def compute_hourly_closes(folder: Path) -> dict[str, dict[int, float]]:
    by_token = group_by_key(load_complete_readings(folder), lambda row: row.token)
    return {
        token: {row.second // HOUR: row.price - 1 for row in group}
        for token, group in by_token.items()
    }


def pair_consecutive_closes(closes: dict[int, float]) -> list[tuple[float, float]]:
    return [
        (close, closes[hour + 1])
        for hour, close in closes.items()
        if hour + 1 in closes
    ]


def rolling_statistics(folder):
    stats_by_row = compute_window_stats(load_readings(folder))
    return [(*row, *stats_by_row[row][:4]) for row in load_readings(folder)]


def ordered_zscore_export(folder):
    def sort_key(row):
        return (
            row.token is None,
            row.token,
            *(math.inf if value is None else -value for value in row[1:]),
        )

    stats_by_row = compute_window_stats(load_readings(folder))
    for position, row in enumerate(
        sorted(
            (row for row in load_readings(folder) if stats_by_row[row].rows > 1),
            key=sort_key,
        ),
        1,
    ):
        stats = stats_by_row[row]
        metrics = deviation_of(row), stats.mean, stats.population_stddev, stats.rows
        yield position, *row, *metrics, stats.population, classify_zscore(
            stats.population
        )


def zscore_restatements(folder):
    batches = group_by_key(
        records(folder, "snapshots"), lambda row: row["batch_id"]
    ).values()
    accepted_rows = [
        row
        for batch in batches
        if all(len(row["token_symbol"]) <= 10 for row in batch)
        for row in batch
    ]
    late_readings = [
        Reading(row["token_symbol"], row["timestamp"], row["price"])
        for row in accepted_rows
    ]
    old_stats = compute_window_stats(load_readings(folder))
    new_stats = compute_window_stats(load_readings(folder) + late_readings)
    for row, row_count in Counter(load_complete_readings(folder)).items():
        old_zscore = old_stats[row].sample
        new_zscore = new_stats[row].sample
        if classify_zscore(old_zscore) != classify_zscore(new_zscore):
            yield *row, old_zscore, new_zscore, classify_zscore(
                old_zscore
            ), classify_zscore(new_zscore), row_count


def zscore_variant_comparison(folder):
    def get_statuses(row):
        stats = stats_by_row[row]
        return (
            classify_deviation(deviation_of(row)),
            classify_zscore(stats.population) if stats.rows > 1 else "dropped",
            classify_zscore(stats.sample),
        )

    stats_by_row = compute_window_stats(load_readings(folder))
    for key, group in group_by_key(load_readings(folder), get_statuses).items():
        yield *key, len(group), len({row.token for row in group} - {None})


def peg_scorecard(folder):
    stats_by_row = compute_window_stats(load_readings(folder))
    for level in ("token_day", "token", "day", "all"):

        def group_key(row, level=level):
            return row.token if "token" in level else None, (
                to_utc_datetime(row.second).date() if "day" in level else None
            )

        for key, group in group_by_key(
            load_complete_readings(folder), group_key
        ).items():
            abs_deviations = [abs(row.price - 1) for row in group]
            counts = [
                sum(classify_deviation(value) == status for value in abs_deviations)
                for status in STATUSES
            ]
            outlier_count = sum(
                classify_zscore(stats_by_row[row].population) == "outlier"
                for row in group
            )
            yield level, *key, len(group), *counts, outlier_count, statistics.fmean(
                abs_deviations
            ), max(abs_deviations)


def top_outliers_per_token(folder):
    stats_by_row = compute_window_stats(load_readings(folder))
    outliers = {
        row
        for row in load_complete_readings(folder)
        if classify_zscore(stats_by_row[row].population) == "outlier"
    }
    for token, group in group_by_key(outliers, lambda row: row.token).items():
        group.sort(key=lambda row: (-round(abs(stats_by_row[row].population), 6), row))
        for position, row in enumerate(group[:10], 1):
            yield token, position, *row[1:], stats_by_row[row].population, stats_by_row[
                row
            ].rows, classify_deviation(row.price - 1)


def multi_horizon_zscores(folder):
    horizon_stats = [
        compute_window_stats(load_complete_readings(folder), seconds)
        for seconds in (HOUR, DAY, WEEK)
    ]
    for row in load_complete_readings(folder):
        zscores = [stats_by_row[row].population for stats_by_row in horizon_stats]
        yield *row, *zscores, sum(
            classify_zscore(zscore) == "outlier" for zscore in zscores
        )


def robust_zscores(folder):
    for group in group_by_key(
        load_complete_readings(folder), lambda row: (row.token, row.second // DAY)
    ).values():
        median = statistics.median(row.price for row in group)
        mad = statistics.median(abs(row.price - median) for row in group)
        for row in group:
            zscore = (row.price - median) / (1.4826 * mad) if mad else None
            yield *row, median, mad, zscore, classify_zscore(zscore)


def feed_registry_audit(folder):
    calls = group_by_key(
        records(folder, "rounds"), lambda row: row["feed_address"].lower()
    )
    feeds = group_by_key(
        records(folder, "feeds"), lambda row: row["feed_address"].lower()
    )
    requested_tokens = {row["token_symbol"] for row in records(folder, "wanted")}
    for address in {*calls, *feeds}:
        is_valid = (
            len(address) == 42
            and address[:2] == "0x"
            and set(address[2:]) <= set("0123456789abcdef")
        )
        last_polled_at = max((row["polled_at"] for row in calls[address]), default=None)
        for symbol in [row["token_symbol"] for row in feeds[address]] or [None]:
            yield address, symbol, is_valid, symbol in requested_tokens, len(
                feeds[address]
            ), len(calls[address]), last_polled_at


def price_quality_audit(folder):
    seen, flags_by_day = set(), defaultdict(list)
    for row in sorted(records(folder, "prices"), key=lambda row: row["loaded_at"]):
        timestamp, token, price, stored_deviation, loaded_at = row.values()
        is_mismatch = price is not None and (
            stored_deviation is None or abs(stored_deviation - (price - 1)) > 1e-9
        )
        is_late = (
            timestamp is not None
            and math.floor(loaded_at.replace(tzinfo=UTC).timestamp()) - timestamp > 600
        )
        flags = (
            None in (token, timestamp),
            price is None,
            price is not None and price <= 0,
            is_mismatch,
            is_late,
        )
        flags_by_day[loaded_at.date()].append(
            (True, *flags, (token, timestamp, price) in seen)
        )
        seen.add((token, timestamp, price))
    return [
        (day, *map(sum, zip(*day_flags, strict=True)))
        for day, day_flags in flags_by_day.items()
    ]


def price_matrix(folder):
    stats_by_row = compute_window_stats(load_readings(folder))
    tokens = ("USDC", "USDT")
    metrics = (
        (lambda row: row.price),
        deviation_of,
        (lambda row: stats_by_row[row].population),
    )
    filtered_rows = [
        row
        for row in load_readings(folder)
        if row.token in tokens and row.second is not None
    ]
    for timestamp, group in group_by_key(filtered_rows, lambda row: row.second).items():
        cells = [
            [
                metric(row)
                for row in group
                if row.token == token and metric(row) is not None
            ]
            for metric, token in product(metrics, tokens)
        ]
        yield to_utc_datetime(timestamp), *(
            statistics.fmean(cell) if cell else None for cell in cells
        )


def hourly_candles(folder):
    for key, group in group_by_key(
        load_complete_readings(folder),
        lambda row: (row.token, row.second // HOUR * HOUR),
    ).items():
        prices = [row.price for row in group]
        worst_status = classify_deviation(max(abs(price - 1) for price in prices))
        yield *key, prices[0], max(prices), min(prices), prices[-1], statistics.fmean(
            prices
        ), len(prices), worst_status


def market_stress_hours(folder):
    close_rows = [
        (hour, token, close)
        for token, closes in compute_hourly_closes(folder).items()
        for hour, close in closes.items()
    ]
    for hour, group in group_by_key(close_rows, lambda row: row[0]).items():
        values = [close for _, _, close in group]
        off_peg, critical = (
            sum(abs(close) > threshold for close in values)
            for threshold in (0.001, 0.005)
        )
        _, worst_token = min((-abs(close), token) for _, token, close in group)
        yield hour * HOUR, len(group), off_peg, critical, off_peg / len(
            group
        ), statistics.median(values), worst_token


def benchmark_lead_lag(folder):
    closes_by_token = compute_hourly_closes(folder)
    benchmark = closes_by_token.pop("USDC")
    for (token, closes), lag in product(closes_by_token.items(), range(-3, 4)):
        pairs = [
            (close, benchmark[hour - lag])
            for hour, close in closes.items()
            if hour - lag in benchmark
        ]
        aligned_series = list(zip(*pairs, strict=True))
        is_defined = len(pairs) >= 24 and all(
            len(set(series)) > 1 for series in aligned_series
        )
        yield token, lag, len(pairs), (
            statistics.correlation(*aligned_series) if is_defined else None
        )


def mean_reversion_fit(folder):
    for token, closes in compute_hourly_closes(folder).items():
        pairs = pair_consecutive_closes(closes)
        if len(pairs) >= 24 and len({close for close, _ in pairs}) > 1:
            slope, intercept = statistics.linear_regression(*zip(*pairs, strict=True))
            yield token, len(pairs), slope, intercept, (
                math.log(0.5, slope) if 0.001 <= slope <= 0.999 else None
            )


def status_transition_model(folder):
    for token, closes in compute_hourly_closes(folder).items():
        transitions = Counter(
            (classify_deviation(close), classify_deviation(next_close))
            for close, next_close in pair_consecutive_closes(closes)
        )
        counts = np.array(
            [[transitions[src, dst] for dst in STATUSES] for src in STATUSES]
        )
        hourly_probs = np.array(
            [
                row / row.sum() if row.any() else identity_row
                for row, identity_row in zip(counts, np.eye(3), strict=True)
            ]
        )
        daily_probs = np.linalg.matrix_power(hourly_probs, 24)
        for src, dst in product(range(3), repeat=2) if transitions else ():
            yield token, STATUSES[src], STATUSES[dst], counts[src, dst], hourly_probs[
                src, dst
            ], daily_probs[src, dst]


def sigma_clipped_baseline(folder):
    valid_rows = [
        row
        for row in load_readings(folder)
        if row.token is not None and row.price is not None
    ]
    for token, group in group_by_key(valid_rows, lambda row: row.token).items():
        values, passes = [row.price - 1 for row in group], 0
        for _ in range(10):
            mean, stddev = statistics.mean(values), statistics.pstdev(values)
            inliers = [
                value
                for value in values
                if not stddev or classify_zscore((value - mean) / stddev) != "outlier"
            ]
            values, passes = inliers, passes + (len(inliers) < len(values))
        yield token, passes, len(values), len(group) - len(values), statistics.mean(
            values
        ), statistics.pstdev(values)


REFERENCE_IMPLEMENTATIONS = {
    scores.rolling_statistics: rolling_statistics,
    scores.zscore_restatements: zscore_restatements,
    scores.zscore_variant_comparison: zscore_variant_comparison,
    scores.peg_scorecard: peg_scorecard,
    scores.top_outliers_per_token: top_outliers_per_token,
    scores.multi_horizon_zscores: multi_horizon_zscores,
    scores.robust_zscores: robust_zscores,
    reports.ordered_zscore_export: ordered_zscore_export,
    reports.price_matrix: price_matrix,
    responses.feed_registry_audit: feed_registry_audit,
    warehouse.price_quality_audit: price_quality_audit,
    history.hourly_candles: hourly_candles,
    history.market_stress_hours: market_stress_hours,
    history.benchmark_lead_lag: benchmark_lead_lag,
    learning.mean_reversion_fit: mean_reversion_fit,
    learning.status_transition_model: status_transition_model,
    learning.sigma_clipped_baseline: sigma_clipped_baseline,
}


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_query_matches_reference_implementation(spark, folder, query):
    actual = query(spark, str(folder)).toArrow()
    expected = [
        dict(zip(actual.column_names, row, strict=True))
        for row in REFERENCE_IMPLEMENTATIONS[query](folder)
    ]
    assert expected
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema), TOLERANCES)
