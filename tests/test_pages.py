"""Test the deviation and z-score page datasets against hand-calculated results."""

import pytest

from parwatch.config import DAY
from parwatch.operators import reports
from parwatch.operators.health import peg_health
from parwatch.operators.zscores import VARIANTS, population_zscores
from parwatch.plans import pages
from tests.compare import assert_same_rows
from tests.rows import T0, prices, table, collect_sorted_tuples, to_utc_datetime

READINGS = [
    ("USDT", 99, 0.9996),
    ("USDC", 100, 1.0002),
    ("USDC", 160, 1.002),
    ("USDT", 160, 0.99),
    ("DAI", 220, 1.0),
]
STEPS = [("USDC", 60 * step, 1.0004 if step == 5 else 1.0001) for step in range(6)]


@pytest.fixture
def health(spark):
    return peg_health(prices(spark, READINGS))


def test_deviation_page_for_all_tokens(health, tmp_path):
    page = pages.publish_page(pages.deviation_page(health), str(tmp_path))
    assert collect_sorted_tuples(page["current"], "token", "status_label") == [
        ("USDC", "Warning"),
        ("USDT", "Critical"),
    ]
    assert collect_sorted_tuples(page["cards"], "label", "price_text", "caption") == [
        ("USDC Price", "$1.002000", "Deviation: 0.2000%"),
        ("USDT Price", "$0.990000", "Deviation: -1.0000%"),
    ]
    assert [row.token for row in page["legend"].collect()] == ["USDT", "USDC"]
    expected_means = {
        to_utc_datetime(99): 0.9996,
        to_utc_datetime(100): 1.0002,
        to_utc_datetime(160): 0.996,
    }
    assert dict(
        collect_sorted_tuples(page["market"], "datetime", "mean_price")
    ) == pytest.approx(expected_means)
    assert collect_sorted_tuples(page["series"].groupBy("metric").count()) == [
        ("deviation_from_peg", 4),
        ("price", 4),
    ]
    assert page["updates"].columns == [
        "Timestamp",
        "Token",
        "Price",
        "Deviation %",
        "Status",
    ]
    assert page["updates"].first()[:3] == ("1970-01-01 00:02:40", "USDT", 0.99)


def test_hidden_token_counts_toward_row_limit(health):
    assert collect_sorted_tuples(
        pages.deviation_page(health, size=3)["rows"], "position", "token"
    ) == [(1, "USDC"), (2, "USDT")]


def test_deviation_page_for_single_token_with_oldest_pick(health):
    page = pages.deviation_page(health, "USDC", pick="oldest")
    text_columns = "price_text", "deviation_text", "percent_text", "status_class"
    assert collect_sorted_tuples(page["current"], *text_columns) == [
        ("$1.002000", "0.002000", "0.2000%", "status-warning")
    ]
    assert [row.Price for row in page["updates"].collect()] == [1.0002, 1.002]


@pytest.mark.parametrize(
    ("variant", "normal", "cells"), [("population", 4, 1), ("sample", 5, 6)]
)
def test_zscore_page_supports_both_variants(spark, variant, normal, cells):
    page = pages.zscore_page(VARIANTS[variant](prices(spark, STEPS)))
    assert collect_sorted_tuples(page["status_counts"]) == [
        ("normal", 1, normal, "#28a745"),
        ("outlier", 2, 1, "#dc3545"),
    ]
    assert page["heatmap"].count() == page["series"].count() == cells
    assert sum(row.frequency for row in page["histogram"].collect()) == cells
    assert page["updates"].columns == [
        "Timestamp",
        "Token",
        "Z-Score",
        "Status",
        "Deviation",
    ]


@pytest.mark.parametrize(
    ("pick", "headline"),
    [
        ("newest", ("2.236", "0.000150", "0.000112", "Outlier")),
        ("oldest", (None, "0.000100", "0.000000", "Normal")),
    ],
)
def test_zscore_headline_for_single_token(spark, pick, headline):
    page = pages.zscore_page(population_zscores(prices(spark, STEPS)), "USDC", pick)
    assert collect_sorted_tuples(
        page["headline"], "zscore_text", "mean_text", "stddev_text", "status_label"
    ) == [headline]


@pytest.mark.parametrize(
    ("rows", "token", "like"), [([], "All", "All"), (READINGS, "x' OR '1'='1", "USDC")]
)
def test_empty_selection_returns_empty_datasets_and_preserves_schemas(
    spark, health, rows, token, like
):
    input_df = peg_health(prices(spark, rows))
    for build_page, transform in (
        (pages.deviation_page, peg_health),
        (pages.zscore_page, population_zscores),
    ):
        empty, populated = build_page(transform(input_df), token), build_page(
            transform(health), like
        )
        assert {name: empty[name].dtypes for name in empty} == {
            name: populated[name].dtypes for name in populated
        }
        assert all(dataset.isEmpty() for dataset in empty.values())


@pytest.mark.parametrize(
    ("token", "count", "days_read"),
    [("All", 2, 1), ("A", 3, 4), ("OLD", 1, 6), ("A", 99, 6)],
)
def test_recent_slice_requires_only_latest_partitions(
    spark, warehouse, token, count, days_read
):
    daily_rows = [(symbol, T0 + day * DAY, 1.0) for symbol in "AB" for day in range(6)]
    warehouse.append_prices(
        prices(spark, [*daily_rows, ("OLD", T0, 1.0), ("A", None, 1.0)])
    )
    latest_df = pages.read_latest_partitions(warehouse.raw, token, count)
    assert latest_df.select("event_date").dropna().distinct().count() == days_read
    assert_same_rows(
        *(
            reports.recent_slice(df, count, token)
            for df in (latest_df, warehouse.raw.read())
        )
    )


def test_histogram_puts_max_score_in_last_bin(spark):
    histogram_df = reports.zscore_histogram(
        table(spark, "zscore DOUBLE", [(-3.0,), (0.0,), (3.0,), (None,)])
    )
    assert collect_sorted_tuples(histogram_df, "bin", "frequency") == [
        (bin_id, int(bin_id in (1, 16, 30))) for bin_id in range(1, 31)
    ]


def test_histogram_of_equal_scores_has_one_bin(spark):
    assert collect_sorted_tuples(
        reports.zscore_histogram(table(spark, "zscore DOUBLE", [(1.0,)] * 2))
    ) == [(1, 1.0, 1.0, 2)]


def test_pivot_rejects_tokens_differing_only_in_case(health):
    with pytest.raises(ValueError, match="share a column"):
        reports.pivot_metrics(health, {"price": "price"}, ["USDC", "usdc"])


def test_hidden_token_is_selectable_and_none_selects_all_tokens(health):
    assert collect_sorted_tuples(
        pages.deviation_page(health, "DAI")["rows"], "token"
    ) == [("DAI",)]
    assert_same_rows(
        pages.deviation_page(health, None)["rows"], pages.deviation_page(health)["rows"]
    )
