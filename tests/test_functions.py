"""Test column expressions against plain Python results."""

import random
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parwatch.functions import clock, display, wide
from parwatch.functions.bands import PegBands, zscore_status
from parwatch.functions.predicates import null_safe_isin
from parwatch.operators import ingest
from parwatch.operators.health import peg_health
from tests.odd_tables import DST_TRANSITION_TIMESTAMP
from tests.rows import (
    T0,
    make_address,
    prices,
    responses,
    encode_round_data,
    table,
    collect_sorted_tuples,
    to_utc_datetime,
)


def evaluate(spark, data_type, values, expression):
    """Evaluate an expression over ``values`` as column ``x`` and return the results in input order."""
    df = table(spark, f"index INT, x {data_type}", list(enumerate(values)))
    return [value for _, value in collect_sorted_tuples(df.select("index", expression))]


def test_peg_bands_use_unrounded_doubles(spark):
    statuses = {
        1.0: "healthy",
        1.001: "healthy",
        0.999: "warning",
        1.005: "warning",
        0.995: "critical",
    }
    statuses |= {-1.0: "critical", None: "critical"}
    health = peg_health(prices(spark, [("A", T0, price) for price in statuses]))
    assert dict(collect_sorted_tuples(health, "price", "peg_status")) == statuses


def test_bands_are_relative_to_custom_peg(spark):
    health = peg_health(
        prices(spark, [("A", T0, 200.125), ("A", T0, 202.0)]), PegBands(peg=200)
    )
    assert collect_sorted_tuples(
        health, "deviation_from_peg", "deviation_from_peg_pct", "peg_status"
    ) == [
        (0.125, 0.0625, "healthy"),
        (2.0, 1.0, "critical"),
    ]


def test_zscore_thresholds_tolerate_floating_point_error(spark):
    statuses = {
        None: "normal",
        1 + 1e-12: "normal",
        -1 - 1e-8: "unusual",
        2 + 1e-12: "unusual",
        -2 - 1e-8: "outlier",
    }
    assert evaluate(spark, "DOUBLE", statuses, zscore_status(F.col("x"))) == list(
        statuses.values()
    )


def test_timestamps_use_utc_regardless_of_session_time_zone(spark):
    seconds = [DST_TRANSITION_TIMESTAMP, T0 - 1, None]
    x = F.col("x")
    expected = ["2024-03-10 02:30:00", "2024-02-29 23:59:59", None]
    assert evaluate(spark, "BIGINT", seconds, clock.format_timestamp(x)) == expected
    assert evaluate(spark, "BIGINT", seconds, clock.utc_date(x)) == [
        date(2024, 3, 10),
        date(2024, 2, 29),
        None,
    ]
    timestamps = [
        to_utc_datetime(DST_TRANSITION_TIMESTAMP + 0.999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    assert evaluate(spark, "TIMESTAMP_NTZ", timestamps, clock.epoch_seconds(x)) == [
        DST_TRANSITION_TIMESTAMP,
        -1,
    ]


def test_format_fixed_point_rounds_exact_binary_value(spark):
    expected = {
        0.0625: "0.062",
        1.0005: "1.000",
        -1e-9: "-0.000",
        1e22: f"{10**22}.000",
        None: None,
    }
    assert evaluate(
        spark, "DOUBLE", expected, display.format_fixed_point(F.col("x"), 3)
    ) == list(expected.values())


def test_unknown_status_has_label_but_no_css_class(spark):
    statuses = ["warning", "other", None]
    x = F.col("x")
    assert evaluate(spark, "STRING", statuses, display.status_label(x)) == [
        "Warning",
        "Unknown",
        "Unknown",
    ]
    assert evaluate(spark, "STRING", statuses, display.status_class(x)) == [
        "status-warning",
        "",
        "",
    ]


@pytest.mark.parametrize("listed", [[], ["a"], [None], ["a", None]])
def test_null_safe_isin_never_returns_null(spark, listed):
    values = ["a", "b", None]
    assert evaluate(spark, "STRING", values, null_safe_isin("x", listed)) == [
        value in listed for value in values
    ]


@given(numbers=st.lists(st.integers(-(2**60), 2**60), min_size=20))
def test_wide_integer_squares_are_exact(spark, numbers):
    square = wide.propagate_carries(wide.squared(wide.propagate_carries(["x"])))
    expression = F.expr(
        f"struct(array({', '.join(square)}), {wide.as_double(square)}, {wide.as_double(['x'])})"
    )
    for number, (digits, square_double, input_double) in zip(
        numbers, evaluate(spark, "BIGINT", numbers, expression), strict=True
    ):
        assert (
            sum(
                digit << (wide.DIGIT_BITS * position)
                for position, digit in enumerate(digits)
            )
            == number**2
        )
        assert (square_double, input_double) == pytest.approx(
            (float(number**2), float(number)), rel=1e-15, abs=0
        )


def test_decoded_answers_and_prices_match_python_for_all_bit_widths(spark):
    rng = random.Random(1)
    answers = [
        sign * rng.getrandbits(bits) for bits in range(1, 256) for sign in (1, -1)
    ]
    response_rows = [
        (T0, make_address(1), encode_round_data(answer, round_id=index), index % 256)
        for index, answer in enumerate(answers)
    ]

    decoded = collect_sorted_tuples(
        ingest.decode_rounds(responses(spark, response_rows)), "round_id", "answer"
    )
    assert decoded == [
        (index, answer if abs(answer) < 10**38 else None)
        for index, answer in enumerate(answers)
    ]

    price_rows = collect_sorted_tuples(
        ingest.filter_valid_responses(responses(spark, response_rows)), "price"
    )
    expected = [
        float(answer) / float(10 ** (index % 256))
        for index, answer in enumerate(answers)
        if answer > 0
    ]
    assert [price for (price,) in price_rows] == sorted(expected)
