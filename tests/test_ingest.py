"""Test response ingestion and feed audits against hand-computed examples."""

from datetime import date

import pytest

from parwatch import schemas
from parwatch.config import DAY
from parwatch.operators import feeds, ingest
from tests.rows import (
    T0,
    make_address,
    registry,
    responses,
    encode_round_data,
    table,
    collect_sorted_tuples,
)

VALID_RESULT = encode_round_data(99_987_000)


def test_response_yields_price_for_each_watchlist_symbol_at_its_address(spark):
    feeds_df = table(
        spark,
        schemas.FEEDS_SCHEMA,
        [
            ("A", make_address(1)),
            ("B", make_address(1).lower()),
            ("C", make_address(1)),
        ],
    )
    watchlist_df = table(
        spark, schemas.WATCHLIST_SCHEMA, [("A",), ("A",), ("B",), ("c",)]
    )
    responses_df = responses(
        spark,
        [
            (
                T0 + 0.999,
                make_address(1).upper(),
                encode_round_data(99_987_000, updated_at=T0 - DAY),
            )
        ],
    )
    assert collect_sorted_tuples(
        ingest.ingest(responses_df, feeds_df, watchlist_df)
    ) == [(T0, symbol, 0.99987, 0.99987 - 1) for symbol in "AB"]


def test_response_is_ingested_or_rejected_with_first_failure_reason(spark):
    invalid_by_reason = {
        "unknown_feed": (make_address(9), None, None, "timeout"),
        "not_wanted": (make_address(3), None, None, "timeout"),
        "call_failed": (make_address(1), None, None, "timeout"),
        "malformed": (make_address(1), VALID_RESULT + "\n", None),
        "bad_decimals": (make_address(1), encode_round_data(0), 256),
        "not_positive": (make_address(1), encode_round_data(-1)),
    }
    responses_df = responses(
        spark,
        [
            (T0 + step, *response)
            for step, response in enumerate(
                [*invalid_by_reason.values(), (make_address(1), VALID_RESULT)]
            )
        ],
    )
    rejected_df = ingest.rejected_responses(responses_df, *registry(spark))
    assert [
        reason
        for _, reason in collect_sorted_tuples(rejected_df, "polled_at", "reason")
    ] == list(invalid_by_reason)
    assert collect_sorted_tuples(
        ingest.ingest(responses_df, *registry(spark)), "timestamp"
    ) == [(T0 + len(invalid_by_reason),)]


def test_missing_tokens_include_reason(spark):
    responses_df = responses(
        spark,
        [
            (T0, make_address(1), VALID_RESULT),
            (T0, make_address(1), None),
            *[(T0, make_address(2), encode_round_data(0))] * 2,
        ],
    )
    assert collect_sorted_tuples(
        ingest.missing_tokens(responses_df, *registry(spark))
    ) == [
        (date(2024, 3, 1), "NOFEED", "no_feed", 0),
        (date(2024, 3, 1), "USDC.bridged", "not_polled", 0),
        (date(2024, 3, 1), "USDT", "fetch_failed", 2),
    ]


def test_answer_is_stale_only_when_older_than_one_day(spark):
    response_rows = [
        (T0, make_address(1), encode_round_data(10**8, updated_at=T0 - age))
        for age in (-1, DAY, DAY + 1)
    ]
    responses_df = responses(
        spark,
        [
            *response_rows,
            (T0, make_address(1), VALID_RESULT, 8, "timeout"),
            (T0, make_address(1), None),
        ],
    )
    (row,) = collect_sorted_tuples(feeds.feed_reliability_daily(responses_df))
    assert row == (
        make_address(1).lower(),
        date(2024, 3, 1),
        5,
        1,
        1,
        3,
        0.6,
        2 * DAY / 3,
        DAY + 1,
        1,
    )


def test_round_history_is_ordered_by_round_id_not_poll_time(spark):
    polled_rounds = [
        (T0, 7, 101),
        (T0 + 1, 4, 100),
        (T0 + 2, 7, 150),
        (T0 + 3, 2**64, 103),
    ]
    response_rows = [
        (polled_at, make_address(1), encode_round_data(cents, round_id), 2)
        for polled_at, round_id, cents in polled_rounds
    ]
    history_df = feeds.oracle_round_history(responses(spark, response_rows))
    assert collect_sorted_tuples(
        history_df, "round_id", "polls", "price_change", "rounds_missed"
    ) == [
        (4, 1, None, None),
        (7, 2, pytest.approx(0.01), 2),
        (2**64, 1, pytest.approx(0.02), None),
    ]
