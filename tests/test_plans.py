"""Check physical plans for scalability: shuffle counts, pushdown, partial aggregation and codegen size."""

import re

import pytest

from parwatch.operators import accounts, ingest, reports, timeline
from parwatch.operators.health import peg_health
from parwatch.operators.zscores import population_zscores, sample_zscores
from parwatch.session import overridden
from parwatch.sources.inputs import read_table, read_tables
from parwatch.sources.warehouse import with_event_date
from tests.compare import get_physical_plan
from tests.rows import table, collect_sorted_tuples


def count(node: str, plan: str) -> int:
    return len(re.findall(rf"- (?:\*\(\d+\) )?{node} ", plan))


@pytest.fixture
def history(spark, sample_dir):
    return read_table(spark, sample_dir, "prices")


def test_zscores_use_one_shuffle_sort_and_window_without_python_udfs(history):
    plan = get_physical_plan(population_zscores(peg_health(history)))
    assert [
        count(node, plan) for node in ("Exchange", "Sort", "Window", "FileScan")
    ] == [1, 1, 1, 1]
    assert "Python" not in plan
    assert "ReadSchema: struct<timestamp:bigint,token:string,price:double>" in plan


def test_token_filter_is_pushed_down_through_zscores_to_scan(history):
    assert "EqualTo(token,USDC)" in get_physical_plan(
        reports.select_token(population_zscores(history), "USDC")
    )


@pytest.mark.usefixtures("small_groups")
def test_hot_key_is_partially_aggregated_before_shuffle(history):
    plan = get_physical_plan(population_zscores(history))
    assert re.search(
        r"Exchange hashpartitioning\(token#\d+, timestamp.*\n.*HashAggregate.*partial_",
        plan,
    )


def test_recent_slice_uses_top_k_instead_of_global_sort(history):
    plan = get_physical_plan(reports.recent_slice(peg_health(history), 1000))
    assert "TakeOrderedAndProject(limit=1000" in plan
    assert count("Exchange", plan) == 0


def test_ingest_avoids_shuffle_and_validates_only_registry_addresses(spark, sample_dir):
    plan = get_physical_plan(
        ingest.ingest(*read_tables(spark, sample_dir, "rounds", "feeds", "wanted"))
    )
    assert count("Exchange", plan) == 0
    assert "RLIKE" not in next(line for line in plan.splitlines() if "unhex" in line)


@pytest.mark.parametrize(
    "analysis",
    [timeline.depeg_episodes, timeline.time_in_status_daily, timeline.hourly_candles],
)
def test_timelines_reuse_one_shuffle(history, analysis):
    assert count("Exchange", get_physical_plan(analysis(history))) == 1


@pytest.mark.usefixtures("small_groups")
def test_hot_key_codegen_stays_under_jit_method_size_limit(spark, history, capsys):
    with overridden(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        with_event_date(sample_zscores(history)).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_feed_call_summary_hash_aggregates_error_free_calls(spark):
    calls = [
        (1, None, None),
        (2, None, None),
        (3, "late", "call_failed"),
        (3, "busy", "call_failed"),
    ]
    calls += [(4, "busy", "malformed"), (5, None, "malformed"), (5, None, "malformed")]
    classified_df = table(
        spark, "second INT, error STRING, reason STRING", calls
    ).selectExpr(
        "timestamp_seconds(second) AS polled_at",
        "error",
        "reason",
        "'A' AS token_symbol",
    )
    feeds_df = table(
        spark, "token_symbol STRING, feed_address STRING", [("A", "0x" + "1" * 40)]
    )
    summary_df = accounts.summarize_feed_calls(
        classified_df, feeds_df, feeds_df.select("token_symbol")
    )
    assert re.search(
        r"HashAggregate.*partial_max\(polled_at", get_physical_plan(summary_df)
    )
    assert collect_sorted_tuples(
        summary_df.selectExpr(
            "outcome", "calls", "unix_seconds(last_polled_at)", "last_error"
        )
    ) == [
        ("call_failed", 2, 3, "late"),
        ("loaded", 2, 2, None),
        ("malformed", 3, 5, None),
    ]
