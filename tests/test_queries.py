"""Test each query against its reference SQL on sample tables with added edge-case rows."""

import json
import re

import pytest

from parwatch.operators.snapshots import loaded_records
from parwatch.queries import (
    history,
    learning,
    reports,
    responses,
    scores,
    streams,
    warehouse,
)
from parwatch.sources.inputs import read_table
from tests.compare import assert_same_rows, get_physical_plan, run_sql

SQL_BY_QUERY = {
    scores.peg_health: scores.PEG_HEALTH_SQL,
    scores.peg_zscore: scores.PEG_ZSCORE_SQL,
    scores.peg_zscore_sample: scores.PEG_ZSCORE_SAMPLE_SQL,
    scores.rolling_statistics: scores.ROLLING_STATISTICS_SQL,
    scores.zscore_restatements: scores.ZSCORE_RESTATEMENTS_SQL,
    scores.zscore_variant_comparison: scores.ZSCORE_VARIANT_COMPARISON_SQL,
    scores.peg_scorecard: scores.PEG_SCORECARD_SQL,
    scores.top_outliers_per_token: scores.TOP_OUTLIERS_PER_TOKEN_SQL,
    scores.multi_horizon_zscores: scores.MULTI_HORIZON_ZSCORES_SQL,
    scores.robust_zscores: scores.ROBUST_ZSCORES_SQL,
    responses.ingest_snapshot: responses.INGEST_SNAPSHOT_SQL,
    responses.decode_rounds: responses.DECODE_ROUNDS_SQL,
    responses.rejected_responses: responses.REJECTED_RESPONSES_SQL,
    responses.missing_tokens: responses.MISSING_TOKENS_SQL,
    responses.feed_registry_audit: responses.FEED_REGISTRY_AUDIT_SQL,
    responses.feed_reliability_daily: responses.FEED_RELIABILITY_DAILY_SQL,
    responses.oracle_round_history: responses.ORACLE_ROUND_HISTORY_SQL,
    responses.read_landed_responses: responses.READ_LANDED_RESPONSES_SQL,
    responses.import_csv_exports: responses.IMPORT_CSV_EXPORTS_SQL,
    responses.snapshot_summary: responses.SNAPSHOT_SUMMARY_SQL,
    warehouse.setup_warehouse: warehouse.SETUP_WAREHOUSE_SQL,
    warehouse.daily_price_load: warehouse.DAILY_PRICE_LOAD_SQL,
    warehouse.daily_load_records: warehouse.DAILY_LOAD_RECORDS_SQL,
    warehouse.zscore_freshness: warehouse.ZSCORE_FRESHNESS_SQL,
    warehouse.load_and_refresh: warehouse.LOAD_AND_REFRESH_SQL,
    warehouse.daily_monitoring_run: warehouse.DAILY_MONITORING_RUN_SQL,
    warehouse.append_snapshots: warehouse.APPEND_SNAPSHOTS_SQL,
    warehouse.merge_snapshots: warehouse.MERGE_SNAPSHOTS_SQL,
    warehouse.compact_price_history: warehouse.COMPACT_PRICE_HISTORY_SQL,
    warehouse.refresh_zscores_incremental: warehouse.REFRESH_ZSCORES_INCREMENTAL_SQL,
    warehouse.load_feed_accounts: warehouse.LOAD_FEED_ACCOUNTS_SQL,
    warehouse.archive_price_history: warehouse.ARCHIVE_PRICE_HISTORY_SQL,
    warehouse.table_stats: warehouse.TABLE_STATS_SQL,
    warehouse.price_quality_audit: warehouse.PRICE_QUALITY_AUDIT_SQL,
    warehouse.reconcile_price_sources: warehouse.RECONCILE_PRICE_SOURCES_SQL,
    reports.deviation_page_all: reports.DEVIATION_PAGE_ALL_SQL,
    reports.deviation_page_token: reports.DEVIATION_PAGE_TOKEN_SQL,
    reports.zscore_page_all: reports.ZSCORE_PAGE_ALL_SQL,
    reports.zscore_page_token: reports.ZSCORE_PAGE_TOKEN_SQL,
    reports.token_cards: reports.TOKEN_CARDS_SQL,
    reports.price_updates_table: reports.PRICE_UPDATES_TABLE_SQL,
    reports.zscore_updates_table: reports.ZSCORE_UPDATES_TABLE_SQL,
    reports.latest_health_per_token: reports.LATEST_HEALTH_PER_TOKEN_SQL,
    reports.latest_zscore_per_token: reports.LATEST_ZSCORE_PER_TOKEN_SQL,
    reports.ordered_health_export: reports.ORDERED_HEALTH_EXPORT_SQL,
    reports.ordered_zscore_export: reports.ORDERED_ZSCORE_EXPORT_SQL,
    reports.token_first_seen: reports.TOKEN_FIRST_SEEN_SQL,
    reports.token_series: reports.TOKEN_SERIES_SQL,
    reports.price_matrix: reports.PRICE_MATRIX_SQL,
    reports.cross_token_mean: reports.CROSS_TOKEN_MEAN_SQL,
    reports.zscore_heatmap: reports.ZSCORE_HEATMAP_SQL,
    reports.zscore_histogram: reports.ZSCORE_HISTOGRAM_SQL,
    reports.zscore_status_counts: reports.ZSCORE_STATUS_COUNTS_SQL,
    history.polling_gaps: history.POLLING_GAPS_SQL,
    history.depeg_episodes: history.DEPEG_EPISODES_SQL,
    history.time_in_status_daily: history.TIME_IN_STATUS_DAILY_SQL,
    history.depeg_recovery_curve: history.DEPEG_RECOVERY_CURVE_SQL,
    history.zscore_alarm_backtest: history.ZSCORE_ALARM_BACKTEST_SQL,
    history.hourly_candles: history.HOURLY_CANDLES_SQL,
    history.aligned_price_grid: history.ALIGNED_PRICE_GRID_SQL,
    history.spread_to_benchmark: history.SPREAD_TO_BENCHMARK_SQL,
    history.market_stress_hours: history.MARKET_STRESS_HOURS_SQL,
    history.benchmark_lead_lag: history.BENCHMARK_LEAD_LAG_SQL,
    history.ewma_deviation: history.EWMA_DEVIATION_SQL,
    learning.mean_reversion_fit: learning.MEAN_REVERSION_FIT_SQL,
    learning.status_transition_model: learning.STATUS_TRANSITION_MODEL_SQL,
    learning.sigma_clipped_baseline: learning.SIGMA_CLIPPED_BASELINE_SQL,
    streams.continuous_load_and_refresh: warehouse.LOAD_AND_REFRESH_SQL,
    streams.continuous_landed_load: streams.CONTINUOUS_LANDED_LOAD_SQL,
    streams.stream_feed_warnings: streams.FEED_WARNINGS_SQL,
    streams.stream_peg_health: scores.PEG_HEALTH_SQL,
    streams.stream_refresh_zscores: scores.PEG_ZSCORE_SQL,
    streams.stream_zscores: streams.LIVE_ZSCORES_SQL,
    streams.stream_latest_status: streams.LATEST_STATUS_SQL,
    streams.stream_status_alerts: streams.STATUS_ALERTS_SQL,
    streams.stream_sliding_health: streams.SLIDING_HEALTH_SQL,
    streams.stream_critical_sessions: streams.CRITICAL_SESSIONS_SQL,
    streams.stream_silent_tokens: streams.SILENT_TOKENS_SQL,
    streams.stream_new_rounds: streams.NEW_ROUNDS_SQL,
}

# Allow for floating-point error in columns derived from z-scores or long chains of arithmetic.
TOLERANCES = dict.fromkeys(
    ("value", "lower_edge", "upper_edge", "correlation", "ewma_mean", "ewma_stddev"),
    1e-9,
)


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_query_matches_sql(spark, odd_dir, query):
    expected = run_sql(odd_dir, SQL_BY_QUERY[query])
    assert len(expected)
    actual_df = query(spark, odd_dir)
    assert_same_rows(actual_df, expected, TOLERANCES)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(actual_df)
    )


@pytest.mark.usefixtures("small_groups")
@pytest.mark.parametrize(
    "query",
    [
        scores.peg_zscore,
        scores.peg_zscore_sample,
        scores.multi_horizon_zscores,
        scores.robust_zscores,
        history.market_stress_hours,
        history.depeg_episodes,
        history.time_in_status_daily,
        history.spread_to_benchmark,
        history.ewma_deviation,
        learning.sigma_clipped_baseline,
    ],
    ids=name_of,
)
def test_hot_key_path_matches_sql(spark, odd_dir, query):
    assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, SQL_BY_QUERY[query]))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (streams.stream_ingest, warehouse.NEW_PRICES_SQL),
        (streams.catch_up_ingest, warehouse.LANDED_PRICES_SQL),
    ],
    ids=["stream_ingest", "catch_up_ingest"],
)
def test_streaming_load_matches_sql_excluding_loaded_at(spark, odd_dir, query, sql):
    actual = query(spark, odd_dir).toArrow()
    assert actual["loaded_at"].null_count == 0
    assert_same_rows(actual.drop_columns("loaded_at"), run_sql(odd_dir, sql))


def test_load_report_lists_exactly_the_loaded_rows(spark, odd_dir):
    fetched_by_batch = {}
    for row in run_sql(odd_dir, "FROM snapshots").to_pylist():
        fetched_by_batch.setdefault(row["batch_id"], []).append(
            (row["token_symbol"], row["price"], row["deviation_from_peg"])
        )

    reports_by_batch = {
        row.batch_id: row for row in responses.load_report(spark, odd_dir).collect()
    }
    assert reports_by_batch.keys() == fetched_by_batch.keys()
    for batch_id, rows in fetched_by_batch.items():
        report = reports_by_batch[batch_id]
        loaded_rows = sorted(rows) if all(len(row[0]) <= 10 for row in rows) else []
        assert report.status == ("success" if loaded_rows else "failed")
        assert (report.rows_fetched, report.rows_loaded) == (
            len(rows),
            len(loaded_rows),
        )
        assert report.tokens_loaded == len({row[0] for row in loaded_rows})
        fields = ("token", "price", "deviation_from_1")
        assert json.loads(report.records_json) == [
            dict(zip(fields, row, strict=True)) for row in loaded_rows
        ]


def test_loaded_records_match_load_report(spark, odd_dir):
    report_rows = responses.load_report(spark, odd_dir).collect()
    expected = [
        (row.batch_id, *record.values())
        for row in report_rows
        for record in json.loads(row.records_json)
    ]
    rows = loaded_records(read_table(spark, odd_dir, "snapshots")).collect()
    assert sorted(
        (row.batch_id, *json.loads(row.record_json).values()) for row in rows
    ) == sorted(expected)
