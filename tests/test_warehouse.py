"""Tests for the warehouse state written by batch jobs, including after failures and retries."""

import os
import shutil
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from parwatch import schemas
from parwatch.config import DAY, HOUR
from parwatch.operators import quality
from parwatch.operators.zscores import VARIANTS, population_zscores, sample_zscores
from parwatch.plans import freshness, loads, maintenance, models
from parwatch.plans.freshness import zscore_freshness
from parwatch.queries import reports, scores
from parwatch.sources import files
from parwatch.sources.notes import VersionedStateFile
from parwatch.sources.tables import PartitionedTable
from parwatch.sources.warehouse import Load, Warehouse
from tests.compare import assert_same_rows
from tests.rows import (
    INCOMPLETE_READINGS,
    T0,
    Crash,
    make_address,
    batches,
    crash_after,
    list_data_files,
    prices,
    registry,
    make_response_line,
    responses,
    encode_round_data,
    table,
    collect_sorted_tuples,
)

HISTORY = [
    ("USDC", T0 + day * DAY + step, 1 + (day + step) / 1e4)
    for day in range(5)
    for step in (0, 0, 9)
]

POLL = [
    *[(T0 + 60, make_address(1), encode_round_data(99_000_000))] * 2,
    (T0 + DAY, make_address(1), encode_round_data(101_000_000)),
    (T0 + 61, make_address(2), encode_round_data(10**8)),
    (T0 + 62, make_address(2), None, None, "timeout"),
    (T0 + 63, make_address(3), encode_round_data(10**8)),
    (T0 + 64, make_address(4), encode_round_data(10**8)),
]


@pytest.fixture
def loaded(spark, warehouse):
    warehouse.append_prices(prices(spark, HISTORY + INCOMPLETE_READINGS))
    return warehouse


def get_partition_dates(paths):
    return sorted({path.parent.name.removeprefix("event_date=") for path in paths})


def test_inserted_rows_appear_in_health_view_with_load_timestamp(spark, warehouse):
    models.setup_warehouse(warehouse)
    assert warehouse.health().isEmpty()
    spark.sql(
        f"INSERT INTO {warehouse.raw.name} (timestamp, token, price) VALUES ({T0}, 'USDC', 0.9)"
    )
    (row,) = warehouse.health().collect()
    assert row.peg_status == "critical"
    assert (
        abs(row.loaded_at.replace(tzinfo=UTC) - datetime.now(UTC)).total_seconds() < 600
    )


def test_raw_table_rejects_entire_write_with_oversized_token(spark, loaded):
    files_before = list_data_files(loaded.raw.location)
    with pytest.raises(SparkRuntimeException, match="EXCEED_LIMIT_LENGTH"):
        loaded.append_prices(
            prices(spark, [("USDC", T0, 1.0), ("eleven char", T0 + DAY, 1.0)])
        )
    assert list_data_files(loaded.raw.location) == files_before


def test_daily_load_reports_metrics_and_preserves_existing_files(spark, loaded, caplog):
    files_before = list_data_files(loaded.raw.location)
    report = loads.daily_price_load(loaded, responses(spark, POLL), *registry(spark))
    files_after = list_data_files(loaded.raw.location)

    assert files_before < files_after
    assert (report.status, report.rows_loaded, report.rows_set_aside) == (
        "success",
        4,
        3,
    )
    assert report.chunks == len(files_after - files_before)
    load_records_df = loaded.recorded(loads.LOAD_RECORDS)
    assert collect_sorted_tuples(load_records_df, "token", "rows_loaded", "price") == [
        ("USDC", 3, 1.01),
        ("USDT", 1, 1.0),
    ]
    assert collect_sorted_tuples(
        loaded.recorded(loads.OVERSIZED_SYMBOLS), "token_symbol"
    ) == [("USDC.bridged",)]
    assert "1 wanted symbols without a feed" in caplog.text
    assert not loaded.zscores.exists()


@pytest.mark.parametrize(
    "job", [loads.daily_price_load, loads.load_and_refresh, loads.daily_monitoring_run]
)
def test_retried_load_records_rejections_and_feed_outcomes_once(spark, warehouse, job):
    for _ in range(2):
        job(warehouse, responses(spark, POLL), *registry(spark), load_id="monday")
    assert collect_sorted_tuples(
        warehouse.recorded(loads.REJECTED_RESPONSES), "reason"
    ) == [("call_failed",), ("not_wanted",)]
    assert collect_sorted_tuples(
        warehouse.recorded(loads.FEED_ACCOUNTS),
        "token_symbol",
        "outcome",
        "calls",
        "last_error",
    ) == [
        ("NOFEED", "no_feed", 0, None),
        ("USDC", "loaded", 3, None),
        ("USDC.bridged", "too_long", 1, None),
        ("USDT", "call_failed", 1, "timeout"),
        ("USDT", "loaded", 1, None),
    ]


def test_reports_all_symbols_without_feed(spark, caplog):
    feeds_df, watchlist_df = registry(spark)
    unmatched_symbols = sorted([("NOFEED",), *((f"NONE{i}",) for i in range(49))])
    loads.fetch_snapshot(
        responses(spark, POLL),
        feeds_df,
        watchlist_df.union(table(spark, schemas.WATCHLIST_SCHEMA, unmatched_symbols)),
    )
    count, path = caplog.records[-1].args
    assert count == 50
    assert collect_sorted_tuples(spark.read.parquet(path)) == unmatched_symbols


def test_retry_overwrites_only_its_own_side_table_rows(spark, warehouse):
    warehouse.record("notes", spark.range(3), Load("first"))
    assert warehouse.record("notes", spark.range(0), Load("first", is_retry=True)) == 0
    warehouse.record("notes", spark.range(1), Load("second"))
    warehouse.record("notes", spark.range(5), Load("third"))
    assert warehouse.record("notes", spark.range(2), Load("third", is_retry=True)) == 2
    assert collect_sorted_tuples(warehouse.recorded("notes")) == [
        (0, "second"),
        (0, "third"),
        (1, "third"),
    ]


def test_state_file_returns_last_valid_value_after_partial_write(spark, tmp_path):
    state_file = VersionedStateFile(spark, f"{tmp_path}/note")
    assert state_file.read() is None
    for value in ("one", "two", "three"):
        state_file.write(value)
    # Simulate a partial write with a synthetic truncated file.
    (tmp_path / "note.0.json").write_text('[4, "fo')
    assert state_file.read() == "three"


@pytest.mark.parametrize(
    "query",
    [
        scores.peg_health,
        scores.peg_zscore,
        scores.peg_zscore_sample,
        reports.ordered_zscore_export,
    ],
)
def test_query_reads_relative_path_and_raises_on_missing_path(spark, odd_dir, query):
    assert (
        query(spark, os.path.relpath(odd_dir)).count()
        == query(spark, odd_dir).count()
        > 0
    )
    with pytest.raises(FileNotFoundError):
        query(spark, "no/such/folder")


def test_imported_timestamps_at_int64_bounds_are_scored(spark, warehouse):
    lines = [
        "timestamp,token_symbol,price",
        *(f"{timestamp},A,1.0" for timestamp in (2**63 - 1, -(2**63), T0)),
    ]
    loads.import_export_lines(
        warehouse,
        table(
            spark,
            schemas.LINES_SCHEMA,
            [(i, "a.csv", line) for i, line in enumerate(lines)],
        ),
    )
    models.build_models(warehouse, "sample")
    assert collect_sorted_tuples(warehouse.scores(), "timestamp", "zscore") == [
        (-(2**63), 0.0),
        (T0, 0.0),
        (2**63 - 1, 0.0),
    ]


def test_load_without_valid_responses_leaves_warehouse_unchanged(spark, loaded):
    files_before = list_data_files(loaded.location)
    with pytest.raises(loads.NoPricesError):
        loads.load_and_refresh(loaded, responses(spark, POLL[4:6]), *registry(spark))
    assert list_data_files(loaded.location) == files_before


@pytest.mark.parametrize("job", [loads.load_and_refresh, loads.daily_monitoring_run])
def test_failed_append_stops_downstream_stages(spark, warehouse, monkeypatch, job):
    crash_after(monkeypatch, Warehouse, "append_prices")
    with pytest.raises(Crash):
        job(warehouse, responses(spark, POLL), *registry(spark))
    assert not warehouse.zscores.exists()


def test_retry_with_same_load_id_completes_partial_commit_without_duplicating_rows(
    spark, warehouse
):
    load_inputs = responses(spark, POLL), *registry(spark)
    loads.load_responses(warehouse, *load_inputs, load_id="monday")
    expected_rows = collect_sorted_tuples(warehouse.prices(), *schemas.READING_COLUMNS)
    max(list_data_files(warehouse.raw.location)).unlink()

    report = loads.load_and_refresh(warehouse, *load_inputs, load_id="monday")
    assert (
        collect_sorted_tuples(warehouse.prices(), *schemas.READING_COLUMNS)
        == expected_rows
    )
    assert (report.rows_loaded, report.total_rows, report.distinct_tokens) == (4, 4, 2)


def test_rejects_unsafe_database_name_and_load_id(spark, warehouse):
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, "a; DROP DATABASE b")
    with pytest.raises(ValueError, match="load id"):
        warehouse.begin_load("../elsewhere")


def test_batches_with_either_schema_are_loaded_or_rejected_in_full(spark, warehouse):
    old_schema_df = batches(spark, [(1, T0, "USDC", 1.0), (2, T0, "USDT", 1.0)])
    new_schema_df = batches(
        spark, [(2, T0, "eleven char", 1.0), (3, T0, "USDC", 1.0)]
    ).drop("datetime")
    report = loads.append_batches(
        warehouse,
        old_schema_df.toDF(*map(str.upper, old_schema_df.columns)),
        new_schema_df,
    )
    assert (report.rows_loaded, report.rows_set_aside) == (2, 2)
    assert collect_sorted_tuples(warehouse.prices(), "token") == [("USDC",)] * 2
    assert collect_sorted_tuples(
        warehouse.recorded(loads.REFUSED_SNAPSHOTS), "token_symbol"
    ) == [("USDT",), ("eleven char",)]


def test_malformed_lines_are_quarantined_with_file_name_and_raw_text(spark, warehouse):
    # The truncated and malformed lines are synthetic test data.
    response_lines = [
        (1, "a.jsonl", make_response_line()),
        (2, "a.jsonl", '{"polled'),
        (3, "b.jsonl", "{}"),
        (4, "b.jsonl", ""),
    ]
    export_lines = [
        (1, "c.csv", "timestamp,token_symbol,price"),
        (2, "c.csv", f"{T0},A,1.0"),
        (3, "c.csv", "soon,A,1.0"),
    ]
    loads.land_response_lines(
        warehouse, table(spark, schemas.LINES_SCHEMA, response_lines)
    )
    loads.import_export_lines(
        warehouse, table(spark, schemas.LINES_SCHEMA, export_lines)
    )

    assert warehouse.recorded(loads.LANDED_RESPONSES).count() == 1
    assert collect_sorted_tuples(
        warehouse.recorded(loads.UNREADABLE_LINES), "file_name", "raw_line"
    ) == [response_lines[1][1:], response_lines[2][1:]]
    assert collect_sorted_tuples(warehouse.prices(), *schemas.READING_COLUMNS) == [
        (T0, "A", 1.0, None)
    ]
    assert collect_sorted_tuples(
        warehouse.recorded(loads.BAD_EXPORT_LINES), "file_name", "raw_line"
    ) == [export_lines[2][1:]]


def test_switching_zscore_variant_replaces_all_scores(loaded):
    for variant, score_fn in (
        ("sample", sample_zscores),
        ("population", population_zscores),
        ("sample", sample_zscores),
    ):
        models.build_models(loaded, variant)
        assert_same_rows(loaded.scores(), score_fn(loaded.prices()))
    with pytest.raises(ValueError, match="rebuild"):
        models.refresh_zscores(loaded, [date(2024, 3, 1)], "population")


def test_refresh_rewrites_only_partitions_affected_by_late_row(spark, loaded):
    models.build_models(loaded, "sample")
    files_before = list_data_files(loaded.zscores.location)
    report = loads.append_batches(
        loaded, batches(spark, [(1, T0 + 2 * DAY - 1, "USDC", 0.9)])
    )
    for _ in range(2):
        models.refresh_zscores(loaded, report.days)
        assert get_partition_dates(
            files_before ^ list_data_files(loaded.zscores.location)
        ) == ["2024-03-02", "2024-03-03"]
        assert_same_rows(loaded.scores(), sample_zscores(loaded.prices()))


def get_stale_days(warehouse):
    return [
        event_date.day
        for (event_date,) in collect_sorted_tuples(
            zscore_freshness(warehouse).filter("is_stale"), "event_date"
        )
    ]


def assert_matches_full_rebuild(warehouse, variant):
    models.catch_up_zscores(warehouse, variant)
    assert get_stale_days(warehouse) == []
    assert_same_rows(warehouse.scores(), VARIANTS[variant](warehouse.prices()))


@pytest.mark.parametrize("variant", VARIANTS)
def test_late_rows_and_corrections_mark_same_and_next_day_stale(spark, loaded, variant):
    models.build_models(loaded, variant)
    assert get_stale_days(loaded) == []
    loaded.append_prices(prices(spark, [("USDC", T0 + 2 * DAY - 1, 0.9)]))
    assert get_stale_days(loaded) == [2, 3]
    assert_matches_full_rebuild(loaded, variant)

    maintenance.merge_batches(
        loaded, batches(spark, [(1, T0 + 3 * DAY + 9, "USDC", 0.5)])
    )
    assert get_stale_days(loaded) == [4, 5]
    assert_matches_full_rebuild(loaded, variant)


def test_partitions_remain_stale_after_interrupted_refresh(loaded, monkeypatch):
    models.build_models(loaded, "sample")
    crash_after(monkeypatch, PartitionedTable, "replace")
    with pytest.raises(Crash):
        models.refresh_zscores(loaded, [date(2024, 3, 2)])
    assert get_stale_days(loaded) == [2, 3]
    assert_matches_full_rebuild(loaded, "sample")


@pytest.mark.parametrize(
    ("owner", "step", "left"),
    [
        (PartitionedTable, "create", "population"),
        (PartitionedTable, "replace", "population"),
        (Warehouse, "_forget", "population"),
        (VersionedStateFile, "write", "sample"),
    ],
)
def test_variant_switch_is_atomic_when_interrupted(
    spark, loaded, monkeypatch, owner, step, left
):
    models.build_models(loaded, "population")
    crash_after(monkeypatch, owner, step)
    with pytest.raises(Crash):
        models.rebuild_zscores(loaded, "sample")
    for instance in (
        loaded,
        Warehouse(spark, f"{loaded.database}_again", loaded.location),
    ):
        assert instance.stored_variant() == left
        assert_same_rows(instance.scores(), VARIANTS[left](instance.prices()))
    assert_matches_full_rebuild(loaded, "sample")


@pytest.mark.parametrize("step", ["append", "rewrite", "clear"])
def test_archive_retry_after_crash_moves_each_row_exactly_once(
    spark, loaded, monkeypatch, step
):
    rows_before = collect_sorted_tuples(loaded.prices())
    cutoff = datetime(2024, 3, 4, 0, 0, 9)
    crash_after(monkeypatch, PartitionedTable, step)
    with pytest.raises(Crash):
        maintenance.archive_history(loaded, cutoff)
    assert maintenance.archive_history(loaded, cutoff).rows == 0
    expected_archived = [
        row for row in rows_before if row[0] is not None and row[0] < T0 + 2 * DAY + 9
    ]
    assert (
        collect_sorted_tuples(loaded.ensure_archive().read(), *schemas.PRICE_COLUMNS)
        == expected_archived
    )
    assert collect_sorted_tuples(loaded.prices()) == [
        row for row in rows_before if row not in expected_archived
    ]

    loaded.append_prices(prices(spark, HISTORY[:1]))
    assert maintenance.archive_history(loaded, cutoff).rows == 1


def test_rows_missing_from_archive_remain_in_raw_table(loaded, monkeypatch):
    rows_before = collect_sorted_tuples(loaded.prices())
    original_append = PartitionedTable.append
    monkeypatch.setattr(
        PartitionedTable,
        "append",
        lambda archive, df: original_append(archive, df.distinct()),
    )
    with pytest.raises(maintenance.LostRowsError):
        maintenance.archive_history(loaded, datetime(2024, 3, 4))
    assert collect_sorted_tuples(loaded.prices()) == rows_before


def test_rescoring_clears_partitions_with_no_remaining_scores(spark, warehouse):
    warehouse.append_prices(prices(spark, [("USDC", T0, 1.0), ("USDC", None, 1.0)] * 2))
    models.build_models(warehouse, "population")
    assert warehouse.scores().count() == 4
    models.rescore_days(
        warehouse, maintenance.deduplicate_history(warehouse).partitions
    )
    assert warehouse.scores().isEmpty()


def test_new_catalog_discovers_existing_tables(spark, loaded):
    models.build_models(loaded)
    reopened = Warehouse(spark, f"{loaded.database}_again", loaded.location)
    assert_same_rows(reopened.health(), loaded.health())
    assert_same_rows(reopened.scores(), loaded.scores())


def test_merge_is_idempotent(spark, loaded):
    corrections_df = batches(
        spark, [(1, T0, "USDC", 1.5), (2, T0, "USDC", 1.25), (2, T0 + 1, "USDC", 0.5)]
    )
    outcomes = []
    for _ in range(2):
        maintenance.merge_batches(loaded, corrections_df, datetime(2024, 3, 15), "fix")
        outcomes.append(collect_sorted_tuples(maintenance.merge_outcome(loaded, "fix")))
    assert outcomes[0] == outcomes[1]
    assert [(row[2], row[-1]) for row in outcomes[0] if row[-1] != "kept"] == [
        (1.25, "updated"),
        (0.5, "inserted"),
    ]


def test_repeated_deduplication_preserves_distinct_rows_and_copy_counts(loaded):
    for _ in range(2):
        maintenance.deduplicate_history(loaded)
        stored_rows = collect_sorted_tuples(
            loaded.raw.read(), "token", "timestamp", "price", "copies"
        )
        assert len(stored_rows) == len(set(HISTORY + INCOMPLETE_READINGS))
        assert all(
            (HISTORY + INCOMPLETE_READINGS).count(row[:3]) == row[3]
            for row in stored_rows
        )


def test_partition_compaction_writes_one_file_and_preserves_rows(spark, loaded):
    loaded.append_prices(prices(spark, HISTORY))
    rows_before = collect_sorted_tuples(loaded.raw.read())
    maintenance.compact_history_files(loaded, [date(2024, 3, 1)])
    assert [
        len(list_data_files(f"{loaded.raw.location}/event_date=2024-03-0{day}"))
        for day in (1, 2)
    ] == [1, 2]
    assert collect_sorted_tuples(loaded.raw.read()) == rows_before


def test_deduplication_aborts_if_rows_would_be_lost(loaded, monkeypatch):
    files_before = list_data_files(loaded.raw.location)
    original_merge_copies = quality.merge_copies
    monkeypatch.setattr(
        quality, "merge_copies", lambda raw_df: original_merge_copies(raw_df.dropna())
    )
    with pytest.raises(maintenance.LostRowsError):
        maintenance.deduplicate_history(loaded)
    loaded.ensure_raw_table()
    assert list_data_files(loaded.raw.location) == files_before


def test_deduplication_recovers_from_interrupted_partition_swap(loaded, monkeypatch):
    expected_rows = collect_sorted_tuples(
        loaded.prices().select("token", "timestamp", "price").distinct()
    )
    crash_after(monkeypatch, files, "touch")
    with pytest.raises(Crash):
        maintenance.deduplicate_history(loaded)
    # Simulate the worst-case crash: a partition's old files are deleted, but the new ones are not yet in place.
    shutil.rmtree(min(list_data_files(loaded.raw.location)).parent)
    assert (
        collect_sorted_tuples(loaded.prices(), "token", "timestamp", "price")
        == expected_rows
    )


def test_raw_versions_uses_one_row_per_file(spark, warehouse, monkeypatch):
    rows = [("A", T0 + hour * HOUR, 1.0) for hour in range(48)] + [("A", None, 1.0)] * 3
    for _ in range(2):
        warehouse.append_prices(prices(spark, rows))
    all_rows_df = warehouse.raw.read().select("event_date", freshness.source_file())
    assert freshness.raw_versions(warehouse) == freshness.versions_of(all_rows_df)
    monkeypatch.setattr(freshness, "versions_of", lambda df: df.count())
    assert freshness.raw_versions(warehouse) == len(
        list_data_files(warehouse.raw.location)
    )


@pytest.mark.parametrize("days", [3, 30])
def test_append_uses_concurrent_writers_and_writes_one_file_per_partition(
    spark, warehouse, monkeypatch, days
):
    prices_df = prices(
        spark, [("A", T0 + index % days * DAY + index, 1.0) for index in range(120)]
    )
    original_insert = type(prices_df.write).insertInto
    writer_limits = []

    def insert_spy(*args, **kwargs):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_insert(*args, **kwargs)

    monkeypatch.setattr(type(prices_df.write), "insertInto", insert_spy)
    assert (
        warehouse.append_prices(prices_df).chunks
        == len(list_data_files(warehouse.raw.location))
        == days
    )
    assert min(writer_limits) > 1
    assert collect_sorted_tuples(warehouse.prices()) == collect_sorted_tuples(prices_df)
