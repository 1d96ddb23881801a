"""Tests for streaming jobs across micro-batches: output timing and recovery from failures and restarts."""

import random
import threading

import pytest
from pyspark.errors import StreamingQueryException

from parwatch.config import (
    BATCH_BYTES_SETTING,
    DAY,
    HOUR,
    MAX_LOAD_DELAY,
    MAX_UPDATE_GAP,
)
from parwatch.operators.zscores import VARIANTS, population_zscores, sample_zscores
from parwatch.plans import loads, models
from parwatch.session import overridden
from parwatch.sources import files
from parwatch.sources.tables import PartitionedTable
from parwatch.sources.warehouse import Warehouse
from parwatch.streaming import followers, loaders, monitors, replay
from parwatch.streaming.replay import split
from parwatch.streaming.upserts import UpsertTable
from tests.compare import assert_same_rows
from tests.rows import (
    INCOMPLETE_READINGS,
    T0,
    Crash,
    make_address,
    crash_after,
    prices,
    registry,
    make_response_line,
    responses,
    encode_round_data,
    table,
    collect_sorted_tuples,
)


def send_prices(job, rows):
    prices(job.spark, rows).coalesce(1).write.mode("append").parquet(job.source)


def send_responses(job, rows):
    responses(job.spark, rows).coalesce(1).write.mode("append").parquet(job.source)


def fail_and_resume(job):
    with pytest.raises(StreamingQueryException, match="Crash"):
        job.catch_up()
    job.catch_up()


def test_split_batches_contain_every_row_once_in_order(spark):
    values = [*range(90), *[40] * 10, None]
    df = table(spark, "x INT", [(value,) for value in values])
    batches = [
        collect_sorted_tuples(df.filter(predicate))
        for predicate in split(df, "x", 3)[0]
    ]
    assert len(batches) == 3
    assert batches[-1].pop(0) == (None,)
    assert [value for batch in batches for (value,) in batch] == sorted(values[:-1])


def test_running_loader_continues_after_empty_batch_and_crash(
    spark, warehouse, tmp_path, monkeypatch
):
    reports, stop_event = [], threading.Event()

    def on_report(report):
        reports.append(report)
        if report.status == "empty":
            crash_after(monkeypatch, Warehouse, "append_prices")
            send_responses(
                job,
                [(T0, make_address(1), encode_round_data(10**8))] * 2
                + [(T0, make_address(4), encode_round_data(10**8))],
            )
        else:
            stop_event.set()

    job = loaders.ResponseLoader(
        warehouse, str(tmp_path), *registry(spark), on_report=on_report
    )
    send_responses(job, [(T0, make_address(1), None, None, "timeout")])
    job.run(interval=0.1, stop=stop_event)
    job.on_report = reports.append
    job.catch_up()

    outcomes = [
        (report.status, report.rows_loaded, report.rows_set_aside) for report in reports
    ]
    assert outcomes == [("empty", 0, 1), ("success", 2, 1), ("empty", 0, 0)]
    assert collect_sorted_tuples(job.results(), "token") == [("USDC",)] * 2
    assert collect_sorted_tuples(
        warehouse.recorded(loads.REJECTED_RESPONSES), "reason"
    ) == [("call_failed",)]


def test_job_raises_when_retries_are_exhausted(warehouse, tmp_path, monkeypatch):
    job = followers.LatestStatus(warehouse, str(tmp_path))
    send_prices(job, [("A", T0, 1.0)])
    crash_after(monkeypatch, UpsertTable, "upsert", times=2)
    with pytest.raises(StreamingQueryException, match="Crash"):
        job.run(interval=0.1, retries=1)


def test_job_without_retry_limit_retries_until_success(
    warehouse, tmp_path, monkeypatch
):
    job = followers.LatestStatus(warehouse, str(tmp_path))
    stop_event = threading.Event()
    failing_attempts = iter(range(14))
    original_upsert = UpsertTable.upsert

    def flaky_upsert(*args):
        if next(failing_attempts, None) is not None:
            raise Crash
        original_upsert(*args)
        stop_event.set()

    monkeypatch.setattr(UpsertTable, "upsert", flaky_upsert)
    send_prices(job, [("A", T0, 1.0)])
    job.run(interval=0.01, stop=stop_event)
    assert job.results().count() == 1


def test_landed_files_load_once_in_bounded_batches(spark, warehouse, tmp_path):
    reports = []
    # The truncated line is synthetic test data.
    (tmp_path / "a.jsonl").write_text(
        f"{make_response_line()}\n{make_response_line()[:40]}\n\n"
    )
    (tmp_path / "b.jsonl").write_text(make_response_line())
    with overridden(spark, {BATCH_BYTES_SETTING: "1"}):
        for _ in range(2):
            loaders.LandedFileLoader(
                warehouse, str(tmp_path), *registry(spark), on_report=reports.append
            ).catch_up()
    assert [report.rows_loaded for report in reports] == [1, 1, 0]
    (corrupt_record,) = warehouse.recorded(loads.UNREADABLE_LINES).collect()
    assert corrupt_record.file_name.endswith("a.jsonl")


def test_refreshing_loader_keeps_scores_and_totals_current(spark, warehouse, tmp_path):
    totals = []

    def on_report(report):
        assert_same_rows(warehouse.scores(), sample_zscores(warehouse.health()))
        totals.append((report.total_rows, report.distinct_tokens))

    warehouse.append_prices(prices(spark, [("USDC", T0 + DAY, 1.0), (None, None, 1.0)]))
    models.build_models(warehouse, "sample")
    warehouse.append_prices(prices(spark, [("UNSCORED", T0 + 9 * DAY, 1.0)]))
    job = loaders.RefreshingLoader(
        warehouse, str(tmp_path), *registry(spark), on_report=on_report
    )
    for timestamp in (T0 + DAY + 60, T0 + HOUR):
        send_responses(
            job,
            [
                (
                    timestamp,
                    make_address(feed),
                    encode_round_data(99_000_000 + timestamp % 977),
                )
                for feed in (1, 2)
            ],
        )
    with overridden(spark, {BATCH_BYTES_SETTING: "1"}):
        job.catch_up()
    assert totals == [(5, 3), (7, 3)]


def test_late_row_backfills_score_for_previously_single_row_frame(
    spark, warehouse, monkeypatch
):
    models.setup_warehouse(warehouse)
    job = followers.ZscoreRefresher(warehouse)
    warehouse.append_prices(prices(spark, [("A", T0 + 10, 1.0)]))
    job.catch_up()
    assert job.results().isEmpty()

    warehouse.append_prices(prices(spark, [("A", T0 - 10, 1.1, DAY)]))
    crash_after(monkeypatch, models, "follow_arrivals")
    fail_and_resume(job)
    assert job.results().count() == 1
    assert_same_rows(job.results(), population_zscores(warehouse.prices()))


@pytest.mark.parametrize("variant", VARIANTS)
def test_batch_rescores_only_affected_tokens_and_time_ranges(
    spark, warehouse, monkeypatch, variant
):
    history = [
        (token, T0 + hour * HOUR, 1 + hour % 7 / 1e3)
        for token in ("A", "B", None)
        for hour in range(0, 120, 6)
    ]
    job = followers.ZscoreRefresher(warehouse, variant)
    score_fn = VARIANTS[variant]
    scored_batches = []
    warehouse.append_prices(prices(spark, history + INCOMPLETE_READINGS))
    job.catch_up()

    def score_spy(df):
        scored_batches.append(collect_sorted_tuples(df, "token", "timestamp"))
        return score_fn(df)

    monkeypatch.setitem(VARIANTS, variant, score_spy)
    for late_rows in (
        [("A", T0 + 54 * HOUR, 0.9)],
        [("UNTIMED", None, 0.6), (None, T0 + 115 * HOUR, 0.9)],
    ):
        warehouse.append_prices(prices(spark, late_rows))
        job.catch_up()
        assert_same_rows(job.results(), score_fn(warehouse.prices()))
    assert scored_batches == [
        [("A", T0 + hour * HOUR) for hour in sorted([54, *range(30, 79, 6)])],
        [(None, T0 + hour * HOUR) for hour in (96, 102, 108, 114, 115)]
        + [("UNTIMED", None)] * 2,
    ]


def test_feed_warning_updates_on_late_responses_and_clears_on_recovery(
    spark, warehouse, tmp_path, monkeypatch
):
    job = followers.FeedWarningsJob(warehouse, str(tmp_path), *registry(spark))

    def collect_warnings():
        return collect_sorted_tuples(
            job.results().filter("token_symbol IN ('USDC', 'NOFEED')"),
            "warning",
            "failures",
        )

    assert collect_warnings() == [("no_feed", 0), ("not_polled", 0)]
    send_responses(
        job,
        [
            (T0 + offset, make_address(1), None, None, "timeout")
            for offset in (10, 20, 30, 30)
        ],
    )
    crash_after(monkeypatch, UpsertTable, "replace")
    fail_and_resume(job)
    assert collect_warnings() == [("failing", 4), ("no_feed", 0)]
    for offset, expected in (
        (20, [("failing", 2), ("no_feed", 0)]),
        (30, [("no_feed", 0)]),
    ):
        send_responses(job, [(T0 + offset, make_address(1), encode_round_data(10**8))])
        job.catch_up()
        assert collect_warnings() == expected


def test_latest_status_counts_replayed_late_row_once(warehouse, tmp_path, monkeypatch):
    job = followers.LatestStatus(warehouse, str(tmp_path))
    send_prices(job, [("A", T0, 1.0), ("B", T0, None)])
    job.catch_up()
    send_prices(job, [("A", T0 - DAY, 0.5), (None, T0, 1.0)])
    crash_after(monkeypatch, UpsertTable, "upsert")
    fail_and_resume(job)
    assert collect_sorted_tuples(job.results(), "token", "peg_status", "rows_seen") == [
        ("A", "healthy", 2),
        ("B", "critical", 1),
    ]


def test_new_rounds_are_deduplicated_across_batches(warehouse, tmp_path, monkeypatch):
    job = followers.NewRoundsJob(warehouse, str(tmp_path))
    send_responses(
        job, [(T0, make_address(1), encode_round_data(10**8, round_id=5))] * 2
    )
    job.catch_up()
    assert collect_sorted_tuples(job.results(), "round_id") == [(5,)]
    send_responses(
        job,
        [
            (
                T0 + 30 * DAY,
                make_address(1).lower(),
                encode_round_data(10**8, round_id=round_id),
            )
            for round_id in (4, 5)
        ],
    )
    crash_after(monkeypatch, PartitionedTable, "put")
    fail_and_resume(job)
    assert collect_sorted_tuples(job.results(), "round_id") == [(4,), (5,)]


def test_live_zscores_across_micro_batches_match_batch_scores(
    spark, warehouse, tmp_path, monkeypatch
):
    rng = random.Random(14)
    on_time_rows = [
        (
            rng.choice("AB"),
            T0 + rng.randrange(600) * 300,
            round(rng.gauss(1, 1e-3), 4),
            rng.choice([0, 300, 600]),
        )
        for _ in range(900)
    ]
    on_time_rows.sort(key=lambda row: row[1] + row[3])
    job = monitors.LiveZscores(warehouse, str(tmp_path))

    send_prices(job, [*on_time_rows[:300], *INCOMPLETE_READINGS, ("A", T0, 5.0, 601)])
    job.catch_up()
    max_event_time = max(row[1] for row in on_time_rows[:300])
    assert job.results().count() == sum(
        row[1] < max_event_time - 600 for row in on_time_rows
    )

    send_prices(job, on_time_rows[300:600])
    crash_after(monkeypatch, PartitionedTable, "put")
    fail_and_resume(job)
    send_prices(job, on_time_rows[600:])
    job.finish()
    assert_same_rows(job.results(), sample_zscores(prices(spark, on_time_rows)))
    assert job.set_aside().count() == len(INCOMPLETE_READINGS) + 1


def test_one_minute_live_zscore_batch_reads_only_frame_boundary_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    rows = [
        (token, T0 + 60 * minute, 1 + minute % 11 / 1e4, 0)
        for minute in range(30 * 60 + 14)
        for token in "AB"
    ]
    job = monitors.LiveZscores(warehouse, str(tmp_path))
    original_readings = monitors.LiveZscores._readings
    row_counts = []

    def readings_spy(*args):
        row_counts.append(original_readings(*args).count())
        return original_readings(*args)

    for batch in (rows[:-4], rows[-4:-2]):
        send_prices(job, batch)
        job.catch_up()
    monkeypatch.setattr(monitors.LiveZscores, "_readings", readings_spy)
    send_prices(job, rows[-2:])
    job.catch_up()
    assert 0 < sum(row_counts) <= 2 * 61
    job.finish()
    assert_same_rows(job.results(), sample_zscores(prices(spark, rows)))
    assert len(job._table().partitions()) == 1


def test_alerts_restore_state_after_restart_and_wait_for_late_rows(
    warehouse, tmp_path, monkeypatch
):
    job = monitors.StatusAlerts(warehouse, str(tmp_path))
    send_prices(job, [("A", T0, 0.9), ("B", T0, 1.0), ("B", T0 + HOUR, 0.9)])
    job.catch_up()
    assert collect_sorted_tuples(job.results()) == [("A", T0, 0.9, None, "critical")]

    job = monitors.StatusAlerts(warehouse, str(tmp_path))
    send_prices(
        job,
        [
            ("B", T0 + HOUR, 1.0, 600),
            ("A", T0 + 2 * HOUR, 0.8),
            ("A", T0 + 3 * HOUR, 1.0),
        ],
    )
    crash_after(monkeypatch, PartitionedTable, "put")
    fail_and_resume(job)
    job.finish()
    assert collect_sorted_tuples(job.results())[1:] == [
        ("A", T0 + 3 * HOUR, 1.0, "critical", "healthy")
    ]


@pytest.mark.parametrize(
    ("monitor", "while_running", "at_the_end"),
    [
        (monitors.SlidingHealth, ["GONE"] * 4, ["GONE"] * 4 + ["LIVE"] * 4),
        (monitors.CriticalSessions, ["GONE"], ["GONE", "LIVE"]),
        (monitors.SilentTokens, ["GONE"], ["GONE"]),
    ],
)
def test_idle_token_windows_close_when_other_tokens_advance_watermark(
    warehouse, tmp_path, monitor, while_running, at_the_end
):
    job = monitor(warehouse, str(tmp_path))
    send_prices(
        job,
        [("GONE", T0, 0.9), ("LIVE", T0 + MAX_UPDATE_GAP + MAX_LOAD_DELAY + 2, 0.9)],
    )
    job.catch_up()
    assert [
        token for (token,) in collect_sorted_tuples(job.results(), "token")
    ] == while_running
    job.finish()
    assert [
        token for (token,) in collect_sorted_tuples(job.results(), "token")
    ] == at_the_end


def test_rescore_count_does_not_grow_with_history_size(spark, warehouse, monkeypatch):
    prices_df = prices(
        spark, [("A", T0 + hour * HOUR, 1 + hour % 7 / 1e3) for hour in range(60)]
    )
    monkeypatch.setattr(replay, "_MAX_ROWS_PER_CORE", 3)
    scores_df = replay.replay_as_loads(followers.ZscoreRefresher(warehouse), prices_df)
    assert_same_rows(scores_df, population_zscores(prices_df))
    assert (
        warehouse.raw.read().select("load_id").distinct().count() == replay.MIN_BATCHES
    )
    assert (
        len(split(prices_df, "loaded_at", replay.MIN_BATCHES)[0]) > replay.MIN_BATCHES
    )


def test_score_refresh_count_does_not_grow_with_response_count(
    spark, warehouse, tmp_path, monkeypatch
):
    responses_df = responses(
        spark,
        [
            (T0 + hour * HOUR, make_address(1), encode_round_data(10**8 + hour))
            for hour in range(60)
        ],
    )
    reports = []
    monkeypatch.setattr(replay, "_MAX_ROWS_PER_CORE", 3)
    job = loaders.RefreshingLoader(
        warehouse, str(tmp_path), *registry(spark), on_report=reports.append
    )
    assert_same_rows(
        replay.replay_as_files(job, responses_df, "polled_at"),
        sample_zscores(warehouse.health()),
    )
    assert (len(reports), reports[-1].total_rows) == (replay.MIN_BATCHES, 60)


def test_live_zscores_buffer_only_rows_at_or_after_watermark(
    spark, warehouse, tmp_path, monkeypatch
):
    rows = [
        ("A", T0 + 60 * minute, 1 + minute % 11 / 1e4, 0) for minute in range(26 * 60)
    ] * 2
    job = monitors.LiveZscores(warehouse, str(tmp_path))
    send_prices(job, rows)
    crash_after(monkeypatch, UpsertTable, "replace")
    fail_and_resume(job)
    buffered_df = UpsertTable(
        spark, f"{job.checkpoint}/waiting", "timestamp BIGINT", "token"
    ).read()
    assert collect_sorted_tuples(buffered_df) == sorted(
        (row[1],) for row in rows if row[1] >= rows[-1][1] - MAX_LOAD_DELAY
    )
    assert not files.exists(spark, f"{job.checkpoint}/results/state")

    # This row arrives out of load order, after its timestamp has already been scored.
    send_prices(job, [("A", T0 + HOUR, 0.5, 0)])
    job.finish()
    assert_same_rows(job.results(), sample_zscores(prices(spark, rows)))
