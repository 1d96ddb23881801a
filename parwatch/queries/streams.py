"""Queries that replay a full table through each streaming job, stopping and restarting it during the replay."""

from pyspark.sql import DataFrame, SparkSession

from parwatch.plans import loads, models
from parwatch.queries.responses import (
    ORACLE_UPDATES_SQL,
    read_poll_inputs,
    symbol_calls_sql,
)
from parwatch.queries.scores import peg_status_sql, sample_zscores_sql
from parwatch.queries.warehouse import (
    LANDED_PRICES_SQL,
    NEW_PRICES_SQL,
    create_warehouse_with_history,
)
from parwatch.sources import scratch
from parwatch.sources.inputs import read_table, read_tables
from parwatch.sources.warehouse import Warehouse
from parwatch.streaming import followers, loaders, monitors
from parwatch.streaming.replay import replay_as_files, replay_as_loads

_ON_TIME_SQL = """
SELECT token, timestamp, price FROM prices
WHERE token IS NOT NULL AND price IS NOT NULL AND epoch_us(loaded_at) // 1000000 - timestamp BETWEEN 0 AND 600
"""

_ON_TIME_TICKS_SQL = (
    f"SELECT token, timestamp, max(price) AS price FROM ({_ON_TIME_SQL}) GROUP BY ALL"
)


def _replay_prices(
    spark: SparkSession, data_dir: str, follower: type[followers.PriceStreamJob]
) -> DataFrame:
    job = follower(
        Warehouse.temporary(spark), scratch.create_scratch_dir(spark, "prices")
    )
    return replay_as_files(job, read_table(spark, data_dir, "prices"), "loaded_at")


def _replay_responses(
    warehouse: Warehouse, data_dir: str, loader_cls: type[loaders.ResponseLoader]
) -> DataFrame:
    responses_df, feeds_df, watchlist_df = read_poll_inputs(warehouse.spark, data_dir)
    job = loader_cls(
        warehouse,
        scratch.create_scratch_dir(warehouse.spark, "responses"),
        feeds_df,
        watchlist_df,
    )
    return replay_as_files(job, responses_df, "polled_at")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into an empty raw table with exactly-once semantics and return the table."""
    return _replay_responses(
        Warehouse.temporary(spark), data_dir, loaders.ResponseLoader
    )


def continuous_load_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into the price history and return the continuously refreshed sample z-scores."""
    return _replay_responses(
        create_warehouse_with_history(spark, data_dir),
        data_dir,
        loaders.RefreshingLoader,
    )


def catch_up_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled load after each of two batches of JSON files, rerun it, and return the raw table."""
    lines_df, feeds_df, watchlist_df = read_tables(
        spark, data_dir, "response_lines", "feeds", "wanted"
    )
    job = loaders.LandedFileLoader(
        Warehouse.temporary(spark),
        scratch.create_scratch_dir(spark, "landing"),
        feeds_df,
        watchlist_df,
    )
    replay_as_files(job, lines_df, "line_id", least=2, lines="raw_line")
    job.catch_up()
    return job.results()


CONTINUOUS_LANDED_LOAD_SQL = sample_zscores_sql(
    f"SELECT * EXCLUDE (loaded_at) FROM prices UNION ALL ({NEW_PRICES_SQL}) UNION ALL ({LANDED_PRICES_SQL})"
)


def continuous_landed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a daily load that leaves the z-scores stale, stream the landed files, and return the z-scores."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    responses_df, feeds_df, watchlist_df = read_poll_inputs(spark, data_dir)
    models.build_models(warehouse, "sample")
    loads.daily_price_load(warehouse, responses_df, feeds_df, watchlist_df)
    job = loaders.LandingWatcher(
        warehouse, scratch.create_scratch_dir(spark, "landing"), feeds_df, watchlist_df
    )
    return replay_as_files(
        job, read_table(spark, data_dir, "response_lines"), "line_id", lines="raw_line"
    )


FEED_WARNINGS_SQL = f"""
WITH calls AS (
    SELECT *, max(polled_at) FILTER (outcome IN ('loaded', 'too_long')) OVER (PARTITION BY token_symbol) AS last_good_at
    FROM ({symbol_calls_sql()})
)
SELECT token_symbol, if(count(polled_at) = 0, any_value(outcome), 'failing') AS warning, last_good_at,
       count(polled_at) AS failures, min(polled_at) AS failing_since
FROM calls WHERE last_good_at IS NULL OR polled_at > last_good_at GROUP BY token_symbol, last_good_at
"""


def stream_feed_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses and return the active warnings for watchlist symbols with a missing or failing feed."""
    responses_df, feeds_df, watchlist_df = read_poll_inputs(spark, data_dir)
    job = followers.FeedWarningsJob(
        Warehouse.temporary(spark),
        scratch.create_scratch_dir(spark, "responses"),
        feeds_df,
        watchlist_df,
    )
    return replay_as_files(job, responses_df, "polled_at")


def stream_peg_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each streamed price by peg status and return the health table."""
    return _replay_prices(spark, data_dir, followers.HealthFollower)


def stream_refresh_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the population z-score table from a stream, recomputing earlier scores for late-arriving data."""
    return replay_as_loads(
        followers.ZscoreRefresher(Warehouse.temporary(spark)),
        read_table(spark, data_dir, "prices"),
    )


LIVE_ZSCORES_SQL = sample_zscores_sql(_ON_TIME_SQL)


def stream_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sample z-scores for on-time prices, waiting ten minutes for out-of-order data."""
    return _replay_prices(spark, data_dir, monitors.LiveZscores)


LATEST_STATUS_SQL = f"""
SELECT token, timestamp, price, price - 1 AS deviation_from_peg, {peg_status_sql()} AS peg_status,
       count(*) OVER (PARTITION BY token) AS rows_seen
FROM prices WHERE token IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY token ORDER BY timestamp DESC, price DESC) = 1
"""


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest status as prices arrive and return one row per token."""
    return _replay_prices(spark, data_dir, followers.LatestStatus)


STATUS_ALERTS_SQL = f"""
SELECT token, timestamp, price, lag(new_status) OVER (PARTITION BY token ORDER BY timestamp) AS old_status, new_status
FROM (SELECT *, {peg_status_sql()} AS new_status FROM ({_ON_TIME_TICKS_SQL}))
QUALIFY new_status <> coalesce(old_status, 'healthy')
"""


def stream_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a token's peg status changes, including recoveries."""
    return _replay_prices(spark, data_dir, monitors.StatusAlerts)


SLIDING_HEALTH_SQL = f"""
SELECT token, window_start, count(*) AS readings, avg(price - 1) AS mean_deviation,
       max(abs(price - 1)) AS max_abs_deviation, count(*) FILTER (abs(price - 1) > 1e-3) AS off_peg_rows
FROM (SELECT *, (timestamp // 900 - unnest([0, 1, 2, 3])) * 900 AS window_start FROM ({_ON_TIME_SQL})) GROUP BY ALL
"""


def stream_sliding_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit per-token deviation statistics over a one-hour window that slides every 15 minutes."""
    return _replay_prices(spark, data_dir, monitors.SlidingHealth)


CRITICAL_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY token ORDER BY timestamp) > 3600 AS opens
    FROM ({_ON_TIME_SQL}) WHERE abs(price - 1) > 5e-3
)
SELECT token, min(timestamp) AS started_at, max(timestamp) AS last_seen_at, count(*) AS readings,
       max(abs(price - 1)) AS max_abs_deviation
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY token ORDER BY timestamp) AS incident FROM marked)
GROUP BY token, incident
"""


def stream_critical_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize critical readings into incidents so a flapping price triggers only one alert."""
    return _replay_prices(spark, data_dir, monitors.CriticalSessions)


SILENT_TOKENS_SQL = f"""
SELECT token, timestamp AS last_seen_at, timestamp + 7200 AS due_at, price AS last_price FROM ({_ON_TIME_TICKS_SQL})
QUALIFY coalesce(lead(timestamp) OVER (PARTITION BY token ORDER BY timestamp), max(timestamp) OVER ()) > due_at
"""


def stream_silent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a token has had no new price for two hours."""
    return _replay_prices(spark, data_dir, monitors.SilentTokens)


NEW_ROUNDS_SQL = f"SELECT DISTINCT * EXCLUDE (polled_at) FROM ({ORACLE_UPDATES_SQL}) WHERE answer IS NOT NULL"


def stream_new_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed polls into a change feed with one row per oracle update."""
    job = followers.NewRoundsJob(
        Warehouse.temporary(spark), scratch.create_scratch_dir(spark, "responses")
    )
    return replay_as_files(job, read_table(spark, data_dir, "rounds"), "polled_at")
