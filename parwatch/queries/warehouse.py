"""Queries that load, maintain and audit the stored price history."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parwatch.functions.bands import zscore_status
from parwatch.functions.clock import ceil_epoch_seconds
from parwatch.functions.predicates import null_safe_isin, is_symbol_too_long
from parwatch.operators import ingest, quality, rolling, snapshots
from parwatch.operators.zscores import sample_zscore
from parwatch.plans import freshness, loads, maintenance, models
from parwatch.queries import responses
from parwatch.queries.responses import read_poll_inputs
from parwatch.queries.scores import (
    ACCEPTED_SNAPSHOTS_SQL,
    COMBINED_PRICES_SQL,
    EVENT_DATE_SQL,
    rolling_zscores_sql,
    peg_status_sql,
    sample_zscores_sql,
    zscore_status_sql,
)
from parwatch.schemas import PRICE_COLUMNS
from parwatch.sources import csv_exports, landing, scratch
from parwatch.sources.inputs import read_table
from parwatch.sources.warehouse import Warehouse

# Fixed load time that keeps query results deterministic across runs.
LOAD_TIME = datetime(2024, 3, 15)

# Default archive cutoff. Rows at or after it keep their full rolling window in the live tier.
ARCHIVE_CUTOFF = datetime(2024, 3, 1)

_LOAD_TIME_SQL = f"TIMESTAMP '{LOAD_TIME}'"
_CUTOFF_SQL = f"epoch(TIMESTAMP '{ARCHIVE_CUTOFF}')"


def new_prices_sql(relation: str = "rounds") -> str:
    """Build SQL for the price rows appended by loading the responses in `relation`."""
    return f"""
    SELECT timestamp, token_symbol AS token, price, deviation_from_peg AS deviation_from_1
    FROM ({responses.snapshot_sql(relation)}) WHERE length(token_symbol) <= 10
    """


NEW_PRICES_SQL = new_prices_sql()
_LANDED_RESPONSES_SQL = (
    f"(FROM ({responses.READ_LANDED_RESPONSES_SQL}) WHERE status = 'ok')"
)
LANDED_PRICES_SQL = new_prices_sql(_LANDED_RESPONSES_SQL)

_PRICES_WITH_NEW_FLAG_SQL = f"""
SELECT timestamp, token, price, false AS is_new FROM prices
UNION ALL SELECT timestamp, token, price, true FROM ({NEW_PRICES_SQL})
"""


def create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse and seed its raw table with the price history."""
    warehouse = Warehouse.temporary(spark)
    warehouse.append_prices(read_table(spark, data_dir, "prices"))
    return warehouse


SETUP_WAREHOUSE_SQL = """
SELECT stage, relation, if(relation = 'health', 'view', 'table') AS kind,
       if(filled, (SELECT count(*) FROM prices), 0) AS row_count,
       if(filled, (SELECT count(DISTINCT token) FROM prices), 0) AS token_count
FROM (VALUES ('empty', 'raw', false), ('empty', 'health', false), ('empty', 'zscore', false),
             ('loaded', 'raw', true), ('loaded', 'health', true), ('loaded', 'zscore', false),
             ('rerun', 'raw', true), ('rerun', 'health', true), ('rerun', 'zscore', true)) AS t(stage, relation, filled)
"""


def setup_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse, load the history and rerun setup, returning per-relation counts after each stage."""
    warehouse = Warehouse.temporary(spark)

    def materialize_counts(stage: str) -> DataFrame:
        relations_df = models.describe_relations(warehouse)
        return scratch.materialize(
            relations_df.select(F.lit(stage).alias("stage"), "*"), "stage"
        )

    models.setup_warehouse(warehouse)
    stage_counts = [materialize_counts("empty")]
    warehouse.append_prices(read_table(spark, data_dir, "prices"))
    stage_counts.append(materialize_counts("loaded"))
    models.setup_warehouse(warehouse)
    stage_counts.append(materialize_counts("rerun"))
    return reduce(DataFrame.union, stage_counts)


DAILY_PRICE_LOAD_SQL = (
    f"FROM prices UNION ALL SELECT *, {_LOAD_TIME_SQL} FROM ({NEW_PRICES_SQL})"
)


def daily_price_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Append prices from the pending responses to the history and return the full raw table."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    loads.daily_price_load(
        warehouse, *read_poll_inputs(spark, data_dir), loaded_at=loaded_at
    )
    return warehouse.prices()


DAILY_LOAD_RECORDS_SQL = f"""
SELECT token, count(*) OVER own AS rows_loaded, timestamp, price, deviation_from_1 FROM ({NEW_PRICES_SQL})
WINDOW own AS (PARTITION BY token)
QUALIFY row_number() OVER (own ORDER BY timestamp DESC, price DESC) = 1
"""


def daily_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load on an empty warehouse and return its audit record for each token."""
    warehouse = Warehouse.temporary(spark)
    loads.daily_price_load(warehouse, *read_poll_inputs(spark, data_dir))
    return warehouse.recorded(loads.LOAD_RECORDS).drop("load_id")


def feed_load_summary_sql(load_name: str, relation: str) -> str:
    """Build SQL that summarizes a load's feed calls by symbol and outcome."""
    return f"""(
    SELECT '{load_name}' AS load_name, token_symbol, outcome, count(polled_at) OVER own AS calls,
           polled_at AS last_polled_at, error AS last_error
    FROM ({responses.symbol_calls_sql(relation)})
    WINDOW own AS (PARTITION BY token_symbol, outcome)
    QUALIFY row_number() OVER (own ORDER BY polled_at DESC, error DESC) = 1
    )"""


LOAD_FEED_ACCOUNTS_SQL = f"""
{feed_load_summary_sql("rounds", "rounds")} UNION ALL {feed_load_summary_sql("landing", _LANDED_RESPONSES_SQL)}
"""


def load_feed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending responses, then the landed ones, and return each load's summary by symbol and outcome."""
    warehouse = Warehouse.temporary(spark)
    pending_df, feeds_df, watchlist_df = read_poll_inputs(spark, data_dir)
    landed_df = landing.select_valid_responses(
        landing.parse_response_lines(read_table(spark, data_dir, "response_lines"))
    )
    loads.load_responses(
        warehouse, pending_df, feeds_df, watchlist_df, load_id="rounds"
    )
    loads.load_responses(
        warehouse, landed_df, feeds_df, watchlist_df, load_id="landing"
    )
    summary_df = warehouse.recorded(loads.FEED_ACCOUNTS)
    return summary_df.select(
        F.col("load_id").alias("load_name"), *summary_df.drop("load_id").columns
    )


ZSCORE_FRESHNESS_SQL = f"""
SELECT {EVENT_DATE_SQL} AS event_date, count(*) AS raw_rows, count(*) FILTER (NOT is_new) AS scored_rows,
       bool_or(timestamp // 86400 IN (SELECT timestamp // 86400 + unnest([0, 1]) FROM ({NEW_PRICES_SQL}))) IS TRUE
       AS is_stale
FROM ({_PRICES_WITH_NEW_FLAG_SQL}) GROUP BY 1
"""


def zscore_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the history, load the responses without a refresh, and report which days have stale z-scores."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    models.build_models(warehouse, "sample")
    loads.load_responses(warehouse, *read_poll_inputs(spark, data_dir))
    return freshness.zscore_freshness(warehouse)


LOAD_AND_REFRESH_SQL = sample_zscores_sql(DAILY_PRICE_LOAD_SQL)


def load_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending responses, refresh the health and z-score models, and return the sample z-score table."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    loads.load_and_refresh(warehouse, *read_poll_inputs(spark, data_dir))
    return warehouse.scores()


DAILY_MONITORING_RUN_SQL = f"""
SELECT token, count(*) OVER own AS total_rows, count(*) FILTER (is_new) OVER own AS new_rows, timestamp, price,
       {peg_status_sql()} AS peg_status, population_zscore AS zscore,
       if(observations_24h < 2, NULL, {zscore_status_sql()}) AS zscore_status
FROM ({rolling_zscores_sql(_PRICES_WITH_NEW_FLAG_SQL)}) WHERE token <> 'DAI'
WINDOW own AS (PARTITION BY token)
QUALIFY row_number() OVER (own ORDER BY timestamp DESC, price DESC) = 1
"""


def daily_monitoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending responses, build the health and z-score models, and report each token's latest status."""
    return loads.daily_monitoring_run(
        create_warehouse_with_history(spark, data_dir),
        *read_poll_inputs(spark, data_dir),
    )


APPEND_SNAPSHOTS_SQL = f"""
FROM prices UNION ALL SELECT * EXCLUDE (batch_id), {_LOAD_TIME_SQL} FROM ({ACCEPTED_SNAPSHOTS_SQL})
"""


def append_snapshots(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Append the snapshots, accepting or rejecting each batch as a whole, and return the full raw table."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    loads.append_batches(
        warehouse, read_table(spark, data_dir, "snapshots"), loaded_at=loaded_at
    )
    return warehouse.prices()


MERGE_SNAPSHOTS_SQL = f"""
WITH winners AS (
    SELECT * EXCLUDE (batch_id), {_LOAD_TIME_SQL} AS loaded_at FROM ({ACCEPTED_SNAPSHOTS_SQL})
    QUALIFY row_number()
        OVER (PARTITION BY token, timestamp ORDER BY batch_id DESC, price DESC, deviation_from_1 DESC) = 1
)
SELECT *, 'kept' AS action FROM prices ANTI JOIN winners USING (token, timestamp)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN prices USING (token, timestamp)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN prices USING (token, timestamp)
"""


def merge_snapshots(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the snapshots on (token, timestamp) and return the raw table with each row's merge action."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    report = maintenance.merge_batches(
        warehouse, read_table(spark, data_dir, "snapshots"), loaded_at
    )
    return maintenance.merge_outcome(warehouse, report.load_id)


COMPACT_PRICE_HISTORY_SQL = f"""
SELECT timestamp, token, price, price - 1 AS deviation_from_1, min(loaded_at) AS loaded_at, count(*) AS copies,
       {EVENT_DATE_SQL} AS event_date
FROM prices GROUP BY timestamp, token, price
"""


def compact_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the price history and return the compacted table."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    maintenance.deduplicate_history(warehouse)
    return warehouse.raw.read().drop("load_id")


ARCHIVE_PRICE_HISTORY_SQL = f"""
SELECT timestamp, token, price, deviation_from_1, loaded_at,
       if(timestamp < {_CUTOFF_SQL} - 86400, 'archive', 'live') AS tier,
       if(timestamp < {_CUTOFF_SQL}, NULL, sample_zscore) AS zscore,
       if(timestamp < {_CUTOFF_SQL}, NULL, {zscore_status_sql()}) AS zscore_status
FROM ({rolling_zscores_sql()})
"""


def archive_price_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive old readings and return both tiers. Rows at or after the cutoff are scored from the live tier only."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    maintenance.archive_history(warehouse, cutoff)
    is_scored = F.isnull("timestamp") | (
        F.col("timestamp") >= ceil_epoch_seconds(cutoff)
    )
    score_exprs = {
        "zscore": sample_zscore(),
        "zscore_status": zscore_status(sample_zscore()),
    }
    live_df = rolling.with_frames(warehouse.prices()).select(
        *PRICE_COLUMNS,
        F.lit("live").alias("tier"),
        *(F.when(is_scored, expr).alias(name) for name, expr in score_exprs.items()),
    )
    archived_df = (
        warehouse.ensure_archive()
        .read()
        .select(*PRICE_COLUMNS, F.lit("archive").alias("tier"))
    )
    return live_df.unionByName(archived_df, allowMissingColumns=True)


REFRESH_ZSCORES_INCREMENTAL_SQL = f"""
SELECT *, {EVENT_DATE_SQL} AS event_date,
       coalesce(timestamp // 86400 IN (SELECT timestamp // 86400 + unnest([0, 1]) FROM ({ACCEPTED_SNAPSHOTS_SQL})),
                false) AS refreshed
FROM ({sample_zscores_sql(COMBINED_PRICES_SQL)})
"""


def refresh_zscores_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the snapshots, recompute only the affected days, and return the z-scores with those days flagged."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    models.build_models(warehouse, "sample")
    report = loads.append_batches(warehouse, read_table(spark, data_dir, "snapshots"))
    refreshed_dates = models.refresh_zscores(warehouse, report.days, "sample")
    return warehouse.zscores.read().withColumn(
        "refreshed", null_safe_isin("event_date", refreshed_dates)
    )


TABLE_STATS_SQL = "SELECT count(*) AS total_rows, count(DISTINCT token) AS distinct_tokens FROM prices"


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count and distinct token count, as reported by the loader."""
    return snapshots.table_stats(read_table(spark, data_dir, "prices"))


PRICE_QUALITY_AUDIT_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS row_count,
       count(*) FILTER (token IS NULL OR timestamp IS NULL) AS null_keys,
       count(*) FILTER (price IS NULL) AS null_prices,
       count(*) FILTER (price <= 0) AS non_positive_prices,
       count(price) FILTER (deviation_from_1 IS NULL OR abs(deviation_from_1 - (price - 1)) > 1e-9) AS bad_deviations,
       count(*) FILTER (epoch_us(loaded_at) // 1000000 - timestamp > 600) AS late_rows,
       count(*) FILTER (copy > 1) AS repeated_rows
FROM (SELECT *, row_number() OVER (PARTITION BY token, timestamp, price ORDER BY loaded_at) AS copy FROM prices)
GROUP BY 1
"""


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw table's nulls, non-positive prices, invalid deviations, late rows and duplicates by load date."""
    return quality.price_quality_audit(read_table(spark, data_dir, "prices"))


RECONCILE_PRICE_SOURCES_SQL = f"""
WITH delivered AS (
    SELECT 'rounds' AS source, token_symbol AS token, timestamp, price FROM ({responses.INGEST_SNAPSHOT_SQL})
    UNION ALL SELECT 'landing', token, timestamp, price FROM ({LANDED_PRICES_SQL})
    UNION ALL SELECT 'exports', token, timestamp, price FROM ({responses.IMPORT_CSV_EXPORTS_SQL})
    UNION ALL SELECT 'snapshots', token_symbol, timestamp, price FROM snapshots
), judged AS (
    SELECT *, stored IS NULL AS missing, len([p FOR p IN stored IF abs(p - price) <= 1e-12]) > 0 AS agrees
    FROM delivered
    LEFT JOIN (SELECT token, timestamp, list(price) AS stored FROM prices GROUP BY ALL) USING (token, timestamp)
)
SELECT source, token, count(*) FILTER (agrees) AS stored_rows, count(*) FILTER (NOT agrees) AS conflicting_rows,
       count(*) FILTER (missing) AS missing_rows, min(timestamp) FILTER (missing) AS first_missing,
       max(timestamp) FILTER (missing) AS last_missing
FROM judged GROUP BY ALL
"""


def reconcile_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all four price sources against the history to find missing or conflicting rows."""
    pending_df, feeds_df, watchlist_df = read_poll_inputs(spark, data_dir)
    parsed_df = landing.parse_response_lines(
        read_table(spark, data_dir, "response_lines")
    )
    landed_df = ingest.ingest(
        landing.select_valid_responses(parsed_df), feeds_df, watchlist_df
    )
    sources = {
        "rounds": snapshots.conform_prices(
            ingest.ingest(pending_df, feeds_df, watchlist_df)
        ),
        "landing": snapshots.conform_prices(landed_df.filter(~is_symbol_too_long())),
        "exports": csv_exports.parse_export_lines(
            read_table(spark, data_dir, "export_lines")
        ).filter("is_good"),
        "snapshots": snapshots.conform_prices(read_table(spark, data_dir, "snapshots")),
    }
    return quality.reconcile_sources(sources, read_table(spark, data_dir, "prices"))
