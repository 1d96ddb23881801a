"""Jobs that load prices into the raw table and quarantine records that cannot be loaded."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch import schemas
from parwatch.functions.predicates import is_symbol_too_long
from parwatch.operators import accounts, ingest, snapshots
from parwatch.plans import models
from parwatch.sources import csv_exports, landing, scratch
from parwatch.sources.warehouse import Load, Warehouse, collect_event_dates

log = logging.getLogger(__name__)

# Audit, landing and quarantine tables written by the load jobs.
LOAD_RECORDS = "load_records"
FEED_ACCOUNTS = "feed_accounts"
LANDED_RESPONSES = "landed_responses"
REJECTED_RESPONSES = "rejected_responses"
OVERSIZED_SYMBOLS = "oversized_symbols"
REFUSED_SNAPSHOTS = "refused_snapshots"
UNREADABLE_LINES = "unreadable_lines"
BAD_EXPORT_LINES = "bad_export_lines"

_SKIPPED_SYMBOLS_MESSAGE = (
    "Skipping %d wanted symbols without a feed; all are listed in %s"
)


class NoPricesError(RuntimeError):
    """Raised when no response from a requested feed contains a price."""


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a single load. Table totals are only populated by jobs that also refresh the models."""

    load: Load
    rows_loaded: int = 0
    chunks: int = 0
    rows_set_aside: int = 0
    days: frozenset[date | None] = field(default=frozenset(), repr=False)
    total_rows: int | None = None
    distinct_tokens: int | None = None

    @property
    def load_id(self) -> str:
        """The ID under which the load's rows are stored."""
        return self.load.id

    @property
    def status(self) -> str:
        """``success``, or ``empty`` if no rows were loaded. A failed load raises an exception instead."""
        return "success" if self.rows_loaded else "empty"

    def setting_aside(self, row_count: int) -> "LoadReport":
        """Return a copy with ``row_count`` added to the quarantined row count."""
        return replace(self, rows_set_aside=self.rows_set_aside + row_count)

    def with_totals(self, totals: DataFrame) -> "LoadReport":
        """Return a copy with ``total_rows`` and ``distinct_tokens`` taken from a single-row DataFrame."""
        return replace(self, **totals.first().asDict())

    def logged(self) -> "LoadReport":
        """Log this report and return it for chaining."""
        log.info("Load ended with status %s: %s", self.status, self)
        return self


def fetch_snapshot(
    responses: DataFrame, feeds: DataFrame, wanted: DataFrame
) -> DataFrame:
    """The snapshot of a batch run. It reports the wanted symbols without a feed, and fails if there is no price."""
    report_symbols_without_feed(feeds, wanted)
    return _require_prices(ingest.ingest(responses, feeds, wanted))


@contextmanager
def cached_snapshot(
    responses: DataFrame, feeds: DataFrame, wanted: DataFrame
) -> Iterator[DataFrame]:
    """Yield the same snapshot as ``fetch_snapshot``, cached so that repeated reads decode the responses only once."""
    report_symbols_without_feed(feeds, wanted)
    with scratch.cached(ingest.ingest(responses, feeds, wanted)) as snapshot:
        yield _require_prices(snapshot)


def report_symbols_without_feed(feeds: DataFrame, wanted: DataFrame) -> None:
    """Write symbols without a feed to a new shared directory and log a warning. Used by runs without a warehouse."""
    skipped = ingest.symbols_without_feed(feeds, wanted)
    if count := skipped.count():
        path = scratch.generate_unique_path(feeds.sparkSession, "symbols-without-feed")
        skipped.write.parquet(path)
        log.warning(_SKIPPED_SYMBOLS_MESSAGE, count, path)


def store_responses(
    warehouse: Warehouse,
    classified: DataFrame,
    feeds: DataFrame,
    wanted: DataFrame,
    load: Load,
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Append prices from cached, classified responses, then quarantine rejects and record per-symbol call summaries."""
    snapshot = ingest.extract_snapshot(classified)
    report = _append_idempotently(
        warehouse,
        snapshots.conform_prices(snapshot.filter(~is_symbol_too_long())),
        load,
        loaded_at,
    )
    quarantine_dfs = {
        OVERSIZED_SYMBOLS: snapshot.filter(is_symbol_too_long()).withColumn(
            "reason", F.lit(accounts.TOO_LONG)
        ),
        REJECTED_RESPONSES: ingest.extract_rejections(classified),
    }
    row_counts = warehouse.record_all(
        quarantine_dfs
        | {FEED_ACCOUNTS: accounts.summarize_feed_calls(classified, feeds, wanted)},
        load,
    )
    if count := ingest.symbols_without_feed(feeds, wanted).count():
        log.warning(
            _SKIPPED_SYMBOLS_MESSAGE,
            count,
            f"{warehouse.database}.{FEED_ACCOUNTS} under {load.id}",
        )
    return report.setting_aside(sum(row_counts[table] for table in quarantine_dfs))


def load_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    feeds: DataFrame,
    wanted: DataFrame,
    loaded_at: datetime | None = None,
    load_id: str | None = None,
) -> LoadReport:
    """Classify and store responses, raising if none contains a price. Pass a ``load_id`` for idempotent retries."""
    with scratch.cached(
        ingest.classify_responses(responses, feeds, wanted)
    ) as classified:
        _require_prices(ingest.extract_snapshot(classified))
        return store_responses(
            warehouse,
            classified,
            feeds,
            wanted,
            warehouse.begin_load(load_id),
            loaded_at,
        )


def daily_price_load(
    warehouse: Warehouse,
    responses: DataFrame,
    feeds: DataFrame,
    wanted: DataFrame,
    loaded_at: datetime | None = None,
    load_id: str | None = None,
) -> LoadReport:
    """Load responses and write each token's latest loaded price to ``load_records``. Does not refresh the models."""
    report = load_responses(warehouse, responses, feeds, wanted, loaded_at, load_id)
    loaded = warehouse.loaded_by(report.load_id, report.days)
    warehouse.record(LOAD_RECORDS, snapshots.token_records(loaded), report.load)
    return report.logged()


def load_and_refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    feeds: DataFrame,
    wanted: DataFrame,
    loaded_at: datetime | None = None,
    load_id: str | None = None,
) -> LoadReport:
    """Load responses, rebuild the health view and the sample z-score table, and report raw table totals."""
    report = load_responses(warehouse, responses, feeds, wanted, loaded_at, load_id)
    models.build_models(warehouse, "sample")
    return report.with_totals(snapshots.table_stats(warehouse.raw.read())).logged()


def daily_monitoring_run(
    warehouse: Warehouse,
    responses: DataFrame,
    feeds: DataFrame,
    wanted: DataFrame,
    loaded_at: datetime | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load responses, build both models with population z-scores, and report each token's state.

    To rerun the last two stages without a load, call ``models.build_models`` and ``models.token_states``.
    """
    report = load_responses(
        warehouse, responses, feeds, wanted, loaded_at, load_id
    ).logged()
    models.build_models(warehouse, "population")
    return models.token_states(warehouse, report.load_id)


def append_batches(
    warehouse: Warehouse,
    *batches: DataFrame,
    loaded_at: datetime | None = None,
    load_id: str | None = None,
) -> LoadReport:
    """Append snapshot batches in either schema. Each batch is either loaded in full or quarantined in full."""
    accepted, rejected = snapshots.split_batches(snapshots.combine_snapshots(*batches))
    report = _append_idempotently(
        warehouse,
        snapshots.conform_prices(accepted),
        warehouse.begin_load(load_id),
        loaded_at,
    )
    return report.setting_aside(
        warehouse.record(REFUSED_SNAPSHOTS, rejected, report.load)
    ).logged()


def quarantine_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    feeds: DataFrame,
    wanted: DataFrame,
    load_id: str | None = None,
) -> int:
    """Write responses that yield no price to ``rejected_responses`` and return their count."""
    rejected = ingest.rejected_responses(responses, feeds, wanted)
    return warehouse.record(REJECTED_RESPONSES, rejected, warehouse.begin_load(load_id))


def land_response_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Parse JSON lines into ``landed_responses``, or ``unreadable_lines`` if malformed. Returns all parsed lines."""
    parsed = scratch.materialize(landing.parse_response_lines(lines), "response-lines")
    dfs_by_table = {
        LANDED_RESPONSES: landing.select_valid_responses(parsed),
        UNREADABLE_LINES: landing.unreadable_lines(parsed),
    }
    warehouse.record_all(dfs_by_table, warehouse.begin_load())
    return parsed


def import_export_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    loaded_at: datetime | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Backfill the raw table from CSV export lines and return the valid rows.

    Invalid lines are quarantined in ``bad_export_lines``.
    """
    parsed = scratch.materialize(csv_exports.parse_export_lines(lines), "export-lines")
    valid_df = parsed.filter("is_good").select(
        "line_id", "file_name", *schemas.READING_COLUMNS
    )
    report = _append_idempotently(
        warehouse,
        valid_df.select(*schemas.READING_COLUMNS),
        warehouse.begin_load(load_id),
        loaded_at,
    )
    invalid_count = warehouse.record(
        BAD_EXPORT_LINES,
        parsed.filter("NOT is_good").select(lines.columns),
        report.load,
    )
    report.setting_aside(invalid_count).logged()
    return valid_df


def _require_prices(snapshot: DataFrame) -> DataFrame:
    if snapshot.isEmpty():
        raise NoPricesError("No response of a wanted feed holds a price")
    return snapshot


def _append_idempotently(
    warehouse: Warehouse, prices: DataFrame, load: Load, loaded_at: datetime | None
) -> LoadReport:
    """Append prices, skipping rows written by earlier attempts of this load, including partially committed ones."""
    if not load.is_retry:
        write_result = warehouse.append_prices(prices, load.id, loaded_at)
        return LoadReport(
            load, write_result.rows, write_result.chunks, days=write_result.partitions
        )

    # Files from an interrupted commit may not be registered in the catalog.
    warehouse.ensure_raw_table().rediscover()
    days = collect_event_dates(prices)
    existing = warehouse.loaded_by(load.id, days).select(prices.columns)
    existing_count = existing.count()
    write_result = warehouse.append_prices(
        prices.exceptAll(existing), load.id, loaded_at
    )
    return LoadReport(
        load, existing_count + write_result.rows, write_result.chunks, days=days
    )
