"""Maintenance jobs that rewrite stored prices: upserts, deduplication, file compaction and archiving.

Each job overwrites whole day partitions of the raw table from a staged copy. Do not run them while a streaming
query is reading the table, as it would treat the rewritten files as new rows. Z-scores for the affected days are
stale until ``models.rescore_days`` or ``models.catch_up_zscores`` runs.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch import schemas
from parwatch.config import ZSCORE_WINDOW_SECONDS
from parwatch.functions.clock import ceil_epoch_seconds
from parwatch.operators import quality, snapshots
from parwatch.operators.skew import Transform, join_null_safe
from parwatch.plans.loads import REFUSED_SNAPSHOTS, LoadReport
from parwatch.sources import scratch
from parwatch.sources.tables import WriteResult
from parwatch.sources.warehouse import (
    Warehouse,
    with_load_metadata,
    collect_event_dates,
    with_event_date,
)

_MERGE_KEYS = ("token", "timestamp")


class LostRowsError(RuntimeError):
    """Raised when a rewrite fails row reconciliation against the stored data."""


def merge_batches(
    warehouse: Warehouse,
    batches: DataFrame,
    loaded_at: datetime | None = None,
    load_id: str | None = None,
) -> LoadReport:
    """Upsert snapshot batches on token and timestamp. The latest batch replaces all existing rows with the same key.

    Only the affected day partitions are rewritten, and merging the same batches again leaves prices unchanged.
    """
    load = warehouse.begin_load(load_id)
    accepted, rejected = snapshots.split_batches(batches)
    quarantined_count = warehouse.record(REFUSED_SNAPSHOTS, rejected, load)
    raw = warehouse.ensure_raw_table()
    with scratch.staged(
        snapshots.conform_prices(snapshots.deduplicate_snapshots(accepted)), "merge"
    ) as updates:
        existing = raw.read(collect_event_dates(updates))
        # Do not count a row written by an earlier attempt of this load as an extra copy.
        prior_copies = F.col("copies") - F.col("load_id").eqNullSafe(load.id).cast(
            "bigint"
        )
        replaced_counts = (
            join_null_safe(existing, updates, _MERGE_KEYS, "left_semi")
            .groupBy(*_MERGE_KEYS)
            .agg(F.sum(prior_copies).alias("replaced"))
        )
        upserts = join_null_safe(
            with_load_metadata(updates, load.id, loaded_at),
            replaced_counts,
            _MERGE_KEYS,
            "left",
        )
        upserts_with_counts = upserts.withColumn(
            "copies", F.zeroifnull("replaced") + 1
        ).drop("replaced")
        write_result = raw.rewrite(
            join_null_safe(existing, updates, _MERGE_KEYS, "left_anti").unionByName(
                upserts_with_counts
            )
        )
        return LoadReport(
            load,
            updates.count(),
            write_result.chunks,
            quarantined_count,
            write_result.partitions,
        ).logged()


def merge_outcome(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return the raw table with each row's ``action`` in the given merge: ``kept``, ``updated`` or ``inserted``."""
    upsert_action = F.when(F.col("copies") > 1, "updated").otherwise("inserted")
    action = F.when(F.col("load_id") == load_id, upsert_action).otherwise("kept")
    return warehouse.raw.read().select(*schemas.PRICE_COLUMNS, action.alias("action"))


def deduplicate_history(
    warehouse: Warehouse, days: Collection[date | None] | None = None
) -> WriteResult:
    """Deduplicate readings in ``days`` (default: all), tracking the number of occurrences in ``copies``.

    Partitions are only overwritten if the sum of ``copies`` is unchanged.
    """
    return _rewrite_days(
        warehouse, days, lambda df: with_event_date(quality.merge_copies(df))
    )


def compact_history_files(
    warehouse: Warehouse, days: Collection[date | None] | None = None
) -> WriteResult:
    """Compact the small files left by frequent loads into fewer files, sorted by token. Rows are unchanged."""
    return _rewrite_days(warehouse, days, lambda df: df)


def archive_history(warehouse: Warehouse, cutoff: datetime) -> WriteResult:
    """Archive rows too old for any z-score window ending at or after ``cutoff``. A naive ``cutoff`` is treated as UTC.

    Rows are deleted from the raw table only after verifying that the archive contains them all. They keep their
    load ID, which lets a rerun identify rows that are already archived.
    """
    raw = warehouse.ensure_raw_table()
    archive = warehouse.ensure_archive()
    archive.rediscover()
    is_expired = F.col("timestamp") < ceil_epoch_seconds(cutoff) - ZSCORE_WINDOW_SECONDS
    days = {
        row.event_date
        for row in raw.read()
        .filter(is_expired)
        .select("event_date")
        .distinct()
        .collect()
    }

    def get_unarchived_rows() -> DataFrame:
        return raw.read(days).filter(is_expired).exceptAll(archive.read(days))

    archive_result = archive.append(get_unarchived_rows())
    if not get_unarchived_rows().isEmpty():
        raise LostRowsError("The archive lacks some of the rows that were to be moved")
    rewrite_result = raw.rewrite(
        raw.read(days).filter(~is_expired | F.isnull("timestamp"))
    )
    raw.clear(days - rewrite_result.partitions)
    return archive_result


def _rewrite_days(
    warehouse: Warehouse, days: Collection[date | None] | None, transform: Transform
) -> WriteResult:
    raw = warehouse.ensure_raw_table()
    existing = raw.read(days)

    def validate_row_counts(staged: DataFrame) -> None:
        count_before, count_after = (
            df.agg(F.sum("copies")).first()[0] for df in (existing, staged)
        )
        if count_before != count_after:
            raise LostRowsError(
                f"The rewritten days stand for {count_after} rows, but {count_before} are stored"
            )

    return raw.rewrite(transform(existing), validate_row_counts)
