"""Jobs that export files for use outside the warehouse."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.operators.snapshots import snapshot_summary
from parwatch.plans.loads import cached_snapshot
from parwatch.sources import csv_exports, ordered

log = logging.getLogger(__name__)

HEALTH_EXPORT_NAME = "peg_health.parquet"
ZSCORE_EXPORT_NAME = "peg_zscores.parquet"


@dataclass(frozen=True)
class ExportReport:
    """An export's output path and summary statistics, computed by reading the export back."""

    path: str
    row_count: int
    mean_price: float
    mean_deviation: float
    max_abs_deviation: float
    mean_deviation_pct: float
    max_abs_deviation_pct: float


def fetch_and_export(
    responses: DataFrame, feeds: DataFrame, requested_symbols: DataFrame, out_dir: str
) -> ExportReport:
    """Overwrite the CSV export in ``out_dir`` with the prices from ``responses``.

    Raises ``NoPricesError`` and leaves the existing export unchanged if there are no prices.
    """
    with cached_snapshot(responses, feeds, requested_symbols) as snapshot:
        path = csv_exports.export_csv(snapshot, out_dir)
    exported = csv_exports.read_export(responses.sparkSession, path)
    report = ExportReport(path, **snapshot_summary(exported).first().asDict())
    log.info("Exported prices: %s", report)
    return report


def export_health(health: DataFrame, out_dir: str) -> DataFrame:
    """Export peg health rows sorted by token, newest first, and read them back with a ``position`` column.

    Fails if the export already exists in ``out_dir``.
    """
    export_df = health.select(
        "token", "timestamp", "price", "deviation_from_peg", "peg_status", "loaded_at"
    )
    return _export_newest_first(
        export_df,
        f"{out_dir.rstrip('/')}/{HEALTH_EXPORT_NAME}",
        ties=("price", "loaded_at"),
    )


def export_zscores(scores: DataFrame, out_dir: str) -> DataFrame:
    """Export either variant of the stored z-score table in the same way as ``export_health``."""
    return _export_newest_first(
        scores, f"{out_dir.rstrip('/')}/{ZSCORE_EXPORT_NAME}", ties=("price",)
    )


def _export_newest_first(df: DataFrame, path: str, ties: tuple[str, ...]) -> DataFrame:
    sort_order = [
        F.asc_nulls_last("token"),
        *map(F.desc_nulls_last, ("timestamp", *ties)),
    ]
    ordered.write_ordered(df, sort_order, path)
    return ordered.read_with_row_numbers(df.sparkSession, path, df.schema)
