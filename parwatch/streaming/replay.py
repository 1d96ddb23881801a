"""Replay stored rows through a streaming job to backfill its table or backtest its alerts.

All rows are delivered unchanged in a few consecutive batches. The job processes each batch and stops, then
resumes from its checkpoint for the next.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.schemas import PARQUET_OPTIONS
from parwatch.sources import files, scratch
from parwatch.streaming.job import StreamJob

MIN_BATCHES = 3

# For jobs with ``keeps_state``, large tables are split into more batches to keep per-batch state proportional to the
# cluster size. For other jobs, extra batches would only repeat the work each batch does on its lookback days.
_MAX_ROWS_PER_CORE = 1_000_000
_MIN_ROWS_PER_FILE = 10_000

# Approximate sample size for estimating batch boundaries.
_ESTIMATE_ROWS = 100_000


def replay_as_files(
    job: StreamJob,
    rows: DataFrame,
    order: str,
    least: int = MIN_BATCHES,
    lines: str | None = None,
) -> DataFrame:
    """Replay rows into the job's source directory, batched by the ``order`` column, and return the job's results.

    Files are Parquet, or text if ``lines`` names a column. All batches are staged in one pass and then moved
    atomically one at a time, so the source and scratch directories must be on the same file system.
    """
    predicates, rows_per_core = split(rows, order, least, job.keeps_state)
    batch_label = F.coalesce(
        *(
            F.when(predicate, f"{index:06}")
            for index, predicate in enumerate(predicates)
        )
    )
    staging_dir = scratch.create_scratch_dir(job.spark, "deliveries")
    (
        rows.select(lines or "*", batch_label.alias("delivery"))
        .write.options(
            maxRecordsPerFile=max(_MIN_ROWS_PER_FILE, rows_per_core), **PARQUET_OPTIONS
        )
        .save(
            staging_dir,
            "text" if lines else "parquet",
            mode="append",
            partitionBy="delivery",
        )
    )
    batch_dirs = [
        path for path in files.children(job.spark, staging_dir) if "/delivery=" in path
    ]
    publishers = (
        partial(files.move, job.spark, path, f"{job.source}/{index}")
        for index, path in enumerate(batch_dirs)
    )
    return _run_replay(job, list(publishers))


def replay_as_loads(
    job: StreamJob, prices: DataFrame, least: int = MIN_BATCHES
) -> DataFrame:
    """Append prices to the raw table of the job's warehouse, in load order, and return the job's results."""
    predicates, _ = split(prices, "loaded_at", least, job.keeps_state)
    return _run_replay(
        job,
        [
            partial(job.warehouse.append_prices, prices.filter(predicate))
            for predicate in predicates
        ],
    )


def split(
    rows: DataFrame, order: str, least: int, limit_batch_size: bool = True
) -> tuple[list[Column], int]:
    """Return range predicates on ``order`` for similarly sized batches (nulls last), and a batch's rows per core.

    There are ``least`` batches, or fewer if duplicate ``order`` values make boundaries coincide. With
    ``limit_batch_size``, large tables are split into more batches.
    """
    row_count = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_batches = (
        max(least, row_count // (_MAX_ROWS_PER_CORE * num_cores) + 1)
        if limit_batch_size
        else least
    )
    sort_key = F.col(order)
    quantiles = F.percentile_approx(
        sort_key, [i / num_batches for i in range(1, num_batches + 1)]
    )
    # Collect boundaries as strings so they round-trip to Spark without a Python time zone conversion.
    boundaries = (
        rows.sample(_ESTIMATE_ROWS / max(row_count, _ESTIMATE_ROWS), seed=0)
        .agg(quantiles.cast("array<string>"))
        .first()[0]
    )

    predicates, above_lower_bound = [], F.lit(True)
    for boundary in dict.fromkeys((boundaries or [])[:-1]):
        upper_bound = F.lit(boundary).cast(rows.schema[order].dataType)
        predicates.append(above_lower_bound & (sort_key <= upper_bound))
        above_lower_bound = sort_key > upper_bound
    return [*predicates, above_lower_bound | sort_key.isNull()], row_count // (
        num_batches * num_cores
    )


def _run_replay(
    job: StreamJob, publishers: Sequence[Callable[[], object]]
) -> DataFrame:
    for index, publish_batch in enumerate(publishers):
        if index:
            job.catch_up()
        publish_batch()
    job.finish()
    return job.results()
