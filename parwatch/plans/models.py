"""Initialize the warehouse and keep its health view and z-score table up to date."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.config import ZSCORE_WINDOW_SECONDS
from parwatch.functions.predicates import null_safe_isin
from parwatch.operators.reports import hide_tokens, latest_per_token
from parwatch.operators.skew import join_null_safe
from parwatch.operators.snapshots import table_stats
from parwatch.operators.zscores import VARIANTS
from parwatch.plans import freshness
from parwatch.plans.freshness import (
    DayPartitions,
    PartitionVersions,
    with_adjacent_days,
)
from parwatch.sources import scratch
from parwatch.sources.warehouse import Warehouse, with_event_date


def setup_warehouse(warehouse: Warehouse) -> None:
    """Create all three relations so reports work before the first load. Rerunning preserves stored prices."""
    warehouse.ensure_raw_table()
    build_models(warehouse, "sample")


def build_models(warehouse: Warehouse, variant: str = "population") -> None:
    """Replace the health view, then rebuild the z-score table that depends on it."""
    warehouse.publish_health_view()
    rebuild_zscores(warehouse, variant)


def rebuild_zscores(warehouse: Warehouse, variant: str) -> None:
    """Rebuild the z-score table from the full history, regardless of its current variant."""
    health = warehouse.health()
    # Mounted prices are not partitioned by day.
    versions = (
        freshness.raw_versions(warehouse)
        if "event_date" in warehouse.raw.read().columns
        else {}
    )
    scores = with_event_date(VARIANTS[variant](health, by_day=True))
    warehouse.replace_scores(
        variant, scores, freshness.expected_stamps(versions, versions), arranged=True
    )


def ensure_zscore_table(warehouse: Warehouse, variant: str) -> None:
    """Create an empty z-score table if none exists, or rebuild it if it holds a different variant."""
    stored_variant = warehouse.stored_variant()
    if stored_variant is None:
        empty_scores = VARIANTS[variant](warehouse.prices().limit(0))
        warehouse.replace_scores(variant, with_event_date(empty_scores), {})
    elif stored_variant != variant:
        rebuild_zscores(warehouse, variant)


def refresh_zscores(
    warehouse: Warehouse, changed_days: DayPartitions, variant: str = "sample"
) -> set[date | None]:
    """Incrementally refresh z-scores for the UTC days whose raw rows changed, and return the days rewritten.

    A row falls in window frames on its own day and the next, so both are rescored, and the day before each
    is read as lookback. No other partitions are read or written. The refresh is idempotent.
    """
    affected_days = with_adjacent_days(changed_days, +1)
    _score_days(
        warehouse,
        affected_days,
        variant,
        freshness.raw_versions(warehouse, with_adjacent_days(affected_days, -1)),
    )
    return affected_days


def rescore_days(warehouse: Warehouse, changed_days: DayPartitions) -> None:
    """Run ``refresh_zscores`` with the stored variant, if the z-score table has been built."""
    if variant := warehouse.stored_variant():
        refresh_zscores(warehouse, changed_days, variant)


def catch_up_zscores(warehouse: Warehouse, variant: str = "sample") -> None:
    """Make the z-score table match a full rebuild, rescoring only stale partitions if the variant is unchanged."""
    if warehouse.stored_variant() != variant:
        rebuild_zscores(warehouse, variant)
        return
    versions = freshness.raw_versions(warehouse)
    _score_days(warehouse, freshness.stale_days(warehouse, versions), variant, versions)


def follow_arrivals(warehouse: Warehouse, new_rows: DataFrame, variant: str) -> None:
    """Update the z-score table for new raw files, given their ``token``, ``timestamp`` and ``source_file``.

    If these files are the only unprocessed changes in the affected partitions, rescore only their tokens,
    from each token's earliest new timestamp. Otherwise rescore the stale partitions in full.
    Partitions that are already up to date, such as after a replay, are skipped.
    """
    valid_timestamp = F.when(F.col("event_date").isNotNull(), F.col("timestamp"))
    by_file = with_event_date(new_rows).groupBy("source_file", "event_date", "token")
    time_ranges = by_file.agg(
        F.min(valid_timestamp).alias("first"), F.max(valid_timestamp).alias("last")
    )
    with scratch.staged(time_ranges, "arrivals", warehouse.spark) as time_ranges:
        version_deltas = freshness.versions_of(time_ranges)
        # Another application may have appended these files.
        warehouse.raw.rediscover(version_deltas)
        affected_days = with_adjacent_days(version_deltas, +1)
        versions = freshness.raw_versions(
            warehouse, with_adjacent_days(affected_days, -1)
        )
        stale_days = freshness.stale_days(warehouse, versions, affected_days)
        previous_versions = {
            day: version ^ version_deltas.get(day, 0)
            for day, version in versions.items()
        }
        if stale_days and not freshness.stale_days(
            warehouse, previous_versions, stale_days
        ):
            _rescore_affected_rows(
                warehouse, stale_days, variant, versions, time_ranges
            )
        else:
            _score_days(warehouse, stale_days, variant, versions)


def describe_relations(warehouse: Warehouse) -> DataFrame:
    """Return the kind, row count and distinct token count of the ``raw``, ``health`` and ``zscore`` relations."""
    names = {
        "raw": warehouse.raw.name,
        "health": warehouse.health_view,
        "zscore": warehouse.zscores.name,
    }

    def describe(relation: str, name: str) -> DataFrame:
        kind = (
            "view"
            if warehouse.spark.catalog.getTable(name).tableType == "VIEW"
            else "table"
        )
        return table_stats(warehouse.spark.table(name)).select(
            F.lit(relation), F.lit(kind), "*"
        )

    relation_stats = reduce(
        DataFrame.union, (describe(relation, name) for relation, name in names.items())
    )
    return relation_stats.toDF("relation", "kind", "row_count", "token_count")


def token_states(warehouse: Warehouse, load_id: str | None = None) -> DataFrame:
    """Return each visible token's row counts (total and for ``load_id``) and latest price, peg status and z-score."""
    visible_rows = hide_tokens(warehouse.ensure_raw_table().read()).dropna(
        subset="token"
    )
    token_stats = visible_rows.groupBy("token").agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("load_id") == F.lit(load_id)).alias("new_rows"),
        F.max("timestamp").alias("timestamp"),
    )
    tokens = scratch.materialize(token_stats, "tokens")

    def get_latest_rows(model: DataFrame, *columns: str) -> DataFrame:
        latest_timestamp_rows = join_null_safe(
            model, tokens, ["token", "timestamp"], "left_semi"
        )
        return latest_per_token(
            latest_timestamp_rows.select("token", "timestamp", "price", *columns)
        ).drop("timestamp")

    health = get_latest_rows(warehouse.health(), "peg_status")
    # The latest reading has no score if it is the only row in its window frame.
    scores = get_latest_rows(warehouse.scores(), "zscore", "zscore_status").drop(
        "price"
    )
    return tokens.join(health, "token").join(scores, "token", "left")


def _score_days(
    warehouse: Warehouse, days: DayPartitions, variant: str, versions: PartitionVersions
) -> None:
    if days:
        scores = with_event_date(
            VARIANTS[variant](
                warehouse.raw.read(with_adjacent_days(days, -1)), by_day=True
            )
        )
        target_scores = scores.filter(null_safe_isin("event_date", days))
        warehouse.replace_scores(
            variant,
            target_scores,
            freshness.expected_stamps(versions, days),
            days,
            arranged=True,
        )


def _rescore_affected_rows(
    warehouse: Warehouse,
    days: DayPartitions,
    variant: str,
    versions: PartitionVersions,
    time_ranges: DataFrame,
) -> None:
    """Rescore rows whose window frame overlaps their token's new time range, preserving the other scores."""
    changed_ranges = time_ranges.groupBy(
        F.col("token").alias("changed"), F.isnull("event_date").alias("is_undated")
    )
    changed_ranges = changed_ranges.agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )

    def join_changed_ranges(
        df: DataFrame, how: str, lookback_seconds: int = 0
    ) -> DataFrame:
        in_range = F.col("timestamp").between(
            F.col("first") - lookback_seconds, F.col("last") + ZSCORE_WINDOW_SECONDS
        )
        same_series = F.col("token").eqNullSafe(F.col("changed")) & (
            F.isnull("event_date") == F.col("is_undated")
        )
        return df.join(
            changed_ranges, same_series & (F.col("is_undated") | in_range), how
        )

    input_rows = join_changed_ranges(
        warehouse.raw.read(with_adjacent_days(days, -1)),
        "left_semi",
        lookback_seconds=ZSCORE_WINDOW_SECONDS,
    )
    scores = join_changed_ranges(
        with_event_date(VARIANTS[variant](input_rows)).filter(
            null_safe_isin("event_date", days)
        ),
        "left_semi",
    )
    unchanged_scores = join_changed_ranges(warehouse.zscores.read(days), "left_anti")
    warehouse.replace_scores(
        variant,
        scores,
        freshness.expected_stamps(versions, days),
        days,
        unchanged_scores,
    )
