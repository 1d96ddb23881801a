"""Data skew utilities that keep a hot key, or too much of a table, from being processed by a single task."""

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parwatch.config import (
    GROUP_LIMIT,
    GROUP_LIMIT_SETTING,
    TASK_ROWS,
    TASK_ROWS_SETTING,
)
from parwatch.functions.predicates import null_safe_isin
from parwatch.session import overridden

Transform = Callable[[DataFrame], DataFrame]

# A set of key values, or None if there are too many to collect.
Keys = set | None

_MAX_LISTED = 10_000
_REPEAT_CHUNK_SIZE = 4096


def group_limit(rows: DataFrame) -> int:
    """Return the maximum number of rows of one group allowed in a single task, from the session config."""
    return int(rows.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(GROUP_LIMIT)))


def exceeds_group_limit(rows: DataFrame, groups_per_task: int = 1) -> Column:
    """Return an aggregate predicate for whether ``groups_per_task`` groups of this size would exceed ``group_limit``."""
    return F.count("*") * groups_per_task > group_limit(rows)


def task_count(spark: SparkSession, rows: int) -> int | None:
    """Return the task count at ``TASK_ROWS`` rows each, rounded up to a multiple of the cores; None if one task suffices.

    Adaptive query execution sizes tasks by shuffle bytes, but prices compress so well that this is a poor estimate of
    the memory needed to sort or group them.
    """
    required_tasks = rows / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(required_tasks / cores) * cores if required_tasks > 1 else None


def scoped_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sets the number of shuffle partitions to the ``task_count`` for ``rows``."""
    tasks = task_count(rows.sparkSession, rows.count())
    settings = {
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return overridden(rows.sparkSession, settings if tasks else {})


def route_by_skew(
    rows: DataFrame,
    key: str,
    *,
    usual: Transform,
    general: Transform,
    unless: Column,
    within: Sequence[Column | str] = (),
) -> DataFrame:
    """Route each key's rows to the ``usual`` transform or to the ``general`` fallback, which works for any key.

    A key uses the fallback if the aggregate predicate ``unless`` is true for any of its ``within`` groups. Those
    groups are aggregated eagerly. Matching keys are collected into a filter that is pushed down to the scan; if there
    are too many to collect, every key uses the fallback.
    """
    return route_by_keys(
        rows, key, _excepted(rows, key, unless, within), usual=usual, general=general
    )


def route_by_keys(
    rows: DataFrame,
    key: str,
    fallback_keys: Keys,
    *,
    usual: Transform,
    general: Transform,
) -> DataFrame:
    """Apply ``general`` to the rows of ``fallback_keys`` (all rows if None), and ``usual`` to the rest."""
    if fallback_keys is None:
        return general(rows)
    if not fallback_keys:
        return usual(rows)
    is_fallback = null_safe_isin(key, fallback_keys)
    return usual(rows.filter(~is_fallback)).unionByName(
        general(rows.filter(is_fallback))
    )


def profile_keys(
    rows: DataFrame,
    key: str,
    predicates: Sequence[Column],
    within: Sequence[Column | str] = (),
) -> tuple[int, list[Keys]]:
    """Return the row count and the keys ``route_by_skew`` would collect for each aggregate predicate, in one pass."""
    flags = {f"_test_{index}": predicate for index, predicate in enumerate(predicates)}
    groups = rows.groupBy(key, *within).agg(
        F.count("*").alias("_rows"), *(flags[flag].alias(flag) for flag in flags)
    )
    # Groups that match no predicate only need counting, so merge them under the null key.
    by_key = groups.groupBy(
        F.when(F.expr(" OR ".join(flags)), F.col(key)).alias("_key")
    )
    totals = by_key.agg(
        F.sum("_rows").alias("_rows"), *(F.bool_or(flag).alias(flag) for flag in flags)
    )
    collected = totals.orderBy("_key").take(_MAX_LISTED + 1)
    if len(collected) > _MAX_LISTED:
        return rows.count(), [
            _excepted(rows, key, predicate, within) for predicate in predicates
        ]
    return sum(row["_rows"] for row in collected), [
        {row["_key"] for row in collected if row[flag]} for flag in flags
    ]


def _excepted(
    rows: DataFrame, key: str, predicate: Column, within: Sequence[Column | str]
) -> Keys:
    matching_keys = (
        rows.groupBy(key, *within)
        .agg(predicate.alias("_excepted"))
        .filter("_excepted")
        .select(key)
    )
    collected = matching_keys.orderBy(key).take(_MAX_LISTED + 1)
    if len(collected) > _MAX_LISTED:
        collected = matching_keys.distinct().orderBy(key).take(_MAX_LISTED + 1)
    return None if len(collected) > _MAX_LISTED else {row[key] for row in collected}


def join_null_safe(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per join key, using null-safe equality.

    Spark broadcasts ``lookup_df`` if its measured size is small enough. Otherwise, null-safe keys force a shuffle on
    both sides directly below the join, the only plan shape in which adaptive query execution splits a hot key
    across tasks. A plain join would reuse the partitioning of the aggregation that produced ``lookup_df``.
    """
    aliases = {key: f"_attached_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_previous(
    rows: DataFrame, name: str, value: Column, *, key: str, order: Column, span: int
) -> DataFrame:
    """Add the last non-null ``value`` among the key's preceding rows; negate ``order`` to look ahead instead.

    ``order`` must be an integer that is unique within a key, and neither may be null. Each key's rows are split
    into blocks of ``span`` consecutive values, so no window partition exceeds ``span`` rows. One summary row
    per block carries the value forward to later blocks.
    """
    with_blocks = rows.withColumns(
        {"_order": order, "_block": F.floor(order / span), "_value": value}
    )
    non_null_order = F.when(F.col("_value").isNotNull(), F.col("_order"))
    last_per_block = with_blocks.groupBy(key, "_block").agg(
        F.max_by("_value", non_null_order).alias("_value")
    )

    def lag_non_null(window) -> Column:
        return F.last("_value", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    prior_values = last_per_block.select(
        key,
        "_block",
        lag_non_null(Window.partitionBy(key).orderBy("_block")).alias("_carried"),
    )
    return (
        with_blocks.withColumn(
            name, lag_non_null(Window.partitionBy(key, "_block").orderBy("_order"))
        )
        .join(prior_values, [key, "_block"])
        .select(*rows.columns, F.coalesce(name, "_carried").alias(name))
    )


def with_running_sum(
    rows: DataFrame, name: str, value: Column, *, key: str, order: Column, span: int
) -> DataFrame:
    """Add a running sum of ``value`` per key, computed in blocks as in ``with_previous``. Null keys form one group."""
    with_blocks = rows.withColumns(
        {"_order": order, "_block": F.floor(order / span), "_value": value}
    )
    block_totals = with_blocks.groupBy(key, "_block").agg(
        F.sum("_value").alias("_value")
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = block_totals.select(
        key, "_block", F.sum("_value").over(preceding_window).alias("_carried")
    )
    running_sums = with_blocks.withColumn(
        name, F.sum("_value").over(Window.partitionBy(key, "_block").orderBy("_order"))
    )
    total = (F.col(name) + F.zeroifnull("_carried")).alias(name)
    return join_null_safe(running_sums, prior_totals, [key, "_block"]).select(
        *rows.columns, total
    )


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, exploding in chunks to avoid one large array."""
    chunks = rows.withColumn(
        "_left",
        F.explode(F.sequence(F.col(copies), F.lit(1), F.lit(-_REPEAT_CHUNK_SIZE))),
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("_left", F.lit(_REPEAT_CHUNK_SIZE)))
    )
    return chunks.withColumn("_copy", copy_index).drop(copies, "_left", "_copy")
