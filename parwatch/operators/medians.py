"""Exact medians for groups of any size.

Spark's ``median`` holds a group's distinct values in one task. This module counts those values and
range-partitions them, distributing a large group across many tasks. Per-partition counts identify the partitions
that contain the median, and only those are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parwatch.operators.skew import join_null_safe
from parwatch.sources import scratch


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the exact median of non-null ``value_col`` per group, averaging the middle two for an even count.

    If ``weight_col`` is given, it holds each row's frequency weight.
    """
    value_counts = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.sum(weight_col or F.lit(1)).alias("_count"))
    )
    # Materialize because the range boundaries come from a random sample and must be the same in both later passes.
    range_partitioned = value_counts.repartitionByRange(*keys, value_col).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned_values = scratch.materialize(range_partitioned, "slices")

    group_window = Window.partitionBy(*keys)
    partition_keys = [*keys, "_slice"]
    partition_counts = partitioned_values.groupBy(*partition_keys).agg(
        F.sum("_count").alias("_count")
    )
    preceding_count = F.sum("_count").over(group_window.orderBy("_slice")) - F.col(
        "_count"
    )
    partition_offsets = partition_counts.withColumns(
        {"_before": preceding_count, "_total": F.sum("_count").over(group_window)}
    )
    candidates = join_null_safe(
        partitioned_values,
        partition_offsets.filter(_contains_median_rank()).drop("_count"),
        partition_keys,
    )

    offset_in_partition = F.sum("_count").over(
        Window.partitionBy(*partition_keys).orderBy(value_col)
    ) - F.col("_count")
    median_rows = candidates.withColumn(
        "_before", F.col("_before") + offset_in_partition
    ).filter(_contains_median_rank())
    return median_rows.groupBy(*keys).agg(F.avg(value_col).alias(output_col))


def _contains_median_rank() -> Column:
    """Check whether the ``_count`` values following ``_before`` smaller ones include a median rank of ``_total``."""
    return F.col("_total").between(
        2 * F.col("_before"), 2 * (F.col("_before") + F.col("_count"))
    )
