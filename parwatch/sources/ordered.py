"""Global sorting and consecutive row numbering without a single-partition window over the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parwatch.operators.skew import join_null_safe
from parwatch.schemas import PARQUET_OPTIONS
from parwatch.sources import scratch


def sort_globally(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Sort with range partitioning, breaking ties by source partition ID to avoid skew from duplicate keys."""
    return (
        df.withColumn("_source", F.spark_partition_id())
        .orderBy(*sort_keys, "_source")
        .drop("_source")
    )


def write_ordered(df: DataFrame, sort_keys: Sequence[Column | str], path: str) -> None:
    """Write globally sorted Parquet files to a new directory. File name order matches the sort order."""
    sort_globally(df, sort_keys).write.options(**PARQUET_OPTIONS).parquet(path)


def read_with_row_numbers(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the output of ``write_ordered`` and prepend a 1-based ``position`` column.

    The position is the row's index within its file plus the row count of all preceding files, so the
    unpartitioned window only processes one row per file.
    """
    df = spark.read.schema(schema).parquet(path)
    indexed_df = df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    # Sort by name length first, since part numbers can exceed their zero-padded width.
    file_window = Window.orderBy(F.length("_file"), "_file")
    first_position = F.sum("count").over(file_window) - F.col("count") + 1
    offsets_df = (
        indexed_df.groupBy("_file")
        .count()
        .select("_file", first_position.alias("_start"))
    )
    position = (F.col("_start") + F.col("_row")).alias("position")
    return join_null_safe(
        indexed_df, scratch.materialize(offsets_df, "starts"), ["_file"], "left"
    ).select(position, *df.columns)


def add_row_numbers(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Add 1-based row numbers in sort order, using sorted scratch files to scale to any input size."""
    path = f"{scratch.create_scratch_dir(df.sparkSession, 'numbered')}/rows"
    write_ordered(df, sort_keys, path)
    return read_with_row_numbers(df.sparkSession, path, df.schema)
