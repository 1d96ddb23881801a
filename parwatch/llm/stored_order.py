"""Recover the order in which rows were written, which a Spark scan does not preserve."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parwatch.llm.columns import pack_rows, unpack_rows
from parwatch.sources import scratch


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` across files in name order. Rows not read from a file are ordered by partition.

    A row's position is its index within its split plus the row count of all earlier splits, so the global window
    only sorts one row per split.
    """
    file_name = F.input_file_name()
    # Sort shorter file names first, since part numbers can exceed their zero-padded width.
    sort_keys = (
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.spark_partition_id(),
    )
    split_key = F.struct(
        *(sort_key.alias(f"part{i}") for i, sort_key in enumerate(sort_keys))
    )
    packed_df = pack_rows(df, split=split_key, serial=F.monotonically_increasing_id())
    split_stats_df = packed_df.groupBy("split").agg(
        F.count("*").alias("rows"), F.max("serial").alias("last_serial")
    )
    offset = F.sum("rows").over(Window.orderBy("split")) - F.col("last_serial")
    offsets_df = scratch.materialize(
        split_stats_df.select("split", offset.alias("shift")), "splits"
    )
    indexed_df = packed_df.join(offsets_df, "split", "left").withColumn(
        "position", F.col("serial") + F.col("shift")
    )
    return unpack_rows(indexed_df, "position")
