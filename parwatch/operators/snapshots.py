"""Transformations that prepare fetched snapshots for the raw table and compute load metrics."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch import schemas
from parwatch.functions.predicates import is_symbol_too_long
from parwatch.operators.skew import join_null_safe


def combine_snapshots(*snapshots: DataFrame) -> DataFrame:
    """Union snapshots after lowercasing column names and dropping ``datetime`` if present. Duplicates are kept."""
    normalized_dfs = (
        df.toDF(*map(str.lower, df.columns)).drop("datetime") for df in snapshots
    )
    return reduce(DataFrame.unionByName, normalized_dfs)


def conform_prices(snapshot: DataFrame) -> DataFrame:
    """Select and rename snapshot columns to match the raw table."""
    return (
        combine_snapshots(snapshot)
        .select(*schemas.SNAPSHOT_COLUMNS)
        .toDF(*schemas.READING_COLUMNS)
    )


def split_batches(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted and rejected batches. A batch is rejected if any of its symbols is too long."""
    snapshots = combine_snapshots(snapshots)
    rejected_ids = snapshots.filter(is_symbol_too_long()).select("batch_id").distinct()
    return join_null_safe(
        snapshots, rejected_ids, ["batch_id"], "left_anti"
    ), join_null_safe(snapshots, rejected_ids, ["batch_id"], "left_semi")


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate by symbol and timestamp, keeping the highest batch ID and breaking ties by highest price."""
    latest_record = F.max(F.struct("batch_id", "price", "deviation_from_peg")).alias(
        "winner"
    )
    return (
        snapshots.groupBy("token_symbol", "timestamp")
        .agg(latest_record)
        .select("timestamp", "token_symbol", "winner.*")
    )


def snapshot_summary(snapshot: DataFrame, *group_cols: str) -> DataFrame:
    """Compute row count, mean price, mean signed deviation and maximum absolute deviation, overall or per group."""
    mean_deviation = F.avg("deviation_from_peg")
    max_abs_deviation = F.max(F.abs("deviation_from_peg"))
    return snapshot.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.avg("price").alias("mean_price"),
        mean_deviation.alias("mean_deviation"),
        max_abs_deviation.alias("max_abs_deviation"),
        (mean_deviation * 100).alias("mean_deviation_pct"),
        (max_abs_deviation * 100).alias("max_abs_deviation_pct"),
    )


def table_stats(prices: DataFrame) -> DataFrame:
    """Return a single row with the total row count and the exact distinct token count."""
    return prices.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("token").alias("distinct_tokens"),
    )


def token_records(prices: DataFrame) -> DataFrame:
    """Return the row count and the latest price and deviation for each token in a load."""
    latest_record = F.max(F.struct("timestamp", "price", "deviation_from_1")).alias(
        "newest"
    )
    token_stats = prices.groupBy("token").agg(
        F.count("*").alias("rows_loaded"), latest_record
    )
    return token_stats.select("token", "rows_loaded", "newest.*")


def loaded_records(snapshots: DataFrame) -> DataFrame:
    """Return the ``load_report`` records as one row each, which scales to any batch size."""
    return split_batches(snapshots)[0].select(
        "batch_id", F.to_json(_record_struct()).alias("record_json")
    )


def load_report(snapshots: DataFrame) -> DataFrame:
    """Return each batch's load status, counts and a JSON array of its loaded prices.

    The array is a single value, so each batch's records are collected in one task. To limit the shuffle,
    only distinct records and their counts are sent to that task, and rejected batches are excluded.
    """
    record_counts = snapshots.groupBy(
        "batch_id", "token_symbol", "price", "deviation_from_peg"
    ).count()
    accepted, rejected = split_batches(record_counts)
    records = F.sort_array(
        F.collect_list(F.struct(_record_struct().alias("record"), "count"))
    )
    batch_records = accepted.groupBy("batch_id").agg(
        F.sum("count").alias("rows_fetched"), records.alias("records")
    )
    json_records = F.transform(
        "records",
        lambda item: F.array_repeat(
            F.to_json(item["record"]), item["count"].cast("int")
        ),
    )
    loaded = batch_records.select(
        "batch_id",
        F.lit("success").alias("status"),
        "rows_fetched",
        F.col("rows_fetched").alias("rows_loaded"),
        F.size(F.array_distinct("records.record.token"))
        .cast("bigint")
        .alias("tokens_loaded"),
        F.concat(
            F.lit("["), F.array_join(F.flatten(json_records), ","), F.lit("]")
        ).alias("records_json"),
    )
    failed = rejected.groupBy("batch_id").agg(
        F.lit("failed"), F.sum("count"), F.lit(0), F.lit(0), F.lit("[]")
    )
    return loaded.union(failed)


def _record_struct() -> Column:
    return F.expr(
        "struct(token_symbol AS token, price, deviation_from_peg AS deviation_from_1)"
    )
