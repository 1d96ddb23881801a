"""Data quality checks and repairs for the stored history, which enforces no constraints of its own."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.config import MAX_LOAD_DELAY
from parwatch.functions.bands import deviation
from parwatch.functions.clock import epoch_seconds
from parwatch.operators.skew import join_null_safe
from parwatch.sources import scratch

DEVIATION_TOLERANCE = 1e-9
PRICE_TOLERANCE = 1e-12

_READING_COLUMNS = ("token", "timestamp", "price")


def price_quality_audit(prices: DataFrame) -> DataFrame:
    """Count null keys, null or non-positive prices, incorrect deviations, late rows and duplicates per load date."""
    price = F.col("price")
    stored_deviation = F.col("deviation_from_1")
    is_invalid_deviation = stored_deviation.isNull() | (
        F.abs(stored_deviation - deviation()) > DEVIATION_TOLERANCE
    )
    checks = {
        "null_keys": F.col("token").isNull() | F.col("timestamp").isNull(),
        "null_prices": price.isNull(),
        "non_positive_prices": price <= 0,
        "bad_deviations": price.isNotNull() & is_invalid_deviation,
        "late_rows": epoch_seconds(F.col("loaded_at")) - F.col("timestamp")
        > MAX_LOAD_DELAY,
    }
    load_date = F.col("loaded_at").cast("date").alias("load_date")
    metrics = prices.groupBy(load_date).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(check).alias(name) for name, check in checks.items()),
    )
    first_load_counts = (
        prices.groupBy(*_READING_COLUMNS)
        .agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy(load_date)
        .count()
    )
    duplicate_count = F.col("row_count") - F.zeroifnull("count")
    return metrics.join(first_load_counts, "load_date", "left").select(
        *metrics.columns, duplicate_count.alias("repeated_rows")
    )


def merge_copies(raw: DataFrame) -> DataFrame:
    """Deduplicate raw readings, keeping the earliest load of each and summing its ``copies``."""
    first_load = F.min(F.struct("loaded_at", "load_id"))
    return raw.groupBy(*_READING_COLUMNS).agg(
        deviation().alias("deviation_from_1"),
        first_load["loaded_at"].alias("loaded_at"),
        first_load["load_id"].alias("load_id"),
        F.sum("copies").alias("copies"),
    )


def reconcile_sources(sources: Mapping[str, DataFrame], prices: DataFrame) -> DataFrame:
    """Count the source rows that are stored, conflict with stored data, or are missing, per source and token.

    Prices that match within the tolerance fall in the same or adjacent buckets of that width. The stored price range
    for a timestamp resolves nearly every row; only rows strictly inside it probe their three buckets.
    This avoids a many-to-many join on timestamps with many prices.
    """
    join_keys = ["token", "timestamp"]
    tagged_sources = (
        df.select(F.lit(name).alias("source"), *_READING_COLUMNS)
        for name, df in sources.items()
    )
    source_counts = (
        reduce(DataFrame.unionByName, tagged_sources)
        .groupBy("source", *_READING_COLUMNS)
        .count()
    )
    price_bounds = F.min("price").alias("lowest"), F.max("price").alias("highest")
    ranges = prices.groupBy(*join_keys).agg(
        *price_bounds, F.lit(True).alias("is_known")
    )
    price = F.col("price")
    distance_to_bound = F.least(
        F.abs(price - F.col("lowest")), F.abs(price - F.col("highest"))
    )
    is_match = F.nvl(distance_to_bound <= PRICE_TOLERANCE, F.lit(False))
    compared = scratch.materialize(
        join_null_safe(source_counts, ranges, join_keys, "left").withColumn(
            "is_stored", is_match
        ),
        "ranged",
    )
    is_unresolved = ~F.col("is_stored") & F.nvl(
        price.between(F.col("lowest"), F.col("highest")), F.lit(False)
    )

    bucket = F.rint(price / PRICE_TOLERANCE)
    unresolved = scratch.materialize(
        compared.filter(is_unresolved).select(*source_counts.columns, "is_known"),
        "inside",
    )
    buckets = (
        join_null_safe(prices, unresolved, join_keys, "left_semi")
        .groupBy(*join_keys, bucket.alias("cell"))
        .agg(*price_bounds)
    )
    probes = unresolved.withColumn(
        "cell", F.explode(F.array(bucket - 1, bucket, bucket + 1))
    )
    probe_results = (
        join_null_safe(probes, buckets, [*join_keys, "cell"], "left")
        .groupBy(*source_counts.columns, "is_known")
        .agg(F.bool_or(is_match).alias("is_stored"))
    )

    is_missing = F.col("is_known").isNull()
    outcomes = {
        "stored": F.col("is_stored"),
        "conflicting": ~is_missing & ~F.col("is_stored"),
        "missing": is_missing,
    }
    counts = (
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(f"{name}_rows")
        for name, condition in outcomes.items()
    )
    missing_timestamp = F.when(is_missing, F.col("timestamp"))
    reconciled = (
        compared.filter(~is_unresolved)
        .select(probe_results.columns)
        .union(probe_results)
    )
    return reconciled.groupBy("source", "token").agg(
        *counts,
        F.min(missing_timestamp).alias("first_missing"),
        F.max(missing_timestamp).alias("last_missing"),
    )
