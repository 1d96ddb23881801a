"""Approximate quantiles and distinct counts using mergeable sketches, whose size does not grow with the group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parwatch.config import DAY, HOUR
from parwatch.functions.bands import deviation
from parwatch.functions.clock import epoch_day_to_date, period_index
from parwatch.operators import series

# Sketch sizes for rank errors of about 0.03% and 0.4%, and for counts with a standard error of 0.8%.
_FINE_KLL_SIZE = 10_000
_KLL_SIZE = 800
_HLL_LOG_BUCKETS = 14

# A hot token has a sketch in every input partition, so sketches are pre-merged in groups of this many partitions.
_PARTITIONS_PER_MERGE_GROUP = 1000

_DEVIATION_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def deviation_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 absolute deviation from the peg, per token and overall (null token)."""
    non_null_prices = prices.dropna(subset=["token", "price"])
    with_merge_group = non_null_prices.select(
        "token",
        "price",
        F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE_GROUP).alias("bundle"),
    )
    sketch = F.kll_sketch_agg_double(F.abs(deviation()), _FINE_KLL_SIZE).alias("sketch")
    partial_sketches = with_merge_group.groupBy("token", "bundle").agg(sketch)
    sketches = partial_sketches.withColumn(
        "token", F.explode(F.array("token", F.lit(None)))
    )

    merged = F.kll_merge_agg_double("sketch", _FINE_KLL_SIZE)
    quantile_cols = (
        F.kll_sketch_get_quantile_double(merged, F.lit(quantile)).alias(name)
        for name, quantile in _DEVIATION_QUANTILES.items()
    )
    return sketches.groupBy("token").agg(
        F.kll_sketch_get_n_double(merged).alias("readings"), *quantile_cols
    )


def distinct_counts(prices: DataFrame) -> DataFrame:
    """Estimate distinct tokens and (token, price) quotes for each UTC day and its trailing 7-day window."""
    hash_cols = {"tokens": F.xxhash64("token"), "quotes": F.xxhash64("token", "price")}
    daily_sketches = (
        series.valid_readings(prices)
        .groupBy(period_index(F.col("timestamp"), DAY).alias("day"))
        .agg(
            F.count("*").alias("readings"),
            *(
                F.hll_sketch_agg(hash_col, _HLL_LOG_BUCKETS).alias(name)
                for name, hash_col in hash_cols.items()
            ),
        )
    )
    is_window_end = F.col("day") == F.col("week_end")

    def estimate_cardinality(sketch: Column | str) -> Column:
        # Force a union: without one, the sketch uses an estimator that depends on row order.
        merged = F.hll_union_agg(sketch)
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    return (
        daily_sketches.withColumn(
            "week_end", F.explode(F.sequence("day", F.col("day") + 6))
        )
        .groupBy(epoch_day_to_date(F.col("week_end")).alias("event_date"))
        .agg(
            F.sum(F.when(is_window_end, F.col("readings"))).alias("readings"),
            *(
                estimate_cardinality(F.when(is_window_end, F.col(name))).alias(
                    f"{name}_1d"
                )
                for name in hash_cols
            ),
            *(estimate_cardinality(name).alias(f"{name}_7d") for name in hash_cols),
        )
        .filter(F.col("readings").isNotNull())
    )


def rolling_price_quantiles(prices: DataFrame, hours: int = 24) -> DataFrame:
    """Estimate the p05, p50 and p95 price over the trailing clock hours, for each token and hour with a reading.

    Hourly sketches are built before the shuffle and then merged over a window.
    """
    trailing_window = series.token_hour_window().rangeBetween(
        -(hours - 1) * HOUR, Window.currentRow
    )
    sketch = F.kll_sketch_agg_double("price", _KLL_SIZE).alias("sketch")
    hourly_sketches = (
        series.valid_readings(prices).groupBy("token", series.hour_start()).agg(sketch)
    )
    merged = hourly_sketches.withColumn(
        "merged", F.kll_merge_agg_double("sketch", _KLL_SIZE).over(trailing_window)
    )
    estimates = F.kll_sketch_get_quantile_double(
        "merged", F.lit(list(_PRICE_QUANTILES.values()))
    )
    quantile_cols = (
        F.col("prices")[index].alias(name)
        for index, name in enumerate(_PRICE_QUANTILES)
    )
    reading_count = F.kll_sketch_get_n_double("merged").alias("readings")
    return merged.withColumn("prices", estimates).select(
        "token", "hour_start", reading_count, *quantile_cols
    )
