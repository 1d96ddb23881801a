"""Compare tokens with the benchmark token and with the overall market.

The benchmark side of each join is materialized first so that Spark knows its size. If it is small enough to
broadcast, the other tokens are not shuffled for the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.config import BENCHMARK_TOKEN, HOUR, MAX_PRICE_AGE, MINUTE
from parwatch.functions.bands import peg_status
from parwatch.functions.clock import period_index
from parwatch.operators import series
from parwatch.operators.medians import group_medians
from parwatch.operators.skew import exceeds_group_limit, route_by_skew
from parwatch.sources import scratch

MIN_CORRELATION_PAIRS = 24


def spread_to_benchmark(
    prices: DataFrame, benchmark: str = BENCHMARK_TOKEN, max_age: int = MAX_PRICE_AGE
) -> DataFrame:
    """Compute each non-benchmark tick's spread to the latest benchmark tick at most ``max_age`` seconds old.

    The as-of join is resolved once per distinct timestamp, against the benchmark ticks valid during that
    minute (at most 60). The result is then equi-joined to every token's ticks on timestamp.
    """
    valid_from = F.col("benchmark_timestamp")
    valid_to = F.col("in_force_until")
    benchmark_intervals = (
        series.ticks_with_next(
            prices.filter(F.col("token") == benchmark),
            "next_timestamp",
            F.col("timestamp"),
        )
        .select(
            F.col("timestamp").alias("benchmark_timestamp"),
            F.col("price").alias("benchmark_price"),
            F.least(F.col("next_timestamp") - 1, F.col("timestamp") + max_age).alias(
                "in_force_until"
            ),
        )
        .withColumn(
            "minute",
            F.explode(
                F.sequence(
                    period_index(valid_from, MINUTE), period_index(valid_to, MINUTE)
                )
            ),
        )
    )
    join_condition = (
        period_index(F.col("timestamp"), MINUTE) == F.col("minute")
    ) & F.col("timestamp").between(valid_from, valid_to)
    other_prices = prices.filter(F.col("token") != benchmark)
    timestamps = series.valid_readings(other_prices).select("timestamp").distinct()
    benchmark_lookup = timestamps.join(benchmark_intervals, join_condition).select(
        "timestamp", valid_from, "benchmark_price"
    )
    joined = series.ticks(other_prices).join(
        scratch.materialize(benchmark_lookup, "benchmark"), "timestamp", "left"
    )
    spread = F.col("price") - F.col("benchmark_price")
    return joined.select(
        "token",
        "timestamp",
        "price",
        valid_from,
        "benchmark_price",
        spread.alias("spread"),
    )


def market_stress_hours(prices: DataFrame) -> DataFrame:
    """Summarize closes per UTC hour: off-peg token counts, median deviation and the token farthest from the peg."""
    status = peg_status("deviation")
    off_peg_count = F.count_if(status != "healthy")
    count_aggs = {
        "token_count": F.count("*"),
        "off_peg_tokens": off_peg_count,
        "critical_tokens": F.count_if(status == "critical"),
        "off_peg_share": off_peg_count / F.count("*"),
    }
    worst_token = F.min(F.struct(-F.abs("deviation"), "token"))["token"].alias(
        "worst_token"
    )

    def aggregate_by_hour(closes: DataFrame, *extra_aggs: Column) -> DataFrame:
        return closes.groupBy("hour_start").agg(
            *(agg.alias(name) for name, agg in count_aggs.items()),
            worst_token,
            *extra_aggs
        )

    def aggregate_with_distributed_median(closes: DataFrame) -> DataFrame:
        medians = group_medians(closes, ["hour_start"], "deviation", "median_deviation")
        return aggregate_by_hour(closes).join(medians, "hour_start")

    hourly_stats = route_by_skew(
        scratch.materialize(series.hourly_closes(prices), "closes"),
        "hour_start",
        usual=lambda closes: aggregate_by_hour(
            closes, F.median("deviation").alias("median_deviation")
        ),
        general=aggregate_with_distributed_median,
        unless=exceeds_group_limit(prices),
    )
    return hourly_stats.select(
        "hour_start", *count_aggs, "median_deviation", "worst_token"
    )


def benchmark_lead_lag(
    prices: DataFrame, benchmark: str = BENCHMARK_TOKEN, max_lag: int = 3
) -> DataFrame:
    """Correlate each token's hourly closes with the benchmark's closes ``lag_hours`` earlier.

    A positive lag means the token lags the benchmark. Too few pairs or a constant series give a null correlation.
    """
    lags = F.sequence(F.lit(-max_lag), F.lit(max_lag))
    lagged_benchmark = (
        series.hourly_closes(prices.filter(F.col("token") == benchmark))
        .withColumn("lag_hours", F.explode(lags))
        .groupBy((F.col("hour_start") + F.col("lag_hours") * HOUR).alias("hour_start"))
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("lag_hours", "deviation"))
            ).alias("benchmark_closes")
        )
    )
    pairs = (
        series.hourly_closes(prices.filter(F.col("token") != benchmark))
        .join(scratch.materialize(lagged_benchmark, "benchmark"), "hour_start", "left")
        .withColumn("lag_hours", F.explode(lags))
        .withColumn("x", F.try_element_at("benchmark_closes", "lag_hours"))
        .withColumn("y", F.when(F.col("x").isNotNull(), F.col("deviation")))
    )
    is_defined = (
        (F.count("x") >= MIN_CORRELATION_PAIRS)
        & (F.min("x") < F.max("x"))
        & (F.min("y") < F.max("y"))
    )
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return pairs.groupBy("token", "lag_hours").agg(
        F.count("x").alias("pair_count"),
        F.when(is_defined, correlation).alias("correlation"),
    )
