"""Time series aggregated from the price history for downstream analyses.

Each aggregation combines rows map-side before its shuffle. The number of output rows per token is bounded by
the time range, regardless of polling frequency.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parwatch.config import DAY, HOUR, PEG
from parwatch.functions.clock import period_start
from parwatch.functions.predicates import is_complete_reading
from parwatch.operators.skew import exceeds_group_limit, route_by_skew, with_previous


def valid_readings(prices: DataFrame) -> DataFrame:
    """Select token, timestamp and price from rows that have all three. Duplicates are kept."""
    return prices.filter(is_complete_reading()).select("token", "timestamp", "price")


def ticks(prices: DataFrame) -> DataFrame:
    """Deduplicate to one row per token and second, keeping the highest price."""
    return (
        valid_readings(prices)
        .groupBy("token", "timestamp")
        .agg(F.max("price").alias("price"))
    )


def ordered_ticks(prices: DataFrame) -> DataFrame:
    """Return ``ticks`` sorted so downstream windows need no extra shuffle. Each token's history must fit in one task."""
    previous_timestamp = F.lag("timestamp").over(
        Window.partitionBy("token").orderBy("timestamp", F.desc("price"))
    )
    flagged = valid_readings(prices).withColumn(
        "_is_tick", ~previous_timestamp.eqNullSafe(F.col("timestamp"))
    )
    return flagged.filter("_is_tick").drop("_is_tick")


def ticks_with_next(prices: DataFrame, name: str, value: Column) -> DataFrame:
    """Return ``ticks`` with a column ``name`` holding the first non-null ``value`` among the token's later ticks."""

    def with_next_single_window(df: DataFrame) -> DataFrame:
        next_value = F.expr(
            f"lead({name}) IGNORE NULLS OVER (PARTITION BY token ORDER BY timestamp)"
        )
        return ordered_ticks(df).withColumn(name, value).withColumn(name, next_value)

    def with_next_blockwise(df: DataFrame) -> DataFrame:
        return with_previous(
            ticks(df), name, value, key="token", order=-F.col("timestamp"), span=DAY
        )

    return route_by_skew(
        prices,
        "token",
        usual=with_next_single_window,
        general=with_next_blockwise,
        unless=exceeds_group_limit(prices),
    )


def latest_timestamp(prices: DataFrame) -> Column:
    """Return the timestamp of the latest reading across all tokens, as a scalar subquery."""
    return valid_readings(prices).agg(F.max("timestamp")).scalar()


def hour_start() -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return period_start(F.col("timestamp"), HOUR).alias("hour_start")


def closing_price() -> Column:
    """Return an aggregate expression for a group's latest price, breaking ties by highest price."""
    return F.max(F.struct("timestamp", "price"))["price"]


def hourly_closes(prices: DataFrame) -> DataFrame:
    """Compute the closing price's ``deviation`` for each token and UTC hour that has a reading."""
    return (
        valid_readings(prices)
        .groupBy("token", hour_start())
        .agg((closing_price() - PEG).alias("deviation"))
    )


def token_hour_window() -> WindowSpec:
    """Return a window over each token's hourly rows in time order, with at most 24 rows per day."""
    return Window.partitionBy("token").orderBy("hour_start")


def value_at_hour_offset(column: str, hours: int = 1) -> Column:
    """Return ``column`` from the token's row in the next (1) or previous (-1) clock hour; null if there is no such row."""
    is_adjacent = (
        F.lead("hour_start", hours).over(token_hour_window())
        == F.col("hour_start") + hours * HOUR
    )
    return F.when(is_adjacent, F.lead(column, hours).over(token_hour_window()))


def close_series(prices: DataFrame) -> DataFrame:
    """Collect each token's hourly closes into time-ordered ``hours`` and ``values`` arrays, with their mean and spread."""
    per_token = (
        hourly_closes(prices)
        .groupBy("token")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour_start", "deviation"))).alias(
                "closes"
            ),
            F.avg("deviation").alias("mean"),
            F.regr_sxx("deviation", "deviation").alias("spread"),
        )
    )
    return per_token.selectExpr(
        "token",
        "closes.hour_start AS hours",
        "closes.deviation AS values",
        "mean",
        "spread",
    )
