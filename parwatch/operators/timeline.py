"""Per-token time series operators: polling gaps, depeg episodes, time in status, OHLC candles and resampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parwatch.config import DAY, HOUR, MAX_PRICE_AGE, MAX_UPDATE_GAP, PEG_STATUSES
from parwatch.functions.bands import deviation, peg_status
from parwatch.functions.clock import epoch_day_to_date, period_index, period_start
from parwatch.operators import series


def polling_gaps(prices: DataFrame, max_gap: int = MAX_UPDATE_GAP) -> DataFrame:
    """Find gaps longer than ``max_gap`` seconds in each token's readings. An ongoing gap has a null ``gap_end``.

    Such a gap cannot fit inside a period of ``max_gap`` seconds, so only the first and last reading of
    each period are compared.
    """
    periods = (
        series.valid_readings(prices)
        .groupBy("token", period_index(F.col("timestamp"), max_gap).alias("period"))
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("gap_start"),
        )
    )
    candidate_gaps = periods.withColumn(
        "gap_end",
        F.lead("first_seen").over(Window.partitionBy("token").orderBy("period")),
    )
    gap_seconds = F.coalesce("gap_end", series.latest_timestamp(prices)) - F.col(
        "gap_start"
    )
    return (
        candidate_gaps.select(
            "token", "gap_start", "gap_end", gap_seconds.alias("gap_seconds")
        )
        .filter(F.col("gap_seconds") > max_gap)
        .withColumn("over_24h", F.col("gap_seconds") > DAY)
    )


def depeg_episodes(prices: DataFrame) -> DataFrame:
    """Group each token's consecutive off-peg ticks into episodes, with their recovery time and worst price.

    Ticks belong to the same episode if they have the same next healthy tick.
    """
    timestamp = F.col("timestamp")
    is_healthy = peg_status() == "healthy"
    ticks_with_recovery = series.ticks_with_next(
        prices, "recovered_at", F.when(is_healthy, timestamp)
    )
    worst_tick = F.min(
        F.struct((-F.abs(deviation())).alias("depth"), "timestamp", "price")
    )
    episodes = (
        ticks_with_recovery.filter(~is_healthy)
        .groupBy("token", "recovered_at")
        .agg(
            F.min(timestamp).alias("started_at"),
            F.max(timestamp).alias("last_seen_at"),
            F.count("*").alias("tick_count"),
            worst_tick.alias("worst"),
        )
    )
    return episodes.select(
        "token",
        "started_at",
        "last_seen_at",
        "recovered_at",
        "tick_count",
        F.col("worst.price").alias("worst_price"),
        F.col("worst.timestamp").alias("worst_at"),
        peg_status("worst.depth").alias("worst_status"),
    )


def time_in_status_daily(prices: DataFrame, max_age: int = MAX_PRICE_AGE) -> DataFrame:
    """Compute the seconds spent in each status and the time-weighted price per token and UTC day.

    A tick is valid until the next one, for at most ``max_age`` seconds. A token's last tick has zero duration.
    """
    start = F.col("timestamp")
    end = F.col("held_until")
    day = F.col("day")
    daily_intervals = (
        series.ticks_with_next(prices, "next_timestamp", start)
        .filter(F.col("next_timestamp").isNotNull())
        .withColumn("held_until", F.least("next_timestamp", start + max_age))
        .withColumn(
            "day",
            F.explode(F.sequence(period_index(start, DAY), period_index(end - 1, DAY))),
        )
        .withColumns(
            {
                "seconds": F.least(end, (day + 1) * DAY) - F.greatest(start, day * DAY),
                "status": peg_status(),
            }
        )
    )
    return daily_intervals.groupBy(
        "token", epoch_day_to_date(day).alias("event_date")
    ).agg(
        *(
            F.expr(f"sum(if(status = '{status}', seconds, 0)) AS {status}_seconds")
            for status in PEG_STATUSES
        ),
        F.expr("sum(price * seconds) / sum(seconds) AS time_weighted_price"),
    )


def hourly_candles(prices: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and mean price and the worst status per token and UTC hour."""
    candles = (
        series.valid_readings(prices)
        .groupBy("token", series.hour_start())
        .agg(
            F.min(F.struct("timestamp", "price"))["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            series.closing_price().alias("close_price"),
            F.avg("price").alias("mean_price"),
            F.count("*").alias("readings"),
            F.max(F.abs(deviation())).alias("farthest"),
        )
    )
    return candles.withColumn("worst_status", peg_status("farthest")).drop("farthest")


def aligned_price_grid(
    prices: DataFrame, step: int = HOUR, max_age: int = MAX_PRICE_AGE
) -> DataFrame:
    """Forward-fill each token's price at every multiple of ``step``, from its first tick to the end of the history.

    A price older than ``max_age`` is set to null, but its row is kept and still reports the age.
    """
    first_point = period_start(F.col("timestamp") + (step - 1), step).alias(
        "first_point"
    )
    closing_prices = (
        series.valid_readings(prices)
        .groupBy("token", first_point)
        .agg(
            F.max("timestamp").alias("timestamp"), series.closing_price().alias("price")
        )
    )
    replaced_at = F.lead("first_point").over(
        Window.partitionBy("token").orderBy("first_point")
    )
    grid_points = (
        closing_prices.withColumn("replaced_at", replaced_at)
        .withColumn(
            "last_point",
            F.coalesce(F.col("replaced_at") - step, series.latest_timestamp(prices)),
        )
        .filter("first_point <= last_point")
        .withColumn(
            "grid_timestamp",
            F.explode(F.sequence("first_point", "last_point", F.lit(step))),
        )
    )
    age = F.col("grid_timestamp") - F.col("timestamp")
    return grid_points.select(
        "token",
        "grid_timestamp",
        F.when(age <= max_age, F.col("price")).alias("price"),
        age.alias("age_seconds"),
    )
