"""Z-score reports, plus alternative scores for anomalies that the 24-hour z-score misses."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parwatch.config import (
    DAY,
    HOUR,
    MIN_OBSERVATIONS,
    OUTLIER_ZSCORE,
    PEG_STATUSES,
    WEEK,
)
from parwatch.functions.bands import (
    deviation,
    zscore_exceeds,
    peg_status,
    zscore_status,
)
from parwatch.functions.clock import period_index, utc_date
from parwatch.operators import rolling, series
from parwatch.operators.medians import group_medians
from parwatch.operators.skew import join_null_safe, exceeds_group_limit, route_by_skew
from parwatch.operators.zscores import population_zscores, sample_zscore
from parwatch.sources import scratch

HORIZONS = {"1h": HOUR, "24h": DAY, "7d": WEEK}

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_STDDEV = 1.4826

_TOKEN_DAY_KEYS = ("token", "day")


def zscore_variant_comparison(prices: DataFrame) -> DataFrame:
    """Count rows and tokens by peg status, population z-score status and sample z-score status."""
    has_too_few_rows = F.col("frame_rows") < MIN_OBSERVATIONS
    status_cols = (
        peg_status().alias("peg_status"),
        F.when(has_too_few_rows, "dropped")
        .otherwise(zscore_status(rolling.frame_zscore()))
        .alias("population_status"),
        zscore_status(sample_zscore()).alias("sample_status"),
    )
    count_aggs = F.count("*").alias("row_count"), F.count_distinct("token").alias(
        "token_count"
    )
    return rolling.with_frames(prices).groupBy(*status_cols).agg(*count_aggs)


def zscore_restatements(prices: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Return the stored readings whose sample z-score status changes once ``new_prices`` are loaded.

    Only token-days within one day of a new reading can change or fall inside an affected window frame, so only
    those are scored, once with and once without the new readings.
    """
    day = period_index(F.col("timestamp"), DAY)
    new_readings = series.valid_readings(new_prices)
    affected_days = new_readings.select(
        "token", F.explode(F.sequence(day - 1, day + 1)).alias("day")
    ).distinct()
    stored = join_null_safe(
        series.valid_readings(prices).withColumn("day", day),
        affected_days,
        ["token", "day"],
        "left_semi",
    ).drop("day")
    combined = stored.withColumn("is_stored", F.lit(True)).unionByName(
        new_readings.withColumn("is_stored", F.lit(False))
    )
    rescored = rolling.with_frames(combined).filter("is_stored")
    new_scores = scratch.materialize(
        rescored.select(*stored.columns, sample_zscore().alias("new_zscore")),
        "restated",
    )
    scores = rolling.with_frames(new_scores).withColumn("old_zscore", sample_zscore())
    old_zscore = F.col("old_zscore")
    new_zscore = F.col("new_zscore")
    changed = scores.filter(zscore_status(old_zscore) != zscore_status(new_zscore))
    return changed.groupBy(*stored.columns).agg(
        F.max(old_zscore).alias("old_zscore"),
        F.max(new_zscore).alias("new_zscore"),
        zscore_status(F.max(old_zscore)).alias("old_status"),
        zscore_status(F.max(new_zscore)).alias("new_status"),
        F.count("*").alias("stored_rows"),
    )


def peg_scorecard(prices: DataFrame) -> DataFrame:
    """Aggregate status counts, outliers and peg deviation per token and day, with totals by token, day and overall."""
    abs_deviation = F.abs(deviation())
    count_aggs = {
        "readings": F.count("*"),
        **{
            f"{status}_rows": F.count_if(peg_status() == status)
            for status in PEG_STATUSES
        },
        "outlier_rows": F.count_if(
            zscore_exceeds(rolling.frame_zscore(), OUTLIER_ZSCORE)
        ),
    }
    # Pre-aggregate by token and day so the cube expands those rows rather than every reading.
    daily_stats = (
        rolling.with_frames(series.valid_readings(prices))
        .groupBy("token", utc_date(F.col("timestamp")).alias("event_date"))
        .agg(
            *(agg.alias(name) for name, agg in count_aggs.items()),
            F.sum(abs_deviation).alias("total_distance"),
            F.max(abs_deviation).alias("max_distance"),
        )
    )
    totals = daily_stats.cube("token", "event_date").agg(
        F.get(
            F.lit(["token_day", "token", "day", "all"]), F.grouping_id().cast("int")
        ).alias("level"),
        *(F.sum(name).alias(name) for name in count_aggs),
        (F.sum("total_distance") / F.sum("readings")).alias("mean_abs_deviation"),
        F.max("max_distance").alias("max_abs_deviation"),
    )
    return totals.select(
        "level",
        "token",
        "event_date",
        *count_aggs,
        "mean_abs_deviation",
        "max_abs_deviation",
    )


def top_outliers_per_token(prices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each token's ``top_n`` most extreme distinct outliers. Spark applies the limit before the shuffle."""
    outliers = (
        population_zscores(prices.dropna(subset=["token", "timestamp"]))
        .filter(F.col("zscore_status") == "outlier")
        .select("token", "timestamp", "price", "zscore", "observations_24h")
        .distinct()
    )
    rank_window = Window.partitionBy("token").orderBy(
        F.round(F.abs("zscore"), 6).desc(), "timestamp", "price"
    )
    return (
        outliers.withColumns(
            {"position": F.row_number().over(rank_window), "peg_status": peg_status()}
        )
        .filter(F.col("position") <= top_n)
        .select(
            "token",
            "position",
            "timestamp",
            "price",
            "zscore",
            "observations_24h",
            "peg_status",
        )
    )


def multi_horizon_zscores(prices: DataFrame) -> DataFrame:
    """Compute each reading's 1-hour, 24-hour and 7-day population z-scores and count those flagging an outlier."""
    frames = {f"frame_{label}": seconds for label, seconds in HORIZONS.items()}
    zscore_cols = {
        f"zscore_{label}": rolling.frame_zscore(frame=f"frame_{label}")
        for label in HORIZONS
    }
    outlier_flags = (
        F.when(zscore_exceeds(F.col(name), OUTLIER_ZSCORE), 1).otherwise(0)
        for name in zscore_cols
    )
    scored = rolling.with_frames(series.valid_readings(prices), frames).withColumns(
        zscore_cols
    )
    outlier_horizons = reduce(lambda total, flag: total + flag, outlier_flags).alias(
        "outlier_horizons"
    )
    return scored.select("token", "timestamp", "price", *zscore_cols, outlier_horizons)


def robust_zscores(prices: DataFrame) -> DataFrame:
    """Score each reading using the exact median and median absolute deviation (MAD) for its token and UTC day."""
    dated = series.valid_readings(prices).withColumn(
        "day", period_index(F.col("timestamp"), DAY)
    )
    with_mad = route_by_skew(
        dated,
        "token",
        usual=_with_mad_using_windows,
        general=_with_mad_using_aggregates,
        unless=exceeds_group_limit(dated),
        within=["day"],
    )
    zscore = F.try_divide(
        F.col("price") - F.col("median_price"), MAD_TO_STDDEV * F.col("mad")
    )
    return with_mad.select(
        "token",
        "timestamp",
        "price",
        "median_price",
        "mad",
        zscore.alias("robust_zscore"),
        zscore_status(zscore).alias("robust_status"),
    )


def _with_mad_using_windows(dated: DataFrame) -> DataFrame:
    """Add ``median_price`` and ``mad`` in one shuffle. Each token-day is processed by a single task."""
    token_day_window = Window.partitionBy(*_TOKEN_DAY_KEYS)
    with_median = dated.withColumn(
        "median_price", F.median("price").over(token_day_window)
    )
    return with_median.withColumn(
        "mad", F.median(_distance_from_median()).over(token_day_window)
    )


def _with_mad_using_aggregates(dated: DataFrame) -> DataFrame:
    """Add ``median_price`` and ``mad`` from per-price counts, which scales to token-days of any size."""
    price_counts = scratch.materialize(
        dated.groupBy(*_TOKEN_DAY_KEYS, "price").count(), "quotes"
    )
    medians = scratch.materialize(
        group_medians(price_counts, _TOKEN_DAY_KEYS, "price", "median_price", "count"),
        "medians",
    )
    abs_deviations = join_null_safe(price_counts, medians, _TOKEN_DAY_KEYS).withColumn(
        "distance", _distance_from_median()
    )
    daily_mad = group_medians(
        abs_deviations, [*_TOKEN_DAY_KEYS, "median_price"], "distance", "mad", "count"
    )
    return join_null_safe(
        dated, scratch.materialize(daily_mad, "scales"), _TOKEN_DAY_KEYS
    )


def _distance_from_median() -> Column:
    return F.abs(F.col("price") - F.col("median_price"))
