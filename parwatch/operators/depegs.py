"""Historical depeg analysis: recovery survival curves and z-score alarm backtests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.config import ALARM_HORIZON, DAY, OUTLIER_ZSCORE, UNUSUAL_ZSCORE
from parwatch.functions.bands import zscore_exceeds, peg_status
from parwatch.functions.predicates import is_complete_reading
from parwatch.operators import rolling, timeline
from parwatch.operators.skew import (
    scoped_shuffle_partitions,
    with_previous,
    with_running_sum,
)
from parwatch.sources import scratch

THRESHOLDS = (UNUSUAL_ZSCORE, OUTLIER_ZSCORE)


def recovery_curve(prices: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of depeg durations, per token and overall (null token).

    An ongoing episode is right-censored: it counts as at risk only for as long as it was observed.
    """
    duration = F.coalesce("recovered_at", "last_seen_at") - F.col("started_at")
    group_key = F.explode(F.array("token", F.lit(None))).alias("token")
    episodes = timeline.depeg_episodes(prices).select(
        group_key, duration.alias("duration_seconds"), "recovered_at"
    )
    outcome_aggs = F.count("recovered_at").alias("recovered"), F.count_if(
        F.isnull("recovered_at")
    ).alias("censored")
    event_table = scratch.materialize(
        episodes.groupBy("token", "duration_seconds").agg(*outcome_aggs), "durations"
    )

    seconds = F.col("duration_seconds")
    recovered = F.col("recovered")
    at_risk = F.col("at_risk")
    event_table = with_running_sum(
        event_table,
        "at_risk",
        recovered + F.col("censored"),
        key="token",
        order=-seconds,
        span=DAY,
    )
    # Sum the logs as decimals: the result is order-independent, so rounding cannot make the curve increase.
    log_survival_factor = F.nvl(F.log1p(-recovered / at_risk), F.lit(0)).cast(
        "decimal(24, 20)"
    )
    event_table = with_running_sum(
        event_table,
        "log_chance",
        log_survival_factor,
        key="token",
        order=seconds,
        span=DAY,
    )
    survival_probability = (
        F.when(recovered < at_risk, F.exp("log_chance"))
        .otherwise(0.0)
        .alias("still_off_peg")
    )
    return event_table.select(
        "token",
        "duration_seconds",
        "at_risk",
        "recovered",
        "censored",
        survival_probability,
    )


def alarm_backtest(
    prices: DataFrame,
    thresholds: Sequence[float] = THRESHOLDS,
    horizon: int = ALARM_HORIZON,
) -> DataFrame:
    """Measure how well z-score alarms predict the onset of a critical depeg, per token and threshold.

    An alarm is a non-critical tick whose population z-score exceeds the threshold. An onset is a critical tick that
    follows a non-critical one. An alarm predicts any onset up to ``horizon`` seconds after it.
    """
    with scoped_shuffle_partitions(prices):
        return scratch.materialize(
            _aggregate_alarm_metrics(_alarms_and_onsets(prices, thresholds), horizon),
            "backtest",
        )


def _aggregate_alarm_metrics(events: DataFrame, horizon: int) -> DataFrame:
    """Aggregate the output of ``_alarms_and_onsets`` into counts and mean lead time per trial."""
    timestamp = F.col("timestamp")
    is_alarm = F.col("is_alarm")
    is_onset = F.col("is_onset")
    with_next_onset = with_previous(
        events,
        "next",
        F.when(is_onset, timestamp),
        key="trial",
        order=-timestamp,
        span=DAY,
    )
    # Sort each onset just before the start of its lookback horizon, so the next alarm is the earliest candidate.
    sort_key = F.when(is_onset, 2 * (timestamp - horizon) - 1).otherwise(2 * timestamp)
    with_earliest_alarm = with_previous(
        with_next_onset,
        "earliest",
        F.when(is_alarm, timestamp),
        key="trial",
        order=-sort_key,
        span=DAY,
    )
    lead_time = F.when(
        is_onset & (F.col("earliest") < timestamp), timestamp - F.col("earliest")
    )
    return with_earliest_alarm.groupBy("trial.token", "trial.threshold").agg(
        F.count_if(is_alarm).alias("alarms"),
        F.count_if(is_alarm & (F.col("next") - timestamp <= horizon)).alias(
            "true_alarms"
        ),
        F.count_if(is_onset).alias("onsets"),
        F.count(lead_time).alias("announced_onsets"),
        F.avg(lead_time).alias("mean_lead_seconds"),
    )


def _alarms_and_onsets(prices: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Return alarm and onset ticks per ``trial`` (token, threshold), plus first ticks so that every token appears."""
    rolling_stats = rolling.with_frames(prices.filter(is_complete_reading()))
    max_aggs = F.max("price").alias("price"), F.max(rolling.frame_zscore()).alias(
        "zscore"
    )
    is_critical = peg_status() == "critical"
    threshold = F.col("threshold")
    with scratch.staged(
        rolling_stats.groupBy("token", "timestamp").agg(*max_aggs), "ticks"
    ) as ticks:
        lagged = with_previous(
            ticks,
            "was_critical",
            is_critical,
            key="token",
            order=F.col("timestamp"),
            span=DAY,
        )
        flagged = lagged.withColumn(
            "threshold", F.explode(F.lit(sorted(set(map(float, thresholds)))))
        ).select(
            F.struct("token", threshold).alias("trial"),
            "timestamp",
            (~is_critical & zscore_exceeds(F.col("zscore"), threshold)).alias(
                "is_alarm"
            ),
            (is_critical & ~F.col("was_critical")).alias("is_onset"),
            F.isnull("was_critical").alias("is_first"),
        )
        return scratch.materialize(
            flagged.filter("is_alarm OR is_onset OR is_first").drop("is_first"),
            "alarms",
        )
