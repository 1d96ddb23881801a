"""Forecast each token's deviation one hour ahead.

The loss is a capped squared error, so it rewards accuracy on typical closes and limits the effect of outliers.
Least squares would be dominated by those outliers, so the model minimises the capped loss directly:
it buckets closes by their magnitude and by their change from the previous close, and learns a decay factor
per bucket, which is the fraction of the deviation that remains an hour later.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.config import HOUR, TEST_SPLIT_TIMESTAMP
from parwatch.operators import series
from parwatch.sources import scratch

log = logging.getLogger(__name__)

LOSS_CAP = 0.005

# Bucket boundaries for a close's magnitude and for its change from the previous close.
SIZE_EDGES = (0.001, 0.005, 0.02, 0.2)
JUMP_EDGES = (0.001, 0.005, 0.2)

_NUM_BUCKETS = (len(SIZE_EDGES) + 1) * (len(JUMP_EDGES) + 1)
_CANDIDATE_DECAY_FACTORS = (
    1.0,
    0.99,
    0.98,
    0.96,
    0.93,
    0.9,
    0.85,
    0.8,
    0.7,
    0.6,
    0.5,
    0.4,
    0.3,
    0.2,
    0.1,
    0.0,
)
_MIN_EXAMPLES = 5


@dataclass(frozen=True)
class Forecast:
    """Test-set forecasts, per-bucket decay factors, and the losses of the model and two naive baselines."""

    rows: DataFrame
    lasting_shares: list[float]
    loss: float | None
    zero_loss: float | None
    no_change_loss: float | None


def deviation_forecast(
    prices: DataFrame, test_from: int = TEST_SPLIT_TIMESTAMP
) -> Forecast:
    """Train on closes before ``test_from`` (epoch seconds) and forecast one hour ahead from each later close."""
    close = F.col("deviation")
    target = F.col("next_deviation")
    jump = F.zeroifnull(close - F.lag(close).over(series.token_hour_window()))
    examples = scratch.materialize(
        series.hourly_closes(prices)
        .withColumns(
            {"next_deviation": series.value_at_hour_offset("deviation"), "jump": jump}
        )
        .withColumn(
            "situation",
            _bucketize("deviation", SIZE_EDGES) * (len(JUMP_EDGES) + 1)
            + _bucketize("jump", JUMP_EDGES),
        ),
        "closes",
    )
    decay_factors = _fit_decay_factors(
        examples.filter(
            target.isNotNull() & (F.col("hour_start") + 2 * HOUR <= test_from)
        )
    )
    forecast = close * F.get(F.lit(decay_factors), "situation")
    predictions = examples.filter(F.col("hour_start") >= test_from).select(
        "token", "hour_start", close, target, forecast.alias("forecast")
    )
    losses = (
        predictions.filter(target.isNotNull())
        .agg(*map(_loss, ("forecast", "0", "deviation")))
        .first()
    )
    log.info(
        "Held-out loss of the forecast: %s; of predicting 0: %s; of predicting no change: %s",
        *losses,
    )
    return Forecast(predictions, decay_factors, *losses)


def _fit_decay_factors(train_df: DataFrame) -> list[float]:
    """Grid-search the lowest-loss decay factor per bucket in one pass. Sparse buckets default to 1.0 (no change)."""
    losses = F.array(
        *(_loss(f"{factor}D * deviation") for factor in _CANDIDATE_DECAY_FACTORS)
    )
    bucket_stats = train_df.groupBy("situation").agg(losses, F.count("*")).collect()
    decay_factors = [1.0] * _NUM_BUCKETS
    for bucket, candidate_losses, count in bucket_stats:
        if count >= _MIN_EXAMPLES:
            decay_factors[bucket] = _CANDIDATE_DECAY_FACTORS[
                candidate_losses.index(min(candidate_losses))
            ]
    return decay_factors


def _bucketize(column: str, edges: tuple[float, ...]) -> Column:
    return F.expr(" + ".join(f"int(abs({column}) > {edge}D)" for edge in edges))


def _loss(prediction: str) -> Column:
    return F.expr(
        f"avg(pow(least(abs({prediction} - next_deviation), {LOSS_CAP}D), 2))"
    )
