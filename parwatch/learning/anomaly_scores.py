"""Unsupervised anomaly scoring per token and hour that distinguishes feed faults from real depegs.

Each hour has four features. Two indicate a feed fault: a ``spike`` not confirmed by the adjacent closes, and
the ``staleness`` of the answer. Two indicate a real depeg: a deviation ``sustained`` across adjacent closes,
and ``peer_stress``, the fraction of other tokens that are off peg at the same time.

The model is each feature's empirical distribution, as in Li et al., "ECOD: Unsupervised Outlier Detection Using
Empirical Cumulative Distribution Functions", 2022. A value's surprisal is ``-ln`` of the fraction of hours at or
above it. An hour's score is its maximum surprisal, and the corresponding feature determines the verdict.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.config import HEALTHY_BAND, HOUR, PEG, WARNING_BAND
from parwatch.functions import responses as response
from parwatch.functions.responses import ResultWord
from parwatch.operators import ingest, series
from parwatch.operators.skew import join_null_safe
from parwatch.sources import scratch

# An hour is anomalous if any feature's tail probability is at most this value, or if its sustained deviation
# is critical, regardless of how common that is.
ANOMALY_FRACTION = 0.02

# Noise floor per feature. Values at or below it do not contribute to the score.
FAULT_FEATURES = {"spike": HEALTHY_BAND, "staleness": HOUR}
DEPEG_FEATURES = {"sustained": HEALTHY_BAND, "peer_stress": 0.01}

_FEATURES = FAULT_FEATURES | DEPEG_FEATURES
_BINS_PER_DOUBLING = 8
_BINS = 160


def learned_anomaly_scores(
    prices: DataFrame, responses: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Score each token and hour in the stored prices and polled responses.

    Returns the features, an ``anomaly_score`` and a ``verdict`` of normal, feed_fault or depeg.
    """
    features = scratch.materialize(
        _hourly_features(_build_observations(prices, responses, feeds)), "features"
    )
    surprisals = _fit_surprisal_scores(features)
    fault_score = F.col("fault_score")
    depeg_score = F.col("depeg_score")
    scored = features.withColumns(
        {
            "fault_score": F.greatest(*(surprisals[name] for name in FAULT_FEATURES)),
            "depeg_score": F.greatest(*(surprisals[name] for name in DEPEG_FEATURES)),
        }
    )
    score = F.greatest(fault_score, depeg_score)
    is_normal = (score < -math.log(ANOMALY_FRACTION)) & (
        F.col("sustained") <= WARNING_BAND
    )
    verdict = (
        F.when(is_normal, "normal")
        .when(fault_score > depeg_score, "feed_fault")
        .otherwise("depeg")
    )
    return scored.withColumns({"anomaly_score": score, "verdict": verdict})


def _build_observations(
    prices: DataFrame, responses: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Union stored readings with polled readings from all registered feeds. Only polled readings have an ``age``."""
    polled_at = F.unix_seconds("polled_at")
    age = F.try_subtract(polled_at, response.decoded(ResultWord.UPDATED_AT)).alias(
        "age"
    )
    answers = ingest.filter_valid_responses(responses).select(
        "feed_address", polled_at.alias("timestamp"), "price", age
    )
    resolved = ingest.resolve_feeds(answers, feeds, wanted=feeds)
    polled_readings = resolved.selectExpr(
        "token_symbol AS token", "timestamp", "price", "age"
    )
    return polled_readings.unionByName(
        series.valid_readings(prices), allowMissingColumns=True
    )


def _hourly_features(observations: DataFrame) -> DataFrame:
    candles = observations.groupBy("token", series.hour_start()).agg(
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        series.closing_price().alias("close"),
        F.min("age").alias("age"),
    )
    close = F.col("close")
    level = F.col("level")
    window = series.token_hour_window()
    prev_close = F.lag(close).over(window)
    next_close = F.lead(close).over(window)
    # Use the median of three consecutive closes as the price level, since it is robust to a single outlier.
    closes = F.array(
        F.coalesce(prev_close, next_close, close),
        close,
        F.coalesce(next_close, prev_close, close),
    )
    smoothed = candles.withColumns(
        {
            "level": F.sort_array(closes)[1],
            "moved_at": F.when(~close.eqNullSafe(prev_close), F.col("hour_start")),
        }
    )
    sustained = F.abs(level - PEG)
    # Stored rows have no oracle timestamp. Use time since the last price change as a proxy, unless it never changed.
    has_changed = F.count("moved_at").over(window) > 1
    time_since_change = F.when(
        has_changed, F.col("hour_start") - F.max("moved_at").over(window)
    ).otherwise(0)
    # Depegged prices are volatile, so only the excursion beyond the sustained deviation counts as a spike.
    excursion = F.greatest(F.abs(F.col("high") - level), F.abs(F.col("low") - level))
    features = smoothed.select(
        "token",
        "hour_start",
        (close - PEG).alias("deviation"),
        F.greatest(excursion - sustained, F.lit(0.0)).alias("spike"),
        F.greatest(F.coalesce("age", time_since_change), F.lit(0)).alias("staleness"),
        sustained.alias("sustained"),
    )
    features = scratch.materialize(features, "hours")
    is_off_peg = F.col("sustained") > HEALTHY_BAND
    peer_off_peg_fraction = F.try_divide(F.count_if(is_off_peg) - 1, F.count("*") - 1)
    market_stats = features.groupBy("hour_start").agg(
        peer_off_peg_fraction.alias("others")
    )
    peer_stress = (
        F.when(is_off_peg, F.zeroifnull("others")).otherwise(0.0).alias("peer_stress")
    )
    return join_null_safe(features, market_stats, ["hour_start"]).select(
        *features.columns, peer_stress
    )


def _fit_surprisal_scores(features: DataFrame) -> dict[str, Column]:
    """Return a surprisal expression per feature, fitted from log-scale histograms computed in a single pass."""
    bins = {
        name: F.expr(
            f"int(least(ceil(log2(greatest({name} / {floor}D, 1)) * {_BINS_PER_DOUBLING}), {_BINS - 1}))"
        )
        for name, floor in _FEATURES.items()
    }
    binned = features.select(
        F.posexplode(F.array(*bins.values())).alias("feature", "bin")
    )
    counts = np.zeros((len(bins), _BINS))
    for feature_index, bin_index, count in (
        binned.groupBy("feature", "bin").count().collect()
    ):
        counts[feature_index, bin_index] = count
    tail_counts = np.maximum(counts[:, ::-1].cumsum(axis=1)[:, ::-1], 1)
    tables = (
        ", ".join(f"{surprisal}D" for surprisal in np.log(row[0] / row))
        for row in tail_counts
    )
    return {
        name: F.get(F.expr(f"array({table})"), bins[name])
        for name, table in zip(bins, tables, strict=True)
    }
