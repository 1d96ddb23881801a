"""Predict whether a token will turn critical within six hours, using logistic regression on its price history."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.config import HEALTHY_BAND, HOUR, TEST_SPLIT_TIMESTAMP, WARNING_BAND
from parwatch.functions.bands import deviation
from parwatch.operators import series
from parwatch.sources import scratch

log = logging.getLogger(__name__)

WARNING_HOURS = 6

_BY_HOUR = "PARTITION BY token ORDER BY hour_start"
_LAST_DAY = f"{_BY_HOUR} RANGE {23 * HOUR} PRECEDING"
_NEXT_HOURS = (
    f"{_BY_HOUR} RANGE BETWEEN {HOUR} FOLLOWING AND {WARNING_HOURS * HOUR} FOLLOWING"
)

# Strain is an hour's maximum absolute deviation over the critical threshold. Values below this offset are negligible.
_STRAIN_LOG_OFFSET = 0.002
_RISK_PLACES = 5

# Features cover the current hour, the trailing 24 hours and the token's history to date. Reading counts are
# included because a token that is polled more often is more likely to have a critical reading.
_FEATURES = {
    "strain": "strain",
    "log_strain": f"ln(strain + {_STRAIN_LOG_OFFSET}D)",
    "swing": f"swing / {WARNING_BAND}D",
    "log_readings": "ln(readings)",
    "day_strain": f"avg(strain) OVER ({_LAST_DAY})",
    "day_off_peg": f"avg(int(farthest > {HEALTHY_BAND}D)) OVER ({_LAST_DAY})",
    "day_critical": f"sqrt(avg(int(critical)) OVER ({_LAST_DAY}))",
    "past_strain": f"ln(avg(strain) OVER ({_BY_HOUR}) + {_STRAIN_LOG_OFFSET}D)",
    "past_critical": f"sqrt(avg(int(critical)) OVER ({_BY_HOUR}))",
    "past_readings": f"ln(avg(readings) OVER ({_BY_HOUR}))",
}


@dataclass(frozen=True)
class EarlyWarning:
    """Test-set risk predictions, their ROC AUC, and the fraction of test examples that went critical."""

    rows: DataFrame
    area_under_roc: float | None
    critical_share: float | None


def depeg_early_warning(
    prices: DataFrame, test_from: int = TEST_SPLIT_TIMESTAMP
) -> EarlyWarning:
    """Train on examples whose label was known by ``test_from`` (epoch seconds) and score all examples from then on."""
    label = F.col("went_critical").cast("double").alias("label")
    examples = scratch.materialize(
        _build_labelled_examples(prices).select("*", label), "examples"
    )
    is_train = F.col("hour_start") + (WARNING_HOURS + 1) * HOUR <= test_from
    is_test = F.col("hour_start") >= test_from
    base_rate, test_positive_rate = examples.agg(
        F.avg(F.when(is_train, label)), F.avg(F.when(is_test, label))
    ).first()

    risk = (
        _fit_risk(examples.filter(is_train))
        if _has_both_labels(base_rate)
        else F.lit(base_rate or 0.0)
    )
    predictions = examples.filter(is_test).withColumn("risk", risk)
    auc = _area_under_roc(predictions) if _has_both_labels(test_positive_rate) else None
    log.info(
        "Held-out area under the ROC curve: %s; share of examples that went critical: %s",
        auc,
        test_positive_rate,
    )
    return EarlyWarning(
        predictions.select("token", "hour_start", "went_critical", "risk"),
        auc,
        test_positive_rate,
    )


def _fit_risk(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression over the features."""
    vectors = train_df.select(
        array_to_vector(F.array(*_FEATURES)).alias("features"), "label"
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=50).fit(vectors)
    terms = (
        f"{weight}D * {name}"
        for name, weight in zip(_FEATURES, model.coefficients.tolist(), strict=True)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")


def _area_under_roc(predictions: DataFrame) -> float:
    """Compute ROC AUC, binning the risk scores first so that only the per-bin counts need sorting."""
    bin_counts = predictions.groupBy(
        F.rint(F.col("risk") * 10**_RISK_PLACES).alias("level"), "label"
    ).count()
    return BinaryClassificationEvaluator(
        rawPredictionCol="level", weightCol="count"
    ).evaluate(bin_counts)


def _build_labelled_examples(prices: DataFrame) -> DataFrame:
    """Build one example per token and non-critical hour with a known label. Features use no future data."""
    max_abs_deviation = F.max(F.abs(deviation()))
    hourly_stats = (
        series.valid_readings(prices)
        .groupBy("token", series.hour_start())
        .agg(
            F.count("*").alias("readings"),
            max_abs_deviation.alias("farthest"),
            (max_abs_deviation > WARNING_BAND).alias("critical"),
            F.least(max_abs_deviation / WARNING_BAND, F.lit(1.0)).alias("strain"),
            (F.max("price") - F.min("price")).alias("swing"),
        )
    )
    examples = hourly_stats.selectExpr(
        "token",
        "hour_start",
        "critical",
        f"bool_or(critical) OVER ({_NEXT_HOURS}) AS went_critical",
        *(f"{feature} AS {name}" for name, feature in _FEATURES.items()),
    )
    return examples.filter("NOT critical AND went_critical IS NOT NULL").drop(
        "critical"
    )


def _has_both_labels(positive_rate: float | None) -> bool:
    return positive_rate is not None and 0 < positive_rate < 1
