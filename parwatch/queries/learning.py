"""Queries that fit statistical and machine learning models to the price history."""

from pyspark.sql import DataFrame, SparkSession

from parwatch.config import TEST_SPLIT_TIMESTAMP
from parwatch.learning import (
    anomaly_scores,
    baseline,
    dynamics,
    early_warning,
    factor,
    forecast,
    peers,
    regimes,
    risk_tiers,
)
from parwatch.queries.history import HOURLY_CLOSES_SQL
from parwatch.queries.scores import peg_status_sql
from parwatch.sources.inputs import read_table, read_tables
from parwatch.sources.warehouse import Warehouse

_HOURLY_PAIRS_SQL = f"""
WITH closes AS ({HOURLY_CLOSES_SQL})
SELECT own.token, own.deviation AS x, later.deviation AS y
FROM closes AS own JOIN closes AS later ON later.token = own.token AND later.hour_start = own.hour_start + 3600
"""

MEAN_REVERSION_FIT_SQL = f"""
SELECT token, count(*) AS pair_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN slope BETWEEN 0.001 AND 0.999 THEN ln(0.5) / ln(slope) END AS half_life_hours
FROM ({_HOURLY_PAIRS_SQL}) GROUP BY token HAVING count(*) >= 24 AND min(x) < max(x)
"""


def mean_reversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each token's hourly deviation to estimate its mean reversion rate and half-life."""
    return dynamics.mean_reversion_fit(read_table(spark, data_dir, "prices"))


STATUS_TRANSITION_MODEL_SQL = f"""
WITH RECURSIVE counts AS (
    SELECT token, {peg_status_sql("x")} AS from_status, {peg_status_sql("y")} AS to_status, count(*) AS seen
    FROM ({_HOURLY_PAIRS_SQL}) GROUP BY ALL
), cells AS (
    SELECT *, unnest(['healthy', 'warning', 'critical']) AS to_status
    FROM (SELECT DISTINCT token, unnest(['healthy', 'warning', 'critical']) AS from_status FROM counts)
), hourly AS (
    SELECT token, from_status, to_status, coalesce(seen, 0) AS transitions,
           coalesce(transitions / sum(seen) OVER (PARTITION BY token, from_status),
                    CAST(from_status = to_status AS DOUBLE)) AS probability_1h
    FROM cells LEFT JOIN counts USING (token, from_status, to_status)
), powers AS (
    SELECT 1 AS hours, token, from_status, to_status, probability_1h AS probability FROM hourly
    UNION ALL
    SELECT hours + 1, powers.token, powers.from_status, hourly.to_status, sum(probability * probability_1h)
    FROM powers JOIN hourly ON hourly.token = powers.token AND hourly.from_status = powers.to_status
    WHERE hours < 24 GROUP BY ALL
)
SELECT hourly.*, probability AS probability_24h
FROM hourly JOIN powers USING (token, from_status, to_status) WHERE hours = 24
"""


def status_transition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Markov chain of peg statuses per token and return its 1-hour and 24-hour transition probabilities."""
    return dynamics.status_transition_model(read_table(spark, data_dir, "prices"))


SIGMA_CLIPPED_BASELINE_SQL = """
WITH RECURSIVE remaining AS (
    SELECT 0 AS pass, token, price - 1 AS value FROM prices WHERE token IS NOT NULL AND price IS NOT NULL
    UNION ALL
    SELECT pass + 1, token, value FROM remaining WHERE pass < 10
    WINDOW own AS (PARTITION BY token)
    QUALIFY min(value) OVER own = max(value) OVER own
         OR round(abs(value - avg(value) OVER own) / stddev_pop(value) OVER own, 9) <= 2
), fits AS (
    SELECT token, pass, count(*) AS kept, avg(value) AS mean,
           if(min(value) = max(value), 0, stddev_pop(value)) AS stddev
    FROM remaining GROUP BY ALL
)
SELECT token, CAST(count(DISTINCT kept) - 1 AS INT) AS passes, min(kept) AS kept_rows,
       max(kept) - min(kept) AS removed_rows,
       arg_max(mean, pass) AS baseline_mean, arg_max(stddev, pass) AS baseline_stddev
FROM fits GROUP BY token
"""


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each token's baseline deviation, removing outliers by iterative sigma clipping."""
    return baseline.sigma_clipped_baseline(read_table(spark, data_dir, "prices"))


def deviation_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each token's deviation at change points: lasting shifts that a rolling z-score absorbs within a day."""
    return dynamics.deviation_change_points(read_table(spark, data_dir, "prices"))


def deviation_forecast(
    spark: SparkSession, data_dir: str, test_from: int = TEST_SPLIT_TIMESTAMP
) -> DataFrame:
    """Train a model to forecast each token's deviation one hour ahead and return its test set predictions."""
    return forecast.deviation_forecast(
        read_table(spark, data_dir, "prices"), test_from
    ).rows


def depeg_early_warning(
    spark: SparkSession, data_dir: str, test_from: int = TEST_SPLIT_TIMESTAMP
) -> DataFrame:
    """Train a model of the risk that a token turns critical within six hours and return its test set predictions."""
    return early_warning.depeg_early_warning(
        read_table(spark, data_dir, "prices"), test_from
    ).rows


def token_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tokens into four risk tiers by how often their status is warning or critical."""
    return risk_tiers.token_risk_clusters(read_table(spark, data_dir, "prices"))


def approx_token_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each token's three approximate nearest neighbors by similarity of their deviation series."""
    return peers.token_peers(read_table(spark, data_dir, "prices"))


def token_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tokens that are correlated, directly or transitively, and therefore share risk."""
    return peers.token_peer_groups(read_table(spark, data_dir, "prices"))


def common_peg_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the dominant common factor, store its hourly series and return each token's factor loading."""
    factor_model = factor.fit_common_factor(read_table(spark, data_dir, "prices"))
    Warehouse.temporary(spark).record("common_factor", factor_model.series)
    return factor_model.loadings


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each token and hour as calm, stressed or broken using a hidden Markov model."""
    return regimes.volatility_regimes(read_table(spark, data_dir, "prices"))


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score per token and hour, and flag likely feed faults and depegs."""
    return anomaly_scores.learned_anomaly_scores(
        *read_tables(spark, data_dir, "prices", "rounds", "feeds")
    )
