"""Peg health, z-scores, and the analyses built on them."""

from pyspark.sql import DataFrame, SparkSession

from parwatch.operators import anomalies, rolling, snapshots
from parwatch.plans import models
from parwatch.sources.inputs import read_table, get_table_path
from parwatch.sources.warehouse import Warehouse

READINGS_SQL = """
SELECT token, timestamp, price FROM prices WHERE token IS NOT NULL AND timestamp IS NOT NULL AND price IS NOT NULL
"""

ACCEPTED_SNAPSHOTS_SQL = """
SELECT batch_id, timestamp, token_symbol AS token, price, deviation_from_peg AS deviation_from_1
FROM snapshots QUALIFY max(length(token_symbol)) OVER (PARTITION BY batch_id) <= 10
"""

COMBINED_PRICES_SQL = f"""
SELECT timestamp, token, price FROM prices UNION ALL SELECT timestamp, token, price FROM ({ACCEPTED_SNAPSHOTS_SQL})
"""

EVENT_DATE_SQL = "CAST(make_timestamp(timestamp * 1000000) AS DATE)"


def peg_status_sql(deviation: str = "price - 1") -> str:
    """Build SQL that classifies a peg deviation as healthy, warning or critical."""
    return f"""CASE WHEN abs({deviation}) <= 1e-3 THEN 'healthy'
                    WHEN abs({deviation}) <= 5e-3 THEN 'warning' ELSE 'critical' END"""


def zscore_status_sql(zscore: str = "zscore") -> str:
    """Build SQL that classifies a z-score as normal, unusual or outlier."""
    return f"""CASE WHEN round(abs({zscore}), 9) > 2 THEN 'outlier'
                    WHEN round(abs({zscore}), 9) > 1 THEN 'unusual' ELSE 'normal' END"""


def rolling_zscores_sql(rows: str = "FROM prices", seconds: int = 86400) -> str:
    """Build SQL that adds rolling statistics and population and sample z-scores using a plain range window."""
    return f"""
    SELECT *, price - 1 AS deviation_from_peg, count(*) OVER frame AS observations_24h,
           avg(price - 1) OVER frame AS rolling_mean_24h,
           CAST(min(price - 1) OVER frame < max(price - 1) OVER frame AS INT) AS moves,
           moves * stddev_pop(price - 1) OVER frame AS population_stddev,
           moves * stddev_samp(price - 1) OVER frame AS sample_stddev,
           (deviation_from_peg - rolling_mean_24h) / nullif(population_stddev, 0) AS population_zscore,
           if(sample_stddev > 0, (deviation_from_peg - rolling_mean_24h) / sample_stddev, 0) AS sample_zscore
    FROM ({rows})
    WINDOW frame AS (PARTITION BY token ORDER BY timestamp RANGE BETWEEN {seconds} PRECEDING AND CURRENT ROW)
    """


def population_zscores_sql(rows: str = "FROM prices") -> str:
    """Build SQL that computes the population z-score table from the given price rows."""
    return f"""
    SELECT token, timestamp, price, deviation_from_peg, rolling_mean_24h, population_stddev AS rolling_stddev_24h,
           observations_24h, population_zscore AS zscore, {zscore_status_sql()} AS zscore_status
    FROM ({rolling_zscores_sql(rows)}) WHERE observations_24h >= 2
    """


def sample_zscores_sql(rows: str = "FROM prices") -> str:
    """Build SQL that computes the sample z-score table from the given price rows."""
    return f"""
    SELECT timestamp, token, price, deviation_from_peg, rolling_mean_24h, sample_stddev AS rolling_stddev_24h,
           sample_zscore AS zscore, {zscore_status_sql()} AS zscore_status
    FROM ({rolling_zscores_sql(rows)})
    """


def _mount_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.mount_raw_table(get_table_path(data_dir, "prices"))
    return warehouse


PEG_HEALTH_SQL = f"""
SELECT timestamp, token, price, price - 1 AS deviation_from_peg, abs(price - 1) AS abs_deviation_from_peg,
       (price - 1) * 100 AS deviation_from_peg_pct, {peg_status_sql()} AS peg_status, loaded_at
FROM prices
"""


def peg_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the health view and return each reading's peg deviation and status."""
    warehouse = _mount_warehouse(spark, data_dir)
    warehouse.publish_health_view()
    return warehouse.health()


PEG_ZSCORE_SQL = population_zscores_sql()


def peg_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the health and z-score models and return the population z-scores used to flag anomalies."""
    warehouse = _mount_warehouse(spark, data_dir)
    models.build_models(warehouse, "population")
    return warehouse.scores()


PEG_ZSCORE_SAMPLE_SQL = sample_zscores_sql()


def peg_zscore_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the z-score table with sample standard deviation and no row filter, matching setup and the loader."""
    warehouse = _mount_warehouse(spark, data_dir)
    models.build_models(warehouse, "sample")
    return warehouse.scores()


ROLLING_STATISTICS_SQL = f"""
SELECT token, timestamp, price, observations_24h AS rolling_count, rolling_mean_24h AS rolling_mean,
       population_stddev AS rolling_stddev_pop, sample_stddev AS rolling_stddev_samp
FROM ({rolling_zscores_sql()})
"""


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour count, mean, and population and sample standard deviations for volatility charts."""
    return rolling.rolling_statistics(read_table(spark, data_dir, "prices"))


ZSCORE_RESTATEMENTS_SQL = f"""
WITH old AS (
    SELECT token, timestamp, price, max(zscore) AS old_zscore, max(zscore_status) AS old_status, count(*) AS stored_rows
    FROM ({PEG_ZSCORE_SAMPLE_SQL}) GROUP BY ALL
), new AS (
    SELECT token, timestamp, price, max(zscore) AS new_zscore, max(zscore_status) AS new_status
    FROM ({sample_zscores_sql(COMBINED_PRICES_SQL)}) GROUP BY ALL
)
SELECT token, timestamp, price, old_zscore, new_zscore, old_status, new_status, stored_rows
FROM old JOIN new USING (token, timestamp, price) WHERE old_status <> new_status
"""


def zscore_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical readings whose z-score status would change if the pending snapshots were loaded."""
    accepted_df, _ = snapshots.split_batches(read_table(spark, data_dir, "snapshots"))
    return anomalies.zscore_restatements(
        read_table(spark, data_dir, "prices"), snapshots.conform_prices(accepted_df)
    )


ZSCORE_VARIANT_COMPARISON_SQL = f"""
SELECT {peg_status_sql()} AS peg_status,
       if(observations_24h < 2, 'dropped', {zscore_status_sql("population_zscore")}) AS population_status,
       {zscore_status_sql("sample_zscore")} AS sample_status,
       count(*) AS row_count, count(DISTINCT token) AS token_count
FROM ({rolling_zscores_sql()}) GROUP BY ALL
"""


def zscore_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate peg status against the population and sample z-score statuses."""
    return anomalies.zscore_variant_comparison(read_table(spark, data_dir, "prices"))


PEG_SCORECARD_SQL = f"""
SELECT ['token_day', 'token', 'day', 'all'][grouping(token, event_date) + 1] AS level, token, event_date,
       count(*) AS readings, count(*) FILTER (status = 'healthy') AS healthy_rows,
       count(*) FILTER (status = 'warning') AS warning_rows, count(*) FILTER (status = 'critical') AS critical_rows,
       count(*) FILTER ({zscore_status_sql("population_zscore")} = 'outlier') AS outlier_rows,
       avg(abs(price - 1)) AS mean_abs_deviation, max(abs(price - 1)) AS max_abs_deviation
FROM (SELECT *, {EVENT_DATE_SQL} AS event_date, {peg_status_sql()} AS status FROM ({rolling_zscores_sql(READINGS_SQL)}))
GROUP BY CUBE (token, event_date) HAVING count(*) > 0
"""


def peg_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate peg stability and outlier metrics by token and day, with subtotals for each and a grand total."""
    return anomalies.peg_scorecard(read_table(spark, data_dir, "prices"))


TOP_OUTLIERS_PER_TOKEN_SQL = f"""
SELECT token,
       CAST(row_number() OVER (PARTITION BY token ORDER BY round(abs(zscore), 6) DESC, timestamp, price) AS INT)
           AS position,
       timestamp, price, zscore, observations_24h, {peg_status_sql()} AS peg_status
FROM (
    SELECT token, timestamp, price, max(zscore) AS zscore, observations_24h FROM ({PEG_ZSCORE_SQL})
    WHERE zscore_status = 'outlier' AND token IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 10
"""


def top_outliers_per_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's top ten outliers by absolute z-score for manual review."""
    return anomalies.top_outliers_per_token(read_table(spark, data_dir, "prices"))


def _horizon_zscore_sql(seconds: int, name: str) -> str:
    rolling_sql = rolling_zscores_sql(READINGS_SQL, seconds)
    return f"SELECT token, timestamp, price, max(population_zscore) AS {name} FROM ({rolling_sql}) GROUP BY ALL"


MULTI_HORIZON_ZSCORES_SQL = f"""
SELECT *, CAST(len([z FOR z IN [zscore_1h, zscore_24h, zscore_7d] IF round(abs(z), 9) > 2]) AS INT) AS outlier_horizons
FROM ({READINGS_SQL})
JOIN ({_horizon_zscore_sql(3600, "zscore_1h")}) USING (token, timestamp, price)
JOIN ({_horizon_zscore_sql(86400, "zscore_24h")}) USING (token, timestamp, price)
JOIN ({_horizon_zscore_sql(604800, "zscore_7d")}) USING (token, timestamp, price)
"""


def multi_horizon_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores over 1-hour, 24-hour and 7-day windows to detect both spikes and gradual drift."""
    return anomalies.multi_horizon_zscores(read_table(spark, data_dir, "prices"))


ROBUST_ZSCORES_SQL = f"""
SELECT *, (price - median_price) / (1.4826 * nullif(mad, 0)) AS robust_zscore,
       {zscore_status_sql("robust_zscore")} AS robust_status
FROM (
    SELECT *, median(abs(price - median_price)) OVER (PARTITION BY token, timestamp // 86400) AS mad
    FROM (SELECT *, median(price) OVER (PARTITION BY token, timestamp // 86400) AS median_price FROM ({READINGS_SQL}))
)
"""


def robust_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores from each token's daily median and MAD, so one extreme value cannot mask other anomalies."""
    return anomalies.robust_zscores(read_table(spark, data_dir, "prices"))
