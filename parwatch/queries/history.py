"""Exact and approximate time-series analyses of the price history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parwatch.config import ALARM_HORIZON, BENCHMARK_TOKEN, HOUR, MAX_UPDATE_GAP
from parwatch.operators import depegs, estimates, market, smoothing, thinning, timeline
from parwatch.queries.scores import PEG_ZSCORE_SQL, READINGS_SQL, peg_status_sql
from parwatch.sources.inputs import read_table

TICKS_SQL = (
    f"SELECT token, timestamp, max(price) AS price FROM ({READINGS_SQL}) GROUP BY ALL"
)

HOURLY_CLOSES_SQL = f"""
SELECT token, timestamp // 3600 * 3600 AS hour_start, last(price ORDER BY timestamp, price) - 1 AS deviation
FROM ({READINGS_SQL}) GROUP BY ALL
"""

POLLING_GAPS_SQL = f"""
SELECT token, timestamp AS gap_start, lead(timestamp) OVER (PARTITION BY token ORDER BY timestamp) AS gap_end,
       coalesce(gap_end, max(timestamp) OVER ()) - timestamp AS gap_seconds, gap_seconds > 86400 AS over_24h
FROM ({TICKS_SQL}) QUALIFY gap_seconds > 7200
"""


def polling_gaps(
    spark: SparkSession, data_dir: str, max_silence: int = MAX_UPDATE_GAP
) -> DataFrame:
    """Find gaps longer than ``max_silence`` seconds in each token's readings, including ongoing gaps."""
    return timeline.polling_gaps(read_table(spark, data_dir, "prices"), max_silence)


DEPEG_EPISODES_SQL = f"""
WITH runs AS (
    SELECT *, abs(price - 1) AS distance, lead(timestamp) OVER own AS next_timestamp,
           count(*) FILTER (abs(price - 1) <= 1e-3) OVER own AS run
    FROM ({TICKS_SQL}) WINDOW own AS (PARTITION BY token ORDER BY timestamp)
)
SELECT token, min(timestamp) AS started_at, max(timestamp) AS last_seen_at,
       last(next_timestamp ORDER BY timestamp) AS recovered_at, count(*) AS tick_count,
       first(price ORDER BY distance DESC, timestamp) AS worst_price,
       first(timestamp ORDER BY distance DESC, timestamp) AS worst_at, {peg_status_sql("max(distance)")} AS worst_status
FROM runs WHERE distance > 1e-3 GROUP BY token, run
"""


def depeg_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's depeg episodes with their start time, recovery time and severity."""
    return timeline.depeg_episodes(read_table(spark, data_dir, "prices"))


DEPEG_RECOVERY_CURVE_SQL = f"""
WITH steps AS (
    SELECT token, duration_seconds, count(recovered_at) AS recovered, count(*) - count(recovered_at) AS censored,
           CAST(sum(count(*)) OVER (PARTITION BY token ORDER BY duration_seconds DESC) AS BIGINT) AS at_risk
    FROM (SELECT unnest([token, NULL]) AS token, recovered_at,
                 coalesce(recovered_at, last_seen_at) - started_at AS duration_seconds
          FROM ({DEPEG_EPISODES_SQL}))
    GROUP BY token, duration_seconds
)
SELECT token, duration_seconds, at_risk, recovered, censored,
       product(1 - recovered / at_risk) OVER (PARTITION BY token ORDER BY duration_seconds) AS still_off_peg
FROM steps
"""


def depeg_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier curves of depeg duration, per token and market-wide, with ongoing episodes censored."""
    return depegs.recovery_curve(read_table(spark, data_dir, "prices"))


ZSCORE_ALARM_BACKTEST_SQL = f"""
WITH ticks AS (
    SELECT *, abs(price - 1) > 5e-3 AS is_critical,
           is_critical AND NOT lag(abs(price - 1) > 5e-3) OVER (PARTITION BY token ORDER BY timestamp) AS is_onset
    FROM ({TICKS_SQL})
    LEFT JOIN (SELECT token, timestamp, price, max(zscore) AS zscore FROM ({PEG_ZSCORE_SQL}) GROUP BY ALL)
    USING (token, timestamp, price)
), trials AS (
    SELECT *, NOT is_critical AND round(abs(zscore), 9) > threshold AS is_alarm
    FROM (SELECT *, CAST(unnest([1, 2]) AS DOUBLE) AS threshold FROM ticks)
), judged AS (
    SELECT *, bool_or(is_onset) OVER (own RANGE BETWEEN 1 FOLLOWING AND 21600 FOLLOWING) AS precedes_onset,
           min(if(is_alarm, timestamp, NULL)) OVER (own RANGE BETWEEN 21600 PRECEDING AND 1 PRECEDING) AS earliest
    FROM trials WINDOW own AS (PARTITION BY token, threshold ORDER BY timestamp)
)
SELECT token, threshold, count(*) FILTER (is_alarm) AS alarms,
       count(*) FILTER (is_alarm AND precedes_onset) AS true_alarms, count(*) FILTER (is_onset) AS onsets,
       count(earliest) FILTER (is_onset) AS announced_onsets,
       avg(timestamp - earliest) FILTER (is_onset) AS mean_lead_seconds
FROM judged GROUP BY ALL
"""


def zscore_alarm_backtest(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = depegs.THRESHOLDS,
    horizon: int = ALARM_HORIZON,
) -> DataFrame:
    """Backtest each z-score threshold, reporting true alarms, critical depegs predicted and mean lead time."""
    return depegs.alarm_backtest(
        read_table(spark, data_dir, "prices"), thresholds, horizon
    )


TIME_IN_STATUS_DAILY_SQL = f"""
WITH held AS (
    SELECT *, {peg_status_sql()} AS status,
           least(lead(timestamp, 1, timestamp) OVER (PARTITION BY token ORDER BY timestamp), timestamp + 86400) AS until
    FROM ({TICKS_SQL})
), parts AS (
    SELECT *, least(until, (day + 1) * 86400) - greatest(timestamp, day * 86400) AS seconds
    FROM (SELECT *, timestamp // 86400 + unnest([0, 1]) AS day FROM held)
)
SELECT token, DATE '1970-01-01' + CAST(day AS INT) AS event_date,
       CAST(sum(if(status = 'healthy', seconds, 0)) AS BIGINT) AS healthy_seconds,
       CAST(sum(if(status = 'warning', seconds, 0)) AS BIGINT) AS warning_seconds,
       CAST(sum(if(status = 'critical', seconds, 0)) AS BIGINT) AS critical_seconds,
       sum(price * seconds) / sum(seconds) AS time_weighted_price
FROM parts WHERE seconds > 0 GROUP BY token, day
"""


def time_in_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time in each status and the time-weighted price per token and day, unbiased by polling bursts."""
    return timeline.time_in_status_daily(read_table(spark, data_dir, "prices"))


HOURLY_CANDLES_SQL = f"""
SELECT token, timestamp // 3600 * 3600 AS hour_start, first(price ORDER BY timestamp, price) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY timestamp, price) AS close_price,
       avg(price) AS mean_price, count(*) AS readings, {peg_status_sql("max(abs(price - 1))")} AS worst_status
FROM ({READINGS_SQL}) GROUP BY 1, 2
"""


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices into hourly OHLC candles per token for long-range charts."""
    return timeline.hourly_candles(read_table(spark, data_dir, "prices"))


ALIGNED_PRICE_GRID_SQL = f"""
WITH ticks AS ({TICKS_SQL}), grid AS (
    SELECT token, unnest(range((min(timestamp) + 3599) // 3600 * 3600, (SELECT max(timestamp) + 1 FROM ticks), 3600))
               AS grid_timestamp
    FROM ticks GROUP BY token
)
SELECT grid.token, grid_timestamp, if(grid_timestamp - timestamp <= 86400, price, NULL) AS price,
       grid_timestamp - timestamp AS age_seconds
FROM grid ASOF JOIN ticks ON grid.token = ticks.token AND grid_timestamp >= timestamp
"""


def aligned_price_grid(
    spark: SparkSession, data_dir: str, step: int = HOUR
) -> DataFrame:
    """Resample all tokens to a common grid (hourly by default), forward-filling prices for up to 24 hours."""
    return timeline.aligned_price_grid(read_table(spark, data_dir, "prices"), step)


SPREAD_TO_BENCHMARK_SQL = f"""
WITH ticks AS ({TICKS_SQL})
SELECT own.*, if(own.timestamp - benchmark.timestamp <= 86400, benchmark.timestamp, NULL) AS benchmark_timestamp,
       if(benchmark_timestamp IS NULL, NULL, benchmark.price) AS benchmark_price, own.price - benchmark_price AS spread
FROM (FROM ticks WHERE token <> 'USDC') AS own
ASOF LEFT JOIN (FROM ticks WHERE token = 'USDC') AS benchmark ON own.timestamp >= benchmark.timestamp
"""


def spread_to_benchmark(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_TOKEN
) -> DataFrame:
    """Compute each token's price spread to the benchmark, using an as-of join because poll times are not aligned."""
    return market.spread_to_benchmark(read_table(spark, data_dir, "prices"), benchmark)


MARKET_STRESS_HOURS_SQL = f"""
SELECT hour_start, count(*) AS token_count, count(*) FILTER (abs(deviation) > 1e-3) AS off_peg_tokens,
       count(*) FILTER (abs(deviation) > 5e-3) AS critical_tokens, off_peg_tokens / token_count AS off_peg_share,
       median(deviation) AS median_deviation, first(token ORDER BY abs(deviation) DESC, token) AS worst_token
FROM ({HOURLY_CLOSES_SQL}) GROUP BY hour_start
"""


def market_stress_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of off-peg tokens, to distinguish market-wide stress from an isolated depeg."""
    return market.market_stress_hours(read_table(spark, data_dir, "prices"))


BENCHMARK_LEAD_LAG_SQL = f"""
WITH closes AS ({HOURLY_CLOSES_SQL}), pairs AS (
    SELECT own.token, lag_hours, benchmark.deviation AS x, if(x IS NULL, NULL, own.deviation) AS y
    FROM (SELECT *, unnest([-3, -2, -1, 0, 1, 2, 3]) AS lag_hours FROM closes WHERE token <> 'USDC') AS own
    LEFT JOIN (FROM closes WHERE token = 'USDC') AS benchmark
           ON benchmark.hour_start = own.hour_start - 3600 * lag_hours
)
SELECT token, lag_hours, count(x) AS pair_count,
       if(pair_count >= 24 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs GROUP BY token, lag_hours
"""


def benchmark_lead_lag(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_TOKEN
) -> DataFrame:
    """Compute each token's lead-lag correlation with the benchmark as a measure of contagion."""
    return market.benchmark_lead_lag(read_table(spark, data_dir, "prices"), benchmark)


EWMA_DEVIATION_SQL = f"""
WITH ticks AS ({TICKS_SQL}), weighted AS NOT MATERIALIZED (
    SELECT own.token, own.timestamp, own.price - 1 AS deviation_from_peg, earlier.price - 1 AS value,
           pow(0.5, (own.timestamp - earlier.timestamp) / 86400) AS weight
    FROM ticks AS own JOIN ticks AS earlier ON earlier.token = own.token AND earlier.timestamp <= own.timestamp
), means AS (
    SELECT token, timestamp, sum(weight * value) / sum(weight) AS ewma_mean FROM weighted GROUP BY ALL
)
SELECT token, timestamp, deviation_from_peg, ewma_mean,
       sqrt(sum(weight * pow(value - ewma_mean, 2)) / sum(weight)) AS ewma_stddev
FROM weighted JOIN means USING (token, timestamp) GROUP BY ALL
"""


def ewma_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EWMA of each token's deviation, avoiding the jumps caused by a hard 24-hour window cutoff."""
    return smoothing.ewma_deviation(read_table(spark, data_dir, "prices"))


def downsample_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each token's price series for charts, with an error tolerance of 0.0005 to preserve spikes."""
    return thinning.downsample_prices(read_table(spark, data_dir, "prices"))


def approx_deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each token's median and tail quantiles of absolute deviation, to assess the fixed peg thresholds."""
    return estimates.deviation_quantiles(read_table(spark, data_dir, "prices"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct token and quote counts per day and trailing week."""
    return estimates.distinct_counts(read_table(spark, data_dir, "prices"))


def approx_rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each token's rolling 24-hour median price and quantile range at hourly intervals."""
    return estimates.rolling_price_quantiles(read_table(spark, data_dir, "prices"))
