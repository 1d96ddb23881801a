"""Queries for the report pages and for full-history versions of their charts and tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parwatch.config import (
    BENCHMARK_TOKEN,
    FEATURED_TOKENS,
    HEALTH_QUERY_LIMIT,
    ZSCORE_QUERY_LIMIT,
)
from parwatch.operators import reports
from parwatch.operators.health import peg_health
from parwatch.operators.skew import Transform, scoped_shuffle_partitions
from parwatch.operators.zscores import population_zscores
from parwatch.plans import exports, pages
from parwatch.queries.scores import (
    PEG_HEALTH_SQL,
    PEG_ZSCORE_SQL,
    READINGS_SQL,
    rolling_zscores_sql,
    peg_zscore,
)
from parwatch.sources import ordered, scratch
from parwatch.sources.inputs import read_table

_DATETIME_SQL = "make_timestamp(timestamp * 1000000)"
_NEWEST_FIRST_SQL = "timestamp DESC, token DESC, price DESC"
_OLDEST_FIRST_SQL = "timestamp NULLS FIRST, token NULLS FIRST, price NULLS FIRST"
_VISIBLE_TOKEN_FILTER_SQL = "token IS DISTINCT FROM 'DAI'"


def _health_slice_sql(predicate: str = "true") -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY {_OLDEST_FIRST_SQL}) AS INT) AS position, timestamp, token, price,
           deviation_from_peg, deviation_from_peg_pct, peg_status, {_DATETIME_SQL} AS datetime
    FROM (FROM ({PEG_HEALTH_SQL}) WHERE {predicate} ORDER BY {_NEWEST_FIRST_SQL} LIMIT 1000) WHERE {_VISIBLE_TOKEN_FILTER_SQL}
    """


def _zscore_slice_sql(predicate: str = "true") -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY {_NEWEST_FIRST_SQL}) AS INT) AS position, timestamp, token, price,
           deviation_from_peg, rolling_mean_24h, rolling_stddev_24h, zscore, zscore_status, {_DATETIME_SQL} AS datetime
    FROM (FROM ({PEG_ZSCORE_SQL}) WHERE {predicate} ORDER BY {_NEWEST_FIRST_SQL} LIMIT 5000) WHERE {_VISIBLE_TOKEN_FILTER_SQL}
    """


def _read_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return peg_health(read_table(spark, data_dir, "prices"))


def _read_visible_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hide_tokens(_read_health(spark, data_dir))


def _build_zscore_report(
    spark: SparkSession, data_dir: str, report: Transform
) -> DataFrame:
    """Materialize an aggregate report over the visible tokens' full z-score history, keeping task size bounded."""
    health = _read_visible_health(spark, data_dir)
    with scoped_shuffle_partitions(health):
        return scratch.materialize(report(population_zscores(health)), "report")


def _publish(page: pages.Page) -> pages.Page:
    return pages.publish_page(
        page, scratch.create_scratch_dir(pages.get_page_session(page), "datasets")
    )


DEVIATION_PAGE_ALL_SQL = f"""
WITH slice AS MATERIALIZED ({_health_slice_sql()}), market AS (
    SELECT timestamp, avg(price) AS mean_price
    FROM (SELECT timestamp, token, avg(price) AS price FROM slice WHERE token IS NOT NULL GROUP BY ALL) GROUP BY ALL
)
SELECT slice.*, token IS NOT NULL AND position = max(position) OVER (PARTITION BY token) AS is_latest, mean_price
FROM slice LEFT JOIN market USING (timestamp)
"""


def deviation_page_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the deviation page for all tokens, and return its slice of the newest 1,000 health rows."""
    return _publish(pages.deviation_page(_read_health(spark, data_dir)))["rows"]


DEVIATION_PAGE_TOKEN_SQL = f"""
SELECT *, position = max(position) OVER () AS is_current FROM ({_health_slice_sql("token = 'USDC'")})
"""


def deviation_page_token(
    spark: SparkSession, data_dir: str, token: str = BENCHMARK_TOKEN
) -> DataFrame:
    """Publish the deviation page for one token, and return its slice with the latest row flagged."""
    return _publish(pages.deviation_page(_read_health(spark, data_dir), token))["rows"]


ZSCORE_PAGE_ALL_SQL = f"""
SELECT *, if(token IS NULL OR timestamp IS NULL, NULL, avg(zscore) OVER (PARTITION BY token, timestamp)) AS cell_zscore,
       count(*) OVER (PARTITION BY zscore_status) AS status_rows
FROM ({_zscore_slice_sql()})
"""


def zscore_page_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the z-score page for all tokens, and return its slice of the newest 5,000 scored rows."""
    return _publish(
        pages.zscore_page(population_zscores(_read_health(spark, data_dir)))
    )["rows"]


ZSCORE_PAGE_TOKEN_SQL = f"""
SELECT *, CASE position WHEN 1 THEN 'newest' WHEN max(position) OVER () THEN 'oldest' END AS headline
FROM ({_zscore_slice_sql("token = 'USDC'")})
"""


def zscore_page_token(
    spark: SparkSession, data_dir: str, token: str = BENCHMARK_TOKEN
) -> DataFrame:
    """Publish the z-score page for one token, and return its slice with the newest and oldest rows flagged."""
    scores = population_zscores(
        reports.select_token(_read_health(spark, data_dir), token)
    )
    return _publish(pages.zscore_page(scores, token))["rows"]


TOKEN_CARDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY token) AS INT) AS position, token, price, token || ' Price' AS label,
       '$' || printf('%.6f', price) AS price_text, 'Deviation: ' || printf('%.4f', (price - 1) * 100) || '%' AS caption
FROM (SELECT token, arg_max_null(price, position) AS price FROM ({_health_slice_sql()})
      WHERE token IS NOT NULL GROUP BY ALL)
ORDER BY token LIMIT 4
"""


def token_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four summary cards for the deviation page."""
    return reports.token_cards(
        reports.recent_slice(_read_health(spark, data_dir), HEALTH_QUERY_LIMIT)
    )


def _price_updates_sql(pick: str, order: str) -> str:
    return f"""(
    SELECT '{pick}' AS pick, CAST(row_number() OVER (ORDER BY {order}) AS INT) AS position,
           strftime(datetime, '%Y-%m-%d %H:%M:%S') AS time_text, token, price, deviation_from_peg_pct AS deviation_pct,
           peg_status AS status
    FROM ({_health_slice_sql()}) ORDER BY 2 LIMIT 50
    )"""


PRICE_UPDATES_TABLE_SQL = f"""
{_price_updates_sql("newest", _NEWEST_FIRST_SQL)} UNION ALL {_price_updates_sql("oldest", _OLDEST_FIRST_SQL)}
"""


def price_updates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tables of the 50 newest and 50 oldest price updates in the page's slice, and return their union."""
    rows = scratch.materialize(
        reports.recent_slice(_read_health(spark, data_dir), HEALTH_QUERY_LIMIT), "page"
    )
    tables = {pick: reports.price_updates(rows, pick) for pick in ("newest", "oldest")}
    _publish(
        {
            pick: reports.with_headings(table, reports.PRICE_TABLE_HEADINGS)
            for pick, table in tables.items()
        }
    )
    return DataFrame.union(
        *(
            table.select(F.lit(pick).alias("pick"), "*")
            for pick, table in tables.items()
        )
    )


ZSCORE_UPDATES_TABLE_SQL = f"""
SELECT position, strftime(datetime, '%Y-%m-%d %H:%M:%S') AS time_text, token, zscore, zscore_status AS status,
       deviation_from_peg AS deviation
FROM ({_zscore_slice_sql()}) WHERE position <= 100
"""


def zscore_updates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the table of the 100 most recent z-scores, and return its rows."""
    rows = reports.recent_slice(
        population_zscores(_read_health(spark, data_dir)), ZSCORE_QUERY_LIMIT
    )
    table = scratch.materialize(reports.zscore_updates(rows), "updates")
    _publish({"updates": reports.with_headings(table, reports.ZSCORE_TABLE_HEADINGS)})
    return table


def _latest_sql(rows: str, status: str) -> str:
    return f"""
    SELECT *, upper({status}[1]) || {status}[2:] AS status_label, 'status-' || {status} AS status_class
    FROM ({rows}) WHERE token <> 'DAI' QUALIFY row_number() OVER (PARTITION BY token ORDER BY {_NEWEST_FIRST_SQL}) = 1
    """


LATEST_HEALTH_PER_TOKEN_SQL = f"""
SELECT token, timestamp, price, peg_status, status_label, status_class, '$' || printf('%.6f', price) AS price_text,
       printf('%.6f', price - 1) AS deviation_text, printf('%.4f', (price - 1) * 100) || '%' AS percent_text
FROM ({_latest_sql(PEG_HEALTH_SQL, "peg_status")})
"""


def latest_health_per_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's latest price and status, using the full history to include rarely updated tokens."""
    return reports.current_health(
        reports.filter_to_latest_timestamp(_read_visible_health(spark, data_dir))
    )


LATEST_ZSCORE_PER_TOKEN_SQL = f"""
SELECT token, timestamp, zscore, rolling_mean_24h, rolling_stddev_24h, zscore_status, status_label, status_class
FROM ({_latest_sql(PEG_ZSCORE_SQL, "zscore_status")})
"""


def latest_zscore_per_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's latest z-score, 24-hour statistics and anomaly status from the full history."""
    return _build_zscore_report(spark, data_dir, reports.current_zscores)


ORDERED_HEALTH_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY token, timestamp DESC, price DESC, loaded_at DESC) AS position,
       token, timestamp, price, deviation_from_peg, peg_status, loaded_at
FROM ({PEG_HEALTH_SQL})
"""


def ordered_health_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the health relation sorted by token, newest first, and return it with each row's position in the files."""
    return exports.export_health(
        _read_health(spark, data_dir), scratch.create_scratch_dir(spark, "export")
    )


ORDERED_ZSCORE_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY token, timestamp DESC, price DESC) AS position, * FROM ({PEG_ZSCORE_SQL})
"""


def ordered_zscore_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the population z-score table and export it sorted by token, newest first, with each row's position."""
    return exports.export_zscores(
        peg_zscore(spark, data_dir), scratch.create_scratch_dir(spark, "export")
    )


TOKEN_FIRST_SEEN_SQL = """
SELECT token, row_number() OVER (ORDER BY min(timestamp), token) AS position, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp, count(*) AS row_count
FROM prices WHERE token <> 'DAI' AND timestamp IS NOT NULL GROUP BY token
"""


def token_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank visible tokens by first appearance, the order used in chart legends."""
    time_ranges = ordered.add_row_numbers(
        reports.token_time_ranges(_read_visible_health(spark, data_dir)),
        ["first_timestamp", "token"],
    )
    return time_ranges.select(
        "token", "position", "first_timestamp", "last_timestamp", "row_count"
    )


TOKEN_SERIES_SQL = f"""
UNPIVOT (
    SELECT token, {_DATETIME_SQL} AS datetime, price, deviation_from_peg, population_zscore AS zscore
    FROM ({rolling_zscores_sql()}) WHERE token <> 'DAI' AND timestamp IS NOT NULL
) ON price, deviation_from_peg, zscore INTO NAME metric VALUE value
"""


def token_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's full price, deviation and z-score history in long format for charts."""
    scores = population_zscores(
        _read_visible_health(spark, data_dir), min_observations=1
    )
    return reports.token_series(scores, ["price", "deviation_from_peg", "zscore"])


PRICE_MATRIX_SQL = f"""
SELECT {_DATETIME_SQL} AS datetime,
       avg(price) FILTER (token = 'USDC') AS usdc_price, avg(price) FILTER (token = 'USDT') AS usdt_price,
       avg(price - 1) FILTER (token = 'USDC') AS usdc_deviation,
       avg(price - 1) FILTER (token = 'USDT') AS usdt_deviation,
       avg(population_zscore) FILTER (token = 'USDC') AS usdc_zscore,
       avg(population_zscore) FILTER (token = 'USDT') AS usdt_zscore
FROM ({rolling_zscores_sql()}) WHERE token IN ('USDC', 'USDT') AND timestamp IS NOT NULL GROUP BY timestamp
"""


def price_matrix(
    spark: SparkSession, data_dir: str, tokens: Sequence[str] = FEATURED_TOKENS
) -> DataFrame:
    """Pivot the full history to one row per timestamp, with price, deviation and z-score columns for ``tokens``."""
    scores = population_zscores(
        _read_health(spark, data_dir).filter(F.col("token").isin(*tokens)),
        min_observations=1,
    )
    metrics = {"price": "price", "deviation": "deviation_from_peg", "zscore": "zscore"}
    return reports.pivot_metrics(scores, metrics, tokens)


CROSS_TOKEN_MEAN_SQL = f"""
SELECT {_DATETIME_SQL} AS datetime, avg(price) AS mean_price, avg(price - 1) AS mean_deviation, count(*) AS token_count
FROM (SELECT timestamp, token, avg(price) AS price FROM ({READINGS_SQL}) WHERE token <> 'DAI' GROUP BY ALL)
GROUP BY timestamp
"""


def cross_token_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market-wide mean price and deviation per timestamp, weighting each observed token equally."""
    return reports.cross_token_mean(_read_visible_health(spark, data_dir))


ZSCORE_HEATMAP_SQL = f"""
SELECT token, {_DATETIME_SQL} AS datetime, avg(zscore) AS mean_zscore, count(*) AS scored_rows
FROM ({PEG_ZSCORE_SQL}) WHERE token <> 'DAI' AND timestamp IS NOT NULL AND zscore IS NOT NULL GROUP BY token, timestamp
"""


def zscore_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heatmap's mean z-score per token and timestamp over the full history."""
    return _build_zscore_report(spark, data_dir, reports.zscore_heatmap)


ZSCORE_HISTOGRAM_SQL = f"""
WITH binned AS MATERIALIZED (
    SELECT min(zscore) OVER () AS lo, max(zscore) OVER () AS hi, if(hi - lo < 1e-9, 1, 30) AS bins,
           (hi - lo) / bins AS width, if(bins = 1, 1, least(floor(round((zscore - lo) / width, 6)) + 1, 30)) AS bin
    FROM ({PEG_ZSCORE_SQL}) WHERE {_VISIBLE_TOKEN_FILTER_SQL} AND zscore IS NOT NULL
)
SELECT CAST(bin AS INT) AS bin, lo + (bin - 1) * width AS lower_edge, lo + bin * width AS upper_edge,
       coalesce(frequency, 0) AS frequency
FROM (SELECT lo, width, unnest(range(1, bins + 1)) AS bin FROM (FROM binned LIMIT 1))
LEFT JOIN (SELECT bin, count(*) AS frequency FROM binned GROUP BY bin) USING (bin)
"""


def zscore_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of z-scores over the full history with 30 equal-width bins."""
    scores = population_zscores(_read_visible_health(spark, data_dir)).select("zscore")
    return reports.zscore_histogram(scratch.materialize(scores, "zscores"))


ZSCORE_STATUS_COUNTS_SQL = f"""
SELECT zscore_status, CAST(row_number() OVER (ORDER BY count(*) DESC, zscore_status) AS INT) AS position,
       count(*) AS row_count,
       CASE zscore_status WHEN 'normal' THEN '#28a745' WHEN 'unusual' THEN '#ffc107' ELSE '#dc3545' END AS colour
FROM ({PEG_ZSCORE_SQL}) WHERE {_VISIBLE_TOKEN_FILTER_SQL} GROUP BY zscore_status
"""


def zscore_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored readings per anomaly status over the full history, most frequent first."""
    return reports.status_counts(
        population_zscores(_read_visible_health(spark, data_dir))
    )
