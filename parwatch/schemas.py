"""Schemas for the input and z-score tables, and per-column Parquet write options."""

FEEDS_SCHEMA = "token_symbol STRING, feed_address STRING"
WATCHLIST_SCHEMA = "token_symbol STRING"
RESPONSES_SCHEMA = "polled_at TIMESTAMP, feed_address STRING, decimals INT, result STRING, error STRING"
SNAPSHOT_SCHEMA = (
    "timestamp BIGINT, token_symbol STRING, price DOUBLE, deviation_from_peg DOUBLE"
)
SNAPSHOT_BATCHES_SCHEMA = f"batch_id BIGINT, {SNAPSHOT_SCHEMA}, datetime TIMESTAMP_NTZ"
PRICES_SCHEMA = "timestamp BIGINT, token STRING, price DOUBLE, deviation_from_1 DOUBLE, loaded_at TIMESTAMP_NTZ"
LINES_SCHEMA = "line_id BIGINT, file_name STRING, raw_line STRING"

_ROLLING_STATS_FIELDS = "price DOUBLE, deviation_from_peg DOUBLE, rolling_mean_24h DOUBLE, rolling_stddev_24h DOUBLE"
_ZSCORE_FIELDS = "zscore DOUBLE, zscore_status STRING"
POPULATION_ZSCORES_SCHEMA = f"token STRING, timestamp BIGINT, {_ROLLING_STATS_FIELDS}, observations_24h BIGINT, {_ZSCORE_FIELDS}"
SAMPLE_ZSCORES_SCHEMA = (
    f"timestamp BIGINT, token STRING, {_ROLLING_STATS_FIELDS}, {_ZSCORE_FIELDS}"
)
ZSCORE_SCHEMAS = {
    "population": POPULATION_ZSCORES_SCHEMA,
    "sample": SAMPLE_ZSCORES_SCHEMA,
}

RESPONSE_COLUMNS = ("polled_at", "feed_address", "decimals", "result", "error")
SNAPSHOT_COLUMNS = ("timestamp", "token_symbol", "price", "deviation_from_peg")
READING_COLUMNS = ("timestamp", "token", "price", "deviation_from_1")
PRICE_COLUMNS = (*READING_COLUMNS, "loaded_at")

# Timestamps and measurements rarely repeat. Dictionary-encoding them takes a third of the write time for little gain.
_HIGH_CARDINALITY_COLUMNS = (
    "timestamp",
    "polled_at",
    "loaded_at",
    "price",
    "deviation",
    "deviation_from_1",
    "deviation_from_peg",
    "abs_deviation_from_peg",
    "deviation_from_peg_pct",
    "rolling_mean_24h",
    "rolling_stddev_24h",
    "zscore",
)
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in _HIGH_CARDINALITY_COLUMNS
}

INPUT_TABLE_SCHEMAS = {
    "feeds": FEEDS_SCHEMA,
    "wanted": WATCHLIST_SCHEMA,
    "rounds": RESPONSES_SCHEMA,
    "prices": PRICES_SCHEMA,
    "snapshots": SNAPSHOT_BATCHES_SCHEMA,
    "response_lines": LINES_SCHEMA,
    "export_lines": LINES_SCHEMA,
}
