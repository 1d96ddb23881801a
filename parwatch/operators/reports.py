"""Datasets for reports and charts. Each works on either a page's slice or the full history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parwatch import config
from parwatch.functions import display
from parwatch.functions.clock import format_timestamp, utc_datetime
from parwatch.operators.skew import join_null_safe
from parwatch.sources import scratch

# Column headings of the two tables of recent rows.
PRICE_TABLE_HEADINGS = ("Timestamp", "Token", "Price", "Deviation %", "Status")
ZSCORE_TABLE_HEADINGS = ("Timestamp", "Token", "Z-Score", "Status", "Deviation")

_RECENCY_SORT_KEYS = ("timestamp", "token", "price")
_FLAT_RANGE_TOLERANCE = 1e-9


def selects_all(token: str | None) -> bool:
    """Return whether the token filter selects all tokens."""
    return token in (None, config.ALL_TOKENS)


def select_token(df: DataFrame, token: str | None) -> DataFrame:
    """Filter to one token by exact match; ``All`` or None selects every row."""
    return df if selects_all(token) else df.filter(F.col("token") == token)


def hide_tokens(
    df: DataFrame, tokens: Sequence[str] = config.HIDDEN_TOKENS
) -> DataFrame:
    """Filter out tokens that are hidden from reports. Null tokens are kept."""
    return df.filter(F.col("token").isNull() | ~F.col("token").isin(*tokens))


def take(df: DataFrame, limit: int, order: str = "newest") -> DataFrame:
    """Return the ``limit`` newest or oldest rows, with their rank as ``position``.

    Timestamp ties are broken by token and then price, and nulls sort as oldest.
    """
    direction = {"newest": F.desc_nulls_last, "oldest": F.asc_nulls_first}[order]
    return _top_k(df, [direction(name) for name in _RECENCY_SORT_KEYS], limit)


def recent_slice(df: DataFrame, limit: int, token: str | None = None) -> DataFrame:
    """Return the latest selected rows. For all tokens, hidden ones are dropped after the limit, so fewer may remain."""
    latest = take(select_token(df, token), limit).drop("position")
    return (hide_tokens(latest) if selects_all(token) else latest).withColumn(
        "datetime", _datetime()
    )


def latest_per_token(df: DataFrame) -> DataFrame:
    """Return the latest row for each token with all its columns, breaking ties by highest price."""
    fields = [
        "timestamp",
        "price",
        *(name for name in df.columns if name not in _RECENCY_SORT_KEYS),
    ]
    latest = (
        df.filter(F.col("token").isNotNull())
        .groupBy("token")
        .agg(F.max(F.struct(*fields)).alias("latest"))
    )
    return latest.select("token", "latest.*")


def filter_to_latest_timestamp(df: DataFrame) -> DataFrame:
    """Keep the rows at each token's latest timestamp. Two cheap table scans avoid a sort in ``latest_per_token``."""
    max_timestamps = scratch.materialize(
        df.groupBy("token").agg(F.max("timestamp").alias("timestamp")), "newest"
    )
    return join_null_safe(df, max_timestamps, max_timestamps.columns, "left_semi")


def current_health(health: DataFrame) -> DataFrame:
    """Return each token's latest price and peg status, with formatted display columns."""
    return latest_per_token(health).select(
        "token",
        "timestamp",
        "price",
        "peg_status",
        *_status_display("peg_status"),
        display.price_text(F.col("price")).alias("price_text"),
        display.format_fixed_point(F.col("deviation_from_peg"), 6).alias(
            "deviation_text"
        ),
        display.percent_text(F.col("deviation_from_peg_pct")).alias("percent_text"),
    )


def current_zscores(scores: DataFrame) -> DataFrame:
    """Return each token's latest z-score with its rolling statistics and status."""
    columns = [
        "token",
        "timestamp",
        "zscore",
        "rolling_mean_24h",
        "rolling_stddev_24h",
        "zscore_status",
    ]
    return latest_per_token(scores.select(*columns, "price")).select(
        *columns, *_status_display("zscore_status")
    )


def zscore_headline(scores: DataFrame, order: str = "newest") -> DataFrame:
    """Return the newest or oldest scored row, with formatted display columns."""
    return current_zscores(take(scores, 1, order)).withColumns(
        {
            "zscore_text": display.format_fixed_point(F.col("zscore"), 3),
            "mean_text": display.format_fixed_point(F.col("rolling_mean_24h"), 6),
            "stddev_text": display.format_fixed_point(F.col("rolling_stddev_24h"), 6),
        }
    )


def token_cards(health: DataFrame, limit: int = config.TOKEN_CARDS) -> DataFrame:
    """Build headline cards with the latest price and deviation of the first ``limit`` tokens in code point order."""
    return _top_k(latest_per_token(health), [F.col("token")], limit).select(
        "position",
        "token",
        "price",
        F.concat("token", F.lit(" Price")).alias("label"),
        display.price_text(F.col("price")).alias("price_text"),
        F.concat(
            F.lit("Deviation: "), display.percent_text(F.col("deviation_from_peg_pct"))
        ).alias("caption"),
    )


def price_updates(
    health: DataFrame, order: str = "newest", limit: int = config.PRICE_TABLE_ROWS
) -> DataFrame:
    """Build the table of the newest or oldest price updates."""
    return take(health, limit, order).select(
        "position",
        format_timestamp(F.col("timestamp")).alias("time_text"),
        "token",
        "price",
        F.col("deviation_from_peg_pct").alias("deviation_pct"),
        F.col("peg_status").alias("status"),
    )


def zscore_updates(
    scores: DataFrame, limit: int = config.ZSCORE_TABLE_ROWS
) -> DataFrame:
    """Build the table of the most recent z-scores."""
    return take(scores, limit).select(
        "position",
        format_timestamp(F.col("timestamp")).alias("time_text"),
        "token",
        "zscore",
        F.col("zscore_status").alias("status"),
        F.col("deviation_from_peg").alias("deviation"),
    )


def with_headings(table: DataFrame, headings: Sequence[str]) -> DataFrame:
    """Sort an updates table by ``position``, drop that column, and rename the rest to their display headings."""
    return table.orderBy("position").drop("position").toDF(*headings)


def token_time_ranges(df: DataFrame) -> DataFrame:
    """Return each token's first and last timestamp and its count of timestamped rows."""
    return (
        df.dropna(subset=["token", "timestamp"])
        .groupBy("token")
        .agg(
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.count("*").alias("row_count"),
        )
    )


def token_series(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot metrics into long-format chart series, dropping rows with a null token, timestamp or value."""
    timestamped = df.dropna(subset=["token", "timestamp"]).withColumn(
        "datetime", _datetime()
    )
    return timestamped.unpivot(
        ["token", "datetime"], list(metrics), "metric", "value"
    ).dropna(subset="value")


def pivot_metrics(
    df: DataFrame, metrics: Mapping[str, str], tokens: Sequence[str]
) -> DataFrame:
    """Pivot to one row per second, with the mean of each ``{label: column}`` metric in a ``<token>_<label>`` column.

    Tokens become columns, so they must be listed explicitly; ``token_series`` and ``zscore_heatmap`` cover all tokens.
    """
    if len({token.lower() for token in tokens}) < len(tokens):
        raise ValueError(
            f"The tokens {list(tokens)} would share a column, since column names ignore case"
        )
    aggregates = (
        F.avg(F.when(F.col("token") == token, F.col(column))).alias(
            f"{token.lower()}_{label}"
        )
        for label, column in metrics.items()
        for token in tokens
    )
    filtered = df.filter(F.col("token").isin(*tokens) & F.col("timestamp").isNotNull())
    return filtered.groupBy(_datetime()).agg(*aggregates)


def cross_token_mean(health: DataFrame) -> DataFrame:
    """Compute the mean price and deviation per second, weighting each token present equally."""
    per_token = (
        health.dropna(subset=["token", "timestamp", "price"])
        .groupBy("timestamp", "token")
        .agg(
            F.avg("price").alias("price"),
            F.avg("deviation_from_peg").alias("deviation"),
        )
    )
    return per_token.groupBy(_datetime()).agg(
        F.avg("price").alias("mean_price"),
        F.avg("deviation").alias("mean_deviation"),
        F.count("*").alias("token_count"),
    )


def zscore_heatmap(scores: DataFrame) -> DataFrame:
    """Return the non-empty cells of the token-by-time heatmap: the mean z-score per token and second."""
    return (
        scores.dropna(subset=["token", "timestamp", "zscore"])
        .groupBy("token", _datetime())
        .agg(F.avg("zscore").alias("mean_zscore"), F.count("*").alias("scored_rows"))
    )


def zscore_histogram(scores: DataFrame, bins: int = config.HISTOGRAM_BINS) -> DataFrame:
    """Count z-scores in equal-width bins over their range, including empty bins. Uses one bin if all are equal.

    The input is scanned twice, eagerly for the range and again for the counts, so pass materialized scores.
    """
    zscore = F.col("zscore")
    min_score, max_score = scores.agg(F.min(zscore), F.max(zscore)).first()
    if min_score is None:
        min_score, max_score, bins = 0.0, 0.0, 0
    elif max_score - min_score < _FLAT_RANGE_TOLERANCE:
        bins = 1
    bin_width = (max_score - min_score) / max(bins, 1)
    # Round to six decimal places first, so a score on a bin edge is not assigned to the bin below.
    bin_index = F.least(
        F.floor(F.try_divide(zscore - min_score, F.lit(bin_width)) + 0.5e-6) + 1,
        F.lit(bins),
    )
    binned = scores.filter(zscore.isNotNull()).select(
        bin_index.alias("bin"), F.lit(1).alias("frequency")
    )
    empty_bins = scores.sparkSession.range(1, bins + 1, numPartitions=1).select(
        "id", F.lit(0)
    )
    return (
        binned.union(empty_bins)
        .groupBy(F.col("bin").cast("int").alias("bin"))
        .agg(F.sum("frequency").alias("frequency"))
        .select(
            "bin",
            (min_score + (F.col("bin") - 1) * bin_width).alias("lower_edge"),
            (min_score + F.col("bin") * bin_width).alias("upper_edge"),
            "frequency",
        )
    )


def status_counts(scores: DataFrame) -> DataFrame:
    """Count rows per observed z-score status, most frequent first, with each status's chart colour."""
    counts = scores.groupBy("zscore_status").agg(F.count("*").alias("row_count"))
    ranked = _top_k(
        counts,
        [F.desc("row_count"), F.asc("zscore_status")],
        len(config.ZSCORE_STATUSES),
    )
    colour = display.status_colour(F.col("zscore_status")).alias("colour")
    return ranked.select("zscore_status", "position", "row_count", colour)


def _top_k(df: DataFrame, sort_keys: Sequence[Column], k: int) -> DataFrame:
    """Run a distributed top-k. Only the top ``k`` rows are moved to a single partition for ranking."""
    return (
        df.orderBy(*sort_keys)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*sort_keys)))
    )


def _datetime() -> Column:
    return utc_datetime(F.col("timestamp")).alias("datetime")


def _status_display(status_column: str) -> tuple[Column, Column]:
    status = F.col(status_column)
    return display.status_label(status).alias("status_label"), display.status_class(
        status
    ).alias("status_class")
