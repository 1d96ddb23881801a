"""Decode oracle responses into validated prices, and report rejected responses and missing tokens."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parwatch import schemas
from parwatch.config import PEG
from parwatch.functions import responses as response
from parwatch.functions.clock import utc_date
from parwatch.functions.columns import with_pushdown_barrier
from parwatch.functions.responses import ResultWord
from parwatch.operators.skew import join_null_safe


def registry(feeds: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return each registered symbol with its canonical address and ``is_valid`` and ``is_wanted`` flags."""
    wanted_flags = (
        wanted.select("token_symbol").distinct().withColumn("is_wanted", F.lit(True))
    )
    return feeds.join(wanted_flags, "token_symbol", "left").select(
        response.canonical_address().alias("feed_address"),
        "token_symbol",
        response.is_valid_address(response.canonical_address()).alias("is_valid"),
        F.col("is_wanted").isNotNull().alias("is_wanted"),
    )


def wanted_feeds(feeds: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the registered symbols in ``wanted``, each with its canonical address (null if invalid)."""
    # Null out invalid addresses: a filter would be propagated across the join and evaluated for every response.
    address = response.canonical_address()
    matched_feeds = feeds.join(wanted, "token_symbol", "left_semi")
    return matched_feeds.withColumn(
        "feed_address", F.when(response.is_valid_address(address), address)
    )


def wanted_symbols(feeds: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return each distinct wanted symbol, its canonical address if valid, and the reason to report ``if_uncalled``."""
    address = response.canonical_address()
    is_valid = response.is_valid_address(address)
    uncalled_reason = (
        F.when(address.isNull(), "no_feed")
        .when(~is_valid, "bad_address")
        .otherwise("not_polled")
    )
    symbol_feeds = (
        wanted.select("token_symbol").distinct().join(feeds, "token_symbol", "left")
    )
    return symbol_feeds.select(
        "token_symbol",
        F.when(is_valid, address).alias("feed_address"),
        uncalled_reason.alias("if_uncalled"),
    )


def symbols_without_feed(feeds: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the wanted symbols that are unregistered or have no valid address."""
    valid_feeds = feeds.filter(response.is_valid_address(response.canonical_address()))
    return wanted.join(valid_feeds, "token_symbol", "left_anti").distinct()


def resolve_feeds(
    responses: DataFrame, feeds: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Join responses to wanted symbols on feed address, dropping unmatched responses.

    The registry grows with the market, so Spark decides from its size whether to broadcast it. Above the
    broadcast threshold, adaptive query execution splits the skewed feeds.
    """
    normalized = responses.withColumn("feed_address", response.canonical_address())
    return normalized.join(wanted_feeds(feeds, wanted), "feed_address")


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the valid responses with their canonical address and decoded ``price``."""
    valid_responses = responses.filter(response.rejection_reason().isNull())
    return valid_responses.withColumns(
        {"feed_address": response.canonical_address(), "price": response.decode_price()}
    )


def oracle_updates(responses: DataFrame, *words: ResultWord) -> DataFrame:
    """Decode the given ``words`` of each valid response, dropping rows where one overflows its column type."""
    decoded = with_pushdown_barrier(
        filter_valid_responses(responses), *map(response.decoded, words)
    )
    return decoded.dropna(subset=[word.name.lower() for word in words]).drop(
        "result", "error"
    )


def ingest(responses: DataFrame, feeds: DataFrame, wanted: DataFrame) -> DataFrame:
    """Build the price snapshot: one row per valid response and wanted symbol, timestamped with the poll time."""
    # Decode prices before the join to avoid shuffling the long result string.
    prices = filter_valid_responses(responses).select(
        F.unix_seconds("polled_at").alias("timestamp"), "feed_address", "price"
    )
    return _as_snapshot(resolve_feeds(prices, feeds, wanted))


def decode_rounds(responses: DataFrame) -> DataFrame:
    """Decode all five words of each decodable response as exact numbers. A word that overflows its column is null."""
    return responses.filter(response.is_decodable()).select(
        "polled_at",
        response.canonical_address().alias("feed_address"),
        "decimals",
        *(response.decoded(word) for word in ResultWord),
    )


def classify_responses(
    responses: DataFrame, feeds: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Decode and validate each response once, for reuse in prices, rejections and per-symbol reporting.

    Each response yields one row per wanted ``token_symbol`` at its address, or one with a null symbol. A row holds the
    ``price`` or the first rejection ``reason``. One row per rejected response keeps its other fields in ``rejected``.
    """
    validated = with_pushdown_barrier(
        responses,
        response.rejection_reason().alias("defect"),
        response.canonical_address().alias("address"),
    )
    is_wanted = F.col("is_wanted")
    reason = F.col("reason")
    reason_expr = (
        F.when(is_wanted.isNull(), "unknown_feed")
        .when(~is_wanted, "not_wanted")
        .otherwise(F.col("defect"))
    )
    keep_payload = reason.isNotNull() & F.nvl("is_first", F.lit(True))
    return (
        join_null_safe(
            validated, _build_address_lookup(feeds, wanted), ["address"], "left"
        )
        .withColumn("reason", reason_expr)
        .select(
            "polled_at",
            "error",
            "reason",
            F.when(is_wanted, F.col("token_symbol")).alias("token_symbol"),
            F.when(reason.isNull(), response.decode_price()).alias("price"),
            F.when(keep_payload, F.struct("feed_address", "decimals", "result")).alias(
                "rejected"
            ),
        )
    )


def extract_snapshot(classified: DataFrame) -> DataFrame:
    """Build the same snapshot as ``ingest`` from already classified responses."""
    return _as_snapshot(
        classified.filter("reason IS NULL").withColumn(
            "timestamp", F.unix_seconds("polled_at")
        )
    )


def extract_rejections(classified: DataFrame) -> DataFrame:
    """Return the classified responses that were rejected, with their original columns and ``reason``."""
    unpacked = classified.filter("rejected IS NOT NULL").select(
        "polled_at", "rejected.*", "error", "reason"
    )
    return unpacked.select(*schemas.RESPONSE_COLUMNS, "reason")


def rejected_responses(
    responses: DataFrame, feeds: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Return the responses that ``ingest`` drops, with their original columns and the first applicable ``reason``."""
    return extract_rejections(classify_responses(responses, feeds, wanted))


def missing_tokens(
    responses: DataFrame, feeds: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Return the wanted symbols with no price on each poll date, with the reason and the feed's call count."""
    with_poll_date = responses.withColumn(
        "poll_date", utc_date(F.unix_seconds("polled_at"))
    )
    daily_polls = with_poll_date.groupBy(
        response.canonical_address().alias("feed_address"), "poll_date"
    ).agg(
        F.count("*").alias("calls"),
        F.bool_or(response.rejection_reason().isNull()).alias("priced"),
    )
    # One entry per calendar day, so the array does not grow with the number of responses.
    poll_dates = with_poll_date.agg(F.collect_set("poll_date")).scalar()
    is_valid = response.is_valid_address(F.col("feed_address"))
    reason = (
        F.when(F.col("feed_address").isNull(), "no_feed")
        .when(~is_valid, "bad_address")
        .when(F.col("calls").isNull(), "not_polled")
        .otherwise("fetch_failed")
    )
    expected = (
        wanted.select("token_symbol")
        .distinct()
        .join(feeds, "token_symbol", "left")
        .select(
            "token_symbol",
            response.canonical_address().alias("feed_address"),
            poll_dates.alias("calendar"),
        )
        .select(
            "token_symbol", "feed_address", F.explode("calendar").alias("poll_date")
        )
    )
    return (
        join_null_safe(
            expected,
            daily_polls.filter(is_valid),
            ["feed_address", "poll_date"],
            "left",
        )
        .filter(~F.nvl("priced", F.lit(False)))
        .select(
            "poll_date",
            "token_symbol",
            reason.alias("reason"),
            F.zeroifnull("calls").alias("calls"),
        )
    )


def _as_snapshot(prices: DataFrame) -> DataFrame:
    return prices.select(
        "timestamp",
        "token_symbol",
        "price",
        (F.col("price") - PEG).alias("deviation_from_peg"),
    )


def _build_address_lookup(feeds: DataFrame, wanted: DataFrame) -> DataFrame:
    """Map each valid ``address`` to its wanted symbols, or else one unwanted symbol, flagging one as ``is_first``."""
    normalized = feeds.select(
        "token_symbol", response.canonical_address().alias("address")
    )
    valid_feeds = normalized.filter(response.is_valid_address(F.col("address")))
    # Unlike an outer join, semi and anti joins let Spark see that the lookup is small before shuffling any responses.
    matched, unmatched = (
        valid_feeds.join(wanted, "token_symbol", how)
        for how in ("left_semi", "left_anti")
    )
    flagged = matched.withColumn("is_wanted", F.lit(True)).union(
        unmatched.withColumn("is_wanted", F.lit(False))
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy("address").orderBy(F.desc("is_wanted"), "token_symbol")
        )
        == 1
    )
    return flagged.withColumn("is_first", is_first).filter("is_wanted OR is_first")
