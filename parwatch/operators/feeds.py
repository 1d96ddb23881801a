"""Oracle feed audits: registry usage, reliability and update history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.config import MAX_PRICE_AGE
from parwatch.functions import responses as response
from parwatch.functions.clock import utc_date
from parwatch.functions.responses import ResultWord
from parwatch.operators.ingest import oracle_updates, registry
from parwatch.operators.skew import join_null_safe, with_previous
from parwatch.sources import scratch

# A round ID gap this large indicates a feed phase change rather than missed rounds.
PHASE_JUMP_THRESHOLD = 2**32

_ROUND_BLOCK_SIZE = 4096


def feed_registry_audit(
    responses: DataFrame, feeds: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Return usage statistics for each registered symbol and each unregistered address that was called."""
    symbols = registry(feeds, wanted)
    address = response.canonical_address().alias("feed_address")
    address_refs = responses.select(
        address, "polled_at", F.lit(True).alias("is_call")
    ).unionByName(
        feeds.select(address, F.lit(False).alias("is_call")), allowMissingColumns=True
    )
    usage = address_refs.groupBy("feed_address").agg(
        F.count_if(~F.col("is_call")).alias("symbols_at_address"),
        F.count_if("is_call").alias("calls"),
        F.max("polled_at").alias("last_polled_at"),
    )
    unregistered = usage.filter(F.col("symbols_at_address") == 0).withColumns(
        {
            "is_valid": response.is_valid_address(F.col("feed_address")),
            "is_wanted": F.lit(False),
        }
    )
    return join_null_safe(symbols, usage, ["feed_address"]).unionByName(
        unregistered, allowMissingColumns=True
    )


def feed_reliability_daily(
    responses: DataFrame, stale_after: int = MAX_PRICE_AGE
) -> DataFrame:
    """Aggregate call outcomes and the staleness of valid responses per feed and UTC day."""
    poll_timestamp = F.unix_seconds("polled_at")
    call_outcomes = responses.withColumn(
        "good", response.rejection_reason().isNull()
    ).select(
        response.canonical_address().alias("feed_address"),
        utc_date(poll_timestamp).alias("poll_date"),
        F.col("error").isNotNull().alias("failed"),
        "good",
        F.when(
            F.col("good"),
            F.try_subtract(poll_timestamp, response.decoded(ResultWord.UPDATED_AT)),
        ).alias("age"),
    )
    return call_outcomes.groupBy("feed_address", "poll_date").agg(
        F.count("*").alias("calls"),
        F.count_if("failed").alias("failed_calls"),
        F.count_if(~F.col("failed") & ~F.col("good")).alias("bad_responses"),
        F.count_if("good").alias("good_calls"),
        (F.count_if("good") / F.count("*")).alias("success_rate"),
        F.avg("age").alias("mean_age_seconds"),
        F.max("age").alias("max_age_seconds"),
        F.count_if(F.col("age") > stale_after).alias("stale_calls"),
    )


def oracle_round_history(responses: DataFrame) -> DataFrame:
    """Deduplicate oracle updates to their first poll and compare each with the feed's previous observed round ID."""
    polled_updates = oracle_updates(
        responses, ResultWord.ROUND_ID, ResultWord.UPDATED_AT
    )
    earliest_poll = F.max(F.struct(-F.unix_micros("polled_at"), "price", "updated_at"))
    first_polls = polled_updates.groupBy("feed_address", "round_id").agg(
        F.min("polled_at").alias("first_polled_at"),
        F.count("*").alias("polls"),
        earliest_poll["price"].alias("price"),
        earliest_poll["updated_at"].alias("updated_at"),
    )
    updates = scratch.materialize(first_polls, "updates")
    update_struct = F.struct("round_id", "price", "updated_at")
    lagged = with_previous(
        updates,
        "previous",
        update_struct,
        key="feed_address",
        order=F.col("round_id"),
        span=_ROUND_BLOCK_SIZE,
    )
    round_gap = F.col("round_id") - F.col("previous.round_id")
    return lagged.select(
        *updates.columns,
        (F.col("price") - F.col("previous.price")).alias("price_change"),
        (F.col("updated_at") - F.col("previous.updated_at")).alias(
            "seconds_since_previous"
        ),
        F.when(
            round_gap < PHASE_JUMP_THRESHOLD, round_gap.try_cast("bigint") - 1
        ).alias("rounds_missed"),
    )
