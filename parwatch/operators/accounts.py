"""Summarize feed call outcomes for each requested symbol, both per load and cumulatively."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parwatch.functions import responses as response
from parwatch.functions.predicates import is_symbol_too_long
from parwatch.operators.ingest import wanted_feeds, wanted_symbols
from parwatch.operators.skew import join_null_safe

TOO_LONG = "too_long"

OPEN_CALLS_SCHEMA = (
    "feed_address STRING, is_good BOOLEAN, polled_at TIMESTAMP, calls BIGINT"
)
WARNINGS_SCHEMA = "token_symbol STRING, warning STRING, last_good_at TIMESTAMP, failures BIGINT, failing_since TIMESTAMP"


def summarize_feed_calls(
    classified_df: DataFrame, feeds_df: DataFrame, requested_df: DataFrame
) -> DataFrame:
    """Count classified ``calls`` per requested symbol and ``outcome``, with the latest call's timestamp and error.

    A symbol with no calls gets a single row whose outcome gives the reason.
    """
    outcome = F.coalesce(
        "reason", F.when(is_symbol_too_long(), TOO_LONG).otherwise("loaded")
    ).alias("outcome")
    calls_df = classified_df.dropna(subset="token_symbol").select(
        "token_symbol", outcome, "polled_at", "error"
    )
    # max() over a struct requires a sort, so pre-aggregate the many error-free calls first.
    error_free_df = (
        calls_df.filter("error IS NULL")
        .groupBy("token_symbol", "outcome")
        .agg(F.count("*").alias("calls"), F.max("polled_at").alias("polled_at"))
    )
    call_stats_df = (
        calls_df.filter("error IS NOT NULL")
        .withColumn("calls", F.lit(1))
        .unionByName(error_free_df, allowMissingColumns=True)
        .groupBy("token_symbol", "outcome")
        .agg(
            F.sum("calls").alias("calls"),
            F.max(F.struct("polled_at", "error")).alias("last"),
        )
    )
    defaults_df = wanted_symbols(feeds_df, requested_df).selectExpr(
        "token_symbol", "if_uncalled AS outcome", "0L AS calls"
    )
    max_calls = F.max("calls").over(Window.partitionBy("token_symbol"))
    return (
        call_stats_df.unionByName(defaults_df, allowMissingColumns=True)
        .withColumn("most_calls", max_calls)
        .filter("calls > 0 OR most_calls = 0")
        .selectExpr(
            "token_symbol",
            "outcome",
            "calls",
            "last.polled_at AS last_polled_at",
            "last.error AS last_error",
        )
    )


def update_open_calls(
    state_df: DataFrame,
    responses_df: DataFrame,
    feeds_df: DataFrame,
    requested_df: DataFrame,
) -> DataFrame:
    """Merge new responses into the state, keeping each requested feed's latest success and any later failures.

    The result follows ``OPEN_CALLS_SCHEMA``. Failures are tracked per timestamp, because a late-arriving success clears
    only the failures that precede it.
    """
    is_success = response.rejection_reason().isNull()
    new_calls_df = responses_df.select(
        response.canonical_address(), is_success, "polled_at", F.lit(1)
    ).toDF(*state_df.columns)
    calls_df = (
        state_df.union(new_calls_df)
        .groupBy(
            "feed_address",
            "is_good",
            F.when(~F.col("is_good"), F.col("polled_at")).alias("failed_at"),
        )
        .agg(F.max("polled_at").alias("polled_at"), F.sum("calls").alias("calls"))
    )
    requested_calls_df = join_null_safe(
        calls_df, wanted_feeds(feeds_df, requested_df), ["feed_address"], "left_semi"
    )
    last_success_df = calls_df.groupBy("feed_address").agg(
        F.expr("max(if(is_good, polled_at, NULL)) AS last_good_at")
    )
    joined_df = join_null_safe(requested_calls_df, last_success_df, ["feed_address"])
    return joined_df.filter(
        "is_good OR last_good_at IS NULL OR polled_at > last_good_at"
    ).select(state_df.columns)


def feed_warnings(
    open_calls_df: DataFrame, feeds_df: DataFrame, requested_df: DataFrame
) -> DataFrame:
    """Return warnings for requested symbols that were never called or are currently failing.

    Takes the output of ``update_open_calls``. The result follows ``WARNINGS_SCHEMA``.
    """
    call_stats_df = open_calls_df.groupBy("feed_address").agg(
        F.expr("max(if(is_good, polled_at, NULL)) AS last_good_at"),
        F.expr("sum(if(is_good, 0, calls)) AS failures"),
        F.expr("min(if(is_good, NULL, polled_at)) AS failing_since"),
    )
    warning = F.when(F.col("failures").isNull(), F.col("if_uncalled")).when(
        F.col("failures") > 0, "failing"
    )
    metric_cols = (
        "last_good_at",
        F.zeroifnull("failures").alias("failures"),
        "failing_since",
    )
    symbols_df = wanted_symbols(feeds_df, requested_df).join(
        call_stats_df, "feed_address", "left"
    )
    return symbols_df.select(
        "token_symbol", warning.alias("warning"), *metric_cols
    ).dropna(subset="warning")
