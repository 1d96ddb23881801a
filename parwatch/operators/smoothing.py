"""Exponentially weighted statistics of each token's deviation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.config import DAY
from parwatch.functions.bands import DEVIATION_SQL
from parwatch.functions.columns import with_sql_columns
from parwatch.operators import series
from parwatch.operators.moments import merge_moments, merged_moments, running_moments
from parwatch.operators.skew import exceeds_group_limit, route_by_skew

# Weights double every half-life; this many doublings still leaves enough headroom for the sums not to overflow.
_BLOCK_HALF_LIVES = 400


def ewma_deviation(prices: DataFrame, half_life: int = DAY) -> DataFrame:
    """Compute each token's exponentially weighted mean and standard deviation at every tick, decaying by ``half_life``.

    Upweighting later ticks is equivalent to decaying earlier ones, and turns the statistics into running
    aggregates. A history that is too dense or too long for one window is split into blocks of one half-life, and
    each block's prior state is merged from one summary per preceding block.
    """
    exceeds_max_duration = (
        F.max("timestamp") - F.min("timestamp") > _BLOCK_HALF_LIVES * half_life
    )
    return route_by_skew(
        prices,
        "token",
        usual=lambda df: _ewma_single_block(df, half_life),
        general=lambda df: _ewma_blockwise(df, half_life),
        unless=exceeds_group_limit(prices) | exceeds_max_duration,
    )


def _ewma_single_block(prices: DataFrame, half_life: int) -> DataFrame:
    window_sql = "PARTITION BY token ORDER BY timestamp"
    elapsed_half_lives = (
        f"(timestamp - first(timestamp) OVER ({window_sql})) / {half_life}"
    )
    return _select_ewma_statistics(
        _with_block_moments(
            series.ordered_ticks(prices), window_sql, elapsed_half_lives
        ),
        "recent",
    )


def _ewma_blockwise(prices: DataFrame, half_life: int) -> DataFrame:
    window_sql = "PARTITION BY token, block ORDER BY timestamp"
    with_blocks = with_sql_columns(
        series.ticks(prices), {"block": f"floor(timestamp / {half_life})"}
    )
    flagged = with_sql_columns(
        with_blocks, {"ends_block": f"lead(timestamp) OVER ({window_sql}) IS NULL"}
    )
    block_moments = _with_block_moments(
        flagged, window_sql, f"pmod(timestamp, {half_life}) / {half_life}"
    )
    with_prior_moments = block_moments.join(
        _decayed_prior_moments(block_moments.filter("ends_block")), ["token", "block"]
    )
    return _select_ewma_statistics(
        merge_moments(with_prior_moments, "all", "recent", "past"), "all"
    )


def _with_block_moments(
    ticks: DataFrame, window_sql: str, elapsed_half_lives: str
) -> DataFrame:
    """Add each block's running moments as ``recent_*`` columns, weighted relative to the block's start."""
    weighted = with_sql_columns(
        ticks,
        {
            "weight": f"pow(2, {elapsed_half_lives})",
            "recent_anchor": f"first({DEVIATION_SQL}) OVER ({window_sql})",
        },
    )
    return running_moments(weighted, "recent", window_sql, DEVIATION_SQL, "weight")


def _select_ewma_statistics(ticks: DataFrame, prefix: str) -> DataFrame:
    return ticks.selectExpr(
        "token",
        "timestamp",
        f"{DEVIATION_SQL} AS deviation_from_peg",
        f"{prefix}_anchor + {prefix}_shift AS ewma_mean",
        f"sqrt({prefix}_spread / {prefix}_weight) AS ewma_stddev",
    )


def _decayed_prior_moments(blocks: DataFrame) -> DataFrame:
    """Return the ``past_*`` moments of all preceding blocks per token and block, decayed to the block's start.

    The weight of a very old block may underflow to 0, in which case it merges as an empty set.
    """
    summary = "struct(block, recent_weight, recent_anchor, recent_shift, recent_spread)"
    window_sql = "PARTITION BY token ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    decay_factor = "pow(0.5, block - part.block)"
    decayed = _struct_expr(
        weight=f"part.recent_weight * {decay_factor}",
        anchor="part.recent_anchor",
        shift="part.recent_shift",
        spread=f"part.recent_spread * {decay_factor}",
    )
    initial = _struct_expr(
        weight="0D", anchor="double(NULL)", shift="double(NULL)", spread="double(NULL)"
    )
    merge_exprs = merged_moments("newer.", "older.")
    prior_sql = f"aggregate(transform(parts, part -> {decayed}), {initial}, (older, newer) -> {_struct_expr(**merge_exprs)})"
    merged = with_sql_columns(
        with_sql_columns(
            blocks, {"parts": f"collect_list({summary}) OVER ({window_sql})"}
        ),
        {"past": prior_sql},
    )
    return merged.selectExpr(
        "token", "block", *(f"past.{field} AS past_{field}" for field in merge_exprs)
    )


def _struct_expr(**fields: str) -> str:
    return f"struct({', '.join(f'{expression} AS {name}' for name, expression in fields.items())})"
