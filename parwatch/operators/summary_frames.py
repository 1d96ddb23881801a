"""Trailing window statistics from per-second summaries, for any polling rate and price magnitude.

Rows are pre-aggregated before the shuffle, so a token's window partitions hold at most two rows per second
regardless of polling rate. Time is bucketed into blocks of the frame length, and each second is replicated
into the next block. Every frame is then a suffix (tail) of one block plus a prefix (head) of the next, and
both are running aggregates over one (token, block) partition. Values are never subtracted from an aggregate,
so an outlier leaves no rounding error after it exits the frame. Finally, the frame statistics are joined back
to the input rows on token and timestamp.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.functions.bands import DEVIATION_SQL
from parwatch.functions.columns import with_sql_columns
from parwatch.operators import exact_sums
from parwatch.operators.moments import merge_moments, running_moments
from parwatch.operators.skew import join_null_safe

SUMMARY_SCHEMA = """
    token STRING, timestamp BIGINT, second_rows BIGINT,
    second_weight BIGINT, second_anchor DOUBLE, second_shift DOUBLE, second_spread DOUBLE
"""

_TOKEN_SECOND_KEYS = ("token", "timestamp")

# Power of 256 that losslessly scales a deviation into the range exact sums support; 1 except for extreme outliers.
_SCALE = f"if(abs({DEVIATION_SQL}) < {exact_sums.VALUE_LIMIT}, 1D, pow(256, floor(log(256, 2 * abs({DEVIATION_SQL})))))"


def with_frames(
    prices: DataFrame, frames: Mapping[str, int], seconds: DataFrame | None = None
) -> DataFrame:
    """Add the same frame statistics as ``rolling.with_frames``, for any polling rate and price magnitude.

    ``seconds`` optionally supplies the ``summarize_by_second`` output for ``prices``, plus earlier summaries.
    """
    seconds = summarize_by_second(prices) if seconds is None else seconds
    stat_exprs = []
    for frame, frame_length in frames.items():
        seconds = _with_frame_moments(seconds, frame, frame_length)
        offset_expr = (
            f"({DEVIATION_SQL} - {frame}_anchor) - {frame}_shift AS {frame}_offset"
        )
        stat_exprs += [
            f"{frame}_rows",
            f"{frame}_weight AS {frame}_count",
            f"{frame}_mean",
            offset_expr,
            f"{frame}_spread",
        ]
    return join_null_safe(prices, seconds, _TOKEN_SECOND_KEYS).select(
        *prices.columns, *map(F.expr, stat_exprs)
    )


def summarize_by_second(prices: DataFrame) -> DataFrame:
    """Compute the row count and deviation moments (``second_*`` columns) per token and second."""
    scaled_deviation = f"{DEVIATION_SQL} / {_SCALE}"
    is_constant = "min(price) = max(price)"
    agg_exprs = exact_sums.sum_aggregate_exprs("exact", large=True) | {
        "price": "min(price)",
        "second_weight": "count(price)",
        "scale": f"if(min({_SCALE}) = max({_SCALE}), min({_SCALE}), NULL)",
        "rough_shift": f"if({is_constant}, 0D, avg(price) - min(price))",
        "rough_spread": f"if({is_constant}, 0D, var_pop({DEVIATION_SQL}) * count(price))",
    }
    grouped = exact_sums.with_digits(
        prices.select(*_TOKEN_SECOND_KEYS, "price"), scaled_deviation
    ).groupBy(*_TOKEN_SECOND_KEYS)
    aggregated = grouped.agg(
        *(F.expr(agg_expr).alias(name) for name, agg_expr in agg_exprs.items())
    )
    # Deviations with different scales are far enough apart that double arithmetic avoids catastrophic cancellation.
    return exact_sums.with_statistics(
        aggregated, "exact", scaled_deviation, large=True
    ).selectExpr(
        *_TOKEN_SECOND_KEYS,
        "exact_rows AS second_rows",
        "second_weight",
        f"{DEVIATION_SQL} AS second_anchor",
        "coalesce(-exact_offset * scale, rough_shift) AS second_shift",
        "coalesce(exact_spread * scale * scale, rough_spread) AS second_spread",
    )


def _with_frame_moments(seconds: DataFrame, frame: str, frame_length: int) -> DataFrame:
    """Add the frame's moments, mean and row count to each summary, as columns prefixed with ``frame``."""
    # A replica is placed at the last second whose frame includes it, and contributes to every second up to that one.
    replicated = with_sql_columns(
        seconds,
        {
            "_carried": "explode(if(timestamp IS NULL, array(false), array(false, true)))"
        },
    )
    block_expr = f"timestamp div {frame_length} - int(timestamp % {frame_length} < 0) + int(_carried)"
    bucketed = with_sql_columns(
        replicated, {"_at": f"pmod(timestamp, {frame_length})", "_block": block_expr}
    )

    asc_window = "PARTITION BY token, _block ORDER BY _at"
    desc_window = f"{asc_window} DESC"
    unbounded_window = (
        f"{desc_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    replica_value = "if(_carried, second_anchor, NULL)"
    # Anchor on the latest replica, which is in every tail, and the earliest original value, which is in every head.
    anchored = with_sql_columns(
        bucketed,
        {
            "tail_anchor": f"first({replica_value}, true) OVER ({unbounded_window})",
            "head_anchor": f"last(if(_carried, NULL, second_anchor), true) OVER ({unbounded_window})",
            "tail_rows": f"sum(if(_carried, second_rows, 0)) OVER ({desc_window})",
        },
    )
    moment_cols = {
        "weight": "second_weight",
        "shift": "second_shift",
        "spread": "second_spread",
    }
    tail_moments = running_moments(
        anchored, "tail", desc_window, replica_value, **moment_cols
    )
    head_moments = running_moments(
        tail_moments.filter("NOT _carried"),
        "head",
        asc_window,
        "second_anchor",
        **moment_cols,
    )

    mean_expr = f"try_divide(nvl(head_total, 0) + nvl(tail_total, 0), {frame}_weight)"
    return merge_moments(head_moments, frame, "head", "tail").selectExpr(
        *seconds.columns,
        *(f"{frame}_{field}" for field in ("weight", "anchor", "shift", "spread")),
        f"sum(second_rows) OVER ({asc_window}) + tail_rows AS {frame}_rows",
        f"if({frame}_spread = 0, {frame}_anchor, {mean_expr}) AS {frame}_mean",
    )
