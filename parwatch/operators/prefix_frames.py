"""Trailing window frames computed as differences of prefix sums, using one shuffle, one sort and one window.

Spark re-aggregates a sliding frame for every row, but updates a running sum in constant time. A frame's sums are
the running sums at its end minus those before its start. With doubles, that subtraction would leave rounding error
where a constant frame needs exactly 0, so ``exact_sums`` is used instead.

Each token's history is partitioned into spans of several frame lengths. Rows near the end of a span are replicated
into the next as lookback, so spans are independent and a long history is distributed across many tasks.

A hot token's spans are further split into slots that repeat every frame length: for a 24-hour frame, the same five
minutes of each day. A frame starts and ends in the same slot, and one pre-aggregated row covers everything in between.
"""

import math
from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.functions.bands import DEVIATION_SQL
from parwatch.functions.clock import period_index, utc_date
from parwatch.functions.columns import with_sql_columns
from parwatch.functions.predicates import null_safe_isin
from parwatch.operators import exact_sums
from parwatch.operators.skew import join_null_safe, profile_keys, exceeds_group_limit

_FRAMES_PER_SPAN = 7
_SLOTS_PER_FRAME = 288
_MAX_TIMESTAMP = 2**63 - 1
_TOKEN_SECOND_KEYS = ("token", "timestamp")
_WINDOW_KEYS = ("token", "_span", "_lane")


def span_index(timestamp: Column, frames: Mapping[str, int]) -> Column:
    """Return the index of the span containing a timestamp. A token's rows in one span go to the same task."""
    return period_index(timestamp, _FRAMES_PER_SPAN * max(frames.values()))


def find_slottable_tokens(
    prices: DataFrame, frames: Mapping[str, int], hot_tokens: set
) -> set:
    """Return the hot tokens whose slots each fit in one task. Counts their rows eagerly."""
    frame_seconds = max(frames.values())
    if (
        not hot_tokens
        or frame_seconds < _SLOTS_PER_FRAME
        or frame_seconds != min(frames.values())
    ):
        return set()
    timestamp = F.col("timestamp")
    # A frame can include slots from up to two spans.
    overflows_count = F.count("*") * 2 * _SLOTS_PER_FRAME >= exact_sums.COUNT_LIMIT
    overflows_timestamp = F.bool_or(
        ~timestamp.between(-_MAX_TIMESTAMP // 2, _MAX_TIMESTAMP // 2)
    )
    is_ineligible = exceeds_group_limit(prices) | overflows_count | overflows_timestamp
    slot_keys = [span_index(timestamp, frames), _slot_index(frame_seconds)]
    _, (ineligible,) = profile_keys(
        prices.filter(null_safe_isin("token", hot_tokens)),
        "token",
        [is_ineligible],
        slot_keys,
    )
    return set() if ineligible is None else hot_tokens - ineligible


def with_frames(
    prices: DataFrame,
    frames: Mapping[str, int],
    tasks: int | None = None,
    slotted: Collection = (),
    by_day: bool = False,
) -> DataFrame:
    """Compute ``rolling.with_frames`` for tokens whose deviations are all smaller than ``exact_sums.VALUE_LIMIT``.

    ``tasks`` sets the window's parallelism; by default Spark chooses it. With ``by_day``, each of those ``tasks``
    receives days from only one span. The ``slotted`` tokens come from ``find_slottable_tokens``.
    """
    allocation = (
        _allocate_tasks_by_span(prices, frames, tasks) if by_day and tasks else None
    )
    df = _split_into_slots(prices, max(frames.values()), slotted) if slotted else prices
    # Sort before adding the digit columns, so that only narrow rows are shuffled and sorted.
    sorted_df = exact_sums.with_digits(
        _partition_by_span(df, frames, tasks, allocation), DEVIATION_SQL
    )
    if slotted:
        terms = {
            part: f"coalesce(_between.{part}, {term})"
            for part, term in exact_sums.row_term_exprs().items()
        }
        flagged = with_sql_columns(
            sorted_df,
            {"_is_price": "_between IS NULL"}
            | {f"_term{part}": terms[part] for part in terms},
        )
        windowed = _with_frame_sums(
            flagged, frames, {part: f"sum(_term{part})" for part in terms}
        ).filter("_is_price")
    else:
        windowed = _with_frame_sums(
            sorted_df, frames, exact_sums.sum_aggregate_exprs("")
        )
    for frame in frames:
        windowed = exact_sums.with_statistics(windowed, frame, DEVIATION_SQL)
    return windowed.select(*prices.columns, *_statistic_column_names(frames))


def with_frames_by_second(
    prices: DataFrame, frames: Mapping[str, int], tasks: int | None = None
) -> DataFrame:
    """Compute results bit-identical to ``with_frames``, under the same value limit but for any polling frequency.

    Rows are pre-aggregated per second before the shuffle, a single window runs over those sums, and the results are
    joined back to the rows on token and timestamp.
    """
    sum_exprs = exact_sums.sum_aggregate_exprs("", large=True)
    by_second = exact_sums.with_digits(prices, DEVIATION_SQL).groupBy(
        *_TOKEN_SECOND_KEYS
    )
    per_second = by_second.agg(
        *(
            F.expr(aggregate).alias(f"second{part}")
            for part, aggregate in sum_exprs.items()
        )
    )
    sums = _with_frame_sums(
        _partition_by_span(per_second, frames, tasks),
        frames,
        {part: f"sum(second{part})" for part in sum_exprs},
    )
    for frame in frames:
        sums = exact_sums.with_moments(sums, frame, large=True)
    joined = join_null_safe(prices, sums, _TOKEN_SECOND_KEYS)
    for frame in frames:
        joined = exact_sums.with_offset(joined, frame, DEVIATION_SQL, large=True)
    return joined.select(*prices.columns, *_statistic_column_names(frames))


def _slot_index(frame_seconds: int) -> Column:
    return F.expr(
        f"int(pmod(timestamp, {frame_seconds}) div {_slot_seconds(frame_seconds)})"
    )


def _slot_seconds(frame_seconds: int) -> int:
    return math.ceil(frame_seconds / _SLOTS_PER_FRAME)


def _split_into_slots(
    prices: DataFrame, frame_seconds: int, slotted: Collection
) -> DataFrame:
    """Assign each slot of the ``slotted`` tokens its own window partition, keyed by ``_lane``.

    A summary row is inserted one second before each occurrence of a slot, holding the sums ``_between`` that occurrence
    and the previous one. It falls in every frame that ends in this occurrence, and in no other frame of its partition.
    """
    is_slotted = null_safe_isin("token", slotted)
    sum_exprs = exact_sums.sum_aggregate_exprs("")
    lookback = {"reach": frame_seconds - 1}
    slot_start = F.expr(
        f"timestamp - pmod(timestamp, {frame_seconds}) % {_slot_seconds(frame_seconds)}"
    ).alias("timestamp")
    timestamped = exact_sums.with_digits(
        prices.filter(is_slotted & F.isnotnull("timestamp")), DEVIATION_SQL
    )
    per_slot = timestamped.groupBy("token", slot_start).agg(
        *(F.expr(sum_exprs[part]).alias(f"turn{part}") for part in sum_exprs)
    )
    sums = _with_frame_sums(
        _partition_by_span(per_slot, lookback, None),
        lookback,
        {part: f"sum(turn{part})" for part in sum_exprs},
    )
    gap_summaries = sums.select(
        "token",
        _slot_index(frame_seconds).alias("_lane"),
        (F.col("timestamp") - 1).alias("timestamp"),
        F.struct(
            *(F.expr(f"reach{part} - turn{part}").alias(part) for part in sum_exprs)
        ).alias("_between"),
    )
    keyed_prices = prices.withColumn(
        "_lane", F.when(is_slotted, _slot_index(frame_seconds))
    )
    return keyed_prices.unionByName(gap_summaries, allowMissingColumns=True)


def _overlapping_span_range(
    timestamp: Column, frames: Mapping[str, int]
) -> tuple[Column, Column]:
    """Return the first and last spans whose frames include a timestamp."""
    max_seconds = max(frames.values())
    last_span = span_index(
        F.least(timestamp, F.lit(_MAX_TIMESTAMP - max_seconds)) + max_seconds, frames
    )
    return span_index(timestamp, frames), last_span


def _allocate_tasks_by_span(
    prices: DataFrame, frames: Mapping[str, int], tasks: int
) -> dict[int | None, int]:
    """Allocate roughly ``tasks`` tasks to spans with valid dates, by row count. The None key covers all other spans."""
    timestamp = F.col("timestamp")
    has_valid_date = utc_date(timestamp).isNotNull()
    span_bounds = [
        F.when(has_valid_date, span)
        for span in _overlapping_span_range(timestamp, frames)
    ]
    span_sizes = Counter({None: 1})
    for first_span, last_span, row_count in (
        prices.groupBy(*span_bounds).count().collect()
    ):
        span_sizes.update(dict.fromkeys((first_span, last_span), row_count))
    total_rows = span_sizes.total()
    return {
        span: math.ceil(tasks * row_count / total_rows)
        for span, row_count in span_sizes.most_common()
    }


def _repartition_by_allocation(
    df: DataFrame, allocation: Mapping[int | None, int]
) -> DataFrame:
    """Distribute each span's window partitions across the tasks allocated to it."""
    task_ranges, tasks = {}, 0
    for span, span_tasks in allocation.items():
        task_ranges[span] = f"named_struct('first', {tasks}, 'size', {span_tasks})"
        tasks += span_tasks
    default_range = task_ranges.pop(None)
    map_entries = ", ".join(
        f"{span}L, {range_sql}" for span, range_sql in task_ranges.items()
    )
    task_range = F.expr(
        f"coalesce(try_element_at(map({map_entries}), _span), {default_range})"
        if task_ranges
        else default_range
    )
    slot = F.zeroifnull("_lane") if "_lane" in df.columns else F.lit(0)
    partition_id = task_range["first"] + F.pmod(
        F.hash("token", slot), task_range["size"]
    )
    # A window reuses this shuffle only if it is on one of its keys, so encode the partition ID as _lane modulo tasks.
    return df.withColumn("_lane", slot * tasks + partition_id).repartitionById(
        tasks, "_lane"
    )


def _partition_by_span(
    df: DataFrame,
    frames: Mapping[str, int],
    tasks: int | None,
    allocation: Mapping[int | None, int] | None = None,
) -> DataFrame:
    """Replicate rows to all spans whose frames include them, repartition, and sort by the overflow-safe time ``_at``."""
    replicated = df.withColumn(
        "_span",
        F.explode_outer(
            F.sequence(*_overlapping_span_range(F.col("timestamp"), frames))
        ),
    )
    if allocation:
        partitioned = _repartition_by_allocation(replicated, allocation)
    else:
        partitioned = (
            replicated.repartition(tasks, *_window_keys(replicated))
            if tasks
            else replicated.repartition(*_window_keys(replicated))
        )
    with_sort_key = with_sql_columns(
        partitioned,
        {"_at": f"timestamp + if(_span < 0, {max(frames.values()) + 1}, 0)"},
    )
    return with_sort_key.sortWithinPartitions(*_window_keys(with_sort_key), "_at")


def _window_keys(df: DataFrame) -> list[str]:
    return [key for key in _WINDOW_KEYS if key in df.columns]


def _with_frame_sums(
    sorted_df: DataFrame, frames: Mapping[str, int], aggregates: Mapping[str, str]
) -> DataFrame:
    window_sql = f"PARTITION BY {', '.join(_window_keys(sorted_df))} ORDER BY _at"
    sum_exprs = {
        f"{frame}{part}": _frame_sum_expr(aggregate, window_sql, seconds)
        for frame, seconds in frames.items()
        for part, aggregate in aggregates.items()
    }
    return with_sql_columns(sorted_df, sum_exprs).filter(
        F.col("_span").eqNullSafe(span_index(F.col("timestamp"), frames))
    )


def _statistic_column_names(frames: Mapping[str, int]) -> list[str]:
    return [
        f"{frame}_{field}"
        for frame in frames
        for field in ("rows", "count", "mean", "offset", "spread")
    ]


def _frame_sum_expr(aggregate: str, window_sql: str, seconds: int) -> str:
    preceding_sum = f"{aggregate} OVER ({window_sql} RANGE BETWEEN UNBOUNDED PRECEDING AND {seconds + 1} PRECEDING)"
    # Rows with a null timestamp are all peers, so they would otherwise count as preceding each other.
    return f"coalesce({aggregate} OVER ({window_sql}), 0L) - if(timestamp IS NULL, 0L, coalesce({preceding_sum}, 0L))"
