"""Mix data sources with weights that vary over a training run, using only DataFrame operations.

A schedule has the columns ``source``, ``time`` and ``weight``. A source's weight is linearly interpolated between
its rows and is 0 outside their time range. The area under this curve determines the source's share of the token
budget, and the cumulative area determines how many of those tokens should be consumed by a given time.

Each source's documents are concatenated in a seeded random order, once per epoch. A document's position is the time
at which the scheduled token count reaches its midpoint; sorting all documents by position gives the training order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parwatch.llm.columns import as_column, pack_rows, unpack_rows
from parwatch.sources import scratch

MAX_EPOCHS = 3

_SAMPLE_HASH_BITS = 52
_PLAN_COLUMNS = ("size", "source_size", "target", "taken", "positions")


def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column | str,
    *,
    source: str = "source",
    key: Sequence[str] = ("doc_id", "text"),
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add the sampling plan: ``size``, ``source_size``, ``target``, ``taken`` (tokens sampled) and ``positions``.

    ``budget`` tokens are allocated across sources, defaulting to the total token count. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to other sources by weight. Documents are
    sampled whole, once per position, so a source deviates from its target by at most half a document.

    All input rows are returned. Null is treated as a regular source, sources without a schedule get no tokens, and
    documents with a null or non-positive size are never sampled. Ordering is deterministic, based on a hash of the
    ``key`` columns and the seed; duplicate rows are treated as separate, consecutive documents.
    """
    rows = _assign_hash_buckets(docs, F.col(source), as_column(size), key, seed)
    with scratch.staged(
        rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices"
    ) as buckets:
        source_sizes = buckets.groupBy("source").agg(
            F.sum("slice_size").alias("source_size")
        )
        with scratch.staged(
            source_sizes.join(_integrate_schedule(schedule), "source", "left"),
            "sources",
        ) as sources:
            offsets = buckets.withColumn(
                "slice_start",
                _exclusive_running_sum("slice_size", ["source"], ["slice"]),
            )
            quotas = scratch.materialize(
                offsets.join(_with_targets(sources, budget, max_epochs), "source"),
                "quotas",
            )

    doc_offset = F.col("slice_start") + _exclusive_running_sum(
        "size", ["source", "slice"], ["draw", "tie_break"]
    )
    joined = rows.join(quotas, ["source", "slice"]).withColumn(
        "middle", doc_offset + F.col("size") / 2
    )
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    midpoints = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.col("middle")
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled,
        lambda midpoint: _invert_integral(midpoint / F.col("target") * F.col("area")),
    )
    plan = joined.withColumn("positions", positions).withColumn(
        "taken", F.array_size("positions") * F.col("size")
    )
    return unpack_rows(plan, *_PLAN_COLUMNS)


def training_order(
    plan: DataFrame, *, tie_break: str = "source", keep_unused: bool = False
) -> DataFrame:
    """Explode a ``plan_mix`` result to one row per sample, with ``epoch`` and ``position``, range-sorted by position.

    If ``keep_unused`` is true, unsampled documents are included at the end with both columns set to null.
    """
    explode_fn = F.posexplode_outer if keep_unused else F.posexplode
    document = F.struct("*").dropFields("positions").alias("row")
    samples = plan.select(
        document,
        F.col(tie_break).alias("tie_break"),
        explode_fn("positions").alias("epoch", "position"),
    )
    # Only unsampled documents tie on the first two sort keys; the partition id spreads them across tasks.
    salted = samples.withColumn("origin", F.spark_partition_id())
    return unpack_rows(
        salted.orderBy(F.asc_nulls_last("position"), "tie_break", "origin"),
        "epoch",
        "position",
    )


def _source_key(source: Column) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(source.cast("string").alias("name"))


def _assign_hash_buckets(
    docs: DataFrame, source: Column, size: Column, key: Sequence[str], seed: int
) -> DataFrame:
    """Add a sampling hash to each of the n rows and split the hash range into about sqrt(n) buckets.

    Computing running sums within and then across buckets limits each window to about sqrt(n) rows, even if all
    rows have the same source. Row order does not depend on the bucket boundaries.
    """
    n_buckets = math.isqrt(docs.count()) + 1
    rows = pack_rows(
        docs,
        source=_source_key(source),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), *key), 64 - _SAMPLE_HASH_BITS
        ),
        tie_break=F.hash(*key),
    )
    return rows.withColumn(
        "slice", F.expr(f"draw div {2**_SAMPLE_HASH_BITS // n_buckets + 1}")
    )


def _exclusive_running_sum(
    value_col: str, partition_by: list[str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Compute the ``area`` under each source's weight curve and its positive-area ``segments``, sorted by time."""
    time = F.col("time").cast("double")
    weight = F.col("weight").cast("double")
    is_valid = (F.abs(time) < math.inf) & (weight >= 0) & (weight < math.inf)
    validated_weight = F.when(is_valid, weight).otherwise(
        F.raise_error("A schedule needs finite times and weights from 0 up")
    )
    knots = schedule.groupBy(
        _source_key(F.col("source")).alias("source"), time.alias("time")
    )
    window = Window.partitionBy("source").orderBy("time")
    duration = F.lead("time").over(window) - F.col("time")
    next_weight = F.lead("weight").over(window)
    segment_cols = {
        "slope": (next_weight - weight) / duration,
        "area": (next_weight + weight) / 2 * duration,
    }
    segments = (
        knots.agg(F.max(validated_weight).alias("weight"))
        .withColumns(segment_cols)
        .filter("area > 0")
    )
    segment = F.struct(
        "time",
        "weight",
        "slope",
        _exclusive_running_sum("area", ["source"], ["time"]).alias("area_before"),
    )
    return (
        segments.withColumn("segment", segment)
        .groupBy("source")
        .agg(
            F.sum("area").alias("area"),
            F.sort_array(F.collect_list("segment")).alias("segments"),
        )
    )


def _with_targets(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Allocate the budget in proportion to area, redistributing the excess until no more sources reach their cap."""
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    area = F.coalesce("area", F.lit(0.0))
    capacity = F.col("source_size") * max_epochs
    tokens_per_area, n_capped = 0.0, -1
    while True:
        is_capped = area * tokens_per_area >= capacity
        totals = sources.agg(
            F.sum("source_size").alias("tokens"),
            F.count_if(is_capped).alias("n_full"),
            F.sum(F.when(is_capped, capacity).otherwise(0)).alias("placed"),
            F.sum(F.when(~is_capped, area)).alias("open_area"),
        ).first()
        if totals.n_full <= n_capped or not totals.open_area:
            return sources.withColumn(
                "target", F.least(area * tokens_per_area, capacity.cast("double"))
            )
        remaining_budget = (totals.tokens if budget is None else budget) - totals.placed
        tokens_per_area = remaining_budget / totals.open_area
        n_capped = totals.n_full


def _invert_integral(area: Column) -> Column:
    """Return the time at which the cumulative area of the row's ``segments`` reaches ``area``, which must be positive.

    Within a segment, area is quadratic in time. This form of the quadratic formula also handles a slope of 0.
    """

    def solve_for_time(segment: Column) -> Column:
        remaining_area = area - segment["area_before"]
        weight_at_time = F.sqrt(
            F.greatest(
                segment["weight"] ** 2 + 2 * segment["slope"] * remaining_area,
                F.lit(0.0),
            )
        )
        return segment["time"] + 2 * remaining_area / (
            segment["weight"] + weight_at_time
        )

    started_segments = F.filter(
        "segments", lambda segment: segment["area_before"] < area
    )
    return F.transform(F.slice(started_segments, -1, 1), solve_for_time)[0]
