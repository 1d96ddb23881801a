"""Exact cosine similarity self-join of embeddings using epsilon grid order.

See Böhm et al., "Epsilon Grid Order", SIGMOD 2001. Unit vectors that meet a cosine similarity threshold are within
a distance epsilon, as are their projections onto any orthonormal axes. Vectors are sorted by their cell in a grid of
width epsilon over the leading principal axes. The sorted sequence is self-joined by recursively splitting it into
intervals and pruning pairs whose bounding boxes are more than epsilon apart. Spark splits down to blocks of bounded
size, and each task continues the recursion on one pair of blocks.

Pruning effectiveness depends on the data. If no axis has a spread greater than epsilon, all block pairs are compared.
A vector is shuffled once per block pair it belongs to, so blocks are as large as comfortably fits in a task. Intervals
are also prefiltered in single precision before cosine similarities are computed in double precision.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.llm.batches import map_values, slices
from parwatch.operators.components import connected_components
from parwatch.operators.skew import join_null_safe
from parwatch.sources import scratch
from parwatch.sources.ordered import add_row_numbers

MIN_COSINE = 0.9
N_AXES = 8
# Target number of values per block: vector components (assuming the longest vector) plus projected coordinates.
BLOCK_NUMBERS = 2**20
MIN_BLOCK_ROWS = 4096

_LEAF_ROWS = 512
_FAN_OUT = 8
# Fit the principal axes on at most this many leading dimensions to bound the matrix collected to the driver.
_MAX_FITTED = 1024
# Prevents rounding errors from pruning a bounding box that is within range.
_TOLERANCE = 1e-9
# A point's first coordinate is its vector's dimension times this step, so different dimensions are never within range.
_LENGTH_STEP = 3.0


def link_similar_vectors(
    vectors: DataFrame,
    embedding: str = "embedding",
    *,
    vec_id: str = "vec_id",
    min_cosine: float = MIN_COSINE,
    n_axes: int = N_AXES,
    block_rows: int | None = None,
) -> DataFrame:
    """Cluster vectors by cosine similarity and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``; identical vectors are
    always linked. ``component_id`` is the smallest id in the connected component (null only if all ids are null), and
    rows with that id are marked as kept. Only vectors of the same dimension can be linked. Vectors that are null,
    empty or all zeros, or that contain a null, NaN or infinity, are never linked.
    """
    valid_vector = F.when(_is_valid_vector(F.col(embedding)), F.col(embedding))
    rows = vectors.select(F.col(vec_id).alias("id"), valid_vector.alias("vector"))
    grouped = rows.dropna(subset=["vector"]).groupBy("vector")
    reach = math.sqrt(2 - 2 * min_cosine + _TOLERANCE)
    with scratch.staged(
        grouped.agg(F.count("*").alias("copies"), F.min("id").alias("least")), "vectors"
    ) as distinct:
        ordered_vectors = with_grid_order(distinct, reach, n_axes, block_rows)

    def join_blocks(pair: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _TileJoin(tile.sort_by("position"), min_cosine, reach).run(
            *(block.as_py() for block in pair)
        )

    pairs = scratch.materialize(
        find_candidate_block_pairs(ordered_vectors, reach, n_axes), "block-pairs"
    )
    tile_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    tiles = tile_blocks.join(ordered_vectors.drop("least"), "block").groupBy(
        "left", "right"
    )
    edges = scratch.materialize(
        tiles.applyInArrow(join_blocks, "node BIGINT, other BIGINT, links BIGINT"),
        "links",
    )

    clustered = join_null_safe(
        rows, _assign_components(ordered_vectors, edges), ["vector"], "left"
    )
    component_id = F.coalesce("component_id", "id")
    return clustered.select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def with_grid_order(
    vectors: DataFrame, reach: float, n_axes: int, block_rows: int | None = None
) -> DataFrame:
    """Add each ``vector``'s projection onto the principal axes (``point``), grid order ``position`` and ``block``.

    By default, blocks are sized to hold ``BLOCK_NUMBERS`` values, with a minimum of ``MIN_BLOCK_ROWS`` rows.
    """
    max_dims = vectors.agg(F.max(F.array_size("vector"))).first()[0] or 1
    block_rows = block_rows or max(BLOCK_NUMBERS // (max_dims + n_axes), MIN_BLOCK_ROWS)
    project = partial(
        _project, _principal_axes(vectors, min(max_dims, _MAX_FITTED), n_axes)
    )
    projected = vectors.withColumn(
        "point", map_values(F.col("vector"), lambda: project, "ARRAY<DOUBLE>")
    )
    cell = F.transform("point", lambda coordinate: F.floor(coordinate / reach))
    return add_row_numbers(projected, [cell, "point"]).withColumn(
        "block", F.expr(f"(position - 1) div {block_rows}")
    )


def find_candidate_block_pairs(
    ordered_vectors: DataFrame, reach: float, n_axes: int
) -> DataFrame:
    """Find block pairs (``left <= right``) with bounding boxes within ``reach``, pruning distant intervals early."""
    dimensions = range(n_axes + 1)

    def compute_bounding_boxes(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        lower_bounds = F.array(*(F.min(F.col(low_col)[n]) for n in dimensions))
        upper_bounds = F.array(*(F.max(F.col(high_col)[n]) for n in dimensions))
        return df.groupBy(interval.alias("interval")).agg(
            lower_bounds.alias("low"), upper_bounds.alias("high")
        )

    def split_intervals(pairs: DataFrame, side: str, boxes: DataFrame) -> DataFrame:
        subintervals = F.explode(
            F.sequence(F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1)
        )
        return pairs.withColumn(side, subintervals).join(
            boxes.toDF(side, f"{side}_low", f"{side}_high"), side
        )

    blocks = scratch.materialize(
        compute_bounding_boxes(ordered_vectors, F.col("block"), "point", "point"),
        "boxes",
    )
    gaps = (
        f"greatest(left_low[{n}] - right_high[{n}], right_low[{n}] - left_high[{n}], 0)"
        for n in dimensions
    )
    is_candidate = (F.col("left") <= F.col("right")) & (
        sum(F.expr(gap) ** 2 for gap in gaps) <= reach**2
    )
    n_blocks, spans = blocks.count(), [1]
    while spans[-1] * _FAN_OUT < n_blocks:
        spans.append(spans[-1] * _FAN_OUT)
    pairs = ordered_vectors.sparkSession.range(1).selectExpr(
        "id AS left", "id AS right"
    )
    for span in reversed(spans):
        boxes = (
            compute_bounding_boxes(
                blocks, F.expr(f"`interval` div {span}"), "low", "high"
            )
            if span > 1
            else blocks
        )
        pairs = (
            split_intervals(split_intervals(pairs, "left", boxes), "right", boxes)
            .filter(is_candidate)
            .select("left", "right")
        )
        pairs = pairs.repartition(
            ordered_vectors.sparkSession.sparkContext.defaultParallelism,
            "left",
            "right",
        )
    return pairs


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda component: F.coalesce(F.abs(component) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda component: component != 0)


def _assign_components(ordered_vectors: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each distinct ``vector`` with at least one link."""
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = ordered_vectors.withColumnRenamed("position", "node").join(
        link_counts, "node", "left"
    )
    clustered = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", F.coalesce("other", "node")
    )
    linked = clustered.withColumn(
        "n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    ).filter("n_links > 0")
    linked = scratch.materialize(
        linked.select("vector", "least", "root", "n_links"), "linked"
    )
    component_ids = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    return join_null_safe(linked, component_ids, ["root"]).select(
        "vector", "n_links", "component_id"
    )


def _principal_axes(vectors: DataFrame, n_dims: int, n_axes: int) -> np.ndarray:
    """Return the leading eigenvectors of the normalized vectors' covariance as columns, zero-padded to ``n_axes``."""

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for chunk in (chunk for batch in batches for chunk in slices(batch["vector"])):
            augmented = np.column_stack(
                [np.ones(len(chunk)), _normalize_rows(chunk, n_dims)]
            )
            moments += augmented.T @ augmented
        indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch({"entry": indices, "moment": moments.flat[indices]})

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partition_moments, "entry BIGINT, moment DOUBLE"
    )
    indices, sums = partial_sums.groupBy("entry").sum("moment").toArrow().columns
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.flat[indices.to_numpy()] = sums.to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[1:, 0], moments[1:, 0]) / max(
        moments[0, 0], 1
    )
    axes = np.linalg.eigh(scatter, "L").eigenvectors[:, ::-1]
    return np.pad(axes, ((0, 0), (0, n_axes)))[:, :n_axes]


def _project(axes: np.ndarray, vectors: pa.Array) -> pa.Array:
    points = np.column_stack(
        [
            vectors.value_lengths().to_numpy() * _LENGTH_STEP,
            _normalize_rows(vectors, len(axes)) @ axes,
        ]
    )
    return pa.array(list(points), pa.list_(pa.float64()))


def _scaled_rows(vectors: pa.Array, min_dims: int = 1) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix, scaling each row by a power of two so squares don't overflow."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(lengths), lengths.max(initial=min_dims)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _normalize_rows(vectors: pa.Array, n_dims: int) -> np.ndarray:
    rows = _scaled_rows(vectors, n_dims)
    return rows[:, :n_dims] / np.linalg.norm(rows, axis=1, keepdims=True)


class _TileJoin:
    """Similarity join of two blocks. Tracks each row's link count and union-find root instead of storing pairs."""

    def __init__(self, tile: pa.Table, min_cosine: float, reach: float):
        self._min_cosine, self._reach = min_cosine, reach
        self._positions = tile["position"].to_numpy()
        self._blocks = tile["block"].to_numpy()
        self._copies = tile["copies"].to_numpy()
        self._points = (
            tile["point"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        self._rows = _scaled_rows(tile["vector"].combine_chunks())
        self._norms = np.linalg.norm(self._rows, axis=1)
        self._rough_units = (self._rows / self._norms[:, None]).astype(np.float32)
        # Lower the threshold by twice the worst-case float32 rounding error of a dot product of unit vectors.
        self._rough_cosine = min_cosine - (self._rows.shape[1] + 4) * float(
            np.finfo(np.float32).eps
        )
        self._links = np.zeros(len(tile), np.int64)
        self._roots = np.arange(len(tile))

    def run(self, left_block: int, right_block: int) -> pa.Table:
        left, right = (
            slice(*np.searchsorted(self._blocks, [block, block + 1]))
            for block in (left_block, right_block)
        )
        self._join(left, right)
        edges = pa.table(
            {
                "node": self._positions,
                "other": self._positions[self._roots],
                "links": self._links,
            }
        )
        return edges.filter(self._links > 0)

    def _join(self, left: slice, right: slice) -> None:
        left_points = self._points[left]
        right_points = self._points[right]
        gaps = np.maximum(
            left_points.min(axis=0) - right_points.max(axis=0),
            right_points.min(axis=0) - left_points.max(axis=0),
        )
        if np.linalg.norm(np.maximum(gaps, 0)) > self._reach:
            return
        if max(len(left_points), len(right_points)) <= _LEAF_ROWS:
            self._compare(left, right)
            return
        for left_part in _bisect_interval(left):
            for right_part in _bisect_interval(right):
                if left_part.start <= right_part.start:
                    self._join(left_part, right_part)

    def _compare(self, left: slice, right: slice) -> None:
        is_candidate = (
            self._rough_units[left] @ self._rough_units[right].T >= self._rough_cosine
        )
        if left == right:
            np.fill_diagonal(is_candidate, False)
        if not is_candidate.any():
            return
        left_idx = left.start + np.flatnonzero(is_candidate.any(axis=1))
        right_idx = right.start + np.flatnonzero(is_candidate.any(axis=0))
        cosines = self._rows[left_idx] @ self._rows[right_idx].T
        cosines /= np.outer(self._norms[left_idx], self._norms[right_idx])
        is_valid_pair = (left_idx[:, None] < right_idx) & (
            self._points[left_idx, :1] == self._points[right_idx, 0]
        )
        is_link = is_valid_pair & (cosines >= self._min_cosine)
        self._links[left_idx] += is_link @ self._copies[right_idx]
        self._links[right_idx] += np.einsum("i,ij->j", self._copies[left_idx], is_link)
        rows, columns = np.nonzero(
            is_link & (self._roots[left_idx, None] != self._roots[right_idx])
        )
        self._unite(left_idx[rows], right_idx[columns])

    def _unite(self, left_idx: np.ndarray, right_idx: np.ndarray) -> None:
        while (roots_differ := self._roots[left_idx] != self._roots[right_idx]).any():
            left_idx = self._roots[left_idx[roots_differ]]
            right_idx = self._roots[right_idx[roots_differ]]
            np.minimum.at(
                self._roots,
                np.maximum(left_idx, right_idx),
                np.minimum(left_idx, right_idx),
            )
            while (self._roots[self._roots] != self._roots).any():
                self._roots = self._roots[self._roots]


def _bisect_interval(interval: slice) -> list[slice]:
    midpoint = (interval.start + interval.stop) // 2
    is_leaf = interval.stop - interval.start <= _LEAF_ROWS
    return (
        [interval]
        if is_leaf
        else [slice(interval.start, midpoint), slice(midpoint, interval.stop)]
    )
