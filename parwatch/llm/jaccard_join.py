"""Exact Jaccard similarity self-join of documents over word shingles, using parity sketches.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Nodes are joined on their sketch blocks within each size band (see ``parity_sketch``). Each node drops as many of
   its most frequent blocks as the pigeonhole principle allows, so shared boilerplate does not generate candidates.
3. Nodes that still share a block are partitioned into *cells* of bounded size, co-locating similar nodes. Candidate
   pairs are never materialized: a task receives the texts of two cells and returns the components to merge.
4. Each cell is first compared with only one other cell per block, which connects a large cluster of near-duplicates
   in linear time. After that, cells are compared only where their nodes are still in different components.

Shingles are identified by their 64-bit hashes.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parwatch.llm.batches import map_texts
from parwatch.llm.columns import pack_rows, text_or_empty
from parwatch.llm.parity_sketch import band_keys, merge_similar, shingle_sets
from parwatch.llm.shared_keys import find_shared_keys
from parwatch.llm.sieve import BloomFilter, bloom_semi_join, bloom_anti_join
from parwatch.operators.components import connected_components
from parwatch.operators.skew import join_null_safe
from parwatch.sources import scratch

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Upper bounds on the average number of nodes and shingles per cell.
CELL_NODES = 256
CELL_SHINGLES = 2**18

_SKETCH_SCHEMA = "n_shingles BIGINT, digest BINARY, spares ARRAY<INT>, n_keys BIGINT, keys ARRAY<ARRAY<BIGINT>>"


def jaccard_components(
    docs: DataFrame,
    text: str = "text",
    *,
    doc_id: str = "doc_id",
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    cell_nodes: int = CELL_NODES,
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_shingles``, ``component_id`` and ``component_size``.

    Two rows are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``percent`` percent.
    ``component_id`` is the smallest id in the connected component (null only if all ids are null). A text with fewer
    than ``width`` words has one shingle. A text that is null or has no words has no shingles and is never linked;
    all other duplicate rows are linked to each other.
    """
    members = _find_components(
        _with_locator(docs, text, doc_id), width, percent, cell_nodes
    )
    id_cols = F.col("locator.id").alias(doc_id), F.col("least.id").alias("component_id")
    return members.select(id_cols[0], "n_shingles", id_cols[1], "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    *,
    doc_id: str = "doc_id",
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    cell_nodes: int = CELL_NODES,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each ``jaccard_components`` cluster, with its original columns."""
    located = _with_locator(docs, text, doc_id)
    members = _find_components(located, width, percent, cell_nodes).filter(
        "component_size > 1"
    )
    is_canonical = F.col("locator") == F.col("least").dropFields("is_nameless")
    duplicates = (
        members.groupBy("locator", is_canonical.alias("is_least"))
        .count()
        .filter("NOT is_least OR count > 1")
    )
    duplicates = scratch.materialize(duplicates, "contested")
    rows = located.drop("text")
    # Rows with the same id and text can only be distinguished by their other columns.
    tied = bloom_semi_join(rows, duplicates.filter("is_least"), "locator").groupBy(
        "locator"
    )
    canonical_rows = tied.agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return (
        bloom_anti_join(rows, duplicates, "locator")
        .unionByName(canonical_rows)
        .select("row.*")
    )


def _with_locator(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Pack rows with a ``locator`` join key that identifies them across scans, even with null or duplicate ids."""
    locator = F.struct(
        F.col(doc_id).alias("id"), F.xxhash64(text_or_empty(text)).alias("text_hash")
    )
    return pack_rows(docs, locator=locator, text=text_or_empty(text))


def _find_components(
    located: DataFrame, width: int, percent: int, cell_nodes: int
) -> DataFrame:
    """Return each row's ``locator`` and ``n_shingles``, with its component's smallest locator (``least``) and size."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent between 1 and 100")
    with _build_sketches(located, width, percent) as (members, probes), _assign_cells(
        probes, members, cell_nodes
    ) as cells:
        cell_groups = (
            probes.join(cells, "node")
            .groupBy("key", "cell")
            .agg(_collect_cell_nodes().alias("guest"))
            .drop("cell")
        )
        cell_pairs = join_null_safe(
            cell_groups,
            cell_groups.groupBy("key").agg(F.min("guest").alias("host")),
            ["key"],
        )
        candidates = (
            BloomFilter(cells, "locator")
            .passed(located)
            .select("locator", "text")
            .dropDuplicates(["locator"])
        )
        texts = candidates.join(cells, "locator").select(
            "node", F.make_valid_utf8("text").alias("text")
        )
        with scratch.staged(cell_pairs, "meetings") as cell_pairs, scratch.staged(
            texts, "texts"
        ) as texts:
            node_roots = _link_similar_nodes(cell_pairs, texts, width, percent)
    clustered = _with_component(members, node_roots)
    sort_key = F.struct(F.isnull("locator.id").alias("is_nameless"), "locator.*")
    components = clustered.groupBy("component").agg(
        F.min(sort_key).alias("least"), F.count("*").alias("component_size")
    )
    return join_null_safe(clustered, components, ["component"])


@contextmanager
def _build_sketches(
    located: DataFrame, width: int, percent: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield all rows with their ``node``, and the probes: the (``key``, ``node``) pairs used to find candidates."""
    sketch = map_texts(
        "text", lambda: partial(_sketch_texts, width, percent), _SKETCH_SCHEMA
    ).alias("sketch")
    numbered = located.select("locator", sketch).select(
        "*", F.monotonically_increasing_id().alias("serial")
    )
    with ExitStack() as stack:
        with scratch.staged(
            numbered.select("serial", "locator", "sketch.*"), "sketches"
        ) as sketches:
            members = scratch.materialize(_with_nodes(sketches.drop("keys")), "members")
            nodes = members.filter("serial = node")
            n_keys, n_bands = nodes.selectExpr(
                "nvl(sum(n_keys), 0)", "greatest(max(array_size(spares)), 1)"
            ).first()
            distinct = bloom_anti_join(
                sketches.select("serial", "keys"),
                members.filter("serial <> node"),
                "serial",
            )
            shared_keys = find_shared_keys(
                _explode_bands(distinct, "keys", n_bands), n_keys
            )
            shared_keys = stack.enter_context(scratch.staged(shared_keys, "shared"))
        required_keys = _drop_spare_keys(
            shared_keys, _explode_bands(nodes, "spares", n_bands)
        )
        required_keys = stack.enter_context(scratch.staged(required_keys, "needed"))
        yield members, stack.enter_context(
            scratch.staged(
                join_null_safe(
                    required_keys, _deduplicate_shared_keys(required_keys), ["key"]
                ),
                "probes",
            )
        )


def _sketch_texts(width: int, percent: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, width)
    doc_bands = [list(band_keys(shingles, percent)) for shingles in sets]
    fields = {
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "spares": pa.array(
            [[n_spare for _, n_spare in bands] for bands in doc_bands],
            pa.list_(pa.int32()),
        ),
        "n_keys": pa.array(
            [sum(len(keys) for keys, _ in bands) for bands in doc_bands], pa.int64()
        ),
        "keys": pa.array(
            [[keys for keys, _ in bands] for bands in doc_bands],
            pa.list_(pa.list_(pa.int64())),
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _with_nodes(sketches: DataFrame) -> DataFrame:
    """Add ``node``, the smallest ``serial`` among rows with the same shingle set. Each empty set gets its own node."""
    min_row_ids = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("serial").alias("first"))
    )
    joined = join_null_safe(sketches, min_row_ids, ["digest"], "left")
    return joined.withColumn("node", F.coalesce("first", "serial")).drop(
        "digest", "first"
    )


def _explode_bands(nodes: DataFrame, array_col: str, n_bands: int) -> DataFrame:
    """Explode to one row per node and band, adding an ``owner`` id that encodes both."""
    exploded = nodes.select(
        F.col("serial").alias("node"), F.posexplode(array_col).alias("band", array_col)
    )
    return exploded.withColumn("owner", F.col("node") * n_bands + F.col("band"))


def _drop_spare_keys(shared_keys: DataFrame, sketches: DataFrame) -> DataFrame:
    with_counts = join_null_safe(
        shared_keys, shared_keys.groupBy("key").count(), ["key"]
    ).join(sketches, "owner")
    frequency_window = Window.partitionBy("owner").orderBy(F.desc("count"), "key")
    return (
        with_counts.withColumn("rank", F.row_number().over(frequency_window))
        .filter("rank > spares")
        .select("key", "node")
    )


def _deduplicate_shared_keys(required_keys: DataFrame) -> DataFrame:
    """Return one ``key`` per distinct set of two or more nodes sharing a key, with its smallest node (``least``)."""
    aggregates = (
        F.min("node").alias("least"),
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("nodes"),
    )
    buckets = required_keys.groupBy("key").agg(*aggregates).filter("size > 1")
    return (
        buckets.groupBy("least", "nodes").agg(F.min("key").alias("key")).drop("nodes")
    )


def _assign_cells(
    probes: DataFrame, members: DataFrame, cell_nodes: int
) -> AbstractContextManager[DataFrame]:
    """Stage each candidate node's ``locator`` and ``cell``, grouping by the smallest node it shares a key with."""
    weight = F.greatest(
        F.col("n_shingles") / CELL_SHINGLES, F.lit(1 / cell_nodes)
    ).alias("weight")
    nodes = members.filter("serial = node").select("node", "locator", weight)
    anchored = (
        probes.groupBy("node").agg(F.min("least").alias("anchor")).join(nodes, "node")
    )
    cell_counts = anchored.groupBy("anchor").agg(
        F.ceil(F.sum("weight")).alias("n_cells")
    )
    cell = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), "n_cells")).alias("cell")
    return scratch.staged(
        join_null_safe(anchored, cell_counts, ["anchor"]).select(
            "node", "locator", cell
        ),
        "cells",
    )


def _link_similar_nodes(
    initial_pairs: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Map each linked ``node`` to its component's smallest node, comparing against each key's smallest cell first."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        new_labels = merge_similar(
            shingle_sets(tile["text"].combine_chunks(), width), old_labels, percent
        )
        components, first_idx = np.unique(old_labels, return_index=True)
        return pa.table({"node": components, "other": new_labels[first_idx]}).filter(
            components != new_labels[first_idx]
        )

    def verify_candidates(tile_nodes: DataFrame, node_texts: DataFrame) -> DataFrame:
        return (
            tile_nodes.join(node_texts, "node")
            .groupBy("tile")
            .applyInArrow(compare_tile, "node BIGINT, other BIGINT")
        )

    node_roots = connected_components(
        verify_candidates(
            _explode_tile_nodes(initial_pairs).withColumn("component", F.col("node")),
            texts,
        )
    )
    cross_cell_pairs = initial_pairs.filter("guest.cell <> host.cell")
    candidates = cross_cell_pairs.select(
        "key", "guest.cell", F.explode("guest.nodes").alias("node")
    )
    with scratch.staged(
        _with_component(candidates, node_roots), "guests"
    ) as candidates:
        tile_nodes = scratch.materialize(
            _with_component(
                _explode_tile_nodes(_remaining_comparisons(candidates)), node_roots
            ),
            "seats",
        )
    edges = scratch.materialize(
        verify_candidates(tile_nodes, BloomFilter(tile_nodes, "node").passed(texts)),
        "links",
    )
    return (
        node_roots
        if edges.isEmpty()
        else connected_components(node_roots.unionByName(edges))
    )


def _explode_tile_nodes(cell_pairs: DataFrame) -> DataFrame:
    """Return one row per ``tile`` (a pair of cells) and ``node`` to be compared in that tile."""
    distinct_nodes = F.array_distinct(
        F.flatten(F.concat(F.collect_set("host.nodes"), F.collect_set("guest.nodes")))
    )
    tile = F.array(
        F.least("host.cell", "guest.cell"), F.greatest("host.cell", "guest.cell")
    ).alias("tile")
    return (
        cell_pairs.groupBy(tile)
        .agg(distinct_nodes.alias("nodes"))
        .select("tile", F.explode("nodes").alias("node"))
    )


def _remaining_comparisons(candidates: DataFrame) -> DataFrame:
    """For each key, pair the nodes outside its largest component with the nodes of every other cell."""
    sizes = candidates.groupBy("key", "component").count()
    largest = sizes.groupBy("key").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    is_unmerged = (F.col("component") != F.col("largest")).alias("is_stray")
    cell_groups = (
        join_null_safe(candidates, largest, ["key"])
        .groupBy("key", "cell", is_unmerged)
        .agg(_collect_cell_nodes().alias("host"))
    )
    unmerged = cell_groups.filter("is_stray").select(
        "key", F.col("host").alias("guest")
    )
    return join_null_safe(cell_groups, unmerged, ["key"]).filter(
        "if(is_stray, host.cell < guest.cell, host.cell <> guest.cell)"
    )


def _collect_cell_nodes() -> Column:
    """Return an aggregate expression that builds a struct of the cell and its sorted nodes."""
    return F.struct("cell", F.sort_array(F.collect_list("node")).alias("nodes"))


def _with_component(df: DataFrame, node_roots: DataFrame) -> DataFrame:
    return (
        join_null_safe(df, node_roots, ["node"], "left")
        .withColumn("component", F.coalesce("other", "node"))
        .drop("other")
    )
