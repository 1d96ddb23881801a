"""Approximate nearest-neighbour search for tokens with similar price movements.

The search uses a random projection forest (Charikar, "Similarity Estimation Techniques from Rounding
Algorithms", 2002). Each tree sorts the profiles by their random-hyperplane LSH signatures, which tends to place
similar profiles close together, and compares them only within a leaf, a fixed-size batch of consecutive rows.
The cost is linear in the number of tokens, even if a third of them are duplicates.

Trees store profiles as float16, a quarter of their full size. Full-precision profiles are joined back only for
the final peers.

The number of trees is adaptive. At any scale, recall is measured against an exact search for a sample of
tokens, and the forest grows by 50% until it meets the recall target.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parwatch.learning.panel import Block, Panel, map_row_batches, build_profiles
from parwatch.operators.components import connected_components
from parwatch.operators.skew import join_null_safe
from parwatch.sources import scratch

log = logging.getLogger(__name__)

# A peer is a hit if its similarity is within this tolerance of the exact peer's. Recall is the fraction of hits.
PEER_SIMILARITY_TOLERANCE = 0.05
PEER_RECALL_TARGET = 0.96

# Tokens are linked at LINK_SIMILARITY. Group recall is the fraction of strongly similar pairs that share a group.
LINK_SIMILARITY = 0.9
STRONG_SIMILARITY = 0.95
GROUP_RECALL_TARGET = 0.998

LEAF_TOKENS = 1024

# Conservative upper bound on the similarity error caused by float16 rounding.
_ROUNDING_TOLERANCE = 0.002
_RECALL_SAMPLE_TOKENS = 512
_SIGNATURE_BITS = 48
_LEAVES_PER_TASK = 32
_PAIRS_SCHEMA = "token STRING, peer_token STRING, similarity DOUBLE"


def token_peers(
    prices: DataFrame, k: int = 3, leaf_size: int = LEAF_TOKENS
) -> DataFrame:
    """Return the approximate top ``k`` peers of each token that has a profile, with their exact similarity."""
    panel = build_profiles(prices)

    def find_leaf_peers(tokens: np.ndarray, matrix: np.ndarray) -> Mapping:
        return _top_k_pairs(tokens, matrix, tokens, matrix, k)

    peers = None
    for trees in _iter_tree_batches(panel, leaf_size):
        new_pairs = _search_leaves(
            panel, trees, leaf_size, find_leaf_peers, _PAIRS_SCHEMA
        )
        candidates = (
            new_pairs
            if peers is None
            else new_pairs.unionByName(peers.drop("position"))
        )
        peers = scratch.materialize(_rank_top_peers(candidates, k), "peers")
        if _peers_meet_recall_target(panel, peers, k):
            return _rank_top_peers(_with_exact_similarity(panel, peers), k)


def token_peer_groups(prices: DataFrame, leaf_size: int = LEAF_TOKENS) -> DataFrame:
    """Label each profiled token with the minimum token and size of its connected component in the similarity graph."""
    panel = build_profiles(prices)
    components = None
    for trees in _iter_tree_batches(panel, leaf_size):
        new_edges = _search_leaves(
            panel, trees, leaf_size, _links_in_leaf, "node STRING, other STRING"
        )
        components = connected_components(
            new_edges if components is None else new_edges.unionByName(components)
        )
        labelled = panel.table.join(
            components.withColumnRenamed("node", "token"), "token", "left"
        )
        grouped = labelled.withColumn("group_token", F.coalesce("other", "token"))
        if _groups_meet_recall_target(replace(panel, table=grouped)):
            members = grouped.select("token", "group_token")
            group_sizes = members.groupBy("group_token").agg(
                F.count("*").alias("group_size")
            )
            return join_null_safe(members, group_sizes, ["group_token"])


def _iter_tree_batches(panel: Panel, leaf_size: int) -> Iterator[range]:
    """Yield the tree IDs to add each round, starting with enough that strongly similar pairs likely share a leaf."""
    bit_collision_prob = 1 - math.acos(STRONG_SIMILARITY) / math.pi
    leaf_collision_prob = bit_collision_prob ** math.log2(
        1 + 4 * (panel.tokens + 1) / leaf_size
    )
    trees = range(
        math.ceil(math.log((1 - GROUP_RECALL_TARGET) / 10, 1 - leaf_collision_prob))
    )
    while True:
        log.info("Searching %d tokens with %d trees", panel.tokens, trees.stop)
        yield trees
        trees = range(trees.stop, math.ceil(1.5 * trees.stop))


def _search_leaves(
    panel: Panel,
    trees: range,
    leaf_size: int,
    compare: Callable[[np.ndarray, np.ndarray], Mapping],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on each leaf of the given trees, passing its tokens in ascending order and their profiles."""

    def compute_signatures(block: Block) -> Mapping:
        shape = block.matrix.shape[1], _SIGNATURE_BITS
        sign_bits = (
            block.matrix @ np.random.default_rng(tree).standard_normal(shape) > 0
            for tree in trees
        )
        signatures = np.stack(
            [bits @ (1 << np.arange(_SIGNATURE_BITS)) for bits in sign_bits], axis=1
        )
        # Serialize each profile so that it is copied to each tree as one value instead of element by element.
        serialized = [profile.tobytes() for profile in block.matrix.astype(np.float16)]
        return {
            "token": block.rows["token"],
            "profile": serialized,
            "signatures": signatures.tolist(),
        }

    def process_leaf(leaf: pa.Table) -> Mapping:
        # Deduplicate, because a leaf that spans two trees may contain the same token twice.
        tokens, first_indices = np.unique(leaf["token"].to_numpy(), return_index=True)
        return compare(
            tokens, _decode_profiles(leaf["profile"], np.float16)[first_indices]
        )

    hashed = panel.map_blocks(
        compute_signatures, "token STRING, profile BINARY, signatures ARRAY<BIGINT>"
    )
    exploded = hashed.select(
        "token", "profile", F.posexplode("signatures").alias("tree", "signature")
    )
    # Break signature ties differently in each tree so that a large set of duplicates gets overlapping leaves.
    sort_keys = "tree", "signature", F.xxhash64("token", F.col("tree") + trees.start)
    num_leaves = math.ceil(len(trees) * panel.tokens / leaf_size)
    parallelism = panel.table.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_leaves // 4, parallelism), num_leaves // _LEAVES_PER_TASK
    )
    return map_row_batches(
        exploded.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        ),
        process_leaf,
        schema,
        leaf_size,
    )


def _with_exact_similarity(panel: Panel, pairs: DataFrame) -> DataFrame:
    """Recompute each pair's similarity from the full-precision profiles."""

    def serialize_profiles(block: Block) -> Mapping:
        return {
            "token": block.rows["token"],
            "profile": [profile.tobytes() for profile in block.matrix],
        }

    def compute_similarity(rows: pa.Table) -> Mapping:
        similarity = np.vecdot(
            _decode_profiles(rows["profile"], float),
            _decode_profiles(rows["peer_profile"], float),
        )
        return {
            "token": rows["token"],
            "peer_token": rows["peer_token"],
            "similarity": similarity,
        }

    profiles = panel.map_blocks(serialize_profiles, "token STRING, profile BINARY")
    joined = join_null_safe(
        pairs, profiles.toDF("peer_token", "peer_profile"), ["peer_token"]
    ).join(profiles, "token")
    return map_row_batches(
        joined, compute_similarity, _PAIRS_SCHEMA, panel.block_tokens
    )


def _decode_profiles(serialized_profiles: pa.ChunkedArray, dtype: type) -> np.ndarray:
    values = np.frombuffer(b"".join(serialized_profiles.to_pylist()), dtype)
    return values.reshape(len(serialized_profiles), -1).astype(float)


def _top_k_pairs(
    tokens: np.ndarray,
    matrix: np.ndarray,
    candidates: np.ndarray,
    candidate_matrix: np.ndarray,
    k: int,
) -> Mapping:
    """Pair each token with at least its ``k`` most similar ``candidates``, excluding self-matches."""
    similarity = matrix @ candidate_matrix.T
    limit = min(k + 1, len(candidates))
    cols = np.argpartition(-similarity, limit - 1, axis=1)[:, :limit].ravel()
    rows = np.repeat(np.arange(len(tokens)), limit)
    mask = tokens[rows] != candidates[cols]
    return {
        "token": tokens[rows][mask],
        "peer_token": candidates[cols][mask],
        "similarity": similarity[rows, cols][mask],
    }


def _rank_top_peers(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy("token", "peer_token").agg(
        F.max("similarity").alias("similarity")
    )
    position = F.row_number().over(
        Window.partitionBy("token").orderBy(F.desc("similarity"), "peer_token")
    )
    ranked = deduplicated.select(
        "token", position.alias("position"), "peer_token", "similarity"
    )
    return ranked.filter(F.col("position") <= k)


def _links_in_leaf(tokens: np.ndarray, matrix: np.ndarray) -> Mapping:
    """Return one edge from each token to the minimum token of its connected component within the leaf."""
    adjacency = matrix @ matrix.T >= LINK_SIMILARITY + _ROUNDING_TOLERANCE
    roots = np.full(len(tokens), -1)
    for start in range(len(tokens)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return {"node": tokens, "other": tokens[roots]}


def _peers_meet_recall_target(panel: Panel, peers: DataFrame, k: int) -> bool:
    if panel.tokens < 2:
        return True
    sample = panel.sample(_RECALL_SAMPLE_TOKENS)
    queries = sample.column("token"), sample.matrix
    pairs = panel.map_blocks(
        lambda block: _top_k_pairs(*queries, block.column("token"), block.matrix, k),
        _PAIRS_SCHEMA,
    )
    ground_truth = _rank_top_peers(pairs, k).select(
        "token", "position", F.col("similarity").alias("best")
    )
    recall_expr = F.count_if(
        F.col("similarity") - _ROUNDING_TOLERANCE
        >= F.col("best") - PEER_SIMILARITY_TOLERANCE
    ) / F.count("*")
    recall = (
        ground_truth.join(peers, ["token", "position"], "left")
        .agg(recall_expr)
        .first()[0]
    )
    log.info("%.1f%% of the audited peers are close to the true ones", 100 * recall)
    return recall >= PEER_RECALL_TARGET and peers.count() == panel.tokens * min(
        k, panel.tokens - 1
    )


def _groups_meet_recall_target(grouped_panel: Panel) -> bool:
    if grouped_panel.tokens < 2:
        return True
    sample = grouped_panel.sample(_RECALL_SAMPLE_TOKENS)
    matrix = sample.matrix
    groups = sample.column("group_token")

    def count_pairs(block: Block) -> np.ndarray:
        sample_idx, peer_idx = np.nonzero(matrix @ block.matrix.T >= STRONG_SIMILARITY)
        return np.array(
            [
                len(sample_idx),
                np.sum(groups[sample_idx] == block.column("group_token")[peer_idx]),
            ]
        )

    # Subtract each sampled token's self-match.
    num_strong_pairs, num_same_group = grouped_panel.sum_blocks(count_pairs) - len(
        groups
    )
    log.info(
        "%d of %d audited strong pairs share a group", num_same_group, num_strong_pairs
    )
    return num_same_group >= GROUP_RECALL_TARGET * num_strong_pairs
