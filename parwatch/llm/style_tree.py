"""Extract the main text of web pages using a site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining", KDD 2003. The containers of a
host's pages are merged into one tree, with one node per path. A node's importance is how much its *presentation* (the
sequence of its children) or its *content* (its text blocks) varies across pages, measured as entropy normalized by the
maximum, where all pages differ. Low-importance subtrees are pruned from each page.

Entropy cannot detect boilerplate that differs on every page, such as reader comments or rotating ads, or any
boilerplate on a single-page host. Semantic markup is therefore used as a prior: containers marked as boilerplate have
zero importance, and those marked as the article are kept.

The tree is stored as rows and built by aggregation, so a host may have any number of pages. Pages with the same
containers share a *layout*, which is pruned only once.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from functools import partial

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.llm.batches import map_texts, map_values, make_elementwise_kernel
from parwatch.llm.columns import extract_host, pack_rows, unpack_rows, text_or_empty
from parwatch.llm.page_outline import ARTICLE, FURNITURE, UNMARKED, Outline
from parwatch.operators.skew import join_null_safe
from parwatch.sources import scratch

# A subtree is pruned if its importance is below this fraction of the importance of the page's main text.
MIN_IMPORTANCE = 0.6
# Minimum number of pages that must contain a node before repetition affects its importance.
MIN_PAGES = 3
# A text block that appears on this many pages carries no information, regardless of site size.
BOILERPLATE_PAGES = 16

# A node's presentation is weighted by 1 - _ATTENUATION ** (number of distinct styles).
_ATTENUATION = 0.9

_FEATURES_SCHEMA = """
    layout BIGINT,
    nodes ARRAY<STRUCT<node: BIGINT, parent: INT, role: INT>>,
    features ARRAY<STRUCT<node: BIGINT, feature: BIGINT, chars: BIGINT, plain_chars: BIGINT>>
"""
_BLOCKS_SCHEMA = "layout BIGINT, blocks ARRAY<STRUCT<container: INT, text: STRING>>"
_KEEP_MASK_TYPE = "ARRAY<BOOLEAN>"


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    url: str = "url",
    *,
    separator: str = "\n",
    min_importance: float = MIN_IMPORTANCE,
    min_pages: int = MIN_PAGES,
    trust_markup: bool = True,
) -> DataFrame:
    """Add a ``text`` column of the unpruned blocks, with character references decoded and whitespace collapsed.

    If ``trust_markup`` is false, pruning uses entropy only. Every row is returned, and null or textless HTML yields an
    empty string. Pages without a host are grouped into one site. Duplicate pages are each counted, but importance is
    relative to the page's main text, so a site consisting only of duplicates still keeps that text.
    """
    packed_df = pack_rows(
        pages,
        page=F.concat(
            text_or_empty(extract_host(url)), F.lit(" "), text_or_empty(html)
        ),
    )
    features_df = packed_df.select(
        _map_pages(_extract_features, _FEATURES_SCHEMA).alias("seen")
    ).select("seen.*")
    with scratch.staged(features_df, "outlines") as outlines_df:
        tree_df = _build_style_tree(outlines_df.select(F.inline("features")), min_pages)
        keep_masks_df = scratch.materialize(
            _prune_layouts(outlines_df, tree_df, min_importance, trust_markup),
            "layouts",
        )
    blocks_df = packed_df.select(
        "row", _map_pages(_read_blocks, _BLOCKS_SCHEMA).alias("read")
    ).select("row", "read.*")
    text = F.array_join(
        F.filter("blocks", lambda block: F.col("keeps")[block["container"]])["text"],
        separator,
    )
    return unpack_rows(
        join_null_safe(blocks_df, keep_masks_df, ["layout"], "left").withColumn(
            "text", text
        ),
        "text",
    )


def _map_pages(
    extract_fields: Callable[[Outline, list[int]], tuple], result_type: str
) -> Column:
    """Parse the ``page`` column (host, a space, then HTML) and call ``extract_fields`` on its outline and node keys."""

    def parse_page(page: str) -> tuple:
        host, _, html = page.partition(" ")
        outline, keys = Outline(html), [_hash(host)]
        for container in outline.containers[1:]:
            keys.append(_hash(container.step, keys[container.parent]))
        layout_hash = _hash(
            str(
                [
                    (key, container.role)
                    for key, container in zip(keys, outline.containers, strict=True)
                ]
            )
        )
        return layout_hash, *extract_fields(outline, keys)

    return map_texts(
        "page", make_elementwise_kernel(parse_page, result_type), result_type
    )


def _extract_features(outline: Outline, keys: list[int]) -> tuple[list, list]:
    """Return the page's nodes and their features: one zero-length style per node, plus each distinct text block."""
    nodes, features = [], {}
    for key, container in zip(keys, outline.containers, strict=True):
        nodes.append((key, container.parent, container.role))
        features[key, _hash(" ".join(container.children), 1)] = (0, 0)
    for block in outline.blocks:
        features[keys[block.container], _hash(block.text)] = (
            len(block.text),
            len(block.text) - block.link_chars,
        )
    return nodes, [
        (*feature, *char_counts) for feature, char_counts in features.items()
    ]


def _read_blocks(outline: Outline, _keys: list[int]) -> tuple[list]:
    return ([(block.container, block.text) for block in outline.blocks],)


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _build_style_tree(features_df: DataFrame, min_pages: int) -> DataFrame:
    """Compute each ``node``'s ``presentation`` and ``content`` importance (0 to 1) and its mean ``chars`` per page.

    A feature that appears on n of m pages has normalized information log(m / n) / log(m). Averaging this over styles,
    or over characters, gives their entropy normalized by log(m). For text, both counts are capped at
    ``BOILERPLATE_PAGES``; otherwise a large site's many boilerplate phrases would be mistaken for varied content. Link
    text carries no information.
    """
    feature_counts_df = features_df.groupBy("node", "feature").agg(
        F.count("*").alias("n"),
        F.sum("chars").alias("chars"),
        F.sum("plain_chars").alias("plain_chars"),
    )
    style_frequency = F.when(F.col("chars") == 0, F.col("n"))
    m = F.sum(style_frequency)

    def sum_information(weight: Column, max_pages: float = math.inf) -> Column:
        log_n, log_m = (
            F.log(F.least(page_count, F.lit(max_pages)))
            for page_count in (F.col("n"), m)
        )
        return F.sum(weight) - F.try_divide(F.sum(weight * log_n), log_m)

    presentation = F.when(
        m >= min_pages,
        (1 - _ATTENUATION ** F.count(style_frequency))
        * sum_information(style_frequency)
        / m,
    )
    informative_chars = F.when(
        m >= min_pages, sum_information(F.col("plain_chars"), BOILERPLATE_PAGES)
    )
    content = F.try_divide(
        F.coalesce(informative_chars, F.sum("plain_chars")), F.sum("chars")
    )
    # Round so that floating-point summation order cannot push a node across the threshold.
    return feature_counts_df.groupBy("node").agg(
        F.round(F.greatest(presentation, F.lit(0.0)), 9).alias("presentation"),
        F.round(F.greatest(content, F.lit(0.0)), 9).alias("content"),
        (F.sum("chars") / m).alias("chars"),
    )


def _prune_layouts(
    outlines_df: DataFrame,
    tree_df: DataFrame,
    min_importance: float,
    trust_markup: bool,
) -> DataFrame:
    """Return a ``keeps`` mask for each ``layout``, marking the containers whose text is retained."""
    layouts_df = outlines_df.select("layout", "nodes").dropDuplicates(["layout"])
    nodes_df = layouts_df.select("layout", F.posexplode("nodes")).select(
        "layout", "pos", "col.*"
    )
    role = F.col("role") if trust_markup else F.lit(UNMARKED).alias("role")
    scored_nodes = F.sort_array(
        F.collect_list(
            F.struct("pos", "parent", role, "presentation", "content", "chars")
        )
    )
    keep_mask = map_values(
        F.col("nodes"),
        make_elementwise_kernel(partial(_prune, min_importance), _KEEP_MASK_TYPE),
        _KEEP_MASK_TYPE,
    ).alias("keeps")
    return (
        join_null_safe(nodes_df, tree_df, ["node"])
        .groupBy("layout")
        .agg(scored_nodes.alias("nodes"))
        .select("layout", keep_mask)
    )


def _prune(min_importance: float, nodes: list[dict]) -> list[bool]:
    """Score subtrees bottom-up, then prune the low-importance ones top-down.

    A subtree's importance combines its presentation importance with the mean importance of its text. Ancestors of the
    main text or of a marked-up article are never pruned, but the text they contain directly is evaluated like a leaf.
    """
    char_counts = [0 if node["role"] == FURNITURE else node["chars"] for node in nodes]
    main_index = max(
        range(len(nodes)),
        key=lambda index: char_counts[index] * nodes[index]["content"],
    )
    threshold = min_importance * nodes[main_index]["content"]
    informative_chars = [
        size * node["content"] for size, node in zip(char_counts, nodes, strict=True)
    ]
    is_protected = defaultdict(bool, {main_index: True})
    keep_subtree = [True] * len(nodes)

    def is_important(node: dict, content: float) -> bool:
        return 1 - (1 - node["presentation"]) * (1 - content) >= threshold

    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        is_protected[index] |= node["role"] == ARTICLE
        keep_subtree[index] = is_protected[index] or is_important(
            node, informative_chars[index] / (char_counts[index] or 1)
        )
        is_protected[node["parent"]] |= is_protected[index]
        char_counts[node["parent"]] += char_counts[index]
        informative_chars[node["parent"]] += informative_chars[index]
    keep_mask = []
    for index, node in enumerate(nodes):
        keep_subtree[index] &= keep_subtree[node["parent"]]
        has_important_text = node["role"] == UNMARKED and is_important(
            node, node["content"]
        )
        keep_mask.append(
            keep_subtree[index] and (node["role"] == ARTICLE or has_important_text)
        )
    return keep_mask
