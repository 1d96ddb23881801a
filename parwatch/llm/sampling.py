"""Size-limited sampling of whole texts for training classifiers. Samples depend only on content, not on row order."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.llm.columns import text_or_empty


def sampling_columns(text_col: str) -> list[Column]:
    """Return the columns used for sampling: the content hash ``draw`` and the text size ``n_bytes``."""
    return [
        F.xxhash64(text_or_empty(text_col)).alias("draw"),
        F.octet_length(text_or_empty(text_col)).alias("n_bytes"),
    ]


def select_sample_hashes(
    distinct_hashes_df: DataFrame, max_rows: int, max_bytes: int
) -> list[int]:
    """Greedily select from the ``max_rows`` lowest hashes, skipping texts that would exceed ``max_bytes`` in total."""
    sample_hashes = []
    for row in distinct_hashes_df.orderBy("draw").take(max_rows):
        if row.n_bytes <= max_bytes:
            sample_hashes.append(row.draw)
            max_bytes -= row.n_bytes
    return sample_hashes


def get_sampled_texts(
    docs: DataFrame, text_col: str, sample_hashes: Iterable[int]
) -> DataFrame:
    """Return ``draw`` and ``text`` for the given hashes, deduplicated by hash."""
    hash_literals = ", ".join(f"{text_hash}L" for text_hash in sample_hashes)
    hashed_df = docs.select(
        *sampling_columns(text_col),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    return (
        hashed_df.filter(f"draw IN ({hash_literals})" if hash_literals else "false")
        .select("draw", "text")
        .dropDuplicates(["draw"])
    )
