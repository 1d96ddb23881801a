"""Exact deduplication by progressive refinement, using only DataFrame operations.

Documents are grouped by length, then by prefix hash where lengths match. Only the remaining duplicate candidates
are read again and hashed in full. The aggregations shuffle fingerprints, never document text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.llm.columns import unpack_rows, text_or_empty
from parwatch.llm.sieve import BloomFilter
from parwatch.operators.skew import join_null_safe
from parwatch.sources import scratch

PREFIX_BYTES = 256

_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def mark_exact_duplicates(
    docs: DataFrame,
    content: Column | str = "text",
    *,
    doc_id: str = "doc_id",
    carry: Sequence[Column | str] = ("*",),
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return each row's ``carry`` columns followed by ``keep_id``, ``group_size`` and ``kept``.

    Rows with equal ``content`` form a duplicate group, with null treated as empty. Exactly one row per group is
    marked as kept: the one with the smallest id, with nulls last and ties broken arbitrarily.
    """
    rows = docs.select(
        F.struct(*carry).alias("row"),
        F.col(doc_id).alias("id"),
        text_or_empty(content).alias("content"),
    )
    candidate_filter = _build_candidate_filter(rows, prefix_bytes)
    singleton_cols = {
        "keep_id": F.col("id"),
        "group_size": F.lit(1).cast("long"),
        "kept": F.lit(True),
    }
    unique = candidate_filter.stopped(rows).withColumns(singleton_cols)
    return unpack_rows(unique, *_RESULT_COLUMNS).union(
        unpack_rows(_mark_by_full_hash(candidate_filter.passed(rows)), *_RESULT_COLUMNS)
    )


def drop_exact_duplicates(
    docs: DataFrame, content: Column | str = "text", *, doc_id: str = "doc_id"
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with their original columns."""
    marked = mark_exact_duplicates(
        docs, content, doc_id=doc_id, carry=[F.struct("*").alias("document")]
    )
    return marked.filter("kept").select("document.*")


def _build_candidate_filter(df: DataFrame, prefix_bytes: int) -> BloomFilter:
    """Build a Bloom filter over the ids of rows whose length and prefix hash both match another row."""
    encoded = df.select("id", F.col("content").cast("binary").alias("content"))
    prefix_hash = F.xxhash64(F.substring("content", 1, prefix_bytes))
    fingerprints = encoded.select(
        "id", F.length("content").alias("length"), prefix_hash.alias("prefix_hash")
    )
    with scratch.staged(fingerprints, "fingerprints") as staged_fingerprints:
        same_length = _rows_with_duplicate_keys(staged_fingerprints, ["length"])
        same_prefix = _rows_with_duplicate_keys(same_length, ["length", "prefix_hash"])
        with scratch.staged(same_prefix.select("id"), "suspects") as candidate_ids:
            return BloomFilter(candidate_ids, "id")


def _rows_with_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    duplicate_keys = df.groupBy(*keys).count().filter("count > 1").select(*keys)
    return join_null_safe(df, duplicate_keys, keys, "left_semi")


def _mark_by_full_hash(df: DataFrame) -> DataFrame:
    """Mark duplicates by SHA-256. Rows are materialized first so that task retries cannot change generated row ids."""
    full_hash = F.unhex(F.sha2("content", 256)).alias("full_hash")
    row_id = F.monotonically_increasing_id().alias("serial")
    hashed = scratch.materialize(
        df.select("row", "id", full_hash, row_id), "full-hashes"
    )
    sort_key = F.struct(F.isnull("id").alias("is_nameless"), "id", "serial")
    groups = hashed.groupBy("full_hash").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    result_cols = {
        "keep_id": F.col("keeper.id"),
        "kept": F.col("keeper.serial") == F.col("serial"),
    }
    return join_null_safe(hashed, groups, ["full_hash"]).withColumns(result_cols)
