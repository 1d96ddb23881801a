"""Test each stage of exact deduplication and the Bloom filter that selects candidate texts to re-read."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from parwatch.llm import sieve
from parwatch.llm.columns import collapse_whitespace
from parwatch.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from parwatch.session import overridden
from tests.compare import get_physical_plan
from tests.llm import texts


def collect_dedup_results(docs, *args) -> Counter:
    marked_df = mark_exact_duplicates(docs, *args)
    return Counter(
        map(
            tuple, marked_df.select("doc_id", "keep_id", "group_size", "kept").collect()
        )
    )


@pytest.mark.parametrize("sieve_words", ["1", str(sieve.MAX_WORDS)])
def test_texts_sharing_only_length_or_prefix_are_not_duplicates(spark, sieve_words):
    prefix = "s" * 5000
    rows = [
        (9, prefix + "a"),
        (7, prefix + "a"),
        (8, prefix + "b"),
        (1, "t" + prefix),
        (2, prefix),
    ]
    with overridden(spark, {sieve.MAX_WORDS_SETTING: sieve_words}):
        actual = collect_dedup_results(texts.make_documents(spark, rows))
    assert actual == Counter(
        [
            (9, 7, 2, False),
            (7, 7, 2, True),
            (8, 8, 1, True),
            (1, 1, 1, True),
            (2, 2, 1, True),
        ]
    )


def test_whitespace_is_collapsed_but_not_trimmed(spark):
    rows = enumerate(
        ["a b", "a \t\r\n\x0b\x0cb", " a b", "\n\na b", "a\xa0b", "A b", None, "", " "]
    )
    keep_ids = {
        row[0]: row[1]
        for row in collect_dedup_results(
            texts.make_documents(spark, rows), collapse_whitespace("text")
        )
    }
    assert keep_ids == dict(enumerate([0, 0, 2, 2, 4, 5, 6, 6, 8]))


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs = texts.make_documents(
        spark, [*texts.make_edge_case_rows(), (None, "no id"), (None, "no id")]
    )
    unique_rows = [
        (doc_id, doc_id, 1, True)
        for doc_id in (3, None, None, 5, 5, 6, -(2**63), 2**63 - 1)
    ]
    empty_text_rows = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    duplicate_rows = [
        (doc_id, doc_id, 2, is_kept)
        for doc_id in (4, None)
        for is_kept in (True, False)
    ]
    assert collect_dedup_results(docs) == Counter(
        unique_rows + empty_text_rows + duplicate_rows
    )
    assert drop_exact_duplicates(docs).count() == 11


def test_skewed_duplicate_group(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    summary_df = (
        mark_exact_duplicates(docs)
        .groupBy("group_size")
        .agg(F.count_if("kept"), F.min("keep_id"))
    )
    assert sorted(map(tuple, summary_df.collect())) == [(1, 20_000, 0), (10_000, 1, 1)]


def test_empty_input_and_conflicting_columns(spark):
    assert not collect_dedup_results(texts.make_documents(spark, []))
    docs = texts.with_conflicting_columns(
        texts.make_documents(spark, [(1, "a"), (2, "a")])
    )
    marked_df = mark_exact_duplicates(docs)
    texts.assert_conflicting_columns_preserved(marked_df, "kept", "keep_id")
    assert "Python" not in get_physical_plan(marked_df)
    assert drop_exact_duplicates(docs).collect() == docs.filter("doc_id = 1").collect()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS id")
    is_key = "id % 10 = 0 OR id IS NULL"
    bloom_filter = sieve.BloomFilter(df.filter(is_key), "id")
    assert bloom_filter.stopped(df).filter(is_key).isEmpty()
    assert (
        5000
        <= bloom_filter.passed(df).count()
        == 50_000 - bloom_filter.stopped(df).count()
        < 5500
    )


def test_joins_are_exact_with_saturated_bloom_filter(spark):
    df = spark.range(3000)
    keys_df = df.filter("id % 3 = 0")
    with overridden(spark, {sieve.MAX_WORDS_SETTING: "2"}):
        assert sieve.bloom_semi_join(df, keys_df, "id").count() == 1000
        assert sieve.bloom_anti_join(df, keys_df, "id").count() == 2000
