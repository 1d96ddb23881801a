"""Compare the parity-sketch join with a brute-force Python reference and check the bounds that make it exact."""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parwatch.llm import parity_sketch
from parwatch.llm.jaccard_join import drop_near_duplicates, jaccard_components
from parwatch.llm.shared_keys import find_shared_keys
from tests.llm import texts

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard_components(rows, width: int = 5, percent: int = 80) -> Counter:
    shingle_sets = []
    for _, text, *_ in rows:
        words = texts.split((text or "").translate(LOWER_ASCII))
        shingle_sets.append(
            {
                tuple(words[n : n + width])
                for n in range(max(len(words) - width + 1, 1))
                if words
            }
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    labels = texts.find_connected_components(len(rows), edges)
    groups = [
        [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        for label in labels
    ]
    return Counter(
        (row[0], len(shingles), texts.min_doc_id(ids), len(ids))
        for row, shingles, ids in zip(rows, shingle_sets, groups)
    )


def collect_jaccard_components(spark, rows, **options) -> Counter:
    return Counter(
        map(
            tuple,
            jaccard_components(texts.make_documents(spark, rows), **options).collect(),
        )
    )


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = texts.make_words(
            rng.randint(1, 2), rng.random()
        )
    return words


def test_pairs_at_threshold_across_size_bands_and_transitive_chains(spark):
    word_lists = []
    for num_shared in (4, 8, 104, 128, 132, 256, 1000, 4096):
        for num_extra in (num_shared // 4, num_shared // 4 + 1):
            words = [
                f"{num_shared}-{num_extra}-{n}"
                for n in range(num_shared + num_extra + 4)
            ]
            word_lists += [words, words[: num_shared + 4]]
    chain = texts.make_words(900, "chain")
    word_lists += [chain[start : start + 100] for start in range(0, 800, 10)]
    word_lists += [
        ["Short", "ONE"],
        ["short", "one"],
        ["one", "short"],
        ["É"],
        ["é"],
        ["a"] * 5,
        ["a"] * 50,
        ["a"] * 4,
    ]
    rows = [(1000 - n, " \t".join(words)) for n, words in enumerate(word_lists)]
    assert collect_jaccard_components(spark, rows) == brute_force_jaccard_components(
        rows
    )


@pytest.mark.parametrize(("width", "percent", "cell_nodes"), [(5, 80, 4), (2, 45, 16)])
def test_near_duplicate_clusters_spanning_many_cells(spark, width, percent, cell_nodes):
    rng = random.Random(width)
    boilerplate = texts.make_words(60, "boilerplate")
    word_lists = [texts.make_words(120, "crowd")]
    for _ in range(250):
        word_lists.append(
            apply_random_edits(
                rng.choice(word_lists), rng.randint(0, 4 if percent == 80 else 40), rng
            )
        )
    word_lists += [
        texts.make_words(rng.randint(1, 60), n) + boilerplate for n in range(150)
    ]
    rows = list(enumerate(map(" ".join, word_lists)))
    expected = brute_force_jaccard_components(rows, width, percent)
    assert 5 < len({component for _, _, component, _ in expected}) < 350
    assert (
        collect_jaccard_components(
            spark, rows, width=width, percent=percent, cell_nodes=cell_nodes
        )
        == expected
    )


def test_edge_case_rows(spark):
    rows = texts.make_edge_case_rows()
    rows += [
        (7, rows[10][1] + " and a little more", "b"),
        (8, rows[3][1].upper(), "b"),
        (None, rows[4][1], "a"),
    ]
    assert collect_jaccard_components(spark, rows) == brute_force_jaccard_components(
        rows
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        *texts.make_edge_case_rows(),
        (0, texts.make_prose(40, "also nameless") + " too", "b"),
        (2, "", "a"),
    ]
    docs = texts.with_conflicting_columns(texts.make_documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text, row.source) for row in deduped_df.collect()
    ) == Counter(rows) - Counter(rows[4:7:2])


def test_empty_input(spark):
    assert not collect_jaccard_components(spark, [])
    assert drop_near_duplicates(texts.make_documents(spark, [])).collect() == []


def test_find_shared_keys_with_skewed_key(spark):
    keys_expr = "array(xxhash64(id), xxhash64(-1 - id div 2), xxhash64(if(id % 3 = 0, 'hot', string(id))))"
    owner_keys_df = spark.range(0, 9001, numPartitions=7).selectExpr(
        "id AS owner", f"{keys_expr} AS keys"
    )
    entries = owner_keys_df.select(F.explode("keys").alias("key"), "owner").collect()
    counts = Counter(key for key, _ in entries)
    assert Counter(find_shared_keys(owner_keys_df, 27_003).collect()) == Counter(
        row for row in entries if counts[row.key] > 1
    )


@settings(max_examples=400)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([50, 80, 95]),
    st.sampled_from([0, 6, 40]),
    st.randoms(),
)
def test_similar_sets_share_a_key_despite_skewed_hashes(
    num_shared, split_ratio, percent, shift_bits, rng
):
    num_differing = num_shared * (100 - percent) // percent
    hashes = np.random.default_rng(rng.getrandbits(32)).integers(
        2**64, size=num_shared + num_differing, dtype=np.uint64
    )
    hashes = hashes >> shift_bits
    split_index = num_shared + int(split_ratio * num_differing)
    left = np.unique(hashes[:split_index])
    right = np.unique(np.append(hashes[:num_shared], hashes[split_index:]))

    distance = np.bitwise_count(
        parity_sketch.parity_sketch(left, 7) ^ parity_sketch.parity_sketch(right, 7)
    ).sum()
    assert distance <= len(np.setxor1d(left, right))

    bands_per_set = [
        list(parity_sketch.band_keys(shingles, percent)) for shingles in (left, right)
    ]
    common_keys = set.intersection(
        *({key for keys, _ in bands for key in keys} for bands in bands_per_set)
    )
    # Use the worst-case ordering, in which each set skips the common keys first.
    probe_keys = (
        {
            key
            for keys, num_skipped in bands
            for key in sorted(keys, key=lambda key: (key not in common_keys, key))[
                num_skipped:
            ]
        }
        for bands in bands_per_set
    )
    assert set.intersection(*probe_keys)
