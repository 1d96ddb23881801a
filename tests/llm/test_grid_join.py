"""Compare the epsilon grid order join with a brute-force cosine similarity matrix."""

import math
from collections import Counter

import numpy as np
import pytest

from parwatch.llm.grid_join import (
    with_grid_order,
    link_similar_vectors,
    find_candidate_block_pairs,
)
from tests.llm import texts


def table(spark, rows, element_type: str = "DOUBLE"):
    return spark.createDataFrame(
        list(rows), f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    )


def collect_vector_components(vectors, **options) -> Counter:
    return Counter(map(tuple, link_similar_vectors(vectors, **options).collect()))


def brute_force_vector_components(matrix: np.ndarray, min_cosine: float) -> Counter:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    labels = texts.find_connected_components(
        len(matrix), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return Counter(
        (n, int(adjacency[n].sum()) - 1, label, n == label)
        for n, label in enumerate(labels)
    )


@pytest.mark.parametrize(
    ("width", "min_cosine", "block_rows"),
    [(3, 0.998, 20), (10, 0.9, 700), (10, 0.9, 4096)],
)
def test_random_vectors_with_many_duplicates(spark, width, min_cosine, block_rows):
    rng = np.random.default_rng(width)
    matrix = rng.standard_normal((1800, width)) * rng.uniform(0.1, 10, (1800, 1))
    matrix[1200:1500] = matrix[0]
    matrix[1500:] = matrix[1] * rng.uniform(0.9, 1.1, (300, width))
    matrix = matrix.astype(np.float32).astype(float)
    vectors = table(spark, enumerate(matrix.tolist()), "FLOAT")
    assert collect_vector_components(
        vectors, min_cosine=min_cosine, block_rows=block_rows
    ) == brute_force_vector_components(matrix, min_cosine)


def test_cosines_within_float32_rounding_error_of_threshold(spark):
    rng, pairs = np.random.default_rng(3), []
    for cosine in (0.9 + 1e-12, 0.9 - 1e-12) * 300:
        base, orthogonal = np.linalg.qr(rng.standard_normal((96, 2)))[0].T
        pairs += [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    expected = Counter(
        (n, 1, n - n % 2, n % 2 == 0) if n % 4 < 2 else (n, 0, n, True)
        for n in range(len(pairs))
    )
    assert (
        collect_vector_components(table(spark, enumerate(np.array(pairs).tolist())))
        == expected
    )


def test_distant_block_pairs_are_pruned(spark):
    rng = np.random.default_rng(0)
    low_rank_matrix = (
        rng.standard_normal((4000, 3)) @ np.linalg.qr(rng.standard_normal((40, 3)))[0].T
    )
    ordered_df = with_grid_order(
        table(spark, enumerate(low_rank_matrix.tolist())).toDF("id", "vector"),
        0.1,
        4,
        40,
    )
    assert (
        100
        <= find_candidate_block_pairs(ordered_df, 0.1, 4).count()
        < 0.2 * 100 * 101 / 2
    )


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
    ]
    cases = [
        (10 + n, vector, 0, 10 + n) for n, vector in enumerate(invalid_vectors)
    ] + [
        (1, [1.0, 0.0, 0.0, 0.0], 1, 1),
        (2, [9.0, 3.0, 3.0, 1.0], 1, 1),
        (3, [8.99999, -3.0, -3.0, -1.0], 0, 3),
        (4, [1.0, 0.0, 0.0], 0, 4),
        (5, [1e300, 1e300], 3, 5),
        (5, [1e300, 1e300], 3, 5),
        (6, [1e-300, 1e-300], 3, 5),
        (None, [1.0, 1.0], 3, 5),
        (None, [-1.0, -1.0], 0, None),
        (6, [1.0, -1.0], 0, 6),
    ]
    vectors = texts.with_conflicting_columns(table(spark, (case[:2] for case in cases)))
    assert collect_vector_components(vectors) == Counter(
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, _, degree, min_id in cases
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_empty_and_single_row_inputs(spark, rows):
    assert collect_vector_components(table(spark, rows)) == Counter(
        (vec_id, 0, vec_id, True) for vec_id, _ in rows
    )
