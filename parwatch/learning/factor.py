"""Estimate the common factor in token deviations as the first principal component of their profiles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.learning.panel import Block, Panel, build_profiles

# Maximum number of basis matrix elements sent to tasks and aggregated in each iteration.
MAX_BASIS_CELLS = 1_000_000

_MIN_BASIS_WIDTH = 4
_TOLERANCE = 1e-9
_MAX_PASSES = 500


@dataclass(frozen=True)
class CommonFactor:
    """The hourly factor ``series`` and each token's factor loading."""

    series: DataFrame
    loadings: DataFrame


def fit_common_factor(
    prices: DataFrame, max_basis_cells: int = MAX_BASIS_CELLS
) -> CommonFactor:
    """Fit the first principal component as a unit vector over hours, signed so that loadings sum to 0 or more."""
    panel = build_profiles(prices)
    factor, eigenvalue = (
        _first_principal_component(panel, max_basis_cells)
        if panel.tokens
        else (np.zeros(0), 0.0)
    )

    def compute_loadings(block: Block) -> dict:
        close_counts = block.observed.sum(axis=1)
        return {
            "token": block.rows["token"],
            "close_count": close_counts,
            "loading": block.matrix @ factor,
        }

    loadings = panel.map_blocks(
        compute_loadings, "token STRING, close_count BIGINT, loading DOUBLE"
    )
    return CommonFactor(
        series=prices.sparkSession.createDataFrame(
            pa.table({"hour_start": panel.hours, "factor": factor})
        ),
        loadings=loadings.withColumn(
            "explained_share", F.lit(eigenvalue / max(panel.tokens, 1))
        ),
    )


def _first_principal_component(
    panel: Panel, max_basis_cells: int
) -> tuple[np.ndarray, float]:
    """Compute the top eigenvector and eigenvalue of the profiles' hour-by-hour Gram matrix by subspace iteration.

    Each iteration scans the profiles once and multiplies the Gram matrix by the widest basis the budget allows.
    With the default budget, the basis is full rank for up to 1,000 hours, so the first iteration is exact.
    """
    num_hours = len(panel.hours)
    basis_width = min(num_hours, max(_MIN_BASIS_WIDTH, max_basis_cells // num_hours))
    gram_product = np.random.default_rng(0).standard_normal((num_hours, basis_width))
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(gram_product).Q
        gram_product, profile_sum = _multiply_gram_matrix(panel, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        component = basis @ eigenvectors[:, -1]
        eigenvalue = float(eigenvalues[-1])
        if (
            np.linalg.norm(gram_product @ eigenvectors[:, -1] - eigenvalue * component)
            <= _TOLERANCE * eigenvalue
        ):
            return (
                component if profile_sum @ component >= 0 else -component
            ), eigenvalue
    raise RuntimeError(
        f"The common factor did not settle in {_MAX_PASSES} passes; allow a wider basis"
    )


def _multiply_gram_matrix(
    panel: Panel, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the product of the Gram matrix and ``basis``, along with the sum of all profiles."""

    def multiply_block(block: Block) -> np.ndarray:
        return np.column_stack(
            [block.matrix.T @ (block.matrix @ basis), block.matrix.sum(axis=0)]
        )

    totals = panel.sum_blocks(multiply_block).reshape(len(basis), -1)
    return totals[:, :-1], totals[:, -1]
