"""Detect calm, stressed and broken regimes with a hidden Markov model shared by all tokens.

Each token is in one regime per hour, and its absolute closing deviation is exponentially distributed with
that regime's scale. Regimes persist, so an isolated outlier is weighed against neighbouring closes. The model is
fitted with Baum-Welch: tasks sum expected counts over their tokens, and only those sums reach the driver.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from parwatch.config import HEALTHY_BAND, HOUR, WARNING_BAND
from parwatch.learning.panel import Block, Panel
from parwatch.operators.series import close_series

log = logging.getLogger(__name__)

REGIMES = ("calm", "stressed", "broken")

# Clip magnitudes to between one basis point and ten cents so that flat prices and outliers cannot dominate a regime.
MAGNITUDE_RANGE = (1e-4, 0.1)

_MAX_PASSES = 500
_MIN_GAIN_PER_CLOSE = 1e-3


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters per regime: share of all closes, hourly transition probabilities and mean absolute deviation."""

    shares: np.ndarray
    transitions: np.ndarray
    scales: np.ndarray

    @classmethod
    def from_bands(cls) -> "RegimeModel":
        """Build an initial model with high self-transition probabilities and scales derived from the peg bands."""
        scales = np.array([HEALTHY_BAND / 3, WARNING_BAND / 2, WARNING_BAND * 4])
        return cls(
            np.array([0.8, 0.15, 0.05]), 0.85 * np.eye(len(REGIMES)) + 0.05, scales
        )

    def infer(
        self, block: Block, hours: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run the forward-backward algorithm on a block.

        Return the regime posteriors by token and hour, the expected one-hour transition counts and the log-likelihood.
        """
        density = (
            np.exp(-_clipped_magnitudes(block)[..., None] / self.scales) / self.scales
        )
        likelihood = np.where(
            block.observed[..., None], np.maximum(density, 1e-12), 1.0
        )
        gaps = np.diff(hours, prepend=hours[0]) // HOUR
        transitions_by_gap = {
            gap: np.linalg.matrix_power(self.transitions, gap)
            for gap in set(gaps.tolist())
        }

        posteriors = np.empty_like(likelihood)
        evidence = np.empty(block.matrix.shape)
        alpha = self.shares
        for hour, gap in enumerate(gaps):
            joint = (alpha @ transitions_by_gap[gap]) * likelihood[:, hour]
            evidence[:, hour] = joint.sum(axis=1)
            alpha = posteriors[:, hour] = joint / evidence[:, hour, None]

        transition_counts = np.zeros_like(self.transitions)
        beta = np.ones_like(alpha)
        for hour in range(len(hours) - 1, 0, -1):
            weighted_beta = likelihood[:, hour] * beta / evidence[:, hour, None]
            if gaps[hour] == 1:
                both_observed = block.observed[:, hour - 1] & block.observed[:, hour]
                transition_counts += self.transitions * (
                    posteriors[both_observed, hour - 1].T @ weighted_beta[both_observed]
                )
            beta = weighted_beta @ transitions_by_gap[gaps[hour]].T
            posteriors[:, hour - 1] *= beta
        return posteriors, transition_counts, float(np.log(evidence).sum())


def fit_regimes(panel: Panel) -> RegimeModel:
    """Fit the model to a panel of closes. Raise ``ArithmeticError`` if the log-likelihood does not converge."""
    model = RegimeModel.from_bands()
    prev_log_likelihood = -np.inf
    if not panel.tokens:
        return model
    for _ in range(_MAX_PASSES):
        model, log_likelihood = _baum_welch_step(model, panel)
        if log_likelihood - prev_log_likelihood < _MIN_GAIN_PER_CLOSE:
            log.info(
                "Regimes have mean sizes %s and odds of lasting %s",
                model.scales,
                model.transitions.diagonal(),
            )
            return model
        prev_log_likelihood = log_likelihood
    raise ArithmeticError(f"The regime model has not converged in {_MAX_PASSES} passes")


def volatility_regimes(prices: DataFrame) -> DataFrame:
    """Label each hourly close with its most likely ``regime`` and all three posteriors given the token's full history."""
    panel = Panel.of(close_series(prices))
    model, hours = fit_regimes(panel), panel.hours

    def label_regimes(block: Block) -> dict:
        rows, cols = np.nonzero(block.observed)
        posteriors = model.infer(block, hours)[0][rows, cols].clip(0, 1)
        return {
            "token": block.column("token")[rows],
            "hour_start": hours[cols],
            "deviation": block.matrix[rows, cols],
            "regime": np.array(REGIMES)[posteriors.argmax(axis=1)],
        } | {
            f"{regime}_probability": posteriors[:, index]
            for index, regime in enumerate(REGIMES)
        }

    probability_fields = ", ".join(f"{regime}_probability DOUBLE" for regime in REGIMES)
    return panel.map_blocks(
        label_regimes,
        f"token STRING, hour_start BIGINT, deviation DOUBLE, regime STRING, {probability_fields}",
    )


def _clipped_magnitudes(block: Block) -> np.ndarray:
    return np.clip(np.abs(block.matrix), *MAGNITUDE_RANGE)


def _baum_welch_step(model: RegimeModel, panel: Panel) -> tuple[RegimeModel, float]:
    """Run one Baum-Welch iteration. Return the updated model and the input model's log-likelihood per close."""
    hours = panel.hours

    def compute_sufficient_stats(block: Block) -> np.ndarray:
        posteriors, counts, log_likelihood = model.infer(block, hours)
        weights = posteriors[block.observed]
        return np.r_[
            log_likelihood,
            weights.sum(axis=0),
            _clipped_magnitudes(block)[block.observed] @ weights,
            counts.ravel(),
        ]

    totals = panel.sum_blocks(compute_sufficient_stats)
    occupancy, magnitude_sums, *transition_counts = totals[1:].reshape(-1, len(REGIMES))
    # Add a pseudocount of one close and one transition per regime so that an unobserved regime keeps its prior.
    prior = RegimeModel.from_bands()
    scales = (magnitude_sums + prior.scales) / (occupancy + 1)
    transition_counts = np.array(transition_counts) + prior.transitions
    order = np.argsort(scales)
    transitions = (transition_counts / transition_counts.sum(axis=1, keepdims=True))[
        np.ix_(order, order)
    ]
    return (
        RegimeModel(
            ((occupancy + 1) / (occupancy + 1).sum())[order], transitions, scales[order]
        ),
        totals[0] / occupancy.sum(),
    )
