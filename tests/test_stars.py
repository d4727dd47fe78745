import numpy as np
import pyarrow as pa
import pytest

from halfstar.functions.vectors import from_matrix
from halfstar.operators.stars import (
    _STAT_COLUMNS,
    GlobalPrior,
    StarModel,
    _compute_block_derivatives,
)
from halfstar.plans.preparation import development_split


def test_leave_one_out_terms_match_history_without_the_rating():
    prior = GlobalPrior([0.1] * 10, 0.8)
    rng = np.random.default_rng(0)
    movie_counts = rng.integers(0, 4, (10, 10))
    user_counts = rng.integers(0, 3, (10, 10))
    ratings = np.arange(1, 11) / 2
    residual = (
        ratings
        - 2.75
        - movie_counts @ (ratings - 2.75) / (movie_counts.sum(axis=1) + 5)
    )

    def build_stats(n_copies):
        counts = (
            from_matrix(base_counts + n_copies * np.eye(10))
            for base_counts in (movie_counts, user_counts)
        )
        return [
            *counts,
            pa.array(1.5 + n_copies * residual),
            pa.array(9 + n_copies * residual**2),
        ]

    np.testing.assert_allclose(
        prior.terms(build_stats(1), ratings), prior.terms(build_stats(0)), atol=1e-12
    )


def test_empty_training_set_predicts_uniform_probabilities(frame):
    (row,) = (
        StarModel.fit(frame("ratings", []))
        .predict(frame("score_requests", [(1, 1, 1, 0)]))
        .collect()
    )
    assert row.probabilities == pytest.approx([0.1] * 10)


def test_block_derivatives_match_reference_from_full_terms():
    prior = GlobalPrior([0.1] * 10, 0.8)
    rng = np.random.default_rng(0)
    levels = rng.integers(0, 10, 40)
    ratings = (levels + 1) / 2
    counts = (from_matrix(rng.integers(1, 4, (40, 10))) for _ in range(2))
    block = pa.record_batch(
        [*counts, rng.normal(size=40), np.full(40, 30.0), ratings],
        [*_STAT_COLUMNS, "rating"],
    )
    terms = prior.terms(block.columns[:-1], ratings)
    weights = rng.normal(0, 0.1, terms.shape[2])
    probs = np.exp(terms @ weights) / np.exp(terms @ weights).sum(axis=1, keepdims=True)
    centred = terms - np.einsum("rl,rlt->rt", probs, terms)[:, None]
    observed_idx = (np.arange(40), levels)
    hessian = np.einsum("rl,rls,rlt->st", probs, centred, centred)
    expected = np.hstack(
        [
            -np.log(probs[observed_idx]).sum(),
            -centred[observed_idx].sum(axis=0),
            hessian.ravel(),
        ]
    )
    np.testing.assert_allclose(
        _compute_block_derivatives(prior, weights, block), expected, atol=1e-9
    )
