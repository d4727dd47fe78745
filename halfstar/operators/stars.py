"""Conditional logit model (McFadden 1974) for the probability of each of the ten ratings, given a user and movie.

Each level's logit is a weighted sum of terms. Movie and user effects shift the distribution, user variance
controls its spread, the user's half-star usage adjusts the half-star levels, and user and movie counts of a
level raise that level's logit. Training uses leave-one-out statistics, so the weights are fitted only on
information available for an unseen rating. This keeps the probabilities calibrated without a holdout set.
"""

from __future__ import annotations

import itertools
import json
import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scale import RATING_LEVELS, level_counts
from halfstar.functions.vectors import from_matrix, to_matrix, weighted_sum
from halfstar.operators.effects import DEFAULT_LAM
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.skew import repartition_small_input
from halfstar.session import QUERY_SETTINGS, defaults
from halfstar.sources import files
from halfstar.sources.scratch import discard, materialize
from halfstar.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

MIN_LIKED_RATING = 4.0

_RATING_LEVELS = np.array(RATING_LEVELS)
_IS_HALF_STAR = (_RATING_LEVELS % 1 > 0).astype(float)
_EXTREME_LEVEL_INDICATORS = np.eye(len(RATING_LEVELS))[[0, 1, -1]]
_STAT_COLUMNS = ("movie_counts", "user_counts", "user_total", "user_squares")
# Prior strengths: the rating count at which user or movie statistics carry the same weight as the global prior.
_USER_PRIOR, _MOVIE_PRIOR = 10, 30
_MIN_PROBABILITY = 1e-7
_BLOCK_ROWS = 512
_MAX_PASSES = 40
# Stop when the next step is expected to reduce the mean log loss by no more than this.
_TOLERANCE = 1e-5


class GlobalPrior(NamedTuple):
    """Smoothed global rating proportions (``shares``) and the residual ``variance`` after movie effects."""

    shares: Sequence[float]
    variance: float

    def terms(
        self, stats: Sequence[pa.Array], labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the model terms with shape (row, level, term).

        If ``labels`` is given, each row's observed rating is excluded from its statistics (leave-one-out).
        """
        features, projection = self.features(stats, labels)
        return (projection @ features).transpose(2, 0, 1)

    def features(
        self, stats: Sequence[pa.Array], labels: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms factored into features (level, feature, row) and a projection (level, term, feature)."""
        movie_counts, user_counts = (
            to_matrix(counts, len(RATING_LEVELS)) for counts in stats[:2]
        )
        residual_sum, sum_squares = (sums.to_numpy() for sums in stats[2:])
        shares = np.array(self.shares)
        mu = _RATING_LEVELS @ self.shares
        if labels is not None:
            movie_counts, user_counts = (
                counts - (labels[:, None] == _RATING_LEVELS)
                for counts in (movie_counts, user_counts)
            )
        n_movie = movie_counts.sum(axis=1)
        n_user = user_counts.sum(axis=1)
        n_half = user_counts @ _IS_HALF_STAR
        offset = _RATING_LEVELS - mu
        b_movie = movie_counts @ offset / (n_movie + DEFAULT_LAM)
        if labels is not None:
            residual_sum = residual_sum - (labels - mu - b_movie)
            sum_squares = sum_squares - (labels - mu - b_movie) ** 2
        b_user = residual_sum / (n_user + DEFAULT_LAM)
        scaled_sse = (
            sum_squares - 2 * b_user * residual_sum + n_user * b_user**2
        ) / self.variance
        log_variance_ratio = np.log((scaled_sse + _USER_PRIOR) / (n_user + _USER_PRIOR))

        uncertainty_features = [
            log_variance_ratio,
            1 / (n_user + DEFAULT_LAM),
            1 / (n_movie + DEFAULT_LAM),
        ]
        half_star_features = [
            np.log((n_half + 0.1) / (n_user - n_half + 0.3)),
            n_half > 0,
            (n_half == 0) * np.log1p(n_user),
        ]
        interactions = [
            ([np.ones(len(movie_counts))], np.eye(len(RATING_LEVELS))),
            ([b_movie, b_user], [offset, offset**2, offset**3]),
            (uncertainty_features, [offset**2]),
            (
                [
                    uncertainty * (b_movie + b_user)
                    for uncertainty in uncertainty_features
                ],
                [offset],
            ),
            (half_star_features, [_IS_HALF_STAR]),
            ([b_movie + b_user, log_variance_ratio], _EXTREME_LEVEL_INDICATORS),
        ]
        count_features = [
            np.log1p(user_counts / (shares * _USER_PRIOR)).T,
            np.log1p(movie_counts / (shares * _MOVIE_PRIOR)).T,
        ]
        interactions.append((count_features, [np.ones(len(RATING_LEVELS))]))
        feature_specs = [
            (values, bases)
            for feature_group, bases in interactions
            for values in feature_group
        ]
        features = np.empty((len(RATING_LEVELS), len(feature_specs), len(movie_counts)))
        for index, (values, _) in enumerate(feature_specs):
            features[:, index] = values
        feature_indices, level_bases = zip(
            *(
                (index, basis)
                for index, (_, bases) in enumerate(feature_specs)
                for basis in bases
            )
        )
        return (
            features,
            np.array(level_bases).T[:, :, None]
            * np.eye(len(feature_specs))[list(feature_indices)],
        )


@dataclass(frozen=True)
class StarModel:
    """Rating probability model with fitted term ``weights``, a global prior and per-movie and per-user statistics."""

    site: GlobalPrior
    weights: Sequence[float]
    movies: Lookup
    users: Lookup

    @classmethod
    def fit(cls, ratings: DataFrame) -> StarModel:
        """Fit the model on all the given valid ratings. Empty input yields a uniform distribution."""
        agg_exprs = (
            level_counts().alias("movie_counts"),
            F.count("*").alias("n"),
            F.sum("rating").alias("total"),
        )
        global_counts = weighted_sum("movie_counts", "1", len(RATING_LEVELS))
        movies = Lookup.store(
            ratings.groupBy("movie_id").agg(*agg_exprs),
            "movie_id",
            counts=global_counts,
        )
        counts = np.array([n or 0 for n in movies.measures["counts"]])
        shares = (counts + 1) / (counts + 1).sum()

        mu = float(_RATING_LEVELS @ shares)
        n_others = F.col("n") - 1
        residual = (
            F.col("rating")
            - mu
            - (F.expr("total - rating") - n_others * mu) / (n_others + DEFAULT_LAM)
        )
        joined_df = movies.attach_once(
            repartition_small_input(
                ratings.select("rating_id", "user_id", "movie_id", "rating"),
                "rating_id",
            )
        )
        agg_exprs = (
            expr.alias(name)
            for name, expr in zip(
                _STAT_COLUMNS[1:], (level_counts(), F.sum(residual), F.sum(residual**2))
            )
        )
        users = Lookup.store(
            joined_df.groupBy("user_id").agg(*agg_exprs),
            "user_id",
            squares=F.sum("user_squares"),
        )
        prior = GlobalPrior(
            shares.tolist(),
            float(((users.measures["squares"] or 0) + 1) / (counts.sum() + 1)),
        )

        train_df = materialize(users.attach(joined_df).select(*_STAT_COLUMNS, "rating"))
        weights = _fit_newton(prior, train_df, counts.sum())
        discard(joined_df, train_df)
        return cls(prior, weights.tolist(), movies.select("movie_counts"), users)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add strictly positive per-level ``probabilities`` and ``p_like``, the probability of four stars or more.

        Unknown or null users and movies are treated as having no ratings.
        """
        prior, weights = self.site, np.array(self.weights)

        @F.arrow_udf("array<double>")
        def predict_probabilities(*stats: pa.Array) -> pa.Array:
            term_blocks = (
                prior.terms([column[row_slice] for column in stats])
                for row_slice in _block_slices(len(stats[0]))
            )
            probs = np.exp(
                np.vstack([_log_probabilities(terms, weights) for terms in term_blocks])
            )
            return from_matrix(
                (probs + _MIN_PROBABILITY) / (1 + len(RATING_LEVELS) * _MIN_PROBABILITY)
            )

        default_stats = [F.lit([0] * len(RATING_LEVELS))] * 2 + [F.lit(0.0)] * 2
        stat_cols = (
            F.coalesce(name, default)
            for name, default in zip(_STAT_COLUMNS, default_stats)
        )
        scored_df = join_lookups(df, self.movies, self.users).withColumn(
            "probabilities", predict_probabilities(*stat_cols)
        )
        liked_probs = (
            F.col("probabilities")[index]
            for index, level in enumerate(RATING_LEVELS)
            if level >= MIN_LIKED_RATING
        )
        return scored_df.drop(*_STAT_COLUMNS).withColumn("p_like", sum(liked_probs))

    def save(self, folder: str) -> None:
        """Write both tables, then the ``stars.json`` manifest, so a partially written model cannot be loaded."""
        spark = self.users.table.sparkSession
        files.write_note(spark, f"{folder}/stars.json")
        write_table(self.movies.table, folder, "movie_stars")
        write_table(self.users.table, folder, "user_stars")
        manifest = {"site": self.site._asdict(), "weights": self.weights}
        files.write_note(spark, f"{folder}/stars.json", json.dumps(manifest, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> StarModel:
        """Load a model written by ``save``."""
        manifest = files.read_manifest(spark, f"{folder}/stars.json")
        lookups = (
            Lookup.of(read_table(spark, folder, f"{entity}_stars"), f"{entity}_id")
            for entity in ("movie", "user")
        )
        return cls(GlobalPrior(**manifest["site"]), manifest["weights"], *lookups)


def _block_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _BLOCK_ROWS) for start in range(0, n_rows, _BLOCK_ROWS)
    )


def _log_probabilities(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = np.einsum("rlt,t->rl", terms, weights)
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _fit_newton(prior: GlobalPrior, train_df: DataFrame, n_rows: int) -> np.ndarray:
    """Minimize log loss by Newton's method, with a weak L2 penalty toward weights that predict the global prior."""
    zero_stats = [from_matrix(np.zeros((1, len(RATING_LEVELS))))] * 2 + [
        pa.array([0.0])
    ] * 2
    prior_weights = np.zeros(prior.terms(zero_stats).shape[2])
    prior_weights[: len(RATING_LEVELS)] = np.log(prior.shares)
    weights = prior_weights
    step = np.zeros_like(prior_weights)
    best_loss = np.inf
    for _ in range(_MAX_PASSES):
        deviation = weights + step - prior_weights
        loss, gradient, hessian = _compute_derivatives(prior, weights + step, train_df)
        if loss + deviation @ deviation / 2 > best_loss:
            step /= 2
            continue
        weights = weights + step
        best_loss = loss + deviation @ deviation / 2
        step = -np.linalg.solve(
            hessian + np.eye(len(prior_weights)), gradient + deviation
        )
        if -step @ (gradient + deviation) / 2 <= _TOLERANCE * n_rows:
            return weights + step
    log.warning("The star model has not converged in %d passes.", _MAX_PASSES)
    return weights


def _compute_derivatives(
    prior: GlobalPrior, weights: np.ndarray, train_df: DataFrame
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total log loss, gradient and Hessian in one pass by aggregating per-partition sums."""
    n_weights = len(weights)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(1 + n_weights + n_weights**2)
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in _block_slices(len(batch))
        ):
            partial_sums += _compute_block_derivatives(prior, weights, block)
        yield pa.record_batch(
            {"place": np.arange(len(partial_sums)), "value": partial_sums}
        )

    totals = np.zeros(1 + n_weights + n_weights**2)
    with defaults(train_df.sparkSession, QUERY_SETTINGS):
        aggregated = (
            train_df.mapInArrow(aggregate_partition, "place bigint, value double")
            .groupBy("place")
            .sum("value")
            .toArrow()
        )
    totals[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return (
        totals[0],
        totals[1 : 1 + n_weights],
        totals[1 + n_weights :].reshape(n_weights, n_weights),
    )


def _compute_block_derivatives(
    prior: GlobalPrior, weights: np.ndarray, block: pa.RecordBatch
) -> np.ndarray:
    """Return a block's loss, gradient and Hessian as one flat array.

    Sums are computed in feature space because there are half as many features as terms.
    """
    labels = block["rating"].to_numpy()
    (features, projection), one_hot = (
        prior.features(block.columns[:-1], labels),
        labels == _RATING_LEVELS[:, None],
    )
    logits = ((weights @ projection)[:, None] @ features)[:, 0]
    logits -= logits.max(axis=0)
    exp_logits = np.exp(logits)
    normalizer = exp_logits.sum(axis=0)
    probs = exp_logits / normalizer
    weighted_features = features * probs[:, None]
    expected_terms = np.hstack(projection) @ weighted_features.reshape(-1, len(labels))
    gradient = (projection @ (features @ (probs - one_hot)[:, :, None])).sum(axis=0)
    second_moments = (
        projection
        @ (weighted_features @ features.transpose(0, 2, 1))
        @ projection.transpose(0, 2, 1)
    ).sum(axis=0)
    loss = np.log(normalizer).sum() - logits[one_hot].sum()
    return np.hstack(
        [
            loss,
            gradient.ravel(),
            (second_moments - expected_terms @ expected_terms.T).ravel(),
        ]
    )
