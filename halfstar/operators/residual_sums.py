"""Sum the residuals after the movie and user effects for many penalties and folds, with one shuffle by user.

A movie's effect at any penalty can be derived from its rating count and sum, which are joined onto each
row. A task that holds all of a user's rows, including held-out ones, can then fit and apply that user's
effect at every penalty, so no user-by-penalty table is ever built. Skewed users with too many rows for
one task are split across blocks, and their sums are computed in a separate pass over only their rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.vectors import from_matrix, to_matrix
from halfstar.operators.blocks import Blocks, find_skewed_keys
from halfstar.operators.effects import LEVEL_COLUMNS
from halfstar.operators.lookup import Lookup
from halfstar.session import run_concurrently
from halfstar.sources.scratch import discard, materialize

SUM_COLUMNS = ("n_fit", "n_held", "n_cold", "fit_sum", "held_sum")

_LEVEL_SUMS_SCHEMA = (
    "fold int, effect string, level string, n_fit bigint, n_held bigint, n_cold bigint, "
    "fit_sums array<double>, held_sums array<double>"
)
_USER_SUMS_SCHEMA = "block int, user_id bigint, sums array<double>"


class Penalties(NamedTuple):
    """One hyperparameter setting: regularization penalties for the movie, user and any subsequent effects.

    An infinite penalty disables the effect.
    """

    movie: float
    user: float
    later: float

    @classmethod
    def shared(cls, penalty: float) -> Penalties:
        """Create a setting with the same penalty for all effects."""
        return cls(penalty, penalty, penalty)


@dataclass(frozen=True)
class Folds:
    """The values of the ``fold`` column to hold out in turn for cross-validation.

    Each split trains on all other folds, or only on earlier folds if ``forward`` is set (forward chaining).
    """

    held_out: Sequence[int]
    forward: bool = False

    def fits(self, row_fold: Column | np.ndarray, fold: int) -> Column | np.ndarray:
        """Return whether a row is in the training set when ``fold`` is held out."""
        return row_fold < fold if self.forward else row_fold != fold


def level_sums(
    ratings: DataFrame,
    later_effects: Sequence[str],
    settings: Sequence[Penalties],
    folds: Folds,
    block_rows: int,
) -> Lookup:
    """Compute ``SUM_COLUMNS`` per ``fold``, ``setting``, subsequent ``effect`` and ``level``.

    The columns hold the level's training, held-out and cold-start (held out with an unseen user or movie)
    row counts, then its training and held-out residual sums. The ``user`` effect has a single level
    covering all rows, and sums squared residuals instead.
    """
    fold_aggs, mean_exprs = [], []
    for fold_idx, fold in enumerate(folds.held_out):
        rating = F.when(folds.fits(F.col("fold"), fold), F.col("rating"))
        fold_aggs += [
            F.count(rating).alias(f"n_{fold_idx}"),
            F.zeroifnull(F.sum(rating)).alias(f"total_{fold_idx}"),
        ]
        mean_exprs.append(
            F.expr(f"try_divide(sum(total_{fold_idx}), sum(n_{fold_idx}))")
        )
    per_movie = ratings.groupBy("movie_id").agg(F.count("*").alias("n"), *fold_aggs)
    per_user = ratings.groupBy("user_id").agg(F.count("*").alias("n"))
    movie_stats, skewed_users = run_concurrently(
        ratings.sparkSession,
        lambda: Lookup.store(
            per_movie,
            "movie_id",
            n=F.zeroifnull(F.sum("n")),
            means=F.array(*mean_exprs),
        ),
        lambda: Lookup.store(
            find_skewed_keys(per_user, "user_id", block_rows), "user_id"
        ),
    )
    blocks = Blocks.deal(
        ratings, movie_stats.measures["n"], skewed_users, "rating_id", block_rows
    )
    kernel = _ResidualSumsKernel(
        settings, folds, movie_stats.measures["means"], later_effects
    )

    enriched = movie_stats.attach_skewed(blocks.rows)
    unused_cols = ("rating_id", "movie_id", "pieces", "n")
    inputs = enriched.drop(*unused_cols)
    if skewed_users.n_rows:
        skewed_rows = enriched.filter("pieces > 1").drop(*unused_cols)
        merged_sums = _merge_partial_user_sums(
            materialize(
                blocks.map_packed(skewed_rows, kernel.user_sums, _USER_SUMS_SCHEMA)
            )
        )
        inputs = inputs.unionByName(merged_sums, allowMissingColumns=True)
    totals = (
        blocks.map_packed(inputs, kernel.level_sums, _LEVEL_SUMS_SCHEMA)
        .selectExpr("*", "posexplode(fit_sums) AS (setting, fit_sum)")
        .withColumn("held_sum", F.expr("held_sums[setting]"))
        .groupBy("fold", "setting", "effect", "level")
        .agg(*(F.sum(name).alias(name) for name in SUM_COLUMNS))
    )
    sums = Lookup.store(totals, "fold", "setting", "effect", "level")
    discard(enriched)
    return sums


def _merge_partial_user_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge each skewed user's partial sums and return the totals for every block containing that user."""
    merged_sums = (
        partial_sums.select("user_id", F.posexplode("sums"))
        .groupBy("user_id", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("user_id")
        .agg(F.expr("sort_array(collect_list(struct(pos, total))).total AS whole_sums"))
    )
    return Lookup.store(merged_sums, "user_id").attach(
        partial_sums.select("block", "user_id")
    )


@dataclass(frozen=True)
class _ResidualSumsKernel:
    """Computes residual sums for one block of users."""

    settings: Sequence[Penalties]
    folds: Folds
    means: Sequence[float | None]
    later: Sequence[str]

    def user_sums(self, block: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield each user's partial sums for this block.

        Each fold contributes the training row count, then the residual sum after each setting's movie effect.
        """
        user_ids, user_idx = np.unique(block["user_id"].to_numpy(), return_inverse=True)
        sums = np.zeros((len(user_ids), len(self.means), 1 + len(self.settings)))
        for fold_idx, fold in self._fitted_folds(block):
            sums[:, fold_idx, 0] = np.bincount(user_idx, fold.fit)
            for setting_idx, setting in enumerate(self.settings, 1):
                sums[:, fold_idx, setting_idx] = np.bincount(
                    user_idx, fold.after_movie(setting.movie) * fold.fit
                )
        block_ids = pa.repeat(block["block"][0], len(user_ids))
        yield pa.record_batch(
            {
                "block": block_ids,
                "user_id": user_ids,
                "sums": from_matrix(sums.reshape(len(user_ids), -1)),
            }
        )

    def level_sums(self, block: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield row counts and the training and held-out residual sums per fold and level.

        One extra row, for the ``user`` effect, holds sums of squared residuals instead.
        """
        block, skewed_ids, merged_sums = self._take_out_whole_sums(block)
        user_ids, user_idx = np.unique(block["user_id"].to_numpy(), return_inverse=True)
        skewed_idx = np.searchsorted(user_ids, skewed_ids)
        levels = {"user": (pa.nulls(1), 0)}
        for effect in self.later:
            encoded = (
                block[LEVEL_COLUMNS[effect]]
                .combine_chunks()
                .dictionary_encode(null_encoding="encode")
            )
            levels[effect] = (encoded.dictionary, encoded.indices.to_numpy())

        for fold_idx, fold in self._fitted_folds(block):
            user_counts = np.bincount(user_idx, fold.fit)
            user_counts[skewed_idx] = merged_sums[:, fold_idx, 0]
            # Each level has four bins: unused (0), training (1), warm held-out (2) and cold-start held-out (3).
            row_type = fold.fit + fold.held * np.where(
                fold.movie_seen & (user_counts[user_idx] > 0), 2, 3
            )
            bins = {
                effect: (4 * codes + row_type, 4 * len(names))
                for effect, (names, codes) in levels.items()
            }

            sums = {effect: [] for effect in levels}
            for setting_idx, setting in enumerate(self.settings, 1):
                residuals = fold.after_movie(setting.movie)
                user_totals = np.bincount(user_idx, residuals * fold.fit)
                user_totals[skewed_idx] = merged_sums[:, fold_idx, setting_idx]
                residuals -= (
                    user_totals / (np.maximum(user_counts, 1) + setting.user)
                )[user_idx]
                for effect, (bin_idx, n_bins) in bins.items():
                    sums[effect].append(
                        np.bincount(
                            bin_idx,
                            residuals * residuals if effect == "user" else residuals,
                            n_bins,
                        )
                    )

            for effect, (bin_idx, n_bins) in bins.items():
                counts = np.bincount(bin_idx, minlength=n_bins).reshape(-1, 4)
                totals = np.column_stack(sums[effect]).reshape(len(counts), 4, -1)
                yield pa.record_batch(
                    {
                        "fold": np.full(
                            len(counts), self.folds.held_out[fold_idx], np.int32
                        ),
                        "effect": [effect] * len(counts),
                        "level": levels[effect][0].cast(pa.string()),
                        "n_fit": counts[:, 1],
                        "n_held": counts[:, 2] + counts[:, 3],
                        "n_cold": counts[:, 3],
                        "fit_sums": from_matrix(totals[:, 1]),
                        "held_sums": from_matrix(totals[:, 2] + totals[:, 3]),
                    }
                )

    def _fitted_folds(self, block: pa.Table) -> Iterator[tuple[int, _FoldRows]]:
        """Yield each fold's index and per-row arrays for this block, skipping folds with no training data."""
        rating = block["rating"].to_numpy()
        row_fold = block["fold"].to_numpy()
        for fold_idx, (fold, mean) in enumerate(zip(self.folds.held_out, self.means)):
            if mean is not None:
                n = block[f"n_{fold_idx}"].to_numpy()
                total = block[f"total_{fold_idx}"].to_numpy()
                is_train = self.folds.fits(row_fold, fold)
                is_held_out = row_fold == fold
                yield fold_idx, _FoldRows(
                    is_train,
                    is_held_out,
                    n > 0,
                    rating - mean,
                    total - n * mean,
                    np.maximum(n, 1.0),
                )

    def _take_out_whole_sums(
        self, block: pa.Table
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Split a block into its rating rows, its skewed user IDs and their merged sums by fold and setting."""
        shape = (len(self.means), 1 + len(self.settings))
        if "whole_sums" not in block.column_names:
            return block, np.empty(0, np.int64), np.empty((0, *shape))
        skewed_users = block.filter(block["whole_sums"].is_valid())
        merged_sums = to_matrix(skewed_users["whole_sums"], math.prod(shape)).reshape(
            -1, *shape
        )
        return (
            block.filter(block["whole_sums"].is_null()),
            skewed_users["user_id"].to_numpy(),
            merged_sums,
        )


class _FoldRows(NamedTuple):
    """Per-row arrays for one block and fold: split masks, ratings minus the training mean, and movie aggregates."""

    fit: np.ndarray
    held: np.ndarray
    movie_seen: np.ndarray
    centred: np.ndarray
    movie_sum: np.ndarray
    movie_n: np.ndarray

    def after_movie(self, penalty: float) -> np.ndarray:
        """Return the residuals after subtracting the movie effect at the given penalty."""
        return self.centred - self.movie_sum / (self.movie_n + penalty)
