"""Penalty tuning and effect selection based on holdout error."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.hashing import hashed_fold
from halfstar.operators.effects import (
    ALL_EFFECTS,
    DEFAULT_LAM,
    LEVEL_COLUMNS,
    MOVIE_USER,
    TIMELESS_EFFECTS,
    model_name,
)
from halfstar.operators.family import make_variant
from halfstar.operators.residual_sums import Folds, Penalties
from halfstar.operators.splits import Split
from halfstar.operators.sweep import compute_holdout_errors
from halfstar.operators.variant_errors import compute_variant_errors
from halfstar.sources.scratch import discard, materialize
from halfstar.sources.tables import create_local_df

# Default penalty grid for a sweep: 0, 0.25, ..., 10.
LAM_GRID = tuple(step / 4 for step in range(41))

REGULARIZED_MODELS = (
    ("movie", "user"),
    ("movie", "user", "genres"),
    ("movie", "user", "week"),
    ("movie", "user", "week", "genres"),
)


class _Trial(NamedTuple):
    effects: Sequence[str]
    penalties: Penalties
    labels: dict[str, str | float]


def is_best(
    error_col: str, tie_breakers: Sequence[str], within: Sequence[str] = ()
) -> Column:
    """Flag the row with the lowest non-null error in each ``within`` group, breaking ties by ``tie_breakers``."""
    window = Window.partitionBy(*within).orderBy(
        F.asc_nulls_last(error_col), *tie_breakers
    )
    return (F.row_number().over(window) == 1) & F.col(error_col).isNotNull()


def _evaluate_trials(split: Split, trials: Sequence[_Trial]) -> DataFrame:
    """Return one row per trial with its labels, ``n_test``, ``n_unscored`` and ``rmse``.

    ``rmse`` is null if there are no test rows or any of them has an unseen level.
    """
    models = list(dict.fromkeys(tuple(trial.effects) for trial in trials))
    penalty_grid = list(dict.fromkeys(trial.penalties for trial in trials))
    ratings = split.of("train", "test").withColumn("fold", F.expr("int(side = 'test')"))
    errors_df = compute_holdout_errors(
        ratings, models, penalty_grid, Folds([1])
    ).withColumnRenamed("model", "fitted")
    trial_records = [
        {
            "fitted": model_name(effects),
            "setting": penalty_grid.index(penalties),
            **labels,
        }
        for effects, penalties, labels in trials
    ]
    return (
        create_local_df(ratings.sparkSession, trial_records)
        .join(errors_df, ["fitted", "setting"], "left")
        .selectExpr(
            *trials[0].labels,
            "coalesce(n_held, 0) AS n_test",
            "coalesce(n_unscored, 0) AS n_unscored",
            "if(n_unscored = 0, rmse, NULL) AS rmse",
        )
    )


def compute_penalty_curves(
    split: Split,
    models: Sequence[Sequence[str]] = REGULARIZED_MODELS,
    lams: Sequence[float] = LAM_GRID,
) -> DataFrame:
    """Return ``n_test``, ``n_unscored`` and ``rmse`` for each ``model`` and shared penalty ``lam``.

    ``is_best`` flags the best penalty for each model.
    """
    trials = [
        _Trial(
            effects,
            Penalties.shared(lam),
            {"model": model_name(effects), "lam": float(lam)},
        )
        for effects, lam in itertools.product(models, lams)
    ]
    return _evaluate_trials(split, trials).withColumn(
        "is_best", is_best("rmse", ["lam"], within=["model"])
    )


def grid_search_penalties(split: Split, lams: Sequence[int] = range(11)) -> DataFrame:
    """Compute the test RMSE for every combination of movie and user penalties."""
    trials = [
        _Trial(
            MOVIE_USER,
            Penalties(lam_movie, lam_user, 0),
            {"lam_movie": lam_movie, "lam_user": lam_user},
        )
        for lam_movie, lam_user in itertools.product(lams, repeat=2)
    ]
    errors_df = _evaluate_trials(split, trials)
    grid_df = errors_df.selectExpr(
        "int(lam_movie) AS lam_movie", "int(lam_user) AS lam_user", "rmse"
    )
    return grid_df.withColumn("is_best", is_best("rmse", ["lam_movie", "lam_user"]))


def run_ablation(split: Split, lam: float = DEFAULT_LAM) -> DataFrame:
    """Compute the test RMSE for every subset of effects and its ``gain`` over the global mean baseline."""
    trials = []
    for effects, use_movie, use_user in itertools.product(
        REGULARIZED_MODELS, (False, True), (False, True)
    ):
        penalties = Penalties(
            lam if use_movie else math.inf, lam if use_user else math.inf, lam
        )
        subset = [*itertools.compress(MOVIE_USER, (use_movie, use_user)), *effects[2:]]
        trials.append(_Trial(effects, penalties, {"model": model_name(subset)}))
    return _evaluate_trials(split, trials).selectExpr(
        "model", "rmse", "max(if(model = 'none', rmse, NULL)) OVER () - rmse AS gain"
    )


def compare_effect_orders(split: Split, lam: float = DEFAULT_LAM) -> DataFrame:
    """Compute the test error for every fitting order of the four effects."""
    variants = {
        model_name(order): make_variant(order, lam)
        for order in itertools.permutations(ALL_EFFECTS)
    }
    return compute_variant_errors(split.train, split.test, variants)


def cross_validate(
    ratings: DataFrame,
    lams: Sequence[float] = LAM_GRID,
    n_folds: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return the four-effect model's RMSE mean and standard deviation across hash-based folds for each ``lam``."""
    fold = hashed_fold("rating_id", n_folds, seed)
    ratings = materialize(
        ratings.select(
            "rating_id", "rating", *LEVEL_COLUMNS.values(), fold.alias("fold")
        )
    )
    errors_df = compute_holdout_errors(
        ratings,
        [ALL_EFFECTS],
        [Penalties.shared(lam) for lam in lams],
        Folds(range(n_folds)),
    )
    discard(ratings)
    rmse_stats = errors_df.groupBy("setting").agg(
        F.avg("rmse").alias("mean_rmse"), F.stddev_samp("rmse").alias("sd_rmse")
    )
    grid_df = create_local_df(
        ratings.sparkSession,
        [{"setting": index, "lam": float(lam)} for index, lam in enumerate(lams)],
    )
    return grid_df.join(rmse_stats, "setting", "left").select(
        "lam", "mean_rmse", "sd_rmse", is_best("mean_rmse", ["lam"]).alias("is_best")
    )


def backtest(ratings: DataFrame, lam: float = DEFAULT_LAM) -> DataFrame:
    """Return the model and mean baseline RMSE for each year after the first, training on all earlier years."""
    ratings = ratings.withColumn("fold", utc_year())
    years = sorted(ratings.agg(F.collect_set("fold")).first()[0])
    penalty_grid = [Penalties.shared(lam), Penalties.shared(math.inf)]
    # With fewer than two years there is nothing to predict; placeholder year 0 yields an empty result.
    errors_df = compute_holdout_errors(
        ratings, [TIMELESS_EFFECTS], penalty_grid, Folds(years[1:] or [0], forward=True)
    )
    return errors_df.groupBy(F.col("fold").alias("year")).agg(
        F.max("n_fit").alias("n_fit"),
        F.max("n_held").alias("n_scored"),
        F.max("n_unscored").alias("n_cold"),
        F.min_by("rmse", "setting").alias("rmse"),
        F.max_by("rmse", "setting").alias("baseline_rmse"),
    )
