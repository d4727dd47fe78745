"""Holdout error of the additive model across penalties and folds, without refitting for each combination.

One pass over the ratings (``residual_sums``) computes the squared error after the movie and user effects,
along with residual sums per week and genre combination. Later steps need only those small tables: an
effect b on a level with n held-out rows, whose residuals sum to e, changes the squared error by
``b * (n * b - 2 * e)``.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.blocks import BLOCK_ROWS
from halfstar.operators.effects import LEVEL_COLUMNS, MOVIE_USER, model_name
from halfstar.operators.lookup import Lookup
from halfstar.operators.residual_sums import SUM_COLUMNS, Folds, Penalties, level_sums
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import union_by_name


def compute_holdout_errors(
    rows: DataFrame,
    models: Sequence[Sequence[str]],
    penalty_grid: Sequence[Penalties],
    folds: Folds,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute the holdout error for every combination of model, penalty setting and fold.

    ``rows`` contains valid ratings with ``fold`` and effect level columns. Every model must start with
    the movie and user effects, optionally followed by week, genres or both. The result has ``model``,
    ``fold``, ``setting`` (an index into ``penalty_grid``), ``n_fit``, ``n_held``, ``n_unscored`` (held-out
    rows with an unseen level) and ``rmse``, which treats the effect of an unseen level as zero. Folds
    with no held-out rows or no training rows are omitted.
    """
    if any(tuple(model[:2]) != MOVIE_USER for model in models):
        raise ValueError(
            "Every model of a sweep must start with the movie and user effects."
        )
    extra_effects = list(
        dict.fromkeys(effect for model in models for effect in model[2:])
    )
    effect_pairs = list(
        dict.fromkeys(tuple(model[2:]) for model in models if len(model[2:]) == 2)
    )
    rows = rows.select(
        "rating_id",
        "user_id",
        "movie_id",
        "rating",
        "fold",
        *(LEVEL_COLUMNS[name] for name in extra_effects),
    )
    residual_sums, *cooccurrence_dfs = run_concurrently(
        rows.sparkSession,
        lambda: level_sums(rows, extra_effects, penalty_grid, folds, block_rows),
        *(
            functools.partial(_count_cooccurrences, rows, *pair, folds)
            for pair in effect_pairs
        ),
    )
    lams_sql = ", ".join(f"double('{penalties.later}')" for penalties in penalty_grid)
    effect_value = F.expr(
        f"if(n_fit > 0, fit_sum / (n_fit + array({lams_sql})[setting]), 0D) AS value"
    )

    # A model's squared error is the sum of the terms for each prefix of its effect sequence.
    error_terms = {
        MOVIE_USER: _get_level_sums(residual_sums, "user").selectExpr(
            "fold",
            "setting",
            "n_fit",
            "n_held",
            "n_cold AS n_unscored",
            "held_sum AS squares",
        )
    }
    for effect in extra_effects:
        error_terms[(*MOVIE_USER, effect)] = _compute_error_delta(
            _get_level_sums(residual_sums, effect), effect_value
        )
    for pair, cooccurrence_df in zip(effect_pairs, cooccurrence_dfs):
        error_terms[(*MOVIE_USER, *pair)] = _compute_error_delta(
            _subtract_effect(residual_sums, cooccurrence_df, *pair, effect_value),
            effect_value,
        )
    error_dfs = []
    for prefix, term_df in error_terms.items():
        if model_names := [
            model_name(model)
            for model in models
            if tuple(model[: len(prefix)]) == prefix
        ]:
            error_dfs.append(term_df.withColumn("model", F.explode(F.lit(model_names))))
    return (
        union_by_name(error_dfs)
        .groupBy("model", "fold", "setting")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_fit", "n_held", "n_unscored", "squares")
            )
        )
        .filter("n_held > 0")
        .selectExpr(
            "* EXCEPT (squares)", "sqrt(greatest(squares, 0D) / n_held) AS rmse"
        )
    )


def _get_level_sums(residual_sums: Lookup, effect: str) -> DataFrame:
    return residual_sums.table.filter(F.col("effect") == effect)


def _compute_error_delta(level_sums_df: DataFrame, effect_value: Column) -> DataFrame:
    """Compute the change in squared error and unscored row count from applying each level's effect.

    Genres are determined by the movie, so week is the only extra level that can be unseen for a known movie.
    """
    return level_sums_df.select("*", effect_value).selectExpr(
        "fold",
        "setting",
        "0L AS n_fit",
        "0L AS n_held",
        "if(n_fit > 0, 0, n_held - n_cold) AS n_unscored",
        "value * (n_held * value - 2 * held_sum) AS squares",
    )


def _count_cooccurrences(
    rows: DataFrame, first: str, second: str, folds: Folds
) -> DataFrame:
    """Count the training and held-out rows per fold for each pair of levels of two effects."""
    level_cols = (
        F.col(LEVEL_COLUMNS[first]).alias("earlier"),
        F.col(LEVEL_COLUMNS[second]).alias("level"),
    )
    fold_counts = (
        F.struct(
            F.lit(fold).alias("fold"),
            F.count_if(folds.fits(F.col("fold"), fold)).alias("n_fit"),
            F.expr(f"count_if(fold = {fold}) AS n_held"),
        )
        for fold in folds.held_out
    )
    counts_df = materialize(
        rows.groupBy(*level_cols).agg(F.array(*fold_counts).alias("counts"))
    )
    return counts_df.selectExpr(
        "string(earlier) AS earlier", "string(level) AS level", "inline(counts)"
    )


def _subtract_effect(
    residual_sums: Lookup,
    cooccurrence_df: DataFrame,
    first: str,
    second: str,
    effect_value: Column,
) -> DataFrame:
    """Return the residual sums for each level of the second effect after subtracting the first effect."""
    first_effect_df = (
        _get_level_sums(residual_sums, first)
        .groupBy("fold", F.col("level").alias("earlier"))
        .agg(F.collect_list(F.struct("setting", effect_value)).alias("values"))
    )
    adjustments_df = (
        Lookup(
            first_effect_df,
            ("fold", "earlier"),
            residual_sums.n_rows,
            residual_sums.n_bytes,
            null_is_key=True,
        )
        .attach(cooccurrence_df, "inner")
        .selectExpr("fold", "level", "n_fit", "n_held", "inline(values)")
        .selectExpr(
            "fold",
            "setting",
            "level",
            "-n_fit * value AS fit_sum",
            "-n_held * value AS held_sum",
        )
    )
    return (
        _get_level_sums(residual_sums, second)
        .unionByName(adjustments_df, allowMissingColumns=True)
        .groupBy("fold", "setting", "level")
        .agg(*(F.sum(name).alias(name) for name in SUM_COLUMNS))
    )
