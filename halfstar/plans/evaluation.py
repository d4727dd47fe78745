"""Hyperparameter tuning and error analysis jobs for the additive model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import diagnostics, sketches, tuning
from halfstar.operators.effects import (
    ALL_EFFECTS,
    DEFAULT_LAM,
    MOVIE_USER,
    summarize_errors,
)
from halfstar.operators.skew import repartition_small_input
from halfstar.plans.inputs import (
    compute_baseline_residuals,
    read_movies,
    make_level_transform,
    load_model_rows,
    load_model_split,
    read_valid_ratings,
)
from halfstar.plans.models import fit_and_score_test

__all__ = [
    "lambda_sweep",
    "separate_lambda_grid",
    "cross_validate_lambda",
    "effect_ablation",
    "effect_order_comparison",
    "yearly_backtest",
    "model_smooth_time",
    "error_by_support",
    "error_by_genre",
    "largest_errors",
    "prediction_calibration",
    "model_gain_significance",
    "bootstrap_rmse_interval",
    "approx_residual_quantiles",
]

_HAS_PREDICTION = "prediction IS NOT NULL"


def lambda_sweep(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    lams: Sequence[float] = tuning.LAM_GRID,
) -> DataFrame:
    """Compute test RMSE per penalty (default 0 to 10) for the four regularized models, flagging each model's best."""
    curves = tuning.compute_penalty_curves(
        load_model_split(spark, data_dir, split_dir), lams=lams
    )
    return curves.select("model", "lam", "rmse", "is_best")


def separate_lambda_grid(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compute test RMSE over a grid of separate movie and user penalties from 0 to 10."""
    return tuning.grid_search_penalties(
        load_model_split(spark, data_dir, split_dir, MOVIE_USER)
    )


def cross_validate_lambda(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 5,
    lams: Sequence[float] = tuning.LAM_GRID,
) -> DataFrame:
    """Cross-validate the four-effect model at each penalty, so that no single holdout set biases the result."""
    ratings = make_level_transform(spark, data_dir, ALL_EFFECTS)(
        repartition_small_input(read_valid_ratings(spark, data_dir), "rating_id")
    )
    return tuning.cross_validate(ratings, lams, n_folds)


def effect_ablation(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Compute test RMSE for all 16 effect subsets to isolate each effect's contribution."""
    return tuning.run_ablation(load_model_split(spark, data_dir, split_dir), lam)


def effect_order_comparison(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Compute test RMSE for all 24 orders in which the effects can be fitted."""
    return tuning.compare_effect_orders(
        load_model_split(spark, data_dir, split_dir), lam
    )


def yearly_backtest(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute each year's RMSE using a model trained only on earlier years, as in production."""
    return tuning.backtest(load_model_rows(spark, data_dir), lam)


def model_smooth_time(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Compute test RMSE with the week effect replaced by a smooth trend, which also covers weeks unseen in train."""
    split = load_model_split(spark, data_dir, split_dir, MOVIE_USER)
    predictions = diagnostics.predict_with_time_trend(split.train, split.test, lam)
    return summarize_errors(predictions).withColumnRenamed("n", "n_test")


def error_by_support(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Compute test RMSE by the number of training ratings per movie or user, with and without regularization."""
    split = load_model_split(spark, data_dir, split_dir, MOVIE_USER)
    return diagnostics.errors_by_support(split.train, split.test, lam)


def error_by_genre(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Compute the four-effect model's test RMSE and bias per individual genre to show where it underperforms."""
    _, predictions = fit_and_score_test(spark, data_dir, split_dir, lam)
    return diagnostics.errors_by_genre(predictions.filter(_HAS_PREDICTION))


def largest_errors(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    lam: float = DEFAULT_LAM,
    k: int = 100,
) -> DataFrame:
    """Return the k test ratings with the largest absolute error under the four-effect model."""
    _, predictions = fit_and_score_test(spark, data_dir, split_dir, lam)
    return diagnostics.worst_misses(
        predictions.filter(_HAS_PREDICTION), read_movies(spark, data_dir), k
    )


def prediction_calibration(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Compare predicted and actual ratings in half-star bins, and count out-of-range predictions."""
    _, predictions = fit_and_score_test(spark, data_dir, split_dir, lam)
    return diagnostics.calibration(predictions.filter(_HAS_PREDICTION))


def model_gain_significance(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Check whether each effect significantly reduces test error, using paired per-row differences."""
    model, predictions = fit_and_score_test(spark, data_dir, split_dir, lam)
    return diagnostics.effect_gains(
        predictions.filter(_HAS_PREDICTION), model.mu, ALL_EFFECTS
    )


def bootstrap_rmse_interval(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Compute the four-effect model's test RMSE with a 95% confidence interval from a user-level bootstrap."""
    _, predictions = fit_and_score_test(spark, data_dir, split_dir, lam)
    return diagnostics.bootstrap_rmse(predictions.filter(_HAS_PREDICTION))


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles of the residuals after removing movie and user effects."""
    return sketches.estimate_yearly_quantiles(
        compute_baseline_residuals(spark, data_dir), "residual"
    )
