"""Jobs that fit, compare, save and serve the additive rating models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import squared_error
from halfstar.operators import comparison
from halfstar.operators.effects import (
    ALL_EFFECTS,
    DEFAULT_LAM,
    MOVIE_USER,
    EffectModel,
    model_name,
)
from halfstar.operators.registry import load_serving_model
from halfstar.operators.splits import Split
from halfstar.operators.tuning import LAM_GRID, compute_penalty_curves
from halfstar.plans.inputs import (
    make_level_transform,
    load_model_rows,
    load_model_split,
)
from halfstar.session import run_concurrently
from halfstar.sources.scratch import discard, materialize, resolve_output_folder
from halfstar.sources.tables import read_input, write_table

__all__ = [
    "model_mean",
    "model_movie_user",
    "model_week",
    "model_genres",
    "model_full",
    "model_reg_movie_user",
    "model_reg_genres",
    "model_reg_week",
    "model_reg_full",
    "model_final",
    "model_leaderboard",
    "predict_ratings",
    "fit_effects",
    "score_with_saved_model",
]


def model_mean(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Return the test RMSE of always predicting the training mean, the baseline for all other models."""
    return comparison.mean_score(
        load_model_split(spark, data_dir, split_dir, effects=())
    )


def _evaluate_unregularized(
    spark: SparkSession, data_dir: str, split_dir: str | None, effects: Sequence[str]
) -> DataFrame:
    return comparison.plain_score(
        load_model_split(spark, data_dir, split_dir, effects), effects
    )


def model_movie_user(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Return the test RMSE of the unregularized model with movie and user effects."""
    return _evaluate_unregularized(spark, data_dir, split_dir, MOVIE_USER)


def model_week(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Return the test RMSE of the unregularized model with movie, user and week effects."""
    return _evaluate_unregularized(spark, data_dir, split_dir, (*MOVIE_USER, "week"))


def model_genres(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Return the test RMSE of the unregularized model with movie, user and genres effects."""
    return _evaluate_unregularized(spark, data_dir, split_dir, (*MOVIE_USER, "genres"))


def model_full(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Return the test RMSE of the unregularized model with all four effects."""
    return _evaluate_unregularized(spark, data_dir, split_dir, ALL_EFFECTS)


def _evaluate_tuned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    split_dir: str | None,
    lams: Sequence[float],
    effects: Sequence[str],
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, "tuned_model")
    split = load_model_split(spark, data_dir, split_dir, effects)
    curve = write_table(
        compute_penalty_curves(split, [effects], lams), folder, "tuning_curves"
    )
    EffectModel.fit(split.train, effects, comparison.chosen_lam(curve, effects)).save(
        f"{folder}/model"
    )
    method = F.lit(comparison.TUNED_METHODS[model_name(effects)]).alias("method")
    return comparison.curve_summaries(curve).select(
        method, "lam", "n_test", "n_unscored", "rmse"
    )


def model_reg_movie_user(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
    lams: Sequence[float] = LAM_GRID,
) -> DataFrame:
    """Tune a shared penalty for movie and user effects, and return the best value with its test RMSE.

    Writes ``tuning_curves`` and the ``model`` fitted with that penalty.
    """
    return _evaluate_tuned(spark, data_dir, output_dir, split_dir, lams, MOVIE_USER)


def model_reg_genres(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
    lams: Sequence[float] = LAM_GRID,
) -> DataFrame:
    """Tune a shared penalty for movie, user and genres effects, and return the best value with its test RMSE.

    Writes ``tuning_curves`` and the ``model`` fitted with that penalty.
    """
    return _evaluate_tuned(
        spark, data_dir, output_dir, split_dir, lams, (*MOVIE_USER, "genres")
    )


def model_reg_week(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
    lams: Sequence[float] = LAM_GRID,
) -> DataFrame:
    """Tune a shared penalty for movie, user and week effects, and return the best value with its test RMSE.

    Writes ``tuning_curves`` and the ``model`` fitted with that penalty.
    """
    return _evaluate_tuned(
        spark, data_dir, output_dir, split_dir, lams, (*MOVIE_USER, "week")
    )


def model_reg_full(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
    lams: Sequence[float] = LAM_GRID,
) -> DataFrame:
    """Tune a shared penalty for all four effects, and return the best value with its test RMSE.

    Writes ``tuning_curves`` and the ``model`` fitted with that penalty.
    """
    return _evaluate_tuned(spark, data_dir, output_dir, split_dir, lams, ALL_EFFECTS)


def deliver_final_model(split: Split, curves: DataFrame, folder: str) -> DataFrame:
    """Refit with the best penalty in ``curves``, write ``model`` and ``validation_predictions``, and evaluate them."""
    model = comparison.refit_on_dev(split, comparison.chosen_lam(curves, ALL_EFFECTS))
    _, predictions = run_concurrently(
        curves.sparkSession,
        lambda: model.save(f"{folder}/model"),
        lambda: write_table(
            model.predict(split.validation, packed=True),
            folder,
            "validation_predictions",
        ),
    )
    return comparison.final_score(model, predictions)


def model_final(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
    lams: Sequence[float] = LAM_GRID,
) -> DataFrame:
    """Tune the four-effect model, refit it on the full development set and compare its validation RMSE to the target.

    Writes ``model`` and ``validation_predictions``.
    """
    split = load_model_split(spark, data_dir, split_dir)
    curves = compute_penalty_curves(split, [ALL_EFFECTS], lams)
    return deliver_final_model(
        split, curves, resolve_output_folder(spark, output_dir, "model_final")
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
    lams: Sequence[float] = LAM_GRID,
) -> DataFrame:
    """Compare the RMSE of all ten models, from the mean baseline to the final model.

    Writes ``results``, ``tuning_curves``, the final ``model`` and its ``validation_predictions``.
    """
    folder = resolve_output_folder(spark, output_dir, "model_leaderboard")
    split = load_model_split(spark, data_dir, split_dir)
    baseline_score, curves = run_concurrently(
        spark,
        lambda: comparison.mean_score(split),
        lambda: write_table(
            comparison.all_curves(split, lams), folder, "tuning_curves"
        ),
    )
    final_score = deliver_final_model(split, curves, folder)
    return write_table(
        comparison.leaderboard(baseline_score, curves, final_score), folder, "results"
    ).orderBy("step")


def fit_and_score_test(
    spark: SparkSession, data_dir: str, split_dir: str | None, lam: float
) -> tuple[EffectModel, DataFrame]:
    """Fit the four-effect model on the training set and return it with the scored test set."""
    split = load_model_split(spark, data_dir, split_dir)
    model = EffectModel.fit(split.train, ALL_EFFECTS, lam)
    return model, model.predict(split.test, packed=True)


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Return each test rating with its four effects, prediction and squared error."""
    _, scored = fit_and_score_test(spark, data_dir, split_dir, lam)
    effect_columns = (f"b_{effect}" for effect in ALL_EFFECTS)
    return scored.select(
        "rating_id",
        "rating",
        *effect_columns,
        "prediction",
        squared_error().alias("squared_error"),
    )


def fit_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Fit the mean and all four effects on all valid ratings, and return them as a table.

    Writes ``model``. An existing model can still be loaded and used until the new one is fully written.
    """
    model_dir = f"{resolve_output_folder(spark, output_dir, 'fit_effects')}/model"
    return EffectModel.fit(
        load_model_rows(spark, data_dir), ALL_EFFECTS, lam, folder=model_dir
    ).to_table()


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all requests with a saved model, using a zero effect for an unseen user, movie or week.

    Writes ``predictions``. If ``model_dir`` (a model or a registry) is given, the rating log is not read.
    Otherwise ``model`` is fitted and saved first.
    """
    folder = resolve_output_folder(spark, output_dir, "score_with_saved_model")
    if not model_dir:
        fit_effects(spark, data_dir, folder)
    model = load_serving_model(spark, model_dir or f"{folder}/model")
    add_levels = make_level_transform(spark, data_dir, list(model.tables))
    # Joins to large tables scan the requests for hot keys. Materialize so each scan doesn't repeat the dedup shuffle.
    requests = materialize(read_input(spark, data_dir, "score_requests").distinct())
    predictions = model.predict(add_levels(requests), unseen_as_zero=True, packed=True)
    predictions = write_table(
        predictions.select("request_id", "prediction", "n_unseen"),
        folder,
        "predictions",
    )
    discard(requests)
    return predictions
