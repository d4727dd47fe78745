"""Input loaders shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.scale import is_valid
from halfstar.operators.catalogue import catalogue_lookup, with_week
from halfstar.operators.effects import ALL_EFFECTS, MOVIE_USER, EffectModel
from halfstar.operators.lookup import Lookup
from halfstar.operators.splits import Split, split_development
from halfstar.session import run_concurrently
from halfstar.sources.tables import read_input


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings table, keeping only complete rows with a value on the rating scale."""
    return read_input(spark, data_dir, "ratings").filter(is_valid())


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movies table."""
    return read_input(spark, data_dir, "movies")


def make_level_transform(
    spark: SparkSession, data_dir: str, effects: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``week``, plus ``genres`` if the effects require it and the column is missing."""
    if "genres" not in effects:
        return with_week
    genre_lookup = catalogue_lookup(read_movies(spark, data_dir), "genres")
    return lambda df: with_week(
        df if "genres" in df.columns else genre_lookup.attach_skewed(df)
    )


def load_model_rows(
    spark: SparkSession, data_dir: str, effects: Sequence[str] = ALL_EFFECTS
) -> DataFrame:
    """Load all valid ratings with the level columns required by ``effects``."""
    return make_level_transform(spark, data_dir, effects)(
        read_valid_ratings(spark, data_dir)
    )


def load_model_split(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None,
    effects: Sequence[str] = ALL_EFFECTS,
) -> Split:
    """Load or compute the development split and add the level columns required by ``effects``."""
    split, add_levels = run_concurrently(
        spark,
        lambda: (
            Split.load(spark, split_dir)
            if split_dir
            else split_development(read_valid_ratings(spark, data_dir))
        ),
        lambda: make_level_transform(spark, data_dir, effects),
    )
    return Split(add_levels(split.rows))


def load_user_movie_split(
    spark: SparkSession, data_dir: str, split_dir: str | None
) -> Split:
    """Load or compute the development split for models using only users and movies. A computed split omits ``ts``."""
    return (
        Split.load(spark, split_dir)
        if split_dir
        else split_development(read_valid_ratings(spark, data_dir).drop("ts"))
    )


def compute_baseline_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid ratings with their ``residual`` after removing regularized movie and user effects."""
    ratings = read_valid_ratings(spark, data_dir)
    return EffectModel.fit(ratings, MOVIE_USER).residuals(ratings)


def compute_active_user_residuals(
    spark: SparkSession, data_dir: str, min_ratings: int
) -> DataFrame:
    """Return the ``compute_baseline_residuals`` rows for users with at least ``min_ratings`` ratings.

    User effects are filtered before the join, which makes the lookup table much smaller.
    """
    ratings = read_valid_ratings(spark, data_dir)
    model = EffectModel.fit(ratings, MOVIE_USER)
    active_user_effects = Lookup.store(
        model.tables["user"].table.filter(f"n >= {min_ratings}"), "user_id"
    )
    return (
        replace(model, tables={**model.tables, "user": active_user_effects})
        .residuals(ratings)
        .filter("n_user IS NOT NULL")
    )
