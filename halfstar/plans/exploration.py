"""Descriptive reports on the valid ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.scale import RATING_STEP
from halfstar.operators import charts, profiles, reports, sketches, trend
from halfstar.plans.inputs import read_movies, load_model_split, read_valid_ratings
from halfstar.sources.scratch import resolve_output_folder

__all__ = [
    "rating_summary",
    "ratings_within_sd",
    "rating_histogram",
    "half_star_share",
    "distinct_level_counts",
    "weekly_mean",
    "rating_trend",
    "rating_trend_band",
    "approx_weekly_reach",
    "genre_profile",
    "popular_genre_profile",
    "single_genre_profile",
    "movie_rating_counts",
    "movie_reception_drift",
    "user_rating_profile",
    "most_rated_at_level",
    "approx_most_rated",
    "top_movies",
    "top_movies_regularized",
    "top_movies_per_genre",
    "exploration_report",
]


def _load_movie_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.compute_movie_moments(read_valid_ratings(spark, data_dir))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating mean, standard deviation and percentage within one standard deviation of the mean."""
    return profiles.summarize_ratings(read_valid_ratings(spark, data_dir))


def ratings_within_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings within one standard deviation of the mean, with their mean-centered values."""
    filtered_ratings = profiles.filter_within_one_sd(
        read_valid_ratings(spark, data_dir)
    )
    return filtered_ratings.select(
        "rating_id", "user_id", "movie_id", "rating", "centered"
    )


def rating_histogram(
    spark: SparkSession, data_dir: str, bin_width: float = RATING_STEP
) -> DataFrame:
    """Count ratings per bin (half a star by default), zero-filling empty bins within the observed range."""
    return profiles.aggregate_by_bin(
        read_valid_ratings(spark, data_dir), "rating", width=bin_width
    )


def half_star_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count half-star ratings and the users who gave them, per year."""
    return profiles.compute_half_star_usage(read_valid_ratings(spark, data_dir))


def distinct_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of users, movies, weeks and genre combinations, which determine model size."""
    return profiles.count_distinct_levels(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def weekly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per week."""
    return profiles.weekly_means(read_valid_ratings(spark, data_dir))


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth trend to the weekly means and evaluate it at 80 points."""
    return trend.compute_trend_curve(weekly_mean(spark, data_dir))


def rating_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed trend of the weekly means with its 95% confidence band."""
    return trend.compute_trend_band(weekly_mean(spark, data_dir))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, distinct movies and cumulative distinct users per week."""
    return sketches.estimate_weekly_reach(read_valid_ratings(spark, data_dir))


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating with error bars per genre combination, ranked by ascending mean."""
    return profiles.profile_genre_combinations(
        _load_movie_moments(spark, data_dir), read_movies(spark, data_dir)
    )


def popular_genre_profile(
    spark: SparkSession, data_dir: str, min_ratings: int = reports.POPULAR_MIN_RATINGS
) -> DataFrame:
    """Compute the genre profile for combinations with at least ``min_ratings`` ratings, ranked after filtering."""
    return profiles.profile_genre_combinations(
        _load_movie_moments(spark, data_dir), read_movies(spark, data_dir), min_ratings
    )


def single_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating with error bars per genre; a rating counts toward each of its movie's genres."""
    return profiles.compute_genre_means(
        _load_movie_moments(spark, data_dir), read_movies(spark, data_dir)
    )


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, rating count and mean rating of every rated movie."""
    return profiles.compute_movie_means(
        _load_movie_moments(spark, data_dir), read_movies(spark, data_dir)
    )


def movie_reception_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear rating trend, in stars per year, for each frequently rated movie."""
    return profiles.compute_rating_drift(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity and leniency (their average deviation from each movie's mean rating)."""
    return profiles.build_user_profiles(read_valid_ratings(spark, data_dir))


def most_rated_at_level(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[float] = charts.CHARTED_LEVELS,
    k: int = 5,
) -> DataFrame:
    """Return the top k movies by rating count at each of the given rating levels, including ties."""
    return charts.top_movies_per_rating_level(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir), levels, k
    )


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that account for at least 0.5% of the ratings at each level, with approximate counts."""
    return sketches.find_frequent_movies(read_valid_ratings(spark, data_dir))


def top_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top k movies by raw mean rating. Their very low rating counts motivate regularization."""
    return charts.top_movies_by_mean(
        _load_movie_moments(spark, data_dir), read_movies(spark, data_dir), k
    )


def top_movies_regularized(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top k movies by regularized score, along with their unregularized ranks."""
    return charts.top_movies_by_score(
        _load_movie_moments(spark, data_dir), read_movies(spark, data_dir), k
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top k movies by regularized score in each individual genre."""
    return charts.best_per_genre(
        _load_movie_moments(spark, data_dir), read_movies(spark, data_dir), k
    )


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Run the study's nine descriptive reports on the training set and return their key metrics.

    Writes each full report to a separate table.
    """
    train = load_model_split(spark, data_dir, split_dir, effects=()).train
    folder = resolve_output_folder(spark, output_dir, "exploration_report")
    return reports.write_reports(train, read_movies(spark, data_dir), folder)
