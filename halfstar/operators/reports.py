"""Build and write the study's nine descriptive reports."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame

from halfstar.operators import charts, profiles, trend
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import union_by_name, write_table

POPULAR_MIN_RATINGS = 1000

# Summary metrics for each report, as SQL expressions in the form {label: value}.
REPORT_METRICS = {
    "rating_summary": {
        f"'{name}'": name for name in ("mean_rating", "sd", "low", "high", "pct_within")
    },
    "distinct_level_counts": {"'n_genres'": "n_genres"},
    "rating_histogram": {"bin": "n"},
    "most_rated_at_level": {"concat(level, ':', movie_id)": "n"},
    "weekly_mean": {"week": "mean_rating"},
    "rating_trend": {"point": "trend"},
    "genre_profile": {"genres": "mean_rating"},
    "popular_genre_profile": {"genres": "mean_rating"},
    "top_movies": {"movie_id": "rating"},
}


def write_reports(ratings: DataFrame, movies: DataFrame, folder: str) -> DataFrame:
    """Write each report to its own table and return the summary metrics as ``section``, ``label`` and ``value``."""
    spark = ratings.sparkSession
    moments, weekly_means = run_concurrently(
        spark,
        lambda: materialize(profiles.compute_movie_moments(ratings)),
        lambda: materialize(profiles.weekly_means(ratings)),
    )
    builders = {
        "rating_summary": lambda: profiles.summarize_ratings(ratings),
        "distinct_level_counts": lambda: profiles.count_distinct_levels(
            ratings, movies
        ),
        "rating_histogram": lambda: profiles.aggregate_by_bin(ratings, "rating"),
        "most_rated_at_level": lambda: charts.top_movies_per_rating_level(
            ratings, movies
        ),
        "weekly_mean": lambda: weekly_means,
        "rating_trend": lambda: trend.compute_trend_curve(weekly_means),
        "genre_profile": lambda: profiles.profile_genre_combinations(moments, movies),
        "popular_genre_profile": lambda: profiles.profile_genre_combinations(
            moments, movies, POPULAR_MIN_RATINGS
        ),
        "top_movies": lambda: charts.top_movies_by_mean(moments, movies),
    }

    def write_report(name: str) -> DataFrame:
        stack_args = ", ".join(
            f"string({label}), double({value})"
            for label, value in REPORT_METRICS[name].items()
        )
        report = write_table(builders[name](), folder, name)
        return report.selectExpr(
            f"'{name}' AS section",
            f"stack({len(REPORT_METRICS[name])}, {stack_args}) AS (label, value)",
        )

    return union_by_name(
        run_concurrently(
            spark, *(functools.partial(write_report, name) for name in builders)
        )
    )
