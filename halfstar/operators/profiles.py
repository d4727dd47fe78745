"""Descriptive statistics for valid ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_YEAR,
    nearest_week,
    utc_year,
)
from halfstar.functions.genres import single_genres
from halfstar.functions.metrics import (
    mean_rating,
    merged_moments,
    rating_moments,
    standard_error,
)
from halfstar.functions.scale import RATING_STEP, bin_number, half_steps
from halfstar.operators.catalogue import join_movie_metadata
from halfstar.operators.lookup import Lookup
from halfstar.operators.ranking import add_row_numbers


def compute_movie_moments(ratings: DataFrame) -> DataFrame:
    """Aggregate ``n``, ``total`` and ``squares`` per movie. Reports join the catalogue to this, not to raw ratings."""
    return ratings.groupBy("movie_id").agg(*rating_moments())


def _compute_rating_stats(ratings: DataFrame) -> DataFrame:
    """Return one row with ``n``, ``mean_rating``, ``sd`` and ``within`` (the levels within one ``sd`` of the mean).

    The comparison uses exact integer arithmetic because a rating level can fall exactly on the boundary.
    """
    return (
        ratings.groupBy(half_steps().alias("steps"))
        .agg(F.expr("cast(count(*) AS decimal(16, 0)) AS size"))
        .selectExpr(
            "sum(size) AS n",
            "sum(size * steps) AS total",
            "sum(size) * sum(size * steps * steps) - sum(size * steps) * sum(size * steps) AS scatter",
            "collect_list(struct(steps, size)) AS levels",
        )
        .selectExpr(
            "coalesce(bigint(n), 0) AS n",
            "double(total) / double(2 * n) AS mean_rating",
            "sqrt(scatter) / double(2 * n) AS sd",
            "filter(levels, level -> (n * level.steps - total) * (n * level.steps - total) <= scatter) AS within",
        )
    )


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with the count, mean, population SD and percentage of ratings within one SD of the mean."""
    return _compute_rating_stats(ratings).selectExpr(
        "n",
        "mean_rating",
        "sd",
        "mean_rating - sd AS low",
        "mean_rating + sd AS high",
        "try_divide(100 * aggregate(within, 0D, (sum, level) -> sum + level.size), n) AS pct_within",
    )


def filter_within_one_sd(ratings: DataFrame) -> DataFrame:
    """Keep ratings within one standard deviation of the mean and add ``centered``, the rating minus the mean."""
    stats = _compute_rating_stats(ratings).first()
    filtered = ratings.filter(
        F.col("rating").isin([level.steps * RATING_STEP for level in stats.within])
    )
    return filtered.withColumn("centered", F.col("rating") - F.lit(stats.mean_rating))


def aggregate_by_bin(
    df: DataFrame, value_col: str, *agg_exprs: Column, width: float = RATING_STEP
) -> DataFrame:
    """Compute ``n`` and any extra aggregates per ``bin``, filling gaps between the first and last non-empty bins."""
    bins = df.groupBy(bin_number(value_col, width).alias("number")).agg(
        F.count("*").alias("n"), *agg_exprs
    )
    bin_ranges = bins.selectExpr(
        "*", "coalesce(lead(number) OVER (ORDER BY number) - 1, number) AS last"
    )
    return bin_ranges.selectExpr(
        "*", "explode(sequence(number, last)) AS filled"
    ).select(
        (F.col("filled") * float(width)).alias("bin"),
        F.expr("if(filled = number, n, 0) AS n"),
        *(
            F.expr(f"if(filled = number, {name}, NULL) AS {name}")
            for name in bins.columns[2:]
        ),
    )


def weekly_means(ratings: DataFrame) -> DataFrame:
    """Compute ``n`` and ``mean_rating`` for each week that has ratings. Also supports streaming DataFrames."""
    return ratings.groupBy(nearest_week().alias("week")).agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating")
    )


def _error_bar_columns() -> list[Column]:
    mean, se = mean_rating(), standard_error()
    return [
        mean.alias("mean_rating"),
        se.alias("se"),
        (mean - 2 * se).alias("low"),
        (mean + 2 * se).alias("high"),
    ]


def profile_genre_combinations(
    moments: DataFrame, movies: DataFrame, min_ratings: int = 1
) -> DataFrame:
    """Compute the mean, error bars and rank of each genre combination with at least ``min_ratings`` ratings.

    ``moments`` is the output of ``compute_movie_moments``.
    """
    profile = (
        join_movie_metadata(moments, movies, "genres")
        .groupBy("genres")
        .agg(*merged_moments())
        .filter(F.col("n") >= min_ratings)
        .select("genres", "n", *_error_bar_columns())
    )
    ranked = add_row_numbers(
        profile, ["mean_rating", F.asc_nulls_last("genres")], "rank"
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def compute_genre_means(moments: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count, rated movie count, mean and error bars of each individual genre.

    ``moments`` is the output of ``compute_movie_moments``.
    """
    return (
        join_movie_metadata(moments, movies, "genres")
        .withColumn("genre", F.explode(single_genres()))
        .groupBy("genre")
        .agg(*merged_moments(), F.count("*").alias("n_movies"))
        .select("genre", "n", "n_movies", *_error_bar_columns())
    )


def compute_movie_means(moments: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each rated movie's title, ``n`` and ``mean_rating`` from the output of ``compute_movie_moments``."""
    return join_movie_metadata(moments, movies, "title").select(
        "movie_id", "title", "n", mean_rating().alias("mean_rating")
    )


def count_distinct_levels(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings and distinct users, movies, weeks and genre combinations in a single scan, returning one row."""
    keys = ["user_id", "movie_id", "week"]
    level_counts = (
        ratings.withColumn("week", nearest_week())
        .groupingSets([[key] for key in keys], *keys)
        .count()
    )
    per_movie = level_counts.groupBy("movie_id").agg(
        F.sum("count").alias("n"),
        F.count("user_id").alias("n_users"),
        F.count("week").alias("n_weeks"),
    )
    return join_movie_metadata(per_movie, movies, "genres").selectExpr(
        "coalesce(sum(n) FILTER (WHERE movie_id IS NOT NULL), 0) AS n_ratings",
        "coalesce(sum(n_users), 0) AS n_users",
        "count(movie_id) AS n_movies",
        "coalesce(sum(n_weeks), 0) AS n_weeks",
        "count(DISTINCT if(movie_id IS NULL, NULL, struct(genres))) AS n_genres",
    )


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's activity, mean rating and ``leniency`` (the average of rating minus movie mean)."""
    movie_means = Lookup.store(
        ratings.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean")), "movie_id"
    )
    user_movie_stats = ratings.groupBy("user_id", "movie_id").agg(
        *rating_moments(), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return (
        movie_means.attach(user_movie_stats, probe=ratings)
        .groupBy("user_id")
        .agg(
            *merged_moments(),
            F.count("*").alias("n_movies"),
            F.expr("sum(total - n * movie_mean) / sum(n) AS leniency"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .withColumns({"mean_rating": mean_rating(), "se": standard_error()})
        .select(
            "user_id",
            "n",
            "n_movies",
            "mean_rating",
            "se",
            "leniency",
            "first_ts",
            "last_ts",
        )
    )


def compute_half_star_usage(ratings: DataFrame) -> DataFrame:
    """Count half-star ratings per year, along with the users who gave at least one."""
    return (
        ratings.groupBy(utc_year().alias("year"), "user_id")
        .agg(
            F.count("*").alias("given"),
            F.count_if(half_steps() % 2 == 1).alias("halves"),
        )
        .groupBy("year")
        .agg(
            F.expr("sum(given) AS n"),
            F.expr("sum(halves) AS n_half"),
            F.expr("100 * sum(halves) / sum(given) AS pct_half"),
            F.expr("count(*) AS n_users"),
            F.expr("count_if(halves > 0) AS n_half_users"),
        )
    )


def compute_rating_drift(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = 50, min_days: int = 365
) -> DataFrame:
    """Compute each movie's least-squares slope in stars per year, with its standard error.

    Only includes movies with at least ``min_ratings`` ratings spanning at least ``min_days`` days.
    """
    years = F.col("ts") / SECONDS_PER_YEAR
    slopes = (
        ratings.groupBy("movie_id")
        .agg(
            F.count("*").alias("n"),
            F.expr("max(ts) - min(ts) AS span"),
            F.var_pop(years).alias("var_time"),
            F.var_pop("rating").alias("var_rating"),
            F.covar_pop(years, "rating").alias("covariance"),
        )
        .filter(
            (F.col("n") >= min_ratings) & (F.col("span") >= min_days * SECONDS_PER_DAY)
        )
        .withColumn("slope", F.expr("try_divide(covariance, var_time)"))
    )
    return join_movie_metadata(slopes, movies, "title").selectExpr(
        "movie_id",
        "title",
        "n",
        "slope",
        "sqrt(try_divide(greatest(var_rating - slope * covariance, 0D), (n - 2) * var_time)) AS slope_se",
    )
