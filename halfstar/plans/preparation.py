"""Jobs that validate, enrich and split the rating log."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scale import is_valid
from halfstar.operators import cleaning, quality, sketches, splits
from halfstar.operators.catalogue import enrich
from halfstar.operators.lookup import Lookup
from halfstar.operators.sampling import StratifiedSampler, stratified_holdout
from halfstar.plans.inputs import read_movies, load_model_split, read_valid_ratings
from halfstar.session import run_concurrently
from halfstar.sources.scratch import resolve_output_folder
from halfstar.sources.tables import create_local_df, read_input, write_table

__all__ = [
    "rating_quality_audit",
    "clean_catalogue",
    "enrich_ratings",
    "cold_start_status",
    "stratified_split",
    "approx_holdout_split",
    "validation_split",
    "development_split",
    "split_balance",
]


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, off-scale ratings, unknown movie IDs and duplicates in the rating log before modelling."""
    return quality.audit_ratings(
        read_input(spark, data_dir, "ratings"), read_movies(spark, data_dir)
    )


def clean_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract years from titles, normalize genres, and merge duplicate movies along with their ratings.

    Writes ``cleaned_movies`` (deduplicated), ``movie_id_map`` and ``merged_ratings``, which retains every row of
    the rating log. Returns each catalogue movie with ``n``, the rating count of its canonical ID (``kept_id``).
    """
    folder = resolve_output_folder(spark, output_dir, "clean_catalogue")
    movies = cleaning.clean_movies(read_movies(spark, data_dir))
    write_table(
        movies.filter("movie_id = kept_id").drop("kept_id"), folder, "cleaned_movies"
    )
    id_map = write_table(movies.select("movie_id", "kept_id"), folder, "movie_id_map")
    ratings = write_table(
        cleaning.remap_movie_ids(read_input(spark, data_dir, "ratings"), id_map),
        folder,
        "merged_ratings",
    )
    counts = Lookup.store(
        ratings.groupBy(F.col("movie_id").alias("kept_id")).agg(
            F.count("*").alias("n")
        ),
        "kept_id",
    )
    return counts.attach(movies).fillna(0, "n")


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie title, genres, timestamp and week to every rating, including invalid ones."""
    ratings = read_input(spark, data_dir, "ratings")
    rated_at = F.timestamp_seconds("ts").alias("rated_at")
    return enrich(ratings, read_movies(spark, data_dir)).select(
        *ratings.columns, "title", "genres", rated_at, "week"
    )


def cold_start_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid feed event by whether its user and movie are known to a model fitted on the rating log."""
    feed = read_input(spark, data_dir, "rating_feed")
    events = (
        feed.filter(is_valid()).select("event_id", "user_id", "movie_id").distinct()
    )
    return quality.add_cold_start_status(events, read_valid_ratings(spark, data_dir))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    seed: int = 1,
    share: Fraction = splits.TEST_SHARE,
) -> DataFrame:
    """Stratify the ratings by quartile and hold out an exact fraction of each stratum, rounded up."""
    sampler = StratifiedSampler("holdout", share, seed)
    return stratified_holdout(read_valid_ratings(spark, data_dir), sampler).select(
        "rating_id", "stratum", "held_out"
    )


def approx_holdout_split(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Hold out about 10% of the ratings by hash, so assignments stay stable as the rating log grows."""
    return sketches.hashed_holdout(
        read_valid_ratings(spark, data_dir), seed=seed
    ).select("rating_id", "held_out")


def validation_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    validation_share: Fraction = splits.VALIDATION_SHARE,
) -> DataFrame:
    """Hold out a stratified validation set for final evaluation, keeping rows that cannot be scored in dev.

    Writes ``dev``, ``validation``, ``invalid_ratings`` and their ``row_counts``.
    """
    folder = resolve_output_folder(spark, output_dir, "validation_split")
    ratings = read_input(spark, data_dir, "ratings")
    assignments = splits.split_validation(
        ratings.filter(is_valid()), seed, validation_share
    )

    def write_and_count(df: DataFrame, table_name: str) -> dict:
        return {
            "name": table_name,
            "n": write_table(df.select(*ratings.columns), folder, table_name).count(),
        }

    row_counts = run_concurrently(
        spark,
        lambda: write_and_count(assignments.filter("side = 'dev'"), "dev"),
        lambda: write_and_count(
            assignments.filter("side = 'validation'"), "validation"
        ),
        lambda: write_and_count(ratings.filter(~is_valid()), "invalid_ratings"),
    )
    write_table(create_local_df(spark, row_counts).coalesce(1), folder, "row_counts")
    return assignments.select("rating_id", "stratum", "side", "returned")


def development_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    validation_share: Fraction = splits.VALIDATION_SHARE,
    test_share: Fraction = splits.TEST_SHARE,
) -> DataFrame:
    """Assign each valid rating to a subset: train, test, dropped or validation.

    Writes ``sides``, with subfolders holding the dev table and one table per subset. Pass the output folder to
    downstream jobs as ``split_dir``.
    """
    folder = resolve_output_folder(spark, output_dir, "development_split")
    return splits.split_development(
        read_valid_ratings(spark, data_dir), seed, validation_share, test_share, folder
    ).rows


def split_balance(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compare subset sizes and rating distributions to check that the split is balanced."""
    return splits.compute_split_balance(
        load_model_split(spark, data_dir, split_dir, effects=())
    )
