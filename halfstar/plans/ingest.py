"""Ingestion jobs that parse raw ``::``-delimited text into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.catalogue import enrich
from halfstar.operators.parsing import (
    deduplicate_movies,
    parse_movies,
    parse_ratings,
    summarize_rejections,
)
from halfstar.session import run_concurrently
from halfstar.sources import files
from halfstar.sources.scratch import resolve_output_folder
from halfstar.sources.tables import union_by_name, write_table
from halfstar.sources.text import read_lines, read_numbered_lines

__all__ = [
    "ingest_ratings",
    "ingest_movies",
    "load_rating_dataset",
    "rejected_line_reasons",
]

RATINGS_FILE = "rating_lines.parquet"
MOVIES_FILE = "movie_lines.parquet"


def ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse ``user::movie::rating::time`` lines from a directory of text files, quarantining invalid lines.

    Writes ``typed_ratings`` and ``rejected_lines``, overwriting any previous output.
    """
    folder = resolve_output_folder(spark, output_dir, "ingest_ratings")
    parsed = parse_ratings(read_lines(spark, data_dir))
    ratings, _ = run_concurrently(
        spark,
        lambda: write_table(parsed.good, folder, "typed_ratings"),
        lambda: write_table(parsed.rejected, folder, "rejected_lines"),
    )
    return ratings


def ingest_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse ``movie::title::genres`` lines from a directory of text files without dropping any lines or text.

    Writes ``typed_movies``, overwriting any previous output.
    """
    folder = resolve_output_folder(spark, output_dir, "ingest_movies")
    return write_table(
        parse_movies(read_lines(spark, data_dir)), folder, "typed_movies"
    )


def load_rating_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratings_file: str = RATINGS_FILE,
    movies_file: str = MOVIES_FILE,
) -> DataFrame:
    """Build the analysis table from both raw files, enriching valid ratings with title, genres and week.

    Both files are read from ``data_dir`` and may be plain text or tables of numbered lines. The job writes
    ``ratings`` (with the line number as ``rating_id``) and ``movies``, so its output can serve as the
    data directory for all other jobs. Data quality issues are recorded in ``rejected_lines``,
    ``repeated_movie_ids`` and ``load_report``.
    """
    folder = resolve_output_folder(spark, output_dir, "load_rating_dataset")
    if files.qualify_path(spark, folder) == files.qualify_path(spark, data_dir):
        raise ValueError(
            "The output folder must differ from the data folder, whose tables it could replace."
        )
    raw_inputs = (
        read_numbered_lines(spark, f"{data_dir}/{name}")
        for name in (ratings_file, movies_file)
    )
    return write_dataset(*raw_inputs, folder).withColumnRenamed("rating_id", "line_no")


def write_dataset(
    rating_lines: DataFrame, movie_lines: DataFrame, folder: str
) -> DataFrame:
    """Parse numbered lines, write the ``load_rating_dataset`` output tables and return ``ratings``."""
    spark = rating_lines.sparkSession
    parsed = parse_ratings(rating_lines)
    movies, rejected = run_concurrently(
        spark,
        lambda: write_table(
            deduplicate_movies(parse_movies(movie_lines)), folder, "movies"
        ),
        lambda: write_table(parsed.rejected, folder, "rejected_lines"),
    )
    ratings, duplicate_movies = run_concurrently(
        spark,
        lambda: write_table(
            enrich(parsed.good.withColumnRenamed("line_no", "rating_id"), movies),
            folder,
            "ratings",
        ),
        lambda: write_table(movies.filter("n_lines > 1"), folder, "repeated_movie_ids"),
    )
    report_inputs = {
        "good_ratings": ratings,
        "rejected_lines": rejected,
        "unmatched_ratings": ratings.filter("title IS NULL"),
        "repeated_movie_ids": duplicate_movies,
    }
    report = union_by_name(
        df.agg(F.lit(name).alias("item"), F.count("*").alias("n"))
        for name, df in report_inputs.items()
    )
    write_table(report, folder, "load_report")
    return ratings


def rejected_line_reasons(
    spark: SparkSession, data_dir: str, ratings_file: str = RATINGS_FILE
) -> DataFrame:
    """Count rejected lines in the raw ratings file by reason, with an example of each to help fix the export."""
    return summarize_rejections(
        parse_ratings(read_numbered_lines(spark, f"{data_dir}/{ratings_file}")).rejected
    )
