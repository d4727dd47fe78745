"""Enrich ratings with movie metadata and calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from halfstar.functions.dates import nearest_week
from halfstar.operators.lookup import Lookup


def catalogue_lookup(movies: DataFrame, *columns: str) -> Lookup:
    """Build a lookup of catalogue columns for joining to individual ratings, which may be skewed on ``movie_id``."""
    return Lookup.of(movies.select("movie_id", *columns), "movie_id")


def join_movie_metadata(
    movie_stats: DataFrame, movies: DataFrame, *columns: str
) -> DataFrame:
    """Left join catalogue columns to a table with few rows per movie. Unmatched movies get nulls."""
    return movie_stats.join(movies.select("movie_id", *columns), "movie_id", "left")


def with_week(rows: DataFrame) -> DataFrame:
    """Add ``week``, the Sunday nearest to ``ts``."""
    return rows.withColumn("week", nearest_week())


def enrich(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title``, ``genres`` and ``week`` to ratings without dropping or duplicating rows."""
    return with_week(catalogue_lookup(movies, "title", "genres").attach(rows))
