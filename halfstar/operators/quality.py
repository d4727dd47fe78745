"""Data quality checks to run before modelling, on the rating log and on new ratings relative to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scale import is_valid, on_scale
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import run_concurrently

# Row-level checks, as SQL predicates.
_ROW_CHECKS = {
    "all_rows": "true",
    "null_user": "user_id IS NULL",
    "null_movie": "movie_id IS NULL",
    "null_rating": "rating IS NULL",
    "null_ts": "ts IS NULL",
    "off_scale": "NOT on_scale",
    "valid": "is_valid",
}


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the number of raw rows matching each ``check_name``, and their ``share`` of all rows."""
    per_movie = (
        ratings.withColumns({"on_scale": on_scale(), "is_valid": is_valid()})
        .groupBy("movie_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _ROW_CHECKS.items()
            )
        )
        .join(
            movies.selectExpr("movie_id", "coalesce(genres, '') <> '' AS has_genres"),
            "movie_id",
            "left",
        )
    )
    row_counts = per_movie.selectExpr(
        *(f"sum({name}) AS {name}" for name in _ROW_CHECKS),
        "sum(all_rows) FILTER (WHERE movie_id IS NOT NULL AND has_genres IS NULL) AS unlisted_movie",
        "sum(all_rows) FILTER (WHERE NOT has_genres) AS no_genres",
    )
    dup_counts = (
        ratings.filter(is_valid())
        .groupBy("user_id", "movie_id", "rating", "ts")
        .count()
        .selectExpr(
            "sum(count - 1) AS double_post",
            "sum(count) - count(DISTINCT user_id, movie_id) AS repeated_pair",
        )
    )
    checks = row_counts.unpivot([], None, "check_name", "n").unionByName(
        dup_counts.unpivot([], None, "check_name", "n")
    )
    return checks.fillna(0, ["n"]).selectExpr(
        "check_name", "n", "try_divide(n, max(n) OVER ()) AS share"
    )


def add_cold_start_status(new_ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``status``, indicating whether the row's user, movie, both or neither are missing from ``history``."""

    def build_lookup(key: str) -> Lookup:
        return Lookup.store(
            history.select(key).distinct().withColumn(f"known_{key}", F.lit(True)), key
        )

    lookups = run_concurrently(
        history.sparkSession,
        lambda: build_lookup("movie_id"),
        lambda: build_lookup("user_id"),
    )
    return join_lookups(new_ratings, *lookups).selectExpr(
        *new_ratings.columns,
        """CASE WHEN known_user_id AND known_movie_id THEN 'known'
                WHEN known_movie_id THEN 'new_user'
                WHEN known_user_id THEN 'new_movie'
                ELSE 'new_both' END AS status""",
    )
