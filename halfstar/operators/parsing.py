"""Parse raw lines into typed ratings and movies. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.lines import (
    EPOCH_PATTERN,
    ID_PATTERN,
    RATING_PATTERN,
    SEPARATOR,
    has_fields,
    split_fixed,
)

# The fields of a rating line, in order, as (name, data type, validation regex).
RATING_FIELDS = (
    ("user_id", "bigint", ID_PATTERN),
    ("movie_id", "bigint", ID_PATTERN),
    ("rating", "double", RATING_PATTERN),
    ("ts", "bigint", EPOCH_PATTERN),
)


class ParsedRatings(NamedTuple):
    """Typed rows parsed from well-formed lines, plus the rejected lines unchanged."""

    good: DataFrame
    rejected: DataFrame


def parse_ratings(lines: DataFrame) -> ParsedRatings:
    """Validate and parse each ``line`` using ``RATING_FIELDS``. Other columns are passed through."""
    line = F.col("line")
    is_well_formed = has_fields(line, (pattern for _, _, pattern in RATING_FIELDS))
    raw_fields = split_fixed(line, len(RATING_FIELDS))
    typed_cols = {
        name: F.trim(field).try_cast(dtype)
        for (name, dtype, _), field in zip(RATING_FIELDS, raw_fields)
    }
    return ParsedRatings(
        lines.filter(is_well_formed).withColumns(typed_cols).drop("line"),
        lines.filter(~is_well_formed),
    )


def summarize_rejections(rejected: DataFrame) -> DataFrame:
    """Count rejected lines by ``reason``, their first failed check, using the lowest ``line_no`` as the example."""
    line = F.col("line")
    n_fields = F.size(F.split(line, SEPARATOR))
    reason = (
        F.when(F.trim(line) == "", "blank")
        .when(n_fields < len(RATING_FIELDS), "too_few_fields")
        .when(n_fields > len(RATING_FIELDS), "too_many_fields")
    )
    for (name, _, pattern), field in zip(
        RATING_FIELDS, split_fixed(line, len(RATING_FIELDS))
    ):
        reason = reason.when(~has_fields(field, [pattern]), f"bad_{name}")
    return rejected.groupBy(reason.alias("reason")).agg(
        F.count("*").alias("n"),
        F.min("line_no").alias("first_line_no"),
        F.min_by("line", "line_no").alias("example"),
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``movie_id``, ``title`` and ``genres`` without truncation. Invalid IDs become null."""
    raw_id, title, genres = split_fixed(F.col("line"), 3)
    movie_id = F.when(
        has_fields(raw_id, [ID_PATTERN]), F.trim(raw_id).try_cast("bigint")
    )
    return lines.withColumns(
        {"movie_id": movie_id, "title": title, "genres": genres}
    ).drop("line")


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``line_no`` for each movie ID, with the ID's row count as ``n_lines``."""
    return (
        movies.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(
            F.min(F.struct("line_no", "title", "genres")).alias("first"),
            F.count("*").alias("n_lines"),
        )
        .select("movie_id", "first.*", "n_lines")
    )
