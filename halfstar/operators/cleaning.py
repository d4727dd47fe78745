"""Normalize catalogue titles and genres, and deduplicate movies."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import single_genres
from halfstar.operators.lookup import Lookup
from halfstar.sources.scratch import materialize

_YEAR_PATTERN = r"\(([0-9]{4})\)\z"


def normalize_text(text: Column | str) -> Column:
    """Return a struct of ``text`` (Unicode NFC, trimmed, spaces collapsed) and its lowercase form, ``lowered``.

    Uses a UDF because Spark has no NFC normalization and its lowercasing depends on configuration. Preserves nulls.
    """

    @F.arrow_udf("text string, lowered string")
    def normalize(texts: pa.Array) -> pa.Array:
        normalized = [
            text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()
        ]
        fields = normalized, [text and text.lower() for text in normalized]
        return pa.StructArray.from_arrays(
            [pa.array(values, pa.string()) for values in fields], ["text", "lowered"]
        )

    return normalize(F.trim(F.regexp_replace(text, "[ \t]+", " ")))


def clean_movies(movies: DataFrame) -> DataFrame:
    """Return each movie's canonical id (``kept_id``) and normalized ``name``, ``year`` and ``genres``.

    The year is parsed from a trailing ``(YYYY)`` in the title. Genres are lowercased, deduplicated and sorted by
    code point. Empty names and genres become null. Movies with the same year and case-insensitive name are
    duplicates and map to the lowest id. Movies missing a name or year can't be matched reliably and are not merged.
    """
    title = F.regexp_replace("title", r"(?<![ \t])[ \t]+\z", "")
    year = F.regexp_extract(title, _YEAR_PATTERN, 1).try_cast("int")
    name = normalize_text(F.regexp_replace(title, _YEAR_PATTERN, ""))
    genres = normalize_text("genres")["lowered"]
    normalized_df = movies.select(
        "movie_id", name.alias("name"), year.alias("year"), genres.alias("genres")
    ).select(
        "movie_id",
        F.expr("nullif(name.text, '') AS name"),
        F.expr("nullif(name.lowered, '') AS spelling"),
        "year",
        F.nullif(F.array_join(F.array_sort(single_genres()), "|"), F.lit("")).alias(
            "genres"
        ),
    )
    normalized_df = materialize(normalized_df)
    duplicates = normalized_df.dropna(subset=["spelling", "year"]).groupBy(
        "spelling", "year"
    )
    duplicates = (
        duplicates.agg(F.min("movie_id").alias("kept_id"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = Lookup.store(duplicates, "spelling", "year").attach(normalized_df)
    return joined.select(
        "movie_id",
        F.coalesce("kept_id", "movie_id").alias("kept_id"),
        "name",
        "year",
        "genres",
    )


def remap_movie_ids(ratings: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace ``movie_id`` with ``kept_id``. Only changed ids are looked up, so null and unmapped ids pass through."""
    changed_ids = Lookup.of(
        id_map.filter("movie_id <> kept_id").select("movie_id", "kept_id"), "movie_id"
    )
    return (
        changed_ids.attach(ratings)
        .withColumn("movie_id", F.coalesce("kept_id", "movie_id"))
        .drop("kept_id")
    )
