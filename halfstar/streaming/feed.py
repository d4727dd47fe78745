"""Streaming jobs that ingest and aggregate ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scale import is_valid
from halfstar.operators.catalogue import catalogue_lookup, with_week
from halfstar.operators.parsing import parse_ratings
from halfstar.operators.profiles import weekly_means
from halfstar.operators.ranking import top_counts_with_ties
from halfstar.sources.scratch import resolve_output_folder
from halfstar.sources.tables import read_input, stream_input
from halfstar.sources.text import stream_lines
from halfstar.streaming.runner import Pace, run_batches, deduplicate_stream
from halfstar.streaming.tables import current_movie_effects, open_table

__all__ = [
    "stream_ingest_ratings",
    "stream_enrich_feed",
    "stream_weekly_mean",
    "stream_movie_effects",
    "stream_weekly_top_movies",
    "stream_latest_ratings",
]


def stream_valid_events(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    """Stream the feed's valid events, deduplicated by ``event_id``."""
    feed = stream_input(spark, data_dir, "rating_feed", pace.files_per_batch)
    return deduplicate_stream(feed.filter(is_valid()).drop("received_at"), "event_id")


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Parse rating lines into typed rows as text files land in a folder.

    Appends to ``typed_ratings`` and ``rejected_lines``.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_ingest_ratings")
    typed_table = open_table(spark, folder, "typed_ratings")
    rejected_table = open_table(spark, folder, "rejected_lines")

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_ratings(lines)
        typed_table.append(with_week(parsed.good), batch_id)
        rejected_table.append(parsed.rejected, batch_id)

    run_batches(
        stream_lines(spark, data_dir, pace.files_per_batch), process_batch, folder, pace
    )
    return typed_table.read()


def stream_enrich_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate the feed and enrich each valid event with its title, genres and week.

    Appends to ``enriched_events`` and ``rejected_events``.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_enrich_feed")
    enriched_table = open_table(spark, folder, "enriched_events")
    rejected_table = open_table(spark, folder, "rejected_events")
    movie_lookup = catalogue_lookup(
        read_input(spark, data_dir, "movies"), "title", "genres"
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        enriched_table.append(
            with_week(
                movie_lookup.attach(events.filter(is_valid()).drop("received_at"))
            ),
            batch_id,
        )
        rejected_table.append(events.filter(~is_valid()), batch_id)

    feed = stream_input(spark, data_dir, "rating_feed", pace.files_per_batch)
    run_batches(deduplicate_stream(feed, "event_id"), process_batch, folder, pace)
    return enriched_table.read()


def stream_weekly_mean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``weekly_means``, the count and mean of ratings per week. Late events update past weeks."""
    folder = resolve_output_folder(spark, output_dir, "stream_weekly_mean")
    table = open_table(spark, folder, "weekly_means")
    run_batches(
        weekly_means(stream_valid_events(spark, data_dir, pace)),
        table.replace,
        folder,
        pace,
        "complete",
    )
    return table.read()


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``movie_totals``, from which ``current_movie_effects`` computes regularized effects on demand."""
    folder = resolve_output_folder(spark, output_dir, "stream_movie_effects")
    events = stream_valid_events(spark, data_dir, pace)
    totals = events.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    run_batches(
        totals, open_table(spark, folder, "movie_totals").upsert, folder, pace, "update"
    )
    return current_movie_effects(spark, folder)


def stream_weekly_top_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    k: int = 5,
) -> DataFrame:
    """Maintain ``weekly_charts``, each week's ``k`` most rated movies with ties. Late events update past weeks."""
    folder = resolve_output_folder(spark, output_dir, "stream_weekly_top_movies")
    charts_table = open_table(spark, folder, "weekly_charts")
    title_lookup = catalogue_lookup(read_input(spark, data_dir, "movies"), "title")

    def process_batch(updated_counts: DataFrame, batch_id: int) -> None:
        # Counts only increase, so a movie outside the top k can enter it only when its own count changes.
        candidates = updated_counts.unionByName(
            charts_table.read().select(*updated_counts.columns)
        )
        counts = candidates.groupBy("week", "movie_id").agg(F.max("n").alias("n"))
        charts_table.replace(
            title_lookup.attach(top_counts_with_ties(counts, "week", k)), batch_id
        )

    counts = (
        with_week(stream_valid_events(spark, data_dir, pace))
        .groupBy("week", "movie_id")
        .agg(F.count("*").alias("n"))
    )
    run_batches(counts, process_batch, folder, pace, "update")
    return charts_table.read()


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``latest_ratings``, each user's latest rating per movie by event time, regardless of arrival order."""
    folder = resolve_output_folder(spark, output_dir, "stream_latest_ratings")
    table = open_table(spark, folder, "latest_ratings")
    events = stream_valid_events(spark, data_dir, pace).withColumn(
        "n_events", F.lit(1).cast("bigint")
    )
    run_batches(events, table.upsert, folder, pace)
    return table.read()
