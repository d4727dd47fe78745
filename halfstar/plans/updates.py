"""Jobs that incrementally update stored tables and models from the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.scale import is_valid
from halfstar.operators.incremental import (
    CurrentRatings,
    EffectState,
    ProcessedFileLog,
    effect_shifts,
)
from halfstar.plans.inputs import read_valid_ratings
from halfstar.session import run_concurrently
from halfstar.sources.scratch import resolve_output_folder
from halfstar.sources.tables import SCHEMAS, read_input, stream_input
from halfstar.sources.versioned import UpsertTable
from halfstar.streaming.runner import Pace, run_batches

__all__ = ["merge_rating_feed", "refresh_effects"]


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored table of latest ratings per user and movie, and return that table.

    The first run initializes ``current_ratings`` from the rating log. Later runs read only new or modified
    feed files and write only their rows. Invalid events are deduplicated and written to ``rejected_events``.
    """
    folder = resolve_output_folder(spark, output_dir, "merge_rating_feed")
    current_ratings = CurrentRatings(spark, f"{folder}/current_ratings")
    quarantine = rejected_events(spark, folder)
    if not current_ratings.is_started:
        current_ratings.merge_log(read_valid_ratings(spark, data_dir))
    with ProcessedFileLog(spark, f"{folder}/merged_files").new_rows(
        read_input(spark, data_dir, "rating_feed")
    ) as feed:
        if feed is not None:
            run_concurrently(
                spark,
                lambda: current_ratings.merge_feed(feed.filter(is_valid())),
                lambda: quarantine.upsert(
                    feed.filter(~is_valid()), quarantine.next_version
                ),
            )
    return current_ratings.read()


def rejected_events(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the quarantine table for events rejected by ``merge_rating_feed``."""
    return UpsertTable(
        spark,
        f"{output_dir}/rejected_events",
        SCHEMAS["rating_feed"],
        ["event_id"],
        ["received_at"],
    )


def refresh_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = Pace.files_per_batch,
) -> DataFrame:
    """Update the movie and user effects from the feed, matching a full refit, and return the change in each.

    The first run initializes ``state`` from the rating log. Each run processes new feed files in micro-batches
    and saves the refreshed ``model``. Changes are relative to the model fitted on the rating log alone.
    """
    folder = resolve_output_folder(spark, output_dir, "refresh_effects")
    state = EffectState(spark, f"{folder}/state")
    if not state.is_started:
        state.start(read_valid_ratings(spark, data_dir))
    feed = stream_input(spark, data_dir, "rating_feed", files_per_batch)
    run_batches(feed, lambda batch, _: state.apply(batch), folder)

    baseline_model, refreshed_model = run_concurrently(
        spark, lambda: state.model(with_events=False), state.model
    )
    refreshed_model.save(f"{folder}/model")
    return effect_shifts(baseline_model, refreshed_model)
