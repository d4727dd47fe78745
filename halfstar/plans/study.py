"""Restartable end-to-end pipeline for the study, from two raw files to the results table and a saved model."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from halfstar import __version__
from halfstar.operators import comparison
from halfstar.operators.effects import EffectModel
from halfstar.operators.reports import write_reports
from halfstar.operators.splits import (
    TEST_SHARE,
    VALIDATION_SHARE,
    Split,
    split_development,
)
from halfstar.operators.tuning import LAM_GRID
from halfstar.plans.ingest import MOVIES_FILE, RATINGS_FILE, write_dataset
from halfstar.plans.models import deliver_final_model
from halfstar.session import run_concurrently
from halfstar.sources import files
from halfstar.sources.scratch import resolve_output_folder
from halfstar.sources.tables import read_input, read_table, write_table
from halfstar.sources.text import fingerprint_lines, read_numbered_lines

__all__ = ["rating_study_end_to_end"]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _StageTracker:
    """Tracks completed stages and their input fingerprints using marker files in the output folder."""

    spark: SparkSession
    folder: str
    fingerprint: str

    def run(self, stage: str, action: Callable[[], object]) -> None:
        """Run a stage unless it has already completed with the current fingerprint."""
        marker_path = f"{self.folder}/_stages/{stage}"
        if files.read_text_file(self.spark, marker_path) == self.fingerprint:
            log.info("Stage %s is already finished.", stage)
            return
        # Invalidate the marker first, so partially overwritten outputs are not treated as complete for the old input.
        files.write_note(self.spark, marker_path, "running")
        action()
        files.write_note(self.spark, marker_path, self.fingerprint)

    def given(self, *settings: object) -> _StageTracker:
        """Return a tracker with ``settings`` added to the fingerprint, for downstream stages that depend on them."""
        return replace(
            self, fingerprint=" ".join([self.fingerprint, *map(str, settings)])
        )


def rating_study_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratings_file: str = RATINGS_FILE,
    movies_file: str = MOVIES_FILE,
    seed: int = 1,
    validation_share: Fraction = VALIDATION_SHARE,
    test_share: Fraction = TEST_SHARE,
    lams: Sequence[float] = LAM_GRID,
) -> DataFrame:
    """Run ingestion, splitting, reporting, tuning and evaluation, and return the RMSE of all ten models.

    Writes the folders ``dataset``, ``split``, ``reports`` and ``model``, and the tables
    ``tuning_curves``, ``validation_predictions``, ``results`` and ``final_score``, which records whether
    the target RMSE is met. A rerun with the same output folder skips completed stages
    unless their inputs or settings have changed.
    """
    folder = resolve_output_folder(spark, output_dir, "rating_study")
    raw_paths = [f"{data_dir}/{name}" for name in (ratings_file, movies_file)]
    dataset_dir = f"{folder}/dataset"
    digests = run_concurrently(
        spark,
        *(functools.partial(fingerprint_lines, spark, path) for path in raw_paths),
    )
    load_tracker = _StageTracker(spark, folder, __version__).given(*digests)
    load_tracker.run(
        "dataset",
        lambda: write_dataset(
            *(read_numbered_lines(spark, path) for path in raw_paths), dataset_dir
        ),
    )

    def write_split() -> None:
        ratings = read_table(spark, dataset_dir, "ratings").drop("title")
        split_development(
            ratings, seed, validation_share, test_share, f"{folder}/split"
        )

    split_tracker = load_tracker.given(seed, validation_share, test_share)
    split_tracker.run("split", write_split)
    split = Split.load(spark, f"{folder}/split")

    def run_report_stage() -> None:
        movies = read_input(spark, dataset_dir, "movies")
        split_tracker.run(
            "reports", lambda: write_reports(split.train, movies, f"{folder}/reports")
        )

    def run_model_stages() -> None:
        model_tracker = split_tracker.given(*lams)
        model_tracker.run(
            "tuning",
            lambda: write_table(
                comparison.all_curves(split, lams), folder, "tuning_curves"
            ),
        )
        curves = read_table(spark, folder, "tuning_curves")
        model_tracker.run(
            "final_model", lambda: deliver_final_model(split, curves, folder)
        )
        model_tracker.run("results", lambda: _write_results(split, curves, folder))

    run_concurrently(spark, run_report_stage, run_model_stages)
    final_score = read_table(spark, folder, "final_score").first()
    log.info(
        "Final RMSE %s, target %s, met: %s",
        final_score.rmse,
        comparison.TARGET_RMSE,
        final_score.meets_target,
    )
    return read_table(spark, folder, "results").orderBy("step")


def _write_results(split: Split, curves: DataFrame, folder: str) -> None:
    spark = curves.sparkSession
    model = EffectModel.load(spark, f"{folder}/model")
    predictions = read_table(spark, folder, "validation_predictions")
    final_score = write_table(
        comparison.final_score(model, predictions), folder, "final_score"
    )
    write_table(
        comparison.leaderboard(comparison.mean_score(split), curves, final_score),
        folder,
        "results",
    )
